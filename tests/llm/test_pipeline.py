"""The stages from documents to packed sequences, one after another, on made-up documents."""

from __future__ import annotations

import uuid
from collections import Counter

import corpus_pipeline
import pytest
from llm_texts import LOWER, frame, words
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import storage_root


@pytest.fixture(scope="module")
def documents(docs) -> DataFrame:
    """Columns of a document table, one of them named like an operator's own."""
    return docs.select(
        "doc_id", "text", "source", F.length("text").cast("long").alias("n_chars"), F.lit(None).cast("string").alias("kept")
    )


def shingles(text: str) -> set:
    w = words(text.translate(LOWER))
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_each_stage_takes_effect_and_keeps_the_columns(spark, documents, tokenizer_folder):
    found, rows = {}, documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, "").checkpoint()
        assert rows.columns == documents.columns
        found[name] = rows.collect()
    before = {r.doc_id: r.text for r in documents.collect()}
    ruled = {r.doc_id for r in found["quality rules"]}
    plain = {i for i, t in before.items() if len(words(t)) >= 20 and not t.startswith("a a")}
    assert ruled == plain
    cut = found["line dedup"]
    assert {r.doc_id for r in cut} == ruled and all(r.n_chars == len(r.text) for r in cut)
    assert sum("shared line" in r.text.lower() for r in cut) == 1
    single = [shingles(r.text) for r in found["near duplicates"]]
    left_out = [r for r in cut if r.doc_id not in {s.doc_id for s in found["near duplicates"]}]
    assert left_out
    for i, a in enumerate(single):
        assert all(5 * len(a & b) < 4 * len(a | b) for b in single[:i])
    copies = Counter(r.doc_id for r in found["source mixture"])
    assert set(copies) <= {r.doc_id for r in found["near duplicates"]} and max(copies.values()) <= 3
    pieces = corpus_pipeline.packing(spark, rows, "").collect()
    held, whole = Counter(), {}
    for p in pieces:
        held[p.doc_id] += p.length
        whole[p.doc_id] = p.doc_tokens
    assert held == {i: n * whole[i] for i, n in copies.items()}


def test_copies_emptied_of_their_lines_are_left_out(spark):
    copy = "one two\nthree"
    texts = [copy] * 12 + [f"{copy}\nfour", "", " \n", None]
    rows = frame(spark, texts).withColumn("n_chars", F.length("text").cast("long"))
    found = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, rows, "").collect()}
    assert found == {0: copy, 12: "four", 13: "", 14: " \n", 15: ""}


def test_the_pipeline_runs_on_an_empty_table(spark, documents, tokenizer_folder):
    folder = f"{storage_root(spark)}/test-{uuid.uuid4().hex}"
    documents.where("doc_id < 0").write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
