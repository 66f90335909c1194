"""WARC archives, chat formatting, toxicity scores and nearest neighbours."""

from __future__ import annotations

import random
import uuid

import numpy as np
from llm_texts import frame
from pyspark.sql import functions as F

from marquee.llm import chat, neighbours, toxicity, warc
from marquee.session import storage_root


def test_archives_give_back_every_page(spark):
    long = "é<p>" * 300
    rows = [(1, "http://a/1", long), (2, "u\r\n2", long), (3, None, long), (4, "u4", "short"), (5, "u5", "short")]
    rows += [(6, "u6", None), (None, "u7", long), (3, "again", long), (8, "u8", "\r\n\r\n" * 400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("offset", F.lit(1))
    folder = f"{storage_root(spark)}/test-{uuid.uuid4().hex}"
    index = warc.write_archives(pages, folder)
    records = warc.read_records(index, folder).collect()
    kinds = {r.page_id: (r.record_type, r.refers_to) for r in records}
    assert kinds[1] == kinds[2] == kinds[None] == ("revisit", 3) and kinds[3] == ("response", None)
    assert all(kinds[i] == ("response", None) for i in (4, 5, 6, 8)) and len(records) == len(rows)
    payloads = {r.page_id: bytes(r.payload) for r in records if r.payload is not None}
    assert payloads == {i: (h or "").encode() for i, _, h in rows if i in (3, 4, 5, 6, 8)}
    some = warc.read_records(index.where("page_id in (4, 8)"), folder).collect()
    assert {(r.page_id, r.url) for r in some} == {(4, "u4"), (8, "u8")}
    digests = {r.page_id: r for r in warc.read_digests(index, folder).collect()}
    assert digests[1].payload_bytes == len(long.encode()) and digests[1].payload_digest == digests[3].payload_digest
    empty = f"{storage_root(spark)}/test-{uuid.uuid4().hex}"
    assert warc.read_digests(warc.write_archives(pages.where("page_id < 0"), empty), empty).count() == 0


def test_chats_are_read_back_with_their_masks(spark, tokenizer_folder):
    # Made-up turns from pieces of the template's own marks.
    pick = random.Random(3)
    pieces = [*chat.CONTROLS, "<", "[", "\\", "s>", "INST]", " ", "é", "\n", "ok"]
    roles = ["user", "assistant", "system", "tool [:]", None]
    rows = [
        (c, t, pick.choice(roles), pick.choice([None, "".join(pick.choices(pieces, k=pick.randrange(9)))]), "x")
        for c in range(150)
        for t in range(pick.randrange(1, 6))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(4)
    with open(f"{tokenizer_folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        definition = file.read()
    formatted = chat.format_conversations(turns, definition)
    found = {r.conv_id: r for r in chat.read_back(formatted, definition).collect()}
    for c in range(150):
        said = [(r or "", t or "") for i, _, r, t, _ in rows if i == c]
        assert [tuple(t) for t in found[c].turns] == said
        assert found[c].loss_text == "".join(t for r, t in said if r == "assistant")
    assert chat.format_conversations(turns.where("turn < 0"), definition).count() == 0


def test_toxicity_is_learnt_from_confirmed_and_unlabelled_texts(spark):
    # Made-up texts; "zzbad" stands for an insult.
    pick = random.Random(4)
    texts, labels = [], []
    for i in range(1500):
        bad = pick.random() < 0.2
        text = [f"w{pick.randrange(300)}" for _ in range(pick.randrange(5, 60))]
        if bad:
            text[pick.randrange(len(text))] = pick.choice(["zzbad", "Zzbadly,"])
        texts.append(" ".join(text))
        labels.append((i, int(bad)))
    texts += [None, "", "w1 " * 50_000]
    docs = frame(spark, texts)
    labels_frame = spark.createDataFrame([*labels, (0, None), (None, 1)], "doc_id long, toxic int")
    classifier = toxicity.learn(docs.where("doc_id < 1000"), labels_frame.where("doc_id < 1000"))
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, classifier).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    right = sum((scores[i] >= 0.3) == bool(bad) for i, bad in labels[1000:])
    assert right >= 0.98 * 500
    unlearnt = toxicity.learn(docs, labels_frame.where("doc_id < 0"))
    assert {round(r.score, 3) for r in toxicity.with_toxicity(docs, unlearnt).collect()} == {0.0}


def test_neighbours_are_found_and_ties_ordered(spark):
    random_numbers = np.random.default_rng(5)
    centres = random_numbers.normal(size=(30, 16))
    vectors = (centres[random_numbers.integers(0, 30, 3000)] + 0.4 * random_numbers.normal(size=(3000, 16))).astype(np.float32)
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5001, [0.0] * 16, "x"), (5002, [float("nan")] * 16, "x"), (5003, [1.0], "x"), (None, [1.0] * 16, "x")]
    odd += [(5004, [None] * 16, "x"), rows[100]]
    frame_ = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string").repartition(4)
    found: dict[int, list] = {}
    for r in neighbours.nearest(frame_, F.col("vec_id") % 20 == 0, sample_rows=1000, leaf_sample=25).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for query, got in found.items():
        scores = unit @ unit[query]
        scores[query] = -2
        assert len(got) == 5 and all(abs(scores[i] - s) < 1e-9 for i, s in got)
        hits += len({*np.lexsort((np.arange(3000), -scores.round(12)))[:5].tolist()} & {i for i, _ in got})
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[120]] == [100, 101, 102, 103, 104]
    few = neighbours.nearest(frame_.where("vec_id < 3"), F.lit(True)).collect()
    assert sorted((r.query_id, r["rank"]) for r in few) == [(i, k) for i in range(3) for k in (1, 2)]
    assert neighbours.nearest(frame_.where("vec_id = 5000"), F.lit(True)).count() == 0


def test_multiples_of_a_vector_tie_by_id(spark):
    rows = [(i, [float(2 ** (i % 30)), -float(2 ** (i % 30)) / 2, 0.0]) for i in range(30)]
    rows += [(i, [float(i), 3.0, 1.0]) for i in range(30, 60)] + [(3, [3.0, -1.5, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    found: dict[int, list] = {}
    for r in neighbours.nearest(vectors, F.col("vec_id").isin(3, 29)).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found == {3: [0, 1, 2, 4, 5], 29: [0, 1, 2, 3, 4]}
