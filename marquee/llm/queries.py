"""The operators applied to the tables of a folder: jobs of ``(spark, folder)``.

Each job runs its operator over a whole table and returns one small row for
each document, page, conversation or piece, with digests in place of texts.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    frames,
    lines,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    phrases,
    repetition,
    search,
    secrets,
    sharding,
    toxicity,
    warc,
)
from marquee.session import storage_root


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    docs = docs.withColumn("size", frames.word_count(F.col("text")))
    mixed = mixing.with_copies(docs, F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source"
    )


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text after lines found in ten documents or more are dropped, as a digest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot when all documents are cut into 16 shards of equal bytes.

    Documents are ordered by a hash of their text, so sources mix and equal texts lie side by side.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    return sharding.contiguous_shards(docs, ["text_hash", "doc_id"], "size", 16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_by_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's repetition measures and whether the quality rules keep it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repetition.with_quality(docs, carry=["doc_id"]).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "longest_repeat",
    )


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON definition ``name`` in ``folder``, or in the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences."""
    docs = _table(spark, folder, "documents")
    return packing.pack(docs, tokenizer_definition("word_bpe_49k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives in the shared folder and returns what is read back for each."""
    archives = f"{storage_root(spark)}/archives-{uuid.uuid4().hex}"
    index = warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_digests(index, archives)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a quarter of the labels, picked by a hash of the id, is held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    classifier = toxicity.learn(docs.where(~held_out), labels.where(~held_out))
    return toxicity.with_toxicity(docs, classifier, carry=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: those that links of 0.8 similarity join."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return phrases.collocations(_table(spark, folder, "documents"))


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document, as places in its text."""
    docs = secrets.find_secrets(_table(spark, folder, "documents"), carry=["doc_id"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)), ",")
    known = F.filter("secrets", lambda s: s.kind != "random")
    return docs.select(
        "doc_id",
        *(count(kind) for kind in ("assign", "access", "hex")),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that each benchmark item's words point to most."""
    return search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
