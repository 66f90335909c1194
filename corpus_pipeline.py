"""From raw documents to packed training sequences.

Each stage gets the documents that the one before it kept and returns them with
the same columns; the last returns the pieces of the packed sequences. Every stage's
result is written to the shared folder before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.frames import WORD_PATTERN, named_back, renamed, word_count
from marquee.llm.lines import drop_shared_lines
from marquee.llm.mixing import with_copies
from marquee.llm.near_duplicates import drop_near_duplicates
from marquee.llm.packing import pack
from marquee.llm.queries import tokenizer_definition
from marquee.llm.repetition import with_quality
from marquee.session import written_copy


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of 20 words or more that don't repeat themselves much."""
    docs, names = renamed(docs)
    return named_back(with_quality(docs, names["text"]).where("kept").select(*docs.columns), names)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that ten or more of them share; a shared line stays where it comes first.

    ``n_chars`` follows the text. Documents that lose all their words are left out.
    """
    docs, names = renamed(docs)
    text = names["text"]
    cut = drop_shared_lines(docs, names["doc_id"], text, keep_first=True)
    # A dropped line had words, so only documents without one can have been wordless before.
    cut = cut.where((F.col("n_dropped") == 0) | F.col(text).rlike(WORD_PATTERN))
    chars = F.when(F.col("n_dropped") > 0, F.length(text).cast("long")).otherwise(F.col(names["n_chars"]))
    return named_back(cut.withColumn(names["n_chars"], chars).select(*docs.columns), names)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs).select(*docs.columns)


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them, up to three times."""
    docs, names = renamed(docs)
    text = names["text"]
    mixed = with_copies(docs, word_count(F.col(text)), names["doc_id"], text, names["source"]).where("copies > 0")
    mixed = mixed.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
    return named_back(mixed.select(*docs.columns), names)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 2048 that all hold the same mixture."""
    return pack(docs, tokenizer_definition("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = written_copy(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
