"""Columns that users have besides those that an operator needs come back with their values, whatever their names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.llm.lines import drop_shared_lines
from marquee.llm.mixing import with_copies
from marquee.llm.near_duplicates import drop_near_duplicates
from marquee.llm.repetition import with_quality
from marquee.llm.secrets import find_secrets
from marquee.llm.sharding import contiguous_shards

NAMES = (
    "passes below _source _doc _keep _lines _kept _total _begin _before _index _range _start _first _measured _id _hash"
    " _text_hash _row _known _random a.b hash row assign"
).split()
OPERATORS = {
    "with_copies": lambda docs: with_copies(docs, F.length("text")),
    "drop_shared_lines": drop_shared_lines,
    "contiguous_shards": lambda docs: contiguous_shards(docs, ["doc_id"], "bytes", 4),
    "with_quality": with_quality,
    "drop_near_duplicates": drop_near_duplicates,
    "find_secrets": find_secrets,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_values_stay(spark, operator):
    text = F.concat_ws(" ", F.lit("word"), *(F.hash("id", F.lit(k)) for k in range(9)))
    docs = spark.range(30).select(
        F.col("id").alias("doc_id"),
        text.alias("text"),
        F.lit("s").alias("source"),
        F.lit(5).alias("bytes"),
        *(F.concat(F.lit(name), F.col("id").cast("string")).alias(name) for name in NAMES),
    )
    found = operator(docs).collect()
    assert len(found) == 30
    assert all(row[name] == f"{name}{row['doc_id']}" for row in found for name in NAMES)
