"""Contiguous shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.frames import named_back, renamed
from marquee.llm.prefix_sums import with_prefix_sums


def contiguous_shards(df: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The rows, in the order of ``order``, are cut at equal shares of the total of
    ``size`` (a positive integer column), so each shard is one contiguous run and
    differs from the ideal by less than the rows at its two cuts. A row belongs
    to the share that holds its middle. Rows equal in all of ``order`` come in any order;
    null keys come first. Columns named ``shard`` or ``slot`` are replaced. An
    empty table stays empty; shards without rows don't occur in the result.
    """
    df, names = renamed(df, ("shard", "slot"))
    size = names[size]
    placed = with_prefix_sums(df, [names[c] for c in order], size)
    share = f"(2 * _before + `{size}`) * {shards} div (2 * _total)"
    placed = placed.withColumn("shard", F.least(F.lit(shards - 1), F.expr(share)).cast("int"))
    begins = placed.groupBy("shard").agg(F.min("_index").alias("_begin"))
    cut = (
        placed.join(begins, "shard")
        .withColumn("slot", F.col("_index") - F.col("_begin"))
        .drop("_before", "_index", "_total", "_begin")
    )
    return named_back(cut, names)
