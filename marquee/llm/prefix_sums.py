"""Running totals over a whole table in one global order, without one task for all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sums(df: DataFrame, order: list[str], size: str) -> DataFrame:
    """``df`` with ``_before`` and ``_index``, the size and number of all earlier rows, and ``_total``, the size of all.

    Rows are dealt out by ranges of ``order``, so a hot leading key still spreads
    by the later ones. Each range adds up its rows; the ranges' totals (one row
    for each partition) give every range its start, and a running sum inside the
    range the rest. The ranges are stored first, since both passes must see the
    same ones. Rows equal in all of ``order`` come in any order.
    """
    ranges = (
        df.repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint()
    )
    everywhere = Window.partitionBy()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("_range")
        .agg(F.sum(F.col(f"`{size}`")).alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
        .select(
            "_range",
            F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_start"),
            F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first"),
            F.sum("_bytes").over(everywhere).alias("_total"),
        )
    )
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranges.withColumn("_before", F.coalesce(F.sum(F.col(f"`{size}`")).over(inside), F.lit(0)))
        .withColumn("_index", F.count(F.lit(1)).over(inside))
        .join(starts, "_range")
        .withColumn("_before", F.col("_before") + F.col("_start"))
        .withColumn("_index", F.col("_index") + F.col("_first"))
        .drop("_range", "_start", "_first")
    )
