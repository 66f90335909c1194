"""Merging rating batches into stored per-key state.

Two kinds of state are kept:

* running per-movie totals (count, mean, sum of squared deviations, first and
  last time), merged with the pairwise update of Chan, Golub and LeVeque, so
  the mean and sample deviation of the union come out without revisiting old
  rows;
* the current rating per (user, movie), merged by keeping the later rating
  (and at equal times the higher one), which makes re-applying a batch a
  no-op.

Both merges are a full outer join or a union followed by one aggregation on
the key, so each batch costs a pass over the state and the batch, never over
the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.operators.current import latest_by_time

KPI_STATE_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
        T.StructField("first_rating_ts", T.TimestampType()),
        T.StructField("last_rating_ts", T.TimestampType()),
    ]
)

CURRENT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rating_ts", T.TimestampType()),
    ]
)


def kpi_batch_totals(batch: DataFrame) -> DataFrame:
    """Per-movie totals of one batch of fact rows, in the state's columns."""
    return batch.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean"),
        (F.var_pop("rating") * F.count(F.lit(1))).alias("m2"),
        F.min("rating_ts").alias("first_rating_ts"),
        F.max("rating_ts").alias("last_rating_ts"),
    )


def merge_kpi_totals(state: DataFrame, batch: DataFrame) -> DataFrame:
    """State totals updated with a batch of fact rows."""
    new = kpi_batch_totals(batch).select(
        "movie_id", *[F.col(c).alias(f"b_{c}") for c in KPI_STATE_SCHEMA.names[1:]]
    )
    old = state.select("movie_id", *[F.col(c).alias(f"a_{c}") for c in KPI_STATE_SCHEMA.names[1:]])
    joined = old.join(new, "movie_id", "full")
    na = F.coalesce("a_n", F.lit(0))
    nb = F.coalesce("b_n", F.lit(0))
    n = na + nb
    ma = F.coalesce("a_mean", F.lit(0.0))
    mb = F.coalesce("b_mean", F.lit(0.0))
    delta = mb - ma
    return joined.select(
        "movie_id",
        n.alias("n"),
        (ma + delta * nb / n).alias("mean"),
        (
            F.coalesce("a_m2", F.lit(0.0))
            + F.coalesce("b_m2", F.lit(0.0))
            + delta * delta * na * nb / n
        ).alias("m2"),
        F.least("a_first_rating_ts", "b_first_rating_ts").alias("first_rating_ts"),
        F.greatest("a_last_rating_ts", "b_last_rating_ts").alias("last_rating_ts"),
    )


def kpi_from_totals(state: DataFrame) -> DataFrame:
    """Per-movie statistics from running totals."""
    return state.select(
        "movie_id",
        F.col("n").alias("total_ratings"),
        F.col("mean").alias("avg_rating"),
        F.when(F.col("n") > 1, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1))).alias(
            "std_rating"
        ),
        "first_rating_ts",
        "last_rating_ts",
    )


def merge_current_ratings(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Current ratings updated with a batch: later wins, then higher at equal times."""
    rows = state.select(*CURRENT_STATE_SCHEMA.names).unionByName(
        batch.select(*CURRENT_STATE_SCHEMA.names)
    )
    return (
        rows.groupBy("user_id", "movie_id")
        .agg(latest_by_time().alias("latest"))
        .select(
            "user_id",
            "movie_id",
            F.col("latest.value").alias("rating"),
            F.col("latest.ts").alias("rating_ts"),
        )
    )


# Reference SQL (DuckDB): merged running totals equal grouping the whole fact.

MOVIES_KPI_BY_ID_SQL = R.with_tables(
    """
SELECT movie_id, count(*) AS total_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
       min(rating_ts) AS first_rating_ts, max(rating_ts) AS last_rating_ts
FROM fact GROUP BY movie_id
""",
    fact=S.FACT_RATINGS_SQL,
)
