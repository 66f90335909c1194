"""Approximate and sampled summaries that stay cheap over the whole fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.operators.views import genre_ratings


def approx_distinct_users_per_movie(fact: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie.

    Each partial aggregate is a fixed-size register array, so the cost does
    not grow with a movie's number of raters.
    """
    return fact.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("long").alias("est_users")
    )


def approx_rating_quantiles_by_genre(
    fact: DataFrame, dim: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of ratings per genre token.

    ``accuracy`` bounds the rank error to ``n / accuracy``; each result is a
    rating value that occurs in the genre.
    """
    q = F.percentile_approx("rating", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        genre_ratings(fact.select("movie_id", "rating"), dim)
        .groupBy("genre")
        .agg(q.alias("q"))
        .select("genre", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_hitter_movies(fact: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all fact rows.

    Counting per movie aggregates map-side first, so the shuffle carries at
    most one partial count per movie and task, and the hottest movie adds no
    skew. The total is a sum of the same per-movie counts, whose shuffle is
    reused, so the fact is read once and no task sees all movies. The counts
    are exact, which meets any approximation bound.
    """
    counts = fact.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_ratings"))
    least = counts.agg((F.sum("est_ratings") * F.lit(share)).alias("least"))
    return counts.filter(F.col("est_ratings") >= least.scalar()).select("movie_id", "est_ratings")


def sample_fact_ratings(fact: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each fact row independently with probability ``fraction``.

    A row is drawn by a hash of the seed, its values and, for repeated rows, its
    number among them, so the same seed and rows give the same sample however
    the input is split.
    """
    drawn = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *fact.columns, "copy"), 11)
    return (
        fact.groupBy(*fact.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
        .where(drawn < int(fraction * (1 << 53)))
        .select(*fact.columns)
    )


#: Registers of a distinct-count sketch, as a power of two: the standard error is about 1.2%.
SKETCH_SIZE = 13
RATER_SKETCH_SCHEMA = "movie_id long, month date, raters binary"


def merge_rater_sketches(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Each movie's and month's sketch of its raters, updated with a batch of fact rows."""
    new = batch.groupBy("movie_id", F.trunc("rating_ts", "month").alias("month")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("raters")
    )
    return state.unionByName(new).groupBy("movie_id", "month").agg(F.hll_union_agg("raters").alias("raters"))


def rater_sketches_by_period(sketches: DataFrame) -> DataFrame:
    """How many users rated a movie in each month, in the twelve months up to it, and until then, from sketches alone.

    Users active in several months count once. A movie's months are few, so one task can hold them.
    """
    month = Window.partitionBy("movie_id").orderBy(F.year("month") * 12 + F.month("month"))
    raters = lambda span: F.hll_sketch_estimate(F.hll_union_agg("raters").over(span))
    return sketches.select(
        "movie_id",
        "month",
        F.hll_sketch_estimate("raters").alias("est_month"),
        raters(month.rangeBetween(-11, 0)).alias("est_12_months"),
        raters(month.rangeBetween(Window.unboundedPreceding, 0)).alias("est_to_date"),
    )


# Reference SQL (DuckDB): the exact heavy hitters, which the sketch must report.

HEAVY_HITTER_MOVIES_SQL = R.with_tables(
    """
SELECT movie_id, count(*) AS est_ratings FROM fact GROUP BY movie_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact)
""",
    fact=S.FACT_RATINGS_SQL,
)
