"""Distributions of rating values, per movie, per cohort and per user segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.operators.star import ADDITIONAL_SRC, PRIMARY_SRC


def movie_rating_histogram(fact: DataFrame) -> DataFrame:
    """Fact rows per movie and rating value."""
    return fact.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("rows"))


def rating_value_distribution(fact: DataFrame) -> DataFrame:
    """Fact rows per cohort and rating value, with each value's share of its cohort.

    The share's denominator is a window over the grouped rows of one cohort:
    one row per distinct rating value.
    """
    counts = fact.groupBy("src", "rating").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("src"))
    return counts.select("src", "rating", "rows", (F.col("rows") / total).alias("share"))


def movie_median_rating(fact: DataFrame) -> DataFrame:
    """Exact quartiles of each movie's ratings, interpolating between positions.

    ``percentile`` keeps a count per distinct value, and ratings take few
    values, so its partial aggregates stay small even for the most-rated movie.
    """
    q = F.percentile(F.col("rating"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (
        fact.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("total_ratings"), q.alias("q"))
        .select(
            "movie_id",
            "total_ratings",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("median"),
            F.col("q")[2].alias("p75"),
        )
    )


def is_half_star(c) -> F.Column:
    """Whether a rating is one of 0.5, 1.0, ..., 5.0."""
    doubled = c * 2
    return (doubled == F.floor(doubled)) & doubled.between(1, 10)


def out_of_scale_ratings(fact: DataFrame) -> DataFrame:
    """Fact rows per cohort and rating value outside the half-star scale."""
    return (
        fact.filter(~is_half_star(F.col("rating")))
        .groupBy("src", "rating")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# Activity segments by a user's number of ratings: label, lowest count.
ACTIVITY_SEGMENTS = (("1", 1), ("2-9", 2), ("10-99", 10), ("100-999", 100), ("1000+", 1000))


def user_activity_segments(activity: DataFrame) -> DataFrame:
    """Users and their share of all ratings per activity segment.

    Every fact row belongs to exactly one user, so the segments' rating
    totals add up to all fact rows; the share divides by that sum, a window
    over at most five segment rows, with no second pass over the fact.
    """
    n = F.col("total_ratings")
    segment = F.lit(None).cast("string")
    for label, low in ACTIVITY_SEGMENTS:
        segment = F.when(n >= low, label).otherwise(segment)
    all_ratings = F.sum("ratings").over(Window.partitionBy())
    return (
        activity.groupBy(segment.alias("segment"))
        .agg(F.count(F.lit(1)).alias("users"), F.sum("total_ratings").alias("ratings"))
        .select("segment", "users", "ratings", (F.col("ratings") / all_ratings).alias("share_of_ratings"))
    )


def cohort_summary(fact: DataFrame) -> DataFrame:
    """Volume, users, movies, mean rating and time span per cohort."""
    return fact.groupBy("src").agg(
        F.count(F.lit(1)).alias("total_ratings"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.count_distinct("movie_id").alias("distinct_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min("rating_ts").alias("first_rating_ts"),
        F.max("rating_ts").alias("last_rating_ts"),
    )


def users_in_both_cohorts(fact: DataFrame) -> DataFrame:
    """Users with fact rows in both cohorts and their row count in each."""
    src = F.col("src")
    return (
        fact.groupBy("user_id")
        .agg(
            F.count(F.when(src == PRIMARY_SRC, 1)).alias("primary_ratings"),
            F.count(F.when(src == ADDITIONAL_SRC, 1)).alias("additional_ratings"),
        )
        .filter((F.col("primary_ratings") > 0) & (F.col("additional_ratings") > 0))
    )


# Reference SQL (DuckDB) over the raw tables, stating what the functions above return.

MOVIE_RATING_HISTOGRAM_SQL = R.with_tables(
    "SELECT movie_id, rating, count(*) AS rows FROM fact GROUP BY 1, 2", fact=S.FACT_RATINGS_SQL
)

RATING_VALUE_DISTRIBUTION_SQL = R.with_tables(
    """
SELECT src, rating, rows, rows / sum(rows) OVER (PARTITION BY src) AS share
FROM (SELECT src, rating, count(*) AS rows FROM fact GROUP BY 1, 2)
""",
    fact=S.FACT_RATINGS_SQL,
)

MOVIE_MEDIAN_RATING_SQL = R.with_tables(
    """
SELECT movie_id, count(*) AS total_ratings, quantile_cont(rating, 0.25) AS p25,
       quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS p75
FROM fact GROUP BY movie_id
""",
    fact=S.FACT_RATINGS_SQL,
)

OUT_OF_SCALE_RATINGS_SQL = R.with_tables(
    """
SELECT src, rating, count(*) AS rows FROM fact
WHERE NOT (rating * 2 = floor(rating * 2) AND rating * 2 BETWEEN 1 AND 10)
GROUP BY 1, 2
""",
    fact=S.FACT_RATINGS_SQL,
)

USER_ACTIVITY_SEGMENTS_SQL = R.with_tables(
    """
SELECT segment, count(*) AS users, sum(n)::BIGINT AS ratings,
       sum(n) / (SELECT count(*) FROM fact) AS share_of_ratings
FROM (SELECT count(*) AS n,
             CASE WHEN count(*) >= 1000 THEN '1000+' WHEN count(*) >= 100 THEN '100-999'
                  WHEN count(*) >= 10 THEN '10-99' WHEN count(*) >= 2 THEN '2-9' ELSE '1' END AS segment
      FROM fact GROUP BY user_id)
GROUP BY segment
""",
    fact=S.FACT_RATINGS_SQL,
)

COHORT_SUMMARY_SQL = R.with_tables(
    """
SELECT src, count(*) AS total_ratings, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT movie_id) AS distinct_movies, avg(rating) AS avg_rating,
       min(rating_ts) AS first_rating_ts, max(rating_ts) AS last_rating_ts
FROM fact GROUP BY src
""",
    fact=S.FACT_RATINGS_SQL,
)

USERS_IN_BOTH_COHORTS_SQL = R.with_tables(
    f"""
SELECT user_id, count(*) FILTER (WHERE src = '{PRIMARY_SRC}') AS primary_ratings,
       count(*) FILTER (WHERE src = '{ADDITIONAL_SRC}') AS additional_ratings
FROM fact GROUP BY user_id
HAVING count(*) FILTER (WHERE src = '{PRIMARY_SRC}') > 0 AND count(*) FILTER (WHERE src = '{ADDITIONAL_SRC}') > 0
""",
    fact=S.FACT_RATINGS_SQL,
)
