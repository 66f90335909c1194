"""The seven published views and the most-rated chart.

Each function maps the star schema (``fact_ratings`` and ``dim_movies``) or
another view to a lazy DataFrame. Thresholds are parameters with the
published defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.operators.joins import join_catalog

KPI_KEYS = ("movie_id", "title", "genres", "release_year")
MOVIE_SCATTER_COLUMNS = KPI_KEYS + ("total_ratings", "avg_rating")


def movie_totals(fact: DataFrame) -> DataFrame:
    """One row per rated movie: count ``n``, mean, sum of squared deviations, first and last time."""
    return fact.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("rating").alias("mean"),
        (F.var_pop("rating") * F.count(F.lit(1))).alias("squares"),
        F.min("rating_ts").alias("first_ts"),
        F.max("rating_ts").alias("last_ts"),
    )


def movies_kpi(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Per rated movie: count, mean, sample deviation, first and last time.

    Every fact row pairs with every catalog row of its id, or with NULL
    attributes when none matches, and rows group on id, title, genres and
    year. So an identically repeated catalog row counts each rating twice,
    and ratings of unknown movies form a row with NULL attributes. The
    ratings are totalled per movie first; only the totals meet the catalog.
    """
    catalog = dim.groupBy(*KPI_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.coalesce("copies", F.lit(1))
    pairs = F.col("total_ratings")
    return (
        join_catalog(movie_totals(fact), catalog, "left")
        .withColumn("total_ratings", F.col("n") * copies)
        .select(
            *KPI_KEYS,
            "total_ratings",
            F.col("mean").alias("avg_rating"),
            F.when(pairs > 1, F.sqrt(F.col("squares") * copies / (pairs - 1))).alias("std_rating"),
            F.col("first_ts").alias("first_rating_ts"),
            F.col("last_ts").alias("last_rating_ts"),
        )
    )


def top_movies(kpi: DataFrame, min_ratings: int = 20, k: int = 10) -> DataFrame:
    """The ``k`` best-rated movies with enough ratings and a mean in 0 to 5.

    Filters on the unrounded mean, ranks on the mean rounded to two places,
    then by count, id and title. ``orderBy`` next to ``limit`` plans as a
    per-partition top-k merged once, not a global sort.
    """
    return (
        kpi.filter((F.col("total_ratings") >= min_ratings) & F.col("avg_rating").between(0, 5))
        .select(*KPI_KEYS, "total_ratings", C.round2("avg_rating").alias("avg_rating"))
        .orderBy(
            F.desc("avg_rating"),
            F.desc("total_ratings"),
            F.asc("movie_id"),
            F.asc_nulls_first("title"),
        )
        .limit(k)
    )


def catalog_genres(dim: DataFrame) -> DataFrame:
    """One row per catalog row and genre token (``movie_id, genre``).

    Exploding the small catalog before the join splits each genre list once
    instead of once per rating.
    """
    return dim.select("movie_id", F.explode(C.genre_tokens("genres")).alias("genre"))


def genre_ratings(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows paired with each genre token of each matching catalog row."""
    return join_catalog(fact, catalog_genres(dim), "inner")


def genre_performance(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Count, mean and sample deviation of ratings per genre token.

    The ratings are totalled per movie first; only the totals meet the genres.
    """
    total, mean = F.col("total_ratings"), F.col("avg_rating")
    squares = F.greatest(F.col("squares") + F.col("mean_squares") - total * mean * mean, F.lit(0.0))
    return (
        join_catalog(movie_totals(fact), catalog_genres(dim), "inner")
        .groupBy("genre")
        .agg(
            F.sum("n").alias("total_ratings"),
            (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("avg_rating"),
            F.sum("squares").alias("squares"),
            F.sum(F.col("n") * F.col("mean") * F.col("mean")).alias("mean_squares"),
        )
        .select("genre", total, mean, F.when(total > 1, F.sqrt(squares / (total - 1))).alias("std_rating"))
        .orderBy(F.desc("total_ratings"), F.desc("avg_rating"))
    )


def month_name_of_number(month: str = "month_number"):
    return F.date_format(F.make_date(F.lit(2000), F.col(month).cast("int"), F.lit(1)), "MMM")


def ratings_heatmap(fact: DataFrame) -> DataFrame:
    """Ratings per calendar month in long form; months without ratings are absent."""
    return (
        fact.groupBy(
            C.year_of("rating_ts").alias("year"), C.month_of("rating_ts").alias("month_number")
        )
        .agg(F.count(F.lit(1)).alias("total_ratings"))
        .select("year", "month_number", month_name_of_number().alias("month_name"), "total_ratings")
        .orderBy("year", "month_number")
    )


def popularity_vs_quality(kpi: DataFrame, min_ratings: int = 50) -> DataFrame:
    """Well-sampled movies with a mean in 1 to 5, unrounded and unsorted."""
    return kpi.filter(
        (F.col("total_ratings") >= min_ratings) & F.col("avg_rating").between(1, 5)
    ).select(*MOVIE_SCATTER_COLUMNS)


def user_activity(fact: DataFrame) -> DataFrame:
    """Per user: volume, distinct movies, mean, deviation, first and last activity."""
    return (
        fact.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("total_ratings"),
            F.count_distinct("movie_id").alias("distinct_movies_rated"),
            F.avg("rating").alias("avg_rating"),
            F.stddev_samp("rating").alias("std_rating"),
            F.min("rating_ts").alias("first_activity_ts"),
            F.max("rating_ts").alias("last_activity_ts"),
        )
        .orderBy(F.desc("total_ratings"), F.desc("avg_rating"))
    )


BELIEF_ANALYSIS_COLUMNS = (
    "user_id",
    "movie_id",
    "title",
    "genres",
    "release_year",
    "actual_rating",
    "user_predicted_rating",
    "system_predicted_rating",
    "user_certainty",
    "user_prediction_error",
    "system_prediction_error",
    "more_accurate",
    "surprise_type",
    "recorded_at",
)


def seen_and_rated_beliefs(raw_beliefs: DataFrame) -> DataFrame:
    """Belief rows marked seen by exactly ``'1'`` whose actual rating parses, typed once.

    The raw-text test reaches the scan as a pushed filter; the parsed-rating
    test is applied inside the typing projection (see ``star.rows_where``).
    """
    typed = raw_beliefs.filter(F.col("isSeen") == "1").select(
        C.safe_long("userId").alias("user_id"),
        C.safe_long("movieId").alias("movie_id"),
        C.safe_double("userElicitRating").alias("actual_rating"),
        C.safe_double("userPredictRating").alias("user_predicted_rating"),
        C.safe_double("systemPredictRating").alias("system_predicted_rating"),
        C.safe_long("userCertainty").alias("user_certainty"),
        C.epoch_seconds_ts("tstamp").alias("recorded_at"),
        C.safe_long("month_idx").alias("month_idx"),
        C.safe_long("source").alias("source"),
    )
    return S.rows_where(typed, F.col("actual_rating").isNotNull(), [F.col(c) for c in typed.columns])


def label_beliefs(paired: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Errors and labels comparing the user's and the system's predictions."""
    user, system, actual = "user_predicted_rating", "system_predicted_rating", "actual_rating"
    return paired.select(
        *BELIEF_ANALYSIS_COLUMNS[:9],
        C.round2(C.abs_error(user, actual)).alias("user_prediction_error"),
        C.round2(C.abs_error(system, actual)).alias("system_prediction_error"),
        C.more_accurate(user, system, actual).alias("more_accurate"),
        C.surprise_type(user, actual).alias("surprise_type"),
        "recorded_at",
        *extra,
    )


def belief_analysis(
    raw_beliefs: DataFrame, dim: DataFrame, extra: tuple[str, ...] = ()
) -> DataFrame:
    """For each seen and rated belief record of a catalog movie, compare predictions.

    Rows pair with every catalog row of their movie; unmatched rows drop and
    repeated rows stay. ``recorded_at`` reads epoch seconds only.
    ``extra`` keeps further parsed belief columns (``month_idx``, ``source``).
    """
    catalog = dim.select("movie_id", "title", "genres", "release_year")
    paired = join_catalog(seen_and_rated_beliefs(raw_beliefs), catalog, "inner")
    return label_beliefs(paired, extra)


def most_rated_movies(kpi: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the most ratings, ties by id then title."""
    return (
        kpi.select(*KPI_KEYS, "total_ratings")
        .orderBy(F.desc("total_ratings"), F.asc("movie_id"), F.asc_nulls_first("title"))
        .limit(k)
    )


# Reference SQL (DuckDB) over the raw tables, stating what the views return.

_STAR = {"fact": S.FACT_RATINGS_SQL, "dim": S.DIM_MOVIES_SQL}

MOVIES_KPI_SQL = R.with_tables(
    """
SELECT f.movie_id, d.title, d.genres, d.release_year,
       count(*) AS total_ratings, avg(f.rating) AS avg_rating, stddev_samp(f.rating) AS std_rating,
       min(f.rating_ts) AS first_rating_ts, max(f.rating_ts) AS last_rating_ts
FROM fact f LEFT JOIN dim d ON f.movie_id = d.movie_id
GROUP BY f.movie_id, d.title, d.genres, d.release_year
""",
    **_STAR,
)

TOP_MOVIES_SQL = R.with_tables(
    f"""
SELECT movie_id, title, genres, release_year, total_ratings, {R.sql_round2("avg_rating")} AS avg_rating
FROM kpi
WHERE total_ratings >= 20 AND avg_rating BETWEEN 0 AND 5
ORDER BY {R.sql_round2("avg_rating")} DESC, total_ratings DESC, movie_id ASC, title ASC NULLS FIRST
LIMIT 10
""",
    kpi=MOVIES_KPI_SQL,
)

GENRE_PERFORMANCE_SQL = R.with_tables(
    f"""
SELECT genre, count(*) AS total_ratings, avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating
FROM (SELECT f.rating, unnest({R.sql_genre_tokens("d.genres")}) AS genre
      FROM fact f JOIN dim d ON f.movie_id = d.movie_id)
GROUP BY genre
ORDER BY total_ratings DESC, avg_rating DESC
""",
    **_STAR,
)

RATINGS_HEATMAP_SQL = R.with_tables(
    """
SELECT year(rating_ts)::BIGINT AS year, month(rating_ts)::BIGINT AS month_number,
       strftime(min(rating_ts), '%b') AS month_name, count(*) AS total_ratings
FROM fact
GROUP BY 1, 2
ORDER BY 1, 2
""",
    fact=S.FACT_RATINGS_SQL,
)

POPULARITY_VS_QUALITY_SQL = R.with_tables(
    """
SELECT movie_id, title, genres, release_year, total_ratings, avg_rating
FROM kpi WHERE total_ratings >= 50 AND avg_rating BETWEEN 1 AND 5
""",
    kpi=MOVIES_KPI_SQL,
)

USER_ACTIVITY_SQL = R.with_tables(
    """
SELECT user_id, count(*) AS total_ratings, count(DISTINCT movie_id) AS distinct_movies_rated,
       avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
       min(rating_ts) AS first_activity_ts, max(rating_ts) AS last_activity_ts
FROM fact
GROUP BY user_id
ORDER BY total_ratings DESC, avg_rating DESC
""",
    fact=S.FACT_RATINGS_SQL,
)

def _belief_analysis_sql(extra: str = "") -> str:
    return f"""
WITH dim AS ({S.DIM_MOVIES_SQL}),
b AS (
  SELECT {R.sql_long("userId")} AS user_id,
         {R.sql_long("movieId")} AS movie_id,
         {R.sql_double("userElicitRating")} AS actual_rating,
         {R.sql_double("userPredictRating")} AS user_predicted_rating,
         {R.sql_double("systemPredictRating")} AS system_predicted_rating,
         {R.sql_long("userCertainty")} AS user_certainty,
         {R.sql_epoch_ts("tstamp")} AS recorded_at,
         {R.sql_long("month_idx")} AS month_idx,
         {R.sql_long("source")} AS source
  FROM raw_belief_data WHERE isSeen = '1'
)
SELECT b.user_id, d.movie_id, d.title, d.genres, d.release_year,
       b.actual_rating, b.user_predicted_rating, b.system_predicted_rating, b.user_certainty,
       {R.sql_round2("abs(b.user_predicted_rating - b.actual_rating)")} AS user_prediction_error,
       {R.sql_round2("abs(b.system_predicted_rating - b.actual_rating)")} AS system_prediction_error,
       {R.sql_more_accurate("b.user_predicted_rating", "b.system_predicted_rating", "b.actual_rating")}
         AS more_accurate,
       {R.sql_surprise_type("b.user_predicted_rating", "b.actual_rating")} AS surprise_type,
       b.recorded_at{extra}
FROM b JOIN dim d ON d.movie_id = b.movie_id
WHERE b.actual_rating IS NOT NULL
"""


BELIEF_ANALYSIS_SQL = _belief_analysis_sql()
BELIEF_ANALYSIS_WITH_STUDY_SQL = _belief_analysis_sql(", b.month_idx, b.source")

MOST_RATED_MOVIES_SQL = R.with_tables(
    """
SELECT movie_id, title, genres, release_year, total_ratings
FROM kpi
ORDER BY total_ratings DESC, movie_id ASC, title ASC NULLS FIRST
LIMIT 10
""",
    kpi=MOVIES_KPI_SQL,
)
