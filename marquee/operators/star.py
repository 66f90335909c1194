"""The star schema: the movie dimension, the rating fact and typed side tables.

All of these are narrow plans (scan, project, filter, union) with no shuffle,
so they scale with the number of input files and fuse into one code-generated
stage per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions import reference_columns as R

# Cohort labels of the two rating sources, in the ``src`` column.
PRIMARY_SRC = "user_rating_history"
ADDITIONAL_SRC = "additional_users"

FACT_COLUMNS = ("user_id", "movie_id", "rating", "rating_ts", "src")
DIM_COLUMNS = ("movie_id", "title", "release_year", "genres")


def dim_movies(raw_movies: DataFrame) -> DataFrame:
    """Type the raw catalog into ``movie_id, title, release_year, genres``.

    Rows whose raw id is NULL or empty are dropped; an id that does not parse
    stays as a NULL ``movie_id``. The title loses one trailing ``(dddd)``
    while the year comes from the first ``(dddd)``; both read the raw title.
    Repeated rows all stay.
    """
    m = F.col("movieId")
    return raw_movies.filter(m.isNotNull() & (m != "")).select(
        C.safe_long(m).alias("movie_id"),
        C.strip_year("title").alias("title"),
        C.release_year("title").alias("release_year"),
        F.col("genres").alias("genres"),
    )


def union_sources(cohorts: dict[str, DataFrame]) -> DataFrame:
    """``UNION ALL`` of raw rating tables, each tagged with its label in ``src``."""
    parts = [df.withColumn("src", F.lit(label)) for label, df in cohorts.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rows_where(typed: DataFrame, condition: F.Column, columns: list[F.Column]) -> DataFrame:
    """The ``columns`` of the rows of ``typed`` where ``condition`` holds, in one projection.

    Each input row becomes zero or one output row inside a single projection,
    so every parsed field is computed once per row. A filter on parsed
    columns would be placed by the optimizer below the projection that
    computes them, parsing every field twice (and ahead of any spreading
    exchange, in the scan's own tasks).
    """
    kept = F.explode(F.when(condition, F.array(F.struct(*columns))))
    return typed.select(kept.alias("row")).select("row.*")


def typed_ratings(raw_ratings: DataFrame) -> DataFrame:
    """Typed columns of tagged raw rating rows, next to the raw text.

    The parsed rating is ``rating_value`` here, since ``rating`` holds the text.
    """
    return raw_ratings.select(
        "*",
        C.safe_long("userId").alias("user_id"),
        C.safe_long("movieId").alias("movie_id"),
        C.safe_double("rating").alias("rating_value"),
        C.event_ts("tstamp").alias("rating_ts"),
    )


def both_cohorts(raw_primary: DataFrame, raw_additional: DataFrame) -> DataFrame:
    return union_sources({PRIMARY_SRC: raw_primary, ADDITIONAL_SRC: raw_additional})


def fact_ratings(raw_primary: DataFrame, raw_additional: DataFrame) -> DataFrame:
    """One fact row per raw rating row whose user, movie, rating and time all parse.

    Ratings are not range-checked and nothing is deduplicated: repeats and
    re-ratings all stay.
    """
    typed = typed_ratings(both_cohorts(raw_primary, raw_additional))
    required = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    required &= F.col("rating_value").isNotNull() & F.col("rating_ts").isNotNull()
    return rows_where(
        typed,
        required,
        [F.col("user_id"), F.col("movie_id"), F.col("rating_value").alias("rating"), F.col("rating_ts"), F.col("src")],
    )


def fact_rejects(raw_primary: DataFrame, raw_additional: DataFrame) -> DataFrame:
    """The raw rating rows ``fact_ratings`` drops, with the first failed field.

    Together with the fact they account for every raw row of each cohort.
    """
    typed = typed_ratings(both_cohorts(raw_primary, raw_additional))
    reason = (
        F.when(F.col("user_id").isNull(), "bad_user_id")
        .when(F.col("movie_id").isNull(), "bad_movie_id")
        .when(F.col("rating_value").isNull(), "bad_rating")
        .when(F.col("rating_ts").isNull(), "bad_timestamp")
    )
    columns = [F.col(c) for c in ("src", "userId", "movieId", "rating", "tstamp")]
    return rows_where(typed, reason.isNotNull(), columns + [reason.alias("reason")])


def belief_data_typed(raw_beliefs: DataFrame) -> DataFrame:
    """Every belief record, seen or not, with parsed codes, ratings and times."""
    is_seen = C.safe_long("isSeen")
    return raw_beliefs.select(
        C.safe_long("userId").alias("user_id"),
        C.safe_long("movieId").alias("movie_id"),
        F.when(is_seen.isin(-1, 0, 1), is_seen).alias("is_seen"),
        C.blank_to_null("watchDate").alias("watch_date"),
        C.safe_double("userElicitRating").alias("actual_rating"),
        C.safe_double("userPredictRating").alias("user_predicted_rating"),
        C.safe_long("userCertainty").alias("user_certainty"),
        C.event_ts("tstamp").alias("recorded_at"),
        C.safe_long("month_idx").alias("month_idx"),
        C.safe_long("source").alias("source"),
        C.safe_double("systemPredictRating").alias("system_predicted_rating"),
    )


def recommendation_history_typed(raw_recommendations: DataFrame) -> DataFrame:
    """Every recommendation row typed; rows sharing user and time form one list."""
    return raw_recommendations.select(
        C.safe_long("userId").alias("user_id"),
        C.event_ts("tstamp").alias("shown_at"),
        C.safe_long("movieId").alias("movie_id"),
        C.safe_double("predictedRating").alias("predicted_rating"),
    )


def elicitation_set_typed(raw_elicitation: DataFrame) -> DataFrame:
    """Every elicitation row typed, with the selection group's name."""
    source = C.safe_long("source")
    return raw_elicitation.select(
        C.safe_long("movieId").alias("movie_id"),
        C.safe_long("month_idx").alias("month_idx"),
        source.alias("source"),
        C.source_name(source).alias("source_name"),
        C.event_ts("tstamp").alias("presented_at"),
    )


# Reference SQL (DuckDB) over the raw tables registered under their names,
# stating what the functions above return; the tests compare the two.

DIM_MOVIES_SQL = f"""
SELECT {R.sql_long("movieId")} AS movie_id,
       {R.sql_strip_year("title")} AS title,
       {R.sql_release_year("title")} AS release_year,
       genres
FROM raw_movies
WHERE movieId IS NOT NULL AND movieId <> ''
"""

TYPED_RATINGS_SQL = f"""
SELECT *,
       {R.sql_long("userId")} AS user_id,
       {R.sql_long("movieId")} AS movie_id,
       {R.sql_double("rating")} AS rating_value,
       {R.sql_event_ts("tstamp")} AS rating_ts
FROM (
  SELECT userId, movieId, rating, tstamp, '{PRIMARY_SRC}' AS src FROM raw_user_rating_history
  UNION ALL
  SELECT userId, movieId, rating, tstamp, '{ADDITIONAL_SRC}' AS src FROM raw_ratings_for_additional_users
)
"""

FACT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating_value AS rating, rating_ts, src
FROM ({TYPED_RATINGS_SQL})
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating_value IS NOT NULL AND rating_ts IS NOT NULL
"""

FACT_REJECTS_SQL = f"""
SELECT src, userId, movieId, rating, tstamp,
       CASE WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN movie_id IS NULL THEN 'bad_movie_id'
            WHEN rating_value IS NULL THEN 'bad_rating'
            ELSE 'bad_timestamp' END AS reason
FROM ({TYPED_RATINGS_SQL})
WHERE user_id IS NULL OR movie_id IS NULL OR rating_value IS NULL OR rating_ts IS NULL
"""

BELIEF_DATA_TYPED_SQL = f"""
SELECT {R.sql_long("userId")} AS user_id,
       {R.sql_long("movieId")} AS movie_id,
       CASE WHEN {R.sql_long("isSeen")} IN (-1, 0, 1) THEN {R.sql_long("isSeen")} END AS is_seen,
       {R.sql_blank_to_null("watchDate")} AS watch_date,
       {R.sql_double("userElicitRating")} AS actual_rating,
       {R.sql_double("userPredictRating")} AS user_predicted_rating,
       {R.sql_long("userCertainty")} AS user_certainty,
       {R.sql_event_ts("tstamp")} AS recorded_at,
       {R.sql_long("month_idx")} AS month_idx,
       {R.sql_long("source")} AS source,
       {R.sql_double("systemPredictRating")} AS system_predicted_rating
FROM raw_belief_data
"""

RECOMMENDATION_HISTORY_TYPED_SQL = f"""
SELECT {R.sql_long("userId")} AS user_id,
       {R.sql_event_ts("tstamp")} AS shown_at,
       {R.sql_long("movieId")} AS movie_id,
       {R.sql_double("predictedRating")} AS predicted_rating
FROM raw_user_recommendation_history
"""

ELICITATION_SET_TYPED_SQL = f"""
SELECT {R.sql_long("movieId")} AS movie_id,
       {R.sql_long("month_idx")} AS month_idx,
       {R.sql_long("source")} AS source,
       CASE {R.sql_long("source")} {" ".join(f"WHEN {k} THEN '{v}'" for k, v in C.SOURCE_NAMES.items())} END
         AS source_name,
       {R.sql_event_ts("tstamp")} AS presented_at
FROM raw_movie_elicitation_set
"""

# The fact, dimension and typed side tables as common table expressions.
STAR_CTES = {
    "fact": FACT_RATINGS_SQL,
    "dim": DIM_MOVIES_SQL,
}
