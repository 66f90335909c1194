"""The star schema under lasting names, for any later session to query.

Raw tables are registered where they lie, the star tables where the store wrote
them, and the seven views as SQL over both. Names last as long as the session's
catalog: with Hive's metastore (``spark.sql.catalogImplementation=hive``) across
applications, with Spark's in-memory catalog until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.functions.columns import DECIMAL_CHARS, MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from marquee.operators import star as S
from marquee.sources.raw import CSV_OPTIONS, RAW_COLUMNS, RawTables, raw_schema
from marquee.sources.tables import DATA, TableStore

_TOTALS = """totals AS (
  SELECT movie_id, count(*) AS n, avg(rating) AS mean, var_pop(rating) * count(*) AS squares,
         min(rating_ts) AS first_ts, max(rating_ts) AS last_ts
  FROM {db}.fact_ratings GROUP BY movie_id
)"""


def _number(column: str) -> str:
    """Decimal text as a double, else NULL."""
    return f"CASE WHEN translate({column}, '{DECIMAL_CHARS}', '') = '' THEN try_cast({column} AS DOUBLE) END"


# Each view's query (Spark SQL), in build order; {db} is the database that holds all names.
VIEWS = {
    "vw_movies_kpi": f"""
WITH {_TOTALS},
entries AS (
  SELECT movie_id, title, genres, release_year, count(*) AS copies
  FROM {{db}}.dim_movies GROUP BY movie_id, title, genres, release_year
),
paired AS (
  SELECT t.*, title, genres, release_year, coalesce(copies, 1) AS copies, n * coalesce(copies, 1) AS total_ratings
  FROM totals t LEFT JOIN entries e ON e.movie_id = t.movie_id
)
SELECT movie_id, title, genres, release_year, total_ratings, mean AS avg_rating,
       CASE WHEN total_ratings > 1 THEN sqrt(squares * copies / (total_ratings - 1)) END AS std_rating,
       first_ts AS first_rating_ts, last_ts AS last_rating_ts
FROM paired""",
    "vw_top_movies": """
SELECT movie_id, title, genres, release_year, total_ratings, round(avg_rating * 100) / 100 AS avg_rating
FROM {db}.vw_movies_kpi WHERE total_ratings >= 20 AND avg_rating BETWEEN 0 AND 5
ORDER BY 6 DESC, total_ratings DESC, movie_id, title NULLS FIRST LIMIT 10""",
    "vw_genre_performance": f"""
WITH {_TOTALS},
listed AS (
  SELECT movie_id, explode(filter(split(coalesce(genres, ''), '[|]'), g -> g NOT IN ('', '(no genres listed)'))) AS genre
  FROM {{db}}.dim_movies
),
sums AS (
  SELECT genre, sum(n) AS total_ratings, sum(n * mean) / sum(n) AS avg_rating,
         sum(squares) AS within, sum(n * mean * mean) AS mean_squares
  FROM totals JOIN listed USING (movie_id) GROUP BY genre
)
SELECT genre, total_ratings, avg_rating,
       CASE WHEN total_ratings > 1 THEN
         sqrt(greatest(within + mean_squares - total_ratings * avg_rating * avg_rating, 0D) / (total_ratings - 1))
       END AS std_rating
FROM sums ORDER BY total_ratings DESC, avg_rating DESC""",
    "vw_ratings_heatmap": """
WITH months AS (
  SELECT trunc(rating_ts, 'MM') AS month, count(*) AS total_ratings FROM {db}.fact_ratings GROUP BY 1
)
SELECT CAST(year(month) AS BIGINT) AS year, CAST(month(month) AS BIGINT) AS month_number,
       date_format(month, 'MMM') AS month_name, total_ratings
FROM months ORDER BY month""",
    "vw_scatter_popularity_vs_quality": """
SELECT movie_id, title, genres, release_year, total_ratings, avg_rating
FROM {db}.vw_movies_kpi WHERE total_ratings >= 50 AND avg_rating BETWEEN 1 AND 5""",
    "vw_user_activity": """
SELECT user_id, count(*) AS total_ratings, count(DISTINCT movie_id) AS distinct_movies_rated,
       avg(rating) AS avg_rating, stddev_samp(rating) AS std_rating,
       min(rating_ts) AS first_activity_ts, max(rating_ts) AS last_activity_ts
FROM {db}.fact_ratings GROUP BY user_id ORDER BY total_ratings DESC, avg_rating DESC""",
    "vw_belief_analysis": f"""
WITH answers AS (
  SELECT try_cast(userId AS BIGINT) AS user_id, try_cast(movieId AS BIGINT) AS movie_id,
         {_number("userElicitRating")} AS actual, {_number("userPredictRating")} AS by_user,
         {_number("systemPredictRating")} AS by_system, try_cast(userCertainty AS BIGINT) AS user_certainty,
         try_cast(tstamp AS BIGINT) AS seconds
  FROM {{db}}.raw_belief_data WHERE isSeen = '1'
),
errors AS (SELECT *, abs(by_user - actual) AS user_error, abs(by_system - actual) AS system_error FROM answers)
SELECT user_id, movie_id, title, genres, release_year, actual AS actual_rating, by_user AS user_predicted_rating,
       by_system AS system_predicted_rating, user_certainty,
       round(user_error * 100) / 100 AS user_prediction_error, round(system_error * 100) / 100 AS system_prediction_error,
       CASE WHEN by_user IS NULL THEN 'no_user_prediction' WHEN by_system IS NULL THEN 'no_system_prediction'
            WHEN user_error < system_error THEN 'user' WHEN user_error = system_error THEN 'tie' ELSE 'system'
       END AS more_accurate,
       CASE WHEN by_user < actual THEN 'positive_surprise' WHEN by_user > actual THEN 'disappointment'
            WHEN by_user = actual THEN 'as_expected' END AS surprise_type,
       CASE WHEN seconds BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} THEN timestamp_seconds(seconds)
       END AS recorded_at
FROM errors JOIN {{db}}.dim_movies USING (movie_id) WHERE actual IS NOT NULL""",
}


def _register(spark: SparkSession, name: str, path: str, fmt: str, **create) -> None:
    """Point the table ``name`` to the files at ``path``. No files are copied or deleted."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path, fmt, **create)


def publish(spark: SparkSession, raw: RawTables, store: TableStore, database: str = "marquee") -> dict[str, str]:
    """Rebuild the star tables and publish all fifteen names in ``database``; returns each name's kind.

    A missing raw table is an error, before anything is published. Publishing
    again points the same names to the new tables. A database keeps to one
    format of raw tables.
    """
    session.configure(spark)
    tables = {name: raw.table(name) for name in RAW_COLUMNS}
    built = {
        "dim_movies": S.dim_movies(tables["raw_movies"]),
        "fact_ratings": S.fact_ratings(
            tables["raw_user_rating_history"], tables["raw_ratings_for_additional_users"]
        ),
    }
    stored = {name: f"{store.replace_version(name, df)}/{DATA}" for name, df in built.items()}
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    options = CSV_OPTIONS if raw.fmt == "csv" else {}
    for name in tables:
        _register(spark, f"{database}.{name}", raw.path(name), raw.fmt, schema=raw_schema(name), **options)
    for name, path in stored.items():
        _register(spark, f"{database}.{name}", path, "parquet", schema=built[name].schema)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(db=database)}")
    return dict.fromkeys(tables, "external") | dict.fromkeys(stored, "table") | dict.fromkeys(VIEWS, "view")


def column_fill(table: DataFrame) -> list[tuple]:
    """Position, name, type, row count and filled rows (neither NULL nor empty text) of each column."""
    filled = [F.count(F.when(F.col(f"`{c}`").cast("string") != "", 1)) for c in table.columns]
    rows, *counts = table.agg(F.count(F.lit(1)), *filled).first()
    return [(i, name, kind, rows, n) for i, ((name, kind), n) in enumerate(zip(table.dtypes, counts, strict=True), 1)]


def publish_star_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the folder's tables and views, and describe every column as a new session reads it by name."""
    database = "marquee"
    kinds = publish(spark, RawTables(spark, raw_dir), TableStore.for_input(spark, raw_dir), database)
    later = session.configure(spark.newSession())
    report = [(name, kind, *c) for name, kind in kinds.items() for c in column_fill(later.table(f"{database}.{name}"))]
    return spark.createDataFrame(
        report,
        "object_name string, kind string, position int, column_name string, column_type string, rows long, filled long",
    )
