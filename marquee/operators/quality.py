"""Data-quality reports: raw profiles, time formats, duplicates and orphans."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import columns as C
from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.operators.joins import bounded_broadcast
from marquee.operators.star import FACT_COLUMNS, both_cohorts
from marquee.sources.raw import RAW_COLUMNS


def profile_columns(table_name: str, raw: DataFrame) -> DataFrame:
    """Rows, NULLs, blanks and distinct values of every column of one table.

    The table is unpivoted to (column, value) and counted per distinct value
    first, so the per-column figures come from one partially aggregated
    shuffle instead of one distinct aggregate per column.
    """
    cols = raw.columns
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
        ).alias("cell")
    ).select("cell.column_name", "cell.value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A zero for each column, so that those of an empty table are reported too.
    names = raw.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    zeros = names.select("column_name", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    per_value = per_value.unionByName(zeros)
    return per_value.groupBy("column_name").agg(
        F.lit(table_name).alias("table_name"),
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("value") == "", F.col("n"))), F.lit(0)).alias("blanks"),
        F.count("value").alias("distinct_values"),
    )


def raw_table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Profile of every column of every raw table, in one union of plans."""
    parts = [profile_columns(name, df) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "table_name",
        "column_name",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        F.col("blanks").cast("long"),
        F.col("distinct_values").cast("long"),
    )


def time_text_form(c) -> F.Column:
    """The form of a time text: blank, epoch seconds, other integer, date-time or other."""
    c = F.col(c) if isinstance(c, str) else c
    return (
        F.when(c.isNull() | (c == ""), "blank")
        .when(C.epoch_seconds_ts(c).isNotNull(), "epoch_seconds")
        .when(c.rlike(C.INTEGER_TEXT), "epoch_out_of_range")
        .when(C.datetime_text_ts(c).isNotNull(), "datetime_text")
        .otherwise("other")
    )


def rating_timestamp_formats(raw_primary: DataFrame, raw_additional: DataFrame) -> DataFrame:
    """Raw rating rows per cohort and form of their time text."""
    return (
        both_cohorts(raw_primary, raw_additional)
        .groupBy("src", time_text_form("tstamp").alias("form"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def exact_duplicate_ratings(fact: DataFrame) -> DataFrame:
    """Fact rows identical in every column that occur more than once."""
    return (
        fact.groupBy(*FACT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
    )


def dedup_fact_ratings(fact: DataFrame) -> DataFrame:
    """The fact with exact repeats collapsed; re-ratings and cohorts stay apart."""
    return fact.dropDuplicates(list(FACT_COLUMNS))


def duplicate_movie_ids(dim: DataFrame) -> DataFrame:
    """Catalog ids listed more than once, with row and distinct title counts."""
    return (
        dim.filter(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("dim_rows"), F.count_distinct("title").alias("distinct_titles"))
        .filter(F.col("dim_rows") >= 2)
    )


def normalize_title_text(title: str | None) -> str | None:
    """NFKC form, full case folding, white space runs collapsed and ends trimmed."""
    if title is None:
        return None
    folded = unicodedata.normalize("NFKC", title).casefold()
    return " ".join(folded.split())


@F.pandas_udf(T.StringType())
def normalize_title(titles: pd.Series) -> pd.Series:
    """Vectorized ``normalize_title_text`` over an Arrow batch of titles."""
    return titles.map(normalize_title_text, na_action="ignore")


def near_duplicate_titles(dim: DataFrame) -> DataFrame:
    """Groups of distinct ids whose normalized title and release year agree.

    Only the catalog passes through Python, one Arrow batch at a time; the
    grouping runs in Spark. A group's id list is bounded by the catalog.
    """
    return (
        dim.filter(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
        .select("movie_id", "release_year", normalize_title("title").alias("norm_title"))
        .groupBy("norm_title", "release_year")
        .agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
        .withColumn("n_ids", F.size("movie_ids").cast("long"))
        .filter(F.col("n_ids") >= 2)
        .select("norm_title", "release_year", "movie_ids", "n_ids")
    )


#: Characters at a title's start whose deletions are compared, and how far titles may differ.
TITLE_START, TITLE_EDITS = 16, 2


def deletions(text: Column) -> Column:
    """All strings that ``text`` becomes without none, one or two of its characters."""
    size = F.length(text)
    without = lambda t, i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t)))
    places = lambda n: F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    one = F.transform(places(size), lambda i: without(text, i))
    # The second one is deleted behind the first, so that no pair is made twice.
    two = F.transform(
        places(size),
        lambda i: F.transform(
            F.filter(places(size - 1), lambda j: j >= i), lambda j: without(without(text, i), j)
        ),
    )
    return F.array_distinct(F.concat(F.array(text), one, F.flatten(two)))


def misspelt_titles(dim: DataFrame) -> DataFrame:
    """Pairs of normalized titles of the same year that one or two characters tell apart.

    Two such titles become equal when up to two characters of each are deleted, and so do
    their starts. Only titles that share such a shortened start are compared in full.
    """
    titles = (
        dim.filter(F.col("movie_id").isNotNull() & F.col("title").isNotNull())
        .select("movie_id", "release_year", normalize_title("title").alias("title"))
        .groupBy("release_year", "title")
        .agg(F.array_sort(F.collect_set("movie_id")).alias("movie_ids"))
    )
    shortened = titles.select(
        F.coalesce("release_year", F.lit(-1)).alias("year"),
        "title",
        F.explode(F.transform(deletions(F.substring("title", 1, TITLE_START)), lambda s: F.xxhash64(s))).alias("start"),
    )
    a, b = (shortened.withColumnRenamed("title", f"title_{side}") for side in "ab")
    close = F.abs(F.length("title_a") - F.length("title_b")) <= TITLE_EDITS
    pairs = (
        a.join(b, ["year", "start"])
        .where((F.col("title_a") < F.col("title_b")) & close)
        .select("year", "title_a", "title_b")
        .distinct()
        .withColumn("edits", F.levenshtein("title_a", "title_b", TITLE_EDITS))
        .where("edits > 0")
    )
    ids = titles.withColumn("year", F.coalesce("release_year", F.lit(-1)))
    for side in "ab":
        named = ids.select("year", F.col("title").alias(f"title_{side}"), F.col("movie_ids").alias(f"movie_ids_{side}"))
        pairs = pairs.join(named, ["year", f"title_{side}"])
    year = F.when(F.col("year") >= 0, F.col("year")).alias("release_year")
    return pairs.select(year, "title_a", "title_b", "edits", "movie_ids_a", "movie_ids_b")


def catalog_ids(dim: DataFrame) -> DataFrame:
    """Distinct non-NULL ids of the catalog."""
    return dim.filter(F.col("movie_id").isNotNull()).select("movie_id").distinct()


def unknown_movie_ratings(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Ratings of ids missing from the catalog, per unknown id."""
    return (
        fact.join(bounded_broadcast(catalog_ids(dim)), "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("total_ratings"),
            F.count_distinct("user_id").alias("distinct_users"),
            F.min("rating_ts").alias("first_rating_ts"),
            F.max("rating_ts").alias("last_rating_ts"),
        )
    )


def movies_never_rated(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Catalog rows whose id no fact row refers to; repeated rows repeat.

    The fact is reduced to its distinct movie ids (at most one row per movie)
    before the anti-join.
    """
    rated = fact.select("movie_id").distinct()
    return (
        dim.filter(F.col("movie_id").isNotNull())
        .join(rated, "movie_id", "left_anti")
        .select("movie_id", "title", "release_year", "genres")
    )


# Reference SQL (DuckDB) over the raw tables, stating what the functions above return.

RAW_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
    f"count(*) - count({column}) AS nulls, count(*) FILTER (WHERE {column} = '') AS blanks, "
    f"count(DISTINCT {column}) AS distinct_values FROM {table}"
    for table, columns in RAW_COLUMNS.items()
    for column in columns
)

RATING_TIMESTAMP_FORMATS_SQL = f"""
SELECT src, form, count(*) AS rows FROM (
  SELECT src,
         CASE WHEN tstamp IS NULL OR tstamp = '' THEN 'blank'
              WHEN {R.sql_epoch_ts("tstamp")} IS NOT NULL THEN 'epoch_seconds'
              WHEN regexp_full_match(tstamp, '\\s*[+-]?[0-9]+\\s*') THEN 'epoch_out_of_range'
              WHEN {R.sql_datetime_text_ts("tstamp")} IS NOT NULL THEN 'datetime_text'
              ELSE 'other' END AS form
  FROM ({S.TYPED_RATINGS_SQL})
) GROUP BY 1, 2
"""

EXACT_DUPLICATE_RATINGS_SQL = R.with_tables(
    """
SELECT user_id, movie_id, rating, rating_ts, src, count(*) AS copies
FROM fact GROUP BY ALL HAVING count(*) >= 2
""",
    fact=S.FACT_RATINGS_SQL,
)

DEDUP_FACT_RATINGS_SQL = R.with_tables("SELECT DISTINCT * FROM fact", fact=S.FACT_RATINGS_SQL)

DUPLICATE_MOVIE_IDS_SQL = R.with_tables(
    """
SELECT movie_id, count(*) AS dim_rows, count(DISTINCT title) AS distinct_titles
FROM dim WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 2
""",
    dim=S.DIM_MOVIES_SQL,
)

UNKNOWN_MOVIE_RATINGS_SQL = R.with_tables(
    """
SELECT movie_id, count(*) AS total_ratings, count(DISTINCT user_id) AS distinct_users,
       min(rating_ts) AS first_rating_ts, max(rating_ts) AS last_rating_ts
FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.movie_id = f.movie_id)
GROUP BY movie_id
""",
    fact=S.FACT_RATINGS_SQL,
    dim=S.DIM_MOVIES_SQL,
)

MOVIES_NEVER_RATED_SQL = R.with_tables(
    """
SELECT movie_id, title, release_year, genres FROM dim d
WHERE movie_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact f WHERE f.movie_id = d.movie_id)
""",
    fact=S.FACT_RATINGS_SQL,
    dim=S.DIM_MOVIES_SQL,
)
