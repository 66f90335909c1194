"""Jobs that store their results: the star tables, the refresh and derived tables.

Stored tables live in a ``TableStore`` under the session's shared folder
(``spark.checkpoint.dir``), one store per input folder. Whole-table
replacement goes through versions, so readers never see a partial table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import session
from marquee.functions import columns as C
from marquee.functions import reference_columns as R
from marquee.operators import merging as MG
from marquee.operators import quality as Q
from marquee.operators import repairs as RP
from marquee.operators import star as S
from marquee.operators import views as V
from marquee.plans.star import Star
from marquee.sources.raw import RAW_COLUMNS, RawTables
from marquee.sources.tables import TableStore, input_key, new_version_name

# Published views, in build order: the movie KPIs come before the views that
# read them.
PUBLISHED_VIEWS = (
    "vw_movies_kpi",
    "vw_top_movies",
    "vw_genre_performance",
    "vw_ratings_heatmap",
    "vw_scatter_popularity_vs_quality",
    "vw_user_activity",
    "vw_belief_analysis",
)


def build_dim_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the stored ``dim_movies`` table in full and return it as stored."""
    star = Star(spark, raw_dir)
    return TableStore.for_input(spark, raw_dir).replace("dim_movies", star.dim)


def build_fact_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Replace the stored ``fact_ratings`` table in full and return it as stored."""
    star = Star(spark, raw_dir)
    return TableStore.for_input(spark, raw_dir).replace("fact_ratings", star.fact)


def dedup_fact_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the fact with exact repeats collapsed, and return it as stored."""
    star = Star(spark, raw_dir)
    store = TableStore.for_input(spark, raw_dir)
    return store.replace("fact_ratings_dedup", Q.dedup_fact_ratings(star.fact))


def fact_rejects_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the rows the fact drops beside it, with the first reason, and return them."""
    raw = Star(spark, raw_dir).raw
    store = TableStore.for_input(spark, raw_dir)
    rejects = S.fact_rejects(raw.primary_ratings, raw.additional_ratings)
    return store.replace("fact_rejects", rejects)


def repair_rejected_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the rejected ratings that can be read after all, and return them; those still rejected are stored apart.

    Both tables are replaced as a whole, so another run recovers no row twice.
    """
    raw = Star(spark, raw_dir).raw
    store = TableStore.for_input(spark, raw_dir)
    reread = RP.reread_ratings(S.fact_rejects(raw.primary_ratings, raw.additional_ratings))
    store.replace("fact_rejects_remaining", reread.where(F.col("read").isNull()).drop("read"))
    return store.replace("fact_ratings_repaired", reread.where(F.col("read").isNotNull()).select("read.*"))


def merge_duplicate_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the fact and the movie dimension under one id per movie, and return the dimension.

    Both tables keep the catalog's ids: the fact in ``listed_id``, the dimension in ``merged_ids``.
    """
    star = Star(spark, raw_dir)
    store = TableStore.for_input(spark, raw_dir)
    merged = MG.merged_ids(star.dim)
    fact = store.replace("fact_ratings_merged", MG.under_merged_ids(star.fact, merged))
    return store.replace("dim_movies_merged", MG.merged_movies(MG.under_merged_ids(star.dim, merged), fact))


def write_fact_by_month(fact: DataFrame, path: str) -> DataFrame:
    """Write fact rows under ``rating_year`` / ``rating_month`` partitions at ``path``.

    Only the partitions present in ``fact`` are replaced (dynamic partition
    overwrite); others stay. Rows are range-partitioned on time first, so each
    task writes a few neighbouring months instead of a file for every month.
    Returns the rows per partition as now stored.
    """
    spark = fact.sparkSession
    (
        fact.withColumn("rating_year", C.year_of("rating_ts"))
        .withColumn("rating_month", C.month_of("rating_ts"))
        .repartitionByRange("rating_ts")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("rating_year", "rating_month")
        .parquet(path)
    )
    return (
        spark.read.parquet(path)
        .groupBy(F.col("rating_year").cast("long").alias("rating_year"),
                 F.col("rating_month").cast("long").alias("rating_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def fact_ratings_partitioned_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the fact partitioned by year and month of rating time; rows per partition."""
    star = Star(spark, raw_dir)
    # A new table each time, so months that the source no longer has don't stay.
    path = f"{session.storage_root(spark)}/partitioned/{input_key(raw_dir)}/fact_ratings/{new_version_name()}"
    return write_fact_by_month(star.fact, path)


#: Levels that ids are sorted into, as a power of two, and rows that a part of the clustered fact holds at scale.
CLUSTER_BITS, CLUSTER_ROWS = 6, 2_000_000
LEAST_PARTS = 96


def _level(column: str, limits: list[int]) -> F.Column:
    """How many of the sorted ``limits`` lie below a value, found by halving."""

    def between(low: int, high: int) -> F.Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(F.col(column) <= limits[middle], between(low, middle)).otherwise(between(middle + 1, high))

    return between(0, len(limits))


def write_clustered(fact: DataFrame, store: TableStore, name: str = "fact_ratings_clustered") -> DataFrame:
    """Write fact rows so that those of one user, or of one movie, lie in few parts; one row per part.

    Users and movies are each cut into levels with about equally many rows. The bits of both levels take turns in the
    number by which rows are sorted into parts, so that a part covers a small range of either id, which its
    Parquet statistics tell to readers.
    """
    shares = [k / 2**CLUSTER_BITS for k in range(1, 2**CLUSTER_BITS)]
    users, movies, rows = fact.agg(
        F.percentile_approx("user_id", shares, 10_000),
        F.percentile_approx("movie_id", shares, 10_000),
        F.count(F.lit(1)),
    ).first()
    place = F.lit(0)
    for offset, column, limits in ((0, "user_id", users), (1, "movie_id", movies)):
        level = _level(column, sorted(set(limits or [])))
        for bit in range(CLUSTER_BITS):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(level, bit).bitwiseAND(F.lit(1)), 2 * bit + offset))
    parts = max(LEAST_PARTS, rows // CLUSTER_ROWS)
    sorted_fact = fact.withColumn("_place", place).repartitionByRange(parts, "_place").drop("_place")
    stored = store.replace(name, sorted_fact)
    spans = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        *(f(c).alias(f"{n}_{c}") for c in ("user_id", "movie_id") for n, f in (("min", F.min), ("max", F.max))),
    )
    return spans.select(
        F.row_number().over(Window.orderBy("file")).alias("part"),
        *("rows", "min_user_id", "max_user_id", "min_movie_id", "max_movie_id"),
    )


def fact_ratings_clustered_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the fact for lookups by user or by movie; the id ranges of its parts."""
    return write_clustered(Star(spark, raw_dir).fact, TableStore.for_input(spark, raw_dir))


def publish_views(dim: DataFrame, fact: DataFrame, raw_beliefs: DataFrame) -> dict[str, DataFrame]:
    """Register the seven views over the given star tables; return them by name."""
    spark = fact.sparkSession
    V.movies_kpi(fact, dim).createOrReplaceTempView("vw_movies_kpi")
    kpi = spark.table("vw_movies_kpi")
    V.top_movies(kpi).createOrReplaceTempView("vw_top_movies")
    V.genre_performance(fact, dim).createOrReplaceTempView("vw_genre_performance")
    V.ratings_heatmap(fact).createOrReplaceTempView("vw_ratings_heatmap")
    V.popularity_vs_quality(kpi).createOrReplaceTempView("vw_scatter_popularity_vs_quality")
    V.user_activity(fact).createOrReplaceTempView("vw_user_activity")
    V.belief_analysis(raw_beliefs, dim).createOrReplaceTempView("vw_belief_analysis")
    return {name: spark.table(name) for name in PUBLISHED_VIEWS}


def refresh(spark: SparkSession, raw: RawTables, store: TableStore) -> DataFrame:
    """Rebuild ``dim_movies`` and ``fact_ratings`` and publish the seven views.

    All six raw tables are registered by name first; a missing one is an error. Returns one row per published object with its kind and row count.
    """
    session.configure(spark)
    for table in RAW_COLUMNS:
        raw.table(table).createOrReplaceTempView(table)
    dim = store.replace("dim_movies", S.dim_movies(raw.movies))
    fact = store.replace("fact_ratings", S.fact_ratings(raw.primary_ratings, raw.additional_ratings))
    views = publish_views(dim, fact, raw.beliefs)
    rows = [("dim_movies", "table", dim.count()), ("fact_ratings", "table", fact.count())]
    rows += [(name, "view", df.count()) for name, df in views.items()]
    return spark.createDataFrame(rows, "object_name string, kind string, row_count bigint")


def refresh_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Full refresh from a folder of raw tables, into the store for that folder."""
    return refresh(spark, RawTables(spark, raw_dir), TableStore.for_input(spark, raw_dir))


# Reference SQL (DuckDB) over the raw tables, stating what the jobs above report.

FACT_ROWS_PER_MONTH_SQL = R.with_tables(
    """
SELECT year(rating_ts)::BIGINT AS rating_year, month(rating_ts)::BIGINT AS rating_month, count(*) AS rows
FROM fact GROUP BY 1, 2
""",
    fact=S.FACT_RATINGS_SQL,
)

REFRESH_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS kind, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, kind, sql in [
        ("dim_movies", "table", S.DIM_MOVIES_SQL),
        ("fact_ratings", "table", S.FACT_RATINGS_SQL),
        ("vw_movies_kpi", "view", V.MOVIES_KPI_SQL),
        ("vw_top_movies", "view", V.TOP_MOVIES_SQL),
        ("vw_genre_performance", "view", V.GENRE_PERFORMANCE_SQL),
        ("vw_ratings_heatmap", "view", V.RATINGS_HEATMAP_SQL),
        ("vw_scatter_popularity_vs_quality", "view", V.POPULARITY_VS_QUALITY_SQL),
        ("vw_user_activity", "view", V.USER_ACTIVITY_SQL),
        ("vw_belief_analysis", "view", V.BELIEF_ANALYSIS_SQL),
    ]
)
