"""Rating activity over calendar time: months, weeks, hours and sessions.

Calendar parts are read in UTC. Per-user work never gathers a user's whole
history in one task: user-level windows run over per-user monthly or hourly
summaries, whose size is bounded by the time span, not by the rating volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.session import written_copy


def monthly_active_users(fact: DataFrame) -> DataFrame:
    """Distinct raters and rating volume per calendar month."""
    return fact.groupBy(
        C.year_of("rating_ts").alias("year"), C.month_of("rating_ts").alias("month_number")
    ).agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("total_ratings"),
    )


def first_rating_per_user(fact: DataFrame) -> DataFrame:
    """Each user's earliest rating time (``user_id, first_ts``)."""
    return fact.groupBy("user_id").agg(F.min("rating_ts").alias("first_ts"))


def new_users_by_month(fact: DataFrame) -> DataFrame:
    """Users whose first rating fell in each calendar month."""
    return (
        first_rating_per_user(fact)
        .groupBy(C.year_of("first_ts").alias("year"), C.month_of("first_ts").alias("month_number"))
        .agg(F.count(F.lit(1)).alias("new_users"))
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active users per first-rating month and months since it.

    The fact is first reduced to distinct (user, month) pairs; the cohort is
    the minimum month over a user's pairs, a window of at most one row per
    month the user was active.
    """
    active = fact.select("user_id", C.month_index("rating_ts").alias("mi")).distinct()
    cohort = F.min("mi").over(Window.partitionBy("user_id"))
    return (
        active.withColumn("cohort_mi", cohort)
        .groupBy("cohort_mi", (F.col("mi") - F.col("cohort_mi")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_users"))
        .select(
            F.floor(F.col("cohort_mi") / 12).cast("long").alias("cohort_year"),
            (F.col("cohort_mi") % 12 + 1).cast("long").alias("cohort_month"),
            F.col("months_since").cast("long").alias("months_since"),
            "active_users",
        )
    )


def rolling_monthly_volume(heatmap: DataFrame) -> DataFrame:
    """Monthly volume with a three-month mean counting empty months as zero.

    Each month's total also counts for the two months after it, so the totals
    are expanded and grouped once. Months without ratings are not reported.
    """
    month = F.col("year") * 12 + F.col("month_number") - 1
    counted = heatmap.select("total_ratings", F.posexplode(F.sequence(month, month + 2)).alias("after", "mi"))
    return (
        counted.groupBy("mi")
        .agg(
            F.sum(F.when(F.col("after") == 0, F.col("total_ratings"))).alias("total_ratings"),
            (F.sum("total_ratings") / 3.0).alias("rolling_3m_avg"),
        )
        .where(F.col("total_ratings").isNotNull())
        .select(
            F.floor(F.col("mi") / 12).cast("long").alias("year"),
            (F.col("mi") % 12 + 1).cast("long").alias("month_number"),
            "total_ratings",
            "rolling_3m_avg",
        )
    )


def trending_movies_weekly(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per Monday-based week, the ``k`` movies whose count rose most over the prior week."""
    weekly = fact.groupBy(
        F.to_date(F.date_trunc("week", "rating_ts")).alias("week_start"), "movie_id"
    ).agg(F.count(F.lit(1)).alias("ratings"))
    # Each count is also the previous one of the week after.
    weeks = F.array(
        F.struct("week_start", F.col("ratings"), F.lit(0).cast("long").alias("prev_ratings")),
        F.struct(
            F.date_add("week_start", 7).alias("week_start"),
            F.lit(0).cast("long").alias("ratings"),
            F.col("ratings").alias("prev_ratings"),
        ),
    )
    rank_order = Window.partitionBy("week_start").orderBy(
        F.desc("increase"), F.desc("ratings"), F.asc("movie_id")
    )
    return (
        weekly.select("movie_id", F.inline(weeks))
        .groupBy("week_start", "movie_id")
        .agg(F.sum("ratings").alias("ratings"), F.sum("prev_ratings").alias("prev_ratings"))
        .withColumn("increase", F.col("ratings") - F.col("prev_ratings"))
        .filter(F.col("increase") > 0)
        .withColumn("rank", F.row_number().over(rank_order))
        .filter(F.col("rank") <= k)
        .select("week_start", "rank", "movie_id", "ratings", "prev_ratings", "increase")
    )


def hour_weekday_pattern(fact: DataFrame) -> DataFrame:
    """Rating volume per weekday (1 Monday to 7 Sunday) and hour of day."""
    return fact.groupBy(
        (F.weekday("rating_ts") + 1).cast("int").alias("weekday"),
        F.hour("rating_ts").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("total_ratings"))


def movie_yearly_ratings(fact: DataFrame) -> DataFrame:
    """Rating count and mean per movie and calendar year."""
    return fact.groupBy("movie_id", C.year_of("rating_ts").alias("year")).agg(
        F.count(F.lit(1)).alias("total_ratings"), F.avg("rating").alias("avg_rating")
    )


def user_sessions(fact: DataFrame, gap_seconds: int = 30 * 60) -> DataFrame:
    """Split each user's ratings into sessions broken by more than ``gap_seconds`` idle.

    Rows at equal times share a session. The fact is read once, into the parts
    of sessions that lie within one hour; these are written to the shared folder.
    Parts then join up along each user's hours. Most are a session of their own
    and are done; only the movies of longer sessions are counted anew.
    """
    in_hour = Window.partitionBy("user_id", "hour").orderBy("sec")
    starts = F.lag("sec").over(in_hour).isNull() | (F.col("sec") - F.lag("sec").over(in_hour) > gap_seconds)
    parts = (
        fact.select(
            "user_id",
            "movie_id",
            "rating_ts",
            F.date_trunc("hour", "rating_ts").alias("hour"),
            F.unix_seconds("rating_ts").alias("sec"),
        )
        .withColumn("start", F.when(starts, F.col("sec")))
        .withColumn("part", F.max("start").over(in_hour))
        .groupBy("user_id", "hour", "part")
        .agg(
            F.max("sec").alias("last"),
            F.min("rating_ts").alias("first_ts"),
            F.max("rating_ts").alias("last_ts"),
            F.count(F.lit(1)).alias("n"),
            F.collect_set("movie_id").alias("movies"),
        )
    )
    parts = written_copy(parts, "session_parts")
    by_user = Window.partitionBy("user_id").orderBy("part")
    before = F.lag("last").over(by_user)
    joined = (
        parts.withColumn("opens", before.isNull() | (F.col("part") - before > gap_seconds))
        .withColumn("session", F.max(F.when(F.col("opens"), F.col("part"))).over(by_user))
        .withColumn("alone", F.col("opens") & F.coalesce(F.lead("opens").over(by_user), F.lit(True)))
    )
    whole = joined.where("alone").select(
        "user_id",
        F.col("first_ts").alias("session_start"),
        F.col("last_ts").alias("session_end"),
        F.col("n").alias("ratings"),
        F.size("movies").cast("long").alias("distinct_movies"),
    )
    longer = (
        joined.where("not alone")
        .select("user_id", "session", "first_ts", "last_ts", "n", F.posexplode("movies").alias("pos", "movie_id"))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_ts").alias("session_start"),
            F.max("last_ts").alias("session_end"),
            F.sum(F.when(F.col("pos") == 0, F.col("n"))).alias("ratings"),
            F.count_distinct("movie_id").alias("distinct_movies"),
        )
    )
    return whole.unionByName(longer.drop("session"))


# Reference SQL (DuckDB) over the raw tables, stating what the functions above return.

MONTHLY_ACTIVE_USERS_SQL = R.with_tables(
    """
SELECT year(rating_ts)::BIGINT AS year, month(rating_ts)::BIGINT AS month_number,
       count(DISTINCT user_id) AS active_users, count(*) AS total_ratings
FROM fact GROUP BY 1, 2
""",
    fact=S.FACT_RATINGS_SQL,
)

NEW_USERS_BY_MONTH_SQL = R.with_tables(
    """
SELECT year(t)::BIGINT AS year, month(t)::BIGINT AS month_number, count(*) AS new_users
FROM (SELECT user_id, min(rating_ts) AS t FROM fact GROUP BY user_id) GROUP BY 1, 2
""",
    fact=S.FACT_RATINGS_SQL,
)

COHORT_RETENTION_SQL = R.with_tables(
    """
SELECT (c.cm // 12)::BIGINT AS cohort_year, (c.cm % 12 + 1)::BIGINT AS cohort_month,
       (a.mi - c.cm)::BIGINT AS months_since, count(*) AS active_users
FROM (SELECT DISTINCT user_id, year(rating_ts) * 12 + month(rating_ts) - 1 AS mi FROM fact) a
JOIN (SELECT user_id, min(year(rating_ts) * 12 + month(rating_ts) - 1) AS cm FROM fact GROUP BY user_id) c
  USING (user_id)
GROUP BY 1, 2, 3
""",
    fact=S.FACT_RATINGS_SQL,
)

ROLLING_MONTHLY_VOLUME_SQL = R.with_tables(
    """
SELECT m.year, m.month_number, m.total_ratings,
       (m.total_ratings + coalesce(p1.total_ratings, 0) + coalesce(p2.total_ratings, 0)) / 3.0
         AS rolling_3m_avg
FROM m LEFT JOIN m p1 ON p1.mi = m.mi - 1 LEFT JOIN m p2 ON p2.mi = m.mi - 2
""",
    fact=S.FACT_RATINGS_SQL,
    m="""SELECT year(rating_ts)::BIGINT AS year, month(rating_ts)::BIGINT AS month_number,
       count(*) AS total_ratings, year(rating_ts) * 12 + month(rating_ts) - 1 AS mi
FROM fact GROUP BY 1, 2, 4""",
)

TRENDING_MOVIES_WEEKLY_SQL = R.with_tables(
    """
SELECT week_start, rank, movie_id, ratings, prev_ratings, increase FROM (
  SELECT w.week_start, w.movie_id, w.ratings, coalesce(p.ratings, 0) AS prev_ratings,
         w.ratings - coalesce(p.ratings, 0) AS increase,
         (row_number() OVER (PARTITION BY w.week_start
            ORDER BY w.ratings - coalesce(p.ratings, 0) DESC, w.ratings DESC, w.movie_id))::INTEGER AS rank
  FROM w LEFT JOIN w p ON p.movie_id = w.movie_id AND p.week_start = w.week_start - 7
  WHERE w.ratings - coalesce(p.ratings, 0) > 0
) WHERE rank <= 10
""",
    fact=S.FACT_RATINGS_SQL,
    w="SELECT date_trunc('week', rating_ts)::DATE AS week_start, movie_id, count(*) AS ratings "
    "FROM fact GROUP BY 1, 2",
)

HOUR_WEEKDAY_PATTERN_SQL = R.with_tables(
    """
SELECT isodow(rating_ts)::INTEGER AS weekday, hour(rating_ts)::INTEGER AS hour, count(*) AS total_ratings
FROM fact GROUP BY 1, 2
""",
    fact=S.FACT_RATINGS_SQL,
)

MOVIE_YEARLY_RATINGS_SQL = R.with_tables(
    """
SELECT movie_id, year(rating_ts)::BIGINT AS year, count(*) AS total_ratings, avg(rating) AS avg_rating
FROM fact GROUP BY 1, 2
""",
    fact=S.FACT_RATINGS_SQL,
)

USER_SESSIONS_SQL = R.with_tables(
    """
SELECT f.user_id, min(f.rating_ts) AS session_start, max(f.rating_ts) AS session_end,
       count(*) AS ratings, count(DISTINCT f.movie_id) AS distinct_movies
FROM fact f JOIN s ON s.user_id = f.user_id AND s.rating_ts = f.rating_ts
GROUP BY f.user_id, s.sid
""",
    fact=S.FACT_RATINGS_SQL,
    t="SELECT DISTINCT user_id, rating_ts FROM fact",
    g="""SELECT user_id, rating_ts,
       CASE WHEN lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts) IS NULL
              OR rating_ts - lag(rating_ts) OVER (PARTITION BY user_id ORDER BY rating_ts) > INTERVAL 30 MINUTE
            THEN 1 ELSE 0 END AS starts
FROM t""",
    s="SELECT user_id, rating_ts, sum(starts) OVER (PARTITION BY user_id ORDER BY rating_ts) AS sid FROM g",
)
