"""The recorded recommendations set against what users went on to rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import reference_columns as R
from marquee.operators import star as S


def usable_recommendations(recs: DataFrame) -> DataFrame:
    """Typed recommendation rows with user, movie, time and predicted rating."""
    return recs.filter(
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & F.col("shown_at").isNotNull()
        & F.col("predicted_rating").isNotNull()
    )


def recommendation_vs_outcome(fact: DataFrame, recs: DataFrame) -> DataFrame:
    """Pair each rating with the latest recommendation of that movie to that user at or before it.

    An as-of join done as one window per (user, movie): recommendations sort
    before ratings at equal times (so a recommendation at the rating time
    counts) and, at one time, by predicted rating, so the last one before a
    rating is its match. Fact rows without a match are dropped; repeated fact
    rows repeat.
    """
    shown = usable_recommendations(recs).select(
        "user_id",
        "movie_id",
        F.col("shown_at").alias("t"),
        F.lit(0).alias("kind"),
        F.struct("shown_at", "predicted_rating").alias("rec"),
        F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("timestamp").alias("rating_ts"),
        F.lit(None).cast("string").alias("src"),
    )
    rated = fact.select(
        "user_id",
        "movie_id",
        F.col("rating_ts").alias("t"),
        F.lit(1).alias("kind"),
        F.lit(None).cast(shown.schema["rec"].dataType).alias("rec"),
        "rating",
        "rating_ts",
        "src",
    )
    order = (
        Window.partitionBy("user_id", "movie_id")
        .orderBy("t", "kind", F.col("rec.predicted_rating").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        shown.unionByName(rated)
        .withColumn("match", F.last("rec", ignorenulls=True).over(order))
        .filter((F.col("kind") == 1) & F.col("match").isNotNull())
        .select(
            "user_id",
            "movie_id",
            "rating",
            "rating_ts",
            "src",
            F.col("match.shown_at").alias("shown_at"),
            F.col("match.predicted_rating").alias("predicted_rating"),
            F.abs(F.col("match.predicted_rating") - F.col("rating")).alias("abs_error"),
        )
    )


def recommendation_hit_rate(fact: DataFrame, recs: DataFrame) -> DataFrame:
    """Per user: recommended movies, and those rated at or after their first showing.

    Both sides are reduced to one row per (user, movie) before the join.
    """
    first_shown = (
        recs.filter(
            F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("shown_at").isNotNull()
        )
        .groupBy("user_id", "movie_id")
        .agg(F.min("shown_at").alias("first_shown"))
    )
    last_rated = fact.groupBy("user_id", "movie_id").agg(F.max("rating_ts").alias("last_rated"))
    hit = F.col("last_rated").isNotNull() & (F.col("last_rated") >= F.col("first_shown"))
    return (
        first_shown.join(last_rated, ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("recommended"), F.count(F.when(hit, 1)).alias("hits"))
        .withColumn("hit_rate", F.col("hits") / F.col("recommended"))
    )


def recommendation_calibration(pairs: DataFrame) -> DataFrame:
    """Mean actual rating against predicted rating in half-star bins."""
    return pairs.groupBy((F.floor(F.col("predicted_rating") * 2) / 2).alias("bin")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("predicted_rating").alias("avg_predicted"),
        F.avg("rating").alias("avg_actual"),
        F.avg("abs_error").alias("mean_abs_error"),
    )


def recommendation_list_sizes(recs: DataFrame) -> DataFrame:
    """Per shown list (user and time): items, distinct movies and mean prediction."""
    return (
        recs.filter(F.col("user_id").isNotNull() & F.col("shown_at").isNotNull())
        .groupBy("user_id", "shown_at")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_distinct("movie_id").alias("distinct_movies"),
            F.avg("predicted_rating").alias("avg_predicted"),
        )
    )


def recommended_vs_rated_movies(fact: DataFrame, recs: DataFrame) -> DataFrame:
    """Per movie: times and users recommended against times and users rated."""
    recommended = (
        recs.filter(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("times_recommended"),
            F.count_distinct("user_id").alias("users_recommended"),
        )
    )
    rated = fact.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("times_rated"), F.count_distinct("user_id").alias("users_rated")
    )
    counts = ["times_recommended", "users_recommended", "times_rated", "users_rated"]
    return recommended.join(rated, "movie_id", "full").select(
        "movie_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts]
    )


# Reference SQL (DuckDB) over the raw tables, stating what the functions above return.


def time_to_rating(recommendations: DataFrame, fact: DataFrame) -> DataFrame:
    """How many recommended movies are still unrated after each day, as a survival curve.

    A user and a movie are watched from the first time it was recommended until the user rates it or the
    ratings end. Pairs rated before are left out. Those still unrated at the end count as
    ``at_risk`` up to there and as ``censored``, not as never rated.
    """
    pair = ["user_id", "movie_id"]
    shown = recommendations.dropna(subset=[*pair, "shown_at"]).groupBy(*pair).agg(F.min("shown_at").alias("start"))
    rated = fact.groupBy(*pair).agg(F.min("rating_ts").alias("rated_at"))
    end = fact.agg(F.max("rating_ts").alias("end")).first()["end"]
    ends = F.coalesce("rated_at", F.lit(end).cast("timestamp"))
    days = (
        shown.where(F.col("start") <= F.lit(end).cast("timestamp"))
        .join(rated, pair, "left")
        .where(F.col("rated_at").isNull() | (F.col("rated_at") >= F.col("start")))
        .groupBy(F.floor((F.unix_micros(ends) - F.unix_micros("start")) / 86_400_000_000).alias("day"))
        .agg(F.count(F.lit(1)).alias("pairs"), F.count("rated_at").alias("rated"))
    )
    # One row for each day from here on, so a single task can run through them.
    later = Window.orderBy(F.desc("day"))
    return (
        days.withColumn("at_risk", F.sum("pairs").over(later))
        .withColumn("unrated_share", F.product(1 - F.col("rated") / F.col("at_risk")).over(Window.orderBy("day")))
        .select("day", "at_risk", "rated", (F.col("pairs") - F.col("rated")).alias("censored"), "unrated_share")
    )


def recommendation_uplift(recommendations: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month and movie recommended in it: who rates the movie next month, of users shown it and of other active users.

    Users count who were shown any recommendation that month and had not rated the movie by its end. Months followed
    by one without ratings are left out. The others are never listed: their number is that of all active users
    less those shown the movie and those who had rated it, each counted by itself.
    """
    month, first, after = F.col("month"), F.col("first_month"), F.add_months("month", 1)
    shown = (
        recommendations.dropna(subset=["user_id", "movie_id", "shown_at"])
        .select("user_id", "movie_id", F.trunc("shown_at", "month").alias("month"))
        .distinct()
    )
    rated = fact.groupBy("user_id", "movie_id").agg(F.trunc(F.min("rating_ts"), "month").alias("first_month"))
    followed = fact.select(F.add_months(F.trunc("rating_ts", "month"), -1).alias("month")).distinct()
    active = shown.select("user_id", "month").distinct()
    months = active.groupBy("month").agg(F.count(F.lit(1)).alias("active")).join(followed, "month")
    told = shown.join(rated, ["user_id", "movie_id"], "left").groupBy("month", "movie_id").agg(
        F.count_if(first.isNull() | (first > month)).alias("shown"), F.count_if(first == after).alias("shown_raters")
    )
    by_user = active.groupBy("user_id").agg(F.collect_list("month").alias("months"))
    # Months before the user's first rating of the movie don't matter, but for the one just before.
    raters = (
        rated.join(by_user, "user_id")
        .select("movie_id", "first_month", F.explode("months").alias("month"))
        .where(first <= after)
        .groupBy("month", "movie_id")
        .agg(F.count_if(first <= month).alias("earlier"), F.count_if(first == after).alias("raters"))
    )
    none = F.lit(0)
    others = F.col("active") - F.coalesce("earlier", none) - F.col("shown")
    other_raters = F.coalesce("raters", none) - F.col("shown_raters")
    return (
        told.join(months, "month")
        .join(raters, ["month", "movie_id"], "left")
        .select("month", "movie_id", "shown", "shown_raters", others.alias("others"), other_raters.alias("other_raters"))
        .withColumn("uplift", F.try_divide("shown_raters", "shown") - F.try_divide("other_raters", "others"))
    )


RECOMMENDATION_VS_OUTCOME_SQL = R.with_tables(
    """
SELECT user_id, movie_id, rating, rating_ts, src, shown_at, predicted_rating, abs_error FROM (
  SELECT f.user_id, f.movie_id, f.rating, f.rating_ts, f.src, r.shown_at, r.predicted_rating,
         abs(r.predicted_rating - f.rating) AS abs_error,
         row_number() OVER (PARTITION BY f.fid ORDER BY r.shown_at DESC, r.predicted_rating DESC) AS rn
  FROM f JOIN r ON r.user_id = f.user_id AND r.movie_id = f.movie_id AND r.shown_at <= f.rating_ts
) WHERE rn = 1
""",
    fact=S.FACT_RATINGS_SQL,
    f="SELECT row_number() OVER () AS fid, * FROM fact",
    recs=S.RECOMMENDATION_HISTORY_TYPED_SQL,
    r="SELECT * FROM recs WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND shown_at IS NOT NULL "
    "AND predicted_rating IS NOT NULL",
)

TIME_TO_RATING_SQL = R.with_tables(
    """
SELECT day, sum(n) OVER later AS at_risk, rated, n - rated AS censored,
       product(1 - rated / sum_later) OVER (ORDER BY day) AS unrated_share
FROM (SELECT *, sum(n) OVER (ORDER BY day DESC) AS sum_later
      FROM (SELECT (epoch(least(coalesce(first_rating, last), last)) - epoch(start))::BIGINT // 86400 AS day,
                   count(*) AS n, count(first_rating) AS rated
            FROM (SELECT user_id, movie_id, min(shown_at) AS start FROM recs
                  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND shown_at IS NOT NULL GROUP BY ALL)
            LEFT JOIN (SELECT user_id, movie_id, min(rating_ts) AS first_rating FROM fact GROUP BY ALL)
                 USING (user_id, movie_id)
            CROSS JOIN (SELECT max(rating_ts) AS last FROM fact)
            WHERE start <= last AND (first_rating IS NULL OR first_rating >= start)
            GROUP BY day))
WINDOW later AS (ORDER BY day DESC)
""",
    fact=S.FACT_RATINGS_SQL,
    recs=S.RECOMMENDATION_HISTORY_TYPED_SQL,
)

RECOMMENDATION_UPLIFT_SQL = R.with_tables(
    """
SELECT month, movie_id,
       count(*) FILTER (WHERE told) AS shown, count(*) FILTER (WHERE told AND rates) AS shown_raters,
       count(*) FILTER (WHERE NOT told) AS others, count(*) FILTER (WHERE NOT told AND rates) AS other_raters,
       shown_raters / nullif(shown, 0) - other_raters / nullif(others, 0) AS uplift
FROM (SELECT m.month, m.movie_id, t.user_id IS NOT NULL AS told,
             coalesce(r.first_month <= m.month, false) AS earlier,
             coalesce(r.first_month = m.month + INTERVAL 1 MONTH, false) AS rates
      FROM (SELECT DISTINCT month, movie_id FROM shown
            WHERE month + INTERVAL 1 MONTH IN (SELECT date_trunc('month', rating_ts) FROM fact)) m
      JOIN (SELECT DISTINCT month, user_id FROM shown) u ON u.month = m.month
      LEFT JOIN shown t ON t.month = m.month AND t.movie_id = m.movie_id AND t.user_id = u.user_id
      LEFT JOIN rated r ON r.movie_id = m.movie_id AND r.user_id = u.user_id)
WHERE NOT earlier GROUP BY month, movie_id
UNION ALL
SELECT month, movie_id, 0, 0, 0, 0, NULL FROM (
  SELECT m.month, m.movie_id FROM (SELECT DISTINCT month, movie_id FROM shown
         WHERE month + INTERVAL 1 MONTH IN (SELECT date_trunc('month', rating_ts) FROM fact)) m
  JOIN (SELECT DISTINCT month, user_id FROM shown) u ON u.month = m.month
  LEFT JOIN rated r ON r.movie_id = m.movie_id AND r.user_id = u.user_id
  GROUP BY ALL HAVING bool_and(coalesce(r.first_month <= m.month, false)))
""",
    fact=S.FACT_RATINGS_SQL,
    recs=S.RECOMMENDATION_HISTORY_TYPED_SQL,
    shown="""SELECT DISTINCT user_id, movie_id, date_trunc('month', shown_at)::DATE AS month FROM recs
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND shown_at IS NOT NULL""",
    rated="SELECT user_id, movie_id, date_trunc('month', min(rating_ts))::DATE AS first_month FROM fact GROUP BY ALL",
)

RECOMMENDATION_HIT_RATE_SQL = R.with_tables(
    """
SELECT s.user_id, count(*) AS recommended,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM fact f WHERE f.user_id = s.user_id
                                      AND f.movie_id = s.movie_id AND f.rating_ts >= s.first_shown)) AS hits,
       hits / recommended AS hit_rate
FROM (SELECT user_id, movie_id, min(shown_at) AS first_shown FROM recs
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND shown_at IS NOT NULL GROUP BY 1, 2) s
GROUP BY s.user_id
""",
    fact=S.FACT_RATINGS_SQL,
    recs=S.RECOMMENDATION_HISTORY_TYPED_SQL,
)

RECOMMENDATION_CALIBRATION_SQL = R.with_tables(
    """
SELECT floor(predicted_rating * 2) / 2 AS bin, count(*) AS pairs, avg(predicted_rating) AS avg_predicted,
       avg(rating) AS avg_actual, avg(abs_error) AS mean_abs_error
FROM v GROUP BY 1
""",
    v=RECOMMENDATION_VS_OUTCOME_SQL,
)

RECOMMENDATION_LIST_SIZES_SQL = R.with_tables(
    """
SELECT user_id, shown_at, count(*) AS items, count(DISTINCT movie_id) AS distinct_movies,
       avg(predicted_rating) AS avg_predicted
FROM recs WHERE user_id IS NOT NULL AND shown_at IS NOT NULL GROUP BY 1, 2
""",
    recs=S.RECOMMENDATION_HISTORY_TYPED_SQL,
)

RECOMMENDED_VS_RATED_MOVIES_SQL = R.with_tables(
    """
SELECT coalesce(r.movie_id, f.movie_id) AS movie_id,
       coalesce(r.times_recommended, 0) AS times_recommended, coalesce(r.users_recommended, 0) AS users_recommended,
       coalesce(f.times_rated, 0) AS times_rated, coalesce(f.users_rated, 0) AS users_rated
FROM (SELECT movie_id, count(*) AS times_recommended, count(DISTINCT user_id) AS users_recommended
      FROM recs WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY movie_id) r
FULL JOIN (SELECT movie_id, count(*) AS times_rated, count(DISTINCT user_id) AS users_rated
           FROM fact GROUP BY movie_id) f ON r.movie_id = f.movie_id
""",
    fact=S.FACT_RATINGS_SQL,
    recs=S.RECOMMENDATION_HISTORY_TYPED_SQL,
)
