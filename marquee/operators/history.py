"""What users and movies had been through by a given time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.session import written_copy

# Steps between a user and a movie, in the order that equal times keep.
JOURNEY_STEPS = ("recommended", "predicted", "seen", "rated")


def with_ratings_before(rows: DataFrame, fact: DataFrame, at: str) -> DataFrame:
    """``rows`` with the number and mean of all ratings by its user, and of its movie, strictly before ``at``.

    Adds ``user_ratings_before``, ``user_avg_before``, ``movie_ratings_before``
    and ``movie_avg_before``; without earlier ratings they are 0 and NULL.
    ``rows`` has non-NULL ``user_id``, ``movie_id`` and ``at``; repeats stay.

    The ratings are read once. Running totals start anew each day, so a movie
    with very many ratings is spread over its days; the totals of whole days,
    a small table, are then added up per user and movie.
    """
    asked = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    asked = asked.select(F.struct(*asked.columns).alias("row"), F.col(at).alias("t"), "user_id", "movie_id")
    rated = fact.select(
        F.lit(None).cast(asked.schema["row"].dataType).alias("row"),
        F.col("rating_ts").alias("t"),
        "user_id",
        "movie_id",
        "rating",
    )
    keys = F.array(
        *(F.struct(F.lit(k).alias("of"), F.col(f"{k}_id").alias("id")) for k in ("user", "movie"))
    )
    events = (
        asked.withColumn("rating", F.lit(None).cast("double"))
        .unionByName(rated)
        .select("row", "t", "rating", F.to_date("t").alias("day"), F.inline(keys))
    )
    # At equal times rows come before ratings, which then don't count for them.
    day = Window.partitionBy("of", "id", "day").orderBy("t", F.col("row").isNull())
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = (
        events.withColumn("n", F.count("rating").over(so_far))
        .withColumn("total", F.coalesce(F.sum("rating").over(so_far), F.lit(0.0)))
        .withColumn("closes_day", F.lead(F.lit(1)).over(day).isNull())
        .where(F.col("row").isNotNull() | F.col("closes_day"))
        .select("of", "id", "day", "row", "n", "total", "closes_day")
    )
    running = written_copy(running, "history")
    earlier = Window.partitionBy("of", "id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = running.where("closes_day").select(
        "of",
        "id",
        "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_earlier"),
        F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("total_earlier"),
    )
    found = running.where(F.col("row").isNotNull()).join(days, ["of", "id", "day"])
    n, total = F.col("n") + F.col("n_earlier"), F.col("total") + F.col("total_earlier")

    def of(kind: str, value: Column) -> Column:
        return F.max(F.when(F.col("of") == kind, value))

    return (
        found.groupBy("row")
        .agg(
            of("user", n).alias("user_ratings_before"),
            of("user", F.when(n > 0, total / n)).alias("user_avg_before"),
            of("movie", n).alias("movie_ratings_before"),
            of("movie", F.when(n > 0, total / n)).alias("movie_avg_before"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("row.copies"))))
        .select("row.*", "*")
        .drop("row", "copies", "copy")
    )


def belief_prior_experience(beliefs: DataFrame, fact: DataFrame) -> DataFrame:
    """Each belief answer with what its user, and everyone on its movie, had rated by then."""
    answers = beliefs.select(
        "user_id", "movie_id", "recorded_at", "is_seen", "user_predicted_rating", "actual_rating"
    ).dropna(subset=["user_id", "movie_id", "recorded_at"])
    return with_ratings_before(answers, fact, "recorded_at")


def user_movie_journey(recommendations: DataFrame, beliefs: DataFrame, fact: DataFrame) -> DataFrame:
    """When each user was first recommended a movie, predicted, saw and rated it, and in which order.

    One pass: all steps are grouped by user and movie, with minima that are
    combined before the shuffle.
    """
    seen = F.col("is_seen")
    predicted = (seen == 0) & F.col("user_predicted_rating").isNotNull()
    step = F.when(predicted, "predicted").when(seen == 1, "seen")
    dated = [
        recommendations.select("user_id", "movie_id", F.col("shown_at").alias("t"), F.lit("recommended").alias("step")),
        beliefs.select("user_id", "movie_id", F.col("recorded_at").alias("t"), step.alias("step")),
        fact.select("user_id", "movie_id", F.col("rating_ts").alias("t"), F.lit("rated").alias("step")),
    ]
    firsts = (
        reduce(DataFrame.unionByName, dated)
        .dropna()
        .groupBy("user_id", "movie_id")
        .agg(*(F.min(F.when(F.col("step") == s, F.col("t"))).alias(f"first_{s}_at") for s in JOURNEY_STEPS))
    )
    steps = F.array(
        *(
            F.struct(F.col(f"first_{s}_at").alias("t"), F.lit(i).alias("place"), F.lit(s).alias("step"))
            for i, s in enumerate(JOURNEY_STEPS)
        )
    )
    happened = F.array_sort(F.filter(steps, lambda s: s["t"].isNotNull()))
    return firsts.withColumn("path", F.array_join(F.transform(happened, lambda s: s["step"]), ">"))


# Reference SQL (DuckDB) over the raw tables, stating what the functions above return.

BELIEF_PRIOR_EXPERIENCE_SQL = R.with_tables(
    """
SELECT user_id, movie_id, recorded_at, is_seen, user_predicted_rating, actual_rating,
       (SELECT count(*) FROM fact f WHERE f.user_id = b.user_id AND f.rating_ts < b.recorded_at) AS user_ratings_before,
       (SELECT avg(rating) FROM fact f WHERE f.user_id = b.user_id AND f.rating_ts < b.recorded_at) AS user_avg_before,
       (SELECT count(*) FROM fact f WHERE f.movie_id = b.movie_id AND f.rating_ts < b.recorded_at)
         AS movie_ratings_before,
       (SELECT avg(rating) FROM fact f WHERE f.movie_id = b.movie_id AND f.rating_ts < b.recorded_at) AS movie_avg_before
FROM b WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND recorded_at IS NOT NULL
""",
    fact=S.FACT_RATINGS_SQL,
    b=S.BELIEF_DATA_TYPED_SQL,
)

USER_MOVIE_JOURNEY_SQL = R.with_tables(
    """
SELECT user_id, movie_id,
       min(t) FILTER (WHERE place = 1) AS first_recommended_at, min(t) FILTER (WHERE place = 2) AS first_predicted_at,
       min(t) FILTER (WHERE place = 3) AS first_seen_at, min(t) FILTER (WHERE place = 4) AS first_rated_at,
       string_agg(step, '>' ORDER BY t, place) AS path
FROM (SELECT user_id, movie_id, place, step, min(t) AS t FROM steps
      WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND t IS NOT NULL GROUP BY ALL)
GROUP BY user_id, movie_id
""",
    fact=S.FACT_RATINGS_SQL,
    b=S.BELIEF_DATA_TYPED_SQL,
    rec=S.RECOMMENDATION_HISTORY_TYPED_SQL,
    steps="""SELECT user_id, movie_id, shown_at AS t, 1 AS place, 'recommended' AS step FROM rec
UNION ALL SELECT user_id, movie_id, recorded_at, 2, 'predicted' FROM b
          WHERE is_seen = 0 AND user_predicted_rating IS NOT NULL
UNION ALL SELECT user_id, movie_id, recorded_at, 3, 'seen' FROM b WHERE is_seen = 1
UNION ALL SELECT user_id, movie_id, rating_ts, 4, 'rated' FROM fact""",
)
