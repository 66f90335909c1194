"""Belief-elicitation analyses: accuracy, surprise, coverage and timing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.operators import views as V


def accuracy_counts() -> list:
    """Aggregates counting wins, losses and ties of the user against the system."""
    label = F.col("more_accurate")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(label == "user", 1)).alias("user_wins"),
        F.count(F.when(label == "system", 1)).alias("system_wins"),
        F.count(F.when(label == "tie", 1)).alias("ties"),
    ]


def error_means() -> list:
    return [
        F.avg("user_prediction_error").alias("avg_user_error"),
        F.avg("system_prediction_error").alias("avg_system_error"),
    ]


def belief_accuracy_by_certainty(analysis: DataFrame) -> DataFrame:
    """Accuracy outcomes per certainty level (NULL is a level)."""
    return analysis.groupBy("user_certainty").agg(*accuracy_counts(), *error_means())


def belief_accuracy_by_genre(analysis: DataFrame) -> DataFrame:
    """Accuracy outcomes per genre token of the movie; a repeated token counts twice."""
    return (
        analysis.withColumn("genre", F.explode(C.genre_tokens("genres")))
        .groupBy("genre")
        .agg(*accuracy_counts(), *error_means())
    )


def belief_accuracy_by_source(analysis: DataFrame) -> DataFrame:
    """Accuracy outcomes per study month and selection group (NULLs are groups).

    ``analysis`` must carry the parsed ``month_idx`` and ``source`` columns.
    """
    return analysis.groupBy("month_idx", "source").agg(*accuracy_counts(), *error_means())


def belief_accuracy_by_user(analysis: DataFrame) -> DataFrame:
    """Per user: wins, losses, ties and rows lacking a prediction."""
    label = F.col("more_accurate")
    return analysis.groupBy("user_id").agg(
        *accuracy_counts(),
        F.count(F.when(label.isin("no_user_prediction", "no_system_prediction"), 1)).alias(
            "no_prediction"
        ),
    )


def belief_surprise_by_certainty(analysis: DataFrame) -> DataFrame:
    """Surprise outcomes per certainty level, with the share of positive surprises."""
    s = F.col("surprise_type")
    return (
        analysis.filter(s.isNotNull())
        .groupBy("user_certainty")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(s == "positive_surprise", 1)).alias("positive"),
            F.count(F.when(s == "disappointment", 1)).alias("disappointed"),
            F.count(F.when(s == "as_expected", 1)).alias("as_expected"),
        )
        .withColumn("positive_share", F.col("positive") / F.col("rows"))
    )


def belief_calibration_by_certainty(analysis: DataFrame) -> DataFrame:
    """Per certainty level: how far users' own predictions fall from outcomes.

    Over belief rows with a user prediction: the mean signed error
    (prediction minus actual; above zero means users expected more than
    they got) and the mean absolute error.
    """
    error = F.col("user_predicted_rating") - F.col("actual_rating")
    return (
        analysis.filter(F.col("user_predicted_rating").isNotNull())
        .groupBy("user_certainty")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(error).alias("mean_signed_error"),
            F.avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def belief_monthly_summary(beliefs: DataFrame) -> DataFrame:
    """Per study month: records by answer code, and those with predictions and outcomes."""
    seen = F.col("is_seen")
    return beliefs.groupBy("month_idx").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(seen == 1, 1)).alias("seen"),
        F.count(F.when(seen == 0, 1)).alias("not_seen"),
        F.count(F.when(seen == -1, 1)).alias("no_answer"),
        F.count(F.when(seen.isNull(), 1)).alias("invalid"),
        F.count("user_predicted_rating").alias("with_prediction"),
        F.count("actual_rating").alias("with_outcome"),
    )


def belief_prediction_then_outcome(beliefs: DataFrame) -> DataFrame:
    """Each seen outcome with the same user's latest earlier prediction of the movie, and its error."""
    return outcomes_with_prediction(beliefs).drop("system_rating")


def outcomes_with_prediction(beliefs: DataFrame) -> DataFrame:
    """Pair each seen outcome with the same user's latest earlier prediction of the movie.

    An as-of join done as one window per (user, movie): predictions and
    outcomes are unioned and ordered by time, with outcomes first at equal
    times (so only strictly earlier predictions count) and, among
    predictions at one time, the highest rating, certainty and system rating
    last. Each outcome then takes the last prediction before it. A window holds one
    user's answers about one movie.
    """
    keyed = beliefs.filter(
        F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() & F.col("recorded_at").isNotNull()
    )
    predictions = keyed.filter(
        (F.col("is_seen") == 0) & F.col("user_predicted_rating").isNotNull()
    ).select(
        "user_id",
        "movie_id",
        "recorded_at",
        F.lit(1).alias("kind"),
        F.struct(
            F.col("recorded_at").alias("predicted_at"),
            F.col("user_predicted_rating").alias("predicted_rating"),
            F.col("user_certainty").alias("user_certainty"),
            F.col("system_predicted_rating").alias("system_rating"),
        ).alias("prediction"),
        F.lit(None).cast("double").alias("actual_rating"),
    )
    outcomes = keyed.filter((F.col("is_seen") == 1) & F.col("actual_rating").isNotNull()).select(
        "user_id",
        "movie_id",
        "recorded_at",
        F.lit(0).alias("kind"),
        F.lit(None).cast(predictions.schema["prediction"].dataType).alias("prediction"),
        "actual_rating",
    )
    order = (
        Window.partitionBy("user_id", "movie_id")
        .orderBy(
            "recorded_at",
            "kind",
            F.col("prediction.predicted_rating").asc_nulls_first(),
            F.col("prediction.user_certainty").asc_nulls_first(),
            F.col("prediction.system_rating").asc_nulls_first(),
        )
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        predictions.unionByName(outcomes)
        .withColumn("match", F.last("prediction", ignorenulls=True).over(order))
        .filter((F.col("kind") == 0) & F.col("match").isNotNull())
        .select(
            "user_id",
            "movie_id",
            F.col("match.predicted_at").alias("predicted_at"),
            F.col("match.predicted_rating").alias("predicted_rating"),
            F.col("match.user_certainty").alias("user_certainty"),
            F.col("recorded_at").alias("rated_at"),
            "actual_rating",
            (F.col("actual_rating") - F.col("match.predicted_rating")).alias("error"),
            F.col("match.system_rating").alias("system_rating"),
        )
    )


def watch_to_answer_lag(beliefs: DataFrame) -> DataFrame:
    """Days from watching to answering per study month, for exact ``YYYY-MM-DD`` dates."""
    watched = F.when(
        F.col("watch_date").rlike(r"^\d{4}-\d{2}-\d{2}$"),
        F.try_to_date(F.col("watch_date"), "yyyy-MM-dd"),
    )
    lag = F.datediff(F.to_date("recorded_at"), watched)
    return (
        beliefs.filter((F.col("is_seen") == 1) & F.col("recorded_at").isNotNull())
        .withColumn("lag_days", lag)
        .filter(F.col("lag_days").isNotNull())
        .groupBy("month_idx")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg("lag_days").alias("avg_lag_days"),
            F.max("lag_days").cast("long").alias("max_lag_days"),
        )
    )


def elicitation_response_coverage(elicitation: DataFrame, beliefs: DataFrame) -> DataFrame:
    """Per study month and group: movies presented, and those with any belief answer."""
    keys = ["month_idx", "source", "movie_id"]
    presented = (
        elicitation.filter(
            F.col("movie_id").isNotNull() & F.col("month_idx").isNotNull() & F.col("source").isNotNull()
        )
        .select(*keys)
        .distinct()
    )
    answered = beliefs.select(*keys).dropna().distinct().withColumn("answered", F.lit(1))
    return (
        presented.join(answered, keys, "left")
        .groupBy("month_idx", "source")
        .agg(
            F.count(F.lit(1)).alias("presented"),
            F.count("answered").alias("answered"),
        )
    )


# Reference SQL (DuckDB) over the raw tables, stating what the functions above return.

_ACCURACY = """count(*) AS rows, count(*) FILTER (WHERE more_accurate = 'user') AS user_wins,
       count(*) FILTER (WHERE more_accurate = 'system') AS system_wins,
       count(*) FILTER (WHERE more_accurate = 'tie') AS ties"""
_ERRORS = "avg(user_prediction_error) AS avg_user_error, avg(system_prediction_error) AS avg_system_error"

BELIEF_ACCURACY_BY_CERTAINTY_SQL = R.with_tables(
    f"SELECT user_certainty, {_ACCURACY}, {_ERRORS} FROM a GROUP BY user_certainty",
    a=V.BELIEF_ANALYSIS_SQL,
)

BELIEF_ACCURACY_BY_GENRE_SQL = R.with_tables(
    f"SELECT genre, {_ACCURACY}, {_ERRORS} FROM g GROUP BY genre",
    a=V.BELIEF_ANALYSIS_SQL,
    g=f"SELECT *, unnest({R.sql_genre_tokens('genres')}) AS genre FROM a",
)

BELIEF_ACCURACY_BY_SOURCE_SQL = R.with_tables(
    f"SELECT month_idx, source, {_ACCURACY}, {_ERRORS} FROM a GROUP BY month_idx, source",
    a=V.BELIEF_ANALYSIS_WITH_STUDY_SQL,
)

BELIEF_ACCURACY_BY_USER_SQL = R.with_tables(
    f"""SELECT user_id, {_ACCURACY},
       count(*) FILTER (WHERE more_accurate IN ('no_user_prediction', 'no_system_prediction')) AS no_prediction
FROM a GROUP BY user_id""",
    a=V.BELIEF_ANALYSIS_SQL,
)

BELIEF_SURPRISE_BY_CERTAINTY_SQL = R.with_tables(
    """
SELECT user_certainty, count(*) AS rows,
       count(*) FILTER (WHERE surprise_type = 'positive_surprise') AS positive,
       count(*) FILTER (WHERE surprise_type = 'disappointment') AS disappointed,
       count(*) FILTER (WHERE surprise_type = 'as_expected') AS as_expected,
       count(*) FILTER (WHERE surprise_type = 'positive_surprise') / count(*) AS positive_share
FROM a WHERE surprise_type IS NOT NULL GROUP BY user_certainty
""",
    a=V.BELIEF_ANALYSIS_SQL,
)

BELIEF_MONTHLY_SUMMARY_SQL = R.with_tables(
    """
SELECT month_idx, count(*) AS records, count(*) FILTER (WHERE is_seen = 1) AS seen,
       count(*) FILTER (WHERE is_seen = 0) AS not_seen, count(*) FILTER (WHERE is_seen = -1) AS no_answer,
       count(*) FILTER (WHERE is_seen IS NULL) AS invalid,
       count(user_predicted_rating) AS with_prediction, count(actual_rating) AS with_outcome
FROM b GROUP BY month_idx
""",
    b=S.BELIEF_DATA_TYPED_SQL,
)

BELIEF_PREDICTION_THEN_OUTCOME_SQL = R.with_tables(
    """
SELECT user_id, movie_id, predicted_at, predicted_rating, user_certainty, rated_at, actual_rating,
       actual_rating - predicted_rating AS error
FROM (
  SELECT o.user_id, o.movie_id, p.recorded_at AS predicted_at, p.user_predicted_rating AS predicted_rating,
         p.user_certainty, o.recorded_at AS rated_at, o.actual_rating,
         row_number() OVER (PARTITION BY o.oid ORDER BY p.recorded_at DESC, p.user_predicted_rating DESC,
                                                     p.user_certainty DESC NULLS LAST) AS rn
  FROM o JOIN p ON p.user_id = o.user_id AND p.movie_id = o.movie_id AND p.recorded_at < o.recorded_at
) WHERE rn = 1
""",
    b=S.BELIEF_DATA_TYPED_SQL,
    k="SELECT * FROM b WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND recorded_at IS NOT NULL",
    o="SELECT row_number() OVER () AS oid, * FROM k WHERE is_seen = 1 AND actual_rating IS NOT NULL",
    p="SELECT * FROM k WHERE is_seen = 0 AND user_predicted_rating IS NOT NULL",
)

WATCH_TO_ANSWER_LAG_SQL = R.with_tables(
    """
SELECT month_idx, count(*) AS rows, avg(lag_days) AS avg_lag_days, max(lag_days)::BIGINT AS max_lag_days
FROM (SELECT month_idx, recorded_at::DATE - try_strptime(watch_date, '%Y-%m-%d')::DATE AS lag_days
      FROM b WHERE is_seen = 1 AND recorded_at IS NOT NULL
        AND regexp_full_match(watch_date, '\\d{4}-\\d{2}-\\d{2}'))
WHERE lag_days IS NOT NULL
GROUP BY month_idx
""",
    b=S.BELIEF_DATA_TYPED_SQL,
)

ELICITATION_RESPONSE_COVERAGE_SQL = R.with_tables(
    """
SELECT e.month_idx, e.source, count(*) AS presented, count(a.movie_id) AS answered
FROM (SELECT DISTINCT month_idx, source, movie_id FROM el
      WHERE movie_id IS NOT NULL AND month_idx IS NOT NULL AND source IS NOT NULL) e
LEFT JOIN (SELECT DISTINCT month_idx, source, movie_id FROM b) a
  ON a.month_idx = e.month_idx AND a.source = e.source AND a.movie_id = e.movie_id
GROUP BY 1, 2
""",
    el=S.ELICITATION_SET_TYPED_SQL,
    b=S.BELIEF_DATA_TYPED_SQL,
)

BELIEF_CALIBRATION_BY_CERTAINTY_SQL = R.with_tables(
    """
SELECT user_certainty, count(*) AS rows,
       avg(user_predicted_rating - actual_rating) AS mean_signed_error,
       avg(abs(user_predicted_rating - actual_rating)) AS mean_abs_error
FROM a WHERE user_predicted_rating IS NOT NULL GROUP BY user_certainty
""",
    a=V.BELIEF_ANALYSIS_SQL,
)
