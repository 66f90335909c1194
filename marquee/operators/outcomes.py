"""Forecasts of how users will rate movies they have only predicted a rating for."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.beliefs import outcomes_with_prediction
from marquee.operators.history import with_ratings_before

# Middle of the forecasts, and the range of ratings.
CENTRE = 3.5
LOWEST, HIGHEST = 0.5, 5.0

# Ratings that a user's or movie's mean must rest on to count half.
HALF_TRUST = 5.0

# Weight of the wish for small coefficients, in training rows.
RIDGE = 2.0


def _signals() -> list[Column]:
    """What a forecast weighs: both predictions and both means, as distances from the centre (0 if missing)."""

    def prediction(name: str) -> Column:
        inside = F.least(F.greatest(F.col(name), F.lit(LOWEST)), F.lit(HIGHEST))
        return F.when(F.col(name).isNotNull(), inside - CENTRE).otherwise(0.0)

    def mean(of: str) -> Column:
        n = F.col(f"{of}_ratings_before")
        average = F.least(F.greatest(F.col(f"{of}_avg_before"), F.lit(LOWEST)), F.lit(HIGHEST))
        return F.when(n > 0, (average - CENTRE) * n / (n + HALF_TRUST)).otherwise(0.0)

    return [
        F.lit(1.0),
        prediction("user_rating"),
        prediction("system_rating"),
        F.col("system_rating").isNull().cast("double"),
        mean("user"),
        mean("movie"),
    ]


def fit_weights(rows: DataFrame, signals: list[Column], target: Column) -> np.ndarray:
    """Ridge regression of ``target`` on ``signals``: sums of products in one aggregation, then a small solve.

    Without rows all weights are 0.
    """
    k = len(signals)
    values = rows.select(*(s.cast("double").alias(f"x{i}") for i, s in enumerate(signals)), target.alias(f"x{k}"))
    pairs = [(i, j) for i in range(k) for j in range(i, k + 1)]
    sums = values.agg(*(F.coalesce(F.sum(F.col(f"x{i}") * F.col(f"x{j}")), F.lit(0.0)) for i, j in pairs)).first()
    products = np.zeros((k + 1, k + 1))
    for (i, j), s in zip(pairs, sums, strict=True):
        products[i, j] = products[j, i] = s
    return np.linalg.solve(products[:k, :k] + RIDGE * np.eye(k), products[:k, k])


def belief_outcome_model(beliefs: DataFrame, fact: DataFrame, train_end: str) -> DataFrame:
    """Forecast the outcomes dated ``train_end`` or later from both predictions and earlier ratings.

    The weights come from outcomes before ``train_end``, and so do the users' and movies'
    mean ratings; a training row sees only ratings older than itself.
    """
    end = F.to_timestamp(F.lit(train_end))
    outcomes = outcomes_with_prediction(beliefs).select(
        "user_id",
        "movie_id",
        "predicted_at",
        "rated_at",
        "actual_rating",
        F.col("predicted_rating").alias("user_rating"),
        "system_rating",
        F.least("rated_at", end).alias("known_at"),
    )
    rows = with_ratings_before(outcomes, fact.where(F.col("rating_ts") < end), "known_at")
    signals = _signals()
    usable = (F.col("rated_at") < end) & F.col("actual_rating").between(LOWEST, HIGHEST)
    weights = fit_weights(rows.where(usable), signals, F.col("actual_rating") - CENTRE)
    forecast = sum((s * float(w) for s, w in zip(signals, weights, strict=True)), F.lit(CENTRE))
    return rows.where(F.col("rated_at") >= end).select(
        *outcomes.columns[:-1],
        F.least(F.greatest(forecast, F.lit(LOWEST)), F.lit(HIGHEST)).alias("model_rating"),
    )
