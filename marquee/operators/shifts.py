"""When opinion of a movie changed: the cheapest division of its months into periods.

Ratings are totalled per movie and calendar month, so that a movie is a short row of
totals however often it was rated. Each period costs its squared deviations from its mean plus a
fixed penalty, and the best division up to each month follows from those up to earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIODS = "movie_id long, period int, first_month date, last_month date, ratings long, avg_rating double"
#: Ratings are totalled as differences from this, which keeps sums of squares exact.
MIDDLE = 3.0
#: Costs this close, in proportion, count as equal.
EQUAL = 1e-11


def best_cuts(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """Where the periods of the cheapest division begin; of equally cheap ones, that with the fewest periods."""
    n, s, q = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, sums, squares))
    cost, periods, begins = np.zeros(n.size), np.zeros(n.size, int), np.zeros(n.size, int)
    for end in range(1, n.size):
        total = s[end] - s[:end]
        ways = cost[:end] + q[end] - q[:end] - total * total / (n[end] - n[:end]) + penalty
        cheap = np.flatnonzero(ways <= ways.min() * (1 + EQUAL))
        begins[end] = begin = cheap[np.argmin(periods[cheap])]
        cost[end], periods[end] = ways[begin], periods[begin] + 1
    cuts, end = [], n.size - 1
    while end > 0:
        end = int(begins[end])
        cuts.append(end)
    return cuts[::-1]


def movie_rating_shifts(fact: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Each movie's periods of steady opinion, one row each, with their months, ratings and mean.

    Periods begin at calendar months. A further period must lower the squared deviations of all ratings from their
    period's mean by more than ``penalty``. Movies whose ratings deviate less than that in all
    have one period and need no search.
    """
    off = F.col("rating") - MIDDLE
    months = fact.groupBy("movie_id", F.trunc("rating_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(off).alias("s"), F.sum(off * off).alias("q")
    )
    movies = months.groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("month", "n", "s", "q"))).alias("months"),
        F.sum("n").alias("n"),
        F.sum("s").alias("s"),
        (F.sum("q") - F.sum("s") * F.sum("s") / F.sum("n")).alias("deviation"),
    )
    steady = movies.where(F.col("deviation") <= penalty).select(
        "movie_id",
        F.lit(1).alias("period"),
        F.col("months")[0].month.alias("first_month"),
        F.element_at("months", -1).month.alias("last_month"),
        F.col("n").alias("ratings"),
        (F.col("s") / F.col("n") + MIDDLE).alias("avg_rating"),
    )

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for movie in batch.itertuples():
                n, s, q = (np.array(x, float) for x in (movie.n, movie.s, movie.q))
                cuts = [*best_cuts(n, s, q, penalty), n.size]
                for k, (low, high) in enumerate(zip(cuts, cuts[1:]), 1):
                    count = n[low:high].sum()
                    mean = s[low:high].sum() / count + MIDDLE
                    rows.append((movie.movie_id, k, movie.month[low], movie.month[high - 1], int(count), mean))
            yield pd.DataFrame(rows, columns=["movie_id", "period", "first_month", "last_month", "ratings", "avg_rating"])

    fields = {c: F.expr(f"transform(months, m -> m.{c})") for c in ("month", "n", "s", "q")}
    moved = movies.where(F.col("deviation") > penalty).select("movie_id", *(v.alias(c) for c, v in fields.items()))
    return steady.unionByName(moved.mapInPandas(divide, PERIODS))
