"""Movie ranks, movie communities and genre orders against direct calculations; recovered ratings against SQL."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np
import pytest
from marquee.operators import repairs as RP
from marquee.plans import analyses as A
from marquee.plans import writes as W
from marquee.plans.star import Star
from marquee.sources.tables import TableStore

DAY = dt.datetime(2024, 1, 1)


def test_ranks_solve_the_equations_of_the_walk(spark, sf0001):
    moves: dict[tuple[int, int], int] = Counter()
    current = A.latest_rating_per_user_movie(spark, sf0001).select("user_id", "movie_id", "first_rating_ts").toPandas()
    for _, own in current.sort_values(["first_rating_ts", "movie_id"]).groupby("user_id"):
        moves.update(itertools.pairwise(own.movie_id))
    ids = np.unique(current.movie_id)
    step = np.zeros((ids.size, ids.size))
    for (a, b), users in moves.items():
        step[np.searchsorted(ids, b), np.searchsorted(ids, a)] = users
    onward = step.sum(axis=0)
    step = np.where(onward > 0, step / np.maximum(onward, 1), 1 / ids.size)
    exact = np.linalg.solve(np.eye(ids.size) - 0.85 * step, np.full(ids.size, 0.15 / ids.size))
    ranks = {row.movie_id: row["rank"] for row in A.next_movie_rank(spark, sf0001).collect()}
    assert sorted(ranks) == list(ids)
    assert np.allclose([ranks[i] for i in ids], exact, rtol=1e-3, atol=0)


def modularity(weights: np.ndarray, groups: np.ndarray) -> float:
    total, degree = weights.sum(), weights.sum(axis=0)
    inside = [(weights[np.ix_(groups == g, groups == g)].sum(), degree[groups == g].sum()) for g in set(groups)]
    return sum(i / total - (d / total) ** 2 for i, d in inside)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_repaired_and_remaining_ratings_are_all_rejected_ones(spark, request, matches_sql, folder):
    path = request.getfixturevalue(folder)
    W.repair_rejected_ratings(spark, path)
    matches_sql(W.repair_rejected_ratings(spark, path), RP.REPAIRED_RATINGS_SQL, path)
    store = TableStore.for_input(spark, path)
    raw = Star(spark, path).raw
    rejected = RP.S.fact_rejects(raw.primary_ratings, raw.additional_ratings)
    remaining = store.current("fact_rejects_remaining")
    assert remaining.columns == rejected.columns
    assert store.current("fact_ratings_repaired").count() + remaining.count() == rejected.count()


def test_only_the_way_of_writing_is_repaired(spark):
    good = {"userId": "1", "movieId": "2", "rating": "3.5", "tstamp": "1700000000"}
    cases = [
        ({"userId": " 123.0 "}, (123, 2, 3.5, 1700000000, ["user_id"])),
        ({"movieId": "7.00", "rating": " 4,5"}, (1, 7, 4.5, 1700000000, ["movie_id", "rating"])),
        ({"tstamp": "1700000000999"}, (1, 2, 3.5, 1700000000, ["rating_ts"])),
        ({"tstamp": "2023-11-14T22:13:20Z"}, (1, 2, 3.5, 1700000000, ["rating_ts"])),
        *(({k: v}, None) for k, v in [("userId", "123.5"), ("userId", "99999999999999999999.0"), ("movieId", "x1.0")]),
        *(({k: v}, None) for k, v in [("rating", "1.000,5"), ("rating", "4,5,1"), ("rating", None), ("tstamp", "bad")]),
        *(({"tstamp": v}, None) for v in ["2023-11-14", "0000-01-01T00:00:00Z", "2023-13-14T22:13:20Z", "9" * 18]),
    ]
    rows = [tuple((good | change).values()) + ("s", i) for i, (change, _) in enumerate(cases)]
    rejects = spark.createDataFrame(rows, "userId string, movieId string, rating string, tstamp string, src string, i int")
    for row in RP.reread_ratings(rejects).selectExpr("i", "read", "unix_seconds(read.rating_ts) AS at").collect():
        read = row.read and (row.read.user_id, row.read.movie_id, row.read.rating, row["at"], row.read.repaired)
        assert read == cases[row.i][1], cases[row.i]
