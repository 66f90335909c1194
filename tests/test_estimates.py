"""Approximate, sampled and fitted results checked against exact answers and their bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.operators import sketches as SK
from marquee.operators import views as V
from marquee.plans import analyses as A
from marquee.plans.star import Star


@pytest.fixture(scope="module")
def star(spark, sf001):
    return Star(spark, sf001)


def test_distinct_users_within_bounds(star):
    exact = star.fact.groupBy("movie_id").agg(F.count_distinct("user_id").alias("n"))
    est = SK.approx_distinct_users_per_movie(star.fact)
    rows = est.join(exact, "movie_id", "full").collect()
    assert all(r.est_users is not None and r.n is not None for r in rows)
    assert all(abs(r.est_users - r.n) <= 0.10 * r.n + 2 for r in rows)
    close = sum(abs(r.est_users - r.n) <= 0.05 * r.n + 2 for r in rows)
    assert close >= 0.95 * len(rows)


def test_quantiles_are_occurring_values_near_rank(star):
    pairs = V.genre_ratings(star.fact.select("movie_id", "rating"), star.dim)
    est = {r.genre: r for r in SK.approx_rating_quantiles_by_genre(star.fact, star.dim).collect()}
    values = {}
    for r in pairs.groupBy("genre").agg(F.sort_array(F.collect_list("rating")).alias("v")).collect():
        values[r.genre] = r.v
    assert set(est) == set(values)
    for genre, sorted_values in values.items():
        n = len(sorted_values)
        for q, got in ((0.5, est[genre].p50), (0.9, est[genre].p90)):
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == got]
            assert ranks, (genre, q, got)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_laws(star):
    n = star.fact.count()
    got = {r.movie_id: r.est_ratings for r in SK.heavy_hitter_movies(star.fact).collect()}
    exact = {r.movie_id: r["count"] for r in star.fact.groupBy("movie_id").count().collect()}
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.009 * n and abs(got[m] - exact[m]) <= 0.001 * n for m in got)


def test_sample_size_and_reproducibility(star):
    first = SK.sample_fact_ratings(star.fact, seed=5)
    again = SK.sample_fact_ratings(star.fact, seed=5)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    sizes = {r.src: r["count"] for r in star.fact.groupBy("src").count().collect()}
    kept = {r.src: r["count"] for r in first.groupBy("src").count().collect()}
    for src, n in sizes.items():
        assert abs(kept.get(src, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def exact_biases(pdf, reg=10.0):
    """The minimiser by a dense linear solve, for small test inputs."""
    users, ui = np.unique(pdf.user_id.to_numpy(), return_inverse=True)
    movies, mi = np.unique(pdf.movie_id.to_numpy(), return_inverse=True)
    nu, nm = len(users), len(movies)
    r = pdf.rating.to_numpy() - pdf.rating.mean()
    a = np.zeros((nu + nm, nu + nm))
    np.add.at(a, (ui, ui), 1)
    np.add.at(a, (nu + mi, nu + mi), 1)
    np.add.at(a, (ui, nu + mi), 1)
    np.add.at(a, (nu + mi, ui), 1)
    a[np.arange(nu + nm), np.arange(nu + nm)] += reg
    rhs = np.zeros(nu + nm)
    np.add.at(rhs, ui, r)
    np.add.at(rhs, nu + mi, r)
    x = np.linalg.solve(a, rhs)
    return dict(zip(users, x[:nu])), dict(zip(movies, x[nu:]))


def test_near_duplicate_titles_ignore_case_space_and_form(spark):
    # Made-up catalog rows that differ only in case, spacing and Unicode form.
    rows = [(1, "Straße  Blue", 2001, "A"), (2, "STRASSE blue", 2001, "A"), (3, "Café", None, "A"),
            (4, "Café", None, "A"), (5, "Other", 2001, "A"), (6, "Straße Blue", 2002, "A"), (1, "straße blue", 2001, "A")]
    dim = spark.createDataFrame(rows, "movie_id long, title string, release_year long, genres string")
    from marquee.operators.quality import near_duplicate_titles

    got = {(r.norm_title, r.release_year): (list(r.movie_ids), r.n_ids) for r in near_duplicate_titles(dim).collect()}
    assert got == {("strasse blue", 2001): ([1, 2], 2), ("café", None): ([3, 4], 2)}


def test_user_sessions_brute_force(spark, sf0001):
    fact = Star(spark, sf0001).fact
    got = sorted(tuple(r) for r in A.user_sessions(spark, sf0001).collect())
    expected = []
    rows = sorted((r.user_id, r.rating_ts, r.movie_id) for r in fact.collect())
    by_user = {}
    for u, t, m in rows:
        by_user.setdefault(u, []).append((t, m))
    for u, items in by_user.items():
        start = items[0][0]
        last = start
        movies, count = set(), 0
        for t, m in items:
            if (t - last).total_seconds() > 1800:
                expected.append((u, start, last, count, len(movies)))
                start, movies, count = t, set(), 0
            last = t
            movies.add(m)
            count += 1
        expected.append((u, start, last, count, len(movies)))
    assert got == sorted(expected)
