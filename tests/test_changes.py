"""Change points, misspelt titles, stored sketches, the clustered fact and streamed outcomes against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.quality import misspelt_titles
from marquee.operators.shifts import best_cuts, movie_rating_shifts
from marquee.plans import incremental, writes
from marquee.plans.star import Star
from marquee.sources.tables import TableStore
from marquee.streaming import ratings as streams


def cost(values: list[list[float]], cuts: tuple[int, ...], penalty: float) -> float:
    total = 0.0
    for low, high in zip(cuts, (*cuts[1:], len(values))):
        period = list(itertools.chain(*values[low:high]))
        total += penalty + sum((v - sum(period) / len(period)) ** 2 for v in period)
    return total


def test_cuts_equal_an_exhaustive_search():
    pick = random.Random(2)
    for _ in range(150):
        months = [[pick.choice([1.0, 4.5, 5.0]) for _ in range(pick.randrange(1, 6))] for _ in range(pick.randrange(1, 9))]
        ways = [(0, *c) for k in range(len(months)) for c in itertools.combinations(range(1, len(months)), k)]
        least = min(cost(months, w, 4.0) for w in ways)
        fewest = min(len(w) for w in ways if cost(months, w, 4.0) <= least + 1e-9)
        totals = [np.array([f(m) for m in months], float) for f in (len, sum, lambda m: sum(v * v for v in m))]
        cuts = tuple(best_cuts(*totals, 4.0))
        assert abs(cost(months, cuts, 4.0) - least) < 1e-9 and len(cuts) == fewest


def test_shifts_add_up_and_find_a_planted_change(spark, sf0001):
    fact = Star(spark, sf0001).fact
    day = dt.datetime(2020, 1, 15)
    planted = [(1, -5, 1.0 if k < 60 else 5.0, day + dt.timedelta(days=7 * k), "x") for k in range(120)]
    periods = movie_rating_shifts(fact.unionByName(spark.createDataFrame(planted, fact.schema))).collect()
    found = [r for r in sorted(periods) if r.movie_id == -5]
    assert [(r.period, r.avg_rating > 3) for r in found][0] == (1, False) and found[-1].avg_rating > 4.9
    assert sum(r.ratings for r in found) == 120 and len(found) in (2, 3)
    ratings = Counter()
    for r in periods:
        ratings[r.movie_id] += r.ratings
    expected = {r["movie_id"]: r["count"] for r in fact.groupBy("movie_id").count().collect()}
    assert ratings == expected | {-5: 120}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_misspelt_titles_equal_all_comparisons(spark):
    """Made-up titles, some of them changed in up to three places."""
    pick = random.Random(4)
    titles = ["", "x", "up", "it", "saw 2", "saw 3", "é\U0001f600", "a" * 600, "a" * 599 + "b"]
    for _ in range(60):
        title = "".join(pick.choice("abc de") for _ in range(pick.randrange(1, 40))).strip()
        titles.append(title)
        for _ in range(3):
            changed = list(title)
            for _ in range(pick.randrange(1, 4)):
                at = pick.randrange(len(changed) + 1)
                changed[at : at + pick.randrange(2)] = pick.choice(["", "z", "ü"])
            titles.append("".join(changed))
    rows = [(i, t, pick.choice([None, 1999, 2001])) for i, t in enumerate(titles)]
    rows += [(5, " SAW  3", rows[5][2]), (None, "saw 3", 1999), (7, None, 1999)]
    dim = spark.createDataFrame(rows, "movie_id long, title string, release_year long")
    ids = defaultdict(set)
    for i, t, year in rows:
        if i is not None and t is not None:
            ids[year, " ".join(t.casefold().split())].add(i)
    expected = {
        (year, a, b, n, tuple(sorted(ids[year, a])), tuple(sorted(ids[year, b])))
        for (year, a), (other, b) in itertools.product(ids, repeat=2)
        if year == other and a < b and 0 < (n := edits(a, b) if abs(len(a) - len(b)) < 3 else 9) < 3
    }
    found = misspelt_titles(dim).collect()
    assert len(found) == len(expected) > 50
    assert {(*r[:4], tuple(r.movie_ids_a), tuple(r.movie_ids_b)) for r in found} == expected


def test_sketches_estimate_raters_of_any_span(spark, sf0001):
    raters = defaultdict(lambda: defaultdict(set))
    for r in Star(spark, sf0001).fact.select("movie_id", "user_id", "rating_ts").collect():
        raters[r.movie_id][r.rating_ts.year * 12 + r.rating_ts.month - 1].add(r.user_id)
    rows = incremental.rater_sketches_by_period(spark, sf0001).collect()
    assert len(rows) == sum(map(len, raters.values()))
    for r in rows:
        movie, month = raters[r.movie_id], r.month.year * 12 + r.month.month - 1
        for estimate, first in ((r.est_month, month), (r.est_12_months, month - 11), (r.est_to_date, 0)):
            exact = len(set().union(*(u for m, u in movie.items() if first <= m <= month)))
            assert abs(estimate - exact) <= 0.05 * exact + 1


def test_clustered_fact_is_whole_and_skips_most_parts(spark, sf001, tmp_path):
    fact, store = Star(spark, sf001).fact.cache(), TableStore(spark, str(tmp_path))
    for _ in range(2):
        parts = writes.write_clustered(fact, store).collect()
    stored = store.current("fact_ratings_clustered")
    assert stored.dtypes == fact.dtypes
    assert stored.exceptAll(fact).count() == 0 and sum(p.rows for p in parts) == fact.count()
    assert len(parts) >= 64
    for column in ("user_id", "movie_id"):
        ids = [r[0] for r in fact.select(column).distinct().collect()]
        read = [sum(p.rows for p in parts if p[f"min_{column}"] <= i <= p[f"max_{column}"]) for i in ids]
        assert np.mean(read) / fact.count() <= 3 / len(parts) ** 0.5


def outcomes(folder: str, spark) -> list[tuple]:
    """What the stream should have written, from the whole tables."""
    star = Star(spark, folder)
    shown = star.recommendations.dropna(subset=["user_id", "movie_id", "shown_at"])
    fact = star.fact
    newest = max(shown.agg(F.max("shown_at")).first()[0], fact.agg(F.max("rating_ts")).first()[0])
    ratings = defaultdict(list)
    for f in fact.collect():
        ratings[f.user_id, f.movie_id].append(f)
    rows = []
    for r in shown.collect():
        passed = [f.rating_ts - r.shown_at for f in ratings[r.user_id, r.movie_id]]
        answers = [
            (f.rating_ts, f.rating, f.src)
            for f, after in zip(ratings[r.user_id, r.movie_id], passed)
            if dt.timedelta() <= after <= dt.timedelta(days=30)
        ]
        if not answers and r.shown_at < newest - dt.timedelta(days=150):
            answers = [(None, None, None)]
        rows += [(r.user_id, r.movie_id, r.shown_at, r.predicted_rating, *a) for a in answers]
    return rows


def test_streamed_outcomes_pair_up_once(spark, sf0001, tmp_path):
    """With recommendations that are answered at once, after 30 days and a second too late."""
    for table in ("raw_user_recommendation_history", "raw_user_rating_history", "raw_ratings_for_additional_users"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    start, month = 1_690_000_000, 30 * 86_400
    shown = [("77001", str(start), str(m), "4.0") for m in (1, 1, 2, 3)]
    rated = [("77001", m, "3.5", str(start + after)) for m, after in (("1", 0), ("1", 60), ("2", month), ("3", month + 1))]
    spark.createDataFrame(shown, "userId string, tstamp string, movieId string, predictedRating string").write.mode(
        "append"
    ).parquet(f"{tmp_path}/raw_user_recommendation_history.parquet")
    spark.createDataFrame(rated, "userId string, movieId string, rating string, tstamp string").write.mode(
        "append"
    ).parquet(f"{tmp_path}/raw_user_rating_history.parquet")
    expected = Counter(outcomes(str(tmp_path), spark))
    assert sum(n for row, n in expected.items() if row[0] == 77001) == 6
    for _ in range(2):
        found = streams.streaming_recommendation_outcomes(spark, str(tmp_path)).collect()
        assert Counter(map(tuple, found)) == expected
