"""Golden rows: small hand-built raw tables with known results, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators import distributions as D
from marquee.operators import star as S
from marquee.operators import time_series as TS
from marquee.operators import views as V
from marquee.sources.raw import raw_schema

MOVIES = [
    ("1", "Alpha (2010)", "Action|Drama"),
    ("2", "Beta, The (1984) (1999) ", "Drama||Drama"),
    ("3", "Gamma", "(no genres listed)"),
    ("4", 'Delta (2001) "Cut"', None),
    ("5", "Never Rated (2020)", "Comedy"),
    ("x9", "Bad Key (2000)", "Comedy"),
    ("", "No Key (2000)", "Comedy"),
]

PRIMARY = [
    ("1", "1", "4.0", "1680000000"),
    ("1", "1", "5.0", "2023-04-01 00:00:00"),
    ("1", "2", "2.0", "1704067199"),
    ("2", "1", "3.0", "1704067200"),
    ("2", "2", "-1", "1680000000"),
    ("2", "99", "4.5", "1680000000"),
    ("", "1", "4.0", "1680000000"),
    ("1", "3.0", "4.0", "1680000000"),
    ("1", "1", "NA", "1680000000"),
    ("1", "1", "4.0", "2023-04-01"),
]

ADDITIONAL = [
    ("3", "3", "1.0", "1680000000"),
    ("3", "4", "3.5", "1680000000"),
    ("3", "4", "2.5", "1680000000"),
]


@pytest.fixture
def raw(spark):
    def make(rows, table):
        return spark.createDataFrame(rows, raw_schema(table))

    return {
        "movies": make(MOVIES, "raw_movies"),
        "primary": make(PRIMARY, "raw_user_rating_history"),
        "additional": make(ADDITIONAL, "raw_ratings_for_additional_users"),
    }


@pytest.fixture
def dim(raw):
    return S.dim_movies(raw["movies"])


@pytest.fixture
def fact(raw):
    return S.fact_ratings(raw["primary"], raw["additional"])


def test_dimension_rows(dim):
    rows = sorted(dim.collect(), key=lambda r: (r.movie_id is not None, r.movie_id or 0))
    assert [(r.movie_id, r.title, r.release_year) for r in rows] == [
        (None, "Bad Key", 2000),
        (1, "Alpha", 2010),
        (2, "Beta, The (1984)", 1984),
        (3, "Gamma", None),
        (4, 'Delta (2001) "Cut"', 2001),
        (5, "Never Rated", 2020),
    ]
    assert [r.genres for r in rows][1:3] == ["Action|Drama", "Drama||Drama"]


def test_fact_drops_each_missing_field(fact):
    counts = {r.src: r["count"] for r in fact.groupBy("src").count().collect()}
    assert counts == {S.PRIMARY_SRC: 6, S.ADDITIONAL_SRC: 3}


def test_rejects_and_fact_account_for_every_row(raw, fact):
    rejects = S.fact_rejects(raw["primary"], raw["additional"])
    reasons = sorted(r.reason for r in rejects.collect())
    assert reasons == ["bad_movie_id", "bad_rating", "bad_timestamp", "bad_user_id"]
    assert fact.count() + rejects.count() == len(PRIMARY) + len(ADDITIONAL)


def test_movies_kpi_golden(fact, dim):
    kpi = {r.movie_id: r for r in V.movies_kpi(fact, dim).collect()}
    assert sorted(kpi) == [1, 2, 3, 4, 99]
    assert (kpi[1].total_ratings, kpi[1].avg_rating) == (3, 4.0)
    assert kpi[1].std_rating == pytest.approx(1.0)
    assert kpi[2].std_rating == pytest.approx(2.121320, abs=1e-6)
    assert kpi[3].std_rating is None and kpi[99].title is None
    assert kpi[4].std_rating == pytest.approx(0.707107, abs=1e-6)


def test_top_and_scatter_order(fact, dim):
    kpi = V.movies_kpi(fact, dim)
    assert [r.movie_id for r in V.top_movies(kpi, min_ratings=2).collect()] == [1, 4, 2]
    assert sorted(r.movie_id for r in V.popularity_vs_quality(kpi, min_ratings=2).collect()) == [1, 4]
    assert [r.movie_id for r in V.most_rated_movies(kpi, k=3).collect()] == [1, 2, 4]


def test_genre_performance_golden(fact, dim):
    rows = [(r.genre, r.total_ratings, r.avg_rating, r.std_rating) for r in V.genre_performance(fact, dim).collect()]
    assert [r[:3] for r in rows] == [("Drama", 7, 2.0), ("Action", 3, 4.0)]
    assert rows[0][3] == pytest.approx(2.309401, abs=1e-6)


def test_heatmap_golden(fact):
    rows = [tuple(r) for r in V.ratings_heatmap(fact).collect()]
    assert rows == [(2023, 3, "Mar", 6), (2023, 4, "Apr", 1), (2023, 12, "Dec", 1), (2024, 1, "Jan", 1)]


def test_user_activity_golden(fact):
    rows = [(r.user_id, r.total_ratings, r.distinct_movies_rated) for r in V.user_activity(fact).collect()]
    assert rows == [(1, 3, 2), (3, 3, 2), (2, 3, 3)]


def test_duplicate_catalog_row_doubles_counts(spark, fact):
    movies = spark.createDataFrame(MOVIES + [MOVIES[0]], raw_schema("raw_movies"))
    kpi = {r.movie_id: r.total_ratings for r in V.movies_kpi(fact, S.dim_movies(movies)).collect()}
    assert kpi[1] == 6


def test_top_movies_boundaries(spark):
    kpi = spark.createDataFrame(
        [(i, f"m{i}", None, None, n, avg) for i, n, avg in [
            (1, 19, 3.0), (2, 20, 3.0), (3, 49, 3.0), (4, 50, 3.0),
            (5, 20, 4.004), (6, 30, 4.001), (7, 20, 5.004),
        ]],
        "movie_id long, title string, genres string, release_year long, total_ratings long, avg_rating double",
    )
    top = [r.movie_id for r in V.top_movies(kpi).collect()]
    assert top[:2] == [6, 5] and 7 not in top and 1 not in top
    assert sorted(r.movie_id for r in V.popularity_vs_quality(kpi).collect()) == [4]
    ties = spark.createDataFrame(
        [(i, "t", None, None, 20, 3.0) for i in range(11, 0, -1)], kpi.schema
    )
    assert [r.movie_id for r in V.top_movies(ties).collect()] == list(range(1, 11))


BELIEFS = [
    # actual, user, system, errors, label, surprise
    ("4.0", "3.5", "3.0", 0.5, 1.0, "user", "positive_surprise"),
    ("2.0", "4.0", "2.5", 2.0, 0.5, "system", "disappointment"),
    ("4.0", "3.5", "4.5", 0.5, 0.5, "tie", "positive_surprise"),
    ("4.0", "3.5", "3.501", 0.5, 0.5, "system", "positive_surprise"),
    ("4.0", "4.0", "", 0.0, None, "no_system_prediction", "as_expected"),
    ("4.0", "", "", None, None, "no_user_prediction", None),
]


def belief_row(actual, user, system, is_seen="1", user_id="1", movie_id="1", tstamp="1680000000"):
    return (user_id, movie_id, is_seen, "", actual, user, "3", tstamp, "0", "1", system)


def test_belief_labels(spark, dim):
    raw = spark.createDataFrame([belief_row(*b[:3]) for b in BELIEFS], raw_schema("raw_belief_data"))
    got = [
        (r.user_prediction_error, r.system_prediction_error, r.more_accurate, r.surprise_type)
        for r in V.belief_analysis(raw, dim).collect()
    ]
    assert sorted(got, key=str) == sorted([b[3:] for b in BELIEFS], key=str)


def test_belief_filters(spark, dim):
    rows = [belief_row("4.0", "3.5", "3.0", is_seen=s) for s in ("0", "-1", "1.0", " 1")]
    rows += [belief_row("NA", "3.5", "3.0"), belief_row("4.0", "3.5", "3.0", movie_id="99")]
    rows += [belief_row("4.0", "3.5", "3.0", user_id=""), belief_row("4.0", "3.5", "3.0", tstamp="2023-01-01 00:00:00")]
    out = V.belief_analysis(spark.createDataFrame(rows, raw_schema("raw_belief_data")), dim).collect()
    assert len(out) == 2
    assert {(r.user_id, r.recorded_at is None) for r in out} == {(None, False), (1, True)}


def test_parsers_on_odd_text(spark):
    values = [" 0042 ", "+5", "12.0", "x12", "NA", "", None, "1_000", "9223372036854775808"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(C.safe_long("v")).collect()] == [42, 5, None, None, None, None, None, None, None]
    decimals = [" 3.5", "4,5", "NaN", "Infinity", "4.5d", "0x1p3", ".5", "1e3", "-1", "7"]
    df = spark.createDataFrame([(v,) for v in decimals], "v string")
    assert [r[0] for r in df.select(C.safe_double("v")).collect()] == [3.5, None, None, None, None, None, 0.5, 1000.0, -1.0, 7.0]


def test_time_text(spark):
    values = ["1680000000", "2023-4-1 0:0:0", " 2023-04-01 00:00:00 ", "1700000000000", "2023-04-01T00:00:00Z",
              "2023-04-01", "bad", "", "2023-02-30 00:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(C.event_ts("v")).collect()]
    utc = dt.timezone.utc
    expected_first = dt.datetime.fromtimestamp(1680000000, utc).replace(tzinfo=None)
    assert got[0] == expected_first
    assert got[1] == got[2] == dt.datetime(2023, 4, 1)
    assert got[3:] == [None] * 6


def test_strip_year_keeps_inner_years(spark):
    df = spark.createDataFrame([("X (1984) (1999) ",), ("X (1999-2002)",), ("Y (2001)\u0085",)], "t string")
    rows = df.select(C.strip_year("t").alias("t"), C.release_year("t").alias("y")).collect()
    assert [(r.t, r.y) for r in rows][:2] == [("X (1984)", 1984), ("X (1999-2002)", None)]
    assert rows[2].t == "Y (2001)\u0085"


def test_split_is_literal(spark):
    df = spark.createDataFrame([("A||B|",), (None,), ("a| b|a",)], "g string")
    assert [r[0] for r in df.select(C.genre_tokens("g")).collect()] == [["A", "B"], [], ["a", " b", "a"]]


def test_count_invariants(fact):
    total = fact.count()
    assert V.ratings_heatmap(fact).agg(F.sum("total_ratings")).first()[0] == total
    assert V.user_activity(fact).agg(F.sum("total_ratings")).first()[0] == total
    assert D.movie_rating_histogram(fact).agg(F.sum("rows")).first()[0] == total
    assert TS.new_users_by_month(fact).agg(F.sum("new_users")).first()[0] == fact.select("user_id").distinct().count()
