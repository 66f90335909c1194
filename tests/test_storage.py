"""Stored tables, the refresh, incremental merges, streams and landing."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marquee.operators import incremental as I
from marquee.operators import star as S
from marquee.plans import incremental as PI
from marquee.plans import writes as W
from marquee.plans.star import Star
from marquee.sources import landing
from marquee.sources.raw import RAW_COLUMNS, RawTables, raw_schema
from marquee.sources.tables import TableStore
from marquee.streaming import ratings as ST


def rows_of(df):
    def key(row):
        return tuple((v is not None, v if v is not None else 0) for v in row)

    return sorted((tuple(r) for r in df.collect()), key=key)


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="marquee-store-"))


def test_replace_keeps_readers_on_last_complete_version(spark):
    store = fresh_store(spark)
    first = spark.createDataFrame([(1,), (2,)], "x long")
    store.replace("t", first)
    # A write that stopped before its commit marker: data without the marker.
    spark.createDataFrame([(9,)], "x long").write.parquet(f"{store.location('t')}/version-99999999999999999999-stopped/data")
    assert rows_of(store.current("t")) == [(1,), (2,)]
    store.replace("t", spark.createDataFrame([(3,)], "x long"))
    assert rows_of(store.current("t")) == [(3,)]
    assert len(store.versions("t")) == 2


def test_refresh_twice_gives_identical_tables(spark, sf0001):
    raw = RawTables(spark, sf0001)
    store = fresh_store(spark)
    first = rows_of(W.refresh(spark, raw, store))
    dim1, fact1 = rows_of(store.current("dim_movies")), rows_of(store.current("fact_ratings"))
    second = rows_of(W.refresh(spark, raw, store))
    assert first == second
    assert rows_of(store.current("dim_movies")) == dim1 and rows_of(store.current("fact_ratings")) == fact1
    counts = dict((r[0], r[2]) for r in first)
    assert counts["fact_ratings"] == Star(spark, sf0001).fact.count()
    assert rows_of(spark.table("vw_top_movies")) == rows_of(spark.table("vw_top_movies"))


def test_partitioned_write_replaces_only_rewritten_months(spark, sf0001):
    fact = Star(spark, sf0001).fact
    path = tempfile.mkdtemp(prefix="marquee-parts-") + "/fact"
    report = rows_of(W.write_fact_by_month(fact, path))
    assert sum(r[2] for r in report) == fact.count()
    one_month = fact.filter((F.year("rating_ts") == 2020) & (F.month("rating_ts") == 1)).limit(3)
    W.write_fact_by_month(one_month, path)
    stored = spark.read.parquet(path)
    assert stored.filter("rating_year = 2020 AND rating_month = 1").count() == 3
    others = fact.filter(~((F.year("rating_ts") == 2020) & (F.month("rating_ts") == 1))).count()
    assert stored.filter("NOT (rating_year = 2020 AND rating_month = 1)").count() == others
    # Rewriting everything twice leaves exactly the fact rows, once each.
    W.write_fact_by_month(fact, path)
    again = rows_of(W.write_fact_by_month(fact, path))
    assert again == report
    assert rows_of(spark.read.parquet(path).drop("rating_year", "rating_month")) == rows_of(fact)


def test_kpi_merges_in_any_order_equal_full_grouping(spark, sf0001):
    fact = Star(spark, sf0001).fact
    months = sorted(r[0] for r in fact.select(PI.month_batch_id()).distinct().collect())
    state = PI.kpi_state(fresh_store(spark))
    PI.merge_month_batches(state, fact, order=list(reversed(months))[:40], per_step=9)
    again = PI.merge_month_batches(state, fact, per_step=5)
    got = {r.movie_id: r for r in I.kpi_from_totals(again).collect()}
    want = {
        r.movie_id: r
        for r in fact.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n"), F.avg("rating").alias("a"), F.stddev_samp("rating").alias("s"),
            F.min("rating_ts").alias("f"), F.max("rating_ts").alias("l"),
        ).collect()
    }
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g.total_ratings, g.first_rating_ts, g.last_rating_ts) == (w.n, w.f, w.l)
        assert g.avg_rating == pytest.approx(w.a, abs=1e-9)
        assert (g.std_rating is None) == (w.s is None)
        if w.s is not None:
            assert g.std_rating == pytest.approx(w.s, abs=1e-9)
    assert len(state.merged_batches()) == len(months)


def copy_raw(spark, src: str, dst: str, tables=RAW_COLUMNS) -> None:
    raw = RawTables(spark, src)
    for t in tables:
        raw.table(t).toPandas().to_parquet(f"{dst}/{t}.parquet")


def test_stream_picks_up_a_new_file(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="marquee-stream-more-")
    copy_raw(spark, sf0001, folder)
    before = ST.streaming_fact_ratings(spark, folder).count()
    extra = RawTables(spark, sf0001).primary_ratings.limit(50).toPandas()
    extra.to_parquet(f"{folder}/raw_user_rating_history_2.parquet")
    after = ST.streaming_fact_ratings(spark, folder).count()
    added = S.fact_ratings(
        spark.createDataFrame(extra, raw_schema("raw_user_rating_history")),
        spark.createDataFrame([], raw_schema("raw_ratings_for_additional_users")),
    ).count()
    assert after == before + added


def write_csv(path: Path, text: str) -> None:
    path.write_text(text, encoding="utf-8")


def test_landing_lands_present_files_and_keeps_values(spark):
    src = Path(tempfile.mkdtemp(prefix="marquee-src-"))
    bronze = tempfile.mkdtemp(prefix="marquee-bronze-")
    # Made-up source rows with quotes, commas, spaces and accents.
    write_csv(src / "movies.csv", 'movieId,title,genres\n1," Alpha, The (2010) ",Drama\n2,"Delta ""Cut"" (2001)",\n3,Café (1999),A|B\n')
    write_csv(src / "user_additional_rating.csv", "userId,movieId,rating,tstamp\n1,1,4.0,1680000000\n")
    report = {r.source_name: r for r in landing.land(spark, str(src), bronze).collect()}
    assert report["movies.csv"].status == "landed" and report["movies.csv"].rows == 3
    assert report["user_additional_rating.csv"].landed_name == "ratings_for_additional_users.csv"
    assert report["belief_data.csv"].status == "skipped" and report["belief_data.csv"].rows is None
    landed = RawTables(spark, bronze, fmt="csv")
    titles = sorted(r.title for r in landed.movies.collect())
    assert titles == [" Alpha, The (2010) ", "Café (1999)", 'Delta "Cut" (2001)']
    assert landed.additional_ratings.count() == 1
    before = {p: p.stat().st_mtime_ns for p in Path(bronze).rglob("*")}
    again = {r.source_name: r for r in landing.land(spark, str(src), bronze).collect()}
    assert again == report and before == {p: p.stat().st_mtime_ns for p in Path(bronze).rglob("*")}
    write_csv(src / "user_additional_rating.csv", "userId,movieId,rating,tstamp\n1,1,4.0,1680000000\n2,1,4.0,1680000000\n")
    again = {r.source_name: r.rows for r in landing.land(spark, str(src), bronze).collect()}
    assert again["movies.csv"] == 3 and again["user_additional_rating.csv"] == 2
    assert RawTables(spark, bronze, fmt="csv").additional_ratings.count() == 2
    assert sorted(r.title for r in RawTables(spark, bronze, fmt="csv").movies.collect()) == titles


def test_landing_fails_on_missing_folder_and_bad_rows(spark):
    with pytest.raises(FileNotFoundError):
        landing.land(spark, "/nonexistent/marquee-source", tempfile.mkdtemp())
    src = Path(tempfile.mkdtemp(prefix="marquee-bad-"))
    write_csv(src / "movies.csv", "movieId,title,genres\n1,Alpha (2010),Drama,extra\n")
    with pytest.raises(Exception):
        landing.land(spark, str(src), tempfile.mkdtemp())
    src2 = Path(tempfile.mkdtemp(prefix="marquee-short-"))
    write_csv(src2 / "movies.csv", "movieId,title,genres\n1,Alpha (2010)\n")
    with pytest.raises(Exception):
        landing.land(spark, str(src2), tempfile.mkdtemp())


def test_raw_reader_requires_declared_columns(spark):
    folder = tempfile.mkdtemp(prefix="marquee-cols-")
    spark.createDataFrame([("1", "t")], "movieId string, title string").toPandas().to_parquet(
        os.path.join(folder, "raw_movies.parquet")
    )
    with pytest.raises(ValueError):
        RawTables(spark, folder).movies


def test_watermark_drops_late_rows_and_closes_hours(spark):
    import pandas as pd

    folder = tempfile.mkdtemp(prefix="marquee-watermark-")
    day = 86400
    t0 = 1700000000 - 1700000000 % 3600
    # Made-up rating rows: the first file, then a later one with a very late row.
    first = pd.DataFrame(
        {"userId": ["1", "1"], "movieId": ["7", "8"], "rating": ["4.0", "3.0"], "tstamp": [str(t0), str(t0 + 5 * 3600)]}
    )
    second = pd.DataFrame(
        {"userId": ["2", "2"], "movieId": ["7", "9"], "rating": ["5.0", "2.0"], "tstamp": [str(t0 - 9 * day), str(t0 + 2 * day)]}
    )
    first.to_parquet(f"{folder}/raw_user_rating_history_1.parquet")
    pd.DataFrame({c: pd.Series(dtype=str) for c in RAW_COLUMNS["raw_ratings_for_additional_users"]}).to_parquet(
        f"{folder}/raw_ratings_for_additional_users.parquet"
    )
    # First run: the watermark stands one lateness bound behind the newest
    # row, so no hour is final yet.
    assert ST.streaming_hourly_counts_watermark(spark, folder).count() == 0
    ST.streaming_user_sessions(spark, folder)
    # The second file arrives later; the restarted streams keep their watermark.
    second.to_parquet(f"{folder}/raw_user_rating_history_2.parquet")
    hours = ST.streaming_hourly_counts_watermark(spark, folder)
    got = sorted((int(r.hour_start.timestamp()), r.ratings) for r in hours.collect())
    # Both hours of the first file are now final; the late row is dropped and
    # the newest hour is still open when the input ends.
    assert got == [(t0, 1), (t0 + 5 * 3600, 1)]
    sessions = ST.streaming_user_sessions(spark, folder)
    assert sorted((r.user_id, r.ratings) for r in sessions.collect()) == [(1, 1), (1, 1)]
