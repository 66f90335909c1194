"""Streams whose rows wait for later ones: rows made up for the test arrive in two runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.sources.raw import raw_schema
from marquee.streaming import ratings as streams

START, DAY = 1_690_000_000, 86_400


@pytest.fixture
def arrive(spark, tmp_path):
    """Adds rows of a raw table to the streamed folder, which is returned without a table."""

    def add(table: str | None = None, *rows: tuple) -> str:
        if table:
            spark.createDataFrame(list(rows), raw_schema(table)).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)

    for table in ("raw_user_rating_history", "raw_ratings_for_additional_users", "raw_user_recommendation_history"):
        add(table)
    return add


def rating(user: int, movie: int, at: int) -> tuple:
    return str(user), str(movie), "4.0", str(START + at)


def holds_no_state(spark, folder: str, job: str) -> bool:
    checkpoint = streams.StreamLocations(spark, folder, job).checkpoint.removeprefix("file:")
    return os.path.exists(f"{checkpoint}/commits") and not os.path.exists(f"{checkpoint}/state")


def test_recommendations_wait_for_ratings_outside_memory(spark, arrive):
    arrive("raw_user_recommendation_history", *(("1", str(START), m, "3.5") for m in "123"))
    folder = arrive("raw_user_rating_history", rating(1, 1, DAY))

    def found() -> list[tuple]:
        rows = streams.streaming_recommendation_outcomes(spark, folder)
        return sorted(map(tuple, rows.select("movie_id", F.unix_seconds("rating_ts") - START).collect()))

    assert found() == [(1, DAY)]
    arrive("raw_user_rating_history", rating(1, 1, 2 * DAY), rating(1, 2, 3 * DAY), rating(9, 9, 151 * DAY))
    expected = [(1, DAY), (1, 2 * DAY), (2, 3 * DAY), (3, None)]
    assert found() == expected and found() == expected
    assert holds_no_state(spark, folder, "recommendation_outcomes")


def test_sessions_wait_for_later_ratings_outside_memory(spark, arrive):
    folder = arrive("raw_user_rating_history", rating(1, 1, 0), rating(1, 2, 1800), rating(2, 1, 0))
    assert streams.streaming_user_sessions(spark, folder).count() == 0
    arrive("raw_user_rating_history", rating(1, 3, 3600), rating(1, 4, 5402), rating(9, 9, 3 * DAY))
    expected = [(1, 0, 3600, 3), (1, 5402, 5402, 1), (2, 0, 0, 1)]
    for _ in range(2):
        rows = streams.streaming_user_sessions(spark, folder)
        assert expected == sorted(
            (r.user_id, *(int(t.replace(tzinfo=dt.timezone.utc).timestamp()) - START for t in (r.a, r.b)), r.ratings)
            for r in rows.selectExpr("user_id", "session_start a", "session_end b", "ratings").collect()
        )
    assert holds_no_state(spark, folder, "user_sessions")
