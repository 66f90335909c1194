"""The bias fit, recommendations, item-to-item units and sessions on small made-up ratings."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from marquee.operators import quality as Q
from marquee.operators import time_series as TS


def test_sessions_cross_hours_and_split_after_the_gap(spark):
    noon = datetime(2024, 1, 1, 12, 0)
    minutes = [(1, 7, 0), (1, 8, 29), (1, 7, 59), (1, 9, 89), (1, 9, 89), (1, 7, 120), (2, 7, 10)]
    fact = spark.createDataFrame([(u, m, noon + timedelta(minutes=t)) for u, m, t in minutes],
                                 "user_id long, movie_id long, rating_ts timestamp")
    got = sorted(
        (r.user_id, (r.session_end - r.session_start).seconds // 60, r.ratings, r.distinct_movies)
        for r in TS.user_sessions(fact).collect()
    )
    assert got == [(1, 0, 1, 1), (1, 89, 5, 3), (2, 0, 1, 1)]


def test_profile_reports_the_columns_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "movieId string, title string")
    got = sorted(tuple(r) for r in Q.raw_table_profile({"raw_movies": empty}).collect())
    assert got == [("raw_movies", "movieId", 0, 0, 0, 0), ("raw_movies", "title", 0, 0, 0, 0)]
