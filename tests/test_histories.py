"""Journeys, prior experience, outcome forecasts, merged ids and published names on hand-built rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import history as H
from marquee.operators import merging as MG
from marquee.operators import outcomes as O
from marquee.plans import catalog, views
from marquee.plans.star import Star
from marquee.sources.raw import RawTables
from marquee.sources.tables import TableStore

FACT = "user_id long, movie_id long, rating double, rating_ts timestamp, src string"
BELIEFS = (
    "user_id long, movie_id long, is_seen long, actual_rating double, user_predicted_rating double, "
    "user_certainty long, recorded_at timestamp, system_predicted_rating double"
)


def day(n, hour=0):
    return dt.datetime(2023, 5, n, hour, tzinfo=dt.timezone.utc)



def test_prior_experience_counts_only_strictly_earlier_ratings(spark):
    fact = spark.createDataFrame(
        [(1, 7, 2.0, day(1), "a"), (1, 8, 4.0, day(3, 5), "a"), (2, 7, 5.0, day(3, 4), "b"), (2, 7, 5.0, day(3, 4), "b")],
        FACT,
    )
    answers = [(1, 7, 0, None, 3.0, None, day(3, 5), None)] * 2 + [(9, 9, None, None, None, None, day(4), None)]
    answers += [(None, 7, 0, None, 3.0, None, day(3), None)]
    found = H.belief_prior_experience(spark.createDataFrame(answers, BELIEFS), fact)
    rows = sorted(tuple(r)[:2] + tuple(r)[6:] for r in found.collect())
    assert rows == [(1, 7, 1, 2.0, 3, 4.0)] * 2 + [(9, 9, 0, None, 0, None)]


def test_journey_keeps_the_listed_order_at_equal_times(spark):
    fact = spark.createDataFrame([(1, 7, 2.0, day(2), "a"), (1, 7, 2.0, day(9), "a"), (3, 7, 2.0, day(1), "a")], FACT)
    beliefs = spark.createDataFrame(
        [(1, 7, 1, None, None, None, day(2), None), (1, 7, 0, None, 3.0, None, day(5), None)], BELIEFS
    )
    shown = spark.createDataFrame([(1, day(8), 7, None)], "user_id long, shown_at timestamp, movie_id long, p double")
    paths = {r.user_id: r.path for r in H.user_movie_journey(shown, beliefs, fact).collect()}
    assert paths == {1: "seen>rated>predicted>recommended", 3: "rated"}


def test_forecasts_ignore_later_outcomes_and_beat_plain_predictions(spark, sf001):
    star = Star(spark, sf001)
    end = "2024-01-01 00:00:00"
    later = F.col("recorded_at") >= F.to_timestamp(F.lit(end))
    changed = star.beliefs.withColumn(
        "actual_rating", F.when(later & F.col("actual_rating").isNotNull(), 0.5).otherwise(F.col("actual_rating"))
    )
    key = ["user_id", "movie_id", "rated_at", "predicted_at", "user_rating", "model_rating"]
    rows = O.belief_outcome_model(star.beliefs, star.fact, end).toPandas()
    again = O.belief_outcome_model(changed, star.fact, end).toPandas()
    first, second = (d[key].sort_values(key).reset_index(drop=True) for d in (rows, again))
    assert first[key[:-1]].equals(second[key[:-1]])
    assert (first.model_rating - second.model_rating).abs().max() < 1e-9
    rows = rows[rows.system_rating.notna()]

    def error(forecast):
        return ((forecast - rows.actual_rating) ** 2).mean() ** 0.5

    assert error(rows.model_rating) <= 0.95 * min(error(rows.user_rating), error(rows.system_rating))


def test_forecasts_without_earlier_outcomes_are_finite(spark):
    beliefs = [
        (1, 7, 0, None, 1e300, None, day(1).replace(year=2024), None),
        (1, 7, 1, 4.0, None, None, day(2).replace(year=2024), None),
    ]
    found = O.belief_outcome_model(spark.createDataFrame(beliefs, BELIEFS), spark.createDataFrame([], FACT), "2024-01-01")
    assert [r.model_rating for r in found.collect()] == [3.5]


def test_merged_ids_follow_chains_of_titles(spark):
    # Id 5 has two titles, which link 9 and 2; id 40 is only in the fact.
    dim = spark.createDataFrame(
        [(9, "Heat", 1995, "A"), (5, " heat", 1995, "B"), (5, "HEAT  2", 1995, "B"), (2, "Heat 2", 1995, "C"),
         (3, "Heat", None, "D"), (None, "Heat", 1995, "E")],
        "movie_id long, title string, release_year long, genres string",
    )
    fact = spark.createDataFrame([(1, m, r, day(1), "a") for m, r in [(9, 1.0), (9, 1.0), (2, 4.0), (40, 5.0)]], FACT)
    merged = MG.merged_ids(dim)
    found = MG.merged_movies(MG.under_merged_ids(dim, merged), MG.under_merged_ids(fact, merged))
    assert sorted(map(tuple, found.collect())) == [
        (2, "Heat 2", 1995, "C", [2, 5, 9], 3, 2.0),
        (3, "Heat", None, "D", [3], 0, None),
        (40, None, None, None, [40], 1, 5.0),
    ]


def test_no_ids_merge_in_an_empty_catalog(spark):
    assert MG.merged_ids(spark.createDataFrame([], "movie_id long, title string, release_year long")).count() == 0


def test_published_views_equal_the_jobs_in_a_new_session(spark, odd, sf0001):
    def publish(folder):
        return catalog.publish(spark, RawTables(spark, folder), TableStore.for_input(spark, folder), "published_star")

    assert len(publish(odd)) == 15
    # Publishing again, from another folder, moves all names to the new tables.
    publish(sf0001)
    later = spark.newSession()
    jobs = [
        views.movies_kpi, views.top_movies, views.genre_performance, views.ratings_heatmap,
        views.popularity_vs_quality, views.user_activity, views.belief_analysis,
    ]
    for name, job in zip(catalog.VIEWS, jobs, strict=True):
        published, expected = later.table(f"published_star.{name}"), job(spark, sf0001)
        assert published.dtypes == expected.dtypes

        def rounded(df):
            values = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
            return sorted(map(repr, df.select(*values).collect()))

        assert rounded(published) == rounded(expected), name


def test_nothing_is_published_without_all_raw_tables(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        catalog.publish(spark, RawTables(spark, str(tmp_path)), TableStore(spark, str(tmp_path)), "unpublished_star")
    assert not spark.catalog.databaseExists("unpublished_star")
