"""Jobs over raw tables that are folders of part files and change between runs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import sketches
from marquee.plans import incremental, writes
from marquee.plans.star import Star
from marquee.sources.raw import RAW_COLUMNS
from marquee.streaming import ratings as streams


@pytest.fixture
def folder(spark, sf0001, tmp_path):
    """A copy of the raw tables in which each table is a folder of four part files."""
    for table in RAW_COLUMNS:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(4).write.parquet(f"{tmp_path}/{table}.parquet")
    return str(tmp_path)


def add_rating(spark, folder: str, user: str, rating: str) -> None:
    row = [(user, "7", rating, "1420070400")]
    schema = "userId string, movieId string, rating string, tstamp string"
    spark.createDataFrame(row, schema).write.mode("append").parquet(f"{folder}/raw_user_rating_history.parquet")


def test_streams_read_all_part_files(spark, folder, sf0001):
    batch = Star(spark, folder).fact.count()
    assert batch > 7000 and streams.streaming_fact_ratings(spark, folder).count() == batch
    split, whole = (streams.streaming_hourly_counts_watermark(spark, f) for f in (folder, sf0001))
    assert split.agg(F.sum("ratings")).first() == whole.agg(F.sum("ratings")).first()


def test_incremental_jobs_follow_their_files(spark, folder):
    def totals():
        return incremental.movies_kpi_incremental(spark, folder).agg(F.sum("total_ratings")).first()[0]

    def current():
        return incremental.upsert_ratings_incremental(spark, folder)

    before = Star(spark, folder).fact.count()
    assert totals() == before and current().where("user_id = 987654321").count() == 0
    add_rating(spark, folder, "987654321", "4.5")  # in a month that is merged already
    assert totals() == before + 1
    assert [r.rating for r in current().where("user_id = 987654321").collect()] == [4.5]
    assert totals() == before + 1
    fewer = spark.read.parquet(f"{folder}/raw_ratings_for_additional_users.parquet").limit(5).collect()
    columns = "userId string, movieId string, rating string, tstamp string"
    spark.createDataFrame(fewer, columns).write.mode("overwrite").parquet(
        f"{folder}/raw_ratings_for_additional_users.parquet"
    )
    assert totals() == Star(spark, folder).fact.count() < before


def test_partitioned_fact_follows_a_shrunken_source(spark, folder):
    assert writes.fact_ratings_partitioned_write(spark, folder).agg(F.sum("rows")).first()[0] > 7000
    schema = "userId string, movieId string, rating string, tstamp string"
    for table in ("raw_user_rating_history", "raw_ratings_for_additional_users"):
        one = spark.createDataFrame([("1", "7", "4.0", "1420070400")], schema)
        one.write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
    assert [tuple(r) for r in writes.fact_ratings_partitioned_write(spark, folder).collect()] == [(2015, 1, 2)]


def test_sample_is_the_same_however_the_input_is_split(spark, sf0001):
    fact = Star(spark, sf0001).fact
    samples = [sorted(map(str, sketches.sample_fact_ratings(fact.repartition(n), 0.05).collect())) for n in (1, 3, 13)]
    assert samples[0] == samples[1] == samples[2]
    assert 250 < len(samples[0]) < 500
