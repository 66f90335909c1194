"""The star schema of one raw folder, built lazily for the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marquee import session
from marquee.operators import star as S
from marquee.sources.raw import RawTables
from marquee.sources.tables import TableStore


class Star:
    """Raw tables of a folder and the star schema derived from them.

    Every property is a lazy DataFrame; nothing runs until an action. The
    session is pinned to UTC first, since calendar parts and date-time text
    are read in UTC.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, fmt: str = "parquet"):
        self.spark = session.configure(spark)
        self.raw = RawTables(spark, raw_dir, fmt)

    @cached_property
    def dim(self) -> DataFrame:
        return S.dim_movies(self.raw.movies)

    @cached_property
    def fact(self) -> DataFrame:
        return S.fact_ratings(self.raw.primary_ratings, self.raw.additional_ratings)

    @cached_property
    def beliefs(self) -> DataFrame:
        return S.belief_data_typed(self.raw.beliefs)

    @cached_property
    def recommendations(self) -> DataFrame:
        return S.recommendation_history_typed(self.raw.recommendations)

    @cached_property
    def elicitation(self) -> DataFrame:
        return S.elicitation_set_typed(self.raw.elicitation_set)


class StoredStar(Star):
    """The star schema as last stored by a refresh, next to the raw tables it came from.

    ``dim`` and ``fact`` read the newest stored versions instead of re-typing
    the raw text, which is how the published views run after a refresh.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, store: TableStore):
        super().__init__(spark, raw_dir)
        self.store = store

    @cached_property
    def dim(self) -> DataFrame:
        return self.store.current("dim_movies")

    @cached_property
    def fact(self) -> DataFrame:
        return self.store.current("fact_ratings")
