"""Keyed state maintained by merging batches, with a ledger of merged batches.

Each merge step writes the new state as a complete version, then a new ledger
version that lists every merged batch and names that state version. The
ledger is the commit point: a step stopped before its ledger is written
leaves an unreferenced state version, and the rerun merges the same batches
into the state the ledger still names. So every batch is merged exactly once,
whatever stops and reruns happen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee import session
from marquee.operators import incremental as I
from marquee.operators import sketches as SK
from marquee.operators import star as S
from marquee.sources.raw import raw_schema, read_raw_parquet
from marquee.sources.tables import TableStore

RATING_TABLES = ("raw_user_rating_history", "raw_ratings_for_additional_users")

LEDGER_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.StringType()), T.StructField("state_path", T.StringType())]
)


class MergedState:
    """A keyed state table plus the ledger of batches merged into it.

    One writer at a time: the ledger is read once and then kept in step with
    this object's own writes.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: T.StructType,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self.merge_fn = merge
        self._known: tuple[list[str], str | None] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def _ledger(self) -> tuple[list[str], str | None]:
        if self._known is None:
            path = self.store.current_path(f"{self.name}_ledger")
            rows = self.store.read_version(path).collect() if path else []
            self._known = (sorted(r.batch_id for r in rows), rows[0].state_path if rows else None)
        return self._known

    def merged_batches(self) -> list[str]:
        return self._ledger()[0]

    def state(self) -> DataFrame:
        state_path = self._ledger()[1]
        if state_path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.store.read_version(state_path)

    def restart(self) -> None:
        """Merge the next step into an empty state; until then readers see the old one."""
        self._known = ([], None)

    def merge(self, batch_ids: Iterable[str], batch: DataFrame) -> DataFrame:
        """Merge one step of batches; batches already in the ledger are skipped."""
        merged, _ = self._ledger()
        new_ids = [b for b in batch_ids if b not in set(merged)]
        if not new_ids:
            return self.state()
        state_path = self.store.replace_version(
            f"{self.name}_state", self.merge_fn(self.state(), batch)
        )
        ledger = self.spark.createDataFrame(
            [(b, state_path) for b in sorted(set(merged) | set(new_ids))], LEDGER_SCHEMA
        )
        self.store.replace_version(f"{self.name}_ledger", ledger.coalesce(1))
        self._known = (sorted(set(merged) | set(new_ids)), state_path)
        return self.store.read_version(state_path)


def month_batch_id() -> F.Column:
    """Batch id of a fact row: the UTC calendar month of its rating time."""
    return F.date_format("rating_ts", "yyyy-MM")


def merge_month_batches(
    state: MergedState, fact: DataFrame, order: Iterable[str] | None = None, per_step: int = 1
) -> DataFrame:
    """Merge the fact's calendar-month batches not yet merged, ``per_step`` at a time.

    The month list is the only thing collected to the driver. The keyed fact
    is kept in executor storage across the steps (recomputed from its source
    if an executor is lost), and each step filters its months from it.
    """
    keyed = fact.withColumn("batch_id", month_batch_id()).persist()
    try:
        months = order or sorted(r.batch_id for r in keyed.select("batch_id").distinct().collect())
        merged = set(state.merged_batches())
        pending = [m for m in months if m not in merged]
        for i in range(0, len(pending), per_step):
            step = pending[i : i + per_step]
            state.merge(step, keyed.filter(F.col("batch_id").isin(step)).drop("batch_id"))
    finally:
        keyed.unpersist()
    return state.state()


def kpi_state(store: TableStore) -> MergedState:
    return MergedState(store, "movies_kpi_running", I.KPI_STATE_SCHEMA, I.merge_kpi_totals)


def current_ratings_state(store: TableStore) -> MergedState:
    return MergedState(store, "current_ratings", I.CURRENT_STATE_SCHEMA, I.merge_current_ratings)


def rating_files(spark: SparkSession, raw_dir: str) -> dict[str, tuple[str, str]]:
    """Table and path of each file of the two rating tables, by path, size and time of change."""
    files = {}
    for table in RATING_TABLES:
        listed = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(f"{raw_dir.rstrip('/')}/{table}.parquet")
            .select("path", "length", F.unix_micros("modificationTime").alias("changed"))
        )
        files |= {f"{r.path}|{r.length}|{r.changed}": (table, r.path) for r in listed.toLocalIterator()}
    return files


def merge_new_files(state: MergedState, raw_dir: str) -> DataFrame:
    """Merge the ratings of files that the ledger doesn't list, reading no others.

    If a listed file has changed or is gone, the state is built anew from all files.
    """
    spark = session.configure(state.spark)
    files = rating_files(spark, raw_dir)
    if set(state.merged_batches()) - files.keys():
        state.restart()
    new = sorted(files.keys() - set(state.merged_batches()))
    if not new:
        return state.state()
    ratings = []
    for table in RATING_TABLES:
        paths = [files[f][1] for f in new if files[f][0] == table]
        ratings.append(
            read_raw_parquet(spark, paths, table) if paths else spark.createDataFrame([], raw_schema(table))
        )
    return state.merge(new, S.fact_ratings(*ratings))


def movies_kpi_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per-movie statistics kept as running totals; each run merges only new files of ratings."""
    store = TableStore.for_input(spark, raw_dir)
    return I.kpi_from_totals(merge_new_files(kpi_state(store), raw_dir))


def upsert_ratings_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The current rating per user and movie; each run merges only new files of ratings."""
    store = TableStore.for_input(spark, raw_dir)
    return merge_new_files(current_ratings_state(store), raw_dir)


def rater_sketches_by_period(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each movie's raters by month, year and to date, from stored monthly sketches; each run adds only new files of ratings."""
    schema = T._parse_datatype_string(SK.RATER_SKETCH_SCHEMA)
    state = MergedState(TableStore.for_input(spark, raw_dir), "rater_sketches", schema, SK.merge_rater_sketches)
    return SK.rater_sketches_by_period(merge_new_files(state, raw_dir))
