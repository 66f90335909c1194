"""Structured Streaming versions of the fact, its running aggregates and the belief labels.

Raw rows arrive as files of the raw tables; each is read as a stream with the
declared all-string schema and typed exactly like the batch jobs, since the
batch operators are narrow and work unchanged on streaming DataFrames.

Every query runs with a checkpoint folder, so a stopped query restarts where
it left off. Sinks are exactly-once: the file sink commits through its own
log, and ``foreachBatch`` sinks record the epochs they merged (or merge
idempotently), so a replayed micro-batch changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import session
from marquee.functions import reference_columns as R
from marquee.operators import star as S
from marquee.operators import views as V
from marquee.operators.incremental import CURRENT_STATE_SCHEMA, merge_current_ratings
from marquee.plans.incremental import MergedState
from marquee.sources.raw import raw_schema
from marquee.sources.tables import DATA, VERSION_PREFIX, TableStore, committed_paths, ensure_listable, input_key

# Late rows can arrive up to this long after newer ones; windows close after it.
DEFAULT_LATENESS = "1 day"
# Whole-second times: a gap window of 30 minutes and one second puts rows
# exactly 30 minutes apart in one session, and rows further apart in two.
SESSION_GAP_SECONDS = 1801


def raw_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream one raw table of ``folder``, a file or a folder of part files, with its declared schema.

    All files that wait are read as one micro-batch, so how a backlog is split
    into files doesn't make rows late.
    """
    return spark.readStream.schema(raw_schema(table)).parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def fact_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fact rows of both rating tables as one stream."""
    return S.fact_ratings(
        raw_stream(spark, folder, "raw_user_rating_history"),
        raw_stream(spark, folder, "raw_ratings_for_additional_users"),
    )


class StreamLocations:
    """Output and checkpoint folders of one streaming job over one input folder."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        base = f"{session.storage_root(spark)}/streams/{input_key(folder)}/{job}"
        self.output = f"{base}/output"
        self.checkpoint = f"{base}/checkpoint"
        self.tables = TableStore(spark, f"{base}/tables")


def run_to_end(writer) -> None:
    """Start a stream that processes all available input, then wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(df: DataFrame, where: StreamLocations) -> DataFrame:
    """Append a stream to Parquet files exactly once; return the files as a batch table."""
    run_to_end(
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", where.checkpoint)
        .option("path", where.output)
    )
    return df.sparkSession.read.schema(df.schema).parquet(where.output)


def settle_in_batches(
    stream: DataFrame, where: StreamLocations, schema: str, settle: Callable[[DataFrame, DataFrame], DataFrame]
) -> DataFrame:
    """Run a stream whose rows wait in a stored table, not in memory, until they are settled; return the settled rows.

    ``settle`` gets the rows of a micro-batch and those kept from the one before. It returns rows of ``schema``
    with a column ``settled``: true for results, false for rows to keep. A micro-batch that is
    replayed starts from the same kept rows and replaces what it wrote before.
    """
    spark, tables = where.tables.spark, where.tables
    stored = f"{schema}, settled boolean"

    def merge(batch: DataFrame, epoch_id: int) -> None:
        arrived = tables.replace(f"arrived/{epoch_id:012d}", batch)
        before = tables.current_path(f"settled/{epoch_id - 1:012d}") if epoch_id else None
        kept = tables.read_version(before) if before else spark.createDataFrame([], stored)
        tables.replace_version(f"settled/{epoch_id:012d}", settle(arrived, kept.where("NOT settled").drop("settled")))

    run_to_end(stream.writeStream.option("checkpointLocation", where.checkpoint).foreachBatch(merge))
    ensure_listable(spark, tables.location("settled/none"))
    versions = committed_paths(spark, f"{tables.location('settled')}/*/{VERSION_PREFIX}*")
    newest = {version.rsplit("/", 1)[0]: f"{version}/{DATA}" for version in versions}
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(stored).parquet(*newest.values()).where("settled").drop("settled")


def watermark(rows: DataFrame, time: Column, lateness: str) -> Column:
    """The newest ``time`` of ``rows`` less ``lateness``; NULL without rows."""
    newest = rows.agg(F.unix_micros(F.max(time))).first()[0]
    return F.timestamp_micros(F.lit(newest).cast("long")) - F.expr(f"INTERVAL {lateness}")


def streaming_fact_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Type each arriving rating row like the batch fact and append it to the fact files."""
    session.configure(spark)
    where = StreamLocations(spark, folder, "fact_ratings")
    return append_to_files(fact_stream(spark, folder), where)


def streaming_belief_labels(spark: SparkSession, folder: str, dim: DataFrame | None = None) -> DataFrame:
    """Label each arriving belief record against the static movie dimension and append it."""
    session.configure(spark)
    if dim is None:
        from marquee.plans.star import Star

        dim = Star(spark, folder).dim
    where = StreamLocations(spark, folder, "belief_labels")
    labelled = V.belief_analysis(raw_stream(spark, folder, "raw_belief_data"), dim)
    return append_to_files(labelled, where)


def upsert_by_key(store: TableStore, name: str, updates: DataFrame, keys: list[str]) -> None:
    """Replace the rows of ``keys`` present in ``updates`` in the stored table."""
    current = store.current_path(name)
    if current is None:
        store.replace_version(name, updates)
        return
    kept = store.read_version(current).join(updates.select(*keys), keys, "left_anti")
    store.replace_version(name, kept.unionByName(updates))


def streaming_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-movie counts and means, updated every micro-batch.

    The totals live in the stream's state store (one row per movie, no
    watermark, so late rows count); each micro-batch upserts the movies it
    changed into a keyed table. Replaying a micro-batch rewrites the same
    totals, so the table is exact after restarts.
    """
    session.configure(spark)
    where = StreamLocations(spark, folder, "movie_counts")
    totals = fact_stream(spark, folder).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("total_ratings"), F.sum("rating").alias("rating_sum")
    )

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        # The batch is read twice; its stateful totals are computed once.
        batch.persist()
        upsert_by_key(where.tables, "movie_totals", batch, ["movie_id"])
        batch.unpersist()

    run_to_end(
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", where.checkpoint)
        .foreachBatch(upsert)
    )
    table = where.tables.current("movie_totals")
    return table.select(
        "movie_id", "total_ratings", (F.col("rating_sum") / F.col("total_ratings")).alias("avg_rating")
    )


def streaming_latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each streamed rating into the keyed current-ratings table.

    Each micro-batch merges into the table through a ledger of epochs, and
    the merge itself keeps the later (then higher) rating, so arrival order,
    batch boundaries and replays do not change the result.
    """
    session.configure(spark)
    where = StreamLocations(spark, folder, "latest_ratings")
    state = MergedState(where.tables, "current_ratings", CURRENT_STATE_SCHEMA, merge_current_ratings)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        state.merge([f"epoch-{epoch_id:012d}"], batch)

    run_to_end(
        fact_stream(spark, folder)
        .writeStream.option("checkpointLocation", where.checkpoint)
        .foreachBatch(merge)
    )
    return state.state()


def streaming_hourly_counts_watermark(
    spark: SparkSession, folder: str, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Ratings per event-time hour, each hour final once the watermark passes it.

    Rows older than the watermark when they arrive are dropped; hours still
    open when the input ends are not emitted.
    """
    session.configure(spark)
    where = StreamLocations(spark, folder, "hourly_counts")
    hourly = (
        fact_stream(spark, folder)
        .withWatermark("rating_ts", lateness)
        .groupBy(F.window("rating_ts", "1 hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("ratings"))
        .select(
            F.col("hour.start").alias("hour_start"),
            F.col("hour.end").alias("hour_end"),
            "ratings",
        )
    )
    return append_to_files(hourly, where)


def streaming_user_sessions(
    spark: SparkSession, folder: str, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Sessions of streamed ratings per user, closed by the event-time watermark.

    A session collects a user's ratings with at most 30 minutes between
    neighbours; it is emitted once the watermark passes its end.
    """
    session.configure(spark)
    where = StreamLocations(spark, folder, "user_sessions")
    gap = F.make_interval(secs=F.lit(SESSION_GAP_SECONDS))

    def settle(arrived: DataFrame, kept: DataFrame) -> DataFrame:
        late = F.col("rating_ts") + gap <= watermark(kept, F.col("session_end"), lateness)
        single = arrived.where(~F.coalesce(late, F.lit(False))).select(
            "user_id",
            F.col("rating_ts").alias("session_start"),
            F.col("rating_ts").alias("session_end"),
            F.lit(1).cast("long").alias("ratings"),
        )
        length = F.unix_seconds("session_end") - F.unix_seconds("session_start")
        window = F.session_window("session_start", F.make_interval(secs=length + SESSION_GAP_SECONDS))
        newest = arrived.select(F.col("rating_ts").alias("at")).unionByName(kept.select(F.col("session_end").alias("at")))
        closed = F.col("session_end") + gap <= watermark(newest, F.col("at"), lateness)
        return (
            single.unionByName(kept)
            .groupBy("user_id", window.alias("s"))
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("ratings").alias("ratings"),
            )
            .select("user_id", "session_start", "session_end", "ratings", closed.alias("settled"))
        )

    schema = "user_id bigint, session_start timestamp, session_end timestamp, ratings bigint"
    return settle_in_batches(fact_stream(spark, folder).select("user_id", "rating_ts"), where, schema, settle)


def streaming_recommendation_outcomes(
    spark: SparkSession, folder: str, lateness: str = "120 days", answer_within: str = "30 days"
) -> DataFrame:
    """Each recommendation with every rating it led to in time, or alone once none can come any more.

    Two streams are joined. A rating is written with its recommendation as soon as both have arrived; an unanswered
    recommendation once the watermark passes the last moment for an answer. The watermark follows
    the newest row of all three tables, and rows older than it when they arrive may be left out.
    """
    session.configure(spark)
    where = StreamLocations(spark, folder, "recommendation_outcomes")
    shown = S.recommendation_history_typed(raw_stream(spark, folder, "raw_user_recommendation_history"))
    shown = shown.dropna(subset=["user_id", "movie_id", "shown_at"])
    columns = ["user_id", "movie_id", "shown_at", "predicted_rating", "rating_ts", "rating", "src"]
    both = shown.unionByName(fact_stream(spark, folder), allowMissingColumns=True).select(*columns)
    at = F.coalesce("shown_at", "rating_ts")
    wait = F.expr(f"INTERVAL {answer_within}")

    def settle(arrived: DataFrame, kept: DataFrame) -> DataFrame:
        late = F.coalesce(at <= watermark(kept, at, lateness), F.lit(False))
        passed = watermark(arrived.unionByName(kept), at, lateness)
        rows = arrived.where(~late).withColumn("new", F.lit(True)).unionByName(kept.withColumn("new", F.lit(False)))
        recommended = rows.where("shown_at IS NOT NULL").drop("rating_ts", "rating", "src")
        rated = rows.where("rating_ts IS NOT NULL").select(
            F.col("user_id").alias("rater"), F.col("movie_id").alias("rated_movie"), "rating_ts", "rating", "src",
            F.col("new").alias("new_rating"),
        )
        answers = (F.col("user_id") == F.col("rater")) & (F.col("movie_id") == F.col("rated_movie"))
        answers &= F.col("rating_ts").between(F.col("shown_at"), F.col("shown_at") + wait)
        # Pairs of two kept rows were written before.
        due = F.when(F.col("rating_ts").isNull(), F.col("shown_at") + wait < passed).otherwise(F.col("new") | F.col("new_rating"))
        outcomes = recommended.join(rated, answers, "left").where(due).select(*columns, F.lit(True).alias("settled"))
        # Ratings stay as long as the recommendations they can answer.
        waiting = rows.where(at + wait >= passed).select(*columns, F.lit(False).alias("settled"))
        return outcomes.unionByName(waiting)

    schema = (
        "user_id bigint, movie_id bigint, shown_at timestamp, predicted_rating double, "
        "rating_ts timestamp, rating double, src string"
    )
    return settle_in_batches(both, where, schema, settle)


# Reference SQL (DuckDB): the running counts once all input has streamed in.

MOVIE_COUNTS_SQL = R.with_tables(
    "SELECT movie_id, count(*) AS total_ratings, avg(rating) AS avg_rating FROM fact GROUP BY movie_id",
    fact=S.FACT_RATINGS_SQL,
)
