"""Session settings the jobs rely on, and where they keep what they write."""

from __future__ import annotations

from pyspark.sql import SparkSession

from marquee import __version__

# Settings every job needs for correct results. Calendar parts and date-time
# text are read in UTC.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that help at scale; applied only where the session leaves them unset.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rating rows take some eight bytes in Parquet, and a scan task may keep a partial sum for each row.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Shuffled rating rows are as small, and grouping them takes many times their size in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


# Shuffles start with at least this many partitions per core; adaptive
# execution then merges small neighbours up to its advisory size, so a large
# input is not squeezed into a few oversized, spilling partitions.
INITIAL_PARTITIONS_PER_CORE = 4
# And with at least this many, so that the memory of a task that groups rows by
# nearly unique keys doesn't depend on how few cores there are.
LEAST_INITIAL_PARTITIONS = 512


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs need on a session and return it."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    for key, value in RECOMMENDED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    initial = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(initial, None) is None:
        cores = spark.sparkContext.defaultParallelism
        shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.conf.set(initial, str(max(shuffle, INITIAL_PARTITIONS_PER_CORE * cores, LEAST_INITIAL_PARTITIONS)))
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder that jobs write their tables, checkpoints and streams to.

    It is the cluster's checkpoint folder: ``spark.checkpoint.dir`` or the one
    set with ``SparkContext.setCheckpointDir``. It must be on storage every
    executor can reach, never a machine-local folder. Each library version
    keeps its state apart, so stream checkpoints and merge ledgers written by
    an older version are never resumed by a newer one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared storage configured: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) to a folder on shared storage"
        )
    return f"{root.rstrip('/')}/marquee/{__version__}"


def build_session(app_name: str = "marquee", master: str | None = None) -> SparkSession:
    """A session with the required settings, for command-line use; no web UI is started."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def written_copy(df, label: str = "step"):
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Cuts the plan's lineage the way ``checkpoint()`` does, but computes the
    rows once. Each call writes a new folder; nothing is overwritten.
    """
    import uuid

    path = f"{storage_root(df.sparkSession)}/scratch/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
