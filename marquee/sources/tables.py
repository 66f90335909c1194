"""Stored tables with whole-table replacement that never shows a partial table.

A table is a folder of versions. Replacing it writes a complete new version
next to the old ones: first its rows under ``data``, then a small
``committed`` marker dataset once the rows are fully written. Readers take
the newest version that has the marker. A write that stops part way leaves a
version without it, which no reader sees, so a stopped run never exposes a
mix of old and new rows and a rerun simply writes another complete version.

The store only adds versions; it never deletes one. Pruning old versions is
left to whoever operates the storage.
"""

from __future__ import annotations

import hashlib
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee import session

VERSION_PREFIX = "version-"


def new_version_name() -> str:
    """A version name that sorts by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def input_key(path: str) -> str:
    """A short stable name for an input folder, to keep outputs of inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]


DATA = "data"
MARKER = "committed"


def mark_committed(spark: SparkSession, version_path: str) -> None:
    """Write the marker that makes a finished version visible to readers."""
    spark.createDataFrame([(version_path,)], "version string").coalesce(1).write.mode(
        "errorifexists"
    ).text(f"{version_path}/{MARKER}")


# An empty entry each table location starts with, so listing its versions
# always matches something and never fails on a new table.
SEED = f"{VERSION_PREFIX}0-seed"


def ensure_listable(spark: SparkSession, location: str) -> None:
    """Create the seed entry of a table location unless it exists ("ignore" mode)."""
    spark.createDataFrame([], "version string").write.mode("ignore").text(f"{location}/{SEED}/{MARKER}")


def committed_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Version folders matching ``pattern`` that carry a commit marker, oldest first.

    Lists the marker files through the data source API; only file names are
    collected, one per version. A pattern that matches nothing gives an empty
    list.
    """
    try:
        found = spark.read.format("binaryFile").load(f"{pattern}/{MARKER}").select("path").collect()
    except AnalysisException:
        return []
    versions = {row.path.rsplit("/", 2)[0] for row in found}
    return sorted(v for v in versions if not v.endswith(SEED))


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._listable: set[str] = set()

    @classmethod
    def for_input(cls, spark: SparkSession, raw_dir: str) -> "TableStore":
        """The store for tables derived from ``raw_dir``, under the session's shared folder."""
        return cls(spark, f"{session.storage_root(spark)}/tables/{input_key(raw_dir)}")

    def location(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> list[str]:
        """Committed versions of a table, oldest first."""
        if name not in self._listable:
            ensure_listable(self.spark, self.location(name))
            self._listable.add(name)
        return committed_paths(self.spark, f"{self.location(name)}/{VERSION_PREFIX}*")

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return versions[-1] if versions else None

    def current(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.read_version(path)

    def read_version(self, version_path: str) -> DataFrame:
        return self.spark.read.parquet(f"{version_path}/{DATA}")

    def replace_version(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as the new complete version of ``name``; return the version folder."""
        path = f"{self.location(name)}/{new_version_name()}"
        df.write.mode("errorifexists").parquet(f"{path}/{DATA}")
        mark_committed(self.spark, path)
        return path

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new complete version of ``name`` and return it as stored."""
        return self.read_version(self.replace_version(name, df))

