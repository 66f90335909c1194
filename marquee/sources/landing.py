"""Landing the source CSV files into the bronze folder.

Each present source file is read in parallel with its declared all-string
schema, in fail-fast mode so that a row with too few or too many fields stops
the job, and written to the bronze folder under its landed name. Values are
kept exactly: quotes, commas, surrounding spaces and non-ASCII text survive.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.sources.raw import CSV_OPTIONS, read_raw_csv
from marquee.sources.tables import DATA, VERSION_PREFIX, committed_paths, mark_committed, new_version_name

# Source file name, landed file name and raw table of each dataset. Only the
# additional users' ratings are renamed on landing.
MANIFEST = (
    ("movies.csv", "movies.csv", "raw_movies"),
    ("user_rating_history.csv", "user_rating_history.csv", "raw_user_rating_history"),
    ("user_additional_rating.csv", "ratings_for_additional_users.csv", "raw_ratings_for_additional_users"),
    ("user_recommendation_history.csv", "user_recommendation_history.csv", "raw_user_recommendation_history"),
    ("movie_elicitation_set.csv", "movie_elicitation_set.csv", "raw_movie_elicitation_set"),
    ("belief_data.csv", "belief_data.csv", "raw_belief_data"),
)

REPORT_SCHEMA = "source_name string, landed_name string, status string, rows bigint"


def strip_scheme(path: str) -> str:
    """A path without its scheme and authority (``file:``, ``s3a://bucket``)."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", path).rstrip("/")


def names_in(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files and folders directly inside ``folder``, from one listing.

    Only file paths are collected, never contents. A missing folder is an error.
    """
    try:
        found = (
            spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
            .select("path")
            .collect()
        )
    except AnalysisException as err:
        raise FileNotFoundError(f"source folder {folder} does not exist") from err
    base = strip_scheme(folder)
    return {strip_scheme(row.path)[len(base) + 1 :].split("/")[0] for row in found}


#: Beside a landed version's rows: the source files they came from, and how many rows there are.
ORIGIN, ORIGIN_SCHEMA = "origin", "files string, rows bigint"


def source_state(spark: SparkSession, path: str) -> str:
    """The files of a source by path, size and time of change."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.concat_ws("|", "path", "length", F.unix_micros("modificationTime")).alias("file"))
    )
    return "\n".join(sorted(r.file for r in files.collect()))


def landed_before(spark: SparkSession, path: str, files: str) -> int | None:
    """The rows of the newest version under ``path`` if it came from just these source files."""
    versions = committed_paths(spark, f"{path}/{VERSION_PREFIX}*")
    if not versions:
        return None
    try:
        origin = spark.read.schema(ORIGIN_SCHEMA).json(f"{versions[-1]}/{ORIGIN}").first()
    except AnalysisException:
        return None
    return origin.rows if origin and origin.files == files else None


def write_raw_csv(df: DataFrame, path: str, files: str, rows: Callable[[], int]) -> None:
    """Write raw rows as a new CSV version under ``path``, header, quotes and spaces kept.

    Readers take the newest finished version, so landing changed sources replaces what
    they see without deleting anything. ``rows`` tells their number once they are written.
    """
    version, spark = f"{path}/{new_version_name()}", df.sparkSession
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{version}/{DATA}")
    spark.createDataFrame([(files, rows())], ORIGIN_SCHEMA).coalesce(1).write.json(f"{version}/{ORIGIN}")
    mark_committed(spark, version)


def land(spark: SparkSession, source_dir: str, bronze_dir: str) -> DataFrame:
    """Land every manifest file present in ``source_dir`` into ``bronze_dir``.

    Returns one report row per manifest entry: ``landed`` with the number of
    data rows, or ``skipped`` when the source file is absent. A missing
    source folder is an error. Sources that haven't changed since they were landed are
    reported again but not written, so a second run leaves the bronze folder as it is.
    """
    source_dir, bronze_dir = source_dir.rstrip("/"), bronze_dir.rstrip("/")
    present = names_in(spark, source_dir)
    report = []
    for source_name, landed_name, table in MANIFEST:
        src = f"{source_dir}/{source_name}"
        if source_name not in present:
            report.append((source_name, landed_name, "skipped", None))
            continue
        files, landed = source_state(spark, src), f"{bronze_dir}/{landed_name}"
        before = landed_before(spark, landed, files)
        if before is not None:
            report.append((source_name, landed_name, "landed", before))
            continue
        observed = Observation(f"landed_{table}")
        rows = read_raw_csv(spark, src, table, mode="FAILFAST").observe(
            observed, F.count(F.lit(1)).alias("rows")
        )
        write_raw_csv(rows, landed, files, lambda seen=observed: seen.get["rows"])
        report.append((source_name, landed_name, "landed", observed.get["rows"]))
    return spark.createDataFrame(report, REPORT_SCHEMA)
