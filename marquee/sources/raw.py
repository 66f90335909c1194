"""The six raw tables: declared all-string schemas and readers.

Each raw table is declared by its column list; every column is a nullable
string and nothing is inferred. CSV files bind columns by position after one
header row. Parquet copies bind them by name, and a missing declared column is
an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources.tables import DATA, VERSION_PREFIX, committed_paths

# Declared columns of each raw table, in file order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_movies": ("movieId", "title", "genres"),
    "raw_user_rating_history": ("userId", "movieId", "rating", "tstamp"),
    "raw_ratings_for_additional_users": ("userId", "movieId", "rating", "tstamp"),
    "raw_user_recommendation_history": ("userId", "tstamp", "movieId", "predictedRating"),
    "raw_movie_elicitation_set": ("movieId", "month_idx", "source", "tstamp"),
    "raw_belief_data": (
        "userId",
        "movieId",
        "isSeen",
        "watchDate",
        "userElicitRating",
        "userPredictRating",
        "userCertainty",
        "tstamp",
        "month_idx",
        "source",
        "systemPredictRating",
    ),
}

# Landed CSV file of each raw table in the bronze folder.
RAW_FILES: dict[str, str] = {
    "raw_movies": "movies.csv",
    "raw_user_rating_history": "user_rating_history.csv",
    "raw_ratings_for_additional_users": "ratings_for_additional_users.csv",
    "raw_user_recommendation_history": "user_recommendation_history.csv",
    "raw_movie_elicitation_set": "movie_elicitation_set.csv",
    "raw_belief_data": "belief_data.csv",
}

# CSV options shared by reading and writing raw files: doubled quotes escape a
# quote, and spaces around values are data.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def raw_schema(table: str) -> T.StructType:
    """All-string schema of a raw table."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


def read_raw_csv(spark: SparkSession, path: str, table: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read a raw CSV file or folder with the table's declared schema.

    ``mode="FAILFAST"`` makes a row with too few or too many fields fail the
    job, provided every column is read.
    """
    return (
        spark.read.schema(raw_schema(table))
        .options(**CSV_OPTIONS)
        .option("mode", mode)
        .option("enforceSchema", "true")
        .csv(path)
    )


def read_raw_parquet(spark: SparkSession, path: str | list[str], table: str) -> DataFrame:
    """Read a Parquet copy of a raw table, or some of its files, keeping exactly its declared columns."""
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    missing = [c for c in RAW_COLUMNS[table] if c not in df.columns]
    if missing:
        raise ValueError(f"{table} at {path} lacks declared columns {missing}")
    return df.select([F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]])


class RawTables:
    """The six raw tables of one folder, read lazily by name.

    ``folder`` holds either ``<table>.parquet`` copies (``fmt="parquet"``) or
    the landed CSV files named in ``RAW_FILES`` (``fmt="csv"``); a landed name
    that holds versions is read at its newest finished version.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt

    def path(self, table: str) -> str:
        if self.fmt == "csv":
            landed = f"{self.folder}/{RAW_FILES[table]}"
            versions = committed_paths(self.spark, f"{landed}/{VERSION_PREFIX}*")
            return f"{versions[-1]}/{DATA}" if versions else landed
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        if table not in RAW_COLUMNS:
            raise KeyError(f"unknown raw table {table}")
        if self.fmt == "csv":
            return read_raw_csv(self.spark, self.path(table), table)
        return read_raw_parquet(self.spark, self.path(table), table)

    @property
    def movies(self) -> DataFrame:
        return self.table("raw_movies")

    @property
    def primary_ratings(self) -> DataFrame:
        return self.table("raw_user_rating_history")

    @property
    def additional_ratings(self) -> DataFrame:
        return self.table("raw_ratings_for_additional_users")

    @property
    def recommendations(self) -> DataFrame:
        return self.table("raw_user_recommendation_history")

    @property
    def elicitation_set(self) -> DataFrame:
        return self.table("raw_movie_elicitation_set")

    @property
    def beliefs(self) -> DataFrame:
        return self.table("raw_belief_data")
