"""Small helpers the operators share."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SPACE_CLASS = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def field(df: DataFrame, name: str, kind: str) -> Column:
    """A column of ``df`` as ``kind``; nulls where ``df`` has no such column."""
    return F.col(f"`{name}`").cast(kind) if name in df.columns else F.lit(None).cast(kind)


def word_count(text: Column) -> Column:
    """Number of words in a text; null counts as empty."""
    return F.size(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))).cast("long")


def local_table(spark, rows: list[tuple], schema: str) -> DataFrame:
    """A DataFrame over a few rows that the driver holds, of known size to the planner."""
    kinds = to_arrow_schema(T._parse_datatype_string(schema))
    columns = list(zip(*rows, strict=True)) or [[] for _ in kinds]
    return spark.createDataFrame(
        pa.Table.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds, strict=True)], schema=kinds)
    )


def renamed(df: DataFrame, replaced: tuple[str, ...] = ()) -> tuple[DataFrame, dict[str, str]]:
    """``df`` without the columns ``replaced``, its others under names that no operator uses, and these by the old ones."""
    names = {c: f"column {i}" for i, c in enumerate(df.columns) if c not in replaced}
    return df.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items())), names


def named_back(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with the columns of ``names`` under their old names again."""
    return df.withColumnsRenamed({n: c for c, n in names.items()})
