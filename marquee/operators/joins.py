"""Joins against the movie catalog.

The catalog is small next to the rating fact, and one movie can hold a large
share of all ratings. A broadcast hash join sends the catalog to every task and
never shuffles the fact, so the hot movie causes no skew. The catalog is
broadcast only after its row count is checked; above the limit the join is
left to the planner (sort-merge with adaptive skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest catalog side, in rows, that is broadcast. A catalog row holds an id,
# a title, a year and a genre list: a few hundred bytes, so this bounds the
# broadcast to a few hundred megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else ``df``.

    Counting runs one small job over the side's source.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def join_catalog(
    fact: DataFrame,
    catalog: DataFrame,
    how: str = "inner",
    on: str = "movie_id",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join fact rows to catalog rows on ``on``; every matching pair is a row."""
    return fact.join(bounded_broadcast(catalog, max_rows), on, how)
