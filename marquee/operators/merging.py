"""One id for each movie that the catalog lists under several."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import connected_components
from marquee.operators.joins import bounded_broadcast
from marquee.operators.quality import near_duplicate_titles


def merged_ids(dim: DataFrame) -> DataFrame:
    """``movie_id`` and ``merged_id``, the lowest id of the same movie, for all ids that are merged into another.

    Ids are the same movie if titles and years link them, directly or through other ids.
    """
    links = near_duplicate_titles(dim).select(
        F.explode("movie_ids").alias("a"), F.element_at("movie_ids", 1).alias("b")
    )
    return connected_components(links).select(F.col("node").alias("movie_id"), F.col("component").alias("merged_id"))


def under_merged_ids(rows: DataFrame, merged: DataFrame) -> DataFrame:
    """``rows`` with each ``movie_id`` replaced by its merged id; the old one stays as ``listed_id``."""
    return (
        rows.join(bounded_broadcast(merged), "movie_id", "left")
        .withColumn("listed_id", F.col("movie_id"))
        .withColumn("movie_id", F.coalesce("merged_id", "movie_id"))
        .select(*rows.columns, "listed_id")
    )


def merged_movies(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per movie, from catalog and fact rows under merged ids.

    Title, year and genres come from one catalog row of the merged id, the
    first in order of these columns. The ratings are totalled per listed id first.
    """
    rated = fact.groupBy("movie_id", "listed_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    entry = F.when(F.col("movie_id") == F.col("listed_id"), F.struct("title", "release_year", "genres"))
    listed = dim.where(F.col("movie_id").isNotNull()).groupBy("movie_id", "listed_id").agg(F.min(entry).alias("entry"))
    n = F.coalesce(F.sum("n"), F.lit(0))
    return (
        listed.unionByName(rated, allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(
            F.min("entry").alias("entry"),
            F.array_sort(F.collect_set("listed_id")).alias("merged_ids"),
            n.alias("total_ratings"),
            F.when(n > 0, F.sum("total") / n).alias("avg_rating"),
        )
        .select("movie_id", "entry.title", "entry.release_year", "entry.genres", "merged_ids", "total_ratings", "avg_rating")
    )
