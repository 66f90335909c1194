"""Jobs for the star schema and the published views.

Each job takes a session and a folder of raw tables and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import star as S
from marquee.operators import views as V
from marquee.plans.star import Star


def dim_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star(spark, raw_dir).dim


def fact_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star(spark, raw_dir).fact


def movies_kpi(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return V.movies_kpi(star.fact, star.dim)


def top_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.top_movies(movies_kpi(spark, raw_dir))


def genre_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return V.genre_performance(star.fact, star.dim)


def ratings_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.ratings_heatmap(Star(spark, raw_dir).fact)


def popularity_vs_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.popularity_vs_quality(movies_kpi(spark, raw_dir))


def user_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.user_activity(Star(spark, raw_dir).fact)


def belief_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return V.belief_analysis(star.raw.beliefs, star.dim)


def most_rated_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return V.most_rated_movies(movies_kpi(spark, raw_dir))


def belief_data_typed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star(spark, raw_dir).beliefs


def recommendation_history_typed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star(spark, raw_dir).recommendations


def elicitation_set_typed(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Star(spark, raw_dir).elicitation


def fact_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return S.fact_rejects(star.raw.primary_ratings, star.raw.additional_ratings)
