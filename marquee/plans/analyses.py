"""Jobs for the analyses beyond the published views.

Each job takes a session and a folder of raw tables and returns a lazy
DataFrame built from the star schema of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import beliefs as B
from marquee.operators import current as CU
from marquee.operators import distributions as D
from marquee.operators import genres as G
from marquee.operators import graphs as GR
from marquee.operators import history as H
from marquee.operators import orders as OR
from marquee.operators import quality as Q
from marquee.operators import recommendations as R
from marquee.operators import shifts as SH
from marquee.operators import similarity as SIM
from marquee.operators import sketches as SK
from marquee.operators import time_series as TS
from marquee.operators import views as V
from marquee.plans.star import Star
from marquee.sources.raw import RAW_COLUMNS


# Calendar activity


def monthly_active_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    return TS.monthly_active_users(Star(spark, raw_dir).fact)


def new_users_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return TS.new_users_by_month(Star(spark, raw_dir).fact)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return TS.cohort_retention(Star(spark, raw_dir).fact)


def rolling_monthly_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    return TS.rolling_monthly_volume(V.ratings_heatmap(Star(spark, raw_dir).fact))


def trending_movies_weekly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return TS.trending_movies_weekly(Star(spark, raw_dir).fact)


def hour_weekday_pattern(spark: SparkSession, raw_dir: str) -> DataFrame:
    return TS.hour_weekday_pattern(Star(spark, raw_dir).fact)


def movie_yearly_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return TS.movie_yearly_ratings(Star(spark, raw_dir).fact)


def user_sessions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return TS.user_sessions(Star(spark, raw_dir).fact)


# Genres and release years


def genre_monthly_volume(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return G.genre_monthly_volume(star.fact, star.dim)


def user_genre_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return G.user_genre_profile(star.fact, star.dim)


def genre_popularity_vs_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return G.genre_popularity_vs_quality(V.genre_performance(star.fact, star.dim))


def top_movies_per_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return G.top_movies_per_genre(star.fact, star.dim)


def genre_share_by_cohort(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return G.genre_share_by_cohort(star.fact, star.dim)


def genre_cooccurrence(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.genre_cooccurrence(Star(spark, raw_dir).dim)


def genre_vocabulary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return G.genre_vocabulary(Star(spark, raw_dir).raw.movies)


def release_decade_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return G.release_decade_performance(star.fact, star.dim)


def rating_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return G.rating_cube(star.fact, star.dim)


def rating_age_at_release(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return G.rating_age_at_release(star.fact, star.dim)


# Distributions


def movie_rating_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.movie_rating_histogram(Star(spark, raw_dir).fact)


def rating_value_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.rating_value_distribution(Star(spark, raw_dir).fact)


def movie_median_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.movie_median_rating(Star(spark, raw_dir).fact)


def out_of_scale_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.out_of_scale_ratings(Star(spark, raw_dir).fact)


def user_activity_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.user_activity_segments(V.user_activity(Star(spark, raw_dir).fact))


def cohort_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.cohort_summary(Star(spark, raw_dir).fact)


def users_in_both_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return D.users_in_both_cohorts(Star(spark, raw_dir).fact)


# Data quality


def raw_table_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = Star(spark, raw_dir).raw
    return Q.raw_table_profile({name: raw.table(name) for name in RAW_COLUMNS})


def rating_timestamp_formats(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = Star(spark, raw_dir).raw
    return Q.rating_timestamp_formats(raw.primary_ratings, raw.additional_ratings)


def exact_duplicate_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.exact_duplicate_ratings(Star(spark, raw_dir).fact)


def duplicate_movie_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.duplicate_movie_ids(Star(spark, raw_dir).dim)


def near_duplicate_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.near_duplicate_titles(Star(spark, raw_dir).dim)


def unknown_movie_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return Q.unknown_movie_ratings(star.fact, star.dim)


def movies_never_rated(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return Q.movies_never_rated(star.fact, star.dim)


# Current ratings


def latest_rating_per_user_movie(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CU.latest_rating_per_user_movie(Star(spark, raw_dir).fact)


def rerating_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return CU.rerating_changes(Star(spark, raw_dir).fact)


# Sketches and samples


def approx_distinct_users_per_movie(spark: SparkSession, raw_dir: str) -> DataFrame:
    return SK.approx_distinct_users_per_movie(Star(spark, raw_dir).fact)


def approx_rating_quantiles_by_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return SK.approx_rating_quantiles_by_genre(star.fact, star.dim)


def heavy_hitter_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    return SK.heavy_hitter_movies(Star(spark, raw_dir).fact)


def sample_fact_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return SK.sample_fact_ratings(Star(spark, raw_dir).fact)


# Beliefs


def belief_analysis_with_study(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return V.belief_analysis(star.raw.beliefs, star.dim, extra=("month_idx", "source"))


def belief_accuracy_by_certainty(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.belief_accuracy_by_certainty(belief_analysis_with_study(spark, raw_dir))


def belief_accuracy_by_genre(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.belief_accuracy_by_genre(belief_analysis_with_study(spark, raw_dir))


def belief_accuracy_by_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.belief_accuracy_by_source(belief_analysis_with_study(spark, raw_dir))


def belief_accuracy_by_user(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.belief_accuracy_by_user(belief_analysis_with_study(spark, raw_dir))


def belief_surprise_by_certainty(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.belief_surprise_by_certainty(belief_analysis_with_study(spark, raw_dir))


def belief_calibration_by_certainty(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.belief_calibration_by_certainty(belief_analysis_with_study(spark, raw_dir))


def belief_monthly_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.belief_monthly_summary(Star(spark, raw_dir).beliefs)


def belief_prediction_then_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.belief_prediction_then_outcome(Star(spark, raw_dir).beliefs)


def watch_to_answer_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    return B.watch_to_answer_lag(Star(spark, raw_dir).beliefs)


def elicitation_response_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return B.elicitation_response_coverage(star.elicitation, star.beliefs)


# Recommendations


def recommendation_vs_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return R.recommendation_vs_outcome(star.fact, star.recommendations)


def recommendation_hit_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return R.recommendation_hit_rate(star.fact, star.recommendations)


def recommendation_calibration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.recommendation_calibration(recommendation_vs_outcome(spark, raw_dir))


def recommendation_list_sizes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return R.recommendation_list_sizes(Star(spark, raw_dir).recommendations)


def recommended_vs_rated_movies(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return R.recommended_vs_rated_movies(star.fact, star.recommendations)


def recommendation_uplift(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return R.recommendation_uplift(star.recommendations, star.fact)


# Item-to-item


def movie_pair_corating(spark: SparkSession, raw_dir: str) -> DataFrame:
    return SIM.movie_pair_corating(Star(spark, raw_dir).fact)


def movie_similarity_cosine(spark: SparkSession, raw_dir: str) -> DataFrame:
    current = CU.latest_rating_per_user_movie(Star(spark, raw_dir).fact)
    return SIM.movie_similarity_cosine(current)


def next_movie_rank(spark: SparkSession, raw_dir: str) -> DataFrame:
    return GR.next_movie_rank(latest_rating_per_user_movie(spark, raw_dir))


def movie_communities(spark: SparkSession, raw_dir: str) -> DataFrame:
    return GR.movie_communities(movie_pair_corating(spark, raw_dir))


# Histories of users and movies


def belief_prior_experience(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return H.belief_prior_experience(star.beliefs, star.fact)


def user_movie_journey(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return H.user_movie_journey(star.recommendations, star.beliefs, star.fact)


def rating_order_patterns(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return OR.rating_order_patterns(star.fact, star.dim)


# Changes, spelling and the time that ratings take


def movie_rating_shifts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return SH.movie_rating_shifts(Star(spark, raw_dir).fact)


def misspelt_titles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return Q.misspelt_titles(Star(spark, raw_dir).dim)


def time_to_rating(spark: SparkSession, raw_dir: str) -> DataFrame:
    star = Star(spark, raw_dir)
    return R.time_to_rating(star.recommendations, star.fact)
