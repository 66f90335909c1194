"""The star schema and the published views against their reference SQL."""

import pytest

from marquee.operators import star as S
from marquee.operators import views as V
from marquee.plans import views as J

FOLDERS = ["sf0001", "sf001", "odd"]

CASES = [
    (J.dim_movies, S.DIM_MOVIES_SQL, False),
    (J.fact_ratings, S.FACT_RATINGS_SQL, False),
    (J.fact_rejects, S.FACT_REJECTS_SQL, False),
    (J.belief_data_typed, S.BELIEF_DATA_TYPED_SQL, False),
    (J.recommendation_history_typed, S.RECOMMENDATION_HISTORY_TYPED_SQL, False),
    (J.elicitation_set_typed, S.ELICITATION_SET_TYPED_SQL, False),
    (J.movies_kpi, V.MOVIES_KPI_SQL, False),
    (J.top_movies, V.TOP_MOVIES_SQL, True),
    (J.genre_performance, V.GENRE_PERFORMANCE_SQL, True),
    (J.ratings_heatmap, V.RATINGS_HEATMAP_SQL, True),
    (J.popularity_vs_quality, V.POPULARITY_VS_QUALITY_SQL, False),
    (J.user_activity, V.USER_ACTIVITY_SQL, False),
    (J.belief_analysis, V.BELIEF_ANALYSIS_SQL, False),
    (J.most_rated_movies, V.MOST_RATED_MOVIES_SQL, True),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, matches_sql, folder, job, sql, ordered):
    path = request.getfixturevalue(folder)
    matches_sql(job(spark, path), sql, path, ordered=ordered)
