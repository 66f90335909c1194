"""Physical plans of the core queries: the shapes that keep them cheap at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from marquee import session
from marquee.plans import analyses as A
from marquee.plans import views as V


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


CORE = [
    V.movies_kpi,
    V.top_movies,
    V.genre_performance,
    V.ratings_heatmap,
    V.popularity_vs_quality,
    V.user_activity,
    V.belief_analysis,
    V.most_rated_movies,
    A.latest_rating_per_user_movie,
    A.user_sessions,
    A.recommendation_vs_outcome,
    A.cohort_retention,
    A.genre_cooccurrence,
]


@pytest.mark.parametrize("job", CORE, ids=[j.__name__ for j in CORE])
def test_no_python_rows_and_no_pair_products(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_catalog_joins_broadcast(spark, sf0001):
    for job in (V.movies_kpi, V.genre_performance, V.belief_analysis):
        text = plan_text(job(spark, sf0001))
        assert "BroadcastHashJoin" in text
        assert "SortMergeJoin" not in text


def test_top_k_without_global_sort(spark, sf0001):
    text = plan_text(V.top_movies(spark, sf0001))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text.lower()


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    text = plan_text(V.belief_analysis(spark, sf0001))
    assert "PushedFilters: [IsNotNull(isSeen), EqualTo(isSeen,1)]" in text
    heatmap = plan_text(V.ratings_heatmap(spark, sf0001))
    assert "ReadSchema: struct<userId:string,movieId:string,rating:string,tstamp:string>" in heatmap


def test_partial_aggregation_before_shuffle(spark, sf0001):
    text = plan_text(V.movies_kpi(spark, sf0001))
    assert "HashAggregate" in text and "partial_" in text


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from marquee.plans import analyses as A2

    def collect(job):
        rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in job(spark, sf0001).collect()]
        return sorted(rows, key=lambda row: tuple((v is not None, str(v)) for v in row))

    jobs = (V.movies_kpi, V.user_activity, A2.user_sessions, A2.cohort_retention, A2.recommendation_vs_outcome)
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "1")
        one = [collect(j) for j in jobs]
        for k in keys:
            spark.conf.set(k, "13")
        many = [collect(j) for j in jobs]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert one == many


def test_grouping_nearly_unique_rows_takes_little_memory_a_task(spark):
    session.configure(spark)
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16m"
    fresh = session.configure(spark.newSession())
    assert int(fresh.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")) >= 512


def test_scan_tasks_read_few_ratings(spark):
    assert session.configure(spark.newSession()).conf.get("spark.sql.files.maxPartitionBytes") == "16m"


def test_cube_multiplies_no_rows_before_a_shuffle(spark, sf0001):
    plan = plan_text(A.rating_cube(spark, sf0001))
    assert "Expand" not in plan and plan.count("REPARTITION_BY_NUM") == 1


def test_sessions_join_up_without_a_join(spark, sf0001):
    assert "Join" not in plan_text(A.user_sessions(spark, sf0001))
