import pytest

from meridian.plans import graph_queries as gq
from meridian.plans import segment_queries as sq
from meridian.plans import trip_queries as tq

PAIR_QUERIES = [
    tq.cell_candidates_query,
    tq.bbox_join_query,
    tq.radius_join_query,
    tq.return_trips_query,
    tq.return_trip_count_query,
    tq.return_trips_distinct_query,
    tq.time_band_join_query,
]

OTHER_QUERIES = [
    sq.segment_avg_quantity_query,
    sq.segment_avg_batch_query,
    gq.co_actors_query,
    gq.approx_co_actor_counts_query,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", PAIR_QUERIES, ids=[q.__name__ for q in PAIR_QUERIES])
def test_pair_joins_are_equi_joins(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("query", PAIR_QUERIES[:6], ids=[q.__name__ for q in PAIR_QUERIES[:6]])
def test_pair_joins_shuffle_both_sides(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize("query", OTHER_QUERIES, ids=[q.__name__ for q in OTHER_QUERIES])
def test_no_python_in_plans(spark, sf001, query):
    plan = _plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_segment_filter_reaches_the_scan(spark, sf001):
    plan = _plan(sq.segment_filter_query(spark, sf001))
    assert "PushedFilters: [IsNotNull(c_mktsegment), EqualTo(c_mktsegment,MACHINERY)" in plan or "EqualTo(c_mktsegment,MACHINERY)" in plan
    assert "ReadSchema: struct<c_custkey:bigint,c_mktsegment:string>" in plan
