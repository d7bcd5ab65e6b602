"""Test column pruning, predicate pushdown and shuffle counts in physical plans."""

import re

import pytest

from encore.cli import JOBS
from encore.operators.aggregates import conditional_prob
from encore.operators.windows import look_back, neighbour_events, window_counts


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("top_songs", {"song_id"}),
        ("label_distribution", {"target"}),
        ("label_crosstab", {"source_system_tab,target", "msno,target", "msno,gender"}),
    ],
)
def test_scans_prune_unused_columns(spark, small_dir, plan_of, name, scans):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(JOBS[name](spark, small_dir))
    )
    assert {re.sub(r":\w+", "", schema) for schema in schemas} == scans


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("best_iteration", "split_name,val"),
        ("stored_vector_affinity", "field_name,gmf_user"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, plan_of, name, condition):
    assert f"EqualTo({condition})" in plan_of(JOBS[name](spark, small_dir))


@pytest.mark.parametrize(
    "name", ["user_value_probabilities", "roc_auc", "best_iteration"]
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, small_dir, plan_of, name
):
    plan = plan_of(JOBS[name](spark, small_dir))
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )


WINDOW_OPERATORS = {
    "window_counts": lambda df: window_counts(df, {"a": "a", "b": "b"}, [10, 500]),
    "neighbour_events": lambda df: neighbour_events(df, "a", ["b"]),
    "look_back": lambda df: look_back(df, {"a": "a", "b": "b"}, "a", ["b"]),
    "conditional_prob": lambda df: conditional_prob(df, "a", ["b", "c"]),
}


@pytest.mark.parametrize("operator", WINDOW_OPERATORS.values(), ids=WINDOW_OPERATORS)
def test_full_rows_are_shuffled_once(spark, plan_of, operator):
    df = spark.range(5000).selectExpr(
        "id AS seq", "id % 3 AS a", "id % 70 AS b", "id % 9 AS c", "hash(id) AS payload"
    )
    shuffles = re.findall(r"\) Exchange\nInput.*", plan_of(operator(df)))
    assert sum("payload" in shuffle for shuffle in shuffles) == 1
