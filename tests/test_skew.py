"""Test that joins and per-key counts keep all rows and stay balanced when one key holds a third of the rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.operators import aggregates
from encore.operators.joins import Lookup, join_lookups
from encore.operators.skew import HotKeys

NUM_ROWS = 9000


@pytest.fixture(scope="module")
def facts(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 = 1 THEN NULL ELSE pmod(hash(id), 700) END AS k",
        "nullif(pmod(hash(id, 1), 4), 3) AS a",
        "if(id = 0, 'rare', string(nullif(pmod(hash(id, 2), 900), 0))) AS b",
    )


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def max_rows_per_task(rows) -> int:
    return max(Counter(row.task for row in rows).values())


def test_only_hot_key_is_salted(facts):
    num_salts = HotKeys.find(facts, ["k"]).ways(["k"])
    assert facts.filter(num_salts > 1).select("k", num_salts).distinct().collect() == [
        (0, 16)
    ]
    assert not HotKeys.find(facts, ["id"])
    assert not HotKeys.find(facts.filter("id < 0"), ["k"])


@pytest.mark.usefixtures("without_broadcast", "fixed_partitions")
def test_large_lookup_join_is_salted_and_preserves_all_rows(spark, facts, capsys):
    lookup_df = spark.range(600).selectExpr("id AS k", "id * 2 AS twice")
    joined_df = join_lookups(facts, Lookup(lookup_df, "k")).withColumn(
        "task", F.spark_partition_id()
    )
    assert "Broadcast" not in get_query_plan(joined_df, capsys)
    rows = joined_df.collect()
    assert sorted(row.id for row in rows) == list(range(NUM_ROWS))
    assert all(
        row.twice == (row.k * 2 if row.k in range(600) else None) for row in rows
    )
    assert max_rows_per_task(rows) < NUM_ROWS / 4


def test_only_small_lookups_are_broadcast(spark, facts, capsys):
    lookup_df = spark.range(10**9).selectExpr("id AS k", "id * 2 AS twice")
    assert "Broadcast" not in get_query_plan(
        join_lookups(facts, Lookup(lookup_df, "k")), capsys
    )
    assert "Broadcast" in get_query_plan(
        join_lookups(facts, Lookup(lookup_df.filter("k < 5"), "k", size=200)), capsys
    )


@pytest.mark.usefixtures("fixed_partitions")
def test_pair_counts_and_conditional_probs_handle_hot_key(facts):
    result_df = aggregates.conditional_prob(
        aggregates.add_pair_counts(facts, "k", ["a", "b"]),
        "k",
        ["a", "b"],
        source=facts,
    )
    rows = result_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == list(range(NUM_ROWS))
    assert max_rows_per_task(rows) < NUM_ROWS / 4
    for column in "ab":
        pair_counts = Counter(
            (row.k, row[column]) for row in rows if row[column] is not None
        )
        non_null_counts = Counter(row.k for row in rows if row[column] is not None)
        for row in rows:
            pair_count = pair_counts[row.k, row[column]]
            assert row[f"k_{column}_count"] == pair_count
            assert row[f"k_{column}_prob"] == (
                pair_count / non_null_counts[row.k] if pair_count else None
            )


def test_context_profile_rejects_high_cardinality_columns(facts, monkeypatch):
    monkeypatch.setattr(aggregates, "MAX_PROFILE_COLUMNS", 100)
    with pytest.raises(ValueError, match="too many"):
        aggregates.context_profile(facts, "k", ["id"])


def test_pair_counts_scale_partitions_with_row_count(facts, monkeypatch):
    expected = sorted(aggregates.add_pair_counts(facts, "k", ["a"]).collect())
    monkeypatch.setattr(aggregates, "LARGEST_PARTITION", NUM_ROWS // 12)
    rows = (
        aggregates.add_pair_counts(facts, "k", ["a"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in rows}) == 12
    assert sorted(row[:-1] for row in rows) == expected


@pytest.mark.usefixtures("without_broadcast", "fixed_partitions")
def test_conditional_prob_joins_dimension_without_extra_shuffle(spark, facts, capsys):
    dim_df = spark.range(600).selectExpr("int(id) AS k", "id * 2 AS twice")
    probs_df = aggregates.conditional_prob(
        facts.withColumnRenamed("id", "payload"), "k", ["a"], dimension=dim_df
    )
    probs_df.explain("formatted")
    assert (
        sum(
            "payload" in shuffle
            for shuffle in re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        )
        == 1
    )
    rows = probs_df.collect()
    assert sorted(row.payload for row in rows) == list(range(NUM_ROWS))
    assert all(
        row.twice == (row.k * 2 if row.k in range(600) else None) for row in rows
    )


def test_hot_key_detection_sort_size_is_independent_of_key_cardinality(
    spark, monkeypatch
):
    df_class, sort_sizes = type(spark.range(0)), []
    order_by = df_class.orderBy
    monkeypatch.setattr(
        df_class,
        "orderBy",
        lambda df, *cols: sort_sizes.append(df.count()) or order_by(df, *cols),
    )
    for num_rows in (100_000, 400_000):
        pairs_df = spark.range(num_rows).selectExpr(
            "if(id % 5 = 0, 0, id) AS a", "if(id % 5 = 0, 0, id % 7) AS b"
        )
        hot_keys = HotKeys.find(pairs_df, ["a", "b"])
        assert hot_keys.rows == num_rows and pairs_df.filter("a = 0").select(
            hot_keys.ways(["a", "b"])
        ).first() == (8,)
    assert sort_sizes[0] == sort_sizes[1] < 10_000
