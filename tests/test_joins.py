"""Test joins against multiple lookup tables that are too large to broadcast."""

import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from encore.operators import joins
from encore.operators.joins import Lookup, join_lookups

pytestmark = pytest.mark.usefixtures("without_broadcast", "fixed_partitions")

NUM_ROWS = 12_000


@pytest.fixture
def facts(spark, monkeypatch):
    """Return a skewed fact table in which a third of the rows share one value in every join key."""
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    key_exprs = [
        f"if(id % 3 = 0, 0, nullif(pmod(hash(id, {key!r}), 120), 7)) AS {key}"
        for key in "abc"
    ]
    return spark.range(NUM_ROWS).selectExpr("id AS payload", *key_exprs)


def make_lookups(spark, keys: str) -> list[Lookup]:
    return [
        Lookup(
            spark.range(100).selectExpr(f"id AS {key}", f"array(id, 1) AS of_{key}"),
            key,
        )
        for key in keys
    ]


def get_fact_shuffles(joined_df, capsys) -> list[str]:
    joined_df.explain("formatted")
    return [
        shuffle
        for shuffle in re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        if "payload" in shuffle
    ]


def assert_joined(rows, keys: str) -> None:
    assert sorted(row.payload for row in rows) == list(range(NUM_ROWS))
    for key in keys:
        assert all(
            row[f"of_{key}"] == ([row[key], 1] if row[key] in range(100) else None)
            for row in rows
        )


@pytest.mark.parametrize("keys", ["ab", "abc"])
def test_facts_are_shuffled_once_without_lookup_columns(spark, facts, capsys, keys):
    joined_df = join_lookups(facts, *make_lookups(spark, keys))
    (shuffle,) = get_fact_shuffles(joined_df, capsys)
    assert "of_" not in shuffle
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert_joined(rows, keys)
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 4


def test_falls_back_to_sequential_joins_when_replication_is_too_high(
    spark, facts, capsys, monkeypatch
):
    expected_columns = join_lookups(facts, *make_lookups(spark, "ab")).columns
    monkeypatch.setattr(joins, "LARGEST_HASH_TABLE", 50)
    joined_df = join_lookups(facts, *make_lookups(spark, "ab"))
    assert (
        len(get_fact_shuffles(joined_df, capsys)) == 2
        and joined_df.columns == expected_columns
    )
    assert_joined(joined_df.collect(), "ab")


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("keys", ["a", "ab"])
def test_wide_dimensions_are_packed_into_one_column_for_joins(spark, capsys, keys):
    facts = spark.range(60).selectExpr("id", "id % 4 AS a", "id % 5 AS b")
    dim_exprs = {
        key: [f"id AS {key}", *[f"id + {i} AS `{key}.{i}`" for i in range(40)]]
        for key in keys
    }
    joined_df = joins.join_dimensions(
        facts,
        {key: spark.range(3).selectExpr(*exprs) for key, exprs in dim_exprs.items()},
    )
    joined_df.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert shuffles and not any("a.1#" in shuffle for shuffle in shuffles)
    rows = joined_df.collect()
    assert len(rows) == 60 and len(joined_df.columns) == 3 + 40 * len(keys)
    assert all(
        row[f"{key}.7"] == (row[key] + 7 if row[key] < 3 else None)
        for row in rows
        for key in keys
    )


def assert_clustered_by(df, column: str) -> None:
    rows = df.select(F.spark_partition_id(), F.col(column).cast("string")).collect()
    runs = [row for row, _ in groupby(rows)]
    assert len(runs) == len(set(runs)) < len(rows)


def test_output_is_clustered_by_requested_key(spark, facts):
    joined_df = join_lookups(facts, *make_lookups(spark, "abc"), together="b")
    assert_joined(joined_df.collect(), "abc")
    assert_clustered_by(joined_df, "b")


def make_vector_tables(spark) -> list:
    return [
        spark.range(100).selectExpr(
            f"'key ' || id AS {key}", "array(float(id), 1f) AS vec"
        )
        for key in "ab"
    ]


def with_string_keys(facts):
    return facts.selectExpr("payload", "'key ' || a AS a", "'key ' || b AS b")


def assert_affinities(scored_df, facts) -> None:
    expected_df = facts.selectExpr(
        "payload",
        "'key ' || a",
        "'key ' || b",
        "if(a < 100 AND b < 100, a * b + 1, NULL)",
    )
    assert (
        sorted(scored_df.select("payload", "a", "b", "dot").collect())
        == expected_df.collect()
    )


def test_affinity_excludes_string_keys_from_fact_shuffle(spark, facts, capsys):
    scored_df = joins.affinity(
        with_string_keys(facts), *make_vector_tables(spark), 2, "dot"
    )
    (shuffle,) = get_fact_shuffles(scored_df.select("payload", "dot"), capsys)
    assert set(re.findall(r"(\w+)#\d+\b", shuffle)) == {"_tile"}
    assert_affinities(scored_df, facts)


def test_affinity_is_null_for_unmatched_key_despite_hash_collision(
    spark, facts, monkeypatch
):
    monkeypatch.setattr(
        F, "xxhash64", lambda key: F.substring(key, 5, 9).cast("long") % 100
    )
    assert_affinities(
        joins.affinity(with_string_keys(facts), *make_vector_tables(spark), 2, "dot"),
        facts,
    )


def test_vector_lookup_size_is_estimated_from_rows_not_file_size(spark, tmp_path):
    spark.range(1_000).selectExpr("id", "array_repeat(0f, 256) AS vec").write.parquet(
        f"{tmp_path}/vectors"
    )
    df = spark.read.parquet(f"{tmp_path}/vectors")
    assert (
        1_024_000
        < Lookup.weighed(df, "id").size
        == 100 * Lookup.weighed(df.filter("id < 10"), "id").size
    )
