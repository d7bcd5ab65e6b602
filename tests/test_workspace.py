"""Test that shuffle files are cleaned up when a step completes."""

import time
from pathlib import Path

import pytest

from encore.sources.parquet import write_parquet, write_plays
from encore.workspace import (
    SHUFFLE_CLEANUP_CONF,
    materialize,
    eager_shuffle_cleanup,
    new_scratch_path,
    scratch_scope,
)


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def make_shuffled_df(spark):
    return spark.range(1000).repartition(3, "id")


def collect_in_scope(spark) -> None:
    with scratch_scope(spark):
        make_shuffled_df(spark).collect()


SHUFFLE_OPERATIONS = {
    "scratch table": lambda spark: materialize(make_shuffled_df(spark)),
    "output": lambda spark: write_parquet(
        make_shuffled_df(spark), new_scratch_path(spark)
    ),
    "scope": collect_in_scope,
}


@pytest.mark.parametrize("step", SHUFFLE_OPERATIONS.values(), ids=SHUFFLE_OPERATIONS)
def test_shuffle_files_are_deleted_after_step_completes(spark, step):
    initial_files = list_shuffle_files(spark)
    step(spark)
    deadline = time.monotonic() + 5
    while list_shuffle_files(spark) - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - initial_files


def test_shuffle_cleanup_stays_enabled_until_last_context_exits(spark):
    first = eager_shuffle_cleanup(spark)
    second = eager_shuffle_cleanup(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_write_plays_writes_train_and_test_without_sorting(spark):
    written_df = write_plays(
        spark.range(10).selectExpr("id", "int(id % 2) AS is_train"),
        new_scratch_path(spark),
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and ") Sort" not in plan
    assert sorted(written_df.collect()) == [(i, i % 2) for i in range(10)]


def test_sorted_seq_and_row_id_compress_to_under_one_byte_per_row(spark, tmp_path):
    plays_df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id AS seq", "5000000000 + 3 * id AS row_id", "1 AS is_train"
    )
    assert write_plays(plays_df, f"{tmp_path}/plays").collect() == plays_df.collect()
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 50_000
