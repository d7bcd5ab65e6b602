"""Test that block-wise window operators match brute-force results regardless of block size."""

import random

import pytest

from encore.operators import windows
from encore.operators.windows import (
    look_back,
    neighbour_events,
    with_previous_item,
    window_counts,
)
from encore.session import create_small_df

rng = random.Random(3)
LOG = [
    (
        seq,
        rng.choice(["hot"] * 6 + [*"abcdefgh", None]),
        rng.randrange(9),
        rng.choice(["x", "y", None]),
    )
    for seq in range(150)
] + [(150, "once", 3, None)]


@pytest.fixture(scope="module")
def log(spark):
    return create_small_df(
        spark,
        rng.sample(LOG, len(LOG)),
        "seq bigint, listener string, song bigint, kind string",
    )


@pytest.mark.parametrize("block_size", [7, 40, None])
def test_window_counts(log, block_size):
    window_sizes = (1, 10, 25, 500)
    rows = window_counts(
        log, {"listener": "u", "song": "s"}, window_sizes, block_size
    ).collect()
    assert sorted(row[:4] for row in rows) == LOG
    for row in rows:
        for prefix, column_index in (("u", 1), ("s", 2)):
            matches = [play[column_index] == row[column_index] for play in LOG]
            assert row[f"{prefix}_till_now_cnt"] == sum(matches[: row.seq])
            for size in window_sizes:
                assert row[f"{prefix}_{size}_before_cnt"] == sum(
                    matches[max(row.seq - size, 0) : row.seq]
                )
                assert row[f"{prefix}_{size}_after_cnt"] == sum(
                    matches[row.seq : row.seq + size]
                )


@pytest.mark.parametrize("block_size", [5, 40, None])
def test_neighbour_events_preserve_nulls_and_default_to_current_row(log, block_size):
    rows = neighbour_events(log, "listener", ["song", "kind"], block_size).collect()
    assert sorted(row[:4] for row in rows) == LOG
    for row in rows:
        listener_plays = [play for play in LOG if play[1] == row.listener]
        index = listener_plays.index(row[:4])
        assert (row.before_song, row.before_kind) == listener_plays[max(index - 1, 0)][
            2:
        ]
        assert (row.after_song, row.after_kind) == listener_plays[
            min(index + 1, len(listener_plays) - 1)
        ][2:]


@pytest.mark.parametrize("block_size", [5, 40])
def test_look_back_adds_running_counts_and_lag_values(log, block_size):
    rows = look_back(
        log, {"listener": "u", "song": "s"}, "listener", ["song", "kind"], block_size
    ).collect()
    assert sorted(row[:4] for row in rows) == LOG
    for row in rows:
        prior_plays = [play for play in LOG[: row.seq] if play[1] == row.listener]
        assert row.u_till_now_cnt == len(prior_plays)
        assert row.s_till_now_cnt == sum(play[2] == row.song for play in LOG[: row.seq])
        expected = (
            (None, None)
            if row.listener is None
            else (prior_plays[-1] if prior_plays else row)[2:4]
        )
        assert (row.before_song, row.before_kind) == expected


def test_previous_item_defaults_to_unused_code(log):
    last_song_by_listener = {}
    for row in sorted(with_previous_item(log, "listener", "song").collect()):
        assert row.before_song == last_song_by_listener.get(row.listener, 9)
        last_song_by_listener[row.listener] = row.song


def test_single_hot_key_is_partitioned_evenly(spark):
    counts_df = window_counts(
        spark.range(4000).selectExpr("id AS seq", "'hot' AS listener"),
        {"listener": "u"},
        (),
        500,
    )
    by_task = counts_df.selectExpr(
        "spark_partition_id() AS task", "u_till_now_cnt = seq AS right"
    ).groupBy("task", "right")
    assert sorted(by_task.count().collect()) == [(task, True, 500) for task in range(8)]


def max_values_per_task(df) -> int:
    task_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    return max(num_rows for _, num_rows in task_counts_df.collect()) * len(df.columns)


def test_window_counts_reduce_block_size_for_many_windows(log, monkeypatch):
    monkeypatch.setattr(windows, "MOST_BLOCK_VALUES", 1_000)
    assert (
        max_values_per_task(
            window_counts(log, {"listener": "u", "song": "s"}, (1, 2, 3))
        )
        <= 1_000
    )


def test_neighbour_events_reduce_block_size_for_wide_rows(log, monkeypatch):
    monkeypatch.setattr(windows, "MOST_BLOCK_VALUES", 1_000)
    wide_df = log.selectExpr("*", *[f"seq + {i} AS extra_{i}" for i in range(14)])
    assert max_values_per_task(neighbour_events(wide_df, "listener", ["song"])) <= 1_000
