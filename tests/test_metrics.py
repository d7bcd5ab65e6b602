"""Test AUC, early stopping and approximate reports against brute-force implementations."""

import random

import numpy as np
import pytest

from encore.operators import metrics
from encore.operators.curves import simulate_early_stopping
from encore.operators.exploration import approx_top_values
from encore.plans.reports.exploration import approx_top_songs
from encore.plans.reports.profiles import approx_profile
from encore.session import create_small_df
from tests.brute_force import mean_log_loss, read, read_log


def test_roc_auc_matches_hand_computed_value(spark):
    rows = [
        ("m", label, score)
        for label, score in zip([1, 0, 1, 1, 0, 0], [0.9, 0.4, 0.4, 0.7, 0.2, 0.8])
    ]
    df = create_small_df(spark, rows, "model string, y int, score double")
    assert metrics.roc_auc(df, ["model"], "y", "score").collect() == [
        ("m", 3, 3, 6.5 / 9)
    ]


def test_evaluate_logits_matches_brute_force_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "id % 10 = 0 AS g", "int(id % 3 = 0) AS y", "round(hash(id) / 1e9 + y, 2) AS z"
    )
    pdf = df.toPandas()
    for key, num_plays, loss, auc in metrics.evaluate_logits(
        df, ["g"], "y", "z"
    ).collect():
        group = pdf[pdf.g == key]
        pair_signs = np.sign(
            np.subtract.outer(
                group.z[group.y == 1].to_numpy(), group.z[group.y == 0].to_numpy()
            )
        )
        assert (num_plays, auc) == (
            len(group),
            pytest.approx((pair_signs.mean() + 1) / 2),
        )
        assert loss == pytest.approx(mean_log_loss(group.y, 1 / (1 + np.exp(-group.z))))


def reference_early_stopping(curve: list[float], patience: int) -> tuple:
    best_step, best_auc = None, None
    for step, auc in enumerate(curve, 1):
        if auc > (best_auc or 0):
            best_step, best_auc = step, auc
        if step - (best_step or 0) == patience:
            return best_step, best_auc, step, True
    return best_step, best_auc, len(curve), False


def test_early_stopping_matches_reference_across_blocks(spark):
    rng = random.Random(5)
    curves = [[0.6, 0.7, 0.7, 0.65, 0.69, 0.9], [0.0] * 5, [0.5]]
    curves += [
        [round(rng.random() + i / 40, 1) for i in range(rng.randrange(1, 60))]
        for _ in range(30)
    ]
    rows = [
        (run, i // 20, 2 * (i % 20), auc)
        for run, curve in enumerate(curves)
        for i, auc in enumerate(curve)
    ]
    df = create_small_df(
        spark, rows, "run_id bigint, segment_no int, iteration int, auc double"
    )
    actual = sorted(simulate_early_stopping(df, [3, 10], stretch=7).collect())
    assert actual == [
        (run, patience, *reference_early_stopping(curve, patience))
        for run, curve in enumerate(curves)
        for patience in (3, 10)
    ]
    assert actual[0] == (0, 3, 2, 0.7, 5, True)


def test_approx_top_songs_matches_exact_counts(spark, medium_dir):
    log = read_log(medium_dir)
    top_songs = sorted(
        log.song_id.value_counts().items(), key=lambda item: (-item[1], item[0])
    )[:10]
    assert approx_top_songs(spark, medium_dir).collect() == [
        (i, *song, len(log)) for i, song in enumerate(top_songs, 1)
    ]


@pytest.mark.parametrize("leaders", [0, 2, 5])
def test_approx_top_values_when_cardinality_exceeds_sketch_capacity(spark, leaders):
    num_rows = 300_000
    df = spark.range(num_rows).selectExpr(
        f"if(id % 100 < {leaders}, id % 100, id + 100) AS x"
    )
    top_values = approx_top_values(df, "x", 3).collect()
    assert len({row.x for row in top_values}) == 3
    assert sum(row.x < leaders for row in top_values) == min(leaders, 3)
    assert all(
        abs(row["count"] - (num_rows / 100 if row.x < leaders else 1))
        <= num_rows / 5000
        for row in top_values
    )
