"""Test that samples and holdouts are exactly sized, uniform and independent of partitioning."""

import math

import pandas as pd
import pytest

from encore.operators import sampling
from encore.plans.evaluation.splits import holdout_split, sample_plays
from encore.plans.reports.exploration import sampled_exploration_report
from tests.brute_force import read


def collect_sampled_ids(df, fraction, seed=42) -> set[int]:
    return {row.id for row in sampling.sample_rows(df, "id", fraction, seed).collect()}


def get_strata(plays: pd.DataFrame) -> list[pd.Series]:
    return [plays.msno, plays.target, pd.qcut(plays.row_no, 10, labels=False)]


@pytest.mark.parametrize(
    ("rows", "sampled", "held_out"),
    [(0, 0, 0), (9, 0, 1), (30, 3, 3), (1001, 100, 101)],
)
def test_sample_size_rounds_down_and_holdout_size_rounds_up(
    spark, rows, sampled, held_out
):
    df = spark.range(rows)
    assert len(collect_sampled_ids(df, 0.1)) == sampled
    assert df.where(sampling.holdout_flag(df, "id", 0.1)).count() == held_out


def test_sample_depends_only_on_seed(spark, monkeypatch):
    df = spark.range(50_000)
    sampled_ids = collect_sampled_ids(df, 0.3)
    assert (
        collect_sampled_ids(df.repartition(7), 0.3)
        == sampled_ids
        != collect_sampled_ids(df, 0.3, seed=1)
    )
    monkeypatch.setattr(sampling, "SORTABLE_BUCKET", 1)
    assert collect_sampled_ids(df, 0.3) == sampled_ids


def test_sampled_plays_are_unchanged_and_uniform(spark, medium_dir):
    plays = read(medium_dir, "train_plays")
    sample = sample_plays(spark, medium_dir).toPandas()
    assert len(sample.merge(plays)) == sample.row_no.nunique() == len(plays) // 10
    for strata in get_strata(plays):
        counts = plays.row_no.isin(sample.row_no).groupby(strata).agg(["sum", "size"])
        assert (
            abs(counts["sum"] - counts["size"] / 10) <= 2 * counts["size"] ** 0.5 + 3
        ).all()


def test_holdouts_are_exactly_sized_and_uniform(spark, medium_dir):
    plays = holdout_split(spark, medium_dir).toPandas()
    for flag, divisor in (("is_val_20", 5), ("is_val_10", 10)):
        assert plays[flag].sum() == math.ceil(len(plays) / divisor)
        for strata in get_strata(plays):
            counts = plays[flag].groupby(strata).agg(["sum", "size"])
            assert (
                abs(counts["sum"] - counts["size"] / divisor)
                <= 3 * counts["size"] ** 0.5
            ).all()


def test_sampled_report_uses_same_sample_for_all_outputs(spark, small_dir, tmp_path):
    report = sampled_exploration_report(spark, small_dir, str(tmp_path)).collect()
    sample = (
        sample_plays(spark, small_dir)
        .toPandas()
        .merge(read(small_dir, "members"), how="left")
        .assign(all="all")
    )
    expected = [
        (section, category, len(labels), labels.sum(), labels.mean())
        for section in ("all", "gender", "source_system_tab", "source_type")
        for category, labels in sample.groupby(section).target
    ]
    assert sorted(report) == sorted(expected)
    top_songs = pd.read_parquet(tmp_path / "top_songs").sort_values("rank_no")
    assert list(top_songs.n_plays) == list(sample.song_id.value_counts()[:10])
    age_histogram = pd.read_parquet(tmp_path / "histograms").query("variable == 'age'")
    assert (
        age_histogram.n_replay + age_histogram.n_no_replay
    ).sum() == sample.bd.between(11, 79).sum()
