"""Reproducible samples and holdout splits of the labelled plays."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from encore.columns import LABEL, SONG, USER
from encore.operators.sampling import (
    DEFAULT_SEED,
    holdout_flag,
    latest_flag,
    sample_rows,
)
from encore.session import run_in_parallel
from encore.sources.tables import Tables


def sample_plays(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``fraction`` of the labelled plays, for analysis and tuning."""
    return sample_rows(Tables(spark, data_dir)["train_plays"], "row_no", fraction, seed)


def holdout_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag validation sets of exactly 20% and exactly 10% of the labelled plays."""
    plays = Tables(spark, data_dir)["train_plays"]
    is_val_20, is_val_10 = run_in_parallel(
        spark,
        *[
            partial(holdout_flag, plays, "row_no", fraction, seed)
            for fraction in (0.2, 0.1)
        ],
    )
    return plays.select(
        "row_no",
        USER,
        LABEL,
        is_val_20.alias("is_val_20"),
        is_val_10.alias("is_val_10"),
    )


def time_ordered_holdout(
    spark: SparkSession, data_dir: str, shares: Sequence[float] = (0.2, 0.1)
) -> DataFrame:
    """Flag the latest labelled plays as a holdout, so that validation mimics scoring a later period.

    Each fraction in ``shares`` produces one flag column, named after its percentage: ``is_val_20``, ``is_val_10``.
    """
    plays = Tables(spark, data_dir)["train_plays"]
    flags = run_in_parallel(
        spark, *[partial(latest_flag, plays, "row_no", fraction) for fraction in shares]
    )
    flag_names = [f"is_val_{100 * fraction:g}".replace(".", "_") for fraction in shares]
    return plays.select(
        "row_no",
        USER,
        SONG,
        LABEL,
        *[flag.alias(name) for flag, name in zip(flags, flag_names)],
    )
