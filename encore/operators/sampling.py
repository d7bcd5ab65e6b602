"""Deterministic, exact-size samples and holdout splits.

Each row gets a seeded hash of its unique key, and the rows with the smallest hashes are selected.
The selection is independent of row order and partitioning. The threshold is found from small
histograms of the hashes, so the rows themselves are never sorted or shuffled.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Each pass splits the remaining value range into 2 ** HISTOGRAM_BITS buckets, until the
# bucket containing the threshold is small enough to sort.
HISTOGRAM_BITS = 12
SORTABLE_BUCKET = 100_000


def sample_rows(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int = DEFAULT_SEED,
    source: DataFrame | None = None,
) -> DataFrame:
    """Sample exactly ``fraction`` of the rows, rounded down, uniformly without replacement.

    ``source`` is an optional table with the same keys that is cheaper to scan.
    """
    source = df if source is None else source
    return df.filter(
        _is_in_lowest_fraction(
            source, F.xxhash64(F.lit(seed), key), fraction, math.floor
        )
    )


def holdout_flag(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return a boolean column that is true for exactly ``fraction`` of the rows of ``df``, rounded up."""
    return _is_in_lowest_fraction(df, F.xxhash64(F.lit(seed), key), fraction, math.ceil)


def latest_flag(df: DataFrame, order_by: str, fraction: float) -> Column:
    """Flag exactly the latest ``fraction`` of the rows, rounded up, by the unique integer column ``order_by``."""
    return _is_in_lowest_fraction(
        df, F.bitwise_not(F.col(order_by).cast("long")), fraction, math.ceil
    )


def with_holdout_flag(
    log: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``is_val`` to the combined train/test log, true for ``fraction`` of the training rows."""
    is_train = F.col("is_train") == 1
    return log.withColumn(
        "is_val",
        is_train & holdout_flag(log.filter(is_train), "row_id", fraction, seed),
    )


def _is_in_lowest_fraction(
    df: DataFrame,
    sort_key: Column,
    fraction: float,
    round_fn: Callable[[Fraction], int],
) -> Column:
    candidates = df.select(sort_key.alias("draw"))
    shift = 64 - HISTOGRAM_BITS
    bucket_counts = _collect_bucket_counts(candidates, shift)
    rank = round_fn(
        sum(row_count for _, row_count in bucket_counts) * Fraction(str(fraction))
    )
    if rank == 0:
        return F.lit(False)
    while True:
        for bucket, row_count in bucket_counts:
            if rank <= row_count:
                break
            rank -= row_count
        candidates = candidates.filter(f"shiftright(draw, {shift}) = {bucket}")
        if row_count <= SORTABLE_BUCKET or shift < HISTOGRAM_BITS:
            return (
                sort_key
                <= candidates.orderBy("draw")
                .limit(rank)
                .selectExpr("max(draw)")
                .first()[0]
            )
        shift -= HISTOGRAM_BITS
        bucket_counts = _collect_bucket_counts(candidates, shift)


def _collect_bucket_counts(df: DataFrame, shift: int) -> list[tuple[int, int]]:
    return sorted(df.groupBy(F.shiftright("draw", shift)).count().collect())
