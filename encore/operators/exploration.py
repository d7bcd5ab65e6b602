"""Descriptive statistics for a binary label: rates, rankings, histograms and densities.

Most functions take the output of :func:`label_counts`, so plays are pre-aggregated to one row per key
before any join or binning.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import LABEL, quoted
from encore.operators.ordering import top_k_rows
from encore.operators.skew import partial_merge_key
from encore.session import get_shuffle_partitions, create_small_df

# Number of counters in the frequent-items sketch, which bounds its error at rows / 18,000.
SKETCH_COUNTERS = 40_000


def label_counts(df: DataFrame, *keys: str, label: str = LABEL) -> DataFrame:
    """Count the rows with label 1 (n_replay) and label 0 (n_no_replay) for each key."""
    label = quoted(label)
    return df.groupBy(*keys).agg(
        F.expr(f"count_if({label} = 1) AS n_replay"),
        F.expr(f"count_if({label} = 0) AS n_no_replay"),
    )


def rollup_label_counts(counts_df: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of :func:`label_counts` to coarser grouping keys."""
    return counts_df.groupBy(*keys).agg(
        F.expr("sum(n_replay) AS n_replay"), F.expr("sum(n_no_replay) AS n_no_replay")
    )


def top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent non-null values as (rank_no, ``column``, count), smaller value first on ties."""
    counts_df = df.filter(F.isnotnull(column)).groupBy(column).count()
    return top_k_rows(counts_df, [F.desc("count"), column], k)


def approx_top_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Approximate :func:`top_values` using fixed-size sketches, adding the exact row count as n_total.

    A sketch only reports values whose count exceeds its error bound. If fewer than ``k`` do, all other counts
    are within that bound of 1, so the result is padded with one value from each of a few hash buckets.
    """
    value_expr = quoted(column)
    sketch_expr = f"approx_top_k_accumulate({value_expr}, {SKETCH_COUNTERS}) FILTER (WHERE {value_expr} IS NOT NULL) AS sketch"
    sketches_df = (
        df.select(column, partial_merge_key())
        .groupBy("_merge_group")
        .agg(F.expr(sketch_expr), F.expr("count(1) AS rows"))
    )
    estimate_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {SKETCH_COUNTERS}), {k})"
    )
    frequent_items, total_rows = (
        ([], 0)
        if df.isEmpty()
        else sketches_df.selectExpr(estimate_expr, "sum(rows)").first()
    )
    estimates = dict(frequent_items)
    if len(frequent_items) < k:
        bucket_samples = (
            df.filter(F.isnotnull(column))
            .groupBy(F.pmod(F.hash(column), F.lit(4 * k)))
            .agg(F.min(column))
            .collect()
        )
        estimates = {value: 1 for _, value in bucket_samples} | estimates
    estimates_df = create_small_df(
        df.sparkSession,
        list(estimates.items()),
        f"{value_expr} {dict(df.dtypes)[column]}, count bigint",
    )
    return top_k_rows(estimates_df, [F.desc("count"), column], k).withColumn(
        "n_total", F.lit(total_rows).cast("long")
    )


def histogram(counts_df: DataFrame, column: str, bins: int) -> DataFrame:
    """Aggregate label counts into equal-width bins between the minimum and maximum value, including empty bins.

    ``counts_df`` holds materialized label counts. Each bin includes its lower edge; the last includes both edges.
    """
    value_expr = quoted(column)
    low, high = counts_df.selectExpr(
        f"double(min({value_expr}))", f"double(max({value_expr}))"
    ).first()
    empty_bins_df = counts_df.sparkSession.range(
        0, 0 if low is None else bins, 1, 1
    ).selectExpr("int(id)", "0L", "0L")
    low, span = (0.0, 0.0) if low is None else (low, high - low)
    # Multiply before dividing so that integers exactly on a bin edge fall into the upper bin.
    bin_expr = f"int(least(floor(({value_expr} - {low}d) * {bins} / {span or 1}d), {bins - 1})) AS bin_no"
    binned_df = rollup_label_counts(
        counts_df.selectExpr(bin_expr, "n_replay", "n_no_replay").union(empty_bins_df),
        "bin_no",
    )
    return binned_df.selectExpr(
        "bin_no",
        f"{low}d + bin_no * {span}d / {bins} AS bin_low",
        f"{low}d + (bin_no + 1) * {span}d / {bins} AS bin_high",
        "n_replay",
        "n_no_replay",
    )


def kernel_density(counts_df: DataFrame, column: str, points: int) -> DataFrame:
    """Compute a Gaussian kernel density estimate per label on a shared uniform grid, using Scott's bandwidth.

    ``counts_df`` holds materialized label counts with one row per value, so the cost scales with the number
    of distinct values rather than plays. Labels with fewer than two distinct values are omitted.
    """
    values_df = counts_df.selectExpr(
        f"{quoted(column)} AS x",
        f"stack(2, 1, n_replay, 0, n_no_replay) AS ({LABEL}, n)",
    )
    values_df = values_df.filter("n > 0")
    low, high = values_df.selectExpr(
        "coalesce(min(x), 0)", "coalesce(max(x), 0)"
    ).first()

    # Both aggregates are safe to broadcast: they have one row per label, and there are only two labels.
    means_df = values_df.groupBy(LABEL).agg(F.expr("sum(n * x) / sum(n) AS mean"))
    stddev_expr = "sqrt(try_divide(sum(n * pow(x - mean, 2)), sum(n) - 1))"
    bandwidths_df = (
        values_df.join(F.broadcast(means_df), LABEL)
        .groupBy(LABEL)
        .agg(
            F.expr("sum(n) AS total"),
            F.expr(f"{stddev_expr} * pow(sum(n), -0.2d) AS h"),
            F.expr("count(1) AS kinds"),
        )
        .filter("kinds > 1")
    )
    # The input is small but the explode below multiplies its rows, so repartition it first.
    values_df = values_df.repartition(
        get_shuffle_partitions(counts_df.sparkSession), "x"
    )
    grid_df = values_df.join(F.broadcast(bandwidths_df), LABEL).selectExpr(
        "*", f"explode(sequence(0, {points - 1})) AS point_no"
    )
    grid_df = grid_df.selectExpr(
        "*", f"{low}d + point_no * {high - low}d / {points - 1} AS point"
    )
    density_expr = f"sum(n * exp(-pow((point - x) / h, 2) / 2) / (h * total)) / {math.sqrt(2 * math.pi)}d AS density"
    return grid_df.groupBy(LABEL, "point_no", F.col("point").alias(column)).agg(
        F.expr(density_expr)
    )
