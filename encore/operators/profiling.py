"""Column profiling: null counts and distinct counts.

An optional ``weight`` column gives the number of times each row is counted. Weighting a dimension
table by play count gives its post-join profile without running the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import quoted
from encore.operators.skew import partial_merge_key

# 2 ** 14 registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def exact_profile(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute n_rows, null_count and the exact n_distinct (excluding nulls) per column_name."""
    stack_args = ", ".join(
        f"{name!r}, string({value_expr})"
        for name, value_expr in _values(df, columns).items()
    )
    weight_expr = quoted(weight) if weight else "1L"
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
        f"{weight_expr} AS rows",
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .agg(F.expr("sum(rows) AS rows"))
        .groupBy("column_name")
        .agg(
            F.expr("sum(rows) AS n_rows"),
            F.expr("sum(nvl2(value, 0, rows)) AS null_count"),
            F.expr("count(value) AS n_distinct"),
        )
    )


def approx_profile(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute exact n_rows and null_count, and a HyperLogLog estimate approx_distinct, per column_name."""
    weight_expr = quoted(weight) if weight else "1L"
    partial_aggs = [f"sum({weight_expr}) AS rows"]
    final_aggs = []
    for i, (name, value_expr) in enumerate(_values(df, columns).items()):
        # Hash first to handle all data types uniformly and to count empty strings, which the sketch would skip.
        partial_aggs.append(
            f"hll_sketch_agg(nvl2({value_expr}, xxhash64({value_expr}), NULL), {SKETCH_BITS}) AS sketch_{i}"
        )
        partial_aggs.append(f"sum(nvl2({value_expr}, 0, {weight_expr})) AS nulls_{i}")
        final_aggs.append(
            f"struct({name!r} AS column_name, coalesce(sum(rows), 0) AS n_rows,"
            f" coalesce(sum(nulls_{i}), 0) AS null_count,"
            f" hll_sketch_estimate(hll_union_agg(sketch_{i}, true)) AS approx_distinct)"
        )
    partial_df = (
        df.select("*", partial_merge_key())
        .groupBy("_merge_group")
        .agg(*map(F.expr, partial_aggs))
    )
    return partial_df.selectExpr(
        f"array({', '.join(final_aggs)}) AS summaries"
    ).selectExpr("inline(summaries)")


def _values(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return a SQL expression per column that normalizes NaN to null and negative zero to zero."""
    dtypes = dict(df.dtypes)
    return {
        name: (
            f"nanvl({quoted(name)} + 0, NULL)"
            if dtypes[name] in ("float", "double")
            else quoted(name)
        )
        for name in columns
    }
