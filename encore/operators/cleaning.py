"""Column selection, imputation, downcasting and schema alignment."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from encore.columns import quoted
from encore.functions.cleaning import log_scale

INT32_RANGE = (-(2**31), 2**31 - 1)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``ValueError`` listing any of ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise ValueError(f"{table_name} lacks the columns {', '.join(missing)}")


def select_features(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    """Return the column names that are not in ``exclude``, in schema order."""
    excluded = set(exclude)
    return [column for column in df.columns if column not in excluded]


def select_with_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a schema string such as ``"id bigint, score double"``."""
    fields = (field.split() for field in schema.split(","))
    return df.selectExpr(
        *[
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in fields
        ]
    )


def filter_range(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Return the rows where ``column`` is strictly between ``low`` and ``high``."""
    return df.filter((F.col(column) > low) & (F.col(column) < high))


def fill_text(df: DataFrame, columns: Iterable[str], fill_value: str) -> DataFrame:
    """Cast columns to string and replace nulls with ``fill_value``."""
    return df.withColumns(
        {
            column: F.expr(f"coalesce(string({quoted(column)}), {fill_value!r})")
            for column in columns
        }
    )


def log_scale_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace each column x with ln(1 + x), treating missing or negative values as 0."""
    return df.withColumns({column: log_scale(column) for column in columns})


def fill_mean(
    df: DataFrame, columns: Sequence[str], default: float | None = 0.0
) -> DataFrame:
    """Fill nulls with the column's mean, or with ``default`` if it has no values."""
    return _fill_with_statistics(
        df,
        {column: F.coalesce(F.avg(column), F.lit(default)) for column in columns},
        "double",
    )


def fill_min(df: DataFrame, column: str) -> DataFrame:
    """Fill nulls with the column's minimum, or with 0 if it has no values."""
    return _fill_with_statistics(
        df, {column: F.coalesce(F.min(column), F.lit(0))}, "double"
    )


def next_unused_code(df: DataFrame, column: str) -> int:
    """Return the column's maximum code plus one, or 1 if it has no codes."""
    return (df.agg(F.max(column)).first()[0] or 0) + 1


def fill_new_code(df: DataFrame, column: str, code: int | None = None) -> DataFrame:
    """Fill nulls with a dedicated category code: a previously chosen ``code``, or else :func:`next_unused_code`."""
    return df.withColumn(
        column,
        F.coalesce(column, F.lit(code or next_unused_code(df, column))).cast("long"),
    )


def _fill_with_statistics(
    df: DataFrame, statistics: dict[str, Column], dtype: str
) -> DataFrame:
    fill_values = zip(statistics, df.agg(*statistics.values()).first())
    return df.withColumns(
        {
            column: F.coalesce(column, F.lit(value)).cast(dtype)
            for column, value in fill_values
        }
    )


def bounded_weighted_mean(
    df: DataFrame, column: str, weight: str, low: int = 10, high: int = 80
) -> int | None:
    """Return the truncated weighted mean of the integer values in [``low``, ``high``], or None if there are none."""
    value, weight = quoted(column), quoted(weight)
    valid_df = df.filter(f"{value} BETWEEN {low} AND {high} AND {weight} > 0")
    return valid_df.selectExpr(f"sum({value} * {weight}) div sum({weight})").first()[0]


def replace_outliers(
    df: DataFrame, column: str, weight: str, low: int = 10, high: int = 80
) -> DataFrame:
    """Replace nulls and values outside the inclusive bounds with the :func:`bounded_weighted_mean`."""
    return fill_outliers(
        df, column, bounded_weighted_mean(df, column, weight, low, high), low, high
    )


def fill_outliers(
    df: DataFrame, column: str, fill_value: float | None, low: int = 10, high: int = 80
) -> DataFrame:
    """Replace nulls and values outside the inclusive bounds with a precomputed ``fill_value``."""
    return df.withColumn(
        column,
        F.when(F.col(column).between(low, high), F.col(column)).otherwise(
            F.lit(fill_value)
        ),
    )


def downcast(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Downcast double and bigint columns to 32 bits, except those in ``keep``. NaN becomes null.

    Integer overflow fails the job, whether or not the session is in ANSI mode.
    """
    excluded = set(keep)
    select_exprs = []
    for name, dtype in df.dtypes:
        column = value = quoted(name)
        if dtype == "double" and name not in excluded:
            value = f"float(nanvl({column}, NULL))"
        elif dtype == "bigint" and name not in excluded:
            overflow_error = (
                f"raise_error(concat({name!r}, ' does not fit 32 bits: ', {column}))"
            )
            value = f"if({column} < {INT32_RANGE[0]} OR {column} > {INT32_RANGE[1]}, {overflow_error}, int({column}))"
        select_exprs.append(f"{value} AS {column}")
    return df.selectExpr(*select_exprs)


def align_schema(
    df: DataFrame, schema: StructType, fill_value: int = -1
) -> tuple[DataFrame, list[str]]:
    """Select and cast exactly the columns of ``schema``, in order. Also return the missing columns that were filled."""
    existing = set(df.columns)
    aligned = [
        (F.col(quoted(field.name)) if field.name in existing else F.lit(fill_value))
        .cast(field.dataType)
        .alias(field.name)
        for field in schema
    ]
    return df.select(*aligned), [name for name in schema.names if name not in existing]
