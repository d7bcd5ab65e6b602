"""Column profiles of the plays joined with members and songs, computed without running the full join."""

from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import PLAY_KEY, SONG, USER
from encore.operators import profiling
from encore.operators.aggregates import count_by_key
from encore.session import create_small_df
from encore.sources.tables import Tables

DIMENSION_TABLES = {USER: "members", SONG: "songs"}
MAX_EXAMPLE_LENGTH = 50


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count, distinct count and an example for each column of the joined train table."""
    tables = Tables(spark, data_dir)
    counts = _profile_joined_columns(
        tables["train_plays"], tables, profiling.exact_profile
    )
    profile = _get_column_examples(tables).join(counts, "column_name", "left").fillna(0)
    null_percent_expr = "try_divide(100 * null_count, n_rows) AS null_percent"
    return profile.selectExpr(
        "column_name",
        "data_type",
        "n_rows",
        "null_count",
        null_percent_expr,
        "n_distinct",
        "example_value",
    )


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and approximate distinct count for each column of the joined train and test plays."""
    tables = Tables(spark, data_dir)
    return _profile_joined_columns(
        tables.plays.drop(*PLAY_KEY), tables, profiling.approx_profile
    )


def _profile_joined_columns(
    plays: DataFrame, tables: Tables, profile_fn: Callable[..., DataFrame]
) -> DataFrame:
    profiles = [profile_fn(plays, plays.drop(USER, SONG).columns)]
    for key, table_name in DIMENSION_TABLES.items():
        weighted_dimension = count_by_key(plays, key, "n_plays").join(
            tables[table_name], key, "left"
        )
        profiles.append(
            profile_fn(weighted_dimension, tables[table_name].columns, weight="n_plays")
        )
    return reduce(DataFrame.union, profiles)


def _get_column_examples(tables: Tables) -> DataFrame:
    """Return each column's data type and its value in the first play."""
    plays = tables["train_plays"]
    keys = plays.select("row_no", *DIMENSION_TABLES).orderBy(
        "row_no"
    ).first() or dict.fromkeys(["row_no", *DIMENSION_TABLES])
    first_play = plays.filter(F.col("row_no") == keys["row_no"])
    for key, table_name in DIMENSION_TABLES.items():
        first_play = first_play.join(
            tables[table_name].filter(F.col(key) == keys[key]), key, "left"
        )
    values = first_play.first() or [None] * len(first_play.columns)
    rows = [
        (column, dtype, _format_example(value))
        for (column, dtype), value in zip(first_play.dtypes, values)
    ]
    return create_small_df(
        tables.spark, rows, "column_name string, data_type string, example_value string"
    )


def _format_example(value: str | float | None) -> str | None:
    """Format a value as a truncated string. Floats never use scientific notation."""
    if isinstance(value, float):
        value = np.format_float_positional(value, trim="0")
    return None if value is None else str(value)[:MAX_EXAMPLE_LENGTH]
