"""Data quality checks on the raw tables, to review before running any stage."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import MEMBER_DATES, SONG, SOURCES, USER
from encore.functions.cleaning import nullify_outliers
from encore.functions.dates import parse_date
from encore.sources.tables import RAW_TABLES, Tables


class KeyCheck(NamedTuple):
    """A check that flags rows by key. In ``condition``, a table name refers to that table's row count for the key."""

    table: str
    name: str
    condition: str


KEY_CHECKS = {
    USER: (
        KeyCheck("train_plays", "unknown_member", "members = 0"),
        KeyCheck("test_plays", "unknown_member", "members = 0"),
        KeyCheck("members", "never_played", "train_plays + test_plays = 0"),
    ),
    SONG: (
        KeyCheck("train_plays", "unknown_song", "songs = 0"),
        KeyCheck("test_plays", "unknown_song", "songs = 0"),
        KeyCheck("songs", "never_played", "train_plays + test_plays = 0"),
        KeyCheck("song_extra_info", "never_played", "train_plays + test_plays = 0"),
        KeyCheck("song_extra_info", "repeated_key", "song_extra_info > 1"),
    ),
}


def validate_raw_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with unmatched, unreferenced or duplicate keys or invalid values, per table and check.

    A missing table or column fails the job with an error that names it.
    """
    tables = Tables(spark, data_dir)
    tables.require(*RAW_TABLES)
    reports = [
        _run_row_checks(tables, table, checks)
        for table, checks in _build_row_checks().items()
    ]
    reports += [
        _run_key_checks(tables, key, checks) for key, checks in KEY_CHECKS.items()
    ]
    return reduce(DataFrame.union, reports)


def _build_row_checks() -> dict[str, dict[str, Column]]:
    """Return the row-level checks for each table."""
    missing_source = F.expr(" OR ".join(f"{source} IS NULL" for source in SOURCES))
    registration, expiry = map(parse_date, MEMBER_DATES)
    return {
        "train_plays": {"missing_source": missing_source},
        "test_plays": {"missing_source": missing_source},
        "members": {
            "bad_age": nullify_outliers("bd").isNull(),
            "bad_date": registration.isNull() | expiry.isNull(),
        },
        "songs": {
            "bad_length": F.expr("song_length IS NULL OR song_length < 0"),
            "bad_genre": ~F.col("genre_ids").rlike(r"\A[0-9]++(?:[|][0-9]++)*+\z"),
        },
    }


def _run_row_checks(
    tables: Tables, table: str, checks: Mapping[str, Column]
) -> DataFrame:
    result_structs = [
        _line(table, name, F.count("*"), F.count_if(condition))
        for name, condition in checks.items()
    ]
    return _aggregate_check_results(tables[table], result_structs)


def _run_key_checks(tables: Tables, key: str, checks: Sequence[KeyCheck]) -> DataFrame:
    """Run the key checks without joins, counting each key across all tables in one pre-aggregated shuffle."""
    table_names = list(dict.fromkeys(check.table for check in checks))
    keys = reduce(
        DataFrame.union,
        [
            tables[name].selectExpr(key, f"{i} AS origin")
            for i, name in enumerate(table_names)
        ],
    )
    counts = keys.groupBy(key).agg(
        *[
            F.expr(f"count_if(origin = {i}) AS {name}")
            for i, name in enumerate(table_names)
        ]
    )
    result_structs = [
        _line(
            table,
            name,
            F.sum(table),
            F.expr(f"sum({table}) FILTER (WHERE {condition})"),
        )
        for table, name, condition in checks
    ]
    return _aggregate_check_results(counts, result_structs).fillna(0)


def _line(table: str, check_name: str, rows: Column, flagged_rows: Column) -> Column:
    name_columns = F.lit(table).alias("table_name"), F.lit(check_name).alias(
        "check_name"
    )
    return F.struct(
        *name_columns, rows.alias("n_rows"), flagged_rows.alias("n_flagged")
    )


def _aggregate_check_results(
    df: DataFrame, result_structs: Sequence[Column]
) -> DataFrame:
    """Evaluate all checks in one global aggregation, so even an empty table yields one row per check."""
    return df.agg(F.array(*result_structs).alias("lines")).selectExpr("inline(lines)")
