"""Helpers for comparing a job's output with its reference SQL query, run in DuckDB on the same tables."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from encore import plans
from encore.sources.tables import SCHEMAS

SQL_FILES = {
    file.stem: file for file in sorted(Path(plans.__file__).parent.rglob("*.sql"))
}


def run_sql(sql: str, data_dir: str, tables: Iterable[str] = SCHEMAS) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables in `data_dir` and return the result."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the result of the named SQL query."""
    assert_same_table(
        result_df.toArrow(),
        run_sql(SQL_FILES[query_name].read_text(encoding="utf-8"), data_dir),
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows > 0
    approx_columns = {
        field.name
        for field in actual.schema
        if pa.types.is_floating(field.type) or pa.types.is_list(field.type)
    }
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in approx_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_list(field.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), f"{field.name}: lengths differ"
            actual_col, expected_col = pc.list_flatten(actual_col), pc.list_flatten(
                expected_col
            )
        if field.name in approx_columns:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name}: nulls differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            differences = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{field.name}: {len(differences)} rows differ, such as {differences[:3]}"
            )
