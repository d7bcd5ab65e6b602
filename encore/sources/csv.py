"""Read and write CSV files with a header row and RFC 4180 quoting, preserving text exactly."""

import logging
import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import quoted
from encore.functions.parsing import MISSING_TOKENS
from encore.operators.cleaning import require_columns
from encore.operators.ordering import with_row_index
from encore.workspace import publishing

logger = logging.getLogger(__name__)

# By default, Spark escapes quotes with a backslash and trims whitespace on write.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_STRICT_READ_OPTIONS = {"enforceSchema": False, "mode": "FAILFAST"}
_INTEGER_TYPES = ("int", "bigint")
_FILE_POSITION_EXPR = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS line)"

# Match a line whose last field opens a quote without closing it. A quote inside an unquoted field is literal.
_QUOTED_PREFIX_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"[^,]*+|[^",][^,]*+)?,)*+{_QUOTED_PREFIX_PATTERN}\z'


class _CsvFormat(NamedTuple):
    header_hash: int | None
    spans_lines: bool


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    line_number: str | None = None,
) -> DataFrame:
    """Read an external CSV file or folder, resolving columns by name from each file's header.

    Quoted fields may span lines, and all ``MISSING_TOKENS`` are read as null. A missing column, a
    malformed record or a value that cannot be cast to its type fails the job.

    Args:
        schema: the columns to read and their types. If omitted, types are inferred in an extra pass.
        line_number: a row index column to generate from file and line order, if the files lack it.
    """
    header_df = spark.read.options(**CSV_OPTIONS).csv(path)
    needs_row_index = line_number is not None and line_number not in header_df.columns
    required_columns = [
        name
        for name in schema or header_df.columns
        if not (needs_row_index and name == line_number)
    ]
    dfs = []
    for csv_format, files in _group_files_by_format(
        spark, path, required_columns
    ).items():
        if csv_format.spans_lines:
            logger.warning(
                "%d files such as %s have line breaks in fields: each takes one task",
                len(files),
                files[0],
            )
        df = spark.read.options(
            **CSV_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=csv_format.spans_lines
        ).csv(files)
        require_columns(df, required_columns, files[0])
        dfs.append(
            df.selectExpr("*", f"{_FILE_POSITION_EXPR} AS _line")
            if needs_row_index
            else df
        )
    if not dfs:
        raise ValueError(f"{path} has no header")
    raw_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    if needs_row_index:
        raw_df = with_row_index(raw_df, ["_line"], line_number).drop("_line")

    null_tokens = ", ".join(map(repr, MISSING_TOKENS))
    names = map(quoted, raw_df.columns)
    raw_df = raw_df.selectExpr(
        *[
            f"if(string({name}) IN ({null_tokens}), NULL, string({name})) AS {name}"
            for name in names
        ]
    )
    types = _infer_types(raw_df) if schema is None else schema
    return raw_df.selectExpr(
        *[
            f"{_strict_cast(name, dtype)} AS {quoted(name)}"
            for name, dtype in types.items()
        ]
    )


def read_exported_csv(
    spark: SparkSession, path: str, types: Mapping[str, str], others: str
) -> DataFrame:
    """Read a numeric table written by :func:`write_csv`. ``others`` is the type of columns not in ``types``.

    These files share one header and have no multiline fields, so large files are splittable.
    """
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    schema = ", ".join(f"{quoted(name)} {types.get(name, others)}" for name in names)
    return (
        spark.read.options(**CSV_OPTIONS, **_STRICT_READ_OPTIONS)
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, decimals: int | None = None) -> None:
    """Write a folder of CSV files with headers, with nulls as empty fields.

    Floats are written with exactly ``decimals`` decimal places if given, otherwise at full precision.
    """
    if decimals is not None:
        float_columns = [
            name for name, dtype in df.dtypes if dtype in ("float", "double")
        ]
        df = df.withColumns(
            {
                name: F.expr(f"CAST({quoted(name)} AS decimal(38, {decimals}))")
                for name in float_columns
            }
        )
    with publishing(df.sparkSession, path) as staging_path:
        df.write.options(**CSV_OPTIONS).csv(staging_path)


def write_predictions(
    scores: DataFrame, path: str, key: str = "id", score: str = "score"
) -> None:
    """Write predictions as ``id`` and ``target`` columns, sorted by ascending id across the part files."""
    write_csv(
        scores.selectExpr(
            f"bigint({quoted(key)}) AS id", f"{quoted(score)} AS target"
        ).orderBy("id"),
        path,
    )


def _strict_cast(name: str, dtype: str) -> str:
    column = quoted(name)
    if dtype == "string":
        return column
    cast_exprs = [f"try_cast({column} AS {dtype})"]
    if dtype in _INTEGER_TYPES:
        # Tools that store missing values as NaN write integers as floats, such as '26.0'.
        cast_exprs.append(
            f"try_cast(regexp_replace({column}, '[.]0*$', '') AS {dtype})"
        )
    error_expr = f"raise_error(concat({name!r}, ' is no {dtype}: ', {column}))"
    return (
        f"if({column} IS NULL, NULL, coalesce({', '.join(cast_exprs)}, {error_expr}))"
    )


def _infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits all values of each column."""
    dtypes = ("bigint", "double", "string")
    type_index_exprs = [
        f"max(CASE WHEN {name} IS NULL OR try_cast({name} AS bigint) IS NOT NULL THEN 0"
        f" WHEN try_cast({name} AS double) IS NOT NULL THEN 1 ELSE 2 END)"
        for name in map(quoted, df.columns)
    ]
    return {
        name: dtypes[type_index or 0]
        for name, type_index in zip(
            df.columns, df.selectExpr(*type_index_exprs).first()
        )
    }


def _group_files_by_format(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> dict[_CsvFormat, list[str]]:
    """Group files by header and by whether they have multiline fields, in one pass over their lines.

    Spark would otherwise apply one file's header to all files. It also cannot split files in
    ``multiLine`` mode, so that mode is used only for files with a line that ends inside a quoted field.
    """
    line = F.col("value")
    position_expr = "monotonically_increasing_id() AS place"
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path", "_metadata.file_block_start", "value", position_expr
    )
    has_required_columns = reduce(
        operator.and_, [line.contains(name) for name in required_columns], F.lit(True)
    )
    in_first_split = F.col("file_block_start") == 0
    has_unclosed_quote = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    file_formats = lines.groupBy("file_path").agg(
        F.min_by(
            F.xxhash64(line),
            F.when(in_first_split & has_required_columns, F.col("place")),
        ),
        F.bool_or(has_unclosed_quote),
    )
    files_by_format = defaultdict(list)
    for file, *format_fields in sorted(file_formats.collect()):
        files_by_format[_CsvFormat(*format_fields)].append(unquote(file))
    return files_by_format
