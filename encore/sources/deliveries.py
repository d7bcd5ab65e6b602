"""Parse delivered CSV files, supplied as a table of lines, whose schema varies from file to file."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.parsing import parse_csv_fields, parse_decimal, null_if_missing
from encore.operators.joins import Lookup, join_lookups


def parse_deliveries(
    lines: DataFrame, schema: Mapping[str, str], key: str
) -> DataFrame:
    """Parse each record using its file's header, and assign it a validation status.

    ``lines`` has file_name, line_no (1 is the header) and line_text; duplicate rows and empty
    lines are dropped. ``schema`` maps each output column to 'string' or 'double'. The
    result adds ``status`` and those columns, which are null unless the status is 'ok':

    - 'malformed': invalid quoting, no header, or a field count that differs from the header's;
    - 'no_key': the ``key`` value is missing;
    - 'bad_number': a double column contains a value that is not a decimal number.
    """
    lines = lines.filter("line_text != ''")
    header_names = F.col("names")
    headers = (
        lines.filter("line_no = 1")
        .distinct()
        .select("file_name", parse_csv_fields("line_text").alias("names"))
        .select(
            "file_name",
            F.array_size(header_names).alias("_width"),
            F.array(*[F.array_position(header_names, column) - 1 for column in schema])
            .cast("array<int>")
            .alias("_slots"),
        )
    )
    records = (
        lines.filter("line_no != 1")
        .distinct()
        .withColumn("_fields", parse_csv_fields("line_text"))
    )
    records = join_lookups(
        records, Lookup.of_summary(headers, "file_name"), source=lines
    ).withColumns(
        {
            column: null_if_missing(F.expr(f"get(_fields, _slots[{i}])"))
            for i, column in enumerate(schema)
        }
    )

    parsed_numbers = {
        column: parse_decimal(column)
        for column, dtype in schema.items()
        if dtype == "double"
    }
    status = F.when(
        F.expr("(array_size(_fields) = _width) IS NOT TRUE"), "malformed"
    ).when(F.isnull(key), "no_key")
    for column, number in parsed_numbers.items():
        status = status.when(F.isnotnull(column) & number.isNull(), "bad_number")
    is_ok = F.col("status") == "ok"
    value_columns = [
        F.when(is_ok, parsed_numbers.get(column, F.col(column))).alias(column)
        for column in schema
    ]
    return records.withColumn("status", status.otherwise("ok")).select(
        *lines.columns, "status", *value_columns
    )
