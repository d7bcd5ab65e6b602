"""Strict parsing of numbers and CSV records from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.cleaning import ColumnOrName, as_column

# Strings treated as null in CSV files.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Matches one RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_decimal(column: ColumnOrName) -> Column:
    """Parse a string as a double, returning null unless it is a finite decimal number.

    A plain cast would also accept 'nan', 'inf', '1d' and whitespace-padded numbers.
    """
    text = as_column(column)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_csv_fields(column: ColumnOrName) -> Column:
    """Split an RFC 4180 record into unquoted fields, returning null if its quoting is malformed.

    ``from_csv`` is unsuitable because it silently repairs malformed quotes and requires a fixed schema.
    """
    line = as_column(column)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    unquoted = F.transform(
        fields,
        lambda field: F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        ),
    )
    return F.when(
        line.rlike(rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"), unquoted
    )


def null_if_missing(column: ColumnOrName) -> Column:
    """Replace any value in ``MISSING_TOKENS`` with null."""
    text = as_column(column)
    return F.when(~text.isin(*MISSING_TOKENS), text)
