"""Parsing of free-text song metadata: credits, genres and ISRCs."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.columns import CREDITS, NAN_TEXT, UNKNOWN_TEXT
from encore.functions.cleaning import ColumnOrName, as_text

# Delimiters between the names in a credit.
CREDIT_SEPARATORS = ("|", "/", "\\", ";")

# Delimiters between artists in an artist name. These match as substrings, including inside words.
ARTIST_SEPARATORS = ("and", ",", " feat", "&")
FEATURING_MARKER = " feat"

# Characters with the Unicode White_Space property: those matching str.isspace(), minus four ASCII separators.
WHITESPACE = "".join(
    chr(codepoint)
    for codepoint in range(0x3001)
    if chr(codepoint).isspace() and not 0x1C <= codepoint <= 0x1F
)

# ISRC parsing: the placeholder for a missing code, the lowest two-digit year interpreted as 19yy,
# and the fallback for an unparseable year.
MISSING_ISRC = "000000000000"
ISRC_CENTURY_PIVOT = 18
ISRC_DEFAULT_YEAR = 2017

_ESCAPED_SEPARATORS = re.escape("".join(CREDIT_SEPARATORS))


def first_credit(column: ColumnOrName) -> Column:
    """Extract the first credited name, trimmed of whitespace. Returns 'nan' for null."""
    name = F.regexp_extract(as_text(column, NAN_TEXT), f"^[^{_ESCAPED_SEPARATORS}]*", 0)
    return F.btrim(name, F.lit(WHITESPACE))


def credit_count(column: ColumnOrName) -> Column:
    """Count the names in a composer or lyricist credit. Null counts as one."""
    return F.regexp_count(as_text(column, ""), F.lit(f"[{_ESCAPED_SEPARATORS}]")) + 1


def artist_count(column: ColumnOrName) -> Column:
    """Count the artists in an artist name. Null counts as one."""
    return F.regexp_count(as_text(column, ""), F.lit("|".join(ARTIST_SEPARATORS))) + 1


def is_featured(column: ColumnOrName) -> Column:
    """Return 1 if the artist name includes a featured artist, else 0."""
    return as_text(column, "").contains(FEATURING_MARKER).cast("int")


def concat_credits(columns: Sequence[str] = CREDITS) -> Column:
    """Concatenate the credit columns with single spaces, replacing nulls with 'unknown'."""
    return F.concat_ws(" ", *[as_text(column, UNKNOWN_TEXT) for column in columns])


def parse_id_list(
    column: ColumnOrName, num_ids: int = 3
) -> tuple[list[Column], Column]:
    """Return the first ``num_ids`` ids of a pipe-delimited list (0 if missing or invalid) and the list's length."""
    parts = F.split(as_text(column, "0"), r"\|")
    ids = [
        F.coalesce(F.get(parts, i).try_cast("long"), F.lit(0)) for i in range(num_ids)
    ]
    return ids, F.size(parts)


def format_language_code(column: ColumnOrName) -> Column:
    """Format the language code as a string such as '5.0'. Null becomes '-1.0', the code for no language."""
    return as_text(column, "-1.0")


def parse_isrc(
    column: ColumnOrName, pivot: int = ISRC_CENTURY_PIVOT
) -> tuple[Column, Column, Column]:
    """Parse an ISRC into its country code, registrant code and four-digit year."""
    isrc = as_text(column, MISSING_ISRC)
    two_digit_year = F.regexp_extract(F.substring(isrc, 6, 2), "[0-9]{2}", 0).try_cast(
        "int"
    )
    year = F.when(two_digit_year < pivot, two_digit_year + 2000).otherwise(
        two_digit_year + 1900
    )
    return (
        F.substring(isrc, 1, 2),
        F.substring(isrc, 3, 3),
        F.coalesce(year, F.lit(ISRC_DEFAULT_YEAR)),
    )
