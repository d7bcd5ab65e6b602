"""Helpers for yyyyMMdd integer dates and for estimating timestamps from log positions.

All functions are independent of the session time zone.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.cleaning import ColumnOrName, as_column

SECONDS_PER_DAY = 86400

# (log position, epoch seconds) at the start of the log, the end of the training set and the end of the test set.
TIME_ANCHORS = ((0, 1471190400), (7377417, 1484236800), (9934207, 1488211200))

# Fallback year and month for registrations without a valid date.
DEFAULT_YEAR, DEFAULT_MONTH = 2017, 1


def parse_date(column: ColumnOrName) -> Column:
    """Parse a yyyyMMdd number as a date. Returns null unless it is a valid eight-digit date."""
    number = as_column(column).try_cast("long")
    iso_date = F.regexp_replace(
        number.cast("string"), r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3"
    )
    return F.when(number.between(10_000_000, 99_999_999), iso_date.try_cast("date"))


def date_to_epoch(column: ColumnOrName, default: int | None = None) -> Column:
    """Convert a yyyyMMdd number to epoch seconds at midnight UTC, or ``default`` if the date is invalid."""
    seconds = F.unix_date(parse_date(column)).cast("long") * SECONDS_PER_DAY
    return seconds if default is None else F.coalesce(seconds, F.lit(default))


def date_parts(column: ColumnOrName) -> tuple[Column, Column]:
    """Extract the year and month from a yyyyMMdd number, using the defaults if the date is invalid."""
    date = parse_date(column)
    return F.coalesce(F.year(date), F.lit(DEFAULT_YEAR)), F.coalesce(
        F.month(date), F.lit(DEFAULT_MONTH)
    )


def membership_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days between two timestamps in epoch seconds, or 0 if either is null. May be negative."""
    days = (as_column(end) - as_column(start)) / SECONDS_PER_DAY
    return F.coalesce(days.cast("int"), F.lit(0))


def index_to_time(
    position: ColumnOrName, anchors: Sequence[tuple[int, int]] = TIME_ANCHORS
) -> Column:
    """Map a log position to epoch seconds, interpolating linearly between anchors and extrapolating beyond them."""
    position = as_column(position)
    timestamp = None
    for (start_pos, start_time), (end_pos, end_time) in reversed(
        list(pairwise(anchors))
    ):
        interpolated = (position - start_pos) / float(end_pos - start_pos) * float(
            end_time - start_time
        ) + float(start_time)
        timestamp = (
            interpolated
            if timestamp is None
            else F.when(position <= end_pos, interpolated).otherwise(timestamp)
        )
    return timestamp
