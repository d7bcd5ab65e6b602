"""Column expressions for cleaning and casting scalar values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def as_text(column: ColumnOrName, fill_value: str) -> Column:
    """Cast to string, replacing nulls with ``fill_value``."""
    return F.coalesce(as_column(column).cast("string"), F.lit(fill_value))


def as_category(column: ColumnOrName, numeric: bool) -> Column:
    """Cast to a category string: nulls become '-1', numbers are truncated to integers, and strings are unchanged."""
    value = as_column(column)
    return as_text(value.try_cast("long") if numeric else value, "-1")


def nullify_outliers(column: ColumnOrName, low: float = 0, high: float = 75) -> Column:
    """Replace values outside the open interval (low, high) with null. The defaults suit self-reported ages."""
    value = as_column(column)
    return F.when((value > low) & (value < high), value)


def missing_flag(column: ColumnOrName) -> Column:
    """Return 1 if the value is null, else 0."""
    return F.isnull(column).cast("int")


def clamp_codes(column: ColumnOrName, size: Column | int) -> Column:
    """Clamp codes to [0, ``size`` - 1], the valid indices of a fixed-size lookup table."""
    return F.least(F.greatest(column, F.lit(0)), F.lit(size) - 1)


def log_scale(column: ColumnOrName) -> Column:
    """Compute ln(1 + x), treating null and negative values as 0."""
    return F.log1p(F.greatest(column, F.lit(0)))
