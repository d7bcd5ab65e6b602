"""Global row numbering without moving all rows to a single partition.

Rows are sorted and materialized with their partition ID and their offset within the partition. Adding
the row counts of earlier partitions then gives a consecutive index. Materializing fixes the sampled
range boundaries, so the index is stable across reads and task retries.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.cleaning import ColumnOrName
from encore.workspace import materialize

PART, PLACE = "_part", "_place"

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_partition_offsets(df: DataFrame) -> DataFrame:
    """Add each row's partition ID and 0-based offset in that partition. Both are stable only once materialized."""
    return df.selectExpr(
        "*",
        f"spark_partition_id() AS {PART}",
        f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS {PLACE}",
    )


def materialize_sorted(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort ``df`` and materialize it with the columns added by :func:`with_partition_offsets`."""
    return materialize(with_partition_offsets(df.orderBy(*order_by)))


def global_position(partition_sizes: Mapping[int, int]) -> Column:
    """Return the global 0-based index of a row from :func:`materialize_sorted`, given the row count per partition."""
    sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    start_offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
    return F.expr(f"array({start_offsets})[{PART}] + {PLACE}")


def with_row_index(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add ``name``, a consecutive 0-based row index. The ``order_by`` ordering must have no ties."""
    sorted_df = materialize_sorted(df, order_by)
    partition_sizes = dict(sorted_df.groupBy(PART).count().collect())
    return sorted_df.withColumn(name, global_position(partition_sizes)).drop(
        PART, PLACE
    )


def top_k_rows(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows with a leading 1-based ``rank_no`` column. Each task emits only its local top ``k``."""
    top_df = df.orderBy(*order_by).limit(k).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.selectExpr("int(monotonically_increasing_id() + 1) AS rank_no", "*")
