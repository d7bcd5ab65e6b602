"""Data skew handling: detecting hot keys and salting them across tasks."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from encore.columns import quoted
from encore.session import get_shuffle_partitions

# A key is hot if it would fill more than a quarter of an average partition.
SPLITS_PER_PARTITION = 4
MIN_SPLIT_ROWS = 64

# Keys are counted by hash bucket. Use enough buckets that salting every key in a hot bucket replicates few lookup rows.
BUCKETS_PER_SPLIT = 128

# With more blocks than this, each task processes several blocks sequentially.
MAX_TASKS = 100_000

# Roughly the square root of the maximum task count of a scan, which balances the two aggregation stages.
MERGE_GROUPS = 512


@dataclass(frozen=True)
class HotKeys:
    """Skew statistics for a join key: its hot hash buckets grouped by salt count, and the total bucket and row counts."""

    key_types: tuple[str, ...]
    buckets: int
    buckets_by_ways: dict[int, list[int]]
    rows: int

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> "HotKeys":
        """Detect hot keys in a single pass over the key columns, using map-side aggregation.

        Each task emits one count per bucket, regardless of key cardinality. At most four buckets per
        partition can be hot, which bounds the data collected to the driver.
        """
        num_splits = SPLITS_PER_PARTITION * (
            num_partitions or get_shuffle_partitions(df.sparkSession)
        )
        keys_df = df.selectExpr(*map(quoted, keys))
        num_buckets = BUCKETS_PER_SPLIT * num_splits
        bucket_counts = (
            keys_df.selectExpr(f"pmod(xxhash64(*), {num_buckets}) AS bucket")
            .rollup("bucket")
            .count()
        )
        top_buckets = dict(
            bucket_counts.orderBy(F.desc("count"), "bucket")
            .limit(num_splits + 1)
            .collect()
        )
        total_rows = top_buckets.pop(None, 0)
        rows_per_split = max(total_rows / num_splits, MIN_SPLIT_ROWS)
        buckets_by_salt_count = defaultdict(list)
        for bucket, row_count in top_buckets.items():
            if row_count > rows_per_split:
                buckets_by_salt_count[
                    2 ** math.ceil(math.log2(row_count / rows_per_split))
                ].append(bucket)
        return cls(
            tuple(dtype for _, dtype in keys_df.dtypes),
            num_buckets,
            dict(buckets_by_salt_count),
            total_rows,
        )

    def __bool__(self) -> bool:
        return bool(self.buckets_by_ways)

    def ways(self, keys: Sequence[str]) -> Column:
        """Return the number of salt values for the row's key: 1 unless its bucket is hot."""
        bucket_expr = f"pmod({self._hash(keys)}, {self.buckets})"
        when_clauses = " ".join(
            f"WHEN {bucket_expr} IN ({', '.join(f'{bucket}L' for bucket in hot_buckets)}) THEN {salt_count}"
            for salt_count, hot_buckets in self.buckets_by_ways.items()
        )
        return F.expr(f"CASE {when_clauses} ELSE 1 END" if when_clauses else "1")

    def salt(self, keys: Sequence[str], hash_col: Column) -> Column:
        """Return the row's salt value, derived from ``hash_col``."""
        return F.pmod(hash_col, self.ways(keys))

    def every_salt(self, keys: Sequence[str]) -> Column:
        """Return a generator expression that replicates a row once per salt value of its key."""
        return F.explode(F.sequence(F.lit(0), self.ways(keys) - 1))

    def band(self, keys: Sequence[str], salt: Column, num_bands: int) -> Column:
        """Assign a salted key to one of ``num_bands`` bands (hash partitions). A key's salts map to consecutive bands."""
        return (
            (F.pmod(F.expr(self._hash(keys)), F.lit(num_bands)) + salt) % num_bands
        ).cast("int")

    def every_band(self, keys: Sequence[str], num_bands: int) -> Column:
        """Return a generator expression that replicates a row once per band that its key's salts map to."""
        salts = F.sequence(F.lit(0), F.least(self.ways(keys), F.lit(num_bands)) - 1)
        return F.explode(
            F.transform(salts, lambda salt: self.band(keys, salt, num_bands))
        )

    def _hash(self, keys: Sequence[str]) -> str:
        cast_keys = ", ".join(
            f"try_cast({quoted(key)} AS {dtype})"
            for key, dtype in zip(keys, self.key_types)
        )
        return f"xxhash64({cast_keys})"


def row_hash(df: DataFrame) -> Column:
    """Hash the row's scalar columns. Unlike a random salt, the result is deterministic across task retries."""
    scalar_cols = (
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    return F.expr(f"hash({', '.join(scalar_cols)})")


def repartition_by_block(df: DataFrame, block_col: str, num_blocks: int) -> DataFrame:
    """Repartition directly by a block ID from 0 to ``num_blocks`` - 1, avoiding the collisions of hash partitioning."""
    return df.repartitionById(min(num_blocks, MAX_TASKS), block_col)


def partial_merge_key() -> Column:
    """Return a grouping key for two-stage aggregation, so that no single task has to merge all partial sketches."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group")
