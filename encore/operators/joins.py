"""Joins of a large, skewed fact table with tables that have one row per key."""

import math
from collections.abc import Collection, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from encore.columns import quoted
from encore.functions.vectors import vector_to_columns, weighted_dot
from encore.operators.skew import HotKeys, repartition_by_block, row_hash
from encore.session import (
    get_broadcast_threshold,
    run_in_parallel,
    get_shuffle_partitions,
    compute_task_count,
)
from encore.workspace import materialize

# Maximum bytes of hash tables per task and join key. Hash tables cannot spill to disk.
LARGEST_HASH_TABLE = 128 * 2**20

# Bounds on the number of fact rows per tile (partition) in a grid join.
MIN_TILE_SIZE = 1_000
MAX_TILE_SIZE = 4_000_000

# Hash table overhead per row, and the approximate shuffle size of one fact column value.
_ENTRY_BYTES = 64
_FACT_COLUMN_BYTES = 24

# Tables with at least this many non-key columns are packed into a single struct for joins.
_WIDE_TABLE_COLUMNS = 32

_PACKED_COLUMN_PREFIX = "_packed_columns_"


class Lookup:
    """A lookup table with at most one row per join key, and its size in bytes.

    The size defaults to Spark's plan statistics, which for a materialized table are based on file sizes.
    """

    def __init__(
        self, table: DataFrame, keys: str | Sequence[str], size: int | None = None
    ):
        self.table = table
        self.keys = (keys,) if isinstance(keys, str) else tuple(keys)
        if size is None:
            size = int(
                str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
            )
        self.size = size

    @classmethod
    def of_summary(cls, table: DataFrame, keys: str | Sequence[str]) -> "Lookup":
        """Create a lookup from an aggregated or filtered table, which Spark assumes is as large as its input.

        If the estimate exceeds the broadcast threshold, the table is materialized to get its actual size.
        This avoids shuffling the whole fact table to join a few rows.
        """
        estimated = cls(table, keys)
        return (
            estimated
            if estimated.size <= get_broadcast_threshold(table.sparkSession)
            else cls(materialize(table), keys)
        )

    @classmethod
    def weighed(cls, table: DataFrame, keys: str | Sequence[str]) -> "Lookup":
        """Create a lookup sized by scanning its rows. File sizes mislead if files are compressed or hold other data."""
        size_exprs = [
            expr
            for field in table.schema
            for expr in _variable_size_exprs(quoted(field.name), field.dataType)
        ]
        row_bytes = " + ".join([f"{8 + 8 * len(table.columns)}L", *size_exprs])
        return cls(
            table, keys, table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0]
        )


class _Axis(NamedTuple):
    """The tables on one join key that are too large to broadcast, with their total and per-key size in bytes."""

    keys: tuple[str, ...]
    tables: list[DataFrame]
    hot: HotKeys
    size: int
    row_size: float

    @classmethod
    def measure(
        cls, source: DataFrame, keys: tuple[str, ...], tables: list[DataFrame]
    ) -> "_Axis":
        """Detect hot keys in the fact table and estimate the in-memory size of the lookup tables."""

        def estimate_size(table: DataFrame) -> Sequence[float]:
            fields = [*table.schema, *table.select(*map(quoted, keys)).schema]
            size_exprs = [
                expr
                for field in fields
                for expr in _variable_size_exprs(quoted(field.name), field.dataType)
            ]
            row_bytes = " + ".join([f"{_ENTRY_BYTES + 8 * len(fields)}L", *size_exprs])
            return table.selectExpr(
                f"coalesce(sum({row_bytes}), 0)", f"coalesce(avg({row_bytes}), 0)"
            ).first()

        jobs = [partial(estimate_size, table) for table in tables]
        hot_keys, *sizes = run_in_parallel(
            source.sparkSession, partial(HotKeys.find, source, keys), *jobs
        )
        return cls(keys, tables, hot_keys, *map(sum, zip(*sizes)))


def join_lookups(
    fact_df: DataFrame,
    *lookups: Lookup,
    source: DataFrame | None = None,
    together: str | None = None,
) -> DataFrame:
    """Left-join each lookup table to ``fact_df``, keeping every fact row exactly once.

    Tables within the session's broadcast threshold are broadcast. Larger ones use a shuffle join, in which
    hot keys are salted across several tasks and only their lookup rows are replicated.
    Large tables on different keys share one shuffle of the fact table if that moves less data than a shuffle per key.
    Hot keys are detected in ``source`` if given: a table with the same keys that is cheaper to scan.

    After a shared shuffle, each partition is sorted by the join key ``together``, if given.
    The columns joined on that key then form runs of repeated values, which compress well on write.
    """
    spark = fact_df.sparkSession
    threshold = get_broadcast_threshold(spark)
    source = fact_df if source is None else source
    large_lookups = [lookup for lookup in lookups if lookup.size > threshold]
    tables_by_keys = {}
    for lookup in large_lookups:
        tables_by_keys.setdefault(lookup.keys, []).append(lookup.table)
    axes = run_in_parallel(
        spark,
        *[partial(_Axis.measure, source, *group) for group in tables_by_keys.items()],
    )

    band_counts = _plan_grid(fact_df, axes)
    joined = (
        _join_on_grid(fact_df, axes, band_counts, together)
        if band_counts
        else _join_sequentially(fact_df, axes)
    )
    if large_lookups:
        unpacked_cols = [
            f"{name}.*"
            for name in joined.columns
            if name.startswith(_PACKED_COLUMN_PREFIX)
        ]
        joined = joined.select("*", *unpacked_cols).selectExpr(
            *map(quoted, _output_column_order(fact_df, large_lookups))
        )
    # Join broadcast tables last so that their columns are not shuffled.
    for lookup in lookups:
        if lookup.size <= threshold:
            joined = joined.join(F.broadcast(lookup.table), list(lookup.keys), "left")
    return joined


def join_lookups_by_short_keys(
    fact_df: DataFrame,
    *lookups: Lookup,
    keys: Collection[str],
    together: str | None = None,
) -> DataFrame:
    """Like :func:`join_lookups`, but join on a :func:`short_key` hash for string ``keys`` that need a shuffle.

    Unless the caller uses them downstream, the original strings are shuffled only once per task and distinct
    value, to check for hash collisions across the fact and lookup tables.
    """
    spark = fact_df.sparkSession
    shuffle_keys = {
        key
        for lookup in lookups
        if lookup.size > get_broadcast_threshold(spark)
        for key in lookup.keys
    }
    tables_by_key = {
        key: [fact_df, *(lookup.table for lookup in lookups if key in lookup.keys)]
        for key in keys
        if key in shuffle_keys
    }
    string_keys = [
        key
        for key, tables in tables_by_key.items()
        if all((key, "string") in table.dtypes for table in tables)
    ]

    def build_short_key(key: str) -> Column:
        keys_df = reduce(
            DataFrame.union, [table.select(key) for table in tables_by_key[key]]
        )
        return short_key(distinct_keys(keys_df, key), key)

    short_keys = dict(
        zip(
            string_keys,
            run_in_parallel(
                spark, *[partial(build_short_key, key) for key in string_keys]
            ),
        )
    )

    def apply_short_keys(lookup: Lookup) -> Lookup:
        replacements = {
            key: short_keys[key] for key in lookup.keys if key in short_keys
        }
        return Lookup(lookup.table.withColumns(replacements), lookup.keys, lookup.size)

    keyed_df = fact_df.withColumns(
        {f"_text_{key}": F.col(key) for key in string_keys}
    ).withColumns(short_keys)
    joined = join_lookups(keyed_df, *map(apply_short_keys, lookups), together=together)
    return joined.withColumns({key: F.col(f"_text_{key}") for key in string_keys}).drop(
        *[f"_text_{key}" for key in string_keys]
    )


def _join_sequentially(fact_df: DataFrame, axes: Sequence[_Axis]) -> DataFrame:
    """Join with one shuffle per key, using a hash join to avoid sorting when the lookup partitions fit in memory."""
    # Tables on the same join key share a salt, so they can reuse one shuffle of the fact table.
    salts = {
        f"_salt_{i}": axis.hot.salt(axis.keys, row_hash(fact_df))
        for i, axis in enumerate(axes)
        if axis.hot
    }
    joined = fact_df.withColumns(salts)
    num_partitions = get_shuffle_partitions(fact_df.sparkSession)
    for i, axis in enumerate(axes):
        # With fewer fact rows than lookup rows, Spark may coalesce partitions until their hash tables exceed memory.
        fits_in_memory = axis.size <= min(
            LARGEST_HASH_TABLE * num_partitions, axis.hot.rows * axis.row_size
        )
        for table in axis.tables:
            join_keys = list(axis.keys)
            table = _pack_wide_table(table, axis.keys, len(joined.columns))
            if axis.hot:
                table = table.withColumn(f"_salt_{i}", axis.hot.every_salt(axis.keys))
                join_keys.append(f"_salt_{i}")
            joined = joined.join(
                table.hint("shuffle_hash") if fits_in_memory else table,
                join_keys,
                "left",
            )
    return joined.drop(*salts)


def _plan_grid(fact_df: DataFrame, axes: Sequence[_Axis]) -> list[int] | None:
    """Return the number of bands (hash partitions) per join key, or None if replication costs more than reshuffling."""
    if len(axes) < 2:
        return None
    num_rows = axes[0].hot.rows
    fact_row_bytes = _FACT_COLUMN_BYTES * len(fact_df.columns)
    band_counts = [max(-(-axis.size // LARGEST_HASH_TABLE), 1) for axis in axes]
    min_tiles = compute_task_count(
        fact_df.sparkSession, num_rows, MIN_TILE_SIZE, MAX_TILE_SIZE
    )
    while math.prod(band_counts) < min_tiles:
        band_counts[
            max(range(len(axes)), key=lambda i: axes[i].size / band_counts[i])
        ] += 1
    replicated_bytes = sum(
        axis.size * (math.prod(band_counts) // num_bands - 1)
        for axis, num_bands in zip(axes, band_counts)
    )
    reshuffled_row_bytes = sum(
        fact_row_bytes + sum(axis.row_size for axis in axes[:i])
        for i in range(1, len(axes))
    )
    return band_counts if replicated_bytes < num_rows * reshuffled_row_bytes else None


def _join_on_grid(
    fact_df: DataFrame,
    axes: Sequence[_Axis],
    band_counts: Sequence[int],
    together: str | None,
) -> DataFrame:
    """Join on all keys with a single shuffle of the fact table (a hypercube join).

    Each fact row goes to the tile where the bands of its keys intersect, and each lookup row is
    replicated to every tile in its band. Joined columns are never shuffled with the fact rows.
    """
    num_tiles = math.prod(band_counts)
    strides = [math.prod(band_counts[:i]) for i in range(len(band_counts))]
    tile_id = sum(
        axis.hot.band(axis.keys, axis.hot.salt(axis.keys, row_hash(fact_df)), num_bands)
        * stride
        for axis, num_bands, stride in zip(axes, band_counts, strides)
    )
    joined = repartition_by_block(
        fact_df.withColumn("_tile", tile_id), "_tile", num_tiles
    )
    # Spark optimizes away a sort before a join, so sort with a merge join first, while the fact rows are still narrow.
    for axis, num_bands, stride in sorted(
        zip(axes, band_counts, strides), key=lambda item: item[0].keys != (together,)
    ):
        join_hint = "merge" if axis.keys == (together,) else "shuffle_hash"
        replica_expr = f"explode(sequence(0, {num_tiles // num_bands - 1})) AS _other"
        tile_expr = f"int(_other div {stride} * {stride * num_bands} + _band * {stride} + _other % {stride}) AS _tile"
        for table in axis.tables:
            table = _pack_wide_table(table, axis.keys, len(joined.columns))
            replicated = table.withColumn(
                "_band", axis.hot.every_band(axis.keys, num_bands)
            ).selectExpr("*", replica_expr)
            replicated = repartition_by_block(
                replicated.selectExpr("* EXCEPT (_band, _other)", tile_expr),
                "_tile",
                num_tiles,
            )
            joined = joined.join(
                replicated.hint(join_hint), ["_tile", *axis.keys], "left"
            )
    return joined.drop("_tile")


def _pack_wide_table(table: DataFrame, keys: Sequence[str], suffix: int) -> DataFrame:
    """Pack a wide table's non-key columns into one struct, so later joins copy it whole instead of column by column."""
    value_cols = [quoted(name) for name in table.columns if name not in keys]
    if len(value_cols) < _WIDE_TABLE_COLUMNS:
        return table
    return table.selectExpr(
        *map(quoted, keys),
        f"struct({', '.join(value_cols)}) AS {_PACKED_COLUMN_PREFIX}{suffix}",
    )


def _output_column_order(fact_df: DataFrame, lookups: Sequence[Lookup]) -> list[str]:
    """Return the column order that sequential joins would produce, regardless of the join strategy used."""
    columns = fact_df.columns
    for lookup in lookups:
        columns = list(dict.fromkeys([*lookup.keys, *columns, *lookup.table.columns]))
    return columns


def _variable_size_exprs(value: str, kind: DataType) -> list[str]:
    """Return SQL expressions that sum to a value's estimated size in a row, excluding its fixed 8-byte slot."""
    if isinstance(kind, StructType):
        field_exprs = (
            _variable_size_exprs(f"{value}.{quoted(field.name)}", field.dataType)
            for field in kind
        )
        return [
            str(8 + 8 * len(kind)),
            *(expr for exprs in field_exprs for expr in exprs),
        ]
    if isinstance(kind, StringType | BinaryType):
        return [f"coalesce(octet_length({value}), 0)"]
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return [
            f"coalesce(16 + {4 if kind.elementType == FloatType() else 8} * array_size({value}), 0)"
        ]
    return (
        [f"coalesce(4 * octet_length(string({value})), 0)"]
        if isinstance(kind, ArrayType | MapType)
        else []
    )


def join_dimensions(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    source: DataFrame | None = None,
    together: str | None = None,
) -> DataFrame:
    """Left-join each dimension table on its key column; unmatched fact rows get nulls."""
    return join_lookups(
        fact_df,
        *[Lookup(table, key) for key, table in dimensions.items()],
        source=source,
        together=together,
    )


def distinct_keys(fact_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys. Spark scans the fact table only once if a query reuses the result."""
    return fact_df.select(key).filter(F.isnotnull(key)).distinct()


def short_key(rows: DataFrame, key: str) -> Column:
    """Return a surrogate key that is cheaper to shuffle than a long string. Nulls are preserved.

    Uses the key's 64-bit hash, falling back to the key itself on a collision. ``rows`` must have one row per key.
    """
    hashed = F.when(F.isnotnull(key), F.xxhash64(key))
    return (
        F.col(key)
        if rows.groupBy(hashed).count().filter("count > 1").count()
        else hashed
    )


def prune_dimension(dimension: DataFrame, fact_df: DataFrame, key: str) -> DataFrame:
    """Return the dimension rows whose key occurs in ``fact_df``."""
    return dimension.join(distinct_keys(fact_df, key), key, "left_semi")


def join_vectors(
    df: DataFrame, vectors: DataFrame, key: str, prefix: str, width: int
) -> DataFrame:
    """Left-join a (``key``, vec) table and expand the vector into columns ``prefix_0`` onwards; null if unmatched."""
    return (
        join_lookups(df, Lookup(vectors, key))
        .select("*", *vector_to_columns("vec", prefix, width))
        .drop("vec")
    )


def affinity(
    fact_df: DataFrame, left: DataFrame, right: DataFrame, width: int, name: str
) -> DataFrame:
    """Add ``name``, the dot product of each fact row's left and right vectors, and the left vector as ``vec``.

    ``left`` and ``right`` each have a join key column, named as in ``fact_df``, followed by ``vec``.
    """
    vectors_by_key = {
        left.columns[0]: left,
        right.columns[0]: right.withColumnRenamed("vec", "_right"),
    }
    lookups = run_in_parallel(
        fact_df.sparkSession,
        *[partial(Lookup.weighed, table, key) for key, table in vectors_by_key.items()],
    )
    joined = join_lookups_by_short_keys(fact_df, *lookups, keys=vectors_by_key)
    return joined.withColumn(name, weighted_dot("vec", "_right", [1] * width)).drop(
        "_right"
    )
