"""Dictionary encoding of column values as dense, ordered integer codes.

A dictionary is stored as a DataFrame rather than an in-memory map, so it scales to billions of ids.
"""

from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from encore.columns import quoted
from encore.operators.joins import Lookup, join_lookups, short_key
from encore.operators.ordering import PART, global_position, materialize_sorted
from encore.session import get_broadcast_threshold, run_in_parallel

# Estimated size of the entries in a join's hash table: the value's bytes plus the code and per-row overhead.
_ENTRY_BYTES_EXPR = "sum(octet_length(value) + 32) AS size"


@dataclass(frozen=True)
class Dictionary:
    """A multi-field encoding dictionary: ``entries`` (field, value, code) and each field's size in bytes."""

    entries: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def fit(cls, *dfs: DataFrame) -> "Dictionary":
        """Build a dictionary that maps each distinct non-null value to its 0-based rank within its field.

        Each column is a field, and columns with the same name share one. Numeric columns are ordered
        numerically and strings by code point. All fields are ranked in a single distributed sort.
        """
        values_df = (
            reduce(DataFrame.union, map(_unpivot_fields, dfs))
            .filter("value IS NOT NULL")
            .distinct()
        )
        sorted_df = materialize_sorted(values_df, ["field", "number", "value"])
        rows_per_partition = Counter()
        rows_per_field = Counter()
        sizes = Counter()
        stats_df = sorted_df.groupBy(PART, "field").agg(
            F.expr("count(1)"), F.expr(_ENTRY_BYTES_EXPR)
        )
        for partition_id, field, row_count, size in stats_df.collect():
            rows_per_partition[partition_id] += row_count
            rows_per_field[field] += row_count
            sizes[field] += size
        fields = sorted(rows_per_field)
        offsets = accumulate((rows_per_field[field] for field in fields), initial=0)
        when_clauses = " ".join(
            f"WHEN {field!r} THEN {offset}L" for field, offset in zip(fields, offsets)
        )
        code = global_position(rows_per_partition) - F.expr(
            f"CASE field {when_clauses} END" if when_clauses else "0"
        )
        return cls(sorted_df.select("field", "value", code.alias("code")), sizes)

    @classmethod
    def from_entries(cls, entries: DataFrame) -> "Dictionary":
        """Create a dictionary from previously saved entries."""
        return cls(
            entries,
            dict(entries.groupBy("field").agg(F.expr(_ENTRY_BYTES_EXPR)).collect()),
        )

    def encode(
        self,
        df: DataFrame,
        columns: Iterable[str] | Mapping[str, str],
        missing: int | None = None,
        all_known: bool = False,
    ) -> DataFrame:
        """Replace the values in ``columns`` with their codes, using ``missing`` for null and unknown values.

        Pass a column-to-field mapping if the names differ. Set ``all_known`` only if the dictionary contains
        every non-null value; rows can then be shuffled with compact join keys instead of the full values.
        """
        fields = (
            dict(columns)
            if isinstance(columns, Mapping)
            else {column: column for column in columns}
        )
        keyed_df = df.selectExpr(
            "*",
            *[
                f"string({quoted(column)}) AS _value_{i}"
                for i, column in enumerate(fields)
            ],
        )
        lookups = [
            self._lookup(
                field, key=f"_value_{i}", value=f"_value_{i}", code=f"_code_{i}"
            )
            for i, field in enumerate(fields.values())
        ]
        broadcast_threshold = get_broadcast_threshold(df.sparkSession)
        large_lookups = {
            lookup.keys[0]: lookup
            for lookup in lookups
            if lookup.size > broadcast_threshold
        }
        if all_known:
            key_exprs = run_in_parallel(
                df.sparkSession,
                *[
                    partial(short_key, lookup.table, key)
                    for key, lookup in large_lookups.items()
                ],
            )
            for (key, lookup), key_expr in zip(large_lookups.items(), key_exprs):
                keyed_df = keyed_df.withColumn(key, key_expr)
                large_lookups[key] = Lookup(
                    lookup.table.withColumn(key, key_expr), key, lookup.size
                )
        # Codes are smaller than values, so run the broadcast joins first to reduce the shuffle size.
        partly_encoded_df = join_lookups(
            keyed_df,
            *[lookup for lookup in lookups if lookup.size <= broadcast_threshold],
        )
        encoded_df = join_lookups(
            partly_encoded_df, *large_lookups.values(), source=keyed_df
        )
        fallback = "NULL" if missing is None else missing
        code_exprs = {
            column: f"coalesce(_code_{i}, {fallback}) AS {quoted(column)}"
            for i, column in enumerate(fields)
        }
        return encoded_df.selectExpr(
            *[code_exprs.get(column, quoted(column)) for column in df.columns]
        )

    def decode(self, df: DataFrame, column: str) -> DataFrame:
        """Replace the codes in ``column`` with their string values from the field of the same name."""
        decoded_df = join_lookups(
            df, self._lookup(column, key=column, value="_value", code=column)
        )
        return decoded_df.withColumn(column, F.col("_value")).drop("_value")

    def additions(self, *dfs: DataFrame) -> DataFrame:
        """Return entries for the unknown values in ``dfs``, assigning each field's next codes in value order."""
        distinct_dfs = [
            df.select(column).distinct() for df in dfs for column in df.columns
        ]
        unknown_dfs = [
            values_df.join(
                self._values(values_df.columns[0]),
                values_df[0].cast("string") == F.col("_known"),
                "left_anti",
            )
            for values_df in distinct_dfs
        ]
        next_codes = dict(
            self.entries.groupBy("field").agg(F.max("code") + 1).collect()
        )
        when_clauses = " ".join(
            f"WHEN {field!r} THEN {code}L" for field, code in next_codes.items()
        )
        offset_expr = f"CASE field {when_clauses} ELSE 0 END" if when_clauses else "0"
        return Dictionary.fit(*unknown_dfs).entries.selectExpr(
            "field", "value", f"code + {offset_expr} AS code"
        )

    def extended(self, *dfs: DataFrame) -> "Dictionary":
        """Return a copy of this dictionary with new codes for the unknown values in ``dfs``.

        One code is skipped between the existing and new codes, since it may already be the "missing" sentinel.
        """
        new_entries = self.additions(*dfs).withColumn("code", F.col("code") + 1)
        return Dictionary.from_entries(self.entries.unionByName(new_entries))

    def _values(self, field: str) -> DataFrame:
        return self.entries.filter(f"field = {field!r}").selectExpr("value AS _known")

    def _lookup(self, field: str, key: str, value: str, code: str) -> Lookup:
        lookup_df = self.entries.filter(f"field = {field!r}").selectExpr(
            f"value AS {quoted(value)}", f"code AS {quoted(code)}"
        )
        return Lookup(lookup_df, key, size=self.sizes.get(field, 0))


def _unpivot_fields(table: DataFrame) -> DataFrame:
    """Unpivot all columns into (field, number, value) rows; ``number`` is the sort key for numeric fields."""
    stack_args = []
    for field in table.schema:
        value_expr = quoted(field.name)
        number_expr = value_expr if isinstance(field.dataType, NumericType) else "0"
        stack_args.append(
            f"{field.name!r}, double({number_expr}), string({value_expr})"
        )
    return table.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field, number, value)"
    )
