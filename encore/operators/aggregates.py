"""Counts, shares and statistics per user, song or attribute."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import quoted
from encore.operators.joins import Lookup, join_lookups
from encore.operators.skew import HotKeys, row_hash
from encore.session import run_in_parallel, get_shuffle_partitions
from encore.workspace import materialize

# A profile has one column per distinct value. Exceeding this limit raises an error rather than truncating.
MAX_PROFILE_COLUMNS = 10_000

_MAX_VALUES_PER_LIST = 1_000

# Rows per task when counting within keys. A task sorts once per column, so larger partitions would spill on every sort.
LARGEST_PARTITION = 500_000


class CardinalityLimitError(ValueError):
    """Raised when there are too many distinct values to pivot into one column each."""


def count_by_key(facts: DataFrame, key: str, name: str) -> DataFrame:
    """Return one row per key of ``facts``, with its row count in the column ``name``."""
    return facts.groupBy(key).agg(F.expr(f"count(1) AS {quoted(name)}"))


def interaction_matrix(
    facts: DataFrame, row_key: str, column_key: str, weight: str | None = None
) -> DataFrame:
    """Build a sparse matrix of (``row_key``, ``column_key``, n_plays). Each fact adds its weight, by default 1."""
    return facts.groupBy(row_key, column_key).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n_plays")
    )


def add_attribute_counts(
    items: DataFrame, plays: str, output_columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """For each attribute, add the number of items with the same value and their total plays.

    ``plays`` is the column of per-item play counts, and ``output_columns`` maps each attribute to its
    two new column names. Both counts are 0 where the attribute is null.
    """
    counts = {
        attribute: items.groupBy(attribute).agg(
            F.count("*").alias(n_items), F.sum(plays).alias(n_plays)
        )
        for attribute, (n_items, n_plays) in output_columns.items()
    }
    return join_counts(items, counts)


def frequency_encode(
    facts: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``X_count`` for each column X: the count, or total weight, of rows with the same value; 0 for null.

    ``source`` is an optional table that is cheaper to scan and has the same rows in these columns.
    """
    source = facts if source is None else source
    total = F.sum(weight) if weight else F.count("*")
    counts = {
        column: source.groupBy(column).agg(total.alias(f"{column}_count"))
        for column in columns
    }
    return join_counts(facts, counts, source)


def join_counts(
    facts: DataFrame, counts: Mapping[str, DataFrame], source: DataFrame | None = None
) -> DataFrame:
    """Join each count table on its key column. Null or unmatched keys get 0."""
    lookups = run_in_parallel(
        facts.sparkSession,
        *[partial(Lookup.of_summary, counts[key], key) for key in counts],
    )
    count_columns = [
        name for key, table in counts.items() for name in table.columns if name != key
    ]
    return join_lookups(facts, *lookups, source=source).fillna(0, count_columns)


def add_pair_counts(
    facts: DataFrame, key: str, columns: Sequence[str], source: DataFrame | None = None
) -> DataFrame:
    """Add ``key_X_count`` for each column X: the number of rows with the same key and value; 0 for null.

    ``source`` is an optional projection of ``facts`` that is cheaper to scan.
    """
    count_exprs = [
        f"if({quoted(column)} IS NULL, 0, _same_{i}) AS {key}_{column}_count"
        for i, column in enumerate(columns)
    ]
    return _count_within_key(facts, key, columns, source).selectExpr(
        *map(quoted, facts.columns), *count_exprs
    )


def conditional_prob(
    facts: DataFrame,
    key: str,
    columns: Sequence[str],
    source: DataFrame | None = None,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Add ``key_X_prob`` for each column X: the value's share of the key's rows where X is not null.

    The result is null where X is null. ``source`` is as in :func:`add_pair_counts`. A ``dimension`` table with
    one row per key is joined while the facts are partitioned by key, which avoids shuffling them again.
    """
    prob_exprs = [
        f"if({quoted(column)} IS NULL, NULL, _same_{i} / _present_{i}) AS {key}_{column}_prob"
        for i, column in enumerate(columns)
    ]
    dimension_columns = [] if dimension is None else dimension.drop(key).columns
    counted = _count_within_key(facts, key, columns, source, dimension)
    return counted.selectExpr(
        *map(quoted, facts.columns), *prob_exprs, *map(quoted, dimension_columns)
    )


def _count_within_key(
    facts: DataFrame,
    key: str,
    columns: Sequence[str],
    source: DataFrame | None,
    dimension: DataFrame | None = None,
) -> DataFrame:
    """Add per-key counts for the i-th column: rows with the same value (``_same_i``) and non-nulls (``_present_i``).

    The windows for all columns share one shuffle by key. Hot keys are salted, and each salt bucket
    gets synthetic rows weighted by the counts in the key's other buckets.
    """
    source = facts if source is None else source
    hot_keys = HotKeys.find(source, [key])
    salt = hot_keys.salt([key], row_hash(source))
    salted = facts.select(
        "*", salt.alias("_salt"), F.expr("-1 AS _about"), F.expr("1L AS _weight")
    )
    if hot_keys:
        hot_rows = source.filter(hot_keys.ways([key]) > 1).withColumn("_salt", salt)
        salted = salted.unionByName(
            _count_in_other_salts(hot_rows, key, columns), allowMissingColumns=True
        )

    partition_by = f"PARTITION BY {quoted(key)}, _salt"
    window_exprs = []
    for i, column in enumerate(map(quoted, columns)):
        has_value = (
            f"_about = -1 AND {column} IS NOT NULL OR _about = {len(columns) + i}"
        )
        window_exprs += [
            f"sum(if(_about IN (-1, {i}), _weight, 0)) OVER ({partition_by}, {column}) AS _same_{i}",
            f"sum(if({has_value}, _weight, 0)) OVER ({partition_by}) AS _present_{i}",
        ]
    min_partitions = -(-hot_keys.rows // LARGEST_PARTITION)
    if min_partitions > get_shuffle_partitions(facts.sparkSession):
        salted = salted.repartition(min_partitions, key, "_salt")
    else:
        salted = salted.repartition(key, "_salt")
    counted = salted.selectExpr("*", *window_exprs).filter("_about = -1")
    if dimension is None:
        return counted
    return counted.join(
        dimension.withColumn("_salt", hot_keys.every_salt([key])),
        [key, "_salt"],
        "left",
    )


def _count_in_other_salts(
    hot_rows: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """For each salt bucket of a hot key, compute the counts contributed by the key's other buckets.

    ``_about`` tags the type of count: i for a single value of the i-th column, and ``len(columns) + i``
    for all non-null values of that column.
    """
    names = list(map(quoted, columns))

    def build_count_struct(tag: int, count_expr: str, value_column: str | None) -> str:
        values = ", ".join(
            f"{name if name == value_column else 'NULL'} AS {name}" for name in names
        )
        return f"struct({tag} AS _about, {count_expr} AS _rows, {values})"

    count_structs = [build_count_struct(i, "_n", name) for i, name in enumerate(names)]
    count_structs += [
        build_count_struct(len(names) + i, f"nvl2({name}, _n, 0)", None)
        for i, name in enumerate(names)
    ]
    combinations = hot_rows.groupBy(key, "_salt", *columns).agg(
        F.expr("count(1) AS _n")
    )
    exploded = combinations.selectExpr(
        quoted(key), "_salt", f"inline(array({', '.join(count_structs)}))"
    )
    salt_counts = exploded.groupBy(key, "_salt", "_about", *columns).agg(
        F.expr("sum(_rows) AS _rows")
    )
    total_expr = (
        f"sum(_rows) OVER (PARTITION BY {quoted(key)}, _about, {', '.join(names)})"
    )
    return salt_counts.selectExpr(
        "* EXCEPT (_rows)", f"{total_expr} - _rows AS _weight"
    )


def profile_values(facts: DataFrame, columns: Sequence[str]) -> list[list]:
    """Return the sorted distinct values of each column, raising if there are too many to pivot."""
    structs = ", ".join(
        f"struct({i} AS _column, {quoted(column)} AS _value)"
        for i, column in enumerate(columns)
    )
    values = (
        facts.select(*columns)
        .distinct()
        .selectExpr(f"inline(array({structs}))")
        .distinct()
    )
    domain = sorted(values.limit(MAX_PROFILE_COLUMNS + 1).collect())
    if len(domain) > MAX_PROFILE_COLUMNS:
        raise CardinalityLimitError(
            f"{', '.join(columns)} have over {MAX_PROFILE_COLUMNS} values: too many for a column each"
        )
    return [
        [value for index, value in domain if index == i] for i in range(len(columns))
    ]


def context_profile(
    facts: DataFrame,
    key: str,
    columns: Sequence[str],
    values: Sequence[Sequence] | None = None,
) -> tuple[DataFrame, dict[str, tuple]]:
    """Pivot to one row per key with its share of rows for each of ``values`` (default: :func:`profile_values`).

    The columns must have the same type and no nulls. The share of column X's n-th value is named
    ``key_X_n``. Also returns a mapping from each of these names to its (column, value) pair.
    """
    feature_map, slots = {}, []
    for column, column_values in zip(columns, values or profile_values(facts, columns)):
        slots.append(
            F.nullif(F.array_position(F.lit(column_values), F.col(column)), F.lit(0))
            + (len(feature_map) - 1)
        )
        feature_map.update(
            {
                f"{key}_{column}_{rank}": (column, value)
                for rank, value in enumerate(column_values)
            }
        )
    exploded = facts.select(key, F.explode(F.array(*slots)).alias("_slot")).fillna(
        {"_slot": -1}
    )
    counts = exploded.groupBy(key, "_slot").count()
    per_key = counts.groupBy(key).agg(
        F.expr("map_from_entries(collect_list(struct(_slot, count))) AS _counts"),
        F.expr(f"sum(count) div {len(columns)} AS _total"),
    )
    share_exprs = [
        f"coalesce(_counts[{slot}], 0) / _total AS {quoted(name)}"
        for slot, name in enumerate(feature_map)
    ]
    return per_key.selectExpr(quoted(key), *share_exprs), feature_map


def context_shares(facts: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute :func:`context_profile` in long format (context_column, context_value, share), for any cardinality.

    The distinct values are hashed into buckets of bounded size, and each key is joined with every bucket.
    """
    unpivoted = facts.unpivot(key, list(columns), "context_column", "context_value")
    counts = materialize(
        unpivoted.groupBy(
            key, F.struct("context_column", "context_value").alias("_cell")
        ).count()
    )
    values = materialize(counts.select("_cell").distinct())
    num_buckets = values.count() // _MAX_VALUES_PER_LIST + 1
    bucket_id = F.pmod(F.hash("_cell"), F.lit(num_buckets)).alias("_list")
    count_maps = counts.groupBy(key, bucket_id).agg(
        F.expr("map_from_entries(collect_list(struct(_cell, count))) AS _counts")
    )
    totals = counts.groupBy(key).agg(F.expr(f"sum(count) div {len(columns)} AS _total"))
    profiles = totals.selectExpr(
        "*", f"explode(sequence(0, {num_buckets - 1})) AS _list"
    ).join(count_maps, [key, "_list"], "left")
    bucket_values = materialize(
        values.groupBy(bucket_id).agg(F.collect_list("_cell").alias("_cells"))
    )
    grid = join_lookups(profiles, Lookup(bucket_values, "_list")).withColumn(
        "_cell", F.explode("_cells")
    )
    return grid.selectExpr(
        quoted(key), "_cell.*", "coalesce(_counts[_cell], 0) / _total AS share"
    )


def time_stats(
    events: DataFrame, keys: Sequence[str], time_column: str, origin: float = 0
) -> DataFrame:
    """Compute n_plays and the mean, sample std (null for one row), max (upper) and min (lower) time per key.

    An ``origin`` close to the timestamps avoids losing precision when summing epoch seconds.
    """
    time_column = quoted(time_column)
    return events.groupBy(*keys).agg(
        F.expr("count(1) AS n_plays"),
        F.expr(f"avg({time_column} - {origin}) + {origin} AS mean"),
        F.expr(f"stddev_samp({time_column} - {origin}) AS std"),
        F.expr(f"max({time_column}) AS upper"),
        F.expr(f"min({time_column}) AS lower"),
    )
