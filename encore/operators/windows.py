"""Per-key window features over a log with a consecutive index ``seq``.

A window partitioned by key alone would put a hot user's entire history in one task. Instead, the log
is split into equal-sized blocks of consecutive rows, one per task, regardless of key skew. Each block
is padded with a few *context rows* that carry the state it needs from other blocks. These are included
in the windows and dropped afterwards, so the log is shuffled once and never joined.

The log is scanned several times, so it should be materialized.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import SEQ, quoted
from encore.operators.skew import repartition_by_block
from encore.session import compute_task_count

# Bounds on rows per block. A block is never smaller than the largest window, which limits context row overhead.
MIN_BLOCK_ROWS = 1_000
LARGEST_BLOCK = 2_000_000

# A task sorts its block several times, so wide rows get smaller blocks (about 200 MB) to avoid spilling.
MOST_BLOCK_VALUES = 24_000_000


@dataclass(frozen=True)
class _Blocks:
    """A log split into ``count`` blocks of ``size`` consecutive rows."""

    rows: DataFrame
    size: int
    count: int

    @classmethod
    def of(
        cls, log: DataFrame, size: int | None, max_window: int = 0, width: int = 1
    ) -> "_Blocks":
        """Split a log into blocks of ``size`` rows, by default based on the cluster, window size and row width."""
        total_rows = max(log.count(), 1)
        if size is None:
            max_rows = min(LARGEST_BLOCK, MOST_BLOCK_VALUES // width)
            num_tasks = compute_task_count(
                log.sparkSession,
                total_rows,
                max(max_window, MIN_BLOCK_ROWS),
                max(max_window, max_rows),
            )
            size = -(-total_rows // num_tasks)
        return cls(
            log.selectExpr("*", f"int({SEQ} div {size}) AS _block"),
            size,
            -(-total_rows // size),
        )

    def with_guests(self, context_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union the original rows (``_own`` is 1) with the context rows and repartition by block."""
        combined = self.rows.selectExpr("*", "1 AS _own")
        for context_df in context_dfs:
            combined = combined.unionByName(context_df, allowMissingColumns=True)
        return repartition_by_block(combined, "_block", self.count)

    def earlier_counts(self, key: str, name: str, seq: int) -> DataFrame:
        """Return context rows at position ``seq`` with each key's cumulative count over all earlier blocks."""
        window_spec = f"PARTITION BY {quoted(key)} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        counts = self.rows.groupBy("_block", key).count()
        prior_counts = counts.selectExpr(
            "_block",
            quoted(key),
            f"{seq}L AS {SEQ}",
            f"sum(count) OVER ({window_spec}) AS {name}",
        )
        return prior_counts.filter(f"{name} IS NOT NULL")

    def margins(self, keys: Sequence[str], overlap: int) -> DataFrame:
        """Return context rows with the keys of the ``overlap`` rows on either side of each block."""
        first_block = f"int(greatest({SEQ} - {overlap}, 0) div {self.size})"
        last_block = (
            f"int(least(({SEQ} + {overlap}) div {self.size}, {self.count - 1}))"
        )
        target_blocks = f"explode(array_remove(sequence({first_block}, {last_block}), _block)) AS _block"
        return self.rows.selectExpr(SEQ, *map(quoted, keys), target_blocks)

    def nearest_outside(self, key: str, columns: Sequence[str]) -> DataFrame:
        """Return context rows for each key in a block: its last row before the block and its first row after it."""
        row_struct = f"struct({', '.join(map(quoted, dict.fromkeys([SEQ, *columns])))})"
        boundaries = self.rows.groupBy("_block", key).agg(
            F.expr(f"min({row_struct}) AS _first"),
            F.expr(f"max({row_struct}) AS _last"),
        )
        over_clause = f"OVER (PARTITION BY {quoted(key)} ORDER BY _block)"
        adjacent = boundaries.selectExpr(
            "_block",
            quoted(key),
            f"array(lag(_last) {over_clause}, lead(_first) {over_clause}) AS _rows",
        )
        return adjacent.selectExpr("_block", quoted(key), "inline(_rows)").filter(
            f"{SEQ} IS NOT NULL"
        )


def window_counts(
    log: DataFrame,
    keys: Mapping[str, str],
    window_sizes: Sequence[int] = (),
    block_size: int | None = None,
) -> DataFrame:
    """Add running and sliding-window counts of the rows that share each row's key.

    ``keys`` maps each key column to the prefix of its output columns:

    - ``prefix_till_now_cnt``: all earlier rows;
    - ``prefix_w_before_cnt``: rows at positions ``seq - w`` to ``seq - 1``, for each window size w;
    - ``prefix_w_after_cnt``: rows at positions ``seq`` to ``seq + w - 1``, including the current row.

    Each sliding-window count is the difference of two cumulative counts. Spark updates those in
    constant time per row, whereas it would recompute a sliding frame for every row.
    """
    max_window = max(window_sizes, default=0)
    blocks = _Blocks.of(
        log,
        block_size,
        max_window,
        width=len(log.columns) + 2 * len(keys) * (1 + len(window_sizes)),
    )
    context_dfs = [
        blocks.earlier_counts(key, f"_carried_{prefix}", -max_window - 1)
        for key, prefix in keys.items()
    ]
    if window_sizes:
        context_dfs.append(blocks.margins(list(keys), max_window))

    cumulative_exprs, count_exprs = [], []
    for key, prefix in keys.items():
        frame_start = f"PARTITION BY _block, {quoted(key)} ORDER BY {SEQ} RANGE BETWEEN UNBOUNDED PRECEDING AND"
        cumulative_exprs += [
            f"sum(coalesce(_carried_{prefix}, _own)) OVER ({frame_start} 1 PRECEDING) AS _all_{prefix}",
            f"count(1) OVER ({frame_start} 1 PRECEDING) AS _here_{prefix}",
        ]
        count_exprs.append(f"coalesce(_all_{prefix}, 0) AS {prefix}_till_now_cnt")
        for size in window_sizes:
            cumulative_exprs += [
                f"count(1) OVER ({frame_start} {size + 1} PRECEDING) AS _back_{prefix}_{size}",
                f"count(1) OVER ({frame_start} {size - 1} FOLLOWING) AS _ahead_{prefix}_{size}",
            ]
            count_exprs += [
                f"_here_{prefix} - _back_{prefix}_{size} AS {prefix}_{size}_before_cnt",
                f"_ahead_{prefix}_{size} - _here_{prefix} AS {prefix}_{size}_after_cnt",
            ]
    cumulative_df = (
        blocks.with_guests(context_dfs)
        .selectExpr("*", *cumulative_exprs)
        .filter("_own = 1")
    )
    return cumulative_df.selectExpr(*map(quoted, log.columns), *count_exprs)


def neighbour_events(
    log: DataFrame, key: str, columns: Sequence[str], block_size: int | None = None
) -> DataFrame:
    """Add ``before_X`` and ``after_X``, the lag and lead of each column X per key, preserving nulls.

    They default to the current row's value where the key has no previous or next row.
    """
    blocks = _Blocks.of(log, block_size, width=len(log.columns) + 2 * len(columns))
    over_clause = f"OVER (PARTITION BY _block, {quoted(key)} ORDER BY {SEQ})"
    lag_lead_exprs = [
        f"{window_fn}({quoted(column)}, 1, {quoted(column)}) {over_clause} AS {quoted(f'{prefix}_{column}')}"
        for column in columns
        for prefix, window_fn in (("before", "lag"), ("after", "lead"))
    ]
    combined = blocks.with_guests([blocks.nearest_outside(key, columns)])
    return (
        combined.selectExpr("*", *lag_lead_exprs)
        .filter("_own = 1")
        .drop("_block", "_own")
    )


def look_back(
    log: DataFrame,
    keys: Mapping[str, str],
    lag_key: str,
    columns: Sequence[str],
    block_size: int | None = None,
) -> DataFrame:
    """Add the running counts of :func:`window_counts` and the ``before_X`` columns of :func:`neighbour_events`.

    These features need no lookahead and are computed here in one shared shuffle. Rows with a null
    ``lag_key`` have no previous row, so their ``before_X`` columns are null.
    """
    blocks = _Blocks.of(log, block_size)
    context_dfs = [
        blocks.earlier_counts(key, f"_carried_{prefix}", seq=-1)
        for key, prefix in keys.items()
    ]
    context_dfs.append(blocks.nearest_outside(lag_key, columns))

    def build_window_spec(key: str) -> str:
        return f"PARTITION BY _block, {quoted(key)} ORDER BY {SEQ}"

    feature_exprs = [
        f"sum(coalesce(_carried_{prefix}, _own)) OVER ({build_window_spec(key)}) - 1 AS {prefix}_till_now_cnt"
        for key, prefix in keys.items()
    ]
    for column in columns:
        lag_expr = f"lag({quoted(column)}, 1, {quoted(column)}) OVER ({build_window_spec(lag_key)})"
        feature_exprs.append(
            f"if({quoted(lag_key)} IS NULL, NULL, {lag_expr}) AS {quoted(f'before_{column}')}"
        )
    return (
        blocks.with_guests(context_dfs)
        .selectExpr("*", *feature_exprs)
        .filter("_own = 1")
        .drop("_block", "_own")
    )


def with_previous_item(log: DataFrame, key: str, item: str) -> DataFrame:
    """Add ``before_<item>``, the key's previous item code, or the log's maximum code plus one if there is none."""
    sentinel_code = log.select(F.max(item) + 1).scalar()
    previous_item = F.when(
        F.col(f"before_{SEQ}") < F.col(SEQ), F.col(f"before_{item}")
    ).otherwise(sentinel_code)
    return neighbour_events(log, key, [SEQ, item]).select(
        *log.columns, previous_item.alias(f"before_{item}")
    )
