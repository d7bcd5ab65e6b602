"""Truncated singular value decomposition (SVD) of a sparse matrix that is large in both dimensions.

MLlib's ``computeSVD`` returns one side's vectors as a local matrix, which does not scale when both users
and songs grow. This module implements randomized subspace iteration (Halko, Martinsson and Tropp, 2011)
with both sides stored as DataFrames. Each side's ids are indexed once and partitioned round-robin into a few
*bands*. The bands split the matrix into a grid of tiles and also mitigate skew from ids with very many cells.
Each *pass* multiplies one side's vectors by the matrix:

1. Each band's vectors are replicated to its tiles, and each tile emits partial sums for its band of the other side.
2. The partial sums are aggregated and materialized in *sheets* (chunks of consecutive vectors from one band).
3. The vectors' small Gram matrix is aggregated and used to orthonormalize them in the next pass.

Each vector is replicated once per band of the other side, so the grid must stay coarse as the matrix grows.
A tile therefore never holds full vectors in memory: it processes them in *strips* (slices of a few components).

For large matrices, strips are quantized to 16 bits per value, an error far below the convergence tolerance.
Gram matrices are computed from the quantized vectors, so the factors remain orthonormal.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from encore.columns import quoted
from encore.operators.joins import join_dimensions
from encore.operators.matrices import (
    principal_axes,
    sum_matrices,
    to_matrix,
    to_vectors,
)
from encore.operators.ordering import with_row_index
from encore.operators.skew import repartition_by_block
from encore.session import run_in_parallel, compute_task_count
from encore.workspace import ScratchTable, materialize

logger = logging.getLogger(__name__)

# Bounds on the number of cells per tile. The largest tile's cells take about 130 MB.
MIN_BLOCK_SIZE = 10_000
LARGEST_BLOCK = 8_000_000

# Maximum number of ids per band. One strip of the largest band takes about 190 MB.
LARGEST_BAND = 1_500_000
STRIP_WIDTH = 16

# At rank 50, a sheet takes about 4 MB, or 1 MB when quantized.
IDS_PER_SHEET = 4_096
_BLOCKS_PER_TASK = 8

# Squared singular values below this fraction of their sum are round-off error and do not count toward the rank.
RANK_TOLERANCE = 1e-14

MAX_PASSES = 200

# Up to this many ids, reducing the vectors' precision would save only a few megabytes.
MOST_UNROUNDED_IDS = 10_000

# Quantization error is at most about 1e-4 of a component's norm. Fall back to full precision if convergence is slow
# or a singular value is below this fraction of the largest, where the error could distort or mimic a singular triplet.
MIN_QUANTIZED_RATIO = 1e-3
MAX_QUANTIZED_PASSES = 30
MIN_QUANTIZED_TOLERANCE = 0.02

_MAX_MANTISSA = np.iinfo(np.int16).max

_TERMS_PER_BATCH = 4_096

# A matrix cell: the local indices of its row and column within their bands, and its value.
_CELL_DTYPE = np.dtype([("place_0", "i4"), ("place_1", "i4"), ("value", "f8")])

# Sentinel index that sorts a tile's cells before all of its vector strips.
_CELLS_MARKER = -1


@dataclass(frozen=True)
class _BandPartitioner:
    """Partitions positions 0 to ``ids`` - 1 round-robin into ``count`` bands. Sheet s is in band s % ``count``."""

    ids: int
    count: int

    def positions(self, band: int) -> range:
        """Return the global positions in a band, ordered by local index."""
        return range(band, self.ids, self.count)

    def sheets(self, band: int) -> range:
        """Return the ids of the sheets in a band."""
        return range(
            band,
            -(-len(self.positions(band)) // IDS_PER_SHEET) * self.count,
            self.count,
        )

    def places(self, sheet: int) -> slice:
        """Return the slice of local indices that a sheet covers within its band."""
        start = sheet // self.count * IDS_PER_SHEET
        return slice(start, start + IDS_PER_SHEET)

    def by_sheet(self, rows: DataFrame) -> GroupedData:
        """Group rows by ``sheet``, repartitioning so that each task handles a few sheets."""
        num_sheets = sum(len(self.sheets(band)) for band in range(self.count))
        num_tasks = compute_task_count(
            rows.sparkSession, num_sheets, 1, _BLOCKS_PER_TASK
        )
        partitioned_df = repartition_by_block(
            rows.withColumn("task", F.col("sheet") % num_tasks), "task", num_tasks
        )
        return partitioned_df.groupBy("task", "sheet")


@dataclass(frozen=True)
class _SingularBasis:
    """One side's singular vectors, held as indexed ids, materialized sheets and a small matrix to multiply them by."""

    key: str
    ids: DataFrame
    bands: _BandPartitioner
    stored: DataFrame
    rotation: np.ndarray

    def table(self, scale: np.ndarray | float, width: int | None) -> DataFrame:
        """Return the vectors multiplied by ``scale`` as a materialized (key, vec) DataFrame."""
        rotation, bands = self.rotation * scale, self.bands
        if width is not None:
            rotation = np.pad(rotation, ((0, 0), (0, width)))[:, :width]

        def rotate_vectors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for sheet, strips in _rows(batches):
                positions = np.array(
                    bands.positions(sheet % bands.count)[bands.places(sheet)]
                )
                vectors = np.hstack([_unpack_strip(strip) for strip in strips])
                yield pa.record_batch(
                    {"position": positions, "vec": to_vectors(vectors @ rotation)}
                )

        rotated_df = self.stored.select("sheet", "strips").mapInArrow(
            rotate_vectors, "position bigint, vec array<double>"
        )
        return materialize(
            rotated_df.join(self.ids, "position").selectExpr(
                f"id AS {quoted(self.key)}", "vec"
            )
        )


@dataclass(frozen=True)
class SVDFactors:
    """The decomposition U @ diag(sigma) @ V.T. ``sigma`` is in descending order and has at most rank values."""

    sigma: np.ndarray
    _rows: _SingularBasis
    _columns: _SingularBasis

    def tables(
        self, width: int | None = None, scale_rows: bool = False
    ) -> list[DataFrame]:
        """Return U and V as materialized (key, vec) DataFrames.

        ``width`` zero-pads the vectors beyond the rank. ``scale_rows`` returns U @ diag(sigma) instead of U,
        so that the dot product of a row vector and a column vector approximates the corresponding cell.
        """
        return run_in_parallel(
            self._rows.stored.sparkSession,
            partial(self._rows.table, self.sigma if scale_rows else 1.0, width),
            partial(self._columns.table, 1.0, width),
        )


def numbered_ids(rows: DataFrame, key: str) -> DataFrame:
    """Index the distinct values of ``key`` in sort order, nulls first, as a materialized (id, position) DataFrame."""
    return with_row_index(
        rows.selectExpr(f"{quoted(key)} AS id").distinct(), ["id"], "position"
    )


def svd_factors(
    cells: DataFrame,
    rank: int,
    tolerance: float = 0.05,
    max_passes: int = MAX_PASSES,
    seed: int = 42,
    ids: Sequence[DataFrame] = (),
) -> SVDFactors:
    """Compute the top ``rank`` singular triplets of an uncentered sparse matrix from its non-zero cells.

    ``cells`` is a materialized DataFrame of (row key, column key, value), with both keys of the same type.
    Iteration stops once every triplet's residual, relative to its singular value, is within ``tolerance``.

    ``ids`` optionally supplies both sides' :func:`numbered_ids`. ``cells`` must then hold positions instead of keys.
    """
    keys = cells.columns[:2]
    matrix = _TiledMatrix(cells, ids)

    # Oversample to about twice the target rank so that the smallest requested components converge quickly.
    transform = np.eye(2 * rank + 16)
    sigma, checkpoints = np.empty(0), []
    quantize = (
        sum(bands.ids for bands in matrix.bands) > MOST_UNROUNDED_IDS
        and tolerance >= MIN_QUANTIZED_TOLERANCE
    )
    for pass_no in range(1, max_passes + 1):
        side = pass_no % 2
        product_df = matrix.multiply(
            checkpoints[-1].rows if checkpoints else None,
            side,
            transform,
            seed,
            quantize,
        )
        if len(checkpoints) > 1:
            checkpoints.pop(0).discard()
        checkpoints.append(ScratchTable(product_df, packed=True))

        gram = sum_matrices(checkpoints[-1].rows, "gram", transform.shape[1])
        # For a triplet (s, u, v) from the previous pass, the product's squared norm is s^2 + residual^2.
        residual = (
            np.sqrt(np.abs(np.diag(gram)[: len(sigma)] / sigma**2 - 1).max())
            if len(sigma)
            else np.inf
        )
        eigvals, eigvecs = principal_axes(gram, RANK_TOLERANCE * np.trace(gram))
        sigma = np.sqrt(eigvals[:rank])
        if (
            quantize
            and len(sigma)
            and (
                eigvals[-1] < MIN_QUANTIZED_RATIO**2 * eigvals[0]
                or pass_no > MAX_QUANTIZED_PASSES
            )
        ):
            logger.info(
                "factors of %s by %s need full precision after %d passes",
                *keys,
                pass_no,
            )
            # Reset sigma so that both sides are recomputed at full precision before the convergence check can pass.
            quantize, sigma = False, np.empty(0)
        elif residual <= tolerance or not len(sigma):
            logger.info(
                "rank-%d factors of %s by %s took %d passes", len(sigma), *keys, pass_no
            )
            matrix.cells.discard()
            factors = {
                1 - side: (checkpoints[0].rows, transform @ eigvecs[:, :rank]),
                side: (checkpoints[-1].rows, eigvecs[:, :rank] / sigma),
            }
            return SVDFactors(
                sigma,
                *[
                    _SingularBasis(keys[i], matrix.ids[i], matrix.bands[i], *factors[i])
                    for i in (0, 1)
                ],
            )
        transform = eigvecs / np.sqrt(eigvals)
    raise RuntimeError(
        f"factors of {' by '.join(keys)} have a residual of {residual:.3f} after {max_passes} passes"
    )


def cell_dot_products(
    cells: DataFrame, products: Mapping[str, tuple[DataFrame, DataFrame, np.ndarray]]
) -> DataFrame:
    """Compute weighted dot products of the row and column vectors for each cell whose keys are both non-null.

    ``cells`` is a materialized DataFrame whose first two columns are dense codes. ``products`` maps each output column
    to the row and column (code, vec) DataFrames and the weights. The output is null where either vector is missing.

    A join would hold full vectors in memory, so more ids would require a finer grid and more replication. Instead,
    vectors are streamed in strips through the coarse factorization grid, in single precision if there are many ids.
    """
    keys = cells.columns[:2]
    output_cols = list(products)
    indexed_df = (
        cells.select(*map(quoted, keys), F.lit(0))
        .toDF("position_0", "position_1", "value")
        .dropna()
    )
    num_cells, *shape = indexed_df.selectExpr(
        "count(1)", *[f"coalesce(max(position_{i}) + 1, 0)" for i in (0, 1)]
    ).first()
    bands = _plan_grid(cells.sparkSession, num_cells, shape)
    dtype = np.float32 if sum(shape) > MOST_UNROUNDED_IDS else np.float64

    inputs_df = _partition_cells(indexed_df, bands)
    inputs_df = inputs_df.selectExpr(
        "tile",
        f"{_CELLS_MARKER} AS product",
        "0 AS strip",
        "0 AS side",
        "binary('') AS places",
        "data",
    )
    for product_idx, (row_vectors_df, col_vectors_df, weights) in enumerate(
        products.values()
    ):
        for side, (side_df, scale) in enumerate(
            [(row_vectors_df, weights), (col_vectors_df, np.ones(len(weights)))]
        ):
            vectors_df = side_df.toDF("position", "vec").where(
                f"position < {shape[side]} AND vec IS NOT NULL"
            )
            pack_fn = partial(_pack_vectors, bands[side].count, scale, dtype)
            strips_df = vectors_df.mapInArrow(
                pack_fn, "band int, strip int, places binary, data binary"
            )
            replicated_df = _replicate_to_tiles(strips_df, bands, side, "band")
            inputs_df = inputs_df.union(
                replicated_df.select(
                    "tile", F.lit(product_idx), "strip", F.lit(side), "places", "data"
                )
            )

    def compute_dot_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile, tile_rows in groupby(_rows(batches), itemgetter(0)):
            arrays = _tile_dot_products(
                tile_rows, bands, divmod(tile, bands[1].count), len(output_cols), dtype
            )
            yield from pa.table(arrays, [*keys, *output_cols]).to_batches(
                _TERMS_PER_BATCH
            )

    tiles_df = repartition_by_block(inputs_df, "tile", bands[0].count * bands[1].count)
    schema_fields = [
        *(f"{quoted(key)} bigint" for key in keys),
        *(f"{quoted(name)} double" for name in output_cols),
    ]
    return tiles_df.sortWithinPartitions("tile", "product", "strip").mapInArrow(
        compute_dot_products, ", ".join(schema_fields)
    )


class _TiledMatrix:
    """A block-partitioned sparse matrix: each side's id index and bands, plus cells serialized once for all passes."""

    def __init__(self, cells: DataFrame, id_dfs: Sequence[DataFrame] = ()):
        spark, cells = cells.sparkSession, cells.toDF("id_0", "id_1", "value")
        self.ids = id_dfs or run_in_parallel(
            spark, *[partial(numbered_ids, cells, key) for key in cells.columns[:2]]
        )
        num_cells, *shape = run_in_parallel(
            spark, cells.count, *[id_df.count for id_df in self.ids]
        )
        self.bands = _plan_grid(spark, num_cells, shape)
        self.count = self.bands[0].count * self.bands[1].count

        if id_dfs:
            indexed_df = cells.toDF("position_0", "position_1", "value")
        else:
            position_lookups = {
                f"id_{i}": id_df.toDF(f"id_{i}", f"position_{i}")
                for i, id_df in enumerate(self.ids)
            }
            # A null id never matches in the join, but nulls sort first, so its position is 0.
            indexed_df = join_dimensions(cells, position_lookups).fillna(
                0, ["position_0", "position_1"]
            )
        self.cells = ScratchTable(_partition_cells(indexed_df, self.bands))

    def multiply(
        self,
        state_df: DataFrame | None,
        side: int,
        transform: np.ndarray,
        seed: int,
        quantize: bool,
    ) -> DataFrame:
        """Compute the sheets and Gram matrices of ``side`` from the other side's ``state_df`` (random if None)."""
        bands = self.bands

        def multiply_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile, tile_rows in groupby(_rows(batches), itemgetter(0)):
                yield from _multiply_tile(
                    tile_rows, bands, divmod(tile, bands[1].count), side, quantize
                )

        def aggregate_sheet(partial_sums: pa.Table) -> pa.Table:
            return _sum_partial_products(partial_sums, transform, quantize)

        if state_df is None:
            state_df = self._noise(1 - side, len(transform), seed, quantize)
        strips_df = state_df.selectExpr("sheet", "posexplode(strips) AS (strip, data)")
        replicated_df = _replicate_to_tiles(
            strips_df, bands, 1 - side, f"sheet % {bands[1 - side].count}"
        )
        cells_df = self.cells.rows.selectExpr(
            "tile", f"{_CELLS_MARKER} AS strip", "0 AS sheet", "data"
        )
        tiles_df = repartition_by_block(
            cells_df.unionByName(replicated_df), "tile", self.count
        ).sortWithinPartitions("tile", "strip")
        grouped_sums = bands[side].by_sheet(
            tiles_df.mapInArrow(multiply_tiles, "sheet int, strip int, data binary")
        )
        return grouped_sums.applyInArrow(
            aggregate_sheet, "sheet int, strips array<binary>, gram array<double>"
        )

    def _noise(self, side: int, width: int, seed: int, quantize: bool) -> DataFrame:
        def generate_random_sheet(group: pa.Table) -> pa.Table:
            ids = group.sort_by("position")["id"].combine_chunks()
            return pa.table(
                {
                    "sheet": group["sheet"][:1],
                    "strips": [_pack_strips(_random_rows(ids, width, seed), quantize)],
                }
            )

        num_bands = self.bands[side].count
        sheet_expr = f"int(position div {num_bands * IDS_PER_SHEET} * {num_bands} + position % {num_bands}) AS sheet"
        grouped_ids = self.bands[side].by_sheet(
            self.ids[side].selectExpr("*", sheet_expr)
        )
        return grouped_ids.applyInArrow(
            generate_random_sheet, "sheet int, strips array<binary>"
        )


def _plan_grid(
    spark: SparkSession, cells: int, ids: Sequence[int]
) -> tuple[_BandPartitioner, _BandPartitioner]:
    """Choose the row and column partitioners for a matrix with the given cell and id counts."""
    num_tiles = compute_task_count(spark, cells, MIN_BLOCK_SIZE, LARGEST_BLOCK)
    # Each vector is replicated across its entire grid row or column, so the side with more ids gets more bands.
    num_row_bands = max(
        min(round((num_tiles * ids[0] / max(ids[1], 1)) ** 0.5), num_tiles),
        -(-ids[0] // LARGEST_BAND),
        1,
    )
    num_col_bands = max(num_tiles // num_row_bands, -(-ids[1] // LARGEST_BAND), 1)
    return _BandPartitioner(ids[0], num_row_bands), _BandPartitioner(
        ids[1], num_col_bands
    )


def _partition_cells(
    cells: DataFrame, bands: tuple[_BandPartitioner, _BandPartitioner]
) -> DataFrame:
    """Assign (position_0, position_1, value) cells to tiles and serialize them as (tile, data) rows."""
    num_row_bands, num_col_bands = (partitioner.count for partitioner in bands)
    tiled_df = cells.selectExpr(
        f"int(position_0 % {num_row_bands} * {num_col_bands} + position_1 % {num_col_bands}) AS tile",
        f"int(position_0 div {num_row_bands}) AS place_0",
        f"int(position_1 div {num_col_bands}) AS place_1",
        "double(value) AS value",
    )
    return tiled_df.mapInArrow(_pack_cells, "tile int, data binary")


def _replicate_to_tiles(
    rows: DataFrame,
    bands: tuple[_BandPartitioner, _BandPartitioner],
    side: int,
    band: str,
) -> DataFrame:
    """Replicate each row to every ``tile`` in its band of ``side``, given by the SQL expression ``band``."""
    row_band_expr, col_band_expr = ("other", band) if side else (band, "other")
    replicated_df = rows.selectExpr(
        "*", f"explode(sequence(0, {bands[1 - side].count - 1})) AS other"
    )
    return replicated_df.selectExpr(
        f"{row_band_expr} * {bands[1].count} + {col_band_expr} AS tile", *rows.columns
    )


def _pack_vectors(
    bands: int, scale: np.ndarray, kind: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scale (position, vec) rows and serialize them as strips per band, zero-padding the last strip."""
    for batch in filter(len, batches):
        local_indices, band_ids = np.divmod(batch["position"].to_numpy(), bands)
        vectors = to_matrix(batch["vec"], -1)[:, : len(scale)] * scale
        vectors = np.pad(vectors.astype(kind), ((0, 0), (0, -len(scale) % STRIP_WIDTH)))
        for band in np.unique(band_ids):
            band_mask = band_ids == band
            for strip, values in enumerate(
                np.hsplit(vectors[band_mask], vectors.shape[1] // STRIP_WIDTH)
            ):
                payload = {
                    "places": [local_indices[band_mask].astype(np.int32).tobytes()],
                    "data": [values.tobytes()],
                }
                yield pa.record_batch(
                    {"band": np.int32([band]), "strip": np.int32([strip]), **payload}
                )


def _tile_dot_products(
    tile_rows: Iterable[tuple],
    bands: tuple[_BandPartitioner, _BandPartitioner],
    tile_coords: tuple[int, int],
    count: int,
    kind: type,
) -> list[pa.Array]:
    """Compute a tile's code and dot product columns from sorted (tile, product, strip, side, places, data) rows."""
    cells, sums = np.empty(0, _CELL_DTYPE), {}
    for (product_idx, _), rows in groupby(tile_rows, itemgetter(1, 2)):
        if product_idx == _CELLS_MARKER:
            cells = _unpack_cells(data for *_, data in rows)
            continue
        strips = [
            np.full((len(partitioner.positions(band)), STRIP_WIDTH), np.nan, kind)
            for partitioner, band in zip(bands, tile_coords)
        ]
        for *_, side, local_indices, data in rows:
            strips[side][np.frombuffer(local_indices, np.int32)] = np.frombuffer(
                data, kind
            ).reshape(-1, STRIP_WIDTH)
        dot_products = sums.setdefault(product_idx, np.zeros(len(cells)))
        for start in range(0, len(cells), _TERMS_PER_BATCH):
            batch = slice(start, start + _TERMS_PER_BATCH)
            dot_products[batch] += np.vecdot(
                *[strips[i].take(cells[f"place_{i}"][batch], axis=0) for i in (0, 1)]
            )
    codes = [
        pa.array(cells[f"place_{i}"].astype(np.int64) * bands[i].count + tile_coords[i])
        for i in (0, 1)
    ]
    return [
        *codes,
        *(
            pa.array(sums.get(i, np.full(len(cells), np.nan)), from_pandas=True)
            for i in range(count)
        ),
    ]


def _pack_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        batch, cells = batch.sort_by("tile"), np.empty(len(batch), _CELL_DTYPE)
        for name in _CELL_DTYPE.names:
            cells[name] = batch[name].to_numpy(zero_copy_only=False)
        tiles, offsets = np.unique(batch["tile"].to_numpy(), return_index=True)
        # Byte-shuffle the cells (all first bytes, then all second bytes, etc.) so the many zero bytes compress well.
        chunks = np.split(cells.view(np.uint8).reshape(len(cells), -1), offsets[1:])
        yield pa.record_batch(
            {"tile": tiles, "data": [chunk.T.tobytes() for chunk in chunks]}
        )


def _unpack_cells(chunks: Iterable[bytes]) -> np.ndarray:
    buffer = b"".join(
        np.frombuffer(chunk, np.uint8).reshape(_CELL_DTYPE.itemsize, -1).T.tobytes()
        for chunk in chunks
    )
    return np.frombuffer(buffer, _CELL_DTYPE)


def _multiply_tile(
    tile_rows: Iterable[tuple],
    bands: tuple[_BandPartitioner, _BandPartitioner],
    tile_coords: tuple[int, int],
    side: int,
    quantize: bool,
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums for the tile at (row band, column band) from its sorted (tile, strip, sheet, data) rows."""
    source_bands = bands[1 - side]
    target_bands = bands[side]
    matrix = None
    for strip, rows in groupby(tile_rows, itemgetter(1)):
        if strip == _CELLS_MARKER:
            matrix = _SparseMatrix(_unpack_cells(data for *_, data in rows), side)
        elif matrix:
            vectors = _assemble_band_strip(rows, source_bands, tile_coords[1 - side])
            vectors = matrix.times(
                vectors, len(target_bands.positions(tile_coords[side]))
            )
            for sheet in target_bands.sheets(tile_coords[side]):
                data = _pack_strip(vectors[target_bands.places(sheet)], quantize)
                yield pa.record_batch(
                    {
                        "sheet": np.int32([sheet]),
                        "strip": np.int32([strip]),
                        "data": [data],
                    }
                )


def _assemble_band_strip(
    rows: Iterable[tuple], bands: _BandPartitioner, band: int
) -> np.ndarray:
    """Assemble one strip for an entire band from its sheets' (tile, strip, sheet, data) rows, in any order."""
    vectors = None
    for *_, sheet, data in rows:
        chunk = _unpack_strip(data)
        if vectors is None:
            vectors = np.zeros((len(bands.positions(band)), chunk.shape[1]))
        vectors[bands.places(sheet)] = chunk
    return vectors


def _sum_partial_products(
    partial_sums: pa.Table, transform: np.ndarray, quantize: bool
) -> pa.Table:
    sums = {}
    for strip, data in _rows(partial_sums.select(["strip", "data"]).to_batches()):
        sums[strip] = sums.get(strip, 0) + _unpack_strip(data)
    strips = _pack_strips(
        np.hstack([sums[strip] for strip in sorted(sums)]) @ transform, quantize
    )
    vectors = np.hstack([_unpack_strip(strip) for strip in strips])
    gram = to_vectors((vectors.T @ vectors).reshape(1, -1))
    return pa.table(
        {"sheet": partial_sums["sheet"][:1], "strips": [strips], "gram": gram}
    )


class _SparseMatrix:
    """A tile's cells, preprocessed for repeated sparse-dense multiplication with the ids of ``side`` as rows.

    Rows with the same number of non-zeros are processed together, in batches that fit in the CPU cache.
    """

    def __init__(self, cells: np.ndarray, side: int):
        row_indices = cells[f"place_{side}"]
        col_indices = cells[f"place_{1 - side}"]
        row_nnz = np.bincount(row_indices)
        order = np.argsort(row_nnz[row_indices] * len(row_nnz) + row_indices)
        self._batches, start = [], 0
        for nnz, num_rows in zip(*np.unique(row_nnz[row_nnz > 0], return_counts=True)):
            cell_indices = order[start : start + nnz * num_rows].reshape(num_rows, nnz)
            start += cell_indices.size
            for batch in np.array_split(
                cell_indices, min(num_rows, -(-cell_indices.size // _TERMS_PER_BATCH))
            ):
                self._batches.append(
                    (
                        row_indices[batch[:, 0]],
                        cells["value"][batch],
                        col_indices[batch],
                    )
                )

    def times(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """Multiply by the dense matrix ``vectors`` and return a result with ``count`` rows."""
        result = np.zeros((count, vectors.shape[1]))
        for row_indices, weights, col_indices in self._batches:
            result[row_indices] = (
                weights[:, None] @ vectors.take(col_indices, axis=0)
            )[:, 0]
        return result


def _random_rows(ids: pa.Array, width: int, seed: int) -> np.ndarray:
    """Generate uniform random vectors that depend only on the id and seed, regardless of partitioning."""
    hashes = pd.util.hash_array(
        pd.util.hash_array(ids.to_numpy(zero_copy_only=False)) + np.uint64(seed)
    )
    samples = pd.util.hash_array(
        (hashes[:, None] + np.arange(width, dtype=np.uint64)).ravel()
    )
    return samples.reshape(len(ids), width) / 2.0**63 - 1


def _pack_strips(vectors: np.ndarray, quantize: bool) -> list[bytes]:
    """Serialize a sheet as binary strips, which Spark copies in bulk rather than element by element."""
    offsets = range(0, vectors.shape[1], STRIP_WIDTH)
    return [
        _pack_strip(vectors[:, offset : offset + STRIP_WIDTH], quantize)
        for offset in offsets
    ]


def _pack_strip(values: np.ndarray, quantize: bool) -> bytes:
    """Serialize a strip as a header plus doubles or, if quantized, column norms, 16-bit mantissas and row exponents.

    Per-row exponents give a rare id's small-norm vector the same relative precision as a frequent id's large one.
    """
    header = np.int64([*values.shape, quantize]).tobytes()
    if not quantize:
        return header + values.tobytes()
    norms = np.sqrt(np.einsum("ij,ij->j", values, values))
    normalized_cols = (
        np.ascontiguousarray(values.T) / np.where(norms > 0, norms, 1)[:, None]
    )
    exponents = (
        np.frexp(np.abs(normalized_cols).max(axis=0))[1]
        .clip(np.iinfo(np.int8).min)
        .astype(np.int8)
    )
    mantissas = np.rint(normalized_cols / _quantization_steps(exponents)).astype(
        np.int16
    )
    return b"".join(
        [header, norms.tobytes(), mantissas.T.tobytes(), exponents.tobytes()]
    )


def _unpack_strip(data: bytes) -> np.ndarray:
    header = np.frombuffer(data, np.int64, 3)
    num_rows, width, is_quantized = header
    if not is_quantized:
        return np.frombuffer(data, offset=header.nbytes).reshape(num_rows, width)
    norms = np.frombuffer(data, np.float64, width, header.nbytes)
    mantissas = np.frombuffer(
        data, np.int16, num_rows * width, header.nbytes + norms.nbytes
    ).reshape(num_rows, width)
    return mantissas * np.outer(
        _quantization_steps(np.frombuffer(data[-num_rows:], np.int8)), norms
    )


def _quantization_steps(exponents: np.ndarray) -> np.ndarray:
    return np.exp2(exponents.astype(np.float64)) / _MAX_MANTISSA


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)
