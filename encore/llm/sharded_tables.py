"""Hash-partitioned integer key-value tables that are too large to store as one Spark row per entry.

A table is stored as one packed row (a block) per shard. Both aggregations and lookups deduplicate keys
before the shuffle, so even a hot key that accounts for a third of all tokens is sent once per block.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from encore.llm.corpus import stored
from encore.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Shards,
    deduplicate_records,
    pack_records,
    read_shuffle_blocks,
    stable_argsort,
    sum_by_key,
    unpack_records,
)
from encore.llm.texts import apply_per_group
from encore.workspace import ScratchTable

# Extracts the lookup keys from one block, which is passed as a single-row batch.
KeyExtractor = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class BlockTable:
    """A materialized table with at most one large row (a block) per ``address``."""

    storage: ScratchTable
    shards: Shards

    def map(
        self, kernel: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``kernel`` to each block and return the resulting rows."""
        return self.storage.rows.mapInArrow(partial(_map_rows, kernel), schema)

    def map_with(
        self,
        lookups: Sequence[tuple["ShardedTable", KeyExtractor]],
        kernel: Callable[..., pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Like :meth:`map`, but also pass ``kernel`` each lookup table's values for the block's keys.

        Values default to 0 for keys that are missing from the lookup table.
        """
        responses = [
            table.answers(self, keys_of, lookup_id)
            for lookup_id, (table, keys_of) in enumerate(lookups)
        ]
        readers = [
            partial(_read_lookup_responses, table.shards, table.value_fields, keys_of)
            for table, keys_of in lookups
        ]

        def apply_kernel(shard_rows: pa.Table, parcels: pa.Table) -> pa.Table:
            (block,) = shard_rows.combine_chunks().to_batches()
            return pa.table(
                kernel(
                    block,
                    *(
                        read(lookup_id, block, parcels)
                        for lookup_id, read in enumerate(readers)
                    )
                )
            )

        grouped_responses = self.shards.deliver(reduce(DataFrame.union, responses))
        return (
            self.shards.grouped(self.storage.rows)
            .cogroup(grouped_responses)
            .applyInArrow(apply_kernel, schema)
        )


@dataclass(frozen=True)
class ShardedTable(BlockTable):
    """A block table whose ``records`` column holds distinct keys followed by their values."""

    key_fields: int
    value_fields: int

    @classmethod
    def of_sums(
        cls,
        parcels: DataFrame,
        shards: Shards,
        key_fields: int,
        value_fields: int,
        finish: Callable[[np.ndarray, int], np.ndarray] | None = None,
    ) -> "ShardedTable":
        """Build a table by aggregating the shuffle blocks from :func:`partial_sums`.

        If given, ``finish`` is called with each shard's sums and shard id, and returns the records to store.
        """

        def aggregate_shard(group: pa.Table) -> pa.Table:
            address = group["address"][:1]
            sums = sum_by_key(
                *np.split(
                    read_shuffle_blocks(group, key_fields + value_fields), [key_fields]
                )
            )
            records = finish(sums, address[0].as_py()) if finish else sums
            return pa.table({"address": address, "records": [pack_records(records)]})

        rows = apply_per_group(
            shards.deliver(parcels), aggregate_shard, "address int, records binary"
        )
        return cls(stored(rows, packed=True), shards, key_fields, value_fields)

    def answers(
        self, probe_table: BlockTable, keys_of: KeyExtractor, number: int
    ) -> DataFrame:
        """Look up the keys of ``probe_table`` and return the responses as shuffle blocks addressed to it.

        Each record is (lookup id ``number``, shard, values). Request order is preserved within each shard.
        """
        shards = self.shards
        key_fields = self.key_fields
        value_fields = self.value_fields
        probe_shards = probe_table.shards

        def build_requests(piece: pa.RecordBatch) -> pa.RecordBatch:
            keys, _ = deduplicate_records(keys_of(piece))
            return shards.parcels(
                shards.of(keys), _prepend_constants(keys, piece["address"][0].as_py())
            )

        def build_responses(
            shard_key: tuple[pa.Scalar], shard_rows: pa.Table, parcels: pa.Table
        ) -> pa.Table:
            records = (
                unpack_field(shard_rows, "records")
                if len(shard_rows)
                else np.empty((key_fields + value_fields, 0), np.int64)
            )
            requests = read_shuffle_blocks(parcels, 1 + key_fields)
            keys, inverse = deduplicate_records(
                np.hstack([records[:key_fields], requests[1:]])
            )
            values = np.zeros((value_fields, keys.shape[1]), np.int64)
            values[:, inverse[: records.shape[1]]] = records[key_fields:]
            results = values.take(inverse[records.shape[1] :], axis=1)
            return pa.table(
                probe_shards.parcels(
                    requests[0],
                    _prepend_constants(results, number, shard_key[0].as_py()),
                )
            )

        requests = shards.deliver(probe_table.map(build_requests, SHUFFLE_BLOCK_SCHEMA))
        return (
            shards.grouped(self.storage.rows)
            .cogroup(requests)
            .applyInArrow(build_responses, SHUFFLE_BLOCK_SCHEMA)
        )


def unpack_field(piece: pa.RecordBatch | pa.Table, column_name: str) -> np.ndarray:
    """Deserialize the records in a packed column of a block."""
    return unpack_records(piece[column_name][0].as_py())


def partial_sums(
    shards: Shards, keys: np.ndarray, *values: np.ndarray
) -> pa.RecordBatch:
    """Sum values by key within a task and pack them into shuffle blocks for :meth:`ShardedTable.of_sums`."""
    sums = sum_by_key(keys, values)
    return shards.parcels(shards.of(sums[: len(keys)]), sums)


def _read_lookup_responses(
    shards: Shards,
    value_fields: int,
    keys_of: KeyExtractor,
    number: int,
    piece: pa.RecordBatch,
    parcels: pa.Table,
) -> np.ndarray:
    """Match responses to the block's keys by position, which avoids shuffling the keys back."""
    responses = read_shuffle_blocks(parcels, 2 + value_fields)
    lookup_indices = np.flatnonzero(responses[0] == number)
    keys, inverse = deduplicate_records(keys_of(piece))
    response_indices = np.empty(keys.shape[1], np.int64)
    response_indices[stable_argsort(shards.of(keys))] = lookup_indices[
        stable_argsort(responses[1, lookup_indices])
    ]
    return responses[2:].take(response_indices[inverse], axis=1)


def _prepend_constants(records: np.ndarray, *constants: int) -> np.ndarray:
    return np.vstack(
        [*(np.full(records.shape[1], constant) for constant in constants), records]
    )


def _map_rows(
    kernel: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            yield kernel(batch.slice(row, 1))
