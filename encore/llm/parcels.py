"""Compact shuffling of small per-token integer records, at a few bytes per record.

The overhead of a Spark row exceeds the size of such a record. Each task therefore packs the records
for a shard into one compressed row, a shuffle block (``parcels`` in the API), and Spark shuffles those
rows. Records are represented as int64 matrices with one row per field and one column per record.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, GroupedData

from encore.llm.texts import apply_per_group, mix64
from encore.operators.skew import repartition_by_block
from encore.session import compute_task_count

SHUFFLE_BLOCK_SCHEMA = "address int, payload binary"

# Maximum number of shuffle blocks per batch of records. With more shards than this, the shuffle runs
# in multiple stages so that blocks stay large regardless of corpus size.
MAX_FAN_OUT = 4096

# Shards processed sequentially per task, since task startup costs about as much as processing one shard.
SHARDS_PER_TASK = 8


def pack_records(records: np.ndarray) -> bytes:
    """Compress records. Bytes are grouped by significance, so small and sorted values compress well."""
    num_fields, num_records = records.shape
    byte_planes = (
        np.ascontiguousarray(records, "<i8")
        .view(np.uint8)
        .reshape(num_fields, num_records, 8)
        .transpose(0, 2, 1)
    )
    return bytes([num_fields]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).ravel(), 1
    )


def unpack_records(payload: bytes) -> np.ndarray:
    """Decompress a payload produced by :func:`pack_records`."""
    num_fields = payload[0]
    byte_planes = np.frombuffer(zstandard.decompress(payload[1:]), np.uint8)
    num_records = len(byte_planes) // (8 * num_fields)
    return (
        byte_planes.reshape(num_fields, 8, num_records)
        .transpose(0, 2, 1)
        .copy()
        .view("<i8")
        .reshape(num_fields, num_records)
    )


def deduplicate_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct records in ascending order and each input record's index into them."""
    order, is_first = _sort_and_flag_distinct(records)
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return records.take(order[is_first], axis=1), inverse


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return one record per distinct key, in ascending order: the key fields followed by the summed values."""
    order, is_first = _sort_and_flag_distinct(keys)
    group_starts = np.flatnonzero(is_first)
    return np.vstack(
        [
            keys.take(order[group_starts], axis=1),
            *(np.add.reduceat(field[order], group_starts) for field in values),
        ]
    )


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the stable sort order of non-negative integers. Downcasting them lets NumPy use radix sort."""
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _sort_and_flag_distinct(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the records' sort order and a mask of the sorted records that differ from their predecessor."""
    key, num_records = records[0], records.shape[1]
    for field in records[1:]:
        if _max_bit_length(key) + _max_bit_length(field) > 63:
            key, field = (
                np.unique(values, return_inverse=True)[1] for values in (key, field)
            )
        key = key << _max_bit_length(field) | field
    if _max_bit_length(key) + (index_bits := max(num_records, 1).bit_length()) <= 64:
        # Sorting keys with their index packed into the low bits is several times faster than argsort.
        packed = np.sort((key << index_bits | np.arange(num_records)).view(np.uint64))
        order, key = (packed & (1 << index_bits) - 1).view(
            np.int64
        ), packed >> index_bits
    else:
        order = np.argsort(key)
        key = key[order]
    return order, np.append(True, key[1:] != key[:-1])[:num_records]


def _max_bit_length(values: np.ndarray) -> int:
    return int(values.view(np.uint64).max(initial=0)).bit_length()


@dataclass(frozen=True)
class Shards:
    """Partitions records into shards that are each small enough for a single task."""

    count: int
    fan_out: int = MAX_FAN_OUT

    @classmethod
    def holding(cls, total_size: int, shard_size: int) -> "Shards":
        """Create enough shards to hold ``total_size`` units, at ``shard_size`` units per shard."""
        return cls(max(1, -(-total_size // shard_size)))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return each record's shard id by hashing all of its key fields."""
        hashes = np.zeros(keys.shape[1], np.uint64)
        for field in keys:
            hashes = mix64(hashes ^ field.view(np.uint64))
        return (hashes % self.count).view(np.int64)

    def parcels(self, shard_ids: np.ndarray, records: np.ndarray) -> pa.RecordBatch:
        """Pack records by destination shard into ``SHUFFLE_BLOCK_SCHEMA`` rows. Runs inside a task."""
        return _build_shuffle_blocks(shard_ids, records, self._spans()[0])

    def deliver(self, parcels: DataFrame) -> GroupedData:
        """Shuffle blocks into one group per shard, to be read with :func:`read_shuffle_blocks`."""
        for span in self._spans()[1:]:
            parcels = apply_per_group(
                self.grouped(parcels),
                partial(_repartition_blocks, span),
                SHUFFLE_BLOCK_SCHEMA,
            )
        return self.grouped(parcels)

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by ``address``, co-partitioned with the shuffle blocks."""
        num_tasks = compute_task_count(df.sparkSession, self.count, 1, SHARDS_PER_TASK)
        return repartition_by_block(df, "address", num_tasks).groupBy("address")

    def _spans(self) -> list[int]:
        """Return the number of consecutive shards that share a block at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.count:
            spans.insert(
                0, min(spans[0] * self.fan_out, -(-self.count // self.fan_out))
            )
        return spans


def read_shuffle_blocks(parcels: pa.Table, num_fields: int) -> np.ndarray:
    """Unpack one shard's shuffle blocks, returning only the records with ``num_fields`` fields."""
    return _opened(parcels["payload"].to_pylist(), 1 + num_fields)[1:]


def _opened(payloads: list[bytes], num_fields: int) -> np.ndarray:
    return np.hstack(
        [
            np.empty((num_fields, 0), np.int64),
            *(
                unpack_records(payload)
                for payload in payloads
                if payload[0] == num_fields
            ),
        ]
    )


def _repartition_blocks(span: int, parcels: pa.Table) -> pa.Table:
    payloads = parcels["payload"].to_pylist()
    record_groups = (
        _opened(payloads, num_fields)
        for num_fields in {payload[0] for payload in payloads}
    )
    return pa.Table.from_batches(
        [
            _build_shuffle_blocks(records[0], records[1:], span)
            for records in record_groups
        ]
    )


def _build_shuffle_blocks(
    shard_ids: np.ndarray, records: np.ndarray, span: int
) -> pa.RecordBatch:
    """Build one block per range of ``span`` shards, addressed to a shard in that range chosen by payload hash."""
    order = stable_argsort(shard_ids // span)
    sorted_records = np.empty((1 + len(records), len(shard_ids)), np.int64)
    for source, target in zip([shard_ids, *records], sorted_records):
        source.take(order, out=target, mode="clip")
    addresses, payloads = [], []
    for block in (
        np.hsplit(
            sorted_records, np.flatnonzero(np.diff(sorted_records[0] // span)) + 1
        )
        if len(shard_ids)
        else ()
    ):
        payloads.append(pack_records(block))
        addresses.append(
            int(block[0, 0]) // span * span
            + xxhash.xxh3_64_intdigest(payloads[-1]) % span
        )
    return pa.record_batch(
        {
            "address": pa.array(addresses, pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )
