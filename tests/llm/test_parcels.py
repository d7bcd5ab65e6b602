"""Test that packed records are preserved by both direct and multi-stage shuffles."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Shards,
    deduplicate_records,
    pack_records,
    read_shuffle_blocks,
    unpack_records,
)
from encore.llm.texts import Texts, apply_per_group, chunk_slices

INTEGERS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(INTEGERS, INTEGERS, INTEGERS)))
def test_packing_and_deduplication_are_lossless(rows):
    records = np.array(rows, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack_records(pack_records(records)), records)
    distinct, inverse_indices = deduplicate_records(records)
    assert list(map(tuple, distinct.T.tolist())) == sorted(set(rows))
    assert np.array_equal(distinct[:, inverse_indices], records)


@pytest.mark.parametrize("fan_out", [3, 100])
def test_records_are_routed_to_correct_shard(spark, fan_out):
    shards = Shards(23, fan_out)

    def build_shuffle_blocks(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            blocks = shards.parcels(values % 23, values[None])
            assert len(blocks) <= fan_out
            yield blocks

    def read_shard_ids(blocks):
        return pa.table({"ids": [sorted(read_shuffle_blocks(blocks, 1)[0])]})

    blocks_df = spark.range(1000, numPartitions=2).mapInArrow(
        build_shuffle_blocks, SHUFFLE_BLOCK_SCHEMA
    )
    groups = apply_per_group(
        shards.deliver(blocks_df), read_shard_ids, "ids array<long>"
    ).collect()
    assert sorted(row.ids for row in groups) == [
        list(range(shard, 1000, 23)) for shard in range(23)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab\0é \n", max_size=60), min_size=1),
    st.integers(1, 2000),
)
def test_word_tokenization_and_hashing(strings, chunk_size):
    column = pa.array(strings, pa.string())
    tokens, hashes = [], []
    for row_slice in chunk_slices(column, chunk_size):
        texts = Texts.of(column[row_slice])
        words = texts.words()
        tokens += [word[1:] for word in texts.spaced(words).to_arrow().to_pylist()]
        hashes += texts.hashes(words.starts, words.ends).tolist()
    assert tokens == [
        word for text in strings for word in (text or "").encode().split()
    ]
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
