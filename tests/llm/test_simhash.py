"""Test SimHash fingerprints, the Gray-code index and near-duplicate groups against brute-force implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from encore.llm.components import EDGE_SCHEMA, connected_components
from encore.llm.gray_index import GrayIndex, gray_rank
from encore.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from encore.session import create_small_df
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
    random_text,
    read_sample_documents,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    component_ids = {}
    for root_id in sorted(fingerprints):
        queue = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        for member_id in queue:
            for candidate_id, fingerprint in fingerprints.items():
                if (
                    candidate_id not in component_ids
                    and (fingerprint ^ fingerprints[member_id]).bit_count()
                    <= max_distance
                ):
                    component_ids[candidate_id] = root_id
                    queue.append(candidate_id)
    return component_ids


def clustered_fingerprints(count: int, varying_bits: int) -> list[int]:
    rng = random.Random(count)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        flipped_bits = rng.sample(range(64 - varying_bits, 64), rng.randint(0, 6))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    return values


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> 1)), ranks)


@pytest.mark.parametrize(
    ("count", "distance"), [(3, 3), (700, 0), (700, 3), (700, 9), (700, 64)]
)
def test_index_finds_each_near_duplicate_pair_once(count, distance):
    values = list(set(clustered_fingerprints(count, 64)))
    batches = GrayIndex(np.array(values, np.uint64)).links(distance)
    actual_pairs = sorted(
        tuple(sorted(pair)) for a, b in batches for pair in zip(a.tolist(), b.tolist())
    )
    all_pairs = combinations(range(len(values)), 2)
    assert actual_pairs == [
        (a, b) for a, b in all_pairs if (values[a] ^ values[b]).bit_count() <= distance
    ]


def test_near_duplicate_groups_match_brute_force(spark, small_dir):
    rows = read_sample_documents(small_dir) + with_ids(
        [
            *edge_case_texts(),
            random_text(1, 3000),
            random_text(1, 3000).upper() + " more",
        ],
        2**40,
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    expected = groups(fingerprints, 3)
    assert expected[rows[-1][0]] == rows[-2][0]
    result = collect_by_id(
        find_near_duplicate_groups(create_documents_df(spark, rows)),
        "fingerprint",
        "component_id",
    )
    assert result == {
        doc_id: (to_signed_int64(value), expected[doc_id])
        for doc_id, value in fingerprints.items()
    }


@pytest.mark.parametrize("distance", [0, 3])
def test_oversized_buckets_are_split_without_losing_edges(spark, distance):
    fingerprints = dict(enumerate(clustered_fingerprints(600, 40)))
    rows = [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()]
    fingerprints_df = create_small_df(spark, rows, "doc_id long, fingerprint long")
    result = collect_by_id(
        group_fingerprints(fingerprints_df, distance, index_size=25), "component_id"
    )
    assert {
        doc_id: component_id for doc_id, (component_id,) in result.items()
    } == groups(fingerprints, distance)


@pytest.mark.usefixtures("fixed_partitions", "without_broadcast")
def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (900, leaf) for leaf in range(100, 900)
    ]
    result = connected_components(create_small_df(spark, edges, EDGE_SCHEMA)).collect()
    assert sorted(result) == [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 901)
    ]


def test_keeps_one_document_per_group(spark):
    rows = [
        (1, random_text(1, 50)),
        (1, random_text(1, 50)),
        (2, random_text(1, 50)),
        (3, random_text(2, 50)),
        (4, None),
        (5, ""),
        (None, ""),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        1,
        3,
        4,
        None,
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
