"""Test the k-way merge against sorting, and removal of repeated bytes against a brute-force count of all windows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm import string_merge
from encore.llm.string_merge import (
    common_prefix,
    front_decode,
    front_encode,
    merge_runs,
)
from encore.llm.suffix_dedup import remove_repeated_bytes, find_repeated_byte_spans
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
    random_text,
    read_sample_documents,
)


def find_duplicate_spans(
    rows: list[tuple], length: int
) -> dict[int, list[tuple[int, int]]]:
    texts = {doc_id: (text or "").encode() for doc_id, text in rows}
    window_hashes = {
        key: [hash(text[i : i + length]) for i in range(len(text) - length + 1)]
        for key, text in texts.items()
    }
    counts = Counter(
        window_hash for hashes in window_hashes.values() for window_hash in hashes
    )
    spans = {}
    for doc_id, text in texts.items():
        duplicate_mask = np.zeros(len(text), int)
        for start, window_hash in enumerate(window_hashes[doc_id]):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + length] = 1
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=0, append=0)
        ).tolist()
        spans[doc_id] = list(zip(boundaries[::2], boundaries[1::2]))
    return spans


def round_trip_front_coding(runs: list[list[bytes]]) -> list:
    return [front_decode(*front_encode(sorted(run)), sorted(run)) for run in runs]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=7
    )
)
def test_loser_tree_sorts_and_reports_common_prefixes(runs):
    expected = sorted(string for run in runs for string in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]
    assert list(merge_runs(round_trip_front_coding(runs))) == list(
        zip(prefix_lengths, expected, expected)
    )


def test_loser_tree_compares_shared_prefix_once_per_run(monkeypatch):
    rng, matched_lengths = random.Random(0), []
    runs = round_trip_front_coding(
        [[b"x" * 1000 + rng.randbytes(2) for _ in range(50)] for _ in range(6)]
    )

    def common_prefix_spy(a: bytes, b: bytes, known_length: int) -> int:
        matched_lengths.append(common_prefix(a, b, known_length) - known_length)
        return known_length + matched_lengths[-1]

    monkeypatch.setattr(string_merge, "common_prefix", common_prefix_spy)
    assert len(list(merge_runs(runs))) == 300
    assert sum(matched_lengths) <= 5 * 1000 + 2 * 300


def test_retained_bytes_match_brute_force(spark, small_dir):
    near_threshold_texts = [
        f"{random_text(variant * size, variant)}{variant}{random_text(size, 99)[:size]}{variant}"
        for size in (399, 400, 401)
        for variant in (0, 71)
    ]
    overlapping_texts = [
        random_text(7, 200)[:300],
        random_text(7, 200)[300:600],
        random_text(7, 200)[:600],
    ]
    rows = read_sample_documents(small_dir) + with_ids(
        [
            *edge_case_texts(),
            "q" * 400,
            "r" * 401,
            *overlapping_texts,
            *near_threshold_texts,
        ],
        -(2**40),
    )
    spans = find_duplicate_spans(rows, 400)
    assert [
        sum(end - start for start, end in spans[doc_id]) for doc_id, _ in rows[-6:]
    ] == [0, 0, 400, 400, 401, 401]
    result = collect_by_id(
        remove_repeated_bytes(create_documents_df(spark, rows)),
        "kept",
        "n_bytes",
        "n_removed",
        "n_spans",
    )
    for doc_id, text in rows:
        data, boundaries = (text or "").encode(), [
            0,
            *(offset for span in spans[doc_id] for offset in span),
            None,
        ]
        retained_bytes = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        assert result[doc_id] == (
            retained_bytes,
            len(data),
            len(data) - len(retained_bytes),
            len(spans[doc_id]),
        )


@pytest.mark.parametrize(
    ("length", "bytes_per_bucket"), [(6, 1 << 20), (18, 40_000), (60, 8_000)]
)
def test_handles_many_buckets_and_high_frequency_passage(
    spark, length, bytes_per_bucket
):
    rng = random.Random(length)

    def generate_noise() -> str:
        return "".join(rng.choices("ab", k=rng.randrange(120)))

    rows = with_ids(
        [
            generate_noise()
            + random_text(0, 20)[: rng.choice([0, 30, 55, 59, 70])]
            + generate_noise()
            for _ in range(250)
        ]
    )
    result = collect_by_id(
        find_repeated_byte_spans(
            create_documents_df(spark, rows), length, bytes_per_bucket
        ),
        "spans",
    )
    assert result == {
        doc_id: (spans,)
        for doc_id, spans in find_duplicate_spans(rows, length).items()
        if spans
    }


def test_handles_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "once and again"),
        (1, "once and again"),
        (2, "all on its own"),
        (None, "all on its own"),
    ]
    result = (
        remove_repeated_bytes(create_documents_df(spark, rows), length=10)
        .select("doc_id", "n_removed")
        .collect()
    )
    assert sorted(map(tuple, result), key=str) == [(1, 14), (1, 14), (2, 0), (None, 0)]


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []
