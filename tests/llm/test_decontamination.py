"""Tests that benchmark contamination detection matches a brute-force word n-gram search."""

import re
from collections import defaultdict

import pytest

from encore.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from encore.session import create_small_df
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
    random_text,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    *(
        (10, random_text(1, 20)),
        (9, random_text(1, 14)),
        (9, random_text(1, 14)),
        (3, "Two, words!"),
        (4, "ÀÉÎ"),
        (5, "ha " * 15),
    ),
    *((6, None), (7, "?!"), (None, random_text(2, 13))),
]


def tokenize_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(text: str | None) -> tuple:
    ngram_index = defaultdict(set)
    for item_id, item_text in BENCHMARK_ITEMS:
        for start in range(
            max(len(tokenize_words(item_text)) - 12, bool(tokenize_words(item_text)))
        ):
            ngram_index[tokenize_words(item_text)[start : start + 13]].add(item_id)
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for start in range(len(words)):
        for ngram, item_ids in ngram_index.items():
            if words[start : start + len(ngram)] == ngram:
                hit_positions.update(range(start, start + len(ngram)))
                matched_ids |= item_ids
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return create_small_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1000])
def test_report_matches_brute_force(spark, benchmark, broadcast_bytes):
    overlap_texts = [
        random_text(1, 12),
        random_text(1, 20).upper().replace(" ", "_-"),
        "àéî",
        f"{random_text(1, 13)} x {random_text(1, 17)}",
    ]
    boundary_texts = [
        f"{random_text(2, 13)} {random_text(3, padding)}" for padding in (247, 248)
    ]
    rows = with_ids(edge_case_texts() + overlap_texts + boundary_texts)
    report_df = find_contamination(
        create_documents_df(spark, rows + rows[-3:]),
        benchmark,
        broadcast_bytes=broadcast_bytes,
    )
    expected = {doc_id: brute_force_contamination(text) for doc_id, text in rows}
    assert (
        collect_by_id(report_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert [brute_force_contamination(text)[-1] for text in boundary_texts] == [
        True,
        False,
    ]


def test_removes_contaminated_documents_or_spans(spark, benchmark):
    rows = [
        (1, " (Say TWO words. Go)"),
        (1, "clean"),
        (None, "two words"),
        (2, None),
        (3, "two, 2 words"),
    ]
    docs_df = create_documents_df(spark, rows)
    filtered_df = drop_contaminated(docs_df, benchmark)
    spans_removed_df = remove_contaminated_spans(docs_df, benchmark)
    assert filtered_df.columns == spans_removed_df.columns == docs_df.columns
    assert {row[:2] for row in filtered_df.collect()} == {
        (1, "clean"),
        (2, None),
        (3, "two, 2 words"),
    }
    assert {row[:2] for row in spans_removed_df.collect()} == {
        (1, " (Say Go)"),
        (None, ""),
        rows[1],
        *rows[3:],
    }


def test_empty_tables(spark, benchmark):
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    report_df = find_contamination(
        create_documents_df(spark, [(1, "two words")]), benchmark.limit(0)
    )
    assert collect_by_id(report_df, "n_words", "n_hit", "contaminated") == {
        1: (2, 0, False)
    }
