"""Test removal of repeated passages against a brute-force comparison of all word windows."""

import pytest

from encore.llm.substring_dedup import remove_repeated_passages, find_repeated_passages
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
    random_text,
    read_sample_documents,
)


def find_duplicate_word_positions(
    rows: list[tuple], window: int
) -> dict[int, set[int]]:
    first_doc_by_window, duplicate_positions = {}, {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions[doc_id] = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(start, start + window))
    return duplicate_positions


def test_retained_words_match_brute_force(spark, small_dir):
    overlapping_texts = [
        f"{random_text(i, 30)} {random_text(5, length)}\n{random_text(i + 50, 9)}"
        for i, length in enumerate((70, 49, 50))
    ]
    rows = read_sample_documents(small_dir) + with_ids(
        edge_case_texts() + overlapping_texts, first=-(2**40)
    )
    duplicate_positions = find_duplicate_word_positions(rows, 50)
    result = collect_by_id(
        remove_repeated_passages(create_documents_df(spark, rows)),
        "text",
        "n_words",
        "n_removed",
        "spans",
    )
    assert [len(duplicate_positions[doc_id]) for doc_id, _ in rows[-3:]] == [0, 0, 50]
    for doc_id, text in rows:
        words = (text or "").encode().split()
        deduplicated_text, *other_values = result[doc_id]
        assert other_values == [
            len(words),
            len(duplicate_positions[doc_id]),
            "unrelated",
        ]
        assert (deduplicated_text or "").encode().split() == [
            word for i, word in enumerate(words) if i not in duplicate_positions[doc_id]
        ]
        assert duplicate_positions[doc_id] or deduplicated_text == text


@pytest.mark.parametrize("window", [1, 6])
def test_handles_many_small_shards_and_high_frequency_passage(spark, window):
    rows = with_ids(
        [
            f"{random_text(seed, 25, 3)} {random_text(0, seed % 3 * 8)} {random_text(seed, 4)}"
            for seed in range(150)
        ],
        step=7,
    )
    result = collect_by_id(
        find_repeated_passages(
            create_documents_df(spark, rows), window, text_per_shard=2000
        ),
        "spans",
    )
    assert all(
        a.end < b.start
        for (spans,) in result.values()
        for a, b in zip(spans, spans[1:])
    )
    positions = {
        doc_id: {i for span in spans for i in range(*span)}
        for doc_id, (spans,) in result.items()
    }
    assert positions == {
        doc_id: expected
        for doc_id, expected in find_duplicate_word_positions(rows, window).items()
        if expected
    }


def test_handles_whitespace_null_ids_and_duplicate_rows(spark):
    rows = [
        (1, "a b c"),
        (2, "x\ta b\nc  y\n"),
        (2, "x\ta b\nc  y\n"),
        (2, "z"),
        (None, "a b c"),
    ]
    result = (
        remove_repeated_passages(create_documents_df(spark, rows), window=3)
        .select("doc_id", "text", "n_removed")
        .collect()
    )
    expected = [
        (1, "a b c", 0),
        (2, "x\ty\n", 3),
        (2, "x\ty\n", 3),
        (2, "z", 0),
        (None, "a b c", 0),
    ]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
