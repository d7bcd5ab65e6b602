"""Tests for I-Match fingerprints: brute-force parity, IDF range filtering and similarity under edits."""

import math
from collections import Counter

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from encore.llm.imatch import SUBSET_SAMPLING_DIVISORS, Lexicon, fingerprint_similarity
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
    random_text,
)

IDF_RANGE = (1.0, 4.0)
ROWS = with_ids(
    [f"everywhere {random_text(seed, 200, 1500)}" for seed in range(100)]
    + edge_case_texts()
)


def chained_xxhash64(*values: bytes) -> int:
    """Reproduce Spark's multi-column xxhash64, where each value's hash seeds the next."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value, seed)
    return seed


def get_term_hashes(text: str | None) -> list[bytes]:
    words = set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))
    hashes = [chained_xxhash64(word.encode()).to_bytes(8, "little") for word in words]
    return sorted(hashes, key=lambda term: int.from_bytes(term, "little", signed=True))


@pytest.fixture(scope="module")
def lexicon(spark):
    return Lexicon.fit(create_documents_df(spark, ROWS), IDF_RANGE)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize("broadcast_terms", [0, 10_000])
def test_fingerprints_match_brute_force(spark, lexicon, broadcast_terms):
    doc_freq = Counter(term for _, text in ROWS for term in get_term_hashes(text))
    rows = [*ROWS, ROWS[0], (None, ROWS[1][1])]
    result = collect_by_id(
        lexicon.fingerprints(
            create_documents_df(spark, rows), broadcast_terms=broadcast_terms
        ),
        "fingerprint",
    )
    for doc_id, text in rows:
        lexicon_terms = [
            term
            for term in get_term_hashes(text)
            if IDF_RANGE[0] <= math.log(len(ROWS) / doc_freq[term]) <= IDF_RANGE[1]
        ]
        signatures = []
        for subset_index, divisor in enumerate(SUBSET_SAMPLING_DIVISORS):
            seed = subset_index.to_bytes(4, "little")
            subset = [
                term
                for term in lexicon_terms
                if chained_xxhash64(seed, term) % divisor == 0
            ]
            signatures.append(
                f"{chained_xxhash64(seed, *subset):016x}" if subset else "-"
            )
        signatures[0] = (
            signatures[0]
            if lexicon_terms
            else f"{chained_xxhash64(*get_term_hashes(text)):016x}"
        )
        assert result[doc_id] == (":".join(signatures),)


def test_similarity_decreases_with_edit_size(spark, lexicon):
    words = random_text(0, 200, 1500).split()
    reworded = "Everywhere, unheard: " + "; ".join(words[::-1])
    variants = [" ".join(words), reworded, " ".join(words[3:]), " ".join(words[60:])]
    fingerprints_df = lexicon.fingerprints(
        create_documents_df(spark, with_ids([*variants, ROWS[1][1], None]))
    )
    original = F.lit(fingerprints_df.filter("doc_id = 0").first().fingerprint)
    scores = [
        row[0]
        for row in fingerprints_df.orderBy("doc_id")
        .select(fingerprint_similarity(original, F.col("fingerprint")))
        .collect()
    ]
    assert (
        1
        == scores[0]
        == scores[1]
        > scores[2]
        > scores[3]
        > scores[4]
        == scores[5]
        == 0
    )


def test_empty_tables(spark, lexicon):
    assert lexicon.fingerprints(create_documents_df(spark, [])).collect() == []
    docs_df = create_documents_df(spark, with_ids(["a b", "B a", "c"]))
    fingerprints = collect_by_id(
        Lexicon.fit(create_documents_df(spark, [])).fingerprints(docs_df), "fingerprint"
    )
    assert fingerprints[0] == fingerprints[1] != fingerprints[2]
