"""Tests that the BPE transducer produces the same token ids as tiktoken and that decoding restores the text."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from encore.llm.bpe import SPLIT_PATTERN, BytePairTokenizer, StreamDecoder
from encore.llm.transducer import Transducer
from encore.llm.vocabulary import read_ranks
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
    read_sample_documents,
)

RANKS = read_ranks()


def build_tiktoken_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def test_encoding_matches_tiktoken_and_round_trips(spark, small_dir):
    whitespace_text = "".join(
        f"a{chr(code) * 2}b {chr(code)}"
        for code in (*range(256), *range(0x2000, 0x2070), 0x180E, 0x3000)
    )
    rows = read_sample_documents(small_dir) + with_ids(
        [*edge_case_texts(), whitespace_text], first=1000
    )
    tokenizer = BytePairTokenizer(spark)
    reference = build_tiktoken_encoding(RANKS, SPLIT_PATTERN)
    result = collect_by_id(
        tokenizer.decode(tokenizer.encode(create_documents_df(spark, rows))),
        "token_ids",
        "n_tokens",
        "decoded",
    )
    for doc_id, text in rows:
        expected_ids = reference.encode_ordinary(text or "")
        assert result[doc_id] == (expected_ids, len(expected_ids), text or "")


def test_small_transition_table_does_not_change_token_ids():
    rng = random.Random(0)
    transducer = Transducer(RANKS, most_transitions=50)
    reference = build_tiktoken_encoding(RANKS, "(?s).+")
    tokens = [token.decode(errors="ignore") for token in RANKS]
    for _ in range(500):
        text = "".join(rng.choice(tokens).strip() * rng.randint(1, 3) for _ in range(5))
        assert np.frombuffer(
            transducer.encode(text.encode()), "<u4"
        ).tolist() == reference.encode_ordinary(text)


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), unique=True),
    st.text("abc", max_size=40),
)
def test_arbitrary_vocabulary_matches_tiktoken(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([i]) for i in range(256)), *map(str.encode, tokens)]
        )
    }
    token_ids = np.frombuffer(Transducer(ranks).encode(text.encode()), "<u4").tolist()
    assert token_ids == build_tiktoken_encoding(ranks, "(?s).+").encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", ".", " ", "ha", "international", "汉字"])
def test_lookahead_is_bounded(unit):
    _, lookahead = Transducer(RANKS).read(unit.encode() * 5000)
    assert len(lookahead) <= 2 * max(map(len, RANKS))


def test_stream_decoder_buffers_incomplete_characters():
    token_batches = [
        np.array([RANKS[bytes([byte])]]) for byte in "é😀".encode() + b"\xff\xe6"
    ]
    assert list(StreamDecoder(RANKS).stream(token_batches)) == [
        "",
        "é",
        "",
        "",
        "",
        "😀",
        "�",
        "",
        "�",
    ]


def test_handles_invalid_token_ids_duplicate_rows_and_empty_input(spark):
    tokenizer = BytePairTokenizer(spark)
    invalid_ids_df = spark.sql(
        f"VALUES (1, array({RANKS[b'a']}, -5, NULL, 999999)), (2, NULL) AS t(doc_id, token_ids)"
    )
    assert collect_by_id(tokenizer.decode(invalid_ids_df), "decoded") == {
        1: ("a���",),
        2: ("",),
    }
    duplicates_df = tokenizer.round_trip(
        create_documents_df(spark, [(1, "same"), (1, "same"), (None, "same")])
    )
    packed_ids = np.array(
        build_tiktoken_encoding(RANKS, SPLIT_PATTERN).encode_ordinary("same"), "<u4"
    ).tobytes()
    checksums = tuple(
        hashlib.sha256(data).hexdigest() for data in (packed_ids, b"same")
    )
    assert (
        duplicates_df.select("ids_sha256", "decoded_sha256").collect()
        == [checksums] * 3
    )
    assert tokenizer.round_trip(create_documents_df(spark, [])).collect() == []
