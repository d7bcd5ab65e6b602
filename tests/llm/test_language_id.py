"""Test the forward algorithm against enumerated segmentations, and language identification on held-out documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from encore.llm.corpus import read_table
from encore.llm.language_id import LanguageIdentifier
from encore.llm.lattice import Lattice, PieceTrie
from encore.llm.queries import language_predictions
from encore.llm.texts import Texts
from encore.session import create_small_df
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
)

PIECES = [b"a", b"b", b"\0", b"ab", b"aa", b"bab", b"aaaa", b"a\0"]
LABEL_SCHEMA = "doc_id long, label string"


def segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from ([piece_id, *rest] for rest in segmentations(word[len(piece) :]))


def test_likelihoods_and_expected_counts_match_enumeration():
    words = [b"a", b"", b"ababab", b"aaaaaaaab", b"ba\0a"]
    weights = np.arange(1, 6)
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    lattice = Lattice(PieceTrie(PIECES), Texts.of(pa.array(words)))
    likelihoods = np.array(
        [
            sum(piece_probs[path].prod(axis=0) for path in segmentations(word))
            for word in words
        ]
    )
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(piece_probs)), np.log(likelihoods), atol=1e-5
    )

    counts = np.zeros(len(PIECES))
    for word, weight, likelihood in zip(words, weights, likelihoods[:, 0]):
        for path in segmentations(word):
            np.add.at(counts, path, weight * piece_probs[path, 0].prod() / likelihood)
    np.testing.assert_allclose(
        lattice.expected_counts(np.log(piece_probs[:, 0]), weights), counts, rtol=1e-5
    )


def test_held_out_accuracy(spark, medium_dir):
    predictions_df = language_predictions(spark, medium_dir).where("held_out")
    rows = predictions_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.99


def test_handles_edge_case_rows_and_tied_languages(spark):
    train_df = create_documents_df(
        spark,
        [(1, "two words and more words"), (2, "汉字没有空格"), (3, None), (4, "x")],
    )
    labels_df = create_small_df(
        spark,
        [(1, "en"), (1, "en"), (1, "sco"), (2, "zh"), (3, "la"), (4, None)],
        LABEL_SCHEMA,
    )
    model = LanguageIdentifier.fit(train_df, labels_df)
    rows = with_ids(edge_case_texts()) + [(None, "words"), (-1, "😀 — 12")]
    result = collect_by_id(
        model.predict(create_documents_df(spark, rows)), "lang_pred", "score"
    )
    for doc_id, text in rows:
        language, score = result[doc_id]
        assert (language == "und") == (score == 0) == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= score <= 1
    assert result[None] == ("en", pytest.approx(0.5, abs=0.01))
    assert result[9] == ("zh", 1.0)
    assert model.predict(create_documents_df(spark, [(1, "x")] * 2)).count() == 2
    assert model.predict(create_documents_df(spark, [])).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageIdentifier.fit(
        create_documents_df(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_by_id(
        model.predict(create_documents_df(spark, [(1, "words")])), "lang_pred", "score"
    ) == {1: ("und", 0.0)}
