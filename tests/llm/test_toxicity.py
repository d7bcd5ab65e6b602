"""Test that the per-class language models are valid distributions and classify held-out texts correctly."""

import random
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from encore.llm.kneser_ney import ClassLanguageModels, iter_ngram_hashes
from encore.llm.samples import SampleLimit, sample_labelled_docs
from encore.llm.toxicity import ToxicityModel
from encore.session import create_small_df
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
    random_text,
)

# Made-up insults used as test data.
INSULTS = ("grubworm", "Dölt", "NITWICK")
LABEL_SCHEMA = "doc_id long, label int"


def remark(seed: int) -> str:
    """Generate a random comment, which is toxic if the seed is a multiple of five."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefg", k=rng.randint(1, 4)))
        for _ in range(rng.randint(40, 90))
    ]
    return " ".join(
        words
        + [f"{rng.choice(INSULTS)}! {word}" for word in words[: 3 * (seed % 5 == 0)]]
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 1),
        (None, 1),
        (1, None),
        (999, 1),
    ]
    return ToxicityModel.fit(
        create_documents_df(spark, with_ids(list(map(remark, range(300))))),
        create_small_df(spark, labels, LABEL_SCHEMA),
    )


def test_class_model_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    vocabulary = np.arange(1, 31)
    words = np.append(vocabulary, rng.choice(vocabulary, 200))
    tables = []
    for context_hashes, ngram_hashes in islice(
        iter_ngram_hashes(words, np.array([len(words)])), 3
    ):
        _, first_indices = np.unique(ngram_hashes, return_index=True)
        counts = rng.choice(
            [[0, 1], [1, 0], [3, 2], [0, 90], [200, 1]], len(first_indices)
        )
        tables.append(
            pa.table(
                [context_hashes[first_indices], ngram_hashes[first_indices], *counts.T],
                list("abcd"),
            )
        )
    models = ClassLanguageModels(tables)
    for history in ([], [1], [1, 2], [7, 99], [99, 7]):
        texts = np.array([[*history, word] for word in (*vocabulary, 1000)])
        probabilities = models.probabilities(
            texts.ravel(), np.full(len(texts), texts.shape[1])
        )
        assert probabilities.min() > 0
        assert probabilities.reshape(2, *texts.shape)[:, :, -1].sum(
            axis=1
        ) == pytest.approx([1, 1])


def test_drops_only_toxic_held_out_texts(spark, model):
    docs_df = create_documents_df(
        spark, [(seed, remark(seed)) for seed in range(300, 400)]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_by_id(filtered_df)) == [
        seed for seed in range(300, 400) if seed % 5
    ]


def test_edge_case_rows_are_scored_as_non_toxic(spark, model):
    rows = with_ids(edge_case_texts()) + [(None, "abc"), (0, None)]
    scores = [
        row.score for row in model.score(create_documents_df(spark, rows)).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score < 0.5 for score in scores)
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_score_is_zero_without_training_data(spark):
    model = ToxicityModel.fit(
        create_documents_df(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_by_id(
        model.score(create_documents_df(spark, [(1, remark(0))])), "score"
    ) == {1: (0.0,)}


def test_sampling_respects_limits_regardless_of_partitioning(spark):
    rows = with_ids(
        [random_text(seed, 5 if seed % 2 else 60) for seed in range(600)]
        + [random_text(0, 60)] * 200
    )
    labels_df = create_small_df(
        spark,
        [(doc_id, doc_id % 2 * (doc_id < 600)) for doc_id, _ in rows],
        LABEL_SCHEMA,
    )
    sample, repartitioned_sample = (
        sample_labelled_docs(
            create_documents_df(spark, rows, n), labels_df, SampleLimit(40, 5000)
        ).toPandas()
        for n in (1, 5)
    )
    assert sorted(sample.text) == sorted(repartitioned_sample.text)
    short_docs = sample[sample.label == 1]
    long_docs = sample[sample.label == 0]
    assert len(short_docs) == 40 and 4500 < long_docs.text.str.len().sum() <= 5000
    assert [short_docs.weight.sum(), long_docs.weight.sum()] == pytest.approx(
        [300, 300]
    )
