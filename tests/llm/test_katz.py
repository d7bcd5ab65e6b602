"""Test the sharded Katz model against an in-memory reference whose distributions sum to one."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from encore.llm.katz import FIXED_POINT_SCALE, Discounts, KatzModel, score_corpus
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
)

START, END, UNKNOWN = "start", "end", "unknown"


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for context, token in (ngram for text in texts for ngram in self.events(text)):
            for offset in range(order):
                self.followers[context[offset:]][token] += 1
        self.tally = Counter(
            (len(context), n)
            for context, token_counts in self.followers.items()
            for n in token_counts.values()
        )
        self.weights = {}

    def events(self, text: str | None) -> list[tuple]:
        tokens = (START,) * (self.order - 1) + (
            *(text or "").encode().lower().split(),
            END,
        )
        return [
            (tokens[i : i + self.order - 1], token)
            for i, token in enumerate(tokens[self.order - 1 :])
        ]

    def discounted(self, context_length: int, count: int) -> float:
        if count > 5:
            return count
        cutoff_correction = (
            6 * self.tally[context_length, 6] / self.tally[context_length, 1]
        )
        good_turing_count = (
            (count + 1)
            * self.tally[context_length, count + 1]
            / self.tally[context_length, count]
        )
        ratio = (good_turing_count / count - cutoff_correction) / (
            1 - cutoff_correction
        )
        return ratio * count if 0 < ratio < 1 else count - 0.5

    def probability(self, context: tuple, token) -> float:
        token_counts = self.followers.get(context)
        if not token_counts:
            return self.probability(context[1:], token)
        if context not in self.weights:
            discounted_total = sum(
                self.discounted(len(context), count) for count in token_counts.values()
            )
            total = token_counts.total() + (discounted_total == token_counts.total())
            unseen_mass = (
                1
                - sum(
                    self.probability(context[1:], next_token)
                    for next_token in token_counts
                )
                if context
                else 1
            )
            self.weights[context] = total, (1 - discounted_total / total) / unseen_mass
        total, backoff = self.weights[context]
        if token in token_counts:
            return self.discounted(len(context), token_counts[token]) / total
        return backoff * (self.probability(context[1:], token) if context else 1)


def skewed_texts(seed: int, count: int) -> list[str]:
    """Generate texts in which one word accounts for about a third of all tokens."""
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(size % 90))
        for size in range(count)
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    train_texts = skewed_texts(0, 150) + edge_case_texts()[:13]
    rows = with_ids(
        train_texts[::5] + skewed_texts(1, 40) + edge_case_texts(), first=-5
    )
    reference = ReferenceKatzModel(train_texts, order)
    unigrams = reference.followers[()]
    for context, _ in reference.events("W1 W1 W2 ha ha ha never"):
        assert sum(
            reference.probability(context, token) for token in (*unigrams, UNKNOWN)
        ) == pytest.approx(1)

    model = KatzModel.fit(
        create_documents_df(spark, with_ids(train_texts), 2), order, block_bytes=25_000
    )
    assert model.train_tokens == unigrams.total()
    result = collect_by_id(
        model.score(create_documents_df(spark, rows)),
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    for doc_id, text in rows:
        counts = [unigrams[token] for _, token in reference.events(text)]
        base_score = sum(
            math.log10((count + 1) / (unigrams.total() + len(unigrams) + 1))
            for count in counts
        )
        score = sum(
            math.log10(reference.probability(*ngram))
            for ngram in reference.events(text)
        )
        assert result[doc_id][:2] == (len(counts), sum(map(bool, counts)))
        assert result[doc_id][2:] == (
            pytest.approx(base_score),
            pytest.approx(score, rel=1e-4),
        )


def test_held_out_rows_are_scored_but_excluded_from_training(spark):
    rows = with_ids(skewed_texts(2, 120) + edge_case_texts()[:12])
    reference = ReferenceKatzModel([text for doc_id, text in rows if doc_id % 3], 2)
    result = collect_by_id(
        score_corpus(create_documents_df(spark, rows, 2), F.col("doc_id") % 3 > 0),
        "train_tokens",
        "score",
    )
    for doc_id, text in rows:
        score = sum(
            math.log10(reference.probability(*ngram))
            for ngram in reference.events(text)
        )
        assert result[doc_id] == (
            reference.followers[()].total(),
            pytest.approx(score, rel=1e-4),
        )


def test_reserved_mass_equals_singleton_count():
    counts_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40}
    discounts = Discounts.of(
        [(count, n, count * n) for count, n in counts_of_counts.items()]
    )
    assert discounts.reserved / FIXED_POINT_SCALE == pytest.approx(1000, rel=1e-4)


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, "A B")], 1)
    model = KatzModel.fit(docs_df)
    scores = model.score(docs_df).collect()
    assert model.train_tokens == 9
    assert sorted((row.doc_id for row in scores), key=str) == [1, 1, None]
    assert len({row[1:] for row in scores}) == 1
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert {
        row[1:]
        for row in KatzModel.fit(create_documents_df(spark, []))
        .score(docs_df)
        .collect()
    } == {(3, 0, 0.0, 0.0)}
