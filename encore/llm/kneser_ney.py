"""Two interpolated Kneser-Ney models, one per class, that back off to a shared distribution.

All orders use continuation counts (the number of distinct tokens preceding an n-gram), so duplicated
and repetitive texts count only once. Each class retains the part of a count that exceeds its discount
and passes the remaining mass to its next lower order. The mass discounted from both classes at the
lowest order is pooled into the shared distribution, the final backoff for both models. An n-gram that
is rare, or about equally common in both classes, is therefore treated alike by both models and
provides no evidence for either class.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from encore.llm.texts import (
    LETTER_MASK,
    Texts,
    sizes_to_offsets,
    group_sums,
    group_indices,
    mix64,
)

# Significance level: a class's absolute discount is the count a neutral n-gram reaches in that class alone with this probability.
CHANCE = 0.002

# Each count is further discounted by this multiple of the count expected from the other class's rate.
CONTRAST = 6

SHARED_DISCOUNT = 0.75

STEM_BYTES = 6


def hash_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts and the token count of each text.

    A word is a lowercased run of letters. A long word produces two tokens, its stem followed by the
    full word, so that evidence is pooled across inflected forms.
    """
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.words(LETTER_MASK)
    stem_ends = np.minimum(words.ends, words.starts + STEM_BYTES)
    tokens_per_word = 1 + (stem_ends < words.ends)
    word_idx, is_full_word = group_indices(tokens_per_word)
    hashes = texts.hashes(
        words.starts[word_idx],
        np.where(is_full_word, words.ends[word_idx], stem_ends[word_idx]),
    )
    return hashes.view(np.int64), group_sums(tokens_per_word, words.counts)


def iter_ngram_hashes(
    tokens: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for orders 1, 2, ..., the hashes of each token's context and of the n-gram ending at that token."""
    context, gram = np.zeros_like(tokens), tokens
    while True:
        yield context, gram
        context = np.roll(gram, 1)
        context[sizes_to_offsets(lengths)[:-1][lengths > 0]] = 0
        gram = mix64(context).view(np.int64) ^ tokens


@dataclass(frozen=True)
class _Entries:
    """A lookup table keyed by hash. The last column of ``values`` holds the default for missing keys."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, values: np.ndarray, default: float) -> "_Entries":
        non_default = np.flatnonzero((values != default).any(axis=0))
        non_default = non_default[np.argsort(hashes[non_default])]
        return cls(
            np.append(hashes[non_default], 0),
            np.pad(values[:, non_default], ((0, 0), (0, 1)), constant_values=default),
        )

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.hashes[:-1], hashes)
        return self.values.take(
            np.where(self.hashes[indices] == hashes, indices, -1), axis=1
        )


def _discount_counts(counts: np.ndarray) -> np.ndarray:
    """Return the discounted counts, one row per class."""
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    discounted = counts - math.log(CHANCE) / np.log1p(
        -class_totals[::-1] / class_totals.sum()
    )
    discounted -= CONTRAST * class_totals / class_totals[::-1] * counts[::-1]
    return np.maximum(discounted, 0, out=discounted)


class _NgramLevel:
    """Per-class discounted n-gram probabilities and context backoff weights for one order."""

    def __init__(self, context: np.ndarray, gram: np.ndarray, counts: np.ndarray):
        discounted = _discount_counts(counts)
        in_active_context = np.isin(context, context[discounted.any(axis=0)])
        contexts, context_idx = np.unique(
            context[in_active_context], return_inverse=True
        )

        def sum_by_context(values: np.ndarray) -> np.ndarray:
            return np.stack(
                [np.bincount(context_idx, row, len(contexts)) for row in values]
            )

        probs = (
            discounted[:, in_active_context]
            / np.maximum(sum_by_context(counts[:, in_active_context]), 1)[
                :, context_idx
            ]
        )
        self.shares = _Entries.of(gram[in_active_context], probs, 0)
        self.backoff = _Entries.of(contexts, 1 - sum_by_context(probs), 1)


class ClassLanguageModels:
    """Both class models, built from one (context, n-gram, class 0 count, class 1 count) table per order."""

    def __init__(self, tables: Iterable[pa.Table]):
        self._orders = []
        for table in tables:
            context, gram, *class_counts = (
                column.to_numpy() for column in table.columns
            )
            counts = np.array(class_counts, np.float32)
            if not self._orders:
                shared_counts = (counts - _discount_counts(counts)).sum(
                    axis=0, keepdims=True, dtype=float
                )
                probs = (
                    shared_counts - SHARED_DISCOUNT * np.minimum(shared_counts, 1)
                ) / max(shared_counts.sum(), 1)
                self._shared = _Entries.of(gram, probs, 0)
                self._uniform = (1 - probs.sum()) / (len(gram) + 1)
            self._orders.append(_NgramLevel(context, gram, counts))

    def probabilities(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's conditional probability, one row per class. Unknown tokens are treated as one type."""
        unique_tokens, inverse = np.unique(tokens, return_inverse=True)
        probs = (self._shared[unique_tokens][0] + self._uniform)[inverse]
        for level, (context, gram) in zip(
            self._orders, iter_ngram_hashes(tokens, lengths)
        ):
            probs = level.shares[gram] + level.backoff[context] * probs
        return probs

    def neutral_log_ratio(self) -> float:
        """Return the log probability ratio of class 1 to class 0 for an uninformative token."""
        (class0_prob,), (class1_prob,) = self.probabilities(
            np.array([-1]), np.array([1])
        )
        return math.log(class1_prob / class0_prob)

    def log_likelihoods(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's natural log-likelihood, one column per class, and its token count."""
        tokens, lengths = hash_tokens(column)
        return (
            group_sums(np.log(self.probabilities(tokens, lengths)).T, lengths),
            lengths,
        )
