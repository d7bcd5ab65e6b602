"""Language identification with unigram models over a public subword vocabulary, marginalised over segmentations."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from encore.llm.corpus import broadcast, text_or_empty, with_struct_fields
from encore.llm.lattice import Lattice, PieceTrie
from encore.llm.samples import SampleLimit, sample_labelled_docs
from encore.llm.texts import (
    LETTER_MASK,
    MEGABYTE,
    Texts,
    group_sums,
    iter_chunks,
    make_text_udf,
)
from encore.llm.vocabulary import read_ranks

UNDETERMINED_LANGUAGE = "und"
SAMPLE_LIMIT = SampleLimit(rows=2_000, text_bytes=4 * MEGABYTE)
EM_ITERATIONS = 3

# Fraction of each language's probability mass that is distributed uniformly over all pieces.
SMOOTHING = 0.001

# Divided by the number of languages to get the batch size, which bounds the forward pass's memory use.
_BATCH_BYTES_BUDGET = 8 * MEGABYTE


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with log priors, a piece trie and a piece-by-language log probability matrix."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    trie: Broadcast
    log_probabilities: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SAMPLE_LIMIT,
        ranks_path: str | None = None,
    ) -> "LanguageIdentifier":
        """Fit piece probabilities by expectation maximisation. ``labels`` has columns ``doc_id`` and ``label``.

        ``sample_limit`` caps the sample per language. The vocabulary comes from a byte-level rank file and
        is fixed, so only one value per piece and language is collected and broadcast.
        """
        spark = docs.sparkSession
        sample = sample_labelled_docs(
            docs,
            labels.withColumn("label", labels["label"].cast("string")),
            sample_limit,
        )
        label_weights = dict(sorted(sample.groupBy("label").sum("weight").collect()))
        languages = tuple(label_weights)
        piece_trie = PieceTrie(list(read_ranks(ranks_path)))
        trie = broadcast(spark, piece_trie)
        counts = np.zeros((piece_trie.size, len(languages)))
        for _ in range(EM_ITERATIONS):
            e_step = partial(
                _expected_counts,
                languages,
                trie,
                broadcast(spark, _smoothed_log_probs(counts)),
            )
            partial_counts = sample.mapInArrow(
                e_step, "piece long, language long, count double"
            )
            piece, language, count = (
                partial_counts.groupBy("piece", "language")
                .sum("count")
                .toArrow()
                .columns
            )
            counts[:] = 0
            counts[piece.to_numpy(), language.to_numpy()] = count.to_numpy()
        return cls(
            languages,
            np.log(list(label_weights.values())),
            trie,
            broadcast(spark, _smoothed_log_probs(counts)),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its posterior probability, ``score``, to every row without a shuffle.

        Ties go to the language code that sorts first. Null texts and texts with no letters get ``und``
        with a score of 0, as do all texts if the model has no languages.
        """
        block_bytes = _BATCH_BYTES_BUDGET // max(len(self.languages), 4)
        kernel = partial(
            _predict, self.languages, self.log_priors, self.trie, self.log_probabilities
        )
        return with_struct_fields(
            docs,
            make_text_udf(kernel, "lang_pred string, score double", block_bytes)(
                text_or_empty()
            ),
        )


def _predict(
    languages: tuple[str, ...],
    log_priors: np.ndarray,
    trie: Broadcast,
    log_probabilities: Broadcast,
    column: pa.Array,
) -> dict:
    if not languages:
        return {
            "lang_pred": [UNDETERMINED_LANGUAGE] * len(column),
            "score": np.zeros(len(column)),
        }
    lattice, word_indices, lengths = _build_word_lattice(trie.value, column)
    word_log_likelihoods = lattice.log_likelihoods(log_probabilities.value)
    log_joint = (
        group_sums(word_log_likelihoods.take(word_indices, axis=0), lengths)
        + log_priors
    )
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    has_letter = pc.match_substring_regex(column, r"\pL")
    return {
        "lang_pred": pc.if_else(
            has_letter,
            pa.array(languages).take(log_joint.argmax(axis=1)),
            UNDETERMINED_LANGUAGE,
        ),
        "score": pc.if_else(has_letter, posterior, 0.0),
    }


def _build_word_lattice(
    trie: PieceTrie, column: pa.Array
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return a lattice of the distinct words, each occurrence's index into them, and the word count per text.

    Words are lowercased runs of letters, prefixed with a space to match the vocabulary. Pieces never span
    words, so a text's sum over segmentations is the product of the per-word sums.
    """
    texts = Texts.of(pc.utf8_lower(column))
    words = texts.words(LETTER_MASK)
    encoded = texts.spaced(words).to_arrow().dictionary_encode()
    return (
        Lattice(trie, Texts.of(encoded.dictionary)),
        encoded.indices.to_numpy(),
        words.counts,
    )


def _expected_counts(
    languages: tuple[str, ...],
    trie: Broadcast,
    log_probabilities: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_chunks(batches, 2 * MEGABYTE):
        for label in batch["label"].unique():
            language_idx = languages.index(label.as_py())
            lattice, word_indices, _ = _build_word_lattice(
                trie.value, batch["text"].filter(pc.equal(batch["label"], label))
            )
            counts = lattice.expected_counts(
                log_probabilities.value[:, language_idx].copy(),
                np.bincount(word_indices),
            )
            piece_ids = np.flatnonzero(counts)
            columns = [
                piece_ids,
                np.full(len(piece_ids), language_idx),
                counts[piece_ids].astype(float),
            ]
            yield pa.record_batch(columns, ["piece", "language", "count"])


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log probabilities per column. A language with no counts gets a uniform distribution."""
    smoothed = counts + SMOOTHING * np.maximum(counts.sum(axis=0), 1) / len(counts)
    return np.log(smoothed / smoothed.sum(axis=0))
