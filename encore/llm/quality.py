"""Document quality scoring by k-nearest-neighbour voting in a latent semantic (LSA) space."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from encore.llm.corpus import broadcast, text_or_empty, with_struct_fields
from encore.llm.samples import SAMPLE_PARTITIONS, SampleLimit, sample_labelled_docs
from encore.llm.texts import MEGABYTE, Texts, iter_chunks, group_indices, make_text_udf

QUALITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 10
LATENT_DIMENSIONS = 64
SAMPLE_LIMIT = SampleLimit(rows=8_000, text_bytes=64 * MEGABYTE, per_label=False)

_BLOCK_BYTES = MEGABYTE // 4
_POWER_ITERATIONS = 3

# Cosine similarities within this tolerance are treated as ties.
_EPSILON = 1e-9

# Character class by byte value: 1 = uppercase, 2 = digit, 3 = other punctuation, 4 = full stop or comma, else 0.
_BYTE_CLASS = np.select(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in (".,", punctuation, digits, ascii_uppercase)
    ],
    [4, 3, 2, 1],
)

# Word shape features: first byte class, last byte class, length bucket, and whether it repeats the previous word.
_WORD_SHAPE_DIMS = (5, 5, 6, 2)
_WORD_TERMS = 2048
_SHAPE_TERMS = int(np.prod(_WORD_SHAPE_DIMS))
_SIZE_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _SIZE_TERMS


@dataclass(frozen=True)
class LatentKnnIndex:
    """A projection from term space to the latent space, and the labelled unit vectors to search."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, column: pa.Array, neighbours: int) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by exact cosine similarity."""
        if not len(self.labels):
            return np.ones(len(column))
        similarities = latent_vectors(column, self.projection) @ self.vectors.T
        kth = max(len(self.labels) - neighbours, 0)
        min_similarity = np.maximum(
            np.partition(similarities, kth, axis=1)[:, [kth]] - _EPSILON, _EPSILON
        )
        text_idx, neighbour_idx = np.nonzero(similarities >= min_similarity)
        weights = similarities[text_idx, neighbour_idx]
        votes, total_weight = (
            np.bincount(text_idx, values, len(column))
            for values in (weights * self.labels[neighbour_idx], weights)
        )
        return np.divide(
            votes,
            total_weight,
            out=np.full(len(column), self.labels.mean()),
            where=total_weight > 0,
        )


@dataclass(frozen=True)
class QualityModel:
    """A quality scorer backed by a broadcast :class:`LatentKnnIndex`."""

    neighbourhood: Broadcast

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_limit: SampleLimit = SAMPLE_LIMIT,
        dimensions: int = LATENT_DIMENSIONS,
    ) -> "QualityModel":
        """Embed and index a sample of the documents in ``labels`` (``doc_id``, ``label``; 1 means good quality).

        The latent space is spanned by the leading singular vectors of the sample's TF-IDF matrix, computed
        by subspace iteration in Spark. The broadcast index holds at most ``sample_limit.rows`` vectors.
        """
        sample = sample_labelled_docs(docs, labels, sample_limit)
        doc_freqs = _sum_over_texts(
            sample, lambda column: (term_weights(column) > 0).sum(axis=0), (_NUM_TERMS,)
        )
        num_docs = doc_freqs[-_SIZE_TERMS:].sum()
        idf = np.log((num_docs + 2) / (doc_freqs + 1))
        basis = np.random.default_rng(0).standard_normal(
            (_NUM_TERMS, min(dimensions, int(num_docs)))
        )
        for _ in range(_POWER_ITERATIONS):
            basis, _ = np.linalg.qr(
                _sum_over_texts(sample, partial(_gram_product, idf, basis), basis.shape)
            )
        projection = idf[:, None] * basis

        def embed(column: pa.Array) -> dict:
            return {
                "vector": pa.array(
                    list(latent_vectors(column, projection)), pa.list_(pa.float64())
                )
            }

        vector_col = make_text_udf(embed, "vector array<double>", _BLOCK_BYTES)("text")[
            "vector"
        ]
        embedded = sample.select(vector_col, sample["label"].cast("int") == 1).toArrow()
        vectors = (
            embedded[0]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(embedded), basis.shape[1])
        )
        knn_index = LatentKnnIndex(
            projection, vectors, embedded[1].to_numpy().astype(float)
        )
        return cls(broadcast(docs.sparkSession, knn_index))

    def score(self, docs: DataFrame, neighbours: int = NUM_NEIGHBOURS) -> DataFrame:
        """Add a ``score`` between 0 and 1 to every row without a shuffle.

        Vectors tied with the k-th neighbour also vote. A text with no similar labelled document, which can
        happen for null or empty text, gets the fraction of positive labels. With no labels, every score is 1.
        """
        knn_index = self.neighbourhood

        def score_batch(column: pa.Array) -> dict:
            return {"score": knn_index.value.vote(column, neighbours)}

        return with_struct_fields(
            docs,
            make_text_udf(score_batch, "score double", _BLOCK_BYTES)(text_or_empty()),
        )


def term_weights(column: pa.Array) -> np.ndarray:
    """Return each text's log-scaled counts of hashed words and word shapes, plus one length-bucket term."""
    texts = Texts.of(column)
    words = texts.words()
    text_idx, word_position = group_indices(words.counts)
    hashes = texts.hashes(words.starts, words.ends)
    length_bucket = (
        np.minimum(np.frexp(words.ends - words.starts)[1], _WORD_SHAPE_DIMS[2]) - 1
    )
    is_repeat = (hashes == np.roll(hashes, 1)) & (word_position > 0)
    byte_classes = (
        _BYTE_CLASS[texts.data[words.starts]],
        _BYTE_CLASS[texts.data[words.ends - 1]],
    )
    flat_indices = [
        text_idx * _NUM_TERMS + (hashes % _WORD_TERMS).view(np.int64),
        text_idx * _NUM_TERMS
        + _WORD_TERMS
        + np.ravel_multi_index(
            (*byte_classes, length_bucket, is_repeat), _WORD_SHAPE_DIMS
        ),
        np.arange(len(column)) * _NUM_TERMS
        + _WORD_TERMS
        + _SHAPE_TERMS
        + np.frexp(words.counts)[1],
    ]
    return np.log1p(
        np.bincount(np.concatenate(flat_indices), None, len(column) * _NUM_TERMS)
    ).reshape(-1, _NUM_TERMS)


def latent_vectors(column: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return each text's L2-normalised embedding, or a zero vector if its projection is negligible."""
    return _normalize_rows(term_weights(column) @ projection)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > _EPSILON, norms, np.inf)


def _gram_product(
    rarity: np.ndarray, basis: np.ndarray, column: pa.Array
) -> np.ndarray:
    tfidf = _normalize_rows(term_weights(column) * rarity)
    return tfidf.T @ (tfidf @ basis)


def _sum_over_texts(
    sample: DataFrame, kernel: Callable[[pa.Array], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape output of ``kernel`` over all texts. A bounded number of tasks each return one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (kernel(batch["text"]) for batch in iter_chunks(batches, _BLOCK_BYTES)),
            np.zeros(shape),
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_sums = (
        sample.select("text")
        .coalesce(SAMPLE_PARTITIONS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partition_sums),
        np.zeros(shape),
    )
