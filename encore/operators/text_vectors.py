"""Text embeddings as unit vectors, and dimensionality reduction with PCA."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from encore.columns import UNKNOWN_TEXT
from encore.operators.joins import join_dimensions
from encore.operators.matrices import (
    principal_axes,
    sum_matrices,
    to_matrix,
    to_vectors,
)
from encore.workspace import materialize

TEXT_EMBEDDING_DIM = 384
ENCODER_BATCH_SIZE = 256

# Matches words in any script: runs of characters other than separators, punctuation, symbols and control characters.
_WORD_PATTERN = r"[^\p{Z}\p{P}\p{S}\p{Cc}]+"

# Variance below this fraction of the vectors' squared norm is treated as floating-point noise.
_VARIANCE_FLOOR = 1e-12

# Called once per Python worker to load a model. Returns a function that maps an array of texts to a matrix.
EncoderFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]


def embed_text(
    df: DataFrame, column: str, encoder: EncoderFactory | None = None
) -> DataFrame:
    """Add ``vec``, a unit vector of ``TEXT_EMBEDDING_DIM`` floats that depends only on the text.

    The default is feature hashing of the distinct words, which needs no model and gives similar vectors
    to texts that share a name. A custom ``encoder`` runs in batches, once per distinct text.
    """
    if encoder is None:
        words = F.regexp_extract_all(F.lower(column), F.lit(_WORD_PATTERN), 0)
        # The missing-credit placeholder would make most songs look similar, so drop it unless there are no other words.
        known_words = F.array_remove(words, UNKNOWN_TEXT)
        tokenized = df.withColumn(
            "_words", F.when(F.size(known_words) > 0, known_words).otherwise(words)
        )
        hashing_tf = HashingTF(
            numFeatures=TEXT_EMBEDDING_DIM,
            binary=True,
            inputCol="_words",
            outputCol="_raw",
        )
        return _normalize_vectors(hashing_tf.transform(tokenized).drop("_words"))

    encode = predict_batch_udf(
        encoder, return_type=ArrayType(FloatType()), batch_size=ENCODER_BATCH_SIZE
    )
    texts = (
        df.select(column)
        .distinct()
        .repartition(df.sparkSession.sparkContext.defaultParallelism, column)
    )
    return join_dimensions(
        df,
        {
            column: materialize(
                _normalize_vectors(
                    texts.withColumn("_raw", array_to_vector(encode(column)))
                )
            )
        },
    )


def _normalize_vectors(df: DataFrame) -> DataFrame:
    normalized = Normalizer(inputCol="_raw", outputCol="_unit").transform(df)
    return normalized.withColumn(
        "vec", vector_to_array(F.col("_unit"), "float32")
    ).drop("_raw", "_unit")


@dataclass(frozen=True)
class Projection:
    """A fitted PCA projection: the mean vector, and one unit-length principal component per column of ``axes``.

    Unlike MLlib's PCA, it centres the input before projecting and returns 0 for components beyond the rank.
    """

    mean: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        num_components: int,
        width: int = TEXT_EMBEDDING_DIM,
    ) -> "Projection":
        """Fit the principal components from moments aggregated per partition."""

        def compute_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((width + 1, width + 1))
            for batch in batches:
                # Append a column of ones so that one matrix product gives the second moments, sums and count.
                augmented = np.column_stack(
                    [to_matrix(batch[column], width), np.ones(len(batch))]
                )
                gram += augmented.T @ augmented
            yield pa.record_batch({"moments": to_vectors(gram.reshape(1, -1))})

        gram = sum_matrices(
            df.select(column).mapInArrow(compute_moments, "moments array<double>"),
            "moments",
            width + 1,
        )
        second_moments = gram[:-1, :-1]
        sums = gram[-1, :-1]
        count = max(gram[-1, -1], 1)
        _, axes = principal_axes(
            second_moments - np.outer(sums, sums) / count,
            _VARIANCE_FLOOR * np.trace(second_moments),
        )
        return cls(
            sums / count,
            np.pad(axes, ((0, 0), (0, num_components)))[:, :num_components],
        )

    def apply(self, column: str) -> Column:
        """Project a column of non-null vectors onto the principal components, in descending order of variance."""
        mean, axes = self.mean, self.axes

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            # Unlike a BLAS product, einsum rounds identical rows identically regardless of their position in the batch.
            return to_vectors(
                np.einsum("ij,jk->ik", to_matrix(vectors, len(mean)) - mean, axes)
            )

        return project(column)
