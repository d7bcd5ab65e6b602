"""Conversion of dense matrices between Arrow and NumPy, and distributed matrix sums."""

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.skew import partial_merge_key


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow column of non-null, equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def sum_matrices(df: DataFrame, column: str, size: int) -> np.ndarray:
    """Sum a column of flattened ``size`` by ``size`` matrices. Only the result is collected to the driver."""
    matrices = df.filter(F.isnotnull(column)).select(
        partial_merge_key(), array_to_vector(F.col(column)).alias("matrix")
    )
    sum_expr = Summarizer.sum(F.col("matrix")).alias("matrix")
    sums = (
        matrices.groupBy("_merge_group")
        .agg(sum_expr)
        .groupBy(F.lit("all"))
        .agg(sum_expr)
        .collect()
    )
    return (
        sums[0].matrix.toArray().reshape(size, size) if sums else np.zeros((size, size))
    )


def principal_axes(
    symmetric_matrix: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues above ``threshold`` in descending order, and their eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is made positive, so signs are deterministic across runs.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    indices = np.flatnonzero(eigenvalues > threshold)[::-1]
    eigenvectors = eigenvectors[:, indices]
    return eigenvalues[indices], eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(indices))]
    )
