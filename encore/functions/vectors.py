"""Vector arithmetic on array columns.

Expressions are unrolled when the vector length is known, because Spark generates code for unrolled
expressions but interprets higher-order functions.
"""

import operator
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from encore.columns import quoted
from encore.functions.cleaning import ColumnOrName, as_column

_ELEMENTWISE_OPS = {"product": operator.mul, "sum": operator.add}


def weighted_dot(left: str, right: str, weights: Sequence[float]) -> Column:
    """Compute a weighted dot product in double precision. Null unless both vectors have a value for every weight."""
    terms = [
        f"{float(weight)!r}d * {quoted(left)}[{i}] * {quoted(right)}[{i}]"
        for i, weight in enumerate(weights)
    ]
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    # Use a higher-order function to exclude this projection from whole-stage codegen, which would put
    # all terms in one method too large for the JVM to JIT-compile and run several times slower.
    length_check = f"forall(array(array_size({quoted(left)}), array_size({quoted(right)})), n -> n >= {len(weights)})"
    return F.expr(f"if({length_check}, {terms[0] if terms else '0d'}, NULL)")


def vector_to_columns(vector: str, prefix: str, width: int) -> list[Column]:
    """Expand the first ``width`` elements into columns named ``prefix_0``, ``prefix_1`` and so on."""
    return [
        F.expr(f"double(get({quoted(vector)}, {i})) AS {quoted(f'{prefix}_{i}')}")
        for i in range(width)
    ]


def combine_vectors(operation: str, *vectors: ColumnOrName) -> Column:
    """Combine vectors into an array of doubles by element-wise 'product', element-wise 'sum' or 'concat'.

    Returns null if any vector is null. For 'product' and 'sum', mismatched lengths fail the job.
    """
    first, *others = map(as_column, vectors)
    first = first.cast("array<double>")
    if operation == "concat":
        return F.concat(first, *others)
    if operation not in _ELEMENTWISE_OPS:
        raise ValueError(
            f"unknown operation {operation!r}: choose from product, sum, concat"
        )
    combined = F.transform(
        first,
        lambda x, i: reduce(
            _ELEMENTWISE_OPS[operation], [other[i] for other in others], x
        ),
    )
    return _require_equal_widths(vectors, combined)


def fm_interaction(*vectors: ColumnOrName) -> Column:
    """Compute the factorization machine interaction (the sum of all pairwise dot products) in linear time.

    Requires at least two vectors. Returns null if any vector is null. Mismatched lengths fail the job.
    """
    if len(vectors) < 2:
        raise ValueError("an interaction needs at least two vectors")
    # Use an Arrow UDF: Spark would interpret the arithmetic per element, which is many times slower than NumPy.
    return _require_equal_widths(
        vectors, F.arrow_udf(_sum_pairwise_dots, DoubleType())(*map(as_column, vectors))
    )


def _sum_pairwise_dots(*vectors: pa.Array) -> pa.Array:
    """Compute (square of sum - sum of squares) / 2 per row. Null if any value is null or the lengths differ."""
    widths = np.array([vector.value_lengths().fill_null(-1) for vector in vectors])
    is_valid = (widths == widths[0]).all(axis=0) & (widths[0] >= 0)
    row_indices = np.repeat(np.flatnonzero(is_valid), widths[0, is_valid])
    total, sum_squares, null_mask = 0, 0, ~is_valid
    for vector in vectors:
        values = vector.filter(is_valid).flatten()
        null_mask[row_indices[values.is_null().to_numpy(zero_copy_only=False)]] = True
        values = values.to_numpy(zero_copy_only=False).astype(np.float64)
        total = total + values
        sum_squares = sum_squares + values * values
    return pa.array(
        np.bincount(row_indices, (total * total - sum_squares) / 2, len(is_valid)),
        pa.float64(),
        mask=null_mask,
    )


def _require_equal_widths(vectors: Sequence[ColumnOrName], result: Column) -> Column:
    widths = F.array(*[F.array_size(as_column(vector)) for vector in vectors])
    width_error = F.raise_error(
        F.concat(F.lit("the vectors are not equally wide: "), widths.cast("string"))
    )
    return F.when(F.array_min(widths) != F.array_max(widths), width_error).when(
        F.forall(widths, F.isnotnull), result
    )
