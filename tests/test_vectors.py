"""Test operations on arbitrary vector columns."""

import pytest
from pyspark.errors import PySparkException

from encore.functions.vectors import combine_vectors, fm_interaction


@pytest.fixture
def vectors(spark):
    return spark.sql(
        "SELECT array(1f, -2f) AS a, array(3d, 4d) AS b, array(0, 5) AS c, array(1d) AS short,"
        " CAST(NULL AS array<double>) AS none"
    )


def test_combine_vectors_product_sum_and_concat(vectors):
    columns = [
        combine_vectors(operation, "a", "b", "c") for operation in ("product", "sum")
    ]
    columns += [
        combine_vectors("concat", "a", "short"),
        combine_vectors("sum", "a", "none"),
    ]
    assert vectors.select(*columns).first() == ([0, -40], [4, 7], [1, -2, 1], None)


def test_fm_interaction_sums_pairwise_dot_products(vectors):
    columns = [fm_interaction(*names) for names in ("ab", "abc", "cba", ["a", "none"])]
    assert vectors.select(*columns).first() == (-5, -5 - 10 + 20, 5, None)


def test_mismatched_vector_lengths_are_rejected(vectors):
    combined = combine_vectors("sum", "a", "short"), combine_vectors(
        "product", "short", "a"
    )
    for column in (*combined, fm_interaction("a", "short")):
        with pytest.raises(PySparkException, match="not equally wide"):
            vectors.select(column).collect()


def test_fm_interaction_handles_mixed_vector_lengths_in_one_batch(spark, capsys):
    rows = [
        ([1.0, 2.0], [3.0, 4.0]),
        (None, [1.0]),
        ([], []),
        ([1.0, None], [1.0, 1.0]),
        ([5.0], [6.0]),
    ]
    terms_df = (
        spark.createDataFrame(rows, "a array<float>, b array<double>")
        .coalesce(1)
        .select(fm_interaction("a", "b"))
    )
    assert [term for (term,) in terms_df.collect()] == [11, None, 0, None, 30]
    terms_df.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out
