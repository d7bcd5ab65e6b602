"""Test k-NN quality scores against a brute-force search of all labelled vectors and against held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from encore.llm.corpus import read_table
from encore.llm.quality import (
    NUM_NEIGHBOURS,
    QUALITY_THRESHOLD,
    LatentKnnIndex,
    QualityModel,
    latent_vectors,
)
from encore.llm.queries import is_held_out, training_labels
from encore.session import create_small_df
from tests.llm.documents import (
    collect_by_id,
    create_documents_df,
    with_ids,
    edge_case_texts,
    read_sample_documents,
)


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return QualityModel.fit(
        read_table(spark, medium_dir, "documents"),
        training_labels(spark, medium_dir, "quality"),
    )


def test_held_out_accuracy(spark, medium_dir, model):
    scored_df = model.score(
        read_table(spark, medium_dir, "documents").where(is_held_out(5, 0))
    )
    rows = scored_df.join(read_table(spark, medium_dir, "labels"), "doc_id").toPandas()
    is_correct = (rows.score >= QUALITY_THRESHOLD) == rows.quality
    assert (
        is_correct[rows.quality == 1].mean() > 0.97
        and is_correct[rows.quality == 0].mean() > 0.7
    )


def test_scores_match_brute_force_search(spark, small_dir, model):
    rows = read_sample_documents(small_dir) + with_ids(edge_case_texts(), first=1000)
    index = model.neighbourhood.value
    result = collect_by_id(model.score(create_documents_df(spark, rows)), "score")
    for doc_id, text in rows:
        cosines = (
            index.vectors @ latent_vectors(pa.array([text or ""]), index.projection)[0]
        )
        is_neighbour = cosines >= max(sorted(cosines)[-NUM_NEIGHBOURS] - 1e-9, 1e-9)
        expected = (
            np.average(index.labels[is_neighbour], weights=cosines[is_neighbour])
            if is_neighbour.any()
            else index.labels.mean()
        )
        assert result[doc_id] == (pytest.approx(expected),)


def test_vote_includes_all_tied_neighbours(model):
    text = pa.array(["the of and"])
    projection = model.neighbourhood.value.projection
    index = LatentKnnIndex(
        projection,
        latent_vectors(text, projection).repeat(4, axis=0),
        np.array([1.0, 0, 0, 0]),
    )
    assert index.vote(text, neighbours=1) == pytest.approx([0.25])


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, model):
    docs_df = create_documents_df(
        spark, [(1, "the of"), (1, "the of"), (None, "the of")]
    )
    first_score, *other_scores = (row.score for row in model.score(docs_df).collect())
    assert other_scores == pytest.approx([first_score, first_score])
    assert model.score(create_documents_df(spark, [])).collect() == []
    unlabelled_model = QualityModel.fit(
        docs_df, create_small_df(spark, [(1, None)], "doc_id long, label int")
    )
    assert [row.score for row in unlabelled_model.score(docs_df).collect()] == [1.0] * 3
