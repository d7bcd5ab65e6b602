"""Test distributed matrix factorisation and text embeddings against NumPy."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext

from encore.operators import factorization
from encore.plans.factors import taste, text
from encore.session import create_small_df
from tests.brute_force import low_rank_cells, read, read_log


def to_matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), float)


def assert_singular_triples(matrix, u, sigma, v, rank):
    rank = min(rank, np.linalg.matrix_rank(matrix))
    np.testing.assert_allclose(
        sigma, np.linalg.svd(matrix, compute_uv=False)[:rank], rtol=0.01
    )
    for left, right, oriented_matrix in ((u, v, matrix), (v, u, matrix.T)):
        np.testing.assert_allclose(left.T @ left, np.eye(rank), atol=1e-6)
        assert (
            np.linalg.norm(oriented_matrix @ right - left * sigma, axis=0)
            <= 0.05 * sigma
        ).all()


def relative_error(actual, expected) -> float:
    return np.abs(actual - expected).mean() / np.abs(expected).mean()


def make_skewed_matrix() -> np.ndarray:
    """Build a sparse matrix with one dense row, one dense column and one entry larger than all others combined."""
    matrix = np.random.default_rng(0).poisson(0.004, (400, 500)).astype(float)
    matrix[0], matrix[:, 0], matrix[0, 0] = 1, 2, 100_000
    return matrix


EDGE_CASE_MATRICES = {
    "hot": make_skewed_matrix(),
    "rank one": np.outer([1, 2, 3], [4, 5]),
    "flat": np.eye(9),
    "cell": np.array([[7]]),
}


@pytest.mark.parametrize("matrix", EDGE_CASE_MATRICES.values(), ids=EDGE_CASE_MATRICES)
def test_svd_handles_edge_case_matrices(spark, monkeypatch, matrix):
    monkeypatch.setattr(factorization, "LARGEST_BLOCK", 300)
    entries = [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    factors = factorization.svd_factors(
        create_small_df(spark, entries, "i bigint, j bigint, value double"), 5
    )
    u, v = (
        np.array([row.vec for row in sorted(df.collect())]) for df in factors.tables()
    )
    assert_singular_triples(matrix, u, factors.sigma, v, 5)


def low_rank_matrix(rank: int) -> np.ndarray:
    rng = np.random.default_rng(rank)
    return rng.pareto(3, (60, rank)) @ rng.pareto(3, (rank, 70))


@pytest.mark.parametrize(
    "matrix",
    [make_skewed_matrix(), *map(low_rank_matrix, (3, 9, 60))],
    ids=["hot", "3", "9", "60"],
)
def test_quantisation_preserves_accuracy_and_rank(spark, monkeypatch, matrix):
    monkeypatch.setattr(factorization, "MOST_UNROUNDED_IDS", 0)
    monkeypatch.setattr(factorization, "LARGEST_BLOCK", 1_100)
    entries = [(int(i), int(j), float(matrix[i, j])) for i, j in zip(*matrix.nonzero())]
    factors = factorization.svd_factors(
        create_small_df(spark, entries, "i bigint, j bigint, value double"), 5
    )
    u, v = (
        np.array([row.vec for row in sorted(df.collect())]) for df in factors.tables()
    )
    assert_singular_triples(matrix, u, factors.sigma, v, 5)


def test_large_matrix_vectors_use_about_two_bytes_per_element(spark):
    entries_df = spark.range(36_000).selectExpr(
        "id div 3 AS i", "if(id % 3 = 0, 0, 1 + id % 97) AS j", "1d AS value"
    )
    vector_blocks = factorization.svd_factors(entries_df, 1)._rows.stored.collect()
    assert (
        sum(len(strip) for block in vector_blocks for strip in block.strips)
        < 2.2 * 12_000 * 18
    )


def test_factors_are_independent_of_block_layout(spark, monkeypatch):
    matrix = np.random.default_rng(1).poisson(0.3, (41, 53)) + np.outer(
        np.arange(41) % 5, np.arange(53) % 3
    )
    # The first row has a null ID.
    entries = [
        (f"r{i:02}" if i else None, f"c{j:02}", float(matrix[i, j]))
        for i, j in zip(*matrix.nonzero())
    ]
    entries = create_small_df(spark, entries, "i string, j string, value double")

    def compute_factors() -> list[np.ndarray]:
        factors = factorization.svd_factors(entries, 2)
        u, v = (
            sorted(df.collect(), key=lambda row: row[0] or "")
            for df in factors.tables()
        )
        return [
            np.array([row.vec for row in u]),
            factors.sigma,
            np.array([row.vec for row in v]),
        ]

    baseline_factors = compute_factors()
    assert_singular_triples(matrix, *baseline_factors, 2)
    for name, value in {
        "LARGEST_BAND": 25,
        "IDS_PER_SHEET": 8,
        "STRIP_WIDTH": 3,
    }.items():
        monkeypatch.setattr(factorization, name, value)
    for actual, expected in zip(compute_factors(), baseline_factors):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_vector_replication_does_not_grow_with_matrix_size(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    small, large = (
        factorization._TiledMatrix(
            spark.range(num_entries).selectExpr("id % 997", "id % 1009", "1d")
        )
        for num_entries in (30_000, 10**6)
    )
    assert small.count == large.count == 2


@pytest.mark.parametrize(("unrounded", "error"), [(100, 1e-12), (0, 1e-5)])
def test_dot_products_avoid_join_and_are_null_for_missing_vectors(
    spark, monkeypatch, capsys, unrounded, error
):
    monkeypatch.setattr(factorization, "LARGEST_BAND", 4)
    monkeypatch.setattr(factorization, "MOST_UNROUNDED_IDS", unrounded)
    rng = np.random.default_rng(2)
    u = rng.normal(size=(6, 20))
    v = rng.normal(size=(12, 20))
    weights = rng.random(18)
    factor_dfs = [
        create_small_df(
            spark, list(enumerate(factor.tolist())), "code bigint, vec array<double>"
        )
        for factor in (u, v)
    ]
    pairs = [(i, j) for i in range(7) for j in range(9) if i % 2 or j % 3]
    pairs_df = create_small_df(spark, [*pairs, (None, 1)], "i bigint, j bigint")
    result_df = factorization.cell_dot_products(
        pairs_df, {"long": (*factor_dfs, weights), "short": (*factor_dfs, weights[:2])}
    )
    result_df.explain()
    assert "Join" not in capsys.readouterr().out
    rows = sorted(result_df.collect())
    assert [row[:2] for row in rows] == pairs
    for i, j, *values in rows:
        expected = [
            (u[i] * v[j])[:width] @ weights[:width] if i < len(u) else None
            for width in (18, 2)
        ]
        assert values == pytest.approx(expected, abs=error)


def test_intermediate_count_files_are_deleted_after_factorisation(spark, monkeypatch):
    monkeypatch.setattr(
        taste, "svd_factors", lambda counts_df, *_, **__: counts_df.inputFiles()
    )
    files = taste.fit_song_factors(
        spark.range(20).selectExpr("id % 3 AS msno", "id % 4 AS song_id"), 2
    )
    assert files and not any(Path(urlparse(file).path).exists() for file in files)


@pytest.fixture
def counted_types(monkeypatch) -> set[str]:
    """Record the column types of every count DataFrame passed to `svd_factors`."""
    types = set()

    def svd_factors_spy(counts_df, *args, **kwargs):
        types.update(dtype for _, dtype in counts_df.dtypes)
        return factorization.svd_factors(counts_df, *args, **kwargs)

    monkeypatch.setattr(taste, "svd_factors", svd_factors_spy)
    return types


def test_counting_plays_by_integer_index_gives_same_factors(spark, counted_types):
    plays_df = spark.range(200).selectExpr(
        "'u' || nullif(id % 4, 2) AS msno", "'s' || pmod(hash(id), 6) AS song_id"
    )
    actual = taste.fit_song_factors(plays_df, 2)
    expected = factorization.svd_factors(plays_df.groupBy(*plays_df.columns).count(), 2)
    assert counted_types == {"bigint"}
    for actual_df, expected_df in zip(actual.tables(), expected.tables()):
        assert dict(actual_df.collect()) == {
            key: pytest.approx(vec) for key, vec in expected_df.collect()
        }


def test_user_song_factors(spark, medium_dir):
    vectors = (
        taste.user_song_factors(spark, medium_dir)
        .toPandas()
        .set_index(["side", "entity_key"])
        .vec
    )
    log = read_log(medium_dir)
    counts = pd.crosstab(log.msno, log.song_id)
    assert len(vectors) == sum(counts.shape) + 1
    u = to_matrix(vectors["user"][counts.index])
    v = to_matrix(vectors["song"][counts.columns])
    assert_singular_triples(
        counts.to_numpy(float), u, to_matrix(vectors["sigma"])[0], v, 48
    )


def test_user_projection_is_scaled_by_singular_values(spark, small_dir):
    log = read_log(small_dir).merge(
        taste.user_projection(spark, small_dir).toPandas(), how="left", validate="1:1"
    )
    assert (
        relative_error(
            log.song_embeddings_dot.to_numpy(), low_rank_cells(log, "song_id", 50)
        )
        < 0.01
    )
    components = to_matrix(log.drop_duplicates("msno").member_components)
    sigma = np.linalg.svd(
        pd.crosstab(log.msno, log.song_id).to_numpy(float), compute_uv=False
    )[:20]
    np.testing.assert_allclose(
        components.T @ components / np.outer(sigma, sigma), np.eye(20), atol=1e-3
    )


def test_same_artist_embeddings_are_similar_in_any_writing_system(spark, medium_dir):
    embeddings = text.embed_song_texts(spark, medium_dir).toPandas()
    assert sorted(embeddings.song_id) == sorted(read_log(medium_dir).song_id.unique())
    np.testing.assert_allclose(
        np.linalg.norm(to_matrix(embeddings.vec), axis=1), 1, atol=1e-6
    )
    assert (
        embeddings.assign(vec=embeddings.vec.map(tuple))
        .groupby("text_feat")
        .vec.nunique()
        .max()
        == 1
    )

    songs = (
        embeddings.merge(read(medium_dir, "songs"))
        .dropna(subset="artist_name")
        .drop_duplicates("text_feat")
    )
    for group in (songs, songs[~songs.artist_name.str.contains("[A-Za-z]")]):
        pairs = np.triu_indices(len(group), 1)
        cosines = (to_matrix(group.vec) @ to_matrix(group.vec).T)[pairs]
        is_same_artist = np.equal.outer(
            group.artist_name.to_numpy(), group.artist_name.to_numpy()
        )[pairs]
        assert cosines[is_same_artist].mean() > cosines[~is_same_artist].mean() + 0.1
