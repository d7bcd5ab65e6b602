"""Latent factors from user-song and user-artist play counts."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import ARTIST, NAN_TEXT, PLAY_KEY, SONG, USER
from encore.functions.songs import first_credit
from encore.functions.vectors import vector_to_columns
from encore.models.fitted import ArtifactStore
from encore.operators.aggregates import interaction_matrix
from encore.operators.factorization import (
    MAX_PASSES,
    SVDFactors,
    numbered_ids,
    svd_factors,
)
from encore.operators.joins import affinity, distinct_keys, join_dimensions, short_key
from encore.plans.preprocessing.counts import ARTIST_RANK, SONG_RANK
from encore.session import run_in_parallel
from encore.sources.tables import Tables
from encore.workspace import ScratchTable, materialize

AFFINITY_COLUMN = "song_embeddings_dot"

# SVD rank for the ranking model, and the number of leading user components it keeps.
PROJECTION_RANK = 50
PROJECTION_TOP_COMPONENTS = 20

# Dimension of the stored user and song embeddings, and the number of leading user components to output.
STORED_VECTOR_DIM = 64
STORED_TOP_COMPONENTS = 5


def fit_song_factors(
    plays: DataFrame,
    rank: int,
    max_passes: int = MAX_PASSES,
    played: Sequence[DataFrame] = (),
) -> SVDFactors:
    """Factorize the user-song play count matrix.

    ``played`` optionally provides tables of exactly the users and songs in ``plays``, to avoid recomputing them.
    """
    id_sources = zip(played or (plays, plays), (USER, SONG))
    ids = run_in_parallel(
        plays.sparkSession, *[partial(numbered_ids, df, key) for df, key in id_sources]
    )
    return _factorize_play_counts(
        _encode_keys_as_indices(plays, dict(zip((USER, SONG), ids))),
        ids,
        rank,
        max_passes,
    )


def projection_vectors(
    plays: DataFrame,
    rank: int,
    artifacts: ArtifactStore,
    played: Sequence[DataFrame] = (),
) -> Sequence[DataFrame]:
    """Return user factors scaled by the singular values, and song factors, whose dot product is the affinity."""
    return artifacts.tables(
        "projection_vectors",
        lambda: fit_song_factors(plays, rank, played=played).tables(
            rank, scale_rows=True
        ),
    )


def interaction_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero entries of the user-song and user-artist play count matrices."""
    tables = Tables(spark, data_dir)
    song_counts = interaction_matrix(tables.plays, USER, SONG)
    with_artist = join_dimensions(
        song_counts, {SONG: _get_song_artists(tables)}, source=tables.plays
    )
    artist_counts = interaction_matrix(with_artist, USER, ARTIST, weight="n_plays")
    entries = song_counts.selectExpr("'song'", "*").union(
        artist_counts.selectExpr("'artist'", "*")
    )
    return entries.toDF("matrix_name", USER, "item", "n_plays")


def user_song_factors(
    spark: SparkSession,
    data_dir: str,
    rank: int = SONG_RANK,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return the unscaled singular vectors for every user and song, plus one row of singular values."""
    factors = fit_song_factors(Tables(spark, data_dir).plays, rank, max_passes)
    user_vectors, song_vectors = factors.tables()
    return _stack_factors(spark, factors, {"user": user_vectors, "song": song_vectors})


def user_artist_factors(
    spark: SparkSession,
    data_dir: str,
    rank: int = ARTIST_RANK,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Return the unscaled singular vectors for every user and artist, plus one row of singular values.

    Each song is also included, with its artist's vector.
    """
    tables = Tables(spark, data_dir)
    song_artists = _get_song_artists(tables)
    factors = _fit_artist_factors(
        tables.plays.select(*PLAY_KEY, USER, SONG), song_artists, rank, max_passes
    )
    user_vectors, artist_vectors = factors.tables()
    song_vectors = join_dimensions(song_artists, {ARTIST: artist_vectors}).select(
        SONG, "vec"
    )
    return _stack_factors(
        spark,
        factors,
        {"user": user_vectors, "artist": artist_vectors, "song": song_vectors},
    )


def user_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's rank-50 affinity and its user's top 20 components, scaled by the singular values."""
    plays = Tables(spark, data_dir).plays.select(*PLAY_KEY, USER, SONG)
    user_vectors, song_vectors = fit_song_factors(plays, PROJECTION_RANK).tables(
        PROJECTION_RANK, scale_rows=True
    )
    scored = affinity(
        plays, user_vectors, song_vectors, PROJECTION_RANK, AFFINITY_COLUMN
    )
    return scored.select(
        *PLAY_KEY,
        AFFINITY_COLUMN,
        F.slice("vec", 1, PROJECTION_TOP_COMPONENTS).alias("member_components"),
    )


def stored_vector_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's affinity and leading user components from stored NeuMF embeddings, without fitting."""
    tables = Tables(spark, data_dir)
    embeddings = tables["model_embeddings"].filter("model_name = 'neumf'")
    user_vectors = embeddings.filter("field_name = 'gmf_user'").selectExpr(
        f"token AS {USER}", "vec"
    )
    song_vectors = embeddings.filter("field_name = 'gmf_song'").selectExpr(
        f"token AS {SONG}", "vec"
    )
    scored = affinity(
        tables.plays.select(*PLAY_KEY, USER, SONG),
        user_vectors,
        song_vectors,
        STORED_VECTOR_DIM,
        "affinity",
    )
    return scored.select(
        *PLAY_KEY,
        "affinity",
        *vector_to_columns("vec", "member_component", STORED_TOP_COMPONENTS),
    )


def _fit_artist_factors(
    plays: DataFrame, song_artists: DataFrame, rank: int, max_passes: int
) -> SVDFactors:
    """Factorize the user-artist play count matrix. Plays with a null song are counted under a null artist."""
    artists = song_artists.select(ARTIST).union(
        plays.select(SONG).filter(F.isnull(SONG))
    )
    ids = run_in_parallel(
        plays.sparkSession,
        partial(numbered_ids, plays, USER),
        partial(numbered_ids, artists, ARTIST),
    )
    artist_index_by_song = materialize(
        join_dimensions(song_artists, {ARTIST: ids[1].toDF(ARTIST, "position")}).select(
            SONG, "position"
        )
    )
    return _factorize_play_counts(
        _encode_keys_as_indices(plays, {USER: ids[0], SONG: artist_index_by_song}).toDF(
            USER, ARTIST
        ),
        ids,
        rank,
        max_passes,
    )


def _encode_keys_as_indices(
    plays: DataFrame, index_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace each play's keys with indices from materialized (id, position) tables that cover all the ids.

    String keys are converted to short keys first, so the plays are never shuffled with string columns.
    """
    lookups = {key: table.toDF(key, f"_{key}") for key, table in index_tables.items()}
    string_keys = [
        key for key, dtype in plays.dtypes if key in lookups and dtype == "string"
    ]
    short_key_exprs = run_in_parallel(
        plays.sparkSession,
        *[partial(short_key, lookups[key], key) for key in string_keys],
    )
    for key, key_expr in zip(string_keys, short_key_exprs):
        plays, lookups[key] = plays.withColumn(key, key_expr), lookups[key].withColumn(
            key, key_expr
        )
    # A null id never matches in a join, but it sorts first, so its index is 0.
    return join_dimensions(plays, lookups).selectExpr(
        *[f"coalesce(_{key}, 0) AS {key}" for key in lookups]
    )


def _factorize_play_counts(
    plays: DataFrame, ids: Sequence[DataFrame], rank: int, max_passes: int
) -> SVDFactors:
    """Factorize the (user, item) play counts, then discard the count table, which has about as many rows as the log."""
    play_counts = ScratchTable(interaction_matrix(plays, *plays.columns))
    factors = svd_factors(play_counts.rows, rank, max_passes=max_passes, ids=ids)
    play_counts.discard()
    return factors


def _get_song_artists(tables: Tables) -> DataFrame:
    """Return each played song's first artist. Uncatalogued songs default to the played artist that sorts first."""
    catalog = tables["songs"].select(SONG, first_credit(ARTIST).alias(ARTIST))
    songs = materialize(distinct_keys(tables.plays, SONG).join(catalog, SONG, "left"))
    return songs.fillna(
        {ARTIST: songs.select(F.coalesce(F.min(ARTIST), F.lit(NAN_TEXT))).first()[0]}
    )


def _stack_factors(
    spark: SparkSession, factors: SVDFactors, sides: dict[str, DataFrame]
) -> DataFrame:
    sigma_literals = ", ".join(f"{value}d" for value in factors.sigma)
    result = spark.sql(
        f"SELECT 'sigma' AS side, 'sigma' AS entity_key, CAST(array({sigma_literals}) AS array<double>) AS vec"
    )
    for side, vectors in sides.items():
        result = result.union(vectors.selectExpr(repr(side), "*"))
    return result
