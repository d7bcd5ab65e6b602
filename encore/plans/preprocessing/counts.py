"""Stage two: popularity counts, listening profiles, ISRC features and latent factors."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import ARTIST, SONG, SOURCES, USER
from encore.functions.cleaning import log_scale, missing_flag, nullify_outliers
from encore.functions.songs import parse_isrc
from encore.functions.vectors import vector_to_columns
from encore.models.fitted import ArtifactStore
from encore.operators.aggregates import (
    add_attribute_counts,
    context_profile,
    interaction_matrix,
    profile_values,
)
from encore.operators.cleaning import log_scale_columns
from encore.operators.factorization import cell_dot_products, svd_factors
from encore.operators.joins import Lookup, join_dimensions, join_lookups
from encore.plans.preprocessing.ids import IDS_STAGE
from encore.plans.preprocessing.stage import TableBuilders, Stage, StageFolders
from encore.plans.star import count_plays_by_key
from encore.session import run_in_parallel, create_small_df
from encore.workspace import materialize

SONG_RANK = 48
ARTIST_RANK = 16

# Artist code used in the user-artist matrix for songs missing from the catalog.
DEFAULT_ARTIST_CODE = 0

# Maps each attribute to its (song count, play count) column names.
POPULARITY_COUNT_COLUMNS = {
    ARTIST: ("artist_song_cnt", "artist_rec_cnt"),
    "composer": ("composer_song_cnt", "composer_rec_cnt"),
    "lyricist": ("lyricist_song_cnt", "lyricist_rec_cnt"),
    "first_genre_id": ("first_genre_id_song_cnt", "genre_rec_cnt"),
}
ISRC_COUNT_COLUMNS = {
    part: (f"{part}_song_cnt", f"{part}_rec_cnt") for part in ("cc", "xxx", "yy")
}

# Counts that the models use unscaled. All other counts are log-scaled.
UNSCALED_COUNT_COLUMNS = ("first_genre_id_song_cnt",)


def add_popularity(songs: DataFrame) -> DataFrame:
    """Add song and play counts for each song's artist, composer, lyricist and first genre."""
    with_counts = add_attribute_counts(
        songs, "n_plays", POPULARITY_COUNT_COLUMNS
    ).withColumn("song_id_rec_cnt", F.col("n_plays"))
    columns_to_scale = [
        name
        for names in POPULARITY_COUNT_COLUMNS.values()
        for name in names
        if name not in UNSCALED_COUNT_COLUMNS
    ]
    return log_scale_columns(with_counts, ["song_length", *columns_to_scale])


def build_isrc_features(
    songs: DataFrame, extra_info: DataFrame, artifacts: ArtifactStore
) -> DataFrame:
    """Return the encoded ISRC parts and their song and play counts for each (song_id, n_plays) row.

    If a song has several ISRCs, the smallest is used.
    """
    isrcs = extra_info.groupBy(SONG).agg(F.min("isrc").alias("isrc"))
    isrc_parts = [
        part.alias(name) for part, name in zip(parse_isrc("isrc"), ISRC_COUNT_COLUMNS)
    ]
    isrc_missing = missing_flag("isrc").alias("isrc_missing")
    songs = materialize(
        songs.join(isrcs, SONG, "left").select(
            SONG, "n_plays", *isrc_parts, isrc_missing
        )
    )
    with_counts = add_attribute_counts(songs, "n_plays", ISRC_COUNT_COLUMNS).drop(
        "n_plays"
    )
    log_scaled = log_scale_columns(
        with_counts, [name for names in ISRC_COUNT_COLUMNS.values() for name in names]
    )
    return artifacts.dictionary("recording_codes", songs.select("cc", "xxx")).encode(
        log_scaled, ["cc", "xxx"]
    )


class _Taste(NamedTuple):
    """An SVD result: singular values, and user and item factor tables with distinct vector column names."""

    sigma: np.ndarray
    users: DataFrame
    items: DataFrame

    @classmethod
    def of(
        cls,
        artifacts: ArtifactStore,
        build_matrix: Callable[[], DataFrame],
        rank: int,
        user_vector_col: str,
        item_vector_col: str,
    ) -> "_Taste":
        """Fit or load the factors of a play count matrix, with the vectors zero-padded to ``rank``."""

        def fit() -> list[DataFrame]:
            factors = svd_factors(build_matrix(), rank)
            return [
                create_small_df(
                    artifacts.spark, [[factors.sigma]], "sigma array<double>"
                ),
                *factors.tables(rank),
            ]

        sigma, users, items = artifacts.tables(f"{item_vector_col}s", fit)
        users = users.withColumnRenamed("vec", user_vector_col)
        items = items.withColumnRenamed("vec", item_vector_col)
        return cls(np.array(sigma.first()[0]), users, items)


def _get_table_builders(folders: StageFolders) -> TableBuilders:
    plays = folders.read(IDS_STAGE, "plays")
    members = (
        folders.read(IDS_STAGE, "members")
        .drop(USER)
        .withColumnRenamed("msno_code", USER)
    )
    songs, extra_info = (
        folders.read(IDS_STAGE, name).drop(SONG).withColumnRenamed("song_code", SONG)
        for name in ("songs", "song_extra_info")
    )
    play_counts, songs = run_in_parallel(
        folders.spark,
        lambda: materialize(interaction_matrix(plays, USER, SONG)),
        lambda: materialize(count_plays_by_key(plays, SONG, songs).drop("n_train")),
    )
    song_artists = songs.select(SONG, ARTIST).fillna({ARTIST: DEFAULT_ARTIST_CODE})

    def build_artist_matrix() -> DataFrame:
        return materialize(
            interaction_matrix(
                join_dimensions(play_counts, {SONG: song_artists}),
                USER,
                ARTIST,
                "n_plays",
            )
        )

    def build_user_profiles() -> DataFrame:
        source_values = artifacts.value(
            "profile_values", lambda: profile_values(plays, SOURCES)
        )
        return context_profile(plays, USER, SOURCES, source_values)[0]

    artifacts = folders.fitted
    song_svd, artist_svd, isrc_features, profiles = run_in_parallel(
        folders.spark,
        lambda: _Taste.of(
            artifacts,
            lambda: play_counts,
            SONG_RANK,
            "member_component",
            "song_component",
        ),
        lambda: _Taste.of(
            artifacts,
            build_artist_matrix,
            ARTIST_RANK,
            "member_artist_component",
            "artist_component",
        ),
        lambda: build_isrc_features(songs, extra_info, artifacts),
        build_user_profiles,
    )
    return {
        "plays": lambda: _join_affinities(
            plays, _compute_affinities(play_counts, song_artists, song_svd, artist_svd)
        ),
        "members": lambda: _build_member_features(
            members.join(count_plays_by_key(plays, USER), USER),
            profiles,
            song_svd,
            artist_svd,
        ),
        "songs": lambda: _build_song_features(
            songs, isrc_features, song_svd, artist_svd
        ),
    }


def _join_affinities(plays: DataFrame, affinities: DataFrame) -> DataFrame:
    return join_lookups(plays, Lookup(affinities, [USER, SONG])).select(
        *plays.columns, *affinities.drop(USER, SONG).columns
    )


def _compute_affinities(
    play_counts: DataFrame,
    song_artists: DataFrame,
    song_svd: _Taste,
    artist_svd: _Taste,
) -> DataFrame:
    """Compute the song and artist affinities once per user-song pair, to avoid shuffling vectors with the plays."""
    # Key the artist vectors by song so that both dot products use the same user-song pairs.
    artist_vectors = join_dimensions(song_artists, {ARTIST: artist_svd.items}).drop(
        ARTIST
    )
    dot_product_inputs = {
        "song_embeddings_dot": (song_svd.users, song_svd.items, song_svd.sigma),
        "artist_embeddings_dot": (artist_svd.users, artist_vectors, artist_svd.sigma),
    }
    return materialize(cell_dot_products(play_counts, dot_product_inputs))


def _build_member_features(
    members: DataFrame, profiles: DataFrame, song_svd: _Taste, artist_svd: _Taste
) -> DataFrame:
    members = members.withColumns(
        {"msno_rec_cnt": log_scale("n_plays"), "bd": nullify_outliers("bd")}
    )
    members = members.drop("n_plays", "n_train").join(profiles, USER)
    members = members.join(song_svd.users, USER, "left").join(
        artist_svd.users, USER, "left"
    )
    return _expand_vector_columns(
        members, {"member_component": SONG_RANK, "member_artist_component": ARTIST_RANK}
    )


def _build_song_features(
    songs: DataFrame, isrc_features: DataFrame, song_svd: _Taste, artist_svd: _Taste
) -> DataFrame:
    features = add_popularity(
        songs.withColumn("song_id_missing", missing_flag("song_length"))
    )
    features = join_dimensions(features, {ARTIST: artist_svd.items}, source=songs)
    features = features.join(isrc_features, SONG).join(song_svd.items, SONG, "left")
    return _expand_vector_columns(
        features, {"song_component": SONG_RANK, "artist_component": ARTIST_RANK}
    ).drop("n_plays")


def _expand_vector_columns(df: DataFrame, vector_dims: dict[str, int]) -> DataFrame:
    components = [
        component
        for name, dim in vector_dims.items()
        for component in vector_to_columns(name, name, dim)
    ]
    return df.select("*", *components).drop(*vector_dims)


COUNTS_STAGE = Stage("counts", ("plays", "members", "songs"), _get_table_builders)
