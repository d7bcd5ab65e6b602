"""The play log joined with members and songs: raw columns, category codes and user behaviour features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import (
    ARTIST,
    CREDITS,
    MEMBER_CATEGORIES,
    PLAY_KEY,
    SONG,
    SOURCES,
    USER,
)
from encore.operators.aggregates import conditional_prob
from encore.operators.cleaning import select_with_schema
from encore.operators.joins import join_dimensions
from encore.operators.ordering import with_row_index
from encore.plans.star import Star
from encore.sources.tables import Tables
from encore.workspace import materialize

CATEGORY_COLUMNS = (
    USER,
    SONG,
    *SOURCES,
    *MEMBER_CATEGORIES,
    "language",
    *CREDITS,
    "genre_ids",
)
CATEGORY_SCHEMA = """
    is_train int, row_id bigint, msno bigint, song_id bigint, source_system_tab int, source_screen_name int,
    source_type int, city int, gender int, registered_via int, language int,
    artist_name bigint, composer bigint, lyricist bigint, genre_ids bigint
"""


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the member and song columns onto all labelled and unlabelled plays."""
    tables = Tables(spark, data_dir)
    members = tables["members"]
    songs = tables["songs"]
    columns = dict.fromkeys([*tables.plays.columns, *members.columns, *songs.columns])
    return join_dimensions(tables.plays, {USER: members, SONG: songs}).selectExpr(
        *columns
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the 13 categorical columns of every play in each column's sort order, with -1 for missing values."""
    star = Star.of(Tables(spark, data_dir))
    return select_with_schema(
        star.coded(star.fit_dictionary(CATEGORY_COLUMNS), CATEGORY_COLUMNS),
        CATEGORY_SCHEMA,
    )


def user_value_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional probability of each play's source, artist and language given its user, ignoring nulls."""
    tables = Tables(spark, data_dir)
    columns = [*SOURCES, ARTIST, "language"]
    songs = tables["songs"].select(SONG, ARTIST, "language")
    plays = materialize(
        join_dimensions(tables.plays, {SONG: songs}).select(*PLAY_KEY, USER, *columns)
    )
    return conditional_prob(plays, USER, columns).select(
        *PLAY_KEY, *[f"{USER}_{column}_prob" for column in columns]
    )


def listening_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays with a 0-based row index, ordered by user and then by time."""
    plays = Tables(spark, data_dir).plays.select(USER, *PLAY_KEY, SONG)
    return with_row_index(
        plays, [USER, F.desc("is_train"), "row_id"], "line_no"
    ).select("line_no", *plays.columns)
