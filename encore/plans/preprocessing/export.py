"""Stage five: export the six model-ready tables as CSV with headers, which any trainer can read.

Tree models handle missing values but neural networks do not, so each dimension table has a variant for each.
"""

from pyspark.sql import DataFrame, SparkSession

from encore.columns import ARTIST, CREDITS, GENRE_SLOTS, LABEL, SEQ, SONG, SOURCES, USER
from encore.functions.cleaning import missing_flag
from encore.models.fitted import ArtifactStore
from encore.operators.cleaning import (
    fill_mean,
    fill_min,
    fill_new_code,
    next_unused_code,
)
from encore.operators.log import split_train_test, union_train_test
from encore.plans.preprocessing.counts import ARTIST_RANK
from encore.plans.preprocessing.sequence import SEQUENCE_STAGE
from encore.plans.preprocessing.stage import (
    MissingStageError,
    TableBuilders,
    Stage,
    StageFolders,
)
from encore.plans.preprocessing.temporal import TEMPORAL_STAGE
from encore.sources.csv import read_exported_csv, write_csv
from encore.workspace import exists

PLAY_TABLES = ("train", "test")
PLAY_DECIMALS = 6

# Columns that are null for uncatalogued songs: category codes, and numeric columns that can be mean-imputed.
SONG_CATEGORICAL_COLUMNS = ("composer", "lyricist", "language", *GENRE_SLOTS)
SONG_NUMERIC_COLUMNS = (
    "genre_id_cnt",
    "artist_cnt",
    "composer_cnt",
    "lyricist_cnt",
    "is_featured",
    "song_timestamp_std",
    *(f"artist_component_{i}" for i in range(ARTIST_RANK)),
)

# The columns of each table that are read back as integers. All others are read as doubles.
_PLAY_CODE_TYPES = dict.fromkeys((SEQ, USER, SONG, *SOURCES), "bigint")
_SONG_CODE_TYPES = dict.fromkeys((SONG, *CREDITS, *SONG_CATEGORICAL_COLUMNS), "bigint")
_INTEGER_COLUMN_TYPES = {
    "train": {"row_no": "bigint", **_PLAY_CODE_TYPES, LABEL: "int"},
    "test": {"id": "bigint", **_PLAY_CODE_TYPES},
    "members_trees": {USER: "bigint"},
    "members_networks": {USER: "bigint"},
    "songs_trees": _SONG_CODE_TYPES,
    "songs_networks": _SONG_CODE_TYPES,
}


def impute_members_for_nn(members: DataFrame) -> DataFrame:
    """Flag and mean-impute missing ages, and give single-play members the minimum timestamp standard deviation."""
    members = members.withColumn("bd_missing", missing_flag("bd"))
    return fill_min(fill_mean(members, ["bd"], default=None), "msno_timestamp_std")


def impute_songs_for_trees(songs: DataFrame, artifacts: ArtifactStore) -> DataFrame:
    """Fill the missing category codes of uncatalogued songs with 0, except the artist, which gets a new code."""
    unknown_artist_code = artifacts.value(
        "artist_fill", lambda: next_unused_code(songs, ARTIST)
    )
    return fill_new_code(
        songs.fillna(0, list(SONG_CATEGORICAL_COLUMNS)), ARTIST, unknown_artist_code
    )


def impute_songs_for_nn(songs: DataFrame) -> DataFrame:
    """Mean-impute the numeric columns, leaving missing category codes null."""
    return fill_mean(songs, SONG_NUMERIC_COLUMNS)


def read_exported(spark: SparkSession, export_dir: str, table: str) -> DataFrame:
    """Read one of the six exported tables, or raise ``MissingStageError`` naming the stage to run first."""
    path = f"{export_dir}/{table}"
    if not exists(spark, path):
        raise MissingStageError(EXPORT_STAGE.name, path)
    return read_exported_csv(spark, path, _INTEGER_COLUMN_TYPES[table], others="double")


def read_exported_plays(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read and union the exported train and test tables."""
    return union_train_test(
        *[read_exported(spark, export_dir, table) for table in PLAY_TABLES]
    )


def _get_table_builders(folders: StageFolders) -> TableBuilders:
    return {
        "train": lambda: split_train_test(folders.read(SEQUENCE_STAGE, "plays"))[0],
        "test": lambda: split_train_test(folders.read(SEQUENCE_STAGE, "plays"))[1],
        "members_trees": lambda: folders.read(TEMPORAL_STAGE, "members"),
        "members_networks": lambda: impute_members_for_nn(
            folders.read(TEMPORAL_STAGE, "members")
        ),
        "songs_trees": lambda: impute_songs_for_trees(
            folders.read(TEMPORAL_STAGE, "songs"), folders.fitted
        ),
        "songs_networks": lambda: impute_songs_for_nn(
            folders.read(TEMPORAL_STAGE, "songs")
        ),
    }


def _write_export_table(name: str, table: DataFrame, path: str) -> None:
    write_csv(table, path, decimals=PLAY_DECIMALS if name in PLAY_TABLES else None)


EXPORT_STAGE = Stage(
    "export",
    tuple(_INTEGER_COLUMN_TYPES),
    _get_table_builders,
    _write_export_table,
    is_final=True,
)
