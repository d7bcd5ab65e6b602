"""Stage 1: filter members and songs to those with plays, and encode values as dense integer codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import (
    ARTIST,
    CREDITS,
    GENRE_SLOTS,
    MEMBER_CATEGORIES,
    MEMBER_DATES,
    NAN_TEXT,
    SONG,
    SOURCES,
    USER,
)
from encore.functions.dates import date_to_epoch
from encore.functions.songs import (
    artist_count,
    credit_count,
    first_credit,
    is_featured,
    format_language_code,
    parse_id_list,
)
from encore.operators.cleaning import fill_text, select_with_schema
from encore.operators.encoding import Dictionary
from encore.operators.joins import distinct_keys, prune_dimension
from encore.operators.log import add_event_index
from encore.plans.preprocessing.stage import TableBuilders, Stage, StageFolders
from encore.sources.tables import RAW_TABLES, Tables

PLAY_SCHEMA = """
    is_train int, row_id bigint, seq bigint, msno bigint, song_id bigint,
    source_system_tab int, source_screen_name int, source_type int, target int
"""
MEMBER_SCHEMA = """
    msno string, msno_code bigint, city int, bd int, gender int, registered_via int,
    registration_init_time bigint, expiration_date bigint
"""
SONG_SCHEMA = """
    song_id string, song_code bigint, song_length double,
    first_genre_id int, second_genre_id int, third_genre_id int, genre_id_cnt int,
    artist_name bigint, composer bigint, lyricist bigint, language int,
    artist_cnt int, composer_cnt int, lyricist_cnt int, is_featured int
"""

# Fill value for a member's missing city, gender or registration channel.
UNKNOWN_CATEGORY = "Unknown"


def parse_song_metadata(songs: DataFrame) -> DataFrame:
    """Split genre lists into columns, and extract the count and first name from each credit column."""
    genres, genre_count = parse_id_list("genre_ids", len(GENRE_SLOTS))
    return songs.select(
        SONG,
        "song_length",
        *[genre.alias(slot) for genre, slot in zip(genres, GENRE_SLOTS)],
        genre_count.alias("genre_id_cnt"),
        *[first_credit(credit).alias(credit) for credit in CREDITS],
        format_language_code("language").alias("language"),
        artist_count(ARTIST).alias("artist_cnt"),
        credit_count("composer").alias("composer_cnt"),
        credit_count("lyricist").alias("lyricist_cnt"),
        is_featured(ARTIST).alias("is_featured"),
    )


def get_member_values_to_encode(raw_tables: Tables) -> list[DataFrame]:
    """Return the values that :func:`encode_members` encodes: ids and categories of all users with plays."""
    members = fill_text(
        prune_dimension(raw_tables["members"], raw_tables.plays, USER),
        MEMBER_CATEGORIES,
        UNKNOWN_CATEGORY,
    )
    return [distinct_keys(raw_tables.plays, USER), members.select(*MEMBER_CATEGORIES)]


def encode_members(raw_tables: Tables, dictionary: Dictionary) -> DataFrame:
    """Return the members with plays, with categories encoded and dates converted to epoch seconds."""
    members = fill_text(raw_tables["members"], MEMBER_CATEGORIES, UNKNOWN_CATEGORY)
    members = members.withColumns(
        {
            "msno_code": F.col(USER),
            **{date: date_to_epoch(date) for date in MEMBER_DATES},
        }
    )
    fields = {
        **{category: category for category in MEMBER_CATEGORIES},
        "msno_code": USER,
    }
    return select_with_schema(
        dictionary.encode(members, fields).filter("msno_code IS NOT NULL"),
        MEMBER_SCHEMA,
    )


def get_song_values_to_encode(raw_tables: Tables) -> list[DataFrame]:
    """Return the values that :func:`encode_songs` encodes: ids, credits, language and genres of all played songs."""
    songs = parse_song_metadata(
        prune_dimension(raw_tables["songs"], raw_tables.plays, SONG)
    )
    genres = songs.select(F.explode(F.array(*GENRE_SLOTS)).alias("genre"))
    return [
        distinct_keys(raw_tables.plays, SONG),
        songs.select(*CREDITS, "language"),
        genres,
    ]


def encode_songs(raw_tables: Tables, dictionary: Dictionary) -> DataFrame:
    """Encode the catalogued songs that have plays. The three genre columns share one encoding."""
    songs = parse_song_metadata(raw_tables["songs"]).withColumn(
        "song_code", F.col(SONG)
    )
    identity_fields = {column: column for column in ("language", *CREDITS)}
    fields = {
        **dict.fromkeys(GENRE_SLOTS, "genre"),
        **identity_fields,
        "song_code": SONG,
    }
    return select_with_schema(
        dictionary.encode(songs, fields).filter("song_code IS NOT NULL"), SONG_SCHEMA
    )


def _get_table_builders(folders: StageFolders) -> TableBuilders:
    raw_tables = folders.raw
    raw_tables.require(*RAW_TABLES)
    plays = fill_text(raw_tables.plays, SOURCES, NAN_TEXT)
    value_dfs = (
        plays.select(*SOURCES).distinct(),
        *get_member_values_to_encode(raw_tables),
        *get_song_values_to_encode(raw_tables),
    )
    dictionary = folders.fitted.dictionary("codes", *value_dfs)
    extra_info = raw_tables["song_extra_info"].selectExpr(
        SONG, f"{SONG} AS song_code", "isrc"
    )
    columns_to_encode = [*SOURCES, USER, SONG]
    return {
        "plays": lambda: select_with_schema(
            add_event_index(
                dictionary.encode(plays, columns_to_encode, all_known=True)
            ),
            PLAY_SCHEMA,
        ),
        "members": lambda: encode_members(raw_tables, dictionary),
        "songs": lambda: encode_songs(raw_tables, dictionary),
        "song_extra_info": lambda: dictionary.encode(
            extra_info, {"song_code": SONG}
        ).filter("song_code IS NOT NULL"),
        "dictionary": lambda: dictionary.entries,
    }


IDS_STAGE = Stage(
    "ids",
    ("plays", "members", "songs", "song_extra_info", "dictionary"),
    _get_table_builders,
)
