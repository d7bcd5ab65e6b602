"""Text embeddings of song credits, which let models relate songs by the people credited on them."""

from pyspark.sql import DataFrame, SparkSession

from encore.columns import SONG
from encore.functions.songs import concat_credits
from encore.operators.log import first_per_key
from encore.operators.ordering import with_row_index
from encore.operators.text_vectors import EncoderFactory, Projection, embed_text
from encore.plans.star import count_plays_by_key
from encore.sources.tables import Tables

TEXT_COMPONENTS = 16


def build_song_texts(
    tables: Tables,
    encoder: EncoderFactory | None = None,
    plays: DataFrame | None = None,
) -> DataFrame:
    """Return the credit text and its embedding for each song in ``plays``, which defaults to the full play log."""
    songs = count_plays_by_key(
        tables.plays if plays is None else plays, SONG, tables["songs"]
    )
    return embed_text(
        songs.select(SONG, concat_credits().alias("text_feat")), "text_feat", encoder
    )


def first_play_per_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per played song with its code, its first play in the log and its credit text."""
    tables = Tables(spark, data_dir)
    columns = ["is_train", "row_id", "msno", "source_type"]
    first_plays = first_per_key(
        tables.plays, SONG, [-tables.plays["is_train"], "row_id"], columns
    )
    songs = first_plays.join(tables["songs"], SONG, "left").select(
        SONG, *columns, concat_credits().alias("text_feat")
    )
    return with_row_index(songs, [SONG], "song_code").select(
        SONG, "song_code", *columns, "text_feat"
    )


def embed_song_texts(
    spark: SparkSession, data_dir: str, encoder: EncoderFactory | None = None
) -> DataFrame:
    """Embed each played song's credit text as a 384-dimensional unit vector, using word hashing or ``encoder``."""
    return build_song_texts(Tables(spark, data_dir), encoder).select(
        SONG, "text_feat", "vec"
    )


def reduce_text_vectors(
    spark: SparkSession, data_dir: str, components: int = TEXT_COMPONENTS
) -> DataFrame:
    """Reduce the stored text embeddings with PCA for use in tree models."""
    vectors = Tables(spark, data_dir)["song_text_vectors"].filter("vec IS NOT NULL")
    return vectors.select(
        SONG,
        Projection.fit(vectors, "vec", components).apply("vec").alias("components"),
    )
