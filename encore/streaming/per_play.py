"""Streaming jobs that append one row per incoming play."""

from pyspark.sql import DataFrame

from encore.columns import SONG, USER
from encore.models.networks import Network
from encore.operators.joins import join_dimensions
from encore.plans.training.networks import deepfm_scores
from encore.sources.batch_tables import AppendTable
from encore.sources.tables import Tables
from encore.streaming.job import StreamJob

MEMBER_COLUMNS = ("city", "bd", "gender", "registered_via")
SONG_COLUMNS = ("song_length", "genre_ids", "artist_name", "language")


def enriched_plays(plays: DataFrame, static: Tables, path: str) -> StreamJob:
    """Append each play enriched with member and song attributes, plus a match flag for each dimension."""
    dimensions = {
        USER: static["members"].selectExpr(
            USER, *MEMBER_COLUMNS, "true AS member_found"
        ),
        SONG: static["songs"].selectExpr(SONG, *SONG_COLUMNS, "true AS song_found"),
    }
    flags = [f"{flag} IS NOT NULL AS {flag}" for flag in ("member_found", "song_found")]

    def enrich_batch(batch_df: DataFrame) -> DataFrame:
        return join_dimensions(batch_df, dimensions).selectExpr(
            *batch_df.columns, *MEMBER_COLUMNS, *SONG_COLUMNS, *flags
        )

    return StreamJob(plays, AppendTable(static.spark, path), enrich_batch)


def scored_plays(plays: DataFrame, static: Tables, path: str) -> StreamJob:
    """Score each unlabelled play with the stored DeepFM model and append its id and score."""
    network = Network.from_tables(static, "deepfm")

    def score_batch(batch_df: DataFrame) -> DataFrame:
        return deepfm_scores(network, batch_df, static).select("id", "score")

    return StreamJob(plays, AppendTable(static.spark, path), score_batch)
