"""Streaming jobs that upsert one row or profile per user, song or artist.

Each micro-batch is pre-aggregated before the shuffle, so hot user keys do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import ARTIST, NAN_TEXT, SONG, SOURCES, USER
from encore.functions.songs import first_credit
from encore.operators.cleaning import fill_text
from encore.sources.batch_tables import KeyedTable
from encore.sources.tables import Tables
from encore.streaming.job import StreamJob


def activity_counts(plays: DataFrame, static: Tables, path: str) -> StreamJob:
    """Maintain play counts per user, song and first credited artist. Songs not in the catalogue have no artist."""
    key_columns = ["entity", "entity_key"]
    table = KeyedTable(static.spark, path, key_columns)
    artists_df = static["songs"].select(SONG, first_credit(ARTIST).alias(ARTIST))

    def compute_updated_counts(batch_df: DataFrame) -> DataFrame:
        user_counts = batch_df.groupBy(USER).count().selectExpr("'user'", USER, "count")
        song_counts = batch_df.groupBy(SONG).count().join(artists_df, SONG, "left")
        item_counts = song_counts.selectExpr(
            f"stack(2, 'song', {SONG}, 'artist', {ARTIST})", "count"
        ).dropna()
        counts = user_counts.union(item_counts).toDF(*key_columns, "n_plays")
        return _merge_with_stored_counts(table, counts, key_columns).selectExpr(
            "*", "log1p(n_plays) AS rec_cnt"
        )

    return StreamJob(plays, table, compute_updated_counts)


def context_shares(plays: DataFrame, path: str) -> StreamJob:
    """Maintain each user's play count and share of plays per tab, screen and source type.

    A single new play changes all of a user's shares, so the user's entire profile is rewritten.
    """
    key_columns = [USER, "context_column", "context_value"]
    table = KeyedTable(plays.sparkSession, path, key_columns)

    def compute_updated_profiles(batch_df: DataFrame) -> DataFrame:
        long_df = fill_text(batch_df, SOURCES, NAN_TEXT).unpivot(
            USER, list(SOURCES), *key_columns[1:]
        )
        totals = _merge_with_stored_counts(
            table,
            long_df.groupBy(*key_columns).agg(F.expr("count(1) AS n_plays")),
            [USER],
        )
        return totals.selectExpr(
            "*",
            f"n_plays / sum(n_plays) OVER (PARTITION BY {USER}, context_column) AS share",
        )

    return StreamJob(plays, table, compute_updated_profiles)


def last_play(plays: DataFrame, path: str) -> StreamJob:
    """Maintain each user's latest play by ``row_no``, which supplies the lag features for their next play."""
    latest = F.max(F.struct("row_no", SONG, "source_type", "source_screen_name")).alias(
        "latest"
    )
    users_df = plays.groupBy(USER).agg(
        F.expr("count(1) AS n_plays"), F.expr("min(row_no) AS first_row_no"), latest
    )
    last_play_exprs = [
        f"latest.{name} AS last_{name}"
        for name in users_df.schema["latest"].dataType.names
    ]
    table = KeyedTable(plays.sparkSession, path, [USER])
    return StreamJob(
        users_df.selectExpr(USER, "n_plays", "first_row_no", *last_play_exprs), table
    )


def _merge_with_stored_counts(
    table: KeyedTable, counts: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Sum ``n_plays`` per table key over the batch and the stored rows that match it on ``join_keys``."""
    if not table.is_empty():
        stored_counts = table.read(lambda df: df.join(counts, join_keys, "left_semi"))
        counts = counts.union(stored_counts.select(*counts.columns))
    return counts.groupBy(*table.keys).agg(F.expr("sum(n_plays) AS n_plays"))
