"""Stage 3: add a synthetic timestamp and windowed user and song activity counts to every play."""

from pyspark.sql import DataFrame

from encore.columns import SEQ, SONG, USER
from encore.functions.dates import TIME_ANCHORS, index_to_time
from encore.operators.aggregates import time_stats
from encore.operators.windows import window_counts
from encore.plans.preprocessing.counts import COUNTS_STAGE
from encore.plans.preprocessing.stage import TableBuilders, Stage, StageFolders

# Window sizes, measured in rows of the play log.
WINDOW_SIZES = (10, 25, 500, 5000, 10000, 50000)

COLUMN_PREFIXES = {USER: "msno", SONG: "song"}


def compute_timestamp_stats(plays: DataFrame, key: str) -> DataFrame:
    """Compute n_plays and the mean, std, upper and lower statistics of the synthetic timestamps per key."""
    return time_stats(
        plays.withColumn("timestamp", index_to_time(SEQ)),
        [key],
        "timestamp",
        origin=TIME_ANCHORS[0][1],
    )


def add_temporal_features(plays: DataFrame) -> DataFrame:
    """Add the synthetic timestamp, and log-scaled cumulative and windowed counts per user and song."""
    with_counts = window_counts(plays, COLUMN_PREFIXES, WINDOW_SIZES)
    log_count_exprs = [
        f"log1p({name}) AS {name}" for name in with_counts.columns[len(plays.columns) :]
    ]
    return with_counts.withColumn("timestamp", index_to_time(SEQ)).selectExpr(
        *plays.columns, "timestamp", *log_count_exprs
    )


def _join_timestamp_stats(
    dimension: DataFrame, plays: DataFrame, key: str
) -> DataFrame:
    stat_exprs = [
        f"{statistic} AS {COLUMN_PREFIXES[key]}_timestamp_{statistic}"
        for statistic in ("mean", "std")
    ]
    return dimension.join(
        compute_timestamp_stats(plays, key).selectExpr(key, *stat_exprs), key, "left"
    )


def _get_table_builders(folders: StageFolders) -> TableBuilders:
    plays, members, songs = (
        folders.read(COUNTS_STAGE, name) for name in ("plays", "members", "songs")
    )
    return {
        "plays": lambda: add_temporal_features(plays),
        "members": lambda: _join_timestamp_stats(members, plays, USER),
        "songs": lambda: _join_timestamp_stats(songs, plays, SONG),
    }


TEMPORAL_STAGE = Stage("temporal", ("plays", "members", "songs"), _get_table_builders)
