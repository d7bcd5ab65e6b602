"""Stage 4: add lag and lead features from each user's previous and next play."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.columns import SONG, USER
from encore.functions.cleaning import log_scale
from encore.operators.windows import neighbour_events
from encore.plans.preprocessing.stage import TableBuilders, Stage, StageFolders
from encore.plans.preprocessing.temporal import TEMPORAL_STAGE

NEIGHBOUR_COLUMNS = (SONG, "source_type", "source_screen_name")


def add_sequence_features(plays: DataFrame) -> DataFrame:
    """Add the song and source of the previous and next play, and the log-scaled gap to each in seconds.

    If there is no previous or next play, the current play's values are used, so the gap is 0.
    """
    return neighbour_events(plays, USER, [*NEIGHBOUR_COLUMNS, "timestamp"]).withColumns(
        {
            "before_timestamp": log_scale(F.expr("timestamp - before_timestamp")),
            "after_timestamp": log_scale(F.expr("after_timestamp - timestamp")),
        }
    )


def _get_table_builders(folders: StageFolders) -> TableBuilders:
    plays = folders.read(TEMPORAL_STAGE, "plays")
    return {"plays": lambda: add_sequence_features(plays)}


SEQUENCE_STAGE = Stage("sequence", ("plays",), _get_table_builders)
