"""Run the preprocessing stages in order.

Tables are written atomically, so an interrupted run leaves no partial tables. Rerunning with the same
folders skips the existing tables and builds the rest.
"""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from encore.plans.preprocessing.counts import COUNTS_STAGE
from encore.plans.preprocessing.export import EXPORT_STAGE
from encore.plans.preprocessing.ids import IDS_STAGE
from encore.plans.preprocessing.sequence import SEQUENCE_STAGE
from encore.plans.preprocessing.stage import Stage, StageFolders
from encore.plans.preprocessing.temporal import TEMPORAL_STAGE
from encore.session import run_in_parallel
from encore.workspace import exists, scratch_scope

logger = logging.getLogger(__name__)

STAGES = {
    stage.name: stage
    for stage in (IDS_STAGE, COUNTS_STAGE, TEMPORAL_STAGE, SEQUENCE_STAGE, EXPORT_STAGE)
}


def run_stage(
    folders: StageFolders, stage: Stage, tables: Sequence[str] | None = None
) -> None:
    """Build the given ``tables`` (by default, all of the stage's tables), skipping any that already exist."""
    missing_tables = [
        table
        for table in tables or stage.tables
        if not exists(folders.spark, folders.path(stage, table))
    ]
    logger.info(
        "stage %s: %s",
        stage.name,
        f"making {', '.join(missing_tables)}" if missing_tables else "already finished",
    )
    if not missing_tables:
        return

    def build_table(table: str, builder: Callable[[], DataFrame]) -> None:
        stage.write(table, builder(), folders.path(stage, table))

    with scratch_scope(folders.spark):
        builders = stage.recipes(folders)
        run_in_parallel(
            folders.spark,
            *[partial(build_table, table, builders[table]) for table in missing_tables],
        )


def run_stages_through(
    folders: StageFolders, last_stage: Stage = EXPORT_STAGE
) -> StageFolders:
    """Run all stages up to and including ``last_stage``, releasing each table once a later stage supersedes it."""
    latest_stage_by_table = {}
    for stage in STAGES.values():
        run_stage(folders, stage)
        for table in latest_stage_by_table.keys() & stage.tables:
            folders.release(latest_stage_by_table[table], table)
        latest_stage_by_table.update(dict.fromkeys(stage.tables, stage))
        if stage is last_stage:
            break
    return folders
