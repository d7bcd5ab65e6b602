"""The preprocessing stage definition and the storage layout of stage tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from encore.models.fitted import ArtifactStore
from encore.sources.parquet import write_parquet, write_plays
from encore.sources.tables import RAW_TABLES, Tables
from encore.workspace import ScratchFolder, exists, resolve_output_dir

# Maps each table name to its builder. A builder is called only if its table is requested and does not exist yet.
TableBuilders = Mapping[str, Callable[[], DataFrame]]


class MissingStageError(FileNotFoundError):
    """Raised when a required table is missing because its stage has not been run."""

    def __init__(self, stage_name: str, path: str):
        super().__init__(f"{path} is absent: run the stage '{stage_name}' first")


def write_stage_table(name: str, table: DataFrame, path: str) -> None:
    """Write an intermediate table as Parquet. The plays table is split into train and test."""
    (write_plays if name == "plays" else write_parquet)(table, path)


@dataclass(frozen=True)
class Stage:
    """A pipeline step that derives its ``tables`` from the raw inputs or from upstream stages."""

    name: str
    tables: tuple[str, ...]
    recipes: Callable[["StageFolders"], TableBuilders]
    write: Callable[[str, DataFrame, str], None] = write_stage_table
    is_final: bool = False


class StageFolders:
    """The raw input, scratch (intermediate tables) and output (final tables) folders of a run.

    Scratch and output default to new folders. Set them explicitly to resume a run or to run it in parts; a
    folder that holds results from different inputs is rejected. The encodings, factors and fill values that
    the stages fit are saved to ``fitted``, which defaults to ``<scratch_dir>/fitted`` if ``scratch_dir`` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw: str | Tables,
        scratch_dir: str | None = None,
        output_dir: str | None = None,
        fitted: ArtifactStore | None = None,
    ):
        self.spark = spark
        self.raw = raw if isinstance(raw, Tables) else Tables(spark, raw)
        self._unnamed = None if scratch_dir else ScratchFolder(spark)
        self.scratch_dir = (
            resolve_output_dir(spark, self.raw.folder, scratch_dir)
            if scratch_dir
            else self._unnamed.path
        )
        self.output_dir = resolve_output_dir(spark, self.raw.folder, output_dir)
        self.fitted = fitted or ArtifactStore(
            spark, scratch_dir and f"{self.scratch_dir}/fitted"
        )
        for explicit_dir in filter(None, (scratch_dir, output_dir)):
            self.raw.require(*RAW_TABLES)
            self.raw.claim(explicit_dir)

    def path(self, stage: Stage, table: str) -> str:
        """Return the storage path of a stage's table."""
        return (
            f"{self.output_dir}/{table}"
            if stage.is_final
            else f"{self.scratch_dir}/{stage.name}/{table}"
        )

    def read(self, stage: Stage, table: str) -> DataFrame:
        """Read an intermediate table, raising :class:`MissingStageError` if it does not exist."""
        path = self.path(stage, table)
        if not exists(self.spark, path):
            raise MissingStageError(stage.name, path)
        return self.spark.read.parquet(path)

    def release(self, stage: Stage, table: str) -> None:
        """Delete a table that no downstream stage reads. Tables in an explicit ``scratch_dir`` are kept for reuse."""
        if self._unnamed:
            self._unnamed.discard(f"{stage.name}/{table}")
