"""Storage for fitted feature artifacts: encodings, factors, projections, rates and fill values.

A model is only valid with the artifacts it was trained with, so feature code requests each one by name and
specifies how to fit it. Training fits and saves the artifact; scoring later plays loads it without refitting.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from encore.operators.encoding import Dictionary
from encore.session import run_in_parallel
from encore.workspace import exists, list_directory, publishing, read_json, write_json


@dataclass(frozen=True)
class ArtifactStore:
    """A directory of fitted artifacts. Nothing is saved without a ``folder``, and nothing is fitted if ``frozen``."""

    spark: SparkSession
    folder: str | None = None
    frozen: bool = False

    def value(self, name: str, fit: Callable[[], Any]) -> Any:
        """Load or fit a small JSON-serialisable value."""
        if self._is_saved(name):
            return read_json(self.spark, f"{self.folder}/{name}/value.json")
        value = fit()
        if self.folder:
            with publishing(self.spark, f"{self.folder}/{name}") as staging_dir:
                write_json(self.spark, f"{staging_dir}/value.json", value)
        return value

    def tables(
        self, name: str, fit: Callable[[], Sequence[DataFrame]]
    ) -> Sequence[DataFrame]:
        """Load or fit a small group of related tables. ``fit`` should return them materialized."""
        if self._is_saved(name):
            return self._saved_tables(name)
        tables = fit()
        if self.folder:
            with publishing(self.spark, f"{self.folder}/{name}") as staging_dir:
                writers = [
                    partial(table.write.parquet, f"{staging_dir}/{i}")
                    for i, table in enumerate(tables)
                ]
                run_in_parallel(self.spark, *writers)
        return tables

    def dictionary(self, name: str, *values: DataFrame) -> Dictionary:
        """Load or fit a dictionary encoding. Saved codes never change, and each unseen value gets its own new code."""
        if self._is_saved(name):
            return Dictionary.from_entries(*self._saved_tables(name)).extended(*values)
        dictionary = Dictionary.fit(*values)
        self.tables(name, lambda: [dictionary.entries])
        return dictionary

    def _saved_tables(self, name: str) -> list[DataFrame]:
        path = f"{self.folder}/{name}"
        return [
            self.spark.read.parquet(f"{path}/{table_dir}")
            for table_dir in list_directory(self.spark, path)
        ]

    def _is_saved(self, name: str) -> bool:
        is_saved = bool(self.folder) and exists(self.spark, f"{self.folder}/{name}")
        if self.frozen and not is_saved:
            raise FileNotFoundError(
                f"the model's {name} were not saved in {self.folder}"
            )
        return is_saved
