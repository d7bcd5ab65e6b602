"""Helpers for reading, sizing, transforming and materializing document tables."""

import pickle
import string
import uuid
from collections.abc import Callable
from contextvars import copy_context
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.workspace import ScratchTable, eager_shuffle_cleanup, scratch_scope


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a corpus directory. ``name`` is ``documents``, ``labels`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result does not depend on the Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid collisions with an operator's internal columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_id_and_text` and drop rows with a null ``doc_id``."""
    return select_id_and_text(docs).filter(F.isnotnull("doc_id"))


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, used to choose the number of shards."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, overwriting existing columns of the same name."""
    temp_col = unique_column_name()
    with_struct = docs.withColumn(temp_col, struct)
    fields = {
        field: F.col(temp_col)[field]
        for field in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(fields).drop(temp_col)


def stored(df: DataFrame, packed: bool = False) -> ScratchTable:
    """Materialize ``df`` on shared storage and clean up its shuffle files, which are no longer needed."""
    with eager_shuffle_cleanup(df.sparkSession):
        return ScratchTable(df, packed, compression="zstd")


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Store what ``build`` returns, and remove the scratch tables that it made on the way."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(stored, build()).rows


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object with its class pickled by value, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleWrapper(value))


class _PickleWrapper:
    """Wrapper that serializes a value with cloudpickle and unpickles as the value itself."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
