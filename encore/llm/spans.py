"""Utilities for half-open word or byte ranges within documents."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_SCHEMA = "doc_id long, start long, end long"


def merge_spans(
    spans: DataFrame, keys: Sequence[str] = ("doc_id",), *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping or adjacent ranges and return one row per document with a sorted ``spans`` array.

    Rows with a null range add no span but keep their document in the output. ``extra_aggs`` are applied
    twice: first to the rows of each merged range, then to those partial results.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_window = preceding_window.rowsBetween(Window.unboundedPreceding, 0)
    is_run_start = F.col("start") > F.coalesce(
        F.max("end").over(preceding_window), F.lit(-1)
    )
    with_run_ids = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(cumulative_window)
    )
    merged = with_run_ids.groupBy(*keys, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *extra_aggs
    )
    span = F.when(F.isnotnull("start"), F.struct("start", "end"))
    return merged.groupBy(*keys).agg(
        F.sort_array(F.collect_list(span)).alias("spans"), *extra_aggs
    )


def with_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Add each document's merged spans as ``output_col``.

    The spans grow with the corpus, so they are not broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(
        spans.withColumnRenamed("spans", output_col).hint("shuffle_hash"),
        "doc_id",
        "left",
    )


def merge_adjacent_ranges(
    doc_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each range into the previous one if it starts inside it or at its end.

    Runs within a task to reduce shuffle volume.
    """
    is_run_start = np.ones(len(doc_ids), bool)
    is_run_start[1:] = (
        (doc_ids[1:] != doc_ids[:-1])
        | (start[1:] > end[:-1])
        | (start[1:] < start[:-1])
    )
    run_starts = np.flatnonzero(is_run_start)
    return doc_ids[run_starts], start[run_starts], np.maximum.reduceat(end, run_starts)


def flatten_spans(
    spans: pa.Array, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten an Arrow list column of ranges into row, start and end arrays, clipped to each row's length."""
    row = np.repeat(
        np.arange(len(spans)), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start, end = (
        np.minimum(field.to_numpy(), lengths[row])
        for field in spans.flatten().flatten()
    )
    non_empty = start < end
    return row[non_empty], start[non_empty], end[non_empty]
