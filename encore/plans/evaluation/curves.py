"""Training curves parsed from the metric logs of previous runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.curves import simulate_early_stopping, concat_segments
from encore.operators.joins import Lookup, join_lookups
from encore.sources.metric_logs import (
    LOG_FILES,
    METRIC_FIELDS,
    STEP_KEY,
    read_log_lines,
    read_metric_log,
)
from encore.sources.tables import Tables
from encore.workspace import materialize

# Early stopping patience values used by the library's models.
EARLY_STOPPING_PATIENCES = (3, 4, 50, 100)


def metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per logged log loss or AUC value, keyed by run, segment, split and iteration."""
    steps = read_metric_log(Tables(spark, data_dir)["metric_log_lines"])
    metric_values = steps.unpivot(
        list(STEP_KEY), list(METRIC_FIELDS), "metric", "metric_value"
    )
    return metric_values.filter("metric_value IS NOT NULL")


def read_training_log_files(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read training logs into train and validation metric columns, with each run segment's best validation AUC."""
    segment_key = ["run_id", "segment_no"]
    metric_columns = [
        F.max(F.when(F.col("split_name") == split, F.col(metric))).alias(
            f"{split}_{metric}"
        )
        for split in LOG_FILES
        for metric in METRIC_FIELDS
    ]
    curves = materialize(
        read_metric_log(read_log_lines(spark, log_dir))
        .groupBy(*segment_key, "iteration")
        .agg(*metric_columns)
    )
    best_auc = curves.groupBy(*segment_key).agg(F.max("val_auc").alias("max_val_auc"))
    return join_lookups(curves, Lookup.of_summary(best_auc, segment_key))


def append_resumed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the AUC curves of each run's segments and mark the points where training resumed."""
    curves = concat_segments(
        read_metric_log(Tables(spark, data_dir)["metric_log_lines"], ["auc"])
    )
    return curves.select(
        "run_id",
        "split_name",
        "overall_iteration",
        "segment_no",
        "iteration",
        "resume_point",
        "auc",
    )


def best_iteration(
    spark: SparkSession,
    data_dir: str,
    patiences: Sequence[int] = EARLY_STOPPING_PATIENCES,
) -> DataFrame:
    """Simulate early stopping on each run's validation curve to find its stopping and best iterations."""
    val_lines = Tables(spark, data_dir)["metric_log_lines"].filter("split_name = 'val'")
    return simulate_early_stopping(read_metric_log(val_lines, ["auc"]), patiences)
