"""Readers for tab-separated training logs (iteration, log loss, optional AUC) stored as files or a table of lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.parsing import parse_decimal
from encore.workspace import exists

# Zero-based field index of each metric in a log line.
METRIC_FIELDS = {"logloss": 1, "auc": 2}

STEP_KEY = ("run_id", "segment_no", "split_name", "iteration")

# Log file name for each dataset split.
LOG_FILES = {"train": "learn_error.tsv", "val": "test_error.tsv"}

_RUN_SEGMENT_PATTERN = r"([0-9]+|(?<=[/=])-[0-9]+)/[^/]*?([0-9]+)/[^/]+$"


def read_log_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """Recursively read the lines of all ``LOG_FILES`` under ``log_dir`` as input for :func:`read_metric_log`.

    Each file's parent directory must end in the segment number and its grandparent in the run number,
    as in ``run7/part0``. A log file at any other path fails the job. Large files are read in input splits.
    """
    if not exists(spark, log_dir):
        raise FileNotFoundError(f"there is no log folder {log_dir}")
    file_names = ",".join(LOG_FILES.values())
    lines_df = spark.read.text(
        log_dir, recursiveFileLookup=True, pathGlobFilter=f"{{{file_names}}}"
    )
    path = F.col("_metadata.file_path")
    invalid_path_error = F.raise_error(
        F.concat(path, F.lit(" does not lie in numbered run and segment folders"))
    )
    path_numbers = (
        F.regexp_extract(path, _RUN_SEGMENT_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    run_id, segment_no = (
        F.coalesce(number, invalid_path_error) for number in path_numbers
    )
    return lines_df.select(
        run_id.alias("run_id"),
        segment_no.cast("int").alias("segment_no"),
        F.when(path.endswith(LOG_FILES["train"]), "train")
        .otherwise("val")
        .alias("split_name"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "line_no"
        ),
        F.col("value").alias("line_text"),
    )


def read_metric_log(
    lines_df: DataFrame, metrics: Sequence[str] = tuple(METRIC_FIELDS)
) -> DataFrame:
    """Parse log lines into one row per run, segment, split and iteration, with a column per metric.

    Headers, messages, non-numeric or non-finite values, and iterations without any metric value are skipped.
    If an iteration was logged more than once, each metric takes its latest non-null value.
    """
    fields = F.split("line_text", "\t")
    parsed_df = lines_df.filter(
        F.col("line_text").rlike(r"\A[0-9]{1,9}(\t|\z)")
    ).withColumns(
        {
            "iteration": fields[0].try_cast("int"),
            **{
                metric: parse_decimal(F.get(fields, METRIC_FIELDS[metric]))
                for metric in metrics
            },
        }
    )
    latest_values = [
        F.expr(f"max_by({metric}, nvl2({metric}, line_no, NULL)) AS {metric}")
        for metric in metrics
    ]
    return (
        parsed_df.groupBy(*STEP_KEY)
        .agg(*latest_values)
        .dropna(how="all", subset=list(metrics))
    )
