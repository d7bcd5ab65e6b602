"""Parquet writers."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from encore.columns import SEQ
from encore.operators.cleaning import downcast
from encore.sources.csv import read_csv
from encore.workspace import resolve_output_dir, publishing, session_setting

# A task sorts all its rows by partition column unless this limit exceeds the number of output partitions.
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Parquet v2 delta-encodes integers, which is very compact for increasing values.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Atomically write ``df`` as Snappy Parquet with the given writer ``options`` and return the written table."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_path:
        df.write.options(**options).parquet(
            staging_path, partitionBy=partition_by, compression="snappy"
        )
    return spark.read.schema(df.schema).parquet(path)


def write_plays(plays: DataFrame, path: str) -> DataFrame:
    """Write the unioned plays in a single pass as train and test tables with the same schema.

    The tables are the partitions ``is_train=1`` and ``is_train=0``. If the ``SEQ`` column is present,
    each file is sorted by it, so sequence numbers and row ids take almost no space once delta-encoded.
    """
    options = {}
    if SEQ in plays.columns:
        plays = plays.sortWithinPartitions("is_train", SEQ)
        options = _DELTA_ENCODING_OPTIONS
    with session_setting(plays.sparkSession, MAX_FILE_WRITERS_CONF, "3"):
        return write_parquet(plays, path, partition_by="is_train", **options)


def csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    schema: Mapping[str, str] | None = None,
    keep_wide: Iterable[str] = ("row_no", "id"),
) -> DataFrame:
    """Convert a CSV feature table to Parquet, downcasting numeric columns to 32 bits. The source is left in place.

    Columns in ``keep_wide`` stay 64-bit. Integer overflow in any other column fails the job.
    """
    output_dir = resolve_output_dir(spark, csv_path, output_dir)
    return write_parquet(
        downcast(read_csv(spark, csv_path, schema), keep_wide), output_dir
    )
