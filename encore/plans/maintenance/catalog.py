"""Ingest delivered catalog files and upsert them into the song table."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.columns import SONG
from encore.session import run_in_parallel
from encore.sources.batch_tables import KeyedTable
from encore.sources.deliveries import parse_deliveries
from encore.sources.parquet import write_parquet
from encore.sources.tables import SCHEMAS, Tables
from encore.workspace import cleans_up, materialize, resolve_output_dir

SONG_COLUMNS = tuple(SCHEMAS["songs"])
_LINE_KEY = ("file_name", "line_no")


def ingest_song_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse delivered catalog lines, write the valid records to a typed table and quarantine the rest.

    Returns every record with its status.
    """
    output_dir = resolve_output_dir(spark, data_dir, output_dir)
    records = _parse_song_lines(Tables(spark, data_dir))
    run_in_parallel(
        spark,
        lambda: write_parquet(
            _get_valid_records(records), f"{output_dir}/delivered_songs"
        ),
        lambda: _quarantine_invalid_records(records, f"{output_dir}/quarantine"),
    )
    return records.drop("line_text")


@cleans_up
def upsert_song_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered records into a stored copy of the song table, which is created on the first run.

    Returns the full catalog with each song's change type and source file.
    """
    output_dir = resolve_output_dir(spark, data_dir, output_dir)
    tables = Tables(spark, data_dir)
    catalog = KeyedTable(spark, f"{output_dir}/catalog", [SONG])
    initial_songs = tables["songs"].selectExpr(
        "*",
        "string(NULL) AS file_name",
        "bigint(NULL) AS line_no",
        "'kept' AS change_type",
    )
    records, _ = run_in_parallel(
        spark,
        lambda: _parse_song_lines(tables),
        lambda: catalog.write(initial_songs, "original"),
    )
    run_id = uuid.uuid4().hex
    run_in_parallel(
        spark,
        lambda: _quarantine_invalid_records(
            records, f"{output_dir}/quarantine/run={run_id}"
        ),
        lambda: upsert_songs(catalog, _get_valid_records(records), run_id),
    )
    return catalog.read().select(*SONG_COLUMNS, "change_type", "file_name")


def upsert_songs(catalog: KeyedTable, songs: DataFrame, batch_id: str) -> None:
    """Upsert each song's latest record by file name and line number, unless the catalog has the same or a newer one.

    The upsert is therefore idempotent, and files can be applied in any order.
    """
    version = F.struct(*_LINE_KEY)
    latest_record = F.max_by(F.struct(*SONG_COLUMNS, *_LINE_KEY), version).alias(
        "last_line"
    )
    latest = songs.groupBy(SONG).agg(latest_record).select("last_line.*")
    existing = catalog.read().select(
        SONG, version.alias("stored_line"), F.col("change_type").alias("stored_type")
    )
    changes = latest.join(existing, SONG, "left").filter(
        F.isnull("stored_line.file_name") | (version > F.col("stored_line"))
    )
    change_type = (
        "if(stored_type IN ('kept', 'updated'), 'updated', 'inserted') AS change_type"
    )
    catalog.write(changes.selectExpr(*SONG_COLUMNS, *_LINE_KEY, change_type), batch_id)


def _parse_song_lines(tables: Tables) -> DataFrame:
    return materialize(
        parse_deliveries(tables["song_csv_lines"], SCHEMAS["songs"], SONG)
    )


def _get_valid_records(records: DataFrame) -> DataFrame:
    return records.filter("status = 'ok'").select(*_LINE_KEY, *SONG_COLUMNS)


def _quarantine_invalid_records(records: DataFrame, path: str) -> None:
    write_parquet(
        records.filter("status != 'ok'").select(*_LINE_KEY, "line_text", "status"), path
    )
