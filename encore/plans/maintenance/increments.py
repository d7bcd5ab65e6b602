"""Incrementally merge new batches of plays into stored tables without reprocessing earlier ones."""

from pyspark.sql import DataFrame, SparkSession

from encore.columns import SONG, USER
from encore.operators.aggregates import interaction_matrix
from encore.operators.encoding import Dictionary
from encore.sources.batch_tables import BATCH, AppendTable, KeyedTable
from encore.sources.tables import Tables
from encore.workspace import cleans_up, resolve_output_dir


def upsert_interaction_counts(counts: KeyedTable, plays: DataFrame, batch: str) -> None:
    """Add a batch of plays to the stored user-song counts, skipping it if it was already applied."""
    if counts.has(batch):
        return
    join_keys = [USER, SONG]
    batch_counts = interaction_matrix(plays, *join_keys)
    if counts.is_empty():
        merged = batch_counts.selectExpr("*", "0L AS n_before")
    else:
        existing = counts.read(lambda df: df.join(batch_counts, join_keys, "left_semi"))
        merged = batch_counts.join(
            existing.selectExpr(*join_keys, "n_plays AS n_before"), join_keys, "left"
        ).fillna({"n_before": 0})
    counts.write(
        merged.selectExpr(*join_keys, "n_before", "n_before + n_plays AS n_plays"),
        batch,
    )


def append_new_ids(dictionaries: AppendTable, plays: DataFrame, batch: str) -> None:
    """Assign the next unused codes to the batch's new users and songs. Existing codes never change."""
    if dictionaries.has(batch):
        return
    ids = [plays.select(key) for key in (USER, SONG)]
    if dictionaries.is_empty():
        entries = Dictionary.fit(*ids).entries
    else:
        entries = Dictionary.from_entries(dictionaries.read()).additions(*ids)
    dictionaries.write(entries, batch)


def merge_interaction_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Store the user-song counts of the labelled plays, then merge in the later plays.

    Rerun with the same ``output_dir`` for each new batch. A batch is identified by its content fingerprint, or by
    ``batch`` if given, and is applied only once. Returns the merged table with each pair's change type in this batch.
    """
    counts = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, data_dir, output_dir)}/interaction_counts",
        [USER, SONG],
    )
    batches = _get_play_batches(Tables(spark, data_dir), batch)
    for batch_id, plays in batches:
        upsert_interaction_counts(counts, plays, batch_id)
    is_unchanged = f"{BATCH} != {batches[-1][0]!r}"
    return counts.read().selectExpr(
        USER,
        SONG,
        f"if({is_unchanged}, n_plays, n_before) AS n_before",
        "n_plays",
        f"CASE WHEN {is_unchanged} THEN 'kept' WHEN n_before = 0 THEN 'inserted' ELSE 'updated' END AS change_type",
    )


@cleans_up
def extend_id_dictionaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Store user and song codes for the labelled plays, then append codes for new ids in the later plays.

    Subsequent batches are added as in :func:`merge_interaction_counts`.
    """
    dictionaries = AppendTable(
        spark, f"{resolve_output_dir(spark, data_dir, output_dir)}/id_dictionaries"
    )
    batches = _get_play_batches(Tables(spark, data_dir), batch)
    for batch_id, plays in batches:
        append_new_ids(dictionaries, plays, batch_id)
    return dictionaries.read().selectExpr(
        "field AS field_name",
        "value AS field_value",
        "code",
        f"{BATCH} = {batches[-1][0]!r} AS is_new",
    )


def _get_play_batches(tables: Tables, batch: str | None) -> list[tuple[str, DataFrame]]:
    """Return a data directory's (batch id, plays) pairs in order. Later directories may omit the labelled plays."""
    batch_ids = (
        {"train_plays": tables.fingerprint("train_plays")}
        if tables.has("train_plays")
        else {}
    )
    batch_ids["test_plays"] = (
        tables.fingerprint("test_plays") if batch is None else batch
    )
    return [
        (f"{table}-{batch_id}", tables[table]) for table, batch_id in batch_ids.items()
    ]
