"""Test that incremental jobs are idempotent and handle out-of-order files. CSV lines are synthetic."""

import pandas as pd
import pytest
from encore.plans.maintenance.catalog import ingest_song_csv, upsert_song_catalog
from encore.plans.maintenance.increments import (
    extend_id_dictionaries,
    merge_interaction_counts,
)
from tests.odd_tables import write_table


def test_late_arriving_file_does_not_overwrite_newer_records(spark, tmp_path):
    for file_name, lines in (
        ("b.csv", ["old,newer", "new,newer"]),
        ("a.csv", ["old,stale", "other,first"]),
        ("c.csv", ["new,newest"]),
    ):
        input_dir = tmp_path / file_name
        input_dir.mkdir()
        write_table(
            input_dir, "songs", [("old", 1.0, "1", "original", None, None, 3.0)]
        )
        write_table(
            input_dir,
            "song_csv_lines",
            [
                (file_name, i, line)
                for i, line in enumerate(["song_id,artist_name", *lines], 1)
            ],
        )
        catalog_df = upsert_song_catalog(spark, str(input_dir), f"{tmp_path}/output")
    assert sorted(
        catalog_df.select(
            "song_id", "artist_name", "song_length", "change_type"
        ).collect()
    ) == [
        ("new", "newest", None, "inserted"),
        ("old", "newer", None, "updated"),
        ("other", "first", None, "inserted"),
    ]
