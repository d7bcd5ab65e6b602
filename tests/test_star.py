"""Test the user and song dimensions of the star schema."""

from pyspark.sql import functions as F

from encore.operators.joins import short_key


def test_short_key_hashes_ids_unless_hashes_collide(spark, monkeypatch):
    ids_df = spark.range(4).selectExpr("nullif(concat('id', id), 'id0') AS key")
    hashed_keys = [row[0] for row in ids_df.select(short_key(ids_df, "key")).collect()]
    assert (
        hashed_keys[0] is None
        and len({value for value in hashed_keys if isinstance(value, int)}) == 3
    )

    monkeypatch.setattr(F, "xxhash64", F.length)
    assert ids_df.select(short_key(ids_df, "key")).collect() == ids_df.collect()
