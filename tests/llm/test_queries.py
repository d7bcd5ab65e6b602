"""Test reports against their reference SQL queries or checksums of the source texts."""

import hashlib
from pathlib import Path

import pytest

from encore.llm import queries
from tests.llm.documents import collect_by_id, read_sample_documents
from tests.sql_comparison import assert_same_table, run_sql

SQL_FILES = {
    file.stem: file
    for file in sorted((Path(queries.__file__).parent / "sql").glob("*.sql"))
}


@pytest.mark.parametrize("name", SQL_FILES)
def test_report_matches_sql(spark, small_dir, name):
    expected = run_sql(
        SQL_FILES[name].read_text(encoding="utf-8"),
        small_dir,
        ["documents", "benchmark"],
    )
    assert_same_table(getattr(queries, name)(spark, small_dir).toArrow(), expected)


def test_token_round_trip_checksums_match_source_texts(spark, small_dir):
    expected = {
        doc_id: (hashlib.sha256(text.encode()).hexdigest(),)
        for doc_id, text in read_sample_documents(small_dir)
    }
    assert (
        collect_by_id(queries.token_round_trip(spark, small_dir), "decoded_sha256")
        == expected
    )
