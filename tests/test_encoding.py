"""Test the shuffle volume of dictionary encoding."""

import pytest

from encore.operators.encoding import Dictionary
from tests.test_workspace import list_shuffle_files


@pytest.mark.usefixtures("without_broadcast")
def test_known_values_are_not_shuffled_with_their_rows(spark):
    key_expr = "concat_ws('', transform(sequence(1, 4), i -> sha2(concat(id % 500, '-', i), 512)))"
    df = spark.range(0, 10_000, 1, 20).selectExpr(
        "id", f"if(id = 0, NULL, {key_expr}) AS key"
    )
    dictionary = Dictionary.fit(df.select("key"))
    files_before = list_shuffle_files(spark)
    encoded_df = dictionary.encode(df, ["key"], all_known=True)
    codes_by_id = dict(encoded_df.collect())
    assert (
        sum(file.stat().st_size for file in list_shuffle_files(spark) - files_before)
        < 10_000 * 100
    )

    values_by_id = dict(df.collect())
    ranks = {
        value: rank
        for rank, value in enumerate(sorted(set(values_by_id.values()) - {None}))
    }
    assert codes_by_id == {
        row_id: ranks.get(value) for row_id, value in values_by_id.items()
    }
