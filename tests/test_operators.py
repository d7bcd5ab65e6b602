"""Test row indexing, dictionary encoding, imputation and schema changes."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from encore.operators import cleaning
from encore.operators.encoding import Dictionary
from encore.operators.exploration import kernel_density, histogram
from encore.operators.ordering import with_row_index
from encore.session import create_small_df


@pytest.mark.usefixtures("fixed_partitions")
def test_row_index_is_contiguous_across_partitions(spark):
    rows = with_row_index(
        spark.range(5000).selectExpr("hash(id) AS x", "id"),
        [F.desc("x"), "id"],
        "place",
    ).collect()
    assert [
        row.place for row in sorted(rows, key=lambda row: (-row.x, row.id))
    ] == list(range(5000))


@pytest.mark.usefixtures("fixed_partitions")
def test_dictionary_orders_strings_by_code_point_and_numbers_by_value(spark):
    df = spark.range(400).selectExpr(
        "id", "nullif(id % 150, 7) AS number", "string(id % 120) AS text"
    )
    dictionary = Dictionary.fit(df.select("number", "text").repartition(5))
    sorted_strings = sorted(map(str, range(120)))
    encoded_df = dictionary.encode(df, ["number", "text"], missing=-1)
    for row in encoded_df.collect():
        number = row.id % 150
        assert row.number == (-1 if number == 7 else number - (number > 7))
        assert row.text == sorted_strings.index(str(row.id % 120))
    assert all(
        row.text == str(row.id % 120)
        for row in dictionary.decode(encoded_df, "text").collect()
    )


def test_dictionary_assigns_next_codes_to_new_values_per_field(spark):
    def make_df(*rows):
        return create_small_df(spark, rows, "a string, b string")

    dictionary = Dictionary.fit(make_df(("m", None), ("n", None)))
    additions_df = dictionary.additions(make_df(("z", "y"), ("m", None), ("a", "y")))
    assert sorted(additions_df.collect()) == [
        ("a", "a", 2),
        ("a", "z", 3),
        ("b", "y", 0),
    ]
    assert dictionary.additions(make_df(("m", None))).count() == 0


def test_null_imputation(spark):
    df = create_small_df(
        spark, [(1, None), (4, None), (None, None)], "x int, empty int"
    )
    assert cleaning.fill_mean(df, ["x", "empty"]).collect() == [
        (1, 0),
        (4, 0),
        (2.5, 0),
    ]
    assert cleaning.fill_mean(df, ["empty"], default=None).collect() == df.collect()
    assert cleaning.fill_min(cleaning.fill_min(df, "x"), "empty").collect() == [
        (1, 0),
        (4, 0),
        (1, 0),
    ]
    assert cleaning.fill_new_code(
        cleaning.fill_new_code(df, "x"), "empty"
    ).collect() == [(1, 1), (4, 1), (5, 1)]


def test_outliers_are_replaced_with_truncated_weighted_mean(spark):
    ages_df = create_small_df(
        spark,
        [(10, 1), (80, 1), (23, 1), (0, 5), (None, 1), (50, 0)],
        "bd int, plays bigint",
    )
    assert [
        row.bd for row in cleaning.replace_outliers(ages_df, "bd", "plays").collect()
    ] == [10, 80, 23, 37, 37, 50]
    assert (
        cleaning.replace_outliers(ages_df.filter("bd = 0"), "bd", "plays").first().bd
        is None
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_downcast_raises_on_overflow(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    df = create_small_df(
        session, [(2**31, -(2**31), float("nan"))], "big bigint, edge bigint, x double"
    )
    assert cleaning.downcast(df, keep=["big"]).collect() == [(2**31, -(2**31), None)]
    with pytest.raises(PySparkException, match="big does not fit 32 bits"):
        cleaning.downcast(df).collect()


def test_constant_values_fall_in_first_bin_and_have_no_density_estimate(spark):
    counts_df = create_small_df(
        spark, [(5.0, 2, 1)], "x double, n_replay bigint, n_no_replay bigint"
    )
    assert sorted(histogram(counts_df, "x", 2).collect()) == [
        (0, 5, 5, 2, 1),
        (1, 5, 5, 0, 0),
    ]
    assert histogram(counts_df.filter("x < 0"), "x", 2).count() == 0
    assert kernel_density(counts_df, "x", 10).count() == 0
