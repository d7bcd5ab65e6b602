"""Test column expressions against hand-computed values. Credits and codes are synthetic."""

import csv
import io
import math
import random

import pytest
from pyspark.sql import functions as F

from encore.functions import cleaning, dates, parsing, songs, vectors
from encore.session import create_small_df


@pytest.fixture
def evaluate(spark):
    def run(data_type, values, *columns):
        rows = (
            create_small_df(spark, [(value,) for value in values], f"x {data_type}")
            .select(*columns)
            .collect()
        )
        return [row[0] if len(row) == 1 else tuple(row) for row in rows]

    return run


def test_date_parsing_requires_valid_yyyymmdd(evaluate):
    values = [
        20170101,
        19691231,
        20160229,
        20170229,
        201611,
        0,
        -20170101,
        201701011,
        None,
    ]
    assert evaluate("bigint", values, dates.date_to_epoch("x")) == [
        1483228800,
        -86400,
        1456704000,
        *[None] * 6,
    ]
    assert evaluate("bigint", [20120615, 20150230], *dates.date_parts("x")) == [
        (2012, 6),
        (2017, 1),
    ]


def test_membership_days_can_be_negative_and_default_to_zero(evaluate):
    assert evaluate(
        "bigint", [0, 3 * 86400, None], dates.membership_days("x", F.lit(86400))
    ) == [1, -2, 0]


def test_index_to_time_matches_anchors_and_extrapolates(evaluate):
    indices = [0, 7377417, 9934207, 2 * 9934207 - 7377417]
    expected = [1471190400, 1484236800, 1488211200, 2 * 1488211200 - 1484236800]
    assert evaluate("bigint", indices, dates.index_to_time("x")) == expected


def test_parse_id_list_pads_ids_and_counts_all_tokens(evaluate):
    id_columns, count = songs.parse_id_list("x")
    expected = [(465, 958, 1259, 4), (465, 0, 0, 1), (0, 0, 0, 1), (0, 9, 0, 3)]
    assert (
        evaluate(
            "string", ["465|958|1259|7", "465", None, "misc|9|"], *id_columns, count
        )
        == expected
    )


def test_artist_count_matches_case_sensitive_substrings(evaluate):
    names = ["Brandy feat. A & B, C", "A Feat. B", None]
    assert evaluate(
        "string", names, songs.artist_count("x"), songs.is_featured("x")
    ) == [(5, 1), (1, 0), (1, 0)]


def test_first_credit_is_extracted_and_trimmed(evaluate):
    credits = [
        "A / B;C|D",
        "/B",
        None,
        "\N{IDEOGRAPHIC SPACE}A b\N{NO-BREAK SPACE}\t\\C",
        "|" * 200,
    ]
    expected = [(4, "A"), (2, ""), (1, "nan"), (2, "A b"), (201, "")]
    assert (
        evaluate("string", credits, songs.credit_count("x"), songs.first_credit("x"))
        == expected
    )


def test_parse_isrc(evaluate):
    codes = ["TWA451700001", "USB121800002", "GBC99XX00003", None, "TWA451", "T"]
    expected = [
        ("TW", "A45", 2017),
        ("US", "B12", 1918),
        ("GB", "C99", 2017),
        ("00", "000", 2000),
        ("TW", "A45", 2017),
        ("T", "", 2017),
    ]
    assert evaluate("string", codes, *songs.parse_isrc("x")) == expected


def test_cleaning_functions(evaluate):
    assert evaluate("int", [0, 1, 74, 75], cleaning.nullify_outliers("x")) == [
        None,
        1,
        74,
        None,
    ]
    assert evaluate("int", [-1, 3, 9], cleaning.clamp_codes("x", 5)) == [0, 3, 4]
    assert evaluate("int", [None, -4, 1], cleaning.log_scale("x")) == [
        0,
        0,
        math.log(2),
    ]
    assert evaluate(
        "double", [26.0, None, math.nan], cleaning.as_category("x", numeric=True)
    ) == ["26", "-1", "-1"]


def test_parse_decimal_accepts_only_finite_decimals(evaluate):
    strings = [
        "1",
        "-1.5",
        ".5",
        "2.",
        "1e-3",
        "nan",
        "inf",
        "1e999",
        "1d",
        " 1",
        "1\n",
        "0x10",
        "",
        None,
    ]
    assert evaluate("string", strings, parsing.parse_decimal("x")) == [
        1,
        -1.5,
        0.5,
        2,
        0.001,
        *[None] * 9,
    ]


def test_parse_csv_fields_handles_standard_quoting(evaluate):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a," \\', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(
            "string", buffer.getvalue().splitlines(), parsing.parse_csv_fields("x")
        )
        == records
    )


def test_parse_csv_fields_returns_null_for_malformed_quoting(evaluate):
    assert (
        evaluate(
            "string", ['a,"b', 'a"b', '"a"b', '"a""'], parsing.parse_csv_fields("x")
        )
        == [None] * 4
    )


def test_vector_arithmetic(evaluate):
    values = [[1.0, 2.0, 3.0], None]
    assert evaluate(
        "array<double>", values, vectors.weighted_dot("x", "x", [1, 10, 100])
    ) == [941, None]
    assert evaluate(
        "array<double>", values, *vectors.vector_to_columns("x", "c", 2)
    ) == [(1, 2), (None, None)]
