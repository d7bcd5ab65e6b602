"""Test file and table I/O: round trips, validation errors and atomic, retry-safe writes. All text is synthetic."""

import logging
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from encore import workspace
from encore.plans.evaluation.curves import read_training_log_files
from encore.plans.features.scoring import align_test_schema
from encore.plans.reports.validation import validate_raw_inputs
from encore.session import run_in_parallel, create_small_df
from encore.sources.csv import read_csv, write_csv
from encore.sources.parquet import csv_to_parquet, write_parquet
from encore.sources.tables import Tables
from tests.brute_force import read_csv_folder

EDGE_CASE_TEXTS = [
    *('"', '""', 'a"b', '"a,b"', ",", "\\", '\\"', "a\\,b\\"),
    *(
        " a ",
        " ",
        "\t",
        "\N{IDEOGRAPHIC SPACE}a",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "a\0b",
    ),
    *("#a", "山田", "na", " NA", "007", "x" * 50_000),
]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    rows = [
        (text, 2**40 + i, i, i / 3) for i, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    df = create_small_df(spark, rows, "text string, row_no bigint, n bigint, x double")
    write_csv(df.coalesce(2), f"{tmp_path}/csv")
    converted_df = csv_to_parquet(
        spark, f"{tmp_path}/csv", f"{tmp_path}/parquet", dict(df.dtypes)
    )
    assert converted_df.dtypes == [
        ("text", "string"),
        ("row_no", "bigint"),
        ("n", "int"),
        ("x", "float"),
    ]
    assert converted_df.orderBy("n").collect() == [
        (*row[:3], pytest.approx(row[3])) for row in rows
    ]
    assert len(read_csv_folder(tmp_path / "csv")) == len(rows)


def test_read_csv_resolves_columns_by_name_and_infers_schema(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('b,a,c\r\n1.0,x,7\r\nNA,"None",\r\n')
    assert read_csv(spark, str(path), {"a": "string", "b": "int"}).collect() == [
        ("x", 1),
        (None, None),
    ]
    assert read_csv(spark, str(path)).dtypes == [
        ("b", "double"),
        ("a", "string"),
        ("c", "bigint"),
    ]
    with pytest.raises(ValueError, match="lacks the columns d, e"):
        read_csv(spark, str(path), {"a": "string", "d": "int", "e": "int"})
    with pytest.raises(PySparkException, match="a is no int: x"):
        read_csv(spark, str(path), {"a": "int"}).collect()


def test_read_csv_handles_different_column_order_per_file(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,x\n")
    (tmp_path / "2 late.csv").write_text("b,a\ny,2\n")
    assert sorted(
        read_csv(spark, str(tmp_path), {"a": "int", "b": "string"}).collect()
    ) == [(1, "x"), (2, "y")]


def test_large_csv_is_split_into_partitions_with_contiguous_line_numbers(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    path = tmp_path / "t.csv"
    path.write_text(
        "n,text\n" + "".join(f'{n},"n, text"\n' for n in range(999)) + '999,12" mix\n'
    )
    assert (
        read_csv(session, str(path), {"n": "int"})
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 5
    )
    numbered_df = read_csv(
        session, str(path), {"line": "bigint", "n": "int"}, line_number="line"
    )
    assert sorted(numbered_df.collect()) == [(n, n) for n in range(1000)]


def test_write_csv_uses_fixed_precision_and_empty_string_for_null(spark, tmp_path):
    values = [0.0, 1e-9, -1e-9, 2 / 3, 1471190400.25, None]
    write_csv(
        create_small_df(spark, list(enumerate(values)), "n int, x double").coalesce(1),
        f"{tmp_path}/t",
        decimals=6,
    )
    expected = ["0.000000", "0.000000", "0.000000", "0.666667", "1471190400.250000", ""]
    assert read_csv_folder(tmp_path / "t") == [
        {"n": str(n), "x": text} for n, text in enumerate(expected)
    ]


def test_missing_row_numbers_are_assigned_in_line_order(spark, tmp_path):
    header = "target,msno,song_id,source_system_tab,source_screen_name,source_type\n"
    (tmp_path / "train.csv").mkdir()
    for file_name, users in (("1.csv", "zy"), ("2.csv", "xwv")):
        (tmp_path / "train.csv" / file_name).write_text(
            header + "".join(f"1,{user},s,,,\n" for user in users)
        )
    plays_df = Tables(spark, str(tmp_path))["train_plays"]
    assert sorted(plays_df.select("row_no", "msno").collect()) == list(
        enumerate("zyxwv")
    )


def test_errors_list_missing_tables_and_columns(spark, tmp_path):
    create_small_df(spark, [("u", 1)], "msno string, city int").write.parquet(
        f"{tmp_path}/members.parquet"
    )
    with pytest.raises(
        FileNotFoundError, match="train_plays, test_plays, songs, song_extra_info"
    ):
        validate_raw_inputs(spark, str(tmp_path))
    with pytest.raises(ValueError, match="lacks the columns bd, gender"):
        Tables(spark, str(tmp_path))["members"]


def test_align_test_schema_matches_train_schema(spark, tmp_path, caplog):
    train_df = create_small_df(
        spark,
        [(1, 3.0, 30, "f", 9.5)],
        "target int, language double, bd int, gender string, song_length double",
    )
    test_df = create_small_df(
        spark,
        [(float("nan"), "x", 26.0, 7)],
        "song_length double, extra string, language double, id bigint",
    )
    train_df.write.parquet(f"{tmp_path}/train")
    test_df.write.parquet(f"{tmp_path}/test")
    with caplog.at_level(logging.INFO, "encore"):
        aligned_row = align_test_schema(
            spark, f"{tmp_path}/train", f"{tmp_path}/test"
        ).first()
    assert list(aligned_row.asDict().items()) == [
        ("id", 7),
        ("language", "26"),
        ("bd", -1),
        ("gender", "-1"),
        ("song_length", None),
    ]
    assert "bd, gender" in caplog.text


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "id AS k", "if(id = 3, raise_error('stopped'), id) AS v"
    )


def test_write_parquet_is_atomic_and_never_overwrites(spark, tmp_path):
    path = f"{tmp_path}/table"
    with pytest.raises(PySparkException, match="stopped"):
        write_parquet(make_failing_df(spark), path)
    assert workspace.list_directory(spark, str(tmp_path)) == []
    assert write_parquet(spark.range(3), path).count() == 3
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(5), path)


@pytest.mark.parametrize("suffix", ["", "/", "/inner", "/../input"])
def test_output_dir_inside_input_dir_is_rejected(spark, tmp_path, suffix):
    with pytest.raises(ValueError, match="within the input"):
        workspace.resolve_output_dir(
            spark, f"{tmp_path}/input", f"file:{tmp_path}/input{suffix}"
        )
    assert (
        workspace.resolve_output_dir(spark, f"{tmp_path}/input", f"{tmp_path}/input2")
        == f"{tmp_path}/input2"
    )


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert workspace.new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_session)


def test_training_logs_are_discovered_by_directory_layout(spark, tmp_path):
    log_dir = tmp_path / "2026" / "run7" / "part1"
    log_dir.mkdir(parents=True)
    (log_dir / "test_error.tsv").write_text(
        "iter\tLogloss\tAUC\n0\t0.7\t0.9\n1\t0.6\t0.8\n0\t0.5\t0.6\n1\tnan\n"
    )
    (log_dir / "time_left.tsv").write_text("0\t1\t2\n")
    curves = read_training_log_files(spark, str(tmp_path)).collect()
    assert sorted(curves) == [
        (7, 1, 0, None, None, 0.5, 0.6, 0.8),
        (7, 1, 1, None, None, 0.6, 0.8, 0.8),
    ]
    with pytest.raises(FileNotFoundError, match="no log folder"):
        read_training_log_files(spark, f"{tmp_path}/absent")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_dfs = run_in_parallel(
            spark, *[lambda: workspace.materialize(spark.range(2))] * 2
        )
        files = [file for df in scoped_dfs for file in df.inputFiles()]
        assert files and all(workspace.exists(spark, file) for file in files)
    assert not any(workspace.exists(spark, file) for file in files)
    assert outer_df.count() == 3
