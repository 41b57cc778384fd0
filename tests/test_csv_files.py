"""Tests for the CSV readers. The malformed lines are synthetic."""

from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.types import StructType

from aerotally.sources.csv_files import (
    conform,
    read_csv_dataset,
    read_csv_table,
    read_csv_typed,
)
from aerotally.sources.lines import read_lines
from tests.support import multiset, rows, settings, write_files


def test_infers_schema_from_header_and_values(spark, tmp_path):
    lines = [
        "CODE,Clock,Ratio,AT,Note",
        '00123,0005,1.5,2015-03-08 02:30:00," a, \\"b\\" "',
    ]
    write_files(tmp_path, {"wanted[1].csv": lines, "wanted1.csv": ["x", "1"]})
    df = read_csv_table(
        spark, f"{tmp_path}/", "wanted[1].csv", StructType.fromDDL("code string")
    )
    assert df.schema == StructType.fromDDL(
        "code string, clock int, ratio double, at timestamp_ntz, note string"
    )
    assert rows(df) == multiset(
        ("00123", 5, 1.5, datetime(2015, 3, 8, 2, 30), ' a, "b" ')
    )


@pytest.mark.parametrize("path", ["", "/*.csv"], ids=["folder", "pattern"])
def test_handles_short_long_empty_and_duplicate_lines(spark, tmp_path, path):
    files = {
        "1.csv": ["A,B", "1,x", "", "2"],
        "2.csv": ["a,b"],
        "3.csv": ["A,B", "1,x,surplus"],
    }
    df = read_csv_dataset(spark, write_files(tmp_path, files) + path)
    assert rows(df) == multiset((1, "x"), (1, "x"), (2, None))


def test_unions_files_with_different_headers_by_name(spark, tmp_path):
    files = {"a 1%.csv": ["A,B,C", "1,007,2"], "b.csv": ["b,gate,a,c", "x,G1,3,2.5"]}
    df = read_csv_dataset(spark, write_files(tmp_path, files))
    assert df.dtypes == [
        ("a", "int"),
        ("b", "string"),
        ("c", "double"),
        ("gate", "string"),
    ]
    assert rows(df) == multiset((1, "007", 2.0, None), (3, "x", 2.5, "G1"))


def test_reads_custom_null_marker_as_null(spark, tmp_path):
    df = read_csv_dataset(
        spark, write_files(tmp_path, {"1.csv": ["a", "NA", "4"]}), null_text="NA"
    )
    assert rows(df) == multiset((None,), (4,))


def test_conform_casts_drifted_types_and_preserves_extra_columns(spark, tmp_path):
    lines = ["empty,decimal,junk,huge,extra", ",5.0,NA,9999999999,e", ",5.5,7,8,f"]
    inferred_df = read_csv_dataset(spark, write_files(tmp_path, {"1.csv": lines}))
    df = conform(
        inferred_df, StructType.fromDDL("empty int, decimal int, junk int, huge int")
    )
    assert [data_type for _, data_type in df.dtypes] == ["int"] * 4 + ["string"]
    assert rows(df) == multiset((None, 5, None, None, "e"), (None, None, 7, 8, "f"))


PARSING_CASES = {
    "5.0,9007199254740993,12d,2015": (5, 9007199254740993, None, None),
    ",1.5,NaN,2015-03-08 02:30:00": (None, None, None, datetime(2015, 3, 8, 2, 30)),
    "NA,12d,-.5e1,2015-02-30 00:00:00": (None, None, -5.0, None),
    "12d, 007 ,3,2015-03-08T02:30:00": (None, 7, 3.0, None),
    '"0045",9223372036854775808,Infinity': (45, None, None, None),
}


@pytest.mark.parametrize(
    "way", ["one file", "a file each", "each alone", "fixed layout"]
)
def test_value_parsing_is_independent_of_other_rows_and_read_mode(spark, tmp_path, way):
    schema = StructType.fromDDL(
        "delay int, number bigint, latitude double, at timestamp_ntz"
    )
    header = ",".join(schema.names)
    files = {
        f"{n}.csv": [header.upper() if n % 2 else header, line]
        for n, line in enumerate(PARSING_CASES)
    }
    csv_dir = write_files(
        tmp_path, {"all.csv": [header, *PARSING_CASES]} if way == "one file" else files
    )
    reader = read_csv_typed if way == "fixed layout" else read_csv_dataset
    paths = (
        [f"{csv_dir}/{name}" for name in files] if way == "each alone" else [csv_dir]
    )
    results = (rows(conform(reader(spark, path, schema), schema)) for path in paths)
    assert sum(results, multiset()) == multiset(*PARSING_CASES.values())


def test_keeps_repeated_headers_whitespace_lines_and_unclosed_quotes(spark, tmp_path):
    lines = [
        "YEAR,NOTE",
        '2014,"cut off, then',
        "YEAR,NOTE",
        "  ",
        "  ",
        '2015,5" of "snow",x',
    ]
    df = read_csv_dataset(
        spark, write_files(tmp_path, {"1.csv": lines, "2.csv": ["note", "\t"]})
    )
    assert rows(df, "year", "note") == multiset(
        ("2014", "cut off, then"),
        ("YEAR", "NOTE"),
        *[("  ", None)] * 2,
        ("2015", '5" of "snow"'),
        (None, "\t"),
    )


def test_reads_irregular_header_once_across_file_splits(spark, tmp_path):
    lines = ["1,,a,A", *(f"{n},{n},{n},{n}" for n in range(2000)), "0,0,0,0.5"]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        df = read_csv_dataset(
            spark, write_files(tmp_path, {"1.csv": lines, "2.csv": []})
        )
        assert df.dtypes == [
            ("1", "int"),
            ("_c1", "int"),
            ("a", "int"),
            ("a3", "double"),
        ]
        assert df.count() == 2001


def test_blank_line_in_later_split_keeps_source_file_name(spark, tmp_path):
    csv_dir = write_files(tmp_path, {"1.csv": ["a", *map(str, range(2000)), " "]})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = read_csv_dataset(spark, csv_dir, file_column="file")
        assert rows(df.where("a = ' '")) == multiset((" ", "1.csv"))


def test_reinfers_schema_when_file_is_overwritten(spark, tmp_path):
    for header, value, data_type in [("a", "1", "int"), ("b", "x", "string")]:
        df = read_csv_dataset(spark, write_files(tmp_path, {"1.csv": [header, value]}))
        assert df.dtypes == [(header, data_type)]


def test_typed_read_rejects_reordered_columns(spark, tmp_path):
    schema = StructType.fromDDL("a int, b string")
    write_files(tmp_path, {"good.csv": ["A,B", "junk,007"], "bad.csv": ["B,A", "1,2"]})
    assert rows(read_csv_typed(spark, f"{tmp_path}/good.csv", schema)) == multiset(
        (None, "007")
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv_typed(spark, f"{tmp_path}/bad.csv", schema).collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "a +.csv": [f"line {n}" if n % 7 else "" for n in range(1, 2001)],
        "b.csv": ["only"],
    }
    expected = [
        (f"file:{tmp_path}/{name}", *line)
        for name in files
        for line in enumerate(files[name], 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert rows(read_lines(spark, write_files(tmp_path, files))) == multiset(
            *expected
        )
