"""End-to-end tests for the CLI commands."""

import pytest

from aerotally.cli import REPORT_STREAMS, TABLE_STREAMS, main
from aerotally.reports.queries import punctuality_rate
from tests.support import multiset, rows, write_files


@pytest.fixture
def command(spark, capsys):
    def run(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_list(command):
    assert "Flights per carrier, origin airport and month" in command("list")


def test_run_shows_reports_and_populates_catalog(spark, command, awkward_csv, tmp_path):
    source_args = ["--flights", f"{awkward_csv}/flights_*", "--lookups", awkward_csv]
    output = command(
        "run",
        *source_args,
        "--catalog",
        "--schema",
        " ops ",
        "--resumable",
        tmp_path,
        "one",
    )
    assert "count_weather_delay" in output
    assert spark.sql("SHOW TABLES IN ops").where("NOT isTemporary").count() == 9
    assert (tmp_path / "flights").read_text() == "one"


def test_load_and_publish(command, awkward, awkward_csv, tmp_path):
    source_args = [
        "--flights",
        f"{awkward_csv}/flights_*",
        "--lookups",
        awkward_csv,
        "--fixed-layout",
    ]
    assert "value_sum" in command("load", *source_args, "--folder", tmp_path / "raw")
    assert "row_count" in command(
        "publish", "--data", awkward, "--csv-folder", tmp_path / "all"
    )
    assert [len(list((tmp_path / name).iterdir())) for name in ("raw", "all")] == [3, 9]


def test_query_accepts_parameters_and_writes_result(spark, command, awkward, tmp_path):
    query_args = ["query", "punctuality_rate", "--data", awkward]
    command(*query_args, "--set", "tolerance=14", "--output", tmp_path / "result")
    expected_df = punctuality_rate(spark, awkward, tolerance=14)
    assert rows(spark.read.parquet(str(tmp_path / "result"))) == rows(expected_df)
    with pytest.raises(SystemExit, match="no parameter"):
        command(*query_args, "--set", "tolerence=14")


def test_sql(command, awkward):
    assert "Never flies" in command(
        "sql", "--data", awkward, "SELECT airline FROM airlines"
    )


@pytest.mark.parametrize(
    "loaded", [False, True], ids=["from CSV", "from loaded tables"]
)
def test_extra_source_column_is_queryable_and_published(
    spark, command, awkward_csv, tmp_path, loaded
):
    write_files(
        tmp_path,
        {"f.csv": ["GATE,AIRLINE,YEAR,CANCELLED,ARRIVAL_DELAY", "G7,A1,2015,0,-3.0"]},
    )
    source_args = ["--flights", tmp_path / "f.csv", "--lookups", awkward_csv]
    if loaded:
        command("load", *source_args, "--folder", tmp_path / "raw")
        source_args = ["--data", tmp_path / "raw"]
    assert "G7:-4" in command(
        "sql", *source_args, "SELECT gate || ':' || (arrival_delay - 1) FROM flights"
    )
    assert "100.0" in command("query", "punctuality_rate", *source_args)
    command("publish", *source_args, "--folder", tmp_path / "out")
    assert rows(spark.read.parquet(f"{tmp_path}/out/flights"), "gate") == multiset(
        ("G7",)
    )


def test_check_inbox(command, awkward_csv, tmp_path):
    output = command("check-inbox", awkward_csv, "--folder", tmp_path)
    assert "airports.csv" in output and "missing_column" in output


def test_maintenance_commands(command, awkward, tmp_path):
    table_args = ["--data", awkward, "--table", tmp_path / "flights"]
    assert "|2015|3 " in command("reload-months", *table_args, "2015-03")
    command("merge-revisions", *table_args)
    assert (tmp_path / "flights" / "year=2014").exists()
    assert "|2016 |2 " in command("store-months", *table_args)

    delivery_args = [
        "add-delivery",
        "--data",
        awkward,
        "--table",
        tmp_path / "counts",
        "--id",
        "d1",
    ]
    assert "inserted" in command(*delivery_args)
    assert "already applied" in command(*delivery_args)


@pytest.mark.parametrize("job", REPORT_STREAMS + TABLE_STREAMS)
def test_stream(command, awkward, awkward_csv, tmp_path, job):
    input_path = {
        "csv-ingest": f"{awkward_csv}/flights_*",
        "revisions": f"{awkward}/flight_revisions.parquet",
    }.get(job, f"{awkward}/flights.parquet")
    sink_args = ["--output", tmp_path / "out", "--checkpoint", tmp_path / "progress"]
    command("stream", job, "--inbox", input_path, "--data", awkward, *sink_args)
    assert list((tmp_path / "out").rglob("*.parquet"))
