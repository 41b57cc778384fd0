"""Test that every target fully overwrites tables and round-trips their data."""

import uuid

import pytest

from aerotally.sources import targets
from aerotally.sources.databases import SCHEMA_SETTING, URL_SETTING, configured_database
from aerotally.sources.targets import (
    CatalogTarget,
    ConnectorTarget,
    CsvTarget,
    FolderTarget,
    JdbcTarget,
)
from aerotally.sources.views import sql_over_views
from tests.support import multiset, frame, rows, settings

EDGE_CASE_STRINGS = [
    None,
    "",
    " padded ",
    'a, "b" \\ c',
    "two\nlines",
    "cr\r\nlf",
    "🛫é" * 20_000,
    "NULL",
]


def make_database_url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(
    params=["parquet", "orc", "csv", "managed", "external", "jdbc", "connector"]
)
def target(request, tmp_path):
    return {
        "parquet": FolderTarget(str(tmp_path)),
        "orc": FolderTarget(str(tmp_path), "orc"),
        "csv": CsvTarget(str(tmp_path)),
        "managed": CatalogTarget(" managed ", " spark_catalog "),
        "external": CatalogTarget("external", location=str(tmp_path)),
        "jdbc": JdbcTarget(
            "jdbc:derby:memory:{database};create=true", " trimmed ", " north "
        ),
        "connector": ConnectorTarget("jdbc", {"url": make_database_url()}),
    }[request.param]


def test_overwrite_replaces_table_and_preserves_strings(spark, target):
    spark.range(3).createOrReplaceTempView("notes")
    target.overwrite(spark.range(50), "notes")

    notes_df = frame(
        spark,
        "kind string, note string",
        [("k", text) for text in EDGE_CASE_STRINGS * 2],
    )
    target.overwrite(notes_df, "notes")
    assert rows(target.read(spark, "notes")) == rows(notes_df)

    target.overwrite(notes_df.where("false"), "notes")
    empty_df = target.read(spark, "notes")
    assert (empty_df.columns, empty_df.count()) == (["kind", "note"], 0)


@pytest.mark.parametrize("target", ["csv", "jdbc", "connector"], indirect=True)
def test_arrays_are_serialized_as_json_when_unsupported(spark, target):
    target.overwrite(
        frame(spark, "k string, v array<string>", [("a", ["X", "Y"]), ("b", [])]), "t"
    )
    assert rows(target.read(spark, "t")) == multiset(("a", '["X","Y"]'), ("b", "[]"))


@pytest.mark.parametrize("target", ["parquet", "managed"], indirect=True)
def test_flights_round_trip_preserves_types_and_values(spark, target, awkward_inputs):
    target.overwrite(awkward_inputs.flights, "flights")
    stored_df = target.read(spark, "flights")
    assert stored_df.dtypes == awkward_inputs.flights.dtypes
    assert rows(stored_df) == rows(awkward_inputs.flights)


@pytest.mark.parametrize("target", ["parquet", "csv"], indirect=True)
def test_failed_overwrite_preserves_existing_table(spark, target):
    target.overwrite(spark.range(3), "t")
    with pytest.raises(Exception, match="made-up failure"):
        target.overwrite(
            spark.range(9).where("id < 8 OR raise_error('made-up failure')"), "t"
        )
    assert target.read(spark, "t").count() == 3


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_folder_target_rejects_unsafe_table_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="Not a table name"):
        FolderTarget(str(tmp_path)).overwrite(spark.range(1), name)


def test_jdbc_partitioned_read_returns_all_rows(spark):
    target = JdbcTarget(make_database_url(), connections=4)
    days_df = frame(spark, "day int", [(day,) for day in [None, -3, *range(40)]])
    target.overwrite(days_df, "days")
    stored_df = target.read(spark, "days", split_by="day")
    assert stored_df.rdd.getNumPartitions() == 4
    assert rows(stored_df) == rows(days_df)


def test_jdbc_overwrite_retries_on_row_count_mismatch(spark, monkeypatch):
    row_counts = iter([(7,), (5,), (7,), (7,)])
    monkeypatch.setattr(JdbcTarget, "_ask", lambda *_: next(row_counts))
    target = JdbcTarget(make_database_url(), attempts=2)
    target.overwrite(spark.range(5), "numbers")
    with pytest.raises(RuntimeError, match="holds 7 rows after writing 5"):
        target.overwrite(spark.range(5), "numbers")


def test_credentials_are_read_from_environment(spark, monkeypatch):
    # Dummy credentials. Derby creates unqualified tables in the schema named after the user.
    monkeypatch.setenv(targets.USER_ENV_VAR, "reporter")
    monkeypatch.setenv(targets.PASSWORD_ENV_VAR, "made-up")
    url = make_database_url()
    JdbcTarget(url).overwrite(spark.range(2), "direct")
    connector = ConnectorTarget(
        "jdbc", {"url": url}, secrets={"user": targets.USER_ENV_VAR}
    )
    connector.overwrite(spark.range(3), "connected")

    monkeypatch.delenv(targets.USER_ENV_VAR)
    with settings(spark, {URL_SETTING: url, SCHEMA_SETTING: "reporter"}):
        database = configured_database(spark)
    assert [database.read(spark, name).count() for name in ("direct", "connected")] == [
        2,
        3,
    ]


def test_sql_over_views_replaces_existing_views_and_binds_parameters(
    spark, awkward_inputs
):
    spark.range(1).createOrReplaceTempView("airlines")
    query = "SELECT IATA_CODE FROM Airlines WHERE airline = :name"
    result_df = sql_over_views(awkward_inputs, query, {"name": "Alder Air"})
    assert rows(result_df) == multiset(("A1",), ("A2",))
