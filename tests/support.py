"""Helpers for building test inputs and comparing results against DuckDB SQL."""

import io
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from itertools import count
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerotally.schema import FLIGHTS
from aerotally.sources.tables import TABLE_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

DEFAULT_FLIGHT = {
    "year": 2015,
    "month": 3,
    "day": 9,
    "airline": "A1",
    "flight_number": 1,
    "tail_number": "T1",
    "origin_airport": "AAA",
    "destination_airport": "BBB",
    "scheduled_departure": 800,
    "scheduled_time": 60,
    "elapsed_time": 60,
    "distance": 300,
    "departure_delay": 0,
    "arrival_delay": 0,
    "cancelled": 0,
}


class SimulatedFailure(Exception):
    """A failure injected by a test."""


@contextmanager
def crash_after(module: ModuleType, function: str, calls: int = 1) -> Iterator[None]:
    """Abort the block with a simulated failure after ``function`` has run ``calls`` times."""
    original = getattr(module, function)
    call_counter = count(1)

    def call_then_fail(*args):
        result = original(*args)
        if next(call_counter) == calls:
            raise SimulatedFailure
        return result

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(module, function, call_then_fail)
        yield


def sample_dir(scale: str) -> str:
    """Return the sample dataset directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing columns are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Build a small DataFrame from rows and a StructType or DDL schema."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(spark_schema, rows), spark_schema)


def flights(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build a flights DataFrame with one row per mapping of ``DEFAULT_FLIGHT`` overrides."""
    return frame(
        spark, FLIGHTS, [{**DEFAULT_FLIGHT, **override} for override in overrides]
    )


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect all or selected columns as a multiset of tuples, converting lists to tuples."""
    collected = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in collected
    )


def multiset(*expected: tuple) -> Counter:
    """Build a multiset of expected rows for comparison with :func:`rows`."""
    return Counter(expected)


def write_files(directory: Path, files: Mapping[str, list[str]]) -> str:
    """Write text files from lists of lines and return the directory path."""
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def data_files(directory: str) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time."""
    mtimes = {
        file: file.stat().st_mtime_ns for file in Path(directory).rglob("*.parquet")
    }
    assert mtimes
    return mtimes


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. On exit they revert to defaults, not previous values."""
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changed:
            spark.conf.unset(name)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan with untruncated metadata."""
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


def shuffled_rows(df: DataFrame) -> int:
    """Execute a query and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match DuckDB, ignoring row order and float rounding error."""
    expected = database(data_dir).sql(sql)
    expected_types = [SPARK_TYPES[str(data_type)] for data_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, expected_types))

    actual_rows = _sort_rows(df.collect())
    expected_rows = _sort_rows(expected.fetchall())
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(found: Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    return sorted(map(tuple, found), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
