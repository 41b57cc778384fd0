"""Read input tables from a data directory, with one ``<table>.parquet`` file or directory each.

Directories populated by a CSV load are also supported; their table paths have no suffix.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from aerotally import schema
from aerotally.filesystem import exists, join_path
from aerotally.sources.csv_files import complete

TABLE_SCHEMAS = {
    "flights": schema.FLIGHTS,
    "airlines": schema.AIRLINES,
    "airports": schema.AIRPORTS,
    "flight_revisions": schema.REVISIONS,
    "flight_csv": schema.CSV_LINES,
    "lookup_csv": schema.CSV_LINES,
    "inbox_csv": schema.CSV_LINES,
}


class FlightTables(NamedTuple):
    """The three input tables used by the reports."""

    flights: DataFrame
    airlines: DataFrame
    airports: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by the names used for their views and raw tables."""
        return self._asdict()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. ``.parquet`` paths need no schema inference job."""
    path = _resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return read_all_columns(spark, data_dir, name).select(TABLE_SCHEMAS[name].names)


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but also keep columns that are not in the declared schema."""
    return complete(
        spark.read.parquet(_resolve_table_path(spark, data_dir, name)),
        TABLE_SCHEMAS[name],
    )


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flights table from ``data_dir``."""
    return read_table(spark, data_dir, "flights")


def read_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airlines lookup table from ``data_dir``."""
    return read_table(spark, data_dir, "airlines")


def read_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airports lookup table from ``data_dir``."""
    return read_table(spark, data_dir, "airports")


def read_flight_tables(
    spark: SparkSession, data_dir: str, all_columns: bool = False
) -> FlightTables:
    """Read the flights table and both lookup tables from ``data_dir``."""
    read_fn = read_all_columns if all_columns else read_table
    return FlightTables(
        *(read_fn(spark, data_dir, name) for name in FlightTables._fields)
    )


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    base_path = join_path(data_dir, name)
    parquet_path = f"{base_path}.parquet"
    return (
        parquet_path
        if exists(spark, parquet_path) or not exists(spark, base_path)
        else base_path
    )
