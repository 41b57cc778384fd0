"""Load a CSV delivery into the raw tables."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from aerotally.concurrency import run_together
from aerotally.schema import AIRLINES, AIRPORTS, FLIGHTS, REPORT_COLUMNS
from aerotally.sources.csv_files import (
    conform,
    read_csv_dataset,
    read_csv_table,
    read_csv_typed,
)
from aerotally.sources.tables import FlightTables
from aerotally.sources.targets import Target
from aerotally.workspace import materialize


@dataclass(frozen=True)
class CsvDelivery:
    """Locations and read options of the three CSV inputs.

    ``flights_path`` is a file, directory or glob. ``lookup_dir`` contains ``airlines.csv`` and
    ``airports.csv``. If all flight files have exactly the columns of ``flights_layout``, set
    ``infer_types=False`` to skip the header scan and schema inference.
    """

    flights_path: str
    lookup_dir: str
    infer_types: bool = True
    flights_layout: StructType = field(default=FLIGHTS, repr=False)

    def read(self, spark: SparkSession) -> FlightTables:
        """Read all rows and columns of the inputs. Codes and names are always read as strings."""
        read_flights = read_csv_dataset if self.infer_types else read_csv_typed
        flights_reader = partial(
            read_flights, spark, self.flights_path, self.flights_layout
        )
        lookup_readers = [
            partial(read_csv_table, spark, self.lookup_dir, name, schema)
            for name, schema in [("airlines.csv", AIRLINES), ("airports.csv", AIRPORTS)]
        ]
        return FlightTables(*run_together(spark, [flights_reader, *lookup_readers]))


def load_raw_tables(spark: SparkSession, delivery: CsvDelivery, target: Target) -> None:
    """Overwrite ``flights``, ``airlines`` and ``airports`` with a delivery's unmodified data."""
    store_raw_tables(spark, delivery.read(spark), target)


def store_raw_tables(
    spark: SparkSession, raw: FlightTables, target: Target
) -> FlightTables:
    """Overwrite the three raw tables, reading the inputs once, and return columnar copies."""
    if target.is_columnar():
        target.overwrite_all(spark, raw.by_name())
        return FlightTables(**target.read_all(spark, FlightTables._fields))
    materialized = FlightTables(
        *run_together(spark, [partial(materialize, df) for df in raw])
    )
    target.overwrite_all(spark, materialized.by_name())
    return materialized


def require_report_columns(raw: FlightTables) -> None:
    """Raise a ValueError listing any required report columns missing from the inputs."""
    required_columns = (
        REPORT_COLUMNS,
        ("iata_code", "airline"),
        ("iata_code", "airport"),
    )
    missing = [
        f"{table}.{column}"
        for (table, df), columns in zip(raw.by_name().items(), required_columns)
        for column in columns
        if column not in df.columns
    ]
    if missing:
        raise ValueError(f"The delivery lacks {', '.join(missing)}")


def conform_tables(raw: FlightTables) -> FlightTables:
    """Cast the inputs to the column types that the reports expect."""
    return FlightTables(*map(conform, raw, (FLIGHTS, AIRLINES, AIRPORTS)))
