"""Entry points that run the maintenance jobs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.filesystem import join_path
from aerotally.maintenance import records
from aerotally.maintenance.history import flight_history
from aerotally.maintenance.raw_flights import store_flights
from aerotally.schema import FLIGHT_KEY
from aerotally.sources.tables import read_flights, read_table
from aerotally.sources.targets import FolderTarget, resolve_output_folder

LATEST_FLIGHTS_TABLE = "latest_flights"
REVISED_FLIGHTS_TABLE = "revised_flights"
HISTORY_TABLE = "flight_history"


def deduplicate_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each flight's latest record, and return its key, ordering columns and record count."""
    target = FolderTarget(resolve_output_folder(spark, output_dir))
    latest = records.deduplicate_flights(read_flights(spark, data_dir))
    target.overwrite(latest, LATEST_FLIGHTS_TABLE)
    return target.read(spark, LATEST_FLIGHTS_TABLE).select(
        *FLIGHT_KEY,
        "reported_at",
        "arrival_delay",
        "departure_delay",
        "cancelled",
        "records"
    )


def merge_flight_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flights, merge the upserts and deletes into that table, and return it."""
    path = join_path(resolve_output_folder(spark, output_dir), REVISED_FLIGHTS_TABLE)
    table = store_flights(read_flights(spark, data_dir), path)
    records.merge_revisions(table, read_table(spark, data_dir, "flight_revisions"))
    return table.read()


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly carrier metrics that the pending revisions would change."""
    revisions = read_table(spark, data_dir, "flight_revisions")
    return records.revision_impact(read_flights(spark, data_dir), revisions)


def flight_record_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each flight's outcome, with its validity interval."""
    target = FolderTarget(resolve_output_folder(spark, output_dir))
    revisions = read_table(spark, data_dir, "flight_revisions")
    target.overwrite(
        flight_history(read_flights(spark, data_dir), revisions), HISTORY_TABLE
    )
    return target.read(spark, HISTORY_TABLE)
