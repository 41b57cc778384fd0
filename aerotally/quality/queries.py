"""Entry points that run the data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.quality import codes, inbox, profiles, rules
from aerotally.sources.tables import (
    read_airports,
    read_flight_tables,
    read_flights,
    read_table,
)
from aerotally.sources.targets import FolderTarget, resolve_output_folder


def validate_inbox_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw flight files by header name, and quarantine invalid lines with a reason."""
    target = FolderTarget(resolve_output_folder(spark, output_dir))
    return inbox.load_inbox(read_table(spark, data_dir, "inbox_csv"), target)


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each inbox file's columns with the most common layout."""
    return inbox.detect_header_drift(read_table(spark, data_dir, "inbox_csv"))


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each inbox file's column types, to show where schema inference would cause drift."""
    return inbox.infer_types(read_table(spark, data_dir, "inbox_csv"))


def flight_quality_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the flight records that fail validation, and count failures per rule."""
    target = FolderTarget(resolve_output_folder(spark, output_dir))
    return rules.quarantine_flights(read_flights(spark, data_dir), target)


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the codes whose flights the reports silently drop or count more than once."""
    return codes.unmatched_codes(*read_flight_tables(spark, data_dir))


def reconcile_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's reported flight count with its source record count."""
    return codes.reconcile_monthly_counts(*read_flight_tables(spark, data_dir))


def suggest_origin_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most likely match in the airports table for each unmatched origin code."""
    flights = read_flights(spark, data_dir)
    return codes.suggest_origin_repairs(flights, read_airports(spark, data_dir))


def profile_flight_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count, distinct count, min and max of every flights column."""
    return profiles.profile_columns(read_flights(spark, data_dir))


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each carrier's reporting lag, to show when a month's reports are complete."""
    return profiles.reporting_lag(read_flights(spark, data_dir))
