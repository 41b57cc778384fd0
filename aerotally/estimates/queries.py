"""Approximate queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.estimates import audit, summaries
from aerotally.operators.sampling import file_row_id
from aerotally.sources.tables import read_flights
from aerotally.sources.targets import FolderTarget, resolve_output_folder

FLEET_SUMMARY_TABLE = "monthly_fleet_summaries"


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes, aircraft and flight numbers per carrier and year."""
    return summaries.approx_distinct_routes(read_flights(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay per origin airport."""
    return summaries.approx_delay_percentiles(read_flights(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes whose share of flights meets a minimum threshold."""
    return summaries.find_frequent_routes(read_flights(spark, data_dir))


def approx_quarterly_fleet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly aircraft sketches per airport and merge them into quarterly estimates."""
    target = FolderTarget(resolve_output_folder(spark, output_dir))
    monthly_sketches = summaries.monthly_fleet_summaries(read_flights(spark, data_dir))
    target.overwrite(monthly_sketches, FLEET_SUMMARY_TABLE)
    return summaries.estimate_quarterly_fleet(target.read(spark, FLEET_SUMMARY_TABLE))


def sampled_punctuality(
    spark: SparkSession, data_dir: str, seed: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Write a random audit sample of each carrier's flights and estimate punctuality from it."""
    flights = read_flights(spark, data_dir)
    target = FolderTarget(resolve_output_folder(spark, output_dir))
    target.overwrite(
        audit.draw_audit_sample(flights, file_row_id(), seed), audit.SAMPLE_TABLE
    )
    return audit.estimate_punctuality(target.read(spark, audit.SAMPLE_TABLE))
