"""Entry points that run the operational analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.operations import aircraft, airports, passengers
from aerotally.sources.tables import read_flights


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's ground time between legs and flag breaks in its rotation."""
    return aircraft.aircraft_turnarounds(read_flights(spark, data_dir))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays back to the originating flight."""
    return aircraft.knock_on_delay_chains(read_flights(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which an airport's departures were disrupted."""
    return airports.airport_disruption_spells(read_flights(spark, data_dir))


def airport_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most scheduled departures per airport and month."""
    return airports.airport_peak_hour(read_flights(spark, data_dir))


def rebooking_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from each cancelled flight to the next flight on the same route."""
    return passengers.rebooking_waits(read_flights(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled and missed connections per airport and carrier."""
    return passengers.missed_connections(read_flights(spark, data_dir))
