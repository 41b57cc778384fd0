"""Entry points that run the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.models import (
    airline_effects,
    airport_profiles,
    outcomes,
    traffic_forecast,
    unusual_records,
)
from aerotally.sources.tables import read_flights


def predict_late_arrival(
    spark: SparkSession, data_dir: str, from_year: int = outcomes.FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict each flight's late arrival probability, training on earlier years."""
    return outcomes.predict_late_arrival(read_flights(spark, data_dir), from_year)


def predict_cancellation(
    spark: SparkSession, data_dir: str, from_year: int = outcomes.FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict each flight's cancellation probability, training on earlier years."""
    return outcomes.predict_cancellation(read_flights(spark, data_dir), from_year)


def predict_arrival_delay(
    spark: SparkSession, data_dir: str, from_year: int = outcomes.FIRST_SCORED_YEAR
) -> DataFrame:
    """Predict each flight's arrival delay at take-off, training on earlier years."""
    return outcomes.predict_arrival_delay(read_flights(spark, data_dir), from_year)


def adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carriers' arrival delays, controlling for origin airport."""
    return airline_effects.adjusted_airline_delay(read_flights(spark, data_dir))


def cluster_airport_delay_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports by their distribution of delay causes."""
    return airport_profiles.cluster_airport_delay_profiles(
        read_flights(spark, data_dir)
    )


def forecast_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's daily departures for the first quarter of 2016 from its history."""
    return traffic_forecast.forecast_airport_traffic(read_flights(spark, data_dir))


def unusual_flight_records(
    spark: SparkSession,
    data_dir: str,
    min_score: float = unusual_records.REVIEW_THRESHOLD,
) -> DataFrame:
    """Return records with anomalous times, distance or delays for their route, with the reason."""
    return unusual_records.unusual_flight_records(
        read_flights(spark, data_dir), min_score
    )
