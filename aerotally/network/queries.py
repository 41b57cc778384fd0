"""Entry points that run the network analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.network import communities, components, journeys, pagerank
from aerotally.sources.tables import read_flights


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route network, such as isolated island networks."""
    return components.route_network_components(read_flights(spark, data_dir))


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score airports by their PageRank in the flight network."""
    return pagerank.airport_pagerank(read_flights(spark, data_dir))


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of airports that mostly exchange flights with each other."""
    return communities.airport_communities(read_flights(spark, data_dir))


def fewest_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest legs per connected airport pair, and the shortest distance with that many."""
    return journeys.fewest_legs(read_flights(spark, data_dir))


def earliest_arrivals(
    spark: SparkSession, data_dir: str, start: str | None = None
) -> DataFrame:
    """Find the earliest arrival per day and airport from ``start`` (default: busiest origin)."""
    return journeys.earliest_arrivals(read_flights(spark, data_dir), start)
