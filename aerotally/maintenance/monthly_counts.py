"""Incrementally update the published monthly flight counts from each new delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.reports.standard import monthly_flight_totals, tally
from aerotally.sources.partitioned import PartitionedTable
from aerotally.sources.tables import FlightTables
from aerotally.workspace import cached

_KEY_COLUMNS = ("airline", "airport", "month")

# last_delivery is the latest delivery to modify the row; added_flights is the count it added.
_SCHEMA = """airline string, airport string, month int, number_of_flights bigint,
             added_flights bigint, last_delivery string"""


def monthly_counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the monthly counts table, which is initially empty."""
    return PartitionedTable(spark, path, StructType.fromDDL(_SCHEMA), ["month"])


def add_delivery(
    table: PartitionedTable, delivery: FlightTables, delivery_id: str
) -> bool:
    """Add a delivery's flights to the stored counts, without reading earlier flights.

    Skips the delivery and returns False if its id was already applied.
    """
    if not delivery_id:
        raise ValueError("A delivery needs an id")
    flights, airlines, airports = delivery
    counts = monthly_flight_totals(tally(flights), airlines, airports).withColumns(
        {
            "added_flights": F.col("number_of_flights"),
            "last_delivery": F.lit(delivery_id),
        }
    )
    with cached(counts):
        return table.merge(counts, _merge_counts, delivery_id)


def get_delivery_changes(table: PartitionedTable, delivery_id: str) -> DataFrame:
    """Return the stored counts with each row's delta and change type from the latest delivery."""
    added = F.when(
        F.col("last_delivery") == delivery_id, F.col("added_flights")
    ).otherwise(0)
    row_change = """CASE added_flights WHEN 0 THEN 'unchanged'
                                       WHEN number_of_flights THEN 'inserted'
                                       ELSE 'updated' END AS row_change"""
    return (
        table.read()
        .withColumn("added_flights", added)
        .selectExpr(*_KEY_COLUMNS, "number_of_flights", "added_flights", row_change)
    )


def _merge_counts(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    combined = stored.withColumn("is_new", F.lit(False)).unionByName(
        delivered.withColumn("is_new", F.lit(True))
    )
    return combined.groupBy(*_KEY_COLUMNS).agg(
        F.expr("sum(number_of_flights) AS number_of_flights"),
        F.expr("max_by(added_flights, is_new) AS added_flights"),
        F.expr("max_by(last_delivery, is_new) AS last_delivery"),
    )
