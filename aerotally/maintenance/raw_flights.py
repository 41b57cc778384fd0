"""Raw flight records, partitioned by year and month so that individual months can be reloaded."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.sources.partitioned import PartitionedTable


def store_flights(flights: DataFrame, path: str) -> PartitionedTable:
    """Overwrite the table at ``path`` with all rows and columns of ``flights``."""
    table = PartitionedTable(flights.sparkSession, path, flights.schema)
    table.overwrite(flights)
    return table


def reload_months(
    table: PartitionedTable, flights: DataFrame, months: Collection[tuple[int, int]]
) -> None:
    """Overwrite the given (year, month) partitions with the matching rows in ``flights``.

    A requested partition with no matching rows is emptied. Other partitions' files are untouched.
    """
    table.replace_partitions(flights, months)


def monthly_control_totals(table: PartitionedTable) -> DataFrame:
    """Return monthly flights, cancellations and latest report time, to find months to reload."""
    return (
        table.read()
        .groupBy("year", "month")
        .agg(
            F.expr("count(*) AS flights"),
            F.expr("count_if(cancelled = 1) AS cancelled_flights"),
            F.expr("max(reported_at) AS last_reported_at"),
        )
    )
