"""SQL access to the three inputs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from aerotally.sources.tables import FlightTables


def register_views(tables: FlightTables) -> None:
    """Offer ``flights``, ``airlines`` and ``airports`` to the session, replacing earlier views."""
    for name, df in tables.by_name().items():
        df.createOrReplaceTempView(name)


def sql_over_views(
    tables: FlightTables, text: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Answer SQL text over the three inputs. ``parameters`` fill its ``:name`` markers."""
    register_views(tables)
    return tables.flights.sparkSession.sql(text, args=dict(parameters or {}))
