"""Column expressions for routes, which are undirected pairs of airport codes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUTE_COLUMNS = ("route_low", "route_high")
DIRECTED_ROUTE_COLUMNS = ("origin_airport", "destination_airport")


def route_key(
    origin: str = "origin_airport", destination: str = "destination_airport"
) -> tuple[Column, Column]:
    """Return the two airport codes in ascending order, as ``route_low`` and ``route_high``.

    If either code is null, both columns fall back to the destination: a null origin yields the
    destination twice, and a null destination yields two nulls. ``least`` and ``greatest`` skip
    nulls, so they would group a flight with no destination under its origin.
    """
    return (
        F.expr(f"IF({origin} < {destination}, {origin}, {destination}) AS route_low"),
        F.expr(f"IF({origin} > {destination}, {origin}, {destination}) AS route_high"),
    )


def has_route() -> Column:
    """Check that the origin and destination are non-null and different."""
    return F.expr("origin_airport <> destination_airport")
