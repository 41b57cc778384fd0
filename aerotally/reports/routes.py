"""Route reports. Except for row numbering, only flights with two different airport codes count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.routes import (
    DIRECTED_ROUTE_COLUMNS,
    ROUTE_COLUMNS,
    has_route,
    route_key,
)
from aerotally.operators.aggregates import count_flights
from aerotally.operators.lookups import resolve_airline_names
from aerotally.operators.numbering import number_rows
from aerotally.operators.overlaps import set_overlaps


def count_route_flights(flights: DataFrame, *group_keys: str) -> DataFrame:
    """Count ``flights`` per route and ``group_keys``, excluding rows with a null key."""
    valid_flights = flights.where(has_route())
    for key in group_keys:
        valid_flights = valid_flights.where(F.isnotnull(key))
    return count_flights(valid_flights, *route_key(), *group_keys)


def number_route_flights(flights: DataFrame) -> DataFrame:
    """Return every record with its route key and its row number within that route."""
    flight_columns = ["year", "month", "day", "airline", "flight_number"]
    with_route_key = flights.select(
        *route_key(), *DIRECTED_ROUTE_COLUMNS, *flight_columns
    )
    numbered = number_rows(
        with_route_key,
        ROUTE_COLUMNS,
        ["origin_airport", *flight_columns],
        "route_position",
    )
    return numbered.select(
        *ROUTE_COLUMNS, "route_position", *DIRECTED_ROUTE_COLUMNS, *flight_columns
    )


def route_counts_by_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank carrier names by distinct routes, and count the routes exclusive to each name."""
    airline_routes = resolve_airline_names(
        count_route_flights(flights, "airline"), airlines
    )
    totals = (
        airline_routes.select("airline", *ROUTE_COLUMNS)
        .distinct()
        .withColumn("carriers", F.count("*").over(Window.partitionBy(*ROUTE_COLUMNS)))
        .groupBy("airline")
        .agg(
            F.expr("count(*) AS routes"),
            F.expr("count_if(carriers = 1) AS exclusive_routes"),
        )
    )
    # The unpartitioned window is safe: it has at most one row per entry in the airlines table.
    return totals.withColumn(
        "route_rank", F.rank().over(Window.orderBy(F.desc("routes")))
    )


def busiest_routes_per_airline(flights: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each carrier code's ``top_n`` busiest routes, with their share of its flights."""
    airline_window = Window.partitionBy("airline")
    return (
        count_route_flights(flights, "airline")
        .select(
            "airline",
            F.row_number()
            .over(airline_window.orderBy(F.desc("flights"), *ROUTE_COLUMNS))
            .alias("route_position"),
            *ROUTE_COLUMNS,
            "flights",
            (F.col("flights") / F.sum("flights").over(airline_window)).alias(
                "flight_share"
            ),
        )
        .where(f"route_position <= {top_n:d}")
    )


def route_competition(flights: DataFrame) -> DataFrame:
    """Compute the carrier count, market leader and Herfindahl index per route and year."""
    return (
        count_route_flights(flights, "year", "airline")
        .groupBy(*ROUTE_COLUMNS, "year")
        .agg(
            F.expr("sum(flights) AS flights"),
            F.expr("count(*) AS carriers"),
            F.expr("min_by(airline, struct(-flights, airline)) AS leader"),
            F.expr("max(flights) / sum(flights) AS leader_share"),
            F.expr("sum(pow(flights, 2)) / pow(sum(flights), 2) AS concentration"),
        )
    )


def airline_route_overlap(flights: DataFrame) -> DataFrame:
    """Compute shared routes and Jaccard similarity for carrier code pairs with a common route."""
    overlaps = set_overlaps(
        count_route_flights(flights, "airline"), "airline", ROUTE_COLUMNS
    )
    return overlaps.selectExpr(
        "owner_a AS airline_a",
        "owner_b AS airline_b",
        "size_a AS routes_a",
        "size_b AS routes_b",
        "shared AS shared_routes",
        "shared / (size_a + size_b - shared) AS overlap",
    )
