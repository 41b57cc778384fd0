"""Shortest paths and earliest arrivals for multi-leg trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.clock import flight_date, has_valid_schedule, minute_of_day
from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS, has_route
from aerotally.network.links import filter_edge_flights
from aerotally.operators.aggregates import first_per_group
from aerotally.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
    shuffle_partitions,
)


def fewest_legs(flights: DataFrame) -> DataFrame:
    """Find the fewest legs per connected airport pair, and the shortest distance with that many.

    Runs a breadth-first search from all airports at once. A large frontier is extended by one edge.
    When the frontier is no larger than the edge list, it is cheap enough to extend it by every
    known trip and double the depth, so a long path takes O(log n) iterations.
    """
    edges, edge_count = materialize_with_count(
        filter_edge_flights(flights)
        .where("distance > 0")
        .groupBy(*DIRECTED_ROUTE_COLUMNS)
        .agg(F.expr("1 AS legs"), F.expr("bigint(min(distance)) AS miles"))
    )
    visited = edges
    frontier = edges
    depth = 1
    frontier_size = edge_count
    while frontier_size:
        extensions, depth = (
            (visited, 2 * depth) if frontier_size <= edge_count else (edges, depth + 1)
        )
        unvisited = _extend_trips(frontier, extensions).join(
            visited, list(DIRECTED_ROUTE_COLUMNS), "left_anti"
        )
        trips, metrics = materialize_with_metrics(
            first_per_group(unvisited, DIRECTED_ROUTE_COLUMNS, ["legs", "miles"]),
            deepest=f"count_if(legs = {depth})",
        )
        visited = visited.union(trips)
        frontier = trips.where(f"legs = {depth}")
        frontier_size = metrics["deepest"]
    return visited


def _extend_trips(trips: DataFrame, extensions: DataFrame) -> DataFrame:
    """Join trips to their extensions, keeping the minimum miles per airport pair and leg count."""
    # The input is small but the join fans out, so fix the partition count to stop AQE coalescing.
    return (
        trips.withColumnRenamed("destination_airport", "via")
        .repartition(shuffle_partitions(trips.sparkSession), "origin_airport")
        .join(
            extensions.toDF("via", "destination_airport", "more_legs", "more_miles"),
            "via",
        )
        .where(has_route())
        .groupBy(*DIRECTED_ROUTE_COLUMNS, F.expr("legs + more_legs AS legs"))
        .agg(F.expr("min(miles + more_miles) AS miles"))
    )


def find_busiest_origin(flights: DataFrame) -> str | None:
    """Return the most frequent origin code (the smallest on a tie), or None if there is none."""
    counts = (
        flights.where("origin_airport IS NOT NULL").groupBy("origin_airport").count()
    )
    busiest = counts.orderBy(F.desc("count"), "origin_airport").first()
    return busiest.origin_airport if busiest else None


def earliest_arrivals(
    flights: DataFrame, start: str | None = None, connection_minutes: int = 45
) -> DataFrame:
    """Find the earliest scheduled arrival per day at every airport reachable from ``start``.

    ``start`` defaults to the busiest origin. A journey connects flights of one date on any
    carriers. All days are searched at once. Only the best arrival per day and airport is kept and
    only improved ones are extended, so a flight joins to at most one arrival per iteration.
    """
    start_code = F.lit(find_busiest_origin(flights) if start is None else start).cast(
        "string"
    )
    timetable = materialize(
        filter_edge_flights(flights)
        .where("scheduled_time > 0")
        .where(has_valid_schedule() & (F.col("destination_airport") != start_code))
        .withColumns({"flight_date": flight_date(), "leaves": minute_of_day()})
        .groupBy("flight_date", *DIRECTED_ROUTE_COLUMNS, "leaves")
        .agg(F.expr("min(leaves + scheduled_time) AS lands"))
    )

    def select_arrivals(legs: DataFrame) -> DataFrame:
        return legs.selectExpr(
            "flight_date",
            "destination_airport AS airport_code",
            "lands AS arrival_minute",
            "true AS improved",
        )

    candidates = best = select_arrivals(
        timetable.where(F.col("origin_airport") == start_code)
    )
    while True:
        prev_best = best
        best, metrics = materialize_with_metrics(
            candidates.groupBy("flight_date", "airport_code").agg(
                F.expr("min(arrival_minute) AS arrival_minute"),
                F.expr(
                    """NOT min(arrival_minute) <=> min(arrival_minute) FILTER (WHERE NOT improved)
                       AS improved"""
                ),
            ),
            improvements="count_if(improved)",
        )
        release(prev_best)
        if not metrics["improvements"]:
            return best.drop("improved")
        frontier = best.where("improved").withColumnRenamed(
            "airport_code", "origin_airport"
        )
        connections = timetable.join(frontier, ["flight_date", "origin_airport"]).where(
            f"leaves >= arrival_minute + {connection_minutes:d}"
        )
        candidates = best.withColumn("improved", F.lit(False)).union(
            select_arrivals(connections)
        )
