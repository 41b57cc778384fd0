"""Traffic volume reports by carrier, airport and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.delays import LATE_THRESHOLD_MINUTES
from aerotally.functions.ratios import percentage
from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS
from aerotally.operators.lookups import resolve_airline_names, resolve_origin_names
from aerotally.reports.standard import REPORT_YEAR


def traffic_rollup(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute monthly flight counts with subtotals per airport and carrier, and a grand total.

    ``grain`` is the row's rollup level, which distinguishes a subtotal from a group with a null key.
    """
    by_code = flights.groupBy("airline", "origin_airport", "month").agg(
        F.expr("count(*) AS flights"), F.expr("count_if(cancelled = 1) AS cancelled")
    )
    with_names = resolve_origin_names(
        resolve_airline_names(by_code, airlines), airports
    )
    rollup_totals = with_names.rollup("airline", "airport", "month").agg(
        F.expr("bit_count(grouping_id()) AS merged_levels"),
        F.expr("sum(flights) AS number_of_flights"),
        F.expr("sum(cancelled) AS cancelled_flights"),
    )
    return rollup_totals.selectExpr(
        "array('month', 'airport', 'airline', 'total')[merged_levels] AS grain",
        "airline",
        "airport",
        "month",
        "number_of_flights",
        "cancelled_flights",
    )


def airline_monthly_scorecard(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Summarize traffic, cancellations, delays and network size by carrier name, year and month."""
    by_origin = (
        flights.withColumn("delay", F.expr("IF(cancelled = 0, arrival_delay, NULL)"))
        .groupBy("airline", "year", "month", "origin_airport")
        .agg(
            F.expr("count(*) AS flights"),
            F.expr("count_if(cancelled = 1) AS cancelled"),
            F.expr("count_if(diverted = 1) AS diverted"),
            F.expr("count(delay) AS arrivals"),
            F.expr(f"count_if(delay >= {LATE_THRESHOLD_MINUTES}) AS late"),
            F.expr("sum(delay) AS minutes"),
        )
    )
    return (
        resolve_airline_names(by_origin, airlines)
        .groupBy("airline", "year", "month")
        .agg(
            F.expr("sum(flights) AS flights"),
            F.expr("sum(cancelled) AS cancelled_flights"),
            F.expr("sum(diverted) AS diverted_flights"),
            F.expr("sum(arrivals) AS arrivals"),
            F.expr("try_divide(sum(late), sum(arrivals)) AS late_share"),
            F.expr("try_divide(sum(minutes), sum(arrivals)) AS mean_arrival_delay"),
            F.expr("count(DISTINCT origin_airport) AS origins_served"),
        )
    )


def airport_movements(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count operated departures and arrivals, with mean delays, for each code in either table."""
    by_route = flights.groupBy(*DIRECTED_ROUTE_COLUMNS).agg(
        F.expr("count_if(cancelled = 0) AS operated"),
        F.expr(
            "sum(departure_delay) FILTER (WHERE cancelled = 0) AS departure_minutes"
        ),
        F.expr(
            "count(departure_delay) FILTER (WHERE cancelled = 0) AS timed_departures"
        ),
        F.expr("sum(arrival_delay) FILTER (WHERE cancelled = 0) AS arrival_minutes"),
        F.expr("count(arrival_delay) FILTER (WHERE cancelled = 0) AS timed_arrivals"),
    )
    route_endpoints = by_route.selectExpr(
        "operated",
        """stack(2,
            origin_airport, true, departure_minutes, timed_departures,
            destination_airport, false, arrival_minutes, timed_arrivals
        ) AS (airport_code, leaving, minutes, timed)""",
    )
    movements = route_endpoints.groupBy("airport_code").agg(
        F.expr("sum(IF(leaving, operated, 0)) AS departures"),
        F.expr("sum(IF(leaving, 0, operated)) AS arrivals"),
        F.expr(
            "try_divide(sum(IF(leaving, minutes, 0)), sum(IF(leaving, timed, 0))) AS delay_out"
        ),
        F.expr(
            "try_divide(sum(IF(leaving, 0, minutes)), sum(IF(leaving, 0, timed))) AS delay_in"
        ),
    )
    airport_lookup = airports.groupBy(F.expr("iata_code AS airport_code")).agg(
        F.expr("true AS listed"), F.expr("min(airport) AS airport")
    )
    return (
        movements.join(airport_lookup, "airport_code", "full")
        .where("airport_code IS NOT NULL")
        .selectExpr(
            "airport_code",
            "coalesce(listed, false) AS listed",
            "airport",
            "coalesce(departures, 0) AS departures",
            "coalesce(arrivals, 0) AS arrivals",
            "delay_out AS mean_departure_delay",
            "delay_in AS mean_arrival_delay",
        )
    )


def year_over_year_traffic(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Compare each origin's monthly flight count in ``year`` with the same month a year earlier."""
    return (
        flights.where(f"year IN ({year:d}, {year - 1:d}) AND month BETWEEN 1 AND 12")
        .where("origin_airport IS NOT NULL")
        .groupBy("origin_airport", "month")
        .agg(
            F.expr(f"count_if(year = {year:d}) AS flights"),
            F.expr(f"count_if(year < {year:d}) AS flights_year_before"),
        )
        .withColumn(
            "growth_percentage",
            percentage(F.expr("flights - flights_year_before"), "flights_year_before"),
        )
    )
