"""Estimates from mergeable sketches and partial aggregates, built per task before the shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.routes import has_route, route_key
from aerotally.reports.routes import count_route_flights

# HyperLogLog with 2**14 registers: at most 16 kB, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def approx_distinct_routes(flights: DataFrame) -> DataFrame:
    """Count flights and estimate distinct routes, aircraft and flight numbers per carrier and year."""
    route_hash = F.when(has_route(), F.xxhash64(*route_key()))
    return flights.groupBy("airline", "year").agg(
        F.count("*").alias("flights"),
        F.hll_sketch_estimate(_hll_sketch(route_hash)).alias("routes"),
        F.hll_sketch_estimate(_hll_sketch(_hash_or_null("tail_number"))).alias(
            "aircraft"
        ),
        F.hll_sketch_estimate(_hll_sketch("flight_number")).alias("flight_numbers"),
    )


def approx_delay_percentiles(
    flights: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the p50, p90 and p99 departure delay per origin, each within ``rank_error``."""
    quantiles = F.percentile_approx(
        "departure_delay", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        flights.where("cancelled = 0 AND origin_airport IS NOT NULL")
        .where("departure_delay IS NOT NULL")
        .groupBy("origin_airport")
        .agg(F.count("*").alias("departures"), quantiles.alias("q"))
        .selectExpr(
            "origin_airport", "departures", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_frequent_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes with at least ``min_share`` of all flights that have a route.

    Route cardinality is low enough for each task to keep exact counts. This takes one pass,
    whereas a frequent-items sketch would need a second pass to remove false positives.
    """
    route_counts = count_route_flights(flights)
    with_total = route_counts.withColumn(
        "all_flights", route_counts.agg(F.sum("flights")).scalar()
    )
    return with_total.where(F.expr("flights / all_flights") >= min_share)


def monthly_fleet_summaries(flights: DataFrame) -> DataFrame:
    """Build an HLL sketch of tail numbers, ``fleet``, per origin airport, year and month."""
    return (
        flights.where("origin_airport IS NOT NULL AND tail_number IS NOT NULL")
        .where("year IS NOT NULL AND month BETWEEN 1 AND 12")
        .groupBy("origin_airport", "year", "month")
        .agg(_hll_sketch(_hash_or_null("tail_number")).alias("fleet"))
    )


def estimate_quarterly_fleet(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft per airport and quarter by merging the monthly sketches."""
    return monthly_sketches.groupBy(
        "origin_airport", "year", F.expr("int((month + 2) DIV 3) AS quarter")
    ).agg(
        F.expr("int(count(*)) AS months_seen"),
        F.expr("hll_sketch_estimate(hll_union_agg(fleet)) AS aircraft"),
    )


def _hll_sketch(column: Column | str) -> Column:
    return F.hll_sketch_agg(column, SKETCH_PRECISION)


def _hash_or_null(column: str) -> Column:
    """Hash a string column, preserving nulls. HLL sketches would otherwise skip empty strings."""
    return F.when(F.isnotnull(column), F.xxhash64(column))
