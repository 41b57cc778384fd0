"""On-time performance reports by carrier, service, route, airport and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.clock import (
    flight_date,
    is_valid_date,
    has_valid_schedule,
    minute_to_timestamp,
    scheduled_epoch_minute,
)
from aerotally.functions.delays import (
    LATE_THRESHOLD_MINUTES,
    any_positive,
    leading_cause,
)
from aerotally.functions.ratios import percentage
from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS
from aerotally.operators.aggregates import exact_percentiles
from aerotally.operators.lookups import totals_by_airline
from aerotally.reports.standard import REPORT_YEAR
from aerotally.workspace import materialize


def punctuality_rate(
    flights: DataFrame, airlines: DataFrame, year: int = REPORT_YEAR, tolerance: int = 0
) -> DataFrame:
    """Compute each carrier's percentage of operated flights at most ``tolerance`` minutes late.

    Early arrivals count as punctual; flights with a null arrival delay do not.
    """
    indicators = flights.where(f"year = {year:d} AND cancelled = 0").selectExpr(
        "airline",
        "1 AS operated_flights",
        f"IF(arrival_delay <= {tolerance:d}, 1, 0) AS punctual_flights",
    )
    return totals_by_airline(
        indicators, airlines, ["operated_flights", "punctual_flights"]
    ).withColumn(
        "punctual_percentage", percentage("punctual_flights", "operated_flights")
    )


def late_flight_counts(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Rank carriers by their number of flights with any positive delay. Ties share a rank."""
    indicators = flights.select(
        "airline",
        F.expr("1 AS flights"),
        any_positive().cast("int").alias("late_flights"),
    )
    totals = totals_by_airline(indicators, airlines, ["flights", "late_flights"])
    # The unpartitioned window is safe: it has at most one row per entry in the airlines table.
    return totals.withColumn(
        "late_rank", F.rank().over(Window.orderBy(F.desc("late_flights")))
    )


def rolling_punctuality(flights: DataFrame, days: int = 28) -> DataFrame:
    """Compute each carrier's punctuality over the last ``days`` calendar days, per day it flew."""
    daily_counts = (
        flights.where("cancelled = 0 AND airline IS NOT NULL")
        .where(is_valid_date())
        .groupBy("airline", flight_date().alias("flight_date"))
        .agg(
            F.expr("count(*) AS operated_flights"),
            F.expr("count_if(arrival_delay <= 0) AS punctual_flights"),
        )
    )
    airline_window = Window.partitionBy("airline").orderBy(F.unix_date("flight_date"))
    rolling_window = airline_window.rangeBetween(1 - days, 0)
    operated = F.sum("operated_flights").over(rolling_window)
    punctual = F.sum("punctual_flights").over(rolling_window)
    return daily_counts.select(
        "airline",
        "flight_date",
        "operated_flights",
        operated.alias(f"operated_{days}d"),
        punctual.alias(f"punctual_{days}d"),
        percentage(punctual, operated).alias(f"punctual_percentage_{days}d"),
    )


def delays_by_weekday_hour(flights: DataFrame) -> DataFrame:
    """Aggregate departure delays by origin, scheduled weekday (1 is Monday) and hour."""
    return (
        flights.where("cancelled = 0 AND origin_airport IS NOT NULL")
        .where("departure_delay IS NOT NULL")
        .where(has_valid_schedule())
        .withColumn("minute", scheduled_epoch_minute())
        .withColumn("scheduled_at", minute_to_timestamp("minute"))
        .groupBy(
            "origin_airport",
            F.expr("weekday(scheduled_at) + 1 AS weekday"),
            F.expr("hour(scheduled_at) AS hour_of_day"),
        )
        .agg(
            F.expr("count(*) AS departures"),
            F.expr(
                f"count_if(departure_delay >= {LATE_THRESHOLD_MINUTES}) AS late_departures"
            ),
            F.expr("avg(departure_delay) AS mean_departure_delay"),
        )
    )


def route_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute the exact p50, p90, p99 and maximum arrival delay for each directed route."""
    operated = flights.where(
        "cancelled = 0 AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL"
    )
    percentiles = exact_percentiles(
        operated, DIRECTED_ROUTE_COLUMNS, "arrival_delay", [50, 90, 99, 100]
    )
    return percentiles.withColumnsRenamed({"observations": "arrivals", "p100": "worst"})


def worst_delays_per_airport(flights: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the flights with the ``top_n`` longest departure delays per origin, including ties.

    Ranks are computed on a histogram of delays and joined back. This avoids sorting each airport's
    flights and keeps tied rows in their input partitions, however many there are.
    """
    delayed = flights.where("origin_airport IS NOT NULL AND departure_delay > 0")
    rank_window = Window.partitionBy("origin_airport").orderBy(
        F.desc("departure_delay")
    )
    ranks = materialize(
        delayed.groupBy("origin_airport", "departure_delay")
        .count()
        .withColumn("longer", F.sum("count").over(rank_window) - F.col("count"))
        .where(f"longer < {top_n:d}")
        .selectExpr(
            "origin_airport", "departure_delay", "int(longer + 1) AS delay_rank"
        )
    )
    return delayed.join(ranks, ["origin_airport", "departure_delay"]).select(
        "origin_airport",
        "delay_rank",
        "year",
        "month",
        "day",
        "airline",
        "flight_number",
        "departure_delay",
        leading_cause().alias("main_cause"),
    )


def chronically_late_flights(
    flights: DataFrame, min_flights: int = 5, delay_threshold_minutes: int = 30
) -> DataFrame:
    """Find services with more than half of a month's flights cancelled or severely delayed."""
    group_keys = ["airline", "flight_number", *DIRECTED_ROUTE_COLUMNS, "year", "month"]
    is_cancelled_or_late = (
        f"cancelled = 1 OR arrival_delay > {delay_threshold_minutes:d}"
    )
    return (
        flights.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS flights"),
            F.expr(f"count_if({is_cancelled_or_late}) AS bad_flights"),
            F.expr("max(arrival_delay) AS worst_arrival_delay"),
        )
        .where(f"flights >= {min_flights:d} AND 2 * bad_flights > flights")
    )
