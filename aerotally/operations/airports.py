"""Disruption periods and peak departure hours at airports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.clock import (
    MINUTES_PER_HOUR,
    flight_date,
    is_valid_date,
    has_valid_schedule,
    minute_to_timestamp,
    scheduled_epoch_minute,
)
from aerotally.functions.delays import LATE_THRESHOLD_MINUTES


def airport_disruption_spells(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive days with at least a third of departures late or cancelled."""
    is_disrupted = f"cancelled = 1 OR departure_delay >= {LATE_THRESHOLD_MINUTES}"
    disrupted_days = (
        flights.where("origin_airport IS NOT NULL")
        .where(is_valid_date())
        .groupBy("origin_airport", flight_date().alias("flight_date"))
        .agg(
            F.expr("count(*) AS flights"),
            F.expr(f"count_if({is_disrupted}) AS disrupted"),
        )
        .where("3 * disrupted >= flights")
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    row_number = F.row_number().over(
        Window.partitionBy("origin_airport").orderBy("flight_date")
    )
    return (
        disrupted_days.withColumn("spell", F.date_sub("flight_date", row_number))
        .groupBy("origin_airport", "spell")
        .agg(
            F.expr("min(flight_date) AS first_day"),
            F.expr("max(flight_date) AS last_day"),
            F.expr("int(count(*)) AS spell_days"),
            F.expr("sum(flights) AS flights"),
            F.expr("sum(disrupted) AS disrupted_flights"),
        )
        .where(f"spell_days >= {min_days:d}")
        .drop("spell")
    )


def airport_peak_hour(flights: DataFrame) -> DataFrame:
    """Find the 60-minute window with the most scheduled departures per airport and month.

    Ties go to the earliest window. The window slides over per-minute counts, partitioned by airport
    and month. It may extend past the month's end, so the first minutes of each month are also
    replicated into the previous month's partition.
    """
    lookahead = MINUTES_PER_HOUR - 1
    departure_month = F.trunc(minute_to_timestamp("minute").cast("date"), "month")
    earliest_month = F.trunc(
        minute_to_timestamp(f"minute - {lookahead}").cast("date"), "month"
    )
    hour_window = (
        Window.partitionBy("origin_airport", "period")
        .orderBy("minute")
        .rangeBetween(0, lookahead)
    )
    return (
        flights.where("origin_airport IS NOT NULL")
        .where(has_valid_schedule())
        .groupBy("origin_airport", scheduled_epoch_minute().alias("minute"))
        .count()
        .withColumn(
            "period",
            F.explode(F.array_distinct(F.array(departure_month, earliest_month))),
        )
        .withColumn("load", F.sum("count").over(hour_window))
        .where(F.col("period") == departure_month)
        .groupBy("origin_airport", "period")
        .agg(
            F.expr("min_by(minute, struct(-load, minute)) AS peak_minute"),
            F.expr("max(load) AS peak_departures"),
        )
        .select(
            "origin_airport",
            F.expr("year(period) AS year"),
            F.expr("month(period) AS month"),
            minute_to_timestamp("peak_minute").alias("peak_start"),
            "peak_departures",
        )
    )
