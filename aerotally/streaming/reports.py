"""Streaming jobs that maintain the standard reports and the hourly airport board.

The standard reports key their state by code and look up names only when publishing, so the state
stays small and a corrected lookup table applies to all history after a restart.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerotally.functions.clock import (
    MINUTES_PER_HOUR,
    has_valid_schedule,
    minute_to_timestamp,
    year_month_columns,
    scheduled_epoch_minute,
)
from aerotally.functions.delays import LATE_THRESHOLD_MINUTES
from aerotally.operators.aggregates import sum_counts
from aerotally.operators.lookups import resolve_origin_names
from aerotally.reports import standard
from aerotally.sources.partitioned import PartitionedTable
from aerotally.sources.targets import Target
from aerotally.streaming.feeds import StreamRunner
from aerotally.workspace import cached

MONTHLY_COUNTS_TABLE = "total_flights_monthly"
ON_TIME_TABLE = "on_time_airline_percentage"
AIRPORT_REASONS_TABLE = "airport_reasons"

_BOARD_SCHEMA = """origin_airport string, hour_start timestamp_ntz, flights bigint,
                   cancelled_flights bigint, late_departures bigint, max_departure_delay int,
                   year int, month int"""


def maintain_monthly_flight_counts(
    flights: DataFrame,
    airlines: DataFrame,
    airports: DataFrame,
    target: Target,
    runner: StreamRunner,
) -> StreamingQuery:
    """Republish the monthly flight counts after every batch."""
    keys = ["airline", "origin_airport", "month"]
    counts = sum_counts(standard.tally(flights), keys, ["number_of_flights"])
    build_report = partial(
        standard.monthly_flight_totals, airlines=airlines, airports=airports
    )
    return _republish(counts, build_report, target, MONTHLY_COUNTS_TABLE, runner)


def maintain_on_time_percentage(
    flights: DataFrame,
    airlines: DataFrame,
    target: Target,
    runner: StreamRunner,
    year: int = standard.REPORT_YEAR,
) -> StreamingQuery:
    """Republish the on-time percentages after every batch."""
    counts = sum_counts(
        standard.tally(flights, year), ["airline"], ["on_time", "total_flights"]
    )
    build_report = partial(standard.on_time_percentage, airlines=airlines)
    return _republish(counts, build_report, target, ON_TIME_TABLE, runner)


def maintain_airport_reasons(
    flights: DataFrame, airports: DataFrame, target: Target, runner: StreamRunner
) -> StreamingQuery:
    """Republish the cancellation and delay reasons for each airport with at least one flight."""
    keys = ["origin_airport", "cancellation_reason"]
    counts = sum_counts(standard.tally(flights), keys, standard.DELAY_COUNT_COLUMNS)

    def build_report(running_counts: DataFrame) -> DataFrame:
        totals = (
            resolve_origin_names(running_counts, airports)
            .groupBy("airport")
            .agg(
                F.expr(
                    "sort_array(collect_set(cancellation_reason)) AS cancellation_reasons"
                ),
                *[
                    F.expr(f"sum({name}) AS {name}")
                    for name in standard.DELAY_COUNT_COLUMNS
                ],
            )
        )
        return standard.with_delay_reasons(totals).drop(*standard.DELAY_COUNT_COLUMNS)

    return _republish(counts, build_report, target, AIRPORT_REASONS_TABLE, runner)


def hourly_board_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the hourly airport board table, partitioned by year and month."""
    return PartitionedTable(spark, path, StructType.fromDDL(_BOARD_SCHEMA))


def maintain_hourly_board(
    flights: DataFrame, board: PartitionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Incrementally aggregate departures, cancellations and delays per airport and scheduled hour.

    Late-arriving records update their scheduled hour, with no cutoff. Merges are idempotent per
    batch ID, and the board table is the job's only state. Only the monthly partitions affected by
    a batch are rewritten.
    """
    hour = F.floor(scheduled_epoch_minute() / MINUTES_PER_HOUR)
    departures = (
        flights.where("origin_airport IS NOT NULL")
        .where(has_valid_schedule())
        .withColumn("hour", hour)
        .select(
            "origin_airport",
            minute_to_timestamp(f"hour * {MINUTES_PER_HOUR}").alias("hour_start"),
            F.expr("1L AS flights"),
            F.expr("IF(cancelled = 1, 1L, 0L) AS cancelled_flights"),
            F.expr(
                f"IF(departure_delay >= {LATE_THRESHOLD_MINUTES}, 1L, 0L) AS late_departures"
            ),
            F.expr("departure_delay AS max_departure_delay"),
        )
        .withColumns(year_month_columns("hour_start"))
    )
    return runner.for_each_batch(
        departures, lambda df, batch_id: board.merge(df, _merge_hourly_counts, batch_id)
    )


def _merge_hourly_counts(board: DataFrame, departures: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("flights", "cancelled_flights", "late_departures")
    ]
    grouped = board.unionByName(departures).groupBy(
        "origin_airport", "hour_start", "year", "month"
    )
    return grouped.agg(*sums, F.expr("max(max_departure_delay) AS max_departure_delay"))


def _republish(
    counts: DataFrame,
    build_report: Callable[[DataFrame], DataFrame],
    target: Target,
    table_name: str,
    runner: StreamRunner,
) -> StreamingQuery:
    def publish(running_counts: DataFrame, _: str) -> None:
        # Force evaluation: Spark commits state only when the batch is read, and a join to an empty
        # lookup table would skip that read.
        with cached(running_counts):
            running_counts.count()
            target.overwrite(build_report(running_counts), table_name)

    return runner.for_each_batch(counts, publish, "complete")
