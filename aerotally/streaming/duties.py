"""Sessionize a stream of flights into duty periods for each aircraft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from aerotally.functions.clock import (
    MINUTES_PER_HOUR,
    minute_to_timestamp,
    year_month_columns,
    timestamp_to_minute,
)
from aerotally.operations.aircraft import aircraft_legs
from aerotally.operators.sessions import merge_intervals
from aerotally.sources.partitioned import PartitionKey, PartitionedTable, PartitionSizes
from aerotally.streaming.feeds import StreamRunner

# A gap longer than this between consecutive scheduled departures starts a new duty.
DUTY_GAP_MINUTES = 6 * MINUTES_PER_HOUR

_SCHEMA = """tail_number string, first_departure timestamp_ntz, last_departure timestamp_ntz,
             legs bigint, air_minutes bigint, year int, month int"""
_SUM_COLUMNS = ("legs", "air_minutes")


def duties_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of duties, including open ones, partitioned by start year and month."""
    return PartitionedTable(spark, path, StructType.fromDDL(_SCHEMA))


def maintain_aircraft_duties(
    flights: DataFrame, table: PartitionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Merge each micro-batch of legs into the duties table. A late leg can merge two duties."""
    legs = aircraft_legs(flights).selectExpr(
        "tail_number",
        "minute AS first",
        "minute AS last",
        "1L AS legs",
        "coalesce(air_time, 0L) AS air_minutes",
    )

    def merge_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.merge(
            batch_df,
            _merge_duties,
            batch_id,
            lambda df: _find_affected_partitions(table, df),
        )

    return runner.for_each_batch(legs, merge_batch)


def _merge_duties(stored: DataFrame, legs: DataFrame) -> DataFrame:
    stored_intervals = stored.select(
        "tail_number",
        timestamp_to_minute("first_departure").alias("first"),
        timestamp_to_minute("last_departure").alias("last"),
        *_SUM_COLUMNS,
    )
    return _with_time_columns(
        merge_intervals(
            stored_intervals.unionByName(legs),
            ["tail_number"],
            DUTY_GAP_MINUTES,
            _SUM_COLUMNS,
        )
    )


def _with_time_columns(intervals: DataFrame) -> DataFrame:
    departures = {
        f"{bound}_departure": minute_to_timestamp(bound) for bound in ("first", "last")
    }
    return intervals.withColumns(departures).withColumns(
        year_month_columns("first_departure")
    )


def _find_affected_partitions(
    table: PartitionedTable, legs: DataFrame
) -> PartitionSizes:
    """Return the partitions of the new legs and of any stored duties they may merge with.

    A duty can span months, so stored partitions are matched on the time range their duties cover.
    """
    batch_bounds = _partition_time_bounds(_with_time_columns(legs))
    if not batch_bounds:
        return {}
    # Let the scan skip files whose duties ended too early to merge with any leg in the batch.
    cutoff = min(first for first, _, _ in batch_bounds.values()) - DUTY_GAP_MINUTES
    recent_duties = table.read().where(
        F.col("last_departure") >= minute_to_timestamp(str(cutoff))
    )
    overlapping = {
        partition: 0
        for partition, (first, last, _) in _partition_time_bounds(recent_duties).items()
        for batch_first, batch_last, _ in batch_bounds.values()
        if first - DUTY_GAP_MINUTES <= batch_last
        and batch_first <= last + DUTY_GAP_MINUTES
    }
    return overlapping | {
        partition: size for partition, (_, _, size) in batch_bounds.items()
    }


def _partition_time_bounds(
    duties: DataFrame,
) -> dict[PartitionKey, tuple[int, int, int]]:
    """Return the first and last departure minute and the row count for each partition."""
    bounds = duties.groupBy("year", "month").agg(
        timestamp_to_minute("min(first_departure)"),
        timestamp_to_minute("max(last_departure)"),
        F.count("*"),
    )
    return {row[:2]: row[2:] for row in bounds.collect()}
