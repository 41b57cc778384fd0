"""Turnaround times and delay propagation across each aircraft's consecutive legs.

A placeholder tail number can cover a large share of all flights and skew the data, so neither job
sorts an aircraft's whole history in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.clock import (
    MINUTES_PER_DAY,
    has_valid_schedule,
    minute_to_timestamp,
    scheduled_epoch_minute,
)
from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS
from aerotally.operators.numbering import find_skewed_groups, number_rows

# Chains are first built within time blocks of this many minutes, with at most one leg per minute.
CHAIN_BLOCK_MINUTES = 32 * MINUTES_PER_DAY


def aircraft_legs(flights: DataFrame) -> DataFrame:
    """Return operated flights that have a tail number, adding their scheduled epoch ``minute``."""
    legs = flights.where("cancelled = 0 AND tail_number IS NOT NULL").where(
        has_valid_schedule()
    )
    return legs.withColumn("minute", scheduled_epoch_minute())


def aircraft_turnarounds(flights: DataFrame) -> DataFrame:
    """Compute the ground time before every leg except an aircraft's first.

    ``continuous`` is false where the origin differs from the previous leg's destination, which
    indicates a missing record or a wrong tail number. Duplicate records count as one leg.
    """
    order_cols = ["departed", *DIRECTED_ROUTE_COLUMNS, "elapsed_time"]
    legs = (
        aircraft_legs(flights)
        .withColumn("departed", F.expr("minute + departure_delay"))
        .dropna(subset=[*DIRECTED_ROUTE_COLUMNS, "departure_delay", "elapsed_time"])
        .select("tail_number", *order_cols)
        .distinct()
    )
    numbered_legs = number_rows(
        legs,
        ["tail_number"],
        order_cols,
        "leg_no",
        previous=["departed", "elapsed_time", "destination_airport"],
        heavy=find_skewed_groups(
            flights.where("tail_number IS NOT NULL"), ["tail_number"]
        ),
    )
    return numbered_legs.where("leg_no > 1").select(
        "tail_number",
        "leg_no",
        minute_to_timestamp("departed").alias("departed_at"),
        "origin_airport",
        F.expr("previous.destination_airport AS previous_destination"),
        F.expr(
            "departed - previous.departed - previous.elapsed_time AS ground_minutes"
        ),
        F.expr("previous.destination_airport = origin_airport AS continuous"),
    )


def knock_on_delay_chains(
    flights: DataFrame, block_minutes: int = CHAIN_BLOCK_MINUTES
) -> DataFrame:
    """Find chains of legs in which each late arrival causes a late-aircraft delay on the next.

    Each row describes a chain's first leg and the total late-aircraft delay of its later legs.
    ``block_minutes`` controls the partition size and has no effect on the result.
    """
    legs = (
        aircraft_legs(flights)
        .groupBy("tail_number", "minute")
        .agg(
            F.expr("min(origin_airport) AS origin_airport"),
            F.expr("max(arrival_delay) AS arrival_delay"),
            F.expr("max(late_aircraft_delay) AS inherited"),
        )
        .selectExpr(
            "tail_number",
            f"floor(minute / {block_minutes:d}) AS block",
            "true AS may_continue",
            "minute AS first_minute",
            "minute AS last_minute",
            "origin_airport",
            "inherited",
            "arrival_delay AS first_arrival_delay",
            "arrival_delay AS last_arrival_delay",
            "1L AS legs",
            "0L AS passed_on_minutes",
        )
    )
    # Only a block's first and last segments can continue into another block. These few are merged
    # again in one partition per aircraft, while the complete chains stay in their blocks.
    segments = _merge_chain_segments(legs).withColumn(
        "block", F.expr("IF(at_edge, NULL, block)")
    )
    return (
        _merge_chain_segments(segments)
        .where("legs > 1")
        .select(
            "tail_number",
            minute_to_timestamp("first_minute").alias("started_at"),
            "origin_airport",
            "first_arrival_delay",
            "legs",
            "passed_on_minutes",
        )
    )


def _merge_chain_segments(segments: DataFrame) -> DataFrame:
    """Merge consecutive segments of a chain within each block. A segment has one or more legs."""
    block_window = Window.partitionBy("tail_number", "block").orderBy("first_minute")
    follows_late_leg = (
        F.expr("may_continue AND inherited > 0")
        & (F.lag("last_arrival_delay").over(block_window) > 0)
        & (
            F.col("first_minute") - F.lag("last_minute").over(block_window)
            <= MINUTES_PER_DAY
        )
    )
    return (
        segments.withColumn("starts", ~follows_late_leg.eqNullSafe(True))
        .withColumns(
            {
                "chain": F.count_if("starts").over(block_window),
                "next_starts": F.lead("starts").over(block_window),
            }
        )
        .withColumn("at_edge", F.expr("chain = 1 OR next_starts IS NULL"))
        .where("at_edge OR legs > 1 OR NOT (starts AND next_starts)")
        .groupBy("tail_number", "block", "chain")
        .agg(
            F.expr("chain = 1 AS may_continue"),
            F.expr("bool_or(at_edge) AS at_edge"),
            F.expr("min(first_minute) AS first_minute"),
            F.expr("max(last_minute) AS last_minute"),
            F.expr("min_by(origin_airport, first_minute) AS origin_airport"),
            F.expr("min_by(inherited, first_minute) AS inherited"),
            F.expr("min_by(first_arrival_delay, first_minute) AS first_arrival_delay"),
            F.expr("max_by(last_arrival_delay, first_minute) AS last_arrival_delay"),
            F.expr("sum(legs) AS legs"),
            F.expr(
                "sum(passed_on_minutes + IF(starts, 0, inherited)) AS passed_on_minutes"
            ),
        )
    )
