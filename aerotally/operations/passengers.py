"""Passenger impact of cancellations and delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.clock import (
    MINUTES_PER_HOUR,
    has_valid_schedule,
    minute_to_timestamp,
    scheduled_epoch_minute,
)
from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS
from aerotally.operators.aggregates import sum_counts
from aerotally.operators.asof import asof_join_forward
from aerotally.operators.slicing import (
    aggregate_within_partitions,
    estimate_num_partitions,
)
from aerotally.schema import FLIGHT_KEY

# Connections are counted in blocks of departure time, so a hub is spread over many partitions.
CONNECTION_BLOCK_MINUTES = 6 * MINUTES_PER_HOUR

# Number of hash buckets for skew detection. Bounds the rows collected to the driver.
TRAFFIC_BUCKETS = 4096

_STATION_KEY = ("airport_code", "airline")


def rebooking_waits(flights: DataFrame, max_wait_hours: int = 48) -> DataFrame:
    """Match each cancelled flight to the next operated flight on its route, on any carrier.

    Ties on departure time are broken by the lowest carrier code. The wait is null if no flight
    departs within ``max_wait_hours``.
    """
    scheduled = _scheduled_flights(flights)
    operated = (
        scheduled.where("cancelled = 0")
        .groupBy(*DIRECTED_ROUTE_COLUMNS, "minute")
        .agg(F.expr("min(airline) AS airline"))
    )
    cancelled = scheduled.where("cancelled = 1")
    max_wait = max_wait_hours * MINUTES_PER_HOUR
    return asof_join_forward(
        cancelled, operated, DIRECTED_ROUTE_COLUMNS, "minute", max_wait
    ).select(
        "airline",
        "flight_number",
        *DIRECTED_ROUTE_COLUMNS,
        minute_to_timestamp("minute").alias("scheduled_at"),
        minute_to_timestamp("next.minute").alias("next_scheduled_at"),
        F.expr("next.airline AS next_airline"),
        F.expr("next.minute - minute AS wait_minutes"),
    )


def missed_connections(
    flights: DataFrame,
    min_gap: int = 45,
    max_gap: int = 180,
    transfer_minutes: int = 30,
) -> DataFrame:
    """Count scheduled and missed connections per airport and carrier.

    An arrival connects to the carrier's departures scheduled ``min_gap`` to ``max_gap`` minutes
    after it. The connection is missed if the actual gap is less than ``transfer_minutes``.

    The number of flight pairs is quadratic in a hub's traffic, so they are counted with running
    sums instead of a self-join. The input is counted first so that the number of partitions
    scales with it. Pre-aggregating duplicates requires an extra shuffle, so it is applied only to
    skewed traffic.
    """
    window_minutes = max_gap - min_gap
    regular_flights, skewed_flights, num_partitions = _split_skewed_traffic(flights)
    regular = _explode_movements(regular_flights, min_gap, transfer_minutes)
    skewed = _explode_movements(skewed_flights, min_gap, transfer_minutes)
    aggregated = aggregate_within_partitions(
        skewed, skewed.columns, num_partitions, F.expr("count(*) AS flights")
    )
    exploded = _explode_arrival_slots(
        _group_movements_by_block(regular, aggregated, window_minutes, num_partitions),
        window_minutes,
    )
    slot_key = [*_STATION_KEY, "block", "visited"]
    running_departures = F.sum("departures").over(
        Window.partitionBy(*slot_key).orderBy("actual")
    )
    return (
        sum_counts(
            exploded, [*slot_key, "actual"], ["departures", "arrivals", "connections"]
        )
        .withColumn("gone_before", running_departures - F.col("departures"))
        .groupBy(*_STATION_KEY)
        .agg(
            F.expr("sum(connections) AS connections"),
            F.expr("sum(arrivals * gone_before) AS missed"),
        )
        .where("connections > 0")
        .withColumn("missed_share", F.expr("missed / connections"))
    )


def _split_skewed_traffic(flights: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the regular flights, the skewed flights and a partition count for all movements.

    A (carrier, airport, day) key is skewed if its bucket exceeds the average size by a tenth of a
    partition's rows. If most records are duplicates, all flights are treated as skewed. The split
    affects only performance, never the result.
    """
    origin_bucket, destination_bucket = (
        F.pmod(F.hash("airline", airport, "year", "month", "day"), TRAFFIC_BUCKETS)
        for airport in DIRECTED_ROUTE_COLUMNS
    )
    bucketed = flights.withColumn(
        "bucket", F.explode(F.array(origin_bucket, destination_bucket))
    )
    # A low-precision estimate per bucket is enough, since the errors cancel out in the sum.
    distinct_count = F.approx_count_distinct(F.hash(*FLIGHT_KEY), rsd=0.2).alias(
        "distinct"
    )
    bucket_stats = (
        bucketed.groupBy("bucket")
        .agg(F.expr("count(*) AS size"), distinct_count)
        .collect()
    )
    total_rows = sum(row.size for row in bucket_stats)
    num_partitions = estimate_num_partitions(flights.sparkSession, total_rows)
    if sum(row.distinct for row in bucket_stats) < total_rows / 2:
        return flights.limit(0), flights, num_partitions

    skew_threshold = total_rows / TRAFFIC_BUCKETS + total_rows / num_partitions / 10
    skewed_buckets = [row.bucket for row in bucket_stats if row.size > skew_threshold]
    if not skewed_buckets:
        return flights, flights.limit(0), num_partitions
    is_skewed = origin_bucket.isin(skewed_buckets) | destination_bucket.isin(
        skewed_buckets
    )
    return flights.where(~is_skewed), flights.where(is_skewed), num_partitions


def _explode_movements(
    flights: DataFrame, min_gap: int, transfer_minutes: int
) -> DataFrame:
    """Explode each flight into a departure row and an arrival row, keyed by airport and carrier.

    For a departure, ``slot`` is its scheduled minute and ``slot + delay`` is when it actually
    leaves. For an arrival, ``slot`` is the earliest scheduled minute it can connect to and
    ``slot + delay`` is the earliest its passengers can actually board.
    """
    departure = """struct(
        origin_airport AS airport_code, false AS is_arrival,
        minute AS slot, bigint(departure_delay) AS delay)"""
    arrival = f"""struct(
        destination_airport AS airport_code, true AS is_arrival,
        minute + scheduled_time + {min_gap:d} AS slot,
        bigint(arrival_delay) + {transfer_minutes - min_gap:d} AS delay)"""
    return (
        _scheduled_flights(flights)
        .where("cancelled = 0 AND airline IS NOT NULL AND scheduled_time > 0")
        .where("departure_delay IS NOT NULL AND arrival_delay IS NOT NULL")
        .selectExpr("airline", f"explode(array({departure}, {arrival})) AS movement")
        .select("airline", "movement.*")
    )


def _group_movements_by_block(
    regular: DataFrame, aggregated: DataFrame, window_minutes: int, num_partitions: int
) -> DataFrame:
    """Co-partition each block's ``departures`` with the ``arrivals`` whose window overlaps it.

    Each ``aggregated`` row represents ``flights`` movements. A count may be split over several
    rows, which are summed downstream.
    """
    block_size = CONNECTION_BLOCK_MINUTES
    # Replicate each arrival to every block its connection window overlaps. Departures get null.
    block_offsets = f"IF(is_arrival, sequence(0, floor((pmod(slot, {block_size}) + {window_minutes}) / {block_size})), NULL)"
    regular, aggregated = (
        movements.withColumn("ahead", F.explode_outer(F.expr(block_offsets))).drop(
            "is_arrival"
        )
        for movements in (regular, aggregated)
    )
    block = F.expr(f"floor(slot / {block_size}) + zeroifnull(ahead)")
    aggregated = aggregated.withColumn("block", block).repartition(
        num_partitions, *_STATION_KEY, "block"
    )
    # Regular rows dominate the shuffle, so add their block and count columns only after it.
    regular = regular.repartition(num_partitions, *_STATION_KEY, block)
    regular = regular.withColumns({"block": block, "flights": F.lit(1).cast("long")})
    # Both sides are co-partitioned, so the windows over their union need no shuffle.
    return regular.unionByName(aggregated).selectExpr(
        *_STATION_KEY,
        "block",
        "slot",
        "slot + delay AS actual",
        "IF(ahead IS NULL, flights, 0) AS departures",
        "IF(ahead IS NULL, 0, flights) AS arrivals",
    )


def _explode_arrival_slots(movements: DataFrame, window_minutes: int) -> DataFrame:
    """Explode each arrival over the slots it might miss, counting its ``connections`` once.

    ``visited`` takes the arrival's own slot, plus any later slot whose departures it would miss if
    they had the block's minimum delay. On-time arrivals rarely produce extra rows. Arrivals with
    no connecting departure (``offered = 0``) are dropped; departures count themselves and stay.
    """
    block_window = Window.partitionBy(*_STATION_KEY, "block").orderBy("slot")
    unbounded_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def count_departures_through(offset: int) -> Column:
        frame = block_window.rangeBetween(Window.unboundedPreceding, offset)
        return F.zeroifnull(F.sum("departures").over(frame))

    window_columns = {
        "offered": count_departures_through(window_minutes)
        - count_departures_through(-1),
        "used_slots": F.expr("collect_set(IF(departures > 0, slot, NULL))").over(
            unbounded_window
        ),
        "head_start": F.expr("max(IF(departures > 0, slot - actual, NULL))").over(
            unbounded_window
        ),
    }
    at_risk_slots = """IF(arrivals > 0 AND last_at_risk > slot,
                    filter(used_slots, used -> used > slot AND used <= last_at_risk), array())"""
    return (
        movements.withColumns(window_columns)
        .where("offered > 0")
        .withColumn(
            "last_at_risk",
            F.expr(f"least(slot + {window_minutes}, actual + head_start - 1)"),
        )
        .withColumn("visited", F.expr(f"explode(array(slot) || {at_risk_slots})"))
        .withColumn("departures", F.expr("IF(visited = slot, departures, 0)"))
        .withColumn("connections", F.expr("IF(visited = slot, arrivals * offered, 0)"))
    )


def _scheduled_flights(flights: DataFrame) -> DataFrame:
    return (
        flights.where("origin_airport IS NOT NULL AND destination_airport IS NOT NULL")
        .where(has_valid_schedule())
        .withColumn("minute", scheduled_epoch_minute())
    )
