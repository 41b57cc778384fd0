"""Merge time intervals into sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge intervals (integers ``first`` to ``last``) that overlap or are within ``max_gap``.

    ``sum_columns`` are summed per session. An event is a zero-length interval. The output can be
    merged again with new intervals, which is how late events are added to sessions.

    Intervals that start in the same ``max_gap``-wide bucket always share a session, so they are
    combined before the shuffle. This leaves at most one row per key and bucket.
    """
    aggregates = [F.expr("min(first) AS first"), F.expr("max(last) AS last")]
    aggregates += [F.expr(f"sum({name}) AS {name}") for name in sum_columns]
    buckets = intervals.groupBy(
        *keys, F.expr(f"floor(first / {max_gap:d}) AS slot")
    ).agg(*aggregates)
    window = Window.partitionBy(*keys).orderBy("slot")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("after_break", F.col("first") - previous_max_end > max_gap)
        .withColumn("session", F.count_if("after_break").over(window))
        .groupBy(*keys, "session")
        .agg(*aggregates)
        .drop("session")
    )
