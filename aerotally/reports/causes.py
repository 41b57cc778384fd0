"""Reports on delay causes and cancellation reasons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.delays import (
    delay_filter,
    join_labels,
    label_list,
    leading_cause,
)
from aerotally.operators.aggregates import sum_counts
from aerotally.operators.lookups import resolve_origin_names, totals_by_origin
from aerotally.schema import CAUSES, DELAYS

CAUSE_SHARES = tuple(name.replace("_delay", "_share") for name in CAUSES)


def cancellation_reason_shares(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each reason's share of an airport's cancellations and of its total flights."""
    indicators = flights.selectExpr(
        "origin_airport",
        "cancellation_reason",
        "1 AS flights",
        "IF(cancelled = 1, 1, 0) AS cancellations",
    )
    totals = totals_by_origin(
        indicators, airports, ["flights", "cancellations"], keys=["cancellation_reason"]
    )
    airport_window = Window.partitionBy("airport")
    shares = {
        "share_of_cancellations": F.try_divide(
            "cancellations", F.sum("cancellations").over(airport_window)
        ),
        "share_of_flights": F.try_divide(
            "cancellations", F.sum("flights").over(airport_window)
        ),
    }
    return totals.withColumns(shares).where("cancellations > 0").drop("flights")


def positive_delay_reasons(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count and sum the positive values of each delay column per origin airport."""
    by_code = flights.groupBy("origin_airport").agg(
        *[
            F.struct(
                F.expr(f"count_if({name} > 0) AS flights"),
                F.expr(f"sum(greatest({name}, 0)) AS delay_minutes"),
            ).alias(name.upper())
            for name in DELAYS
        ]
    )
    positive_delays = (
        by_code.unpivot("origin_airport", None, "delay_reason", "total")
        .select("origin_airport", "delay_reason", "total.*")
        .where("flights > 0")
    )
    return sum_counts(
        resolve_origin_names(positive_delays, airports),
        ["airport", "delay_reason"],
        ["flights", "delay_minutes"],
    )


def delay_presence_patterns(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Count each combination of non-null delay columns per origin airport."""
    non_null_flags = [F.expr(f"{name} IS NOT NULL AS has_{name}") for name in DELAYS]
    by_code = (
        flights.where(delay_filter())
        .groupBy("origin_airport", *non_null_flags)
        .agg(F.expr("count(*) AS flights"))
        .withColumn(
            "delay_pattern",
            join_labels(label_list({name: f"has_{name}" for name in DELAYS})),
        )
    )
    with_names = resolve_origin_names(by_code, airports)
    return sum_counts(with_names, ["airport", "delay_pattern"], ["flights"]).withColumn(
        "airport_flights", F.sum("flights").over(Window.partitionBy("airport"))
    )


def cause_shares(flights: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each cause's share of a group's positive cause minutes, omitting groups with none."""
    cause_minutes = flights.groupBy(*group_keys).agg(
        *[F.expr(f"sum(greatest({name}, 0)) AS {name}") for name in CAUSES]
    )
    shares = [
        F.expr(f"{cause} / total_minutes AS {share}")
        for cause, share in zip(CAUSES, CAUSE_SHARES)
    ]
    return (
        cause_minutes.withColumn("total_minutes", F.expr(" + ".join(CAUSES)))
        .where("total_minutes > 0")
        .select(
            *group_keys,
            "total_minutes",
            *shares,
            leading_cause().alias("leading_cause"),
        )
    )


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Break down each carrier code's monthly delay minutes by cause, with the leading cause."""
    return cause_shares(flights, ["airline", "year", "month"])
