"""Detect flight records that are outliers for their route.

Each measure gets a robust z-score: its distance from the route's median, in standard deviations
estimated from the route's interquartile range. Outliers therefore cannot mask themselves by
inflating the spread. Routes with few values are shrunk towards the network-wide median and spread.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.routes import route_key
from aerotally.operators.aggregates import exact_percentiles
from aerotally.schema import FLIGHT_KEY
from aerotally.workspace import materialize

REVIEW_THRESHOLD = 6.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

# The minimum spread of each measure, so that a route with identical values does not flag every
# small change. Delays have a long tail of valid values, so their minimum is higher.
MEASURES = {
    "distance": 10,
    "scheduled_time": 6,
    "elapsed_time": 12,
    "air_time": 8,
    "taxi_out": 10,
    "taxi_in": 8,
    "departure_delay": 45,
    "arrival_delay": 45,
}


def score_flight_records(flights: DataFrame) -> DataFrame:
    """Return each record's highest outlier ``score``, with its ``measure``, value and baseline.

    All four are null when every measure of the record is null.
    """
    has_endpoints = F.expr(
        "origin_airport IS NOT NULL AND destination_airport IS NOT NULL"
    )
    keyed_flights = flights.withColumn(
        "route", F.when(has_endpoints, F.xxhash64(*route_key()))
    )
    route_baselines, global_baselines = _compute_baselines(keyed_flights)
    medians, scores = {}, {}
    for name, (median, spread) in global_baselines.items():
        medians[name] = f"coalesce(usual_{name}, {median})"
        spread = f"coalesce(spread_{name}, {spread!r}D)"
        scores[f"score_{name}"] = F.expr(
            f"abs(double({name}) - {medians[name]}) / {spread}"
        )

    def select_by_max_score(expressions: Iterable[str]) -> str:
        return f"get(array({', '.join(expressions)}), highest)"

    return (
        keyed_flights.join(route_baselines, "route", "left")
        .withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .withColumn(
            "highest",
            F.array_position(F.array(*scores), F.col("score")).cast("int") - 1,
        )
        .selectExpr(
            *FLIGHT_KEY,
            "destination_airport",
            "score",
            f"{select_by_max_score(map(repr, MEASURES))} AS measure",
            f"{select_by_max_score(MEASURES)} AS value",
            f"{select_by_max_score(medians.values())} AS usual_value",
        )
    )


def unusual_flight_records(
    flights: DataFrame, min_score: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return the records that score at least ``min_score``, for review before reporting."""
    return score_flight_records(flights).where(F.col("score") >= min_score)


def _compute_baselines(
    keyed_flights: DataFrame,
) -> tuple[DataFrame, dict[str, tuple[int, float]]]:
    """Compute ``usual_<measure>`` and ``spread_<measure>`` per route and for the whole network.

    For a route with n values, the network-wide spread has weight 1/n and the network-wide median
    1/n^2, so shrinkage decays faster for the median than for the spread.
    """
    stack_args = ", ".join(f"{idx}, {name}" for idx, name in enumerate(MEASURES))
    # A null route key represents the whole network.
    unpivoted = keyed_flights.selectExpr(
        "explode(array_distinct(array(route, NULL))) AS route",
        f"stack({len(MEASURES)}, {stack_args}) AS (place, value)",
    )
    quartiles = materialize(
        exact_percentiles(
            unpivoted, ["route", "place"], "value", [25, 50, 75]
        ).selectExpr(
            "route",
            "place",
            "double(observations) AS n",
            "p50 AS median",
            f"(bigint(p75) - p25) / {_NORMAL_IQR}D AS spread",
        )
    )
    global_stats = {
        row.place: row for row in quartiles.where("route IS NULL").collect()
    }

    global_baselines, agg_exprs = {}, []
    for idx, (name, min_spread) in enumerate(MEASURES.items()):
        median, spread = global_stats[idx][-2:] if idx in global_stats else (0, 0.0)
        global_baselines[name] = median, spread = median, float(max(spread, min_spread))
        # In a very small sample an outlier can itself be a quartile, so cap the route's spread.
        route_spread = f"greatest(least(spread, n * {spread!r}D), {min_spread})"
        smoothed_median = f"int(round(median + ({median}D - median) / (n * n)))"
        measure_filter = f"FILTER (WHERE place = {idx})"
        agg_exprs += [
            f"max({smoothed_median}) {measure_filter} AS usual_{name}",
            f"max(((n - 1) * {route_spread} + {spread!r}D) / n) {measure_filter} AS spread_{name}",
        ]
    return (
        materialize(quartiles.groupBy("route").agg(*map(F.expr, agg_exprs))),
        global_baselines,
    )
