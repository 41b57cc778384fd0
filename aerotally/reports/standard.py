"""The standard reports.

Each report reads *base counts*: the reports' grouping keys with additive count columns.
``tally(flights)`` builds them as a lazy projection, so a single report scans only the columns it
needs. ``roll_up_counts`` pre-aggregates them into a table that scales with the route network rather
than the number of flights, so all reports can share one pass or be updated by a streaming job.

The metrics keep their long-published definitions, even where these differ from what a title
suggests. :mod:`aerotally.reports.punctuality`, :mod:`aerotally.reports.causes` and
:mod:`aerotally.reports.routes` have the stricter counterparts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.delays import all_null_or_zero, delay_filter, label_list
from aerotally.functions.ratios import percentage
from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS, ROUTE_COLUMNS, route_key
from aerotally.operators.aggregates import first_per_group, sum_counts
from aerotally.operators.lookups import (
    resolve_airline_names,
    resolve_origin_names,
    totals_by_airline,
    totals_by_origin,
)
from aerotally.schema import DELAYS

REPORT_YEAR = 2015

BASE_COUNT_KEYS = (
    "airline",
    "origin_airport",
    "destination_airport",
    "month",
    "cancellation_reason",
)
DELAY_COUNT_COLUMNS = tuple(f"count_{name}" for name in DELAYS)
BASE_COUNT_COLUMNS = (
    "number_of_flights",
    "total_flights",
    "on_time",
    "delays",
    *DELAY_COUNT_COLUMNS,
)


def tally(flights: DataFrame, year: int = REPORT_YEAR) -> DataFrame:
    """Project each flight record to its grouping keys and the 0/1 indicators the reports sum.

    - ``number_of_flights``: every record.
    - ``total_flights``: operated flights of any year.
    - ``on_time``: records of ``year`` whose delays are all null or 0, cancelled or not.
    - ``delays``: records that match the reports' broad delay filter.
    - ``count_<delay>``: records that match the filter and are non-null in that delay column.
    """
    flagged = flights.withColumns(
        {"_no_delay": all_null_or_zero(), "_counted": delay_filter()}
    )
    return flagged.selectExpr(
        *BASE_COUNT_KEYS,
        "1 AS number_of_flights",
        "IF(cancelled = 0, 1, 0) AS total_flights",
        f"IF(year = {year:d} AND _no_delay, 1, 0) AS on_time",
        "IF(_counted, 1, 0) AS delays",
        *[
            f"IF({name} IS NOT NULL AND _counted, 1, 0) AS count_{name}"
            for name in DELAYS
        ],
    )


def roll_up_counts(counts: DataFrame) -> DataFrame:
    """Aggregate base counts to the coarsest grain that still supports every report."""
    return sum_counts(counts, BASE_COUNT_KEYS, BASE_COUNT_COLUMNS)


def monthly_flight_totals(
    counts: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Count flights, cancelled or not, per carrier name, origin name and month across all years."""
    by_code = sum_counts(
        counts, ["airline", "origin_airport", "month"], ["number_of_flights"]
    )
    with_names = resolve_origin_names(
        resolve_airline_names(by_code, airlines), airports
    )
    return sum_counts(
        with_names, ["airline", "airport", "month"], ["number_of_flights"]
    )


def monthly_flight_counts(
    counts: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return :func:`monthly_flight_totals` sorted by ascending flight count."""
    return monthly_flight_totals(counts, airlines, airports).orderBy(
        "number_of_flights"
    )


def on_time_percentage(counts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Compute the report year's on-time records as a percentage of all years' operated flights.

    The two counts cover different records, so the percentage can exceed 100. A carrier appears
    only if its name is non-null and both counts are positive.
    """
    return (
        totals_by_airline(counts, airlines, ["on_time", "total_flights"])
        .where("airline IS NOT NULL AND on_time > 0 AND total_flights > 0")
        .withColumn("on_time_percentage", percentage("on_time", "total_flights"))
    )


def delay_counts_by_airline(counts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Count records that match the broad delay filter per carrier name, in descending order."""
    totals = totals_by_airline(counts, airlines, ["delays"])
    return totals.where("delays > 0").orderBy(F.desc("delays"))


def cancellation_reasons(counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each origin's distinct reason codes, whether or not the flight is marked cancelled."""
    with_reason = counts.where("cancellation_reason IS NOT NULL")
    by_code = with_reason.select("origin_airport", "cancellation_reason").distinct()
    return (
        resolve_origin_names(by_code, airports)
        .select("airport", "cancellation_reason")
        .distinct()
    )


def delay_reasons(counts: DataFrame, airports: DataFrame) -> DataFrame:
    """List the delay columns with any non-null value at each origin, including zero or negative."""
    return with_delay_reasons(_delay_totals(counts, airports)).select(
        "airport", "delay_reasons"
    )


def with_delay_reasons(totals: DataFrame) -> DataFrame:
    """Add ``delay_reasons``, an array of the labels whose ``count_<delay>`` is positive."""
    labels = label_list({name: f"count_{name} > 0" for name in DELAYS})
    return totals.withColumn("delay_reasons", labels)


def delay_reason_counts(counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each delay column's label and non-null count per origin, all as strings."""
    select_exprs = []
    for name in DELAYS:
        select_exprs += [
            f"'{name.upper()}' AS {name}",
            f"string(count_{name}) AS count_{name}",
        ]
    return _delay_totals(counts, airports).selectExpr("airport", *select_exprs)


def delay_reason_summary(counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Return :func:`delay_reason_counts` as one array of alternating labels and counts."""
    reason_counts = delay_reason_counts(counts, airports)
    return reason_counts.select(
        "airport", F.array(*reason_counts.columns[1:]).alias("delay_reasons")
    )


def unique_routes(counts: DataFrame, airlines: DataFrame) -> DataFrame:
    """Deduplicate to one flight per route, keeping the first by origin, then carrier name.

    Only carriers in ``airlines`` are considered.
    """
    airline_routes = resolve_airline_names(
        counts.select("airline", *DIRECTED_ROUTE_COLUMNS).distinct(), airlines
    )
    with_route_key = airline_routes.select("*", *route_key())
    deduplicated = first_per_group(
        with_route_key, ROUTE_COLUMNS, ["origin_airport", "airline"]
    )
    return deduplicated.select("airline", *DIRECTED_ROUTE_COLUMNS)


def _delay_totals(counts: DataFrame, airports: DataFrame) -> DataFrame:
    return totals_by_origin(counts, airports, ["delays", *DELAY_COUNT_COLUMNS]).where(
        "delays > 0"
    )
