"""Drill-down queries over a data directory.

These use the same predicates, joins and keys as the standard reports, but return intermediate
results: the records that a report counts, and its subtotals per carrier or airport code.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.delays import (
    all_null_or_zero,
    any_positive,
    delay_filter,
    join_labels,
    label_if_present,
    recorded_delays,
)
from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS, ROUTE_COLUMNS, route_key
from aerotally.operators import lookups
from aerotally.operators.aggregates import (
    collect_sets,
    count_flights,
    count_non_null,
    first_per_group,
    sum_counts,
)
from aerotally.operators.numbering import number_rows
from aerotally.reports import standard
from aerotally.schema import DELAYS, FLIGHT_KEY
from aerotally.sources import views
from aerotally.sources.tables import (
    read_airlines,
    read_airports,
    read_flight_tables,
    read_flights,
)
from aerotally.workspace import materialize

INPUT_ROW_COUNTS_SQL = """
    SELECT 'flights' AS view_name, count(*) AS row_count FROM flights
    UNION ALL SELECT 'airlines', count(*) FROM airlines
    UNION ALL SELECT 'airports', count(*) FROM airports
"""


def _select_delay_labels(flights: DataFrame, *key_columns: str) -> DataFrame:
    return flights.select(
        *key_columns, *[label_if_present(name).alias(name) for name in DELAYS]
    )


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three SQL views."""
    return views.sql_over_views(
        read_flight_tables(spark, data_dir), INPUT_ROW_COUNTS_SQL
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich flights with carrier and origin airport names for ad hoc analysis."""
    return lookups.star_join(*read_flight_tables(spark, data_dir)).selectExpr(
        "year",
        "month",
        "day",
        "airline AS airline_code",
        "airline_name",
        "flight_number",
        "origin_airport",
        "origin_name",
        "destination_airport",
        "cancelled",
        "departure_delay",
        "arrival_delay",
    )


def flights_of_listed_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier reports' source records with their matched airline names."""
    joined = lookups.join_airline(
        read_flights(spark, data_dir), read_airlines(spark, data_dir)
    )
    return joined.select(*FLIGHT_KEY, "airline_name")


def flights_from_listed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport reports' source records with their matched origin airport names."""
    flights = read_flights(spark, data_dir)
    joined = lookups.join_origin_airport(flights, read_airports(spark, data_dir))
    return joined.select(*FLIGHT_KEY, "origin_name")


def flight_delay_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each flight using the reports' on-time and delay predicates and a positive-delay check."""
    return read_flights(spark, data_dir).select(
        *FLIGHT_KEY,
        all_null_or_zero().alias("on_time"),
        delay_filter().alias("counts_as_delay"),
        any_positive().alias("late"),
        join_labels(recorded_delays()).alias("recorded_delays"),
    )


def flight_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's departure and arrival delays and the minutes recovered en route."""
    return read_flights(spark, data_dir).selectExpr(
        *FLIGHT_KEY,
        "departure_delay",
        "arrival_delay",
        "bigint(departure_delay) - arrival_delay AS minutes_made_up",
    )


def flight_delay_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels that each flight contributes to its airport's delay reasons."""
    return _select_delay_labels(read_flights(spark, data_dir), *FLIGHT_KEY)


def operated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-cancelled flights, the denominator of the on-time percentage."""
    return read_flights(spark, data_dir).where("cancelled = 0").select(*FLIGHT_KEY)


def flights_without_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights matching the on-time predicate; many of them are cancelled."""
    return (
        read_flights(spark, data_dir)
        .where(all_null_or_zero())
        .select(*FLIGHT_KEY, "cancelled")
    )


def flights_counted_as_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights matching the reports' permissive delay predicate."""
    return read_flights(spark, data_dir).where(delay_filter()).select(*FLIGHT_KEY)


def flights_with_cancellation_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with a cancellation reason, plus the cancelled flag the report ignores."""
    with_reason = read_flights(spark, data_dir).where("cancellation_reason IS NOT NULL")
    return with_reason.select(*FLIGHT_KEY, "cancelled", "cancellation_reason")


def numbered_airline_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers per carrier code in key order, for pagination or audit references."""
    flight_keys = read_flights(spark, data_dir).select(*FLIGHT_KEY)
    order_columns = [name for name in FLIGHT_KEY if name != "airline"]
    return number_rows(flight_keys, ["airline"], order_columns, "record_no")


def first_flight_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's earliest dated record, showing when it first appeared in the reports."""
    date_columns = ["year", "month", "day"]
    dated_flights = read_flights(spark, data_dir).dropna(subset=date_columns)
    return first_per_group(
        dated_flights.select(*route_key(), *FLIGHT_KEY), ROUTE_COLUMNS, date_columns
    )


def route_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route key and flight count per origin-destination pair, including null codes."""
    directed_counts = count_flights(
        read_flights(spark, data_dir), *DIRECTED_ROUTE_COLUMNS
    )
    return directed_counts.select(*route_key(), *DIRECTED_ROUTE_COLUMNS, "flights")


def services_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier code's distinct directed routes, the candidates for its unique routes."""
    return (
        read_flights(spark, data_dir)
        .select("airline", *DIRECTED_ROUTE_COLUMNS)
        .distinct()
    )


def monthly_counts_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly flight counts before the lookup joins drop, duplicate or merge codes."""
    return count_flights(
        read_flights(spark, data_dir), "airline", "origin_airport", "month"
    )


def quietest_origins_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort origin codes by ascending flight count to surface mistyped codes."""
    return count_flights(read_flights(spark, data_dir), "origin_airport").orderBy(
        "flights"
    )


def busiest_airlines_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort carrier codes by descending flight count, for comparison with the delay counts."""
    return count_flights(read_flights(spark, data_dir), "airline").orderBy(
        F.desc("flights")
    )


def cancellations_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations per reason; null reasons, which the report omits, become ``NOT_FILED``."""
    cancelled = read_flights(spark, data_dir).where("cancelled = 1")
    reason = F.expr("coalesce(cancellation_reason, 'NOT_FILED') AS cancellation_reason")
    return count_flights(cancelled, reason)


def on_time_against_delay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the on-time and delay count reports by carrier. A flight can be counted in both."""
    aggregated = standard.tally(read_flights(spark, data_dir))
    counts = materialize(
        sum_counts(aggregated, ["airline"], ["on_time", "total_flights", "delays"])
    )
    airlines = read_airlines(spark, data_dir)
    delay_counts = standard.delay_counts_by_airline(counts, airlines)
    return standard.on_time_percentage(counts, airlines).join(delay_counts, "airline")


def filled_delays_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each delay column per carrier code and origin code."""
    return count_non_null(
        read_flights(spark, data_dir), ["airline", "origin_airport"], DELAYS
    )


def filled_delays_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum non-null delay counts per carrier name to find carriers that never report a cause."""
    counts = filled_delays_by_code(spark, data_dir)
    return lookups.totals_by_airline(
        counts, read_airlines(spark, data_dir), standard.DELAY_COUNT_COLUMNS
    )


def filled_delays_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-null delay counts per origin code as strings, like the delay reason counts."""
    counts = count_non_null(read_flights(spark, data_dir), ["origin_airport"], DELAYS)
    return counts.selectExpr(*[f"string({name}) AS {name}" for name in counts.columns])


def delay_label_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of delay labels per origin code."""
    delayed = read_flights(spark, data_dir).where(delay_filter())
    return _select_delay_labels(delayed, "origin_airport").distinct()


def delay_reasons_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay reasons per origin code, including codes missing from the airport lookup."""
    labels = collect_sets(
        delay_label_combinations(spark, data_dir), ["origin_airport"], DELAYS
    )
    return labels.select(
        "origin_airport", join_labels(F.concat(*DELAYS)).alias("delay_reasons")
    )


def cancellation_reasons_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation reasons per origin code, or an empty string if there are none.

    Includes codes missing from the airport lookup.
    """
    distinct_reasons = (
        read_flights(spark, data_dir)
        .select("origin_airport", "cancellation_reason")
        .distinct()
    )
    reason_sets = collect_sets(
        distinct_reasons, ["origin_airport"], ["cancellation_reason"]
    )
    return reason_sets.select(
        "origin_airport",
        join_labels("cancellation_reason").alias("cancellation_reasons"),
    )


def airports_by_reason_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airports by their number of distinct delay reasons, from zero to seven."""
    return (
        read_flights(spark, data_dir)
        .transform(standard.tally)
        .transform(standard.delay_reasons, read_airports(spark, data_dir))
        .groupBy(F.size("delay_reasons").alias("reasons"))
        .agg(F.expr("count(*) AS airports"))
    )
