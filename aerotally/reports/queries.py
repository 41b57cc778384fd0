"""Entry points that run the reports on a data directory. Arrays become ``;``-delimited strings."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.functions.delays import join_labels
from aerotally.reports import causes, punctuality, routes, standard, traffic
from aerotally.sources import views
from aerotally.sources.tables import (
    read_airlines,
    read_airports,
    read_flight_tables,
    read_flights,
)

TRAFFIC_BY_AIRLINE_AND_STATE = """
    WITH traffic AS (
        SELECT airline AS carrier_code, origin_airport,
               count(*) AS flights, count_if(cancelled = 1) AS cancelled
        FROM flights
        GROUP BY airline, origin_airport
    )
    SELECT airlines.airline, airports.state,
           sum(traffic.flights) AS number_of_flights, sum(traffic.cancelled) AS cancelled_flights
    FROM traffic
    JOIN airlines ON airlines.iata_code = traffic.carrier_code
    JOIN airports ON airports.iata_code = traffic.origin_airport
    GROUP BY airlines.airline, airports.state
"""


def _load_base_counts(
    spark: SparkSession, data_dir: str, year: int = standard.REPORT_YEAR
) -> DataFrame:
    return standard.tally(read_flights(spark, data_dir), year)


def monthly_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per carrier, origin airport and month, smallest count first."""
    flights, airlines, airports = read_flight_tables(spark, data_dir)
    return standard.monthly_flight_counts(standard.tally(flights), airlines, airports)


def on_time_percentage(
    spark: SparkSession, data_dir: str, year: int = standard.REPORT_YEAR
) -> DataFrame:
    """Compute each carrier's on-time percentage, using the standard reports' definition."""
    counts = _load_base_counts(spark, data_dir, year)
    return standard.on_time_percentage(counts, read_airlines(spark, data_dir))


def delay_counts_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each carrier's records that match the broad delay filter, in descending order."""
    return standard.delay_counts_by_airline(
        _load_base_counts(spark, data_dir), read_airlines(spark, data_dir)
    )


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct cancellation reasons at each origin airport."""
    return standard.cancellation_reasons(
        _load_base_counts(spark, data_dir), read_airports(spark, data_dir)
    )


def delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delay types recorded at each origin airport."""
    report = standard.delay_reasons(
        _load_base_counts(spark, data_dir), read_airports(spark, data_dir)
    )
    return report.withColumn("delay_reasons", join_labels("delay_reasons"))


def unique_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one representative flight for each undirected route."""
    return standard.unique_routes(
        _load_base_counts(spark, data_dir), read_airlines(spark, data_dir)
    )


def delay_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each delay type is recorded at each origin airport."""
    return standard.delay_reason_counts(
        _load_base_counts(spark, data_dir), read_airports(spark, data_dir)
    )


def delay_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin airport's delay counts as one list of alternating labels and counts."""
    report = standard.delay_reason_summary(
        _load_base_counts(spark, data_dir), read_airports(spark, data_dir)
    )
    return report.withColumn("delay_reasons", join_labels("delay_reasons"))


def sql_over_views(
    spark: SparkSession, data_dir: str, query: str = TRAFFIC_BY_AIRLINE_AND_STATE
) -> DataFrame:
    """Run ad hoc SQL on the three input tables; by default, traffic by carrier and origin state."""
    return views.sql_over_views(read_flight_tables(spark, data_dir), query)


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly flight counts with subtotals and a grand total."""
    return traffic.traffic_rollup(*read_flight_tables(spark, data_dir))


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each carrier's monthly traffic, cancellations, delays and network size."""
    flights = read_flights(spark, data_dir)
    return traffic.airline_monthly_scorecard(flights, read_airlines(spark, data_dir))


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize departures and arrivals in one row per airport."""
    return traffic.airport_movements(
        read_flights(spark, data_dir), read_airports(spark, data_dir)
    )


def year_over_year_traffic(
    spark: SparkSession, data_dir: str, year: int = standard.REPORT_YEAR
) -> DataFrame:
    """Compare each origin airport's monthly traffic with the previous year."""
    return traffic.year_over_year_traffic(read_flights(spark, data_dir), year)


def punctuality_rate(
    spark: SparkSession,
    data_dir: str,
    year: int = standard.REPORT_YEAR,
    tolerance: int = 0,
) -> DataFrame:
    """Compute each carrier's percentage of operated flights in ``year`` that arrived on time."""
    flights = read_flights(spark, data_dir)
    return punctuality.punctuality_rate(
        flights, read_airlines(spark, data_dir), year, tolerance
    )


def late_flight_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by their number of flights with any positive delay."""
    flights = read_flights(spark, data_dir)
    return punctuality.late_flight_counts(flights, read_airlines(spark, data_dir))


def rolling_punctuality(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Compute punctuality per carrier and day over a rolling window, four weeks by default."""
    return punctuality.rolling_punctuality(read_flights(spark, data_dir), days)


def delays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delays by origin airport, weekday and hour."""
    return punctuality.delays_by_weekday_hour(read_flights(spark, data_dir))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact arrival delay percentiles for each directed route."""
    return punctuality.route_delay_percentiles(read_flights(spark, data_dir))


def worst_delays_per_airport(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the longest departure delays at each origin airport, with their main cause."""
    return punctuality.worst_delays_per_airport(read_flights(spark, data_dir), top_n)


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with more than half of a month's flights cancelled or severely delayed."""
    return punctuality.chronically_late_flights(read_flights(spark, data_dir))


def cancellation_reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reason's count and share of cancellations at each airport."""
    flights = read_flights(spark, data_dir)
    return causes.cancellation_reason_shares(flights, read_airports(spark, data_dir))


def positive_delay_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delayed flights and sum their delay minutes per airport and delay type."""
    flights = read_flights(spark, data_dir)
    return causes.positive_delay_reasons(flights, read_airports(spark, data_dir))


def delay_presence_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of non-null delay columns per origin airport."""
    flights = read_flights(spark, data_dir)
    return causes.delay_presence_patterns(flights, read_airports(spark, data_dir))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's monthly delay minutes by cause, with the leading cause."""
    return causes.delay_cause_shares(read_flights(spark, data_dir))


def number_route_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every flight with its undirected route and its row number within that route."""
    return routes.number_route_flights(read_flights(spark, data_dir))


def route_counts_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by distinct routes, and count the routes exclusive to each."""
    flights = read_flights(spark, data_dir)
    return routes.route_counts_by_airline(flights, read_airlines(spark, data_dir))


def busiest_routes_per_airline(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each carrier's ``top_n`` routes by flight count."""
    return routes.busiest_routes_per_airline(read_flights(spark, data_dir), top_n)


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the carrier count and market concentration per route and year."""
    return routes.route_competition(read_flights(spark, data_dir))


def airline_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the route network overlap between pairs of carriers."""
    return routes.airline_route_overlap(read_flights(spark, data_dir))
