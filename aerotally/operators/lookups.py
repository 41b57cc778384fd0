"""Joins from flight records to the airline and airport lookup tables.

All are inner joins on the exact code: null and unmatched codes are dropped, and a duplicate
lookup key duplicates its flights. There are no broadcast hints: Spark chooses between a broadcast
join and a shuffle join based on the size of the lookup table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from aerotally.operators.aggregates import sum_counts


def join_airline(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name`` for the code in ``airline``."""
    lookup = airlines.selectExpr("iata_code AS airline", "airline AS airline_name")
    return flights.join(lookup, "airline")


def join_origin_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``origin_name`` for the code in ``origin_airport``."""
    lookup = airports.selectExpr(
        "iata_code AS origin_airport", "airport AS origin_name"
    )
    return flights.join(lookup, "origin_airport")


def star_join(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Add both ``airline_name`` and ``origin_name``."""
    return join_origin_airport(join_airline(flights, airlines), airports)


def resolve_airline_names(df: DataFrame, airlines: DataFrame) -> DataFrame:
    """Replace the code in ``airline`` with the carrier's name."""
    return (
        join_airline(df, airlines)
        .drop("airline")
        .withColumnRenamed("airline_name", "airline")
    )


def resolve_origin_names(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Replace ``origin_airport`` with the airport's name, as ``airport``."""
    joined = join_origin_airport(df, airports)
    return joined.drop("origin_airport").withColumnRenamed("origin_name", "airport")


def totals_by_airline(
    df: DataFrame,
    airlines: DataFrame,
    count_columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sum ``count_columns`` by carrier name and ``keys``, merging codes that share a name.

    Rows are pre-aggregated by code, so the join processes only a few subtotals.
    """
    grain = ["airline", *keys]
    return sum_counts(
        resolve_airline_names(sum_counts(df, grain, count_columns), airlines),
        grain,
        count_columns,
    )


def totals_by_origin(
    df: DataFrame,
    airports: DataFrame,
    count_columns: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`totals_by_airline`, but grouped by origin ``airport`` name."""
    by_code = sum_counts(df, ["origin_airport", *keys], count_columns)
    return sum_counts(
        resolve_origin_names(by_code, airports), ["airport", *keys], count_columns
    )
