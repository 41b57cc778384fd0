"""Measure how unmatched and duplicate lookup codes affect the reports, and suggest fixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.routes import DIRECTED_ROUTE_COLUMNS
from aerotally.operators.aggregates import count_flights, sum_counts

# Identifies a scheduled service without relying on its origin code.
_SERVICE_KEY = ["airline", "flight_number", "scheduled_departure"]


def unmatched_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find codes whose flights are dropped (``null``, ``unlisted``) or duplicated (``repeated``)."""
    code_counts = count_flights(flights, "airline", *DIRECTED_ROUTE_COLUMNS).unpivot(
        "flights", None, "column_name", "code"
    )
    lookup_codes = airlines.selectExpr(
        "'airline' AS column_name", "iata_code AS code"
    ).union(
        airports.select(F.explode(F.lit(list(DIRECTED_ROUTE_COLUMNS))), "iata_code")
    )
    return (
        sum_counts(code_counts, ["column_name", "code"], ["flights"])
        .join(
            lookup_codes.groupBy("column_name", "code").count(),
            ["column_name", "code"],
            "left",
        )
        .where("NOT count <=> 1")
        .selectExpr(
            "column_name",
            "code",
            "coalesce(count, 0) AS listed_rows",
            "flights",
            """CASE WHEN code IS NULL THEN 'null'
                    WHEN count IS NULL THEN 'unlisted'
                    ELSE 'repeated' END AS problem""",
        )
    )


def reconcile_monthly_counts(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Reconcile each month's ``delivered`` record count with the ``reported`` count.

    ``reported = delivered - without_airline - without_airport + counted_again``. A record whose
    carrier and origin are both unmatched is counted only in ``without_airline``.
    """
    carrier_counts = (
        airlines.groupBy("iata_code").count().toDF("airline", "carrier_rows")
    )
    origin_counts = (
        airports.groupBy("iata_code").count().toDF("origin_airport", "origin_rows")
    )
    return (
        count_flights(flights, "year", "month", "airline", "origin_airport")
        .join(carrier_counts, "airline", "left")
        .join(origin_counts, "origin_airport", "left")
        .withColumn("times", F.expr("coalesce(carrier_rows * origin_rows, 0)"))
        .groupBy("year", "month")
        .agg(
            F.expr("sum(flights) AS delivered"),
            F.expr("sum(IF(carrier_rows IS NULL, flights, 0)) AS without_airline"),
            F.expr(
                "sum(IF(carrier_rows > 0 AND times = 0, flights, 0)) AS without_airport"
            ),
            F.expr("sum(flights * greatest(times - 1, 0)) AS counted_again"),
            F.expr("sum(flights * times) AS reported"),
        )
    )


def suggest_origin_repairs(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Suggest the most likely valid code, if any, for each unmatched origin code.

    ``evidence`` is ``spelling`` if the code matches after trimming and uppercasing. Otherwise it
    is ``timetable``: each record is mapped to its service's most frequent valid origin and the
    most common result is suggested, which also handles codes from another coding system.
    ``support`` is the fraction of the code's records that agree with the suggestion.
    """
    valid_codes = airports.selectExpr("iata_code AS origin_airport")
    service_counts = count_flights(
        flights.dropna(subset="origin_airport"), *_SERVICE_KEY, "origin_airport"
    )
    most_frequent_origins = (
        service_counts.join(valid_codes, "origin_airport", "left_semi")
        .groupBy(*_SERVICE_KEY)
        .agg(
            F.expr(
                "min_by(origin_airport, struct(-flights, origin_airport)) AS candidate"
            )
        )
    )
    candidates = service_counts.join(valid_codes, "origin_airport", "left_anti").join(
        most_frequent_origins, _SERVICE_KEY, "left"
    )
    best_candidates = (
        sum_counts(candidates, ["origin_airport", "candidate"], ["flights"])
        .withColumn("votes", F.expr("IF(candidate IS NULL, 0, flights)"))
        .groupBy(F.expr("origin_airport AS code"))
        .agg(
            F.expr("sum(flights) AS flights"),
            F.expr("min_by(candidate, struct(-votes, candidate)) AS candidate"),
            F.expr("max(votes) AS votes"),
        )
    )
    spelling_lookup = valid_codes.toDF("respelled").distinct()
    return best_candidates.join(
        spelling_lookup, F.expr("respelled = upper(trim(code))"), "left"
    ).selectExpr(
        "code",
        "flights",
        "coalesce(respelled, candidate) AS suggested_code",
        """CASE WHEN respelled IS NOT NULL THEN 'spelling'
                WHEN candidate IS NOT NULL THEN 'timetable' END AS evidence""",
        "IF(respelled IS NOT NULL, 1, votes / flights) AS support",
    )
