"""Basic validation rules for flight records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.clock import VALID_DATE_SQL, valid_hhmm_sql
from aerotally.functions.delays import LATE_THRESHOLD_MINUTES
from aerotally.schema import CAUSES, FLIGHT_KEY
from aerotally.sources.targets import Target

QUARANTINE_TABLE = "flight_quarantine"

_CAUSE_MINUTES = " + ".join(f"coalesce({name}, 0L)" for name in CAUSES)

# Maps each rule to the SQL predicate that detects a violation. A null result is not a violation.
RULES = {
    "missing_key": " OR ".join(f"{name} IS NULL" for name in FLIGHT_KEY),
    "bad_date": (
        f"year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL AND NOT ({VALID_DATE_SQL})"
    ),
    "bad_clock": f"NOT ({valid_hhmm_sql('scheduled_departure')})",
    "same_endpoints": "origin_airport = destination_airport",
    "bad_flag": "cancelled IS NULL OR cancelled NOT IN (0, 1)",
    "missing_reason": "cancelled = 1 AND cancellation_reason IS NULL",
    "stray_reason": "cancelled = 0 AND cancellation_reason IS NOT NULL",
    "cancelled_but_arrived": "cancelled = 1 AND arrival_delay IS NOT NULL",
    "cause_mismatch": f"arrival_delay >= {LATE_THRESHOLD_MINUTES} AND arrival_delay <> {_CAUSE_MINUTES}",
}

_ANY_RULE_VIOLATED = " OR ".join(f"({predicate})" for predicate in RULES.values())


def filter_invalid_flights(flights: DataFrame) -> DataFrame:
    """Return the records that violate any rule, with the rule names in ``broken_rules``."""
    violations_sql = ", ".join(
        f"IF({predicate}, '{name}', NULL)" for name, predicate in RULES.items()
    )
    return flights.where(_ANY_RULE_VIOLATED).withColumn(
        "broken_rules", F.expr(f"array_compact(array({violations_sql}))")
    )


def filter_valid_flights(flights: DataFrame) -> DataFrame:
    """Return the records that pass every rule."""
    return flights.where(f"({_ANY_RULE_VIOLATED}) IS NOT TRUE")


def quarantine_flights(flights: DataFrame, target: Target) -> DataFrame:
    """Write invalid records to the quarantine table, then read it back to count failures.

    Returns one row per rule, including rules with no failures, with ``failed_rows`` and the total
    ``checked_rows``.
    """
    target.overwrite(filter_invalid_flights(flights), QUARANTINE_TABLE)
    failure_counts = [
        f"count_if(array_contains(broken_rules, '{name}')) AS {name}" for name in RULES
    ]
    return (
        target.read(flights.sparkSession, QUARANTINE_TABLE)
        .selectExpr(*failure_counts)
        .unpivot([], None, "rule_name", "failed_rows")
        .withColumn("checked_rows", flights.groupBy().count().scalar())
    )
