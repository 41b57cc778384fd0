"""Predicates and label expressions for the delay columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerotally.schema import CAUSES, DELAYS

# Industry-standard threshold: a flight is late if delayed by at least this many minutes.
LATE_THRESHOLD_MINUTES = 15

LIST_SEPARATOR = ";"


def all_null_or_zero(columns: Sequence[str] = DELAYS) -> Column:
    """Build the standard reports' on-time predicate. Early flights (negative delay) do not match."""
    return F.expr(" AND ".join(f"coalesce({name}, 0) = 0" for name in columns))


def delay_filter(
    columns: Sequence[str] = DELAYS, nonzero_column: str = "late_aircraft_delay"
) -> Column:
    """Build the standard reports' delay predicate.

    It is false only when ``nonzero_column`` is 0 and all other columns are null, so it matches
    nearly every record, even those with no delay. Use :func:`any_positive` to find flights that
    were actually late.
    """
    other_columns = ", ".join(name for name in columns if name != nonzero_column)
    return F.expr(f"NOT ({nonzero_column} <=> 0 AND coalesce({other_columns}) IS NULL)")


def any_positive(columns: Sequence[str] = DELAYS) -> Column:
    """Check whether any column is greater than 0. Never returns null."""
    return F.expr(f"greatest(0, {', '.join(columns)}) > 0")


def label_if_present(column: str, label: str | None = None) -> Column:
    """Return ``label`` (default: the uppercase column name) for non-null values, else null."""
    return F.when(F.isnotnull(column), label or column.upper())


def recorded_delays() -> Column:
    """Return an array of labels for a record's non-null delays, in reporting order."""
    return label_list({name: f"{name} IS NOT NULL" for name in DELAYS})


def label_list(conditions: dict[str, str]) -> Column:
    """Return an array of the uppercased names whose SQL condition is true, in input order."""
    labels = ", ".join(
        f"IF({cond}, '{name.upper()}', NULL)" for name, cond in conditions.items()
    )
    return F.expr(f"array_compact(array({labels}))")


def join_labels(labels: Column | str) -> Column:
    """Join an array of labels into a delimited string; an empty array yields an empty string."""
    return F.array_join(labels, LIST_SEPARATOR)


def leading_cause() -> Column:
    """Return the largest delay cause's label (first listed on ties), or null if none is positive."""
    max_delay = f"nullif(greatest(0, {', '.join(CAUSES)}), 0)"
    when_clauses = " ".join(f"WHEN {name} THEN '{name.upper()}'" for name in CAUSES)
    return F.expr(f"CASE {max_delay} {when_clauses} END")
