"""Deduplicate flight records and apply revisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.delays import LATE_THRESHOLD_MINUTES
from aerotally.operators.aggregates import last_per_group
from aerotally.operators.upserts import exclude_changed_keys
from aerotally.schema import FLIGHT_KEY
from aerotally.sources.partitioned import PartitionedTable
from aerotally.workspace import materialize, release

IS_DELETE = "change_kind = 'delete'"

# Sort order used to select a flight's latest record; nulls sort first in each column.
_RECENCY_ORDER = ("reported_at", "arrival_delay", "departure_delay", "cancelled")

# Monthly metrics that revisions can change, each mapped to the predicate for the rows it counts.
_METRIC_CONDITIONS = {
    "flights": "true",
    "cancelled": "cancelled = 1",
    "late": f"arrival_delay >= {LATE_THRESHOLD_MINUTES}",
}


def deduplicate_flights(flights: DataFrame) -> DataFrame:
    """Return the full latest record per flight key, with the key's row count as ``records``."""
    return last_per_group(flights, FLIGHT_KEY, _RECENCY_ORDER, records=F.count("*"))


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revision with the highest id for each flight key, regardless of report time."""
    return last_per_group(revisions, FLIGHT_KEY, ["revision_id"])


def apply_latest_revisions(flights: DataFrame, latest: DataFrame) -> DataFrame:
    """Remove all records for each revised key, and insert the revision unless it is a delete."""
    upserts = latest.where(f"NOT {IS_DELETE}").select(flights.columns)
    return exclude_changed_keys(flights, latest, FLIGHT_KEY).union(upserts)


def merge_revisions(table: PartitionedTable, revisions: DataFrame) -> None:
    """Apply revisions to a stored flights table, rewriting only the affected month partitions.

    The merge is idempotent, and rerunning it completes an interrupted run.
    """
    latest = materialize(get_latest_revisions(revisions))
    table.merge(latest, apply_latest_revisions)
    release(latest)


def revision_impact(flights: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return carrier months whose flights, cancellations or late arrivals revisions would change.

    Records and revisions are unioned and aggregated by flight key instead of joined, so partial
    aggregation reduces heavily duplicated keys before the shuffle.
    """
    stored = flights.selectExpr(
        *FLIGHT_KEY,
        *[
            f"IF({condition}, 1, 0) AS {name}_stored"
            for name, condition in _METRIC_CONDITIONS.items()
        ],
    )
    revised = revisions.selectExpr(
        *FLIGHT_KEY,
        "revision_id",
        *[
            f"IF({condition} AND NOT {IS_DELETE}, 1, 0) AS {name}_revised"
            for name, condition in _METRIC_CONDITIONS.items()
        ],
    )
    key_aggs, month_aggs = [], []
    for name in _METRIC_CONDITIONS:
        key_aggs += [
            f"coalesce(sum({name}_stored), 0) AS {name}_stored",
            f"max_by({name}_revised, revision_id) AS {name}_revised",
        ]
        month_aggs += [
            f"sum({name}_stored) AS {name}_before",
            f"sum(coalesce({name}_revised, {name}_stored)) AS {name}_after",
        ]
    return (
        stored.unionByName(revised, allowMissingColumns=True)
        .groupBy(*FLIGHT_KEY)
        .agg(*map(F.expr, key_aggs))
        .groupBy("airline", "year", "month")
        .agg(*map(F.expr, month_aggs))
        .where(
            " OR ".join(f"{name}_before <> {name}_after" for name in _METRIC_CONDITIONS)
        )
    )
