"""Type 2 slowly changing history of flight outcomes, for point-in-time reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.maintenance.records import IS_DELETE, deduplicate_flights
from aerotally.schema import FLIGHT_KEY
from aerotally.workspace import materialize

OUTCOME_COLUMNS = ("cancelled", "departure_delay", "arrival_delay")

# A flight's entries are compared in blocks of this many revision ids, which bounds the window
# partition size even for a heavily revised flight.
BLOCK_SIZE = 1 << 20


def flight_history(
    flights: DataFrame, revisions: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return one row per flight key and version, with the version's validity interval.

    A flight's latest delivered record comes first, followed by its revisions in id order. An entry
    starts a new version if it changes the outcome or the deleted flag. ``valid_from`` is the
    running maximum of the report time, so it never decreases from one version to the next.

    Delivered records are shuffled only for deduplication. Within that partitioning, each is
    combined with one summary row per block of its revisions.
    """
    delivered, revised = _prepare_history_entries(flights, revisions, block_size)
    changes = materialize(_detect_block_changes(revised))
    # With both sides partitioned by flight key, the windows over their union need no shuffle.
    block_summaries = changes.where("place = 1").repartition(*FLIGHT_KEY)
    blocks = delivered.unionByName(block_summaries, allowMissingColumns=True)
    blocks = materialize(_add_block_version_bounds(_add_previous_block_state(blocks)))

    versions = blocks.where("opens").unionByName(
        _version_remaining_changes(changes, blocks), allowMissingColumns=True
    )
    next_version = F.coalesce("next_change", "next_block")
    valid_to = F.when(
        next_version.isNotNull(), F.greatest(next_version["filed"], "carried_time")
    )
    return versions.select(
        *FLIGHT_KEY,
        F.col("version_no").cast("int"),
        "revision_id",
        "state.*",
        F.greatest("filed", "carried_time").alias("valid_from"),
        valid_to.alias("valid_to"),
        next_version.isNull().alias("is_current"),
    )


def snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the flight versions valid at ``as_of``, excluding deleted flights."""
    as_of_sql = f"TIMESTAMP_NTZ '{as_of.isoformat()}'"
    started_versions = history.where(f"valid_from IS NULL OR valid_from <= {as_of_sql}")
    return started_versions.where(f"is_current OR valid_to > {as_of_sql}").where(
        "NOT deleted"
    )


def _prepare_history_entries(
    flights: DataFrame, revisions: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each flight's latest delivered record, and its distinct revisions with a ``block``."""
    columns = (*FLIGHT_KEY, "reported_at", *OUTCOME_COLUMNS)
    delivered = deduplicate_flights(flights.select(*columns)).withColumn(
        "deleted", F.lit(False)
    )
    revised = revisions.selectExpr(
        *columns, "revision_id", f"{IS_DELETE} AS deleted"
    ).distinct()
    outcome_sql = ", ".join(
        f"IF(deleted, NULL, {name}) AS {name}" for name in OUTCOME_COLUMNS
    )
    entry_exprs = (
        *FLIGHT_KEY,
        f"struct(deleted, {outcome_sql}) AS state",
        "reported_at AS filed",
    )
    block_expr = f"revision_id DIV {block_size:d} AS block"
    return delivered.selectExpr(*entry_exprs), revised.selectExpr(
        *entry_exprs, "revision_id", block_expr
    )


def _detect_block_changes(revisions: DataFrame) -> DataFrame:
    """Keep each block's first revision and its state changes, with ``place`` as the row number.

    ``filed`` becomes the running maximum report time within the block. ``next_change`` holds the
    next row's value, wrapped in a struct to distinguish a null timestamp from no next row.
    ``ending`` summarizes the block: its final state, its latest report time, and the number of
    changes after the first.
    """
    block_window = Window.partitionBy(*FLIGHT_KEY, "block").orderBy("revision_id")
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_previous = revisions.withColumns(
        {
            "earlier": F.lag("state").over(block_window),
            "filed": F.max("filed").over(block_window),
            "latest": F.max("filed").over(full_window),
        }
    )
    block_summary = F.struct(
        F.last("state").over(full_window).alias("state"),
        F.col("latest").alias("filed"),
        (F.count("*").over(full_window) - 1).alias("later_changes"),
    )
    change_columns = {
        "place": F.row_number().over(block_window),
        "next_change": F.lead(F.struct("filed")).over(block_window),
        "ending": block_summary,
    }
    return (
        with_previous.where("NOT state <=> earlier")
        .withColumns(change_columns)
        .drop("earlier", "latest")
    )


def _add_previous_block_state(blocks: DataFrame) -> DataFrame:
    """Add the latest report time before each block and whether its first entry ``opens`` a version.

    A delivered record is a single-entry block whose ``block`` and ``ending`` are null.
    """
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("block")
    preceding_window = flight_window.rangeBetween(Window.unboundedPreceding, -1)
    previous_state = F.lag(F.coalesce("ending.state", "state")).over(flight_window)
    return blocks.withColumns(
        {
            "opens": ~F.col("state").eqNullSafe(previous_state),
            "carried_time": F.max(F.coalesce("ending.filed", "filed")).over(
                preceding_window
            ),
        }
    )


def _add_block_version_bounds(blocks: DataFrame) -> DataFrame:
    """Add the version of each block's first entry, and when a later block next starts a version."""
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("block")
    running_window = flight_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    later_changes = F.zeroifnull("ending.later_changes")
    version_count = F.col("opens").cast("int") + later_changes
    start_time = F.expr(
        "greatest(IF(opens, filed, next_change.filed), carried_time) AS filed"
    )
    start = F.when(version_count > 0, F.struct(start_time))
    version_bounds = {
        "version_no": F.sum(version_count).over(running_window) - later_changes,
        "next_block": F.expr("lead(start) IGNORE NULLS").over(flight_window),
    }
    return blocks.withColumn("start", start).withColumns(version_bounds).drop("start")


def _version_remaining_changes(changes: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign a new version to each change after a block's first entry, numbered from that entry."""
    # A struct join key makes the comparison null-safe.
    join_key = F.struct(*FLIGHT_KEY, "block").alias("key")
    version_bounds = blocks.where("ending.later_changes > 0").select(
        join_key, "version_no", "carried_time", "next_block"
    )
    remaining_changes = (
        changes.where("place > 1").select(join_key, "*").join(version_bounds, "key")
    )
    return remaining_changes.withColumn("version_no", F.expr("version_no + place - 1"))
