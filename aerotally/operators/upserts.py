"""Upsert and deduplication helpers. All comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.slicing import (
    GroupSizes,
    repartition_and_aggregate,
    aggregate_within_partitions,
    estimate_num_partitions,
)


def exclude_changed_keys(
    stored: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows, including duplicates, whose key is not in ``changes``."""
    join_condition = " AND ".join(f"stored.{name} <=> changes.{name}" for name in keys)
    return stored.alias("stored").join(
        changes.alias("changes"), F.expr(join_condition), "left_anti"
    )


def new_rows(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str] = (),
    group_sizes: GroupSizes | None = None,
) -> DataFrame:
    """Return the distinct ``incoming`` rows not in ``stored``, partitioned by coarse ``keys``.

    ``group_sizes`` holds the combined row count of both inputs per value of these integer keys,
    and is computed if omitted. The partition count scales with it to keep partition size bounded.

    ``subtract`` returns the same rows, but joins first and so shuffles all incoming duplicates of
    a row to one partition. This partially deduplicates them before the comparison.
    """
    columns = stored.columns
    if group_sizes is None:
        counts = stored.unionByName(incoming).groupBy(*keys).count()
        group_sizes = {row[:-1]: row[-1] for row in counts.collect()}
    num_partitions = estimate_num_partitions(
        stored.sparkSession, sum(group_sizes.values())
    )
    combined = stored.withColumn("_stored", F.lit(True)).unionByName(
        aggregate_within_partitions(
            incoming, columns, num_partitions, F.lit(False).alias("_stored")
        )
    )
    deduplicated = repartition_and_aggregate(
        combined, columns, keys, group_sizes, F.expr("bool_or(_stored) AS _stored")
    )
    return deduplicated.where("NOT _stored").drop("_stored")
