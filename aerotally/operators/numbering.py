"""Skew-tolerant ``row_number`` and ``lag`` within groups of any size.

A plain window sends each group to one partition, so it is used only for groups that fit. Skewed
groups are range-partitioned evenly; each partition is numbered independently and then offset by
the group's row count in the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.operators.slicing import repartition_by_range
from aerotally.workspace import materialize, shuffle_partitions

# Below this size, range-partitioning a group costs more than sorting it in one task.
MIN_SKEWED_GROUP_ROWS = 20_000


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], at_least: int = MIN_SKEWED_GROUP_ROWS
) -> list[int]:
    """Return the key hashes of groups with more rows than the average shuffle partition.

    There are necessarily fewer of them than shuffle partitions.
    """
    group_sizes = df.groupBy(F.xxhash64(*keys).alias("group_hash")).count()
    rows_per_partition = group_sizes.agg(
        F.sum("count") / shuffle_partitions(df.sparkSession)
    ).scalar()
    skewed_groups = group_sizes.where(f"count >= {at_least}").where(
        F.col("count") > rows_per_partition
    )
    return [row.group_hash for row in skewed_groups.collect()]


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str = "row_number",
    previous: Sequence[str] = (),
    heavy: Sequence[int] | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number per group, sorted by ``order_by`` ascending, nulls first.

    Tied rows get consecutive numbers. If ``previous`` names columns, their values in the
    group's preceding row are added as the struct ``previous``, which is null in the first row.

    ``heavy`` is a precomputed result of :func:`find_skewed_groups`, for callers that can detect
    skew more cheaply than by evaluating ``df``. It affects only performance, never the result.
    """
    if heavy is None:
        heavy = find_skewed_groups(df, keys)
    order_by = list(dict.fromkeys([*order_by, *previous]))
    if not heavy:
        return _number_in_window(df, keys, order_by, output_column, previous)
    is_skewed = F.xxhash64(*keys).isin(*heavy)
    regular = _number_in_window(
        df.where(~is_skewed), keys, order_by, output_column, previous
    )
    skewed = _number_in_range_partitions(
        df.where(is_skewed), keys, order_by, output_column, previous
    )
    return regular.unionByName(skewed.select(regular.columns))


def _number_in_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    previous: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_columns = {output_column: F.row_number().over(window).cast("long")}
    if previous:
        window_columns["previous"] = F.lag(F.struct(*previous)).over(window)
    return df.withColumns(window_columns)


def _number_in_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_column: str,
    previous: Sequence[str],
) -> DataFrame:
    # Spark samples the range bounds; materialize so both reads below see the same partitions.
    partitioned = repartition_by_range(df, [*keys, *order_by]).withColumn(
        "_slice", F.spark_partition_id()
    )
    materialized = materialize(partitioned).withColumn("_group", F.struct(*keys))

    partition_stats = materialized.groupBy("_group", "_slice").agg(
        F.count("*").alias("size"), F.max(F.struct(*order_by)).alias("last_row")
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    offsets = partition_stats.select(
        "_group",
        "_slice",
        (F.sum("size").over(group_window) - F.col("size")).alias("_rows_before"),
        F.lag("last_row").over(group_window).alias("_row_before"),
    )

    repartitioned = materialized.repartitionById(
        shuffle_partitions(df.sparkSession), "_slice"
    )
    numbered = _number_in_window(
        repartitioned, ["_group", "_slice"], order_by, output_column, previous
    )
    # Safe to broadcast: a row per skewed group and per range bound, so under two per partition.
    numbered = numbered.join(F.broadcast(offsets), ["_group", "_slice"])
    adjusted_columns = {output_column: F.col(output_column) + F.col("_rows_before")}
    if previous:
        boundary_row = F.struct(*[f"_row_before.{name}" for name in previous])
        adjusted_columns["previous"] = F.coalesce(
            "previous", F.when(F.isnotnull("_row_before"), boundary_row)
        )
    return numbered.withColumns(adjusted_columns)
