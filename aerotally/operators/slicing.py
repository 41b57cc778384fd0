"""Repartition rows evenly, even when many of them are duplicates.

Duplicate rows are salted with their input partition ID, which is stable across task retries.
Partition counts are set explicitly: AQE sizes partitions by compressed bytes, and duplicates
compress so well that it would coalesce them back into one partition.
"""

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.workspace import shuffle_partitions

# A sort or an aggregate holds its task's rows in memory: about 100 MB for this many flight records.
ROWS_PER_TASK = 250_000

# Approximate row count per group, keyed by its integer key values. Any key value may be null.
GroupSizes = Mapping[tuple[int | None, ...], int]


def estimate_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the session's shuffle partition count, raised if needed to fit ``ROWS_PER_TASK``."""
    return max(shuffle_partitions(spark), math.ceil(num_rows / ROWS_PER_TASK))


def repartition_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into partitions of roughly equal size."""
    salted = df.withColumn("_salt", F.spark_partition_id())
    num_partitions = shuffle_partitions(df.sparkSession)
    return salted.repartitionByRange(num_partitions, *order_by, "_salt").drop("_salt")


def aggregate_within_partitions(
    df: DataFrame, keys: Sequence[str], num_partitions: int, *aggregates: Column
) -> DataFrame:
    """Partially aggregate by ``keys``, returning one row per key and input partition.

    Spark's own partial aggregate holds a whole input partition in memory, regardless of its
    uncompressed size. This spreads the work over ``num_partitions`` partitions instead.
    """
    salted = df.withColumn("_salt", F.spark_partition_id()).repartition(
        num_partitions, *keys, "_salt"
    )
    return salted.groupBy(*keys, "_salt").agg(*aggregates).drop("_salt")


def repartition_by_group(
    df: DataFrame, keys: Sequence[str], group_sizes: GroupSizes
) -> DataFrame:
    """Repartition by ``keys``, salting skewed groups evenly across several partitions."""
    return _repartition_with_salt(
        df, keys, group_sizes, _row_hash(df) + F.spark_partition_id()
    ).drop("_task")


def repartition_and_aggregate(
    df: DataFrame,
    grain: Sequence[str],
    keys: Sequence[str],
    group_sizes: GroupSizes,
    *aggregates: Column,
) -> DataFrame:
    """Repartition by ``keys`` and aggregate by ``grain``, which includes them, in one shuffle.

    Rows with equal ``grain`` values share a partition, so pre-aggregate frequent duplicates first.
    """
    partitioned = _repartition_with_salt(
        df, keys, group_sizes, _row_hash(df.select(*grain))
    )
    return partitioned.groupBy(*grain, "_task").agg(*aggregates).drop("_task")


def _repartition_with_salt(
    df: DataFrame, keys: Sequence[str], group_sizes: GroupSizes, salt: Column
) -> DataFrame:
    """Repartition by a new ``_task`` ID, salting skewed groups across dedicated partitions."""
    total_rows = sum(group_sizes.values())
    num_partitions = estimate_num_partitions(df.sparkSession, total_rows)
    rows_per_partition = max(1, math.ceil(total_rows / num_partitions))
    skewed_groups = {
        group: size for group, size in group_sizes.items() if size > rows_per_partition
    }

    num_shared = max(
        1, num_partitions - sum(skewed_groups.values()) // rows_per_partition
    )
    num_allocated = num_shared
    offset_cases = []
    split_count_cases = []
    for group, size in skewed_groups.items():
        num_splits = math.ceil(size / rows_per_partition)
        offset_cases.append(F.when(_group_predicate(keys, group), num_allocated))
        split_count_cases.append(F.when(_group_predicate(keys, group), num_splits))
        num_allocated += num_splits
    offset = F.coalesce(*offset_cases, F.pmod(_row_hash(df.select(*keys)), num_shared))
    partition_id = offset + F.pmod(salt, F.coalesce(*split_count_cases, F.lit(1)))
    return df.withColumn("_task", partition_id.cast("int")).repartitionById(
        num_allocated, "_task"
    )


def _group_predicate(keys: Sequence[str], group: Sequence[int | None]) -> Column:
    values = ["NULL" if value is None else int(value) for value in group]
    conditions = [f"{key} <=> {value}" for key, value in zip(keys, values, strict=True)]
    return F.expr(" AND ".join(conditions) or "true")


def _row_hash(df: DataFrame) -> Column:
    """Hash each row, skipping unhashable types and floats, whose sums may differ on retry."""
    hash_columns = [
        name
        for name, dtype in df.dtypes
        if not re.search("map<|variant|float|double", dtype)
    ]
    return F.hash(*hash_columns or [F.lit(0)]).cast("long")
