"""Stratified sampling with exact sample sizes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.workspace import materialize


def file_row_id() -> Column:
    """Return a Parquet row ID that distinguishes duplicates and is independent of input splits."""
    return F.xxhash64(
        "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )


def sample_per_group(
    df: DataFrame, key: str, sample_size: int, seed: int, row_id: Column
) -> DataFrame:
    """Sample ``sample_size`` rows without replacement per non-null ``key``, or all if it has fewer.

    Each sampled row includes the ``population`` of its key. ``row_id`` and the seed are hashed to
    a uniform score, so every row is equally likely and task retries are deterministic. The rows
    with the lowest scores are kept. Only about twice ``sample_size`` rows per key are shuffled.
    """
    group_sizes = materialize(df.groupBy(key).agg(F.expr("count(*) AS population")))
    random_score = F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) / float(
        1 << 53
    )
    return (
        df.withColumn("_lot", random_score)
        .join(group_sizes, key)
        # The probability that fewer than `sample_size` rows pass this filter is below 1e-40.
        .where(f"_lot * population <= {2 * sample_size + 100}")
        .withColumn(
            "_place", F.row_number().over(Window.partitionBy(key).orderBy("_lot"))
        )
        .where(f"_place <= {sample_size:d}")
        .select(*df.columns, "population")
    )
