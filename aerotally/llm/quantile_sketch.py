"""A mergeable quantile sketch for non-negative values, stored as rows of bucket counts.

Buckets grow geometrically, as in DDSketch (Masson, Rim and Lee, 2019), so quantile estimates have
at most 1% relative error. Sketches merge by summing counts, which makes them independent of row
order and partitioning, so reruns produce the same thresholds.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Smaller values are clamped to this minimum.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: float = 1.0
) -> DataFrame:
    """Build a sketch of a column per key, as rows of the keys, ``bucket`` and summed ``weight``."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(MIN_INDEXABLE_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    )
    buckets = df.where(F.col(value_col).isNotNull()).groupBy(
        *keys, bucket.alias("bucket")
    )
    return buckets.agg((F.count("*") * weight).alias("weight"))


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across sources or crawls."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key, with its total ``weight`` and a column for each named quantile."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("weight").over(window.orderBy("bucket")) / F.sum("weight").over(window)
    bucket_value = (
        F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") * 2 / (1 + BUCKET_GROWTH_FACTOR)
    )
    estimates = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("weight").alias("weight"), *estimates)
