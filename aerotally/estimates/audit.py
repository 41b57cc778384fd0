"""Stratified audit sampling with an equal sample size per carrier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.ratios import percentage
from aerotally.operators.sampling import sample_per_group

SAMPLE_TABLE = "audit_sample"
SAMPLE_SIZE = 1000


def draw_audit_sample(
    flights: DataFrame, row_id: Column, seed: int, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Sample ``sample_size`` arrivals per carrier code, or all of them if there are fewer.

    ``row_id`` uniquely identifies each record. Sampled rows keep all their columns and gain
    ``population``, the size of the group they were drawn from.
    """
    arrivals = flights.where(
        "cancelled = 0 AND airline IS NOT NULL AND arrival_delay IS NOT NULL"
    )
    return sample_per_group(arrivals, "airline", sample_size, seed, row_id)


def estimate_punctuality(sample: DataFrame) -> DataFrame:
    """Return each carrier's population, sample size and percentage of on-time or early arrivals."""
    punctual_pct = percentage(F.expr("count_if(arrival_delay <= 0)"), F.count("*"))
    return sample.groupBy("airline", "population").agg(
        F.count("*").alias("sample_size"), punctual_pct.alias("punctual_percentage")
    )
