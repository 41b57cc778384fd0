"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BYTES_PER_WORD = 6
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to binary, keeping its name and replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def select_ids_and_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as UTF-8 bytes."""
    return docs.select(F.col("doc_id").cast("long"), utf8_bytes())


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count of the corpus, for use in sizing tasks."""
    return count_text_bytes(docs) // BYTES_PER_WORD


def compute_task_count(
    spark: SparkSession, total_size: float, max_per_task: int
) -> int:
    """Return a task count that uses every core and gives each task at most ``max_per_task`` units."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / max_per_task)
    )


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, *join_keys: str
) -> DataFrame:
    """Join rows with their per-group aggregates.

    The aggregates are materialized first, because Spark cannot split a skewed key in a join that
    reuses an aggregation's partitioning.
    """
    return df.join(materialize(aggregates_df), list(join_keys))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when each job ends instead of waiting for garbage collection.

    A pipeline that materializes each step then only needs disk space for its largest shuffle.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
