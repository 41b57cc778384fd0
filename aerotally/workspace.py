"""Materialize intermediate results on shared storage so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerotally.filesystem import join_path, resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_SETTING = "spark.sql.shuffle.partitions"

_work_folders: dict[tuple[str, str], str] = {}
_work_folders_lock = threading.Lock()
_work_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. It is deleted on application exit."""
    return join_path(_work_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it.

    This truncates the lineage and gives Spark accurate size statistics, so later joins broadcast
    the table if it is small and shuffle it otherwise.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path, compression="zstd")
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _work_tables[table] = path
    return table


def materialize_with_metrics(
    df: DataFrame, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and compute aggregate metrics (SQL expressions) in the same pass."""
    observation = Observation()
    aggregates = [
        F.expr(f"{expression} AS {name}") for name, expression in metric_exprs.items()
    ]
    table = materialize(df.observe(observation, *aggregates))
    return table, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    table, metrics = materialize_with_metrics(df, row_count="count(*)")
    return table, metrics["row_count"]


def release(*tables: DataFrame) -> None:
    """Delete materialized tables that will not be read again, e.g. from a previous iteration.

    Only tables written by :func:`materialize` in this run are deleted; others are ignored.
    """
    for table in tables:
        if path := _work_tables.pop(table, None):
            fs, hadoop_path = resolve(table.sparkSession, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lost blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_SETTING))


@contextmanager
def fewer_shuffle_partitions(spark: SparkSession, at_most: int) -> Iterator[None]:
    """Temporarily cap the session's number of shuffle partitions."""
    original_partitions = shuffle_partitions(spark)
    spark.conf.set(SHUFFLE_SETTING, min(original_partitions, at_most))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_SETTING, original_partitions)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.startswith("local"):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def _work_folder(spark: SparkSession) -> str:
    """Get or create the application's work directory. Only this subdirectory is deleted on exit."""
    shared_dir = _shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_dir)
    with _work_folders_lock:
        if cache_key not in _work_folders:
            work_dir = join_path(shared_dir, f"aerotally-{uuid.uuid4().hex}")
            fs, hadoop_path = resolve(spark, work_dir)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _work_folders[cache_key] = work_dir
        return _work_folders[cache_key]
