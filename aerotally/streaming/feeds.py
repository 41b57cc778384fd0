"""Streaming file sources and a runner for starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from aerotally.schema import FLIGHTS
from aerotally.workspace import fewer_shuffle_partitions

FILES_PER_BATCH = 1000


@dataclass(frozen=True)
class StreamRunner:
    """Start streaming queries with a given checkpoint location and trigger.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes the available data and terminates. Each checkpoint is tied to its output
    table.

    Spark opens one state store per shuffle partition and commits each after every micro-batch.
    Queries use the session's shuffle partition count unless ``state_partitions`` caps it. The count
    is fixed when the checkpoint is created.
    """

    checkpoint_dir: str
    every: str | None = None
    state_partitions: int | None = None

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Apply the checkpoint location and trigger to ``writer`` and start the query."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` per micro-batch with an ID stable across replays."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(batch_df, f"{query_id}-{batch_id}")

        writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        if self.state_partitions is None:
            return self.start(writer)
        # A query copies the session config on start, so the setting can be restored immediately.
        with fewer_shuffle_partitions(stream.sparkSession, self.state_partitions):
            return self.start(writer)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = FLIGHTS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    return _build_stream_reader(spark, schema, files_per_batch).parquet(input_dir)


def read_file_path_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new non-empty file without reading its content."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = (
        _build_stream_reader(spark, schema, files_per_batch)
        .format("binaryFile")
        .load(input_dir)
    )
    return files.where("length > 0").select("path")


def _build_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int
) -> DataStreamReader:
    # The default maxFileAge skips files over a week older than the newest, such as late copies.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )
