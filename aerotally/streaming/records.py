"""Streaming jobs that maintain the raw, deduplicated and latest-revision flight tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from aerotally.filesystem import exists, join_path
from aerotally.maintenance.records import IS_DELETE, get_latest_revisions
from aerotally.schema import FLIGHTS, REVISIONS
from aerotally.sources.csv_files import complete, escape_glob, read_csv_dataset
from aerotally.sources.partitioned import PartitionedTable, PartitionSizes
from aerotally.streaming.feeds import StreamRunner


def ingest_csv_files(
    files: DataFrame, table_dir: str, runner: StreamRunner
) -> StreamingQuery:
    """Append the records of each incoming flight file to a Parquet table, exactly once.

    Columns are mapped using each file's header. Missing columns are null, extra ones are kept as
    strings, and ``file_name`` identifies the source file. Each batch is written to its own
    directory, which is overwritten on replay.
    """

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        # Safe to collect: the source limits the number of files per batch.
        if paths := [escape_glob(file.path) for file in batch_df.collect()]:
            records_df = read_csv_dataset(
                batch_df.sparkSession, paths, infer=False, file_column="file_name"
            )
            batch_dir = join_path(table_dir, f"batch={batch_id}")
            complete(records_df, FLIGHTS).write.parquet(batch_dir, "overwrite")

    return runner.for_each_batch(files, ingest_batch)


def read_ingested(
    spark: SparkSession, table_dir: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Read the table written by :func:`ingest_csv_files`, including any ``extra_cols``."""
    string_fields = [
        StructField(name, StringType()) for name in ("file_name", *extra_cols)
    ]
    schema = StructType([*FLIGHTS, *string_fields])
    paths = [table_dir] if exists(spark, table_dir) else []
    return spark.read.schema(schema).parquet(*paths).select(schema.names)


def file_control_totals(ingested: DataFrame) -> DataFrame:
    """Compute control totals per source file and month, for reconciliation with the senders."""
    return ingested.groupBy("file_name", "year", "month").agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(cancelled = 1) AS cancelled_flights"),
        F.expr("sum(arrival_delay) AS arrival_delay_minutes"),
    )


def deduplicate_flight_stream(
    flights: DataFrame, table: PartitionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Append each distinct record once, regardless of how often or how late duplicates arrive.

    The table is the job's only state. Duplicates have the same date and ``reported_at``, so a
    batch is compared only with stored rows in its months and filing time range. Each batch is
    deduplicated before that comparison, and a replay appends only the missing rows.
    """

    def append_batch(batch_df: DataFrame, _: str) -> None:
        # Gather the stats together: each pass over a batch decodes all columns, even unused ones.
        monthly_stats = table.measure(
            batch_df, first="string(min(reported_at))", last="string(max(reported_at))"
        )
        sizes = {month: stats.row_count for month, stats in monthly_stats.items()}
        table.append_new(
            batch_df, _filing_time_predicate(monthly_stats.values()), sizes
        )

    return runner.for_each_batch(flights, append_batch)


def _filing_time_predicate(monthly_stats: Collection[Row]) -> Column:
    """Match rows whose ``reported_at`` is null or within the overall range of ``monthly_stats``."""
    endpoints = [ts for stats in monthly_stats for ts in (stats.first, stats.last)]
    timestamps = F.lit(endpoints).cast("array<timestamp_ntz>")
    # Constant folding yields simple comparisons, so the scan can skip files of earlier deliveries.
    bounds = F.array_min(timestamps), F.array_max(timestamps)
    return F.isnull("reported_at") | F.col("reported_at").between(*bounds)


def revised_flights_table(
    spark: SparkSession, path: str, period_cols: Sequence[str] = ("year", "month")
) -> PartitionedTable:
    """Return the table that stores the latest revision of each flight.

    Partition ``withdrawn=0`` holds the current flights. A deleted flight moves to ``withdrawn=1``
    as a tombstone, so a late-arriving older revision cannot restore it. Add ``day`` to
    ``period_cols`` to rewrite less data per batch.
    """
    schema = StructType([*REVISIONS, StructField("withdrawn", IntegerType())])
    return PartitionedTable(spark, path, schema, ["withdrawn", *period_cols])


def current_flights(table: PartitionedTable) -> DataFrame:
    """Return the non-deleted flights of a :func:`revised_flights_table`."""
    return table.read().where("withdrawn = 0").drop("withdrawn")


def upsert_latest_revisions(
    revisions: DataFrame, table: PartitionedTable, runner: StreamRunner
) -> StreamingQuery:
    """Apply upserts and deletes from a change feed with duplicate and out-of-order revisions."""

    def get_affected_partitions(changes_df: DataFrame) -> PartitionSizes:
        sizes = table.partitions_of(changes_df)
        return {(1 - withdrawn, *period): 0 for withdrawn, *period in sizes} | sizes

    def merge_revisions(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return get_latest_revisions(existing_df.unionByName(changes_df))

    flagged_df = revisions.withColumn("withdrawn", F.expr(f"int({IS_DELETE})"))
    return runner.for_each_batch(
        flagged_df,
        lambda df, _: table.merge(
            df, merge_revisions, affected=get_affected_partitions
        ),
    )
