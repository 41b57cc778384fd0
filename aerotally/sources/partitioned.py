"""Plain Parquet tables with incremental, partition-level updates."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.concurrency import run_together
from aerotally.filesystem import (
    exists,
    join_path,
    move_files,
    read_text,
    resolve,
    write_text,
)
from aerotally.operators.slicing import repartition_by_group
from aerotally.operators.upserts import new_rows

# The values of a table's partition columns. Any of them may be null.
PartitionKey = tuple[int | None, ...]
PartitionSizes = Mapping[PartitionKey, int]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by integer columns and readable by any Parquet reader.

    Each change is written once to a staging directory, already partitioned, and its files are then
    moved into the table. A journal of the pending commit lets the next write finish it if it was
    interrupted.

    Only one writer at a time is supported. Partitions should be coarse, such as months, because
    the list of affected partitions is held in driver memory.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ("year", "month")

    def read(self, partitions: Collection[PartitionKey] | None = None) -> DataFrame:
        """Read the table, or only the given partitions without listing files in the others.

        A missing table or partition is treated as empty.
        """
        requested_paths = (
            [self.path] if partitions is None else set(map(self._folder, partitions))
        )
        existing_paths = [path for path in requested_paths if exists(self.spark, path)]
        if not existing_paths:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()})"
                for field in self.schema
            ]
            return (
                self.spark.range(0)
                .selectExpr(*null_exprs)
                .toDF(*self.schema.names)
                .limit(0)
            )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(self.schema.names)

    def partitions_of(self, rows: DataFrame) -> dict[PartitionKey, int]:
        """Return the row count for each partition key in ``rows``."""
        return {
            row[:-1]: row[-1]
            for row in rows.groupBy(*self.partition_by).count().collect()
        }

    def measure(self, rows: DataFrame, **metrics: str) -> dict[PartitionKey, Row]:
        """Compute ``row_count`` and the given SQL aggregates for each partition in one pass."""
        metric_exprs = {"row_count": "count(*)", **metrics}
        aggregates = [
            F.expr(expression).alias(name) for name, expression in metric_exprs.items()
        ]
        partition_stats = rows.groupBy(*self.partition_by).agg(*aggregates).collect()
        return {row[: len(self.partition_by)]: row for row in partition_stats}

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table and clear its history of applied changes."""
        self._write(rows, self.partitions_of(rows), self.path, "overwrite")

    def append(self, rows: DataFrame, change_id: str) -> bool:
        """Append rows as new files, or return False if ``change_id`` was already applied."""
        if self.has_applied(change_id):
            return False
        self._commit(rows, self.partitions_of(rows), change_id, replace=False)
        return True

    def append_new(
        self, rows: DataFrame, match_filter: Column, sizes: PartitionSizes | None = None
    ) -> None:
        """Deduplicate ``rows`` and append those not already in their partitions as new files.

        Only existing rows that satisfy ``match_filter`` are checked for duplicates. ``sizes`` gives
        the row count of ``rows`` per partition and is computed if omitted.
        """
        self.recover()
        sizes = Counter(self.partitions_of(rows) if sizes is None else sizes)
        existing_rows = self.read(sizes).where(match_filter)
        sizes.update(self.partitions_of(existing_rows))
        inserts = new_rows(
            rows.select(self.schema.names), existing_rows, self.partition_by, sizes
        )
        self._save(inserts, self.path, "append")

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[PartitionKey]
    ) -> None:
        """Overwrite the given partitions with their matching ``rows``, leaving others untouched."""
        self.recover()
        replacement = rows.where(self._within(partitions))
        self._commit(
            replacement, dict.fromkeys(partitions, 0) | self.partitions_of(replacement)
        )

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        change_id: str | None = None,
        affected: Callable[[DataFrame], PartitionSizes] | None = None,
    ) -> bool:
        """Overwrite the partitions in ``changes`` with ``merge_fn(existing_rows, changes)``.

        Passing ``change_id`` makes the merge idempotent, which matters when ``merge_fn`` sums
        counts; a repeated ID returns False. If changes affect partitions other than their own,
        ``affected`` returns the partitions to rewrite and the estimated rows added to each.
        ``changes`` is evaluated twice.
        """
        self.recover()
        if change_id and self.has_applied(change_id):
            return False
        sizes = Counter((affected or self.partitions_of)(changes))
        existing_rows = self.read(sizes)
        sizes.update(self.partitions_of(existing_rows))
        self._commit(merge_fn(existing_rows, changes), sizes, change_id)
        return True

    def has_applied(self, change_id: str) -> bool:
        """Complete any pending commit, then return whether ``change_id`` has been applied."""
        self.recover()
        return exists(self.spark, self._receipt(change_id))

    def recover(self) -> None:
        """Complete the pending commit, if any. This operation is idempotent."""
        pending_json = read_text(self.spark, self._journal("pending"))
        if not pending_json:
            return
        pending = json.loads(pending_json)
        staging_path = self._journal(pending["staging"])
        # The marker stops a retry from truncating partitions that already received staged files.
        move_marker = join_path(staging_path, "_moving")
        if pending["replace"] and not exists(self.spark, move_marker):
            empty_df = self.read([])
            run_together(
                self.spark,
                [partial(self._empty, p, empty_df) for p in pending["partitions"]],
            )
            write_text(self.spark, move_marker, "")
        for partition in pending["partitions"]:
            move_files(
                self.spark,
                self._folder(partition, staging_path),
                self._folder(partition),
            )
        if pending["change_id"]:
            write_text(self.spark, self._receipt(pending["change_id"]), "")
        write_text(self.spark, self._journal("pending"), "")

    def _commit(
        self,
        rows: DataFrame,
        sizes: PartitionSizes,
        change_id: str | None = None,
        replace: bool = True,
    ) -> None:
        staging_name = f"staged-{uuid.uuid4().hex}"
        self._write(rows, sizes, self._journal(staging_name), "errorifexists")
        pending = dict(
            staging=staging_name,
            partitions=list(sizes),
            replace=replace,
            change_id=change_id,
        )
        write_text(self.spark, self._journal("pending"), json.dumps(pending))
        self.recover()
        fs, staging_path = resolve(self.spark, self._journal(staging_name))
        fs.delete(staging_path, True)

    def _write(
        self, rows: DataFrame, sizes: PartitionSizes, path: str, mode: str
    ) -> None:
        """Write one file per partition, splitting those that exceed the per-task row target."""
        repartitioned = repartition_by_group(
            rows.select(self.schema.names), self.partition_by, sizes
        )
        self._save(repartitioned, path, mode)

    def _save(self, repartitioned: DataFrame, path: str, mode: str) -> None:
        writer = repartitioned.write.option("partitionOverwriteMode", "static")
        writer.parquet(path, mode, self.partition_by)

    def _empty(self, partition: PartitionKey, empty_df: DataFrame) -> None:
        """Truncate a partition. A partitioned write of an empty DataFrame creates no data files."""
        if exists(self.spark, self._folder(partition)):
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self._folder(partition), "overwrite", self.partition_by)

    def _folder(self, partition: PartitionKey, base_path: str | None = None) -> str:
        segments = [
            f"{name}={_NULL_PARTITION_VALUE if value is None else int(value)}"
            for name, value in zip(self.partition_by, partition, strict=True)
        ]
        return join_path(base_path or self.path, *segments)

    def _within(self, partitions: Collection[PartitionKey]) -> Column:
        """Build a partition filter from simple comparisons so that pushdown can skip row groups."""
        conditions = [
            " AND ".join(
                f"{name} IS NULL" if value is None else f"{name} = {int(value)}"
                for name, value in zip(self.partition_by, partition, strict=True)
            )
            for partition in partitions
        ]
        return F.expr(" OR ".join(conditions) or "false")

    def _journal(self, name: str) -> str:
        """Return a path in the journal directory, hidden from readers by its leading underscore."""
        return join_path(self.path, "_changes", name)

    def _receipt(self, change_id: str) -> str:
        return self._journal(f"applied-{quote(change_id, safe='')}")
