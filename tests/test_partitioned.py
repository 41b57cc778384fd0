"""Test partition-level table updates, including crash recovery."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerotally.operators.aggregates import sum_counts
from aerotally.sources import partitioned
from aerotally.sources.partitioned import PartitionedTable
from aerotally.workspace import fewer_shuffle_partitions
from tests.support import multiset, crash_after, data_files, frame, rows

SCHEMA = "year int, month int, total long"
EXISTING_ROWS = [(2015, 1, 10), (2015, 2, 20), (2015, None, 30), (None, -1, 40)]


@pytest.fixture
def totals(spark):
    return partial(frame, spark, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, totals):
    table = PartitionedTable(spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA))
    assert rows(table.read()) == multiset()
    table.overwrite(totals(EXISTING_ROWS))
    return table


def add_up(stored, changes):
    return sum_counts(stored.union(changes), ["year", "month"], ["total"])


def test_replaces_only_specified_partitions(table, totals):
    february_files = data_files(f"{table.path}/year=2015/month=2")
    replacement_df = totals([(2015, 1, 11), (2015, 2, 99), (2016, 1, 5)])
    table.replace_partitions(
        replacement_df, [(2015, 1), (2016, 1), (2015, None), (2017, 1)]
    )
    assert rows(table.read()) == multiset(
        (2015, 1, 11), (2015, 2, 20), (2016, 1, 5), (None, -1, 40)
    )
    assert data_files(f"{table.path}/year=2015/month=2") == february_files


def test_partition_of_duplicates_is_written_by_multiple_tasks(spark, table):
    duplicates_df = spark.range(0, 9000, 1, 8).selectExpr(
        "2015 AS year", "1 AS month", "0L AS total"
    )
    table.overwrite(duplicates_df)
    rows_per_file = rows(table.read().select(F.input_file_name()))
    assert max(rows_per_file.values()) < 3000


def make_january_df(spark, start, end):
    return spark.range(start, end, 1, 1).selectExpr(
        "2015 AS year", "1 AS month", "id AS total"
    )


def count_rows_per_file(table):
    files_df = table.read().select(F.input_file_name().alias("file"))
    return [row["count"] for row in files_df.groupBy("file").count().collect()]


def test_large_partition_is_split_regardless_of_shuffle_partition_count(spark, table):
    with fewer_shuffle_partitions(spark, 1):
        table.overwrite(make_january_df(spark, 0, 600_000))
    rows_per_file = count_rows_per_file(table)
    assert sum(rows_per_file) == 600_000
    assert max(rows_per_file) <= 250_000


def test_append_new_deduplicates_large_batch_and_limits_rows_per_file(spark, table):
    with fewer_shuffle_partitions(spark, 1):
        table.overwrite(make_january_df(spark, 0, 200_000))
        incoming_df = make_january_df(spark, 100_000, 800_000).union(
            make_january_df(spark, 750_000, 800_000)
        )
        table.append_new(incoming_df, F.lit(True))
    rows_per_file = count_rows_per_file(table)
    assert sum(rows_per_file) == table.read().distinct().count() == 800_000
    assert max(rows_per_file) <= 250_000


def test_skewed_partition_supports_unhashable_columns(spark, tmp_path):
    tagged_df = make_january_df(spark, 0, 100).withColumn(
        "tags", F.expr("map('total', total)")
    )
    table = PartitionedTable(spark, str(tmp_path / "tagged"), tagged_df.schema)
    table.overwrite(tagged_df)
    assert rows(table.read(), "tags.total") == rows(tagged_df, "total")


def test_merge_is_idempotent_per_change_id(table, totals):
    changes_df = totals([(2015, None, 1), (None, None, 2)])
    assert [table.merge(changes_df, add_up, "day/1") for _ in range(2)] == [True, False]
    assert rows(table.read([(2015, None), (None, None)])) == multiset(
        (2015, None, 31), (None, None, 2)
    )
    assert not list(Path(table.path).glob("_changes/staged-*"))


def test_changed_partition_is_computed_and_written_once(spark, table, totals):
    call_count = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def count_calls(total):
        call_count.add(1)
        return total

    table.merge(
        totals([(2015, 1, 1)]),
        lambda *dfs: add_up(*dfs).withColumn("total", count_calls("total")),
    )
    assert call_count.value == 1
    (data_file_mtime,) = data_files(f"{table.path}/year=2015/month=1").values()
    assert (
        data_file_mtime
        < Path(table.path, "year=2015/month=1/_SUCCESS").stat().st_mtime_ns
    )


@pytest.mark.parametrize(
    ("step", "calls"),
    [("write_text", 1), ("run_together", 1), ("move_files", 1), ("move_files", 2)],
    ids=["staged", "emptied", "half moved", "all moved"],
)
@pytest.mark.parametrize(
    "replayed", [True, False], ids=["replayed", "followed by another"]
)
def test_interrupted_merge_is_applied_exactly_once(
    table, totals, step, calls, replayed
):
    changes_df = totals([(2015, 1, 1), (2015, 2, 2)])
    with crash_after(partitioned, step, calls):
        table.merge(changes_df, add_up, "first")

    if replayed:
        table.merge(changes_df, add_up, "first")
    else:
        table.merge(totals([(2015, 1, 0)]), add_up, "second")
    assert rows(table.read()) == multiset(
        (2015, 1, 11), (2015, 2, 22), *EXISTING_ROWS[2:]
    )
