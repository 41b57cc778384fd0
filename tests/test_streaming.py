"""Test streaming jobs with late records, restarts, and replayed micro-batches."""

import os
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aerotally.operators.upserts import new_rows
from aerotally.reports import standard
from aerotally.schema import FLIGHTS, REVISIONS
from aerotally.sources import partitioned
from aerotally.sources.partitioned import PartitionedTable
from aerotally.sources.targets import FolderTarget
from aerotally.streaming import duties, records, reports
from aerotally.streaming.feeds import (
    StreamRunner,
    read_file_path_stream,
    read_parquet_stream,
)
from aerotally.workspace import SHUFFLE_SETTING, shuffle_partitions
from tests.support import (
    DEFAULT_FLIGHT,
    arrow_table,
    multiset,
    get_physical_plan,
    rows,
    write_files,
)


class FileStreamHarness:
    """Write input files for a streaming job and restart it to simulate crash recovery."""

    def __init__(self, folder: Path):
        self.inbox = folder / "in"
        self.progress = folder / "progress"
        self.output = folder / "out"
        self.inbox.mkdir()

    def deliver(self, *overrides: dict, schema=FLIGHTS) -> None:
        table = arrow_table(
            schema, [DEFAULT_FLIGHT | override for override in overrides]
        )
        pq.write_table(table, self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def run(self, job) -> None:
        """Replay the previous run's last micro-batch, then process all available input."""
        commits = list(self.progress.glob("commits/[0-9]*"))
        if commits:
            last_commit = max(commits, key=lambda commit: int(commit.name))
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()
        job(StreamRunner(str(self.progress))).awaitTermination()


@pytest.fixture
def feed(tmp_path):
    return FileStreamHarness(tmp_path)


def test_each_csv_file_is_ingested_once_regardless_of_age(spark, feed):
    def job(runner):
        return records.ingest_csv_files(
            read_file_path_stream(spark, str(feed.inbox), 1), str(feed.output), runner
        )

    header = ",".join(FLIGHTS.names)
    write_files(feed.inbox, {"a +%.csv": [header.upper(), "2015,1", "", "2015,1"]})
    write_files(feed.inbox, {"b.csv": [header]})
    feed.run(job)
    write_files(feed.inbox, {"c.csv": [header, "junk,2"]})
    os.utime(feed.inbox / "c.csv", (1e9, 1e9))
    feed.run(job)
    control_totals_df = records.file_control_totals(
        spark.read.parquet(str(feed.output))
    )
    assert rows(control_totals_df) == multiset(
        ("a +%.csv", 2015, 1, 2, 0, None), ("c.csv", None, 2, 1, 0, None)
    )


def test_csv_columns_are_mapped_by_file_header_across_restarts(spark, feed):
    def job(runner):
        return records.ingest_csv_files(
            read_file_path_stream(spark, str(feed.inbox)), str(feed.output), runner
        )

    feed.run(job)
    assert records.read_ingested(spark, str(feed.output)).count() == 0
    write_files(
        feed.inbox,
        {"a.csv": ["YEAR,MONTH,DAY", "2015,1,5.0"], "[b].csv": ["day,year", "6,2014"]},
    )
    feed.run(job)
    write_files(
        feed.inbox, {"c.csv": ["GATE,Month,Year", "007,2,2016"], "empty.csv": []}
    )
    feed.run(job)
    ingested_df = records.read_ingested(spark, str(feed.output), ["gate"])
    assert rows(ingested_df, "file_name", "year", "month", "day", "gate") == multiset(
        ("a.csv", 2015, 1, 5, None),
        ("[b].csv", 2014, None, 6, None),
        ("c.csv", 2016, 2, None, "007"),
    )


def run_stream_with_restart(spark, feed, data_folder, job):
    for part_file in Path(data_folder, "flights.parquet").iterdir():
        (feed.inbox / part_file.name).write_bytes(part_file.read_bytes())
        feed.run(
            lambda runner: job(read_parquet_stream(spark, str(feed.inbox)), runner)
        )


def test_monthly_counts_match_batch_report(spark, feed, awkward, awkward_inputs):
    flights_df, airlines_df, airports_df = awkward_inputs
    target = FolderTarget(str(feed.output))

    def job(stream, runner):
        return reports.maintain_monthly_flight_counts(
            stream, airlines_df, airports_df, target, runner
        )

    run_stream_with_restart(spark, feed, awkward, job)
    expected_df = standard.monthly_flight_counts(
        standard.tally(flights_df), airlines_df, airports_df
    )
    assert rows(target.read(spark, reports.MONTHLY_COUNTS_TABLE)) == rows(expected_df)


def test_on_time_percentage_refreshes_initially_empty_lookup(
    spark, feed, awkward, awkward_inputs
):
    flights_df, airlines_df, _ = awkward_inputs
    target = FolderTarget(str(feed.output))
    lookups = iter([airlines_df.limit(0), airlines_df])

    def job(stream, runner):
        return reports.maintain_on_time_percentage(
            stream, next(lookups), target, runner
        )

    run_stream_with_restart(spark, feed, awkward, job)
    expected_df = standard.on_time_percentage(standard.tally(flights_df), airlines_df)
    assert (
        rows(target.read(spark, reports.ON_TIME_TABLE))
        == rows(expected_df)
        != multiset()
    )


def test_airport_reasons_accumulate(spark, feed, awkward_inputs):
    target = FolderTarget(str(feed.output))

    def job(runner):
        stream = read_parquet_stream(spark, str(feed.inbox))
        return reports.maintain_airport_reasons(
            stream, awkward_inputs.airports, target, runner
        )

    null_delays = {"arrival_delay": None, "departure_delay": None}
    single_zero_delay = null_delays | {
        "origin_airport": "CCC",
        "late_aircraft_delay": 0,
    }
    feed.deliver(
        null_delays | {"cancellation_reason": "b", "weather_delay": 0},
        single_zero_delay,
    )
    feed.run(job)
    feed.deliver({"cancellation_reason": "C", "departure_delay": None})
    feed.run(job)
    assert rows(target.read(spark, reports.AIRPORT_REASONS_TABLE)) == multiset(
        ("Alpha Field", ("C", "b"), ("ARRIVAL_DELAY", "WEATHER_DELAY")), (None, (), ())
    )


def test_late_record_updates_its_event_time_hour(spark, feed):
    board_table = reports.hourly_board_table(spark, str(feed.output))

    def job(runner):
        return reports.maintain_hourly_board(
            read_parquet_stream(spark, str(feed.inbox)), board_table, runner
        )

    feed.deliver({"month": 1, "day": 1, "scheduled_departure": 59}, {"year": 2016})
    feed.run(job)
    year_end = {"year": 2014, "month": 12, "day": 31, "scheduled_departure": 2400}
    feed.deliver(year_end | {"departure_delay": 15, "cancelled": 1}, {"day": 32})
    feed.run(job)
    assert rows(board_table.read().drop("origin_airport", "year", "month")) == multiset(
        (datetime(2015, 1, 1, 0), 2, 1, 1, 15), (datetime(2016, 3, 9, 8), 1, 0, 0, 0)
    )
    assert not (feed.progress / "state").exists()


def test_deduplicates_across_batches_and_keeps_amended_records(spark, feed):
    table = PartitionedTable(spark, str(feed.output), FLIGHTS)

    def job(runner):
        return records.deduplicate_flight_stream(
            read_parquet_stream(spark, str(feed.inbox)), table, runner
        )

    pre_epoch_record = {"year": None, "reported_at": datetime(1969, 12, 31)}
    feed.deliver({}, {}, pre_epoch_record, {"taxi_in": 5})
    feed.run(job)
    amended_record = {"remarks": "", "reported_at": datetime(2015, 3, 9, 23, 59, 59)}
    feed.deliver({}, pre_epoch_record, amended_record, {"taxi_out": 5})
    feed.run(job)
    feed.deliver({})
    feed.run(job)
    assert rows(table.read(), "year", "remarks", "taxi_in", "taxi_out") == multiset(
        (2015, None, None, None),
        (None, None, None, None),
        (2015, "", None, None),
        (2015, None, 5, None),
        (2015, None, None, 5),
    )


def test_batch_is_read_once_for_stats_and_once_for_write(spark, feed):
    table = PartitionedTable(spark, str(feed.output), FLIGHTS)
    feed.deliver(*[{"month": month} for month in range(1, 11)])
    stream = read_parquet_stream(spark, str(feed.inbox))
    query = records.deduplicate_flight_stream(
        stream, table, StreamRunner(str(feed.progress))
    )
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * 10
    assert table.read().count() == 10


def test_deduplication_handles_empty_batches_and_null_or_extreme_timestamps(
    spark, feed
):
    table = PartitionedTable(spark, str(feed.output), FLIGHTS)

    def job(runner):
        return records.deduplicate_flight_stream(
            read_parquet_stream(spark, str(feed.inbox)), table, runner
        )

    null_row = dict.fromkeys(FLIGHTS.names)
    # Synthetic reported_at timestamps. As a string, the year 11476 would sort before 2015.
    dated_rows = [
        {"month": 1, "reported_at": datetime(2015, 3, 8, 2, 30, 0, 1)},
        {"month": None, "reported_at": datetime(1, 1, 1)},
        {"month": -1, "reported_at": 3 * 10**17},
    ]
    for batch in (
        [],
        [null_row, null_row],
        dated_rows,
        [],
        [null_row, *dated_rows, *dated_rows],
    ):
        feed.deliver(*batch)
        feed.run(job)
    assert rows(table.read().selectExpr("month", "string(reported_at)")) == multiset(
        (None, None),
        (1, "2015-03-08 02:30:00.000001"),
        (None, "0001-01-01 00:00:00"),
        (-1, "+11476-08-15 05:20:00"),
    )


def test_batch_reported_at_range_is_pushed_down_to_target_scan(
    spark, feed, monkeypatch
):
    table = PartitionedTable(spark, str(feed.output), FLIGHTS)
    captured_dfs = []

    def job(runner):
        return records.deduplicate_flight_stream(
            read_parquet_stream(spark, str(feed.inbox)), table, runner
        )

    def spy_new_rows(incoming_df, existing_df, *args):
        captured_dfs.append(existing_df)
        return new_rows(incoming_df, existing_df, *args)

    monkeypatch.setattr(partitioned, "new_rows", spy_new_rows)
    for day in (1, 2):
        feed.deliver(
            *[{"month": n, "reported_at": datetime(2015, 4, day, n)} for n in (2, 3, 1)]
        )
        feed.run(job)
    pushed_filters = get_physical_plan(captured_dfs[-1]).partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(reported_at,2015-04-02T01:00)" in pushed_filters
    assert "LessThanOrEqual(reported_at,2015-04-02T03:00)" in pushed_filters


@pytest.mark.parametrize("period", [("year", "month"), ("year", "month", "day")])
def test_older_revision_does_not_undo_delete(spark, feed, period):
    table = records.revised_flights_table(spark, str(feed.output), period)

    def job(runner):
        stream = read_parquet_stream(spark, str(feed.inbox), REVISIONS)
        return records.upsert_latest_revisions(stream, table, runner)

    def apply_revisions(*revisions):
        columns = ("month", "revision_id", "change_kind")
        feed.deliver(
            *[dict(zip(columns, revision)) for revision in revisions], schema=REVISIONS
        )
        feed.run(job)

    apply_revisions(
        (1, 5, "delete"), (2, 6, "delete"), (None, 7, "upsert"), (4, 8, "upsert")
    )
    apply_revisions(
        (1, 1, "upsert"), (2, 9, "upsert"), (None, 10, "delete"), (4, 2, "delete")
    )
    assert rows(records.current_flights(table), "month", "revision_id") == multiset(
        (2, 9), (4, 8)
    )
    assert spark.read.parquet(f"{feed.output}/withdrawn=0").count() == 2


def test_late_record_merges_duties_that_started_months_apart(spark, feed):
    table = duties.duties_table(spark, str(feed.output))

    def job(runner):
        return duties.maintain_aircraft_duties(
            read_parquet_stream(spark, str(feed.inbox)), table, runner
        )

    def make_leg(month, day, hhmm):
        return {"month": month, "day": day, "scheduled_departure": hhmm, "air_time": 1}

    february_legs = [
        make_leg(2, day, hhmm) for day in range(1, 29) for hhmm in (0, 600, 1200, 1800)
    ]
    feed.deliver(
        make_leg(1, 31, 1800), *february_legs, make_leg(3, 1, 600), make_leg(3, 1, 1201)
    )
    feed.run(job)
    assert table.read().count() == 3

    feed.deliver(make_leg(3, 1, 0) | {"air_time": None})
    feed.run(job)
    assert rows(
        table.read(), "first_departure", "last_departure", "legs", "air_minutes"
    ) == multiset(
        (datetime(2015, 1, 31, 18), datetime(2015, 3, 1, 6), 115, 114),
        (datetime(2015, 3, 1, 12, 1), datetime(2015, 3, 1, 12, 1), 1, 1),
    )


def test_job_with_trigger_interval_stays_active(spark, feed):
    runner = StreamRunner(str(feed.progress), every="100 milliseconds")
    query = records.ingest_csv_files(
        read_file_path_stream(spark, str(feed.inbox)), str(feed.output), runner
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()


@pytest.mark.parametrize(("limit", "expected"), [(None, 20), (2, 2)])
def test_state_partitions_match_session_setting_unless_limited(
    spark, feed, limit, expected
):
    feed.deliver({})
    session = spark.newSession()
    session.conf.set(SHUFFLE_SETTING, 20)
    counts_df = read_parquet_stream(session, str(feed.inbox)).groupBy("airline").count()
    runner = StreamRunner(str(feed.progress), state_partitions=limit)
    runner.for_each_batch(
        counts_df, lambda batch_df, _: batch_df.count(), "complete"
    ).awaitTermination()
    state_metadata_df = spark.read.format("state-metadata").load(str(feed.progress))
    assert rows(state_metadata_df, "numPartitions") == multiset((expected,))
    assert shuffle_partitions(session) == 20
