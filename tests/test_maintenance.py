"""Check that incremental updates match a full rebuild and rewrite only the affected data."""

import random
from datetime import datetime

import pytest

from aerotally.definitions import get_sql_definition
from aerotally.maintenance import history, monthly_counts, queries, raw_flights, records
from aerotally.maintenance.mart import FlightMart
from aerotally.reports.standard import monthly_flight_totals, tally
from aerotally.schema import FLIGHTS, REVISIONS
from aerotally.sources import partitioned
from aerotally.sources.tables import read_flights, read_table
from aerotally.workspace import materialize
from tests.awkward import write_data_folder
from tests.support import (
    DEFAULT_FLIGHT,
    assert_matches_sql,
    multiset,
    crash_after,
    data_files,
    flights,
    frame,
    rows,
    settings,
    shuffled_rows,
)


def test_deduplication_keeps_entire_latest_record(spark):
    early = datetime(2015, 3, 9)
    late = datetime(2015, 3, 10)
    flights_df = flights(
        spark,
        {"reported_at": early, "arrival_delay": 90, "remarks": "first"},
        {"reported_at": late, "arrival_delay": None, "remarks": "tied"},
        {"reported_at": late, "arrival_delay": -5, "remarks": None},
        {"reported_at": None, "arrival_delay": 99, "remarks": "undated"},
    )
    actual = rows(
        records.deduplicate_flights(flights_df), "arrival_delay", "remarks", "records"
    )
    assert actual == multiset((-5, None, 4))


def test_merge_revisions_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    initial_df = flights(
        spark, {"month": 1}, {"month": 1}, {"month": 2}, {"month": None}, {"month": 4}
    )
    table = raw_flights.store_flights(initial_df, str(tmp_path))
    april_files = data_files(f"{tmp_path}/year=2015/month=4")
    changes = [
        {"revision_id": 5, "change_kind": "upsert", "month": 1, "arrival_delay": 7},
        {"revision_id": 2, "change_kind": "delete", "month": 1},
        {"revision_id": 1, "change_kind": "upsert", "month": 2},
        {"revision_id": 3, "change_kind": "delete", "month": 2},
        {"revision_id": 4, "change_kind": "delete", "month": None},
        {"revision_id": 6, "change_kind": "delete", "month": 9},
    ]
    revisions_df = frame(
        spark, REVISIONS, [DEFAULT_FLIGHT | change for change in changes]
    )
    for _ in range(2):
        records.merge_revisions(table, revisions_df)
        assert rows(table.read(), "month", "arrival_delay") == multiset((1, 7), (4, 0))
    assert data_files(f"{tmp_path}/year=2015/month=4") == april_files


@pytest.mark.parametrize(
    "step", ["run_together", "move_files"], ids=["emptied", "half moved"]
)
def test_merge_revisions_recovers_from_crash_without_data_loss(spark, tmp_path, step):
    initial_rows = [{"month": month, "day": day} for month in (1, 2) for day in (1, 2)]
    table = raw_flights.store_flights(flights(spark, *initial_rows), str(tmp_path))
    upsert = DEFAULT_FLIGHT | {"change_kind": "upsert", "day": 1, "arrival_delay": 7}
    revisions_df = frame(
        spark, REVISIONS, [upsert | {"revision_id": n, "month": n} for n in (1, 2)]
    )
    with crash_after(partitioned, step):
        records.merge_revisions(table, revisions_df)
    records.merge_revisions(table, revisions_df)
    actual = rows(table.read(), "month", "day", "arrival_delay")
    assert actual == multiset((1, 1, 7), (1, 2, 0), (2, 1, 7), (2, 2, 0))


def test_reload_overwrites_or_clears_only_requested_partitions(spark, tmp_path):
    initial_df = flights(
        spark, {"month": 1}, {"month": 2}, {"month": 3}, {"year": None}
    )
    table = raw_flights.store_flights(initial_df, str(tmp_path))
    march_files = data_files(f"{tmp_path}/year=2015/month=3")
    reload_df = flights(spark, {"month": 1}, {"month": 1}, {"month": 3}, {"month": 3})
    for _ in range(2):
        raw_flights.reload_months(table, reload_df, [(2015, 1), (2015, 2)])
        control_totals = rows(
            raw_flights.monthly_control_totals(table), "year", "month", "flights"
        )
        assert control_totals == multiset((2015, 1, 2), (2015, 3, 1), (None, 3, 1))
    assert data_files(f"{tmp_path}/year=2015/month=3") == march_files


def test_incremental_counts_are_idempotent_and_match_full_recompute(
    spark, tmp_path, awkward_inputs
):
    flights_df, airlines_df, airports_df = awkward_inputs
    table = monthly_counts.monthly_counts_table(spark, str(tmp_path))

    def apply_delivery(delivery_id, condition):
        delivery = awkward_inputs._replace(flights=flights_df.where(condition))
        return monthly_counts.add_delivery(table, delivery, delivery_id)

    assert apply_delivery("old", "NOT year <=> 2016")
    assert apply_delivery("new", "year = 2016")
    assert not apply_delivery("old", "NOT year <=> 2016")

    changes_df = monthly_counts.get_delivery_changes(table, "new")
    keys = ["airline", "airport", "month"]
    recomputed_df = monthly_flight_totals(tally(flights_df), airlines_df, airports_df)
    added_df = monthly_flight_totals(
        tally(flights_df.where("year = 2016")), airlines_df, airports_df
    )
    assert rows(changes_df, *keys, "number_of_flights") == rows(recomputed_df)
    assert rows(
        changes_df.where("row_change <> 'unchanged'"), *keys, "added_flights"
    ) == rows(added_df)


def test_mart_loads_each_flight_once_with_stable_surrogate_keys(
    spark, tmp_path, awkward_inputs
):
    flights_df = awkward_inputs.flights
    mart = FlightMart(spark, str(tmp_path))
    new_flight_df = flights(spark, {"airline": "NEW", "destination_airport": "NEW"})
    assert mart.load(awkward_inputs, "first")
    dim_rows = rows(mart.dimension("origin_airport").read())
    fact_files = data_files(mart.facts.path)
    second_delivery = awkward_inputs._replace(flights=new_flight_df)
    assert [mart.load(second_delivery, "second") for _ in range(2)] == [True, False]

    assert rows(mart.read(), *FLIGHTS.names) == rows(flights_df) + rows(new_flight_df)
    assert dim_rows < rows(mart.dimension("origin_airport").read())
    assert fact_files.items() < data_files(mart.facts.path).items()
    for column, lookup_df in zip(["airline", "origin_airport"], awkward_inputs[1:]):
        ids, codes, names, _ = zip(*mart.dimension(column).read().collect())
        assert len(set(ids) - {None}) == len(set(codes)) == len(codes)
        lookup_pairs = [row[:2] for row in lookup_df.collect()]
        assert set(codes) >= {None, "NEW", *(code for code, _ in lookup_pairs)}
        min_name_by_code = dict(
            sorted((pair for pair in lookup_pairs if None not in pair), reverse=True)
        )
        assert list(names) == [min_name_by_code.get(code) for code in codes]


def test_history_matches_sql_with_small_block_size(spark, awkward, awkward_inputs):
    revisions_df = read_table(spark, awkward, "flight_revisions")
    history_df = history.flight_history(
        awkward_inputs.flights, revisions_df, block_size=3
    )
    assert_matches_sql(
        history_df, get_sql_definition(queries.flight_record_history), awkward
    )


@pytest.mark.parametrize("block_size", [2, history.BLOCK_SIZE])
def test_history_skips_noop_revisions_and_keeps_timestamps_monotonic(spark, block_size):
    days = [datetime(2015, 3, 10 + n) for n in range(4)]
    columns = ("revision_id", "change_kind", "arrival_delay", "reported_at")
    changes = [
        (1, "upsert", 0, days[2]),
        (2, "upsert", 9, days[1]),
        (3, "delete", 9, days[3]),
    ]
    changes += [(4, "delete", None, None), (4, "delete", None, None)]
    revisions_df = frame(
        spark, REVISIONS, [DEFAULT_FLIGHT | dict(zip(columns, c)) for c in changes]
    )
    history_df = history.flight_history(
        flights(spark, {"reported_at": days[0]}), revisions_df, block_size
    )
    assert rows(
        history_df,
        "version_no",
        "revision_id",
        "arrival_delay",
        "valid_from",
        "valid_to",
    ) == multiset(
        (1, None, 0, days[0], days[2]),
        (2, 2, 9, days[2], days[3]),
        (3, 3, None, days[3], None),
    )
    snapshots = [
        rows(history.snapshot_as_of(history_df, as_of), "arrival_delay")
        for as_of in days[1:]
    ]
    assert snapshots == [multiset((0,)), multiset((9,)), multiset()]


def test_history_shuffles_each_source_record_once(spark, sample, monkeypatch):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(history, "materialize", spy_materialize)
    flights_df = read_flights(spark, sample)
    revisions_df = read_table(spark, sample, "flight_revisions")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        history_df = history.flight_history(flights_df, revisions_df)
        shuffled_count = sum(map(shuffled_rows, [*materialized_dfs, history_df]))
    assert 0 < shuffled_count <= flights_df.count() + 4 * revisions_df.count()


@pytest.mark.parametrize(
    ("block_size", "adaptive"), [(1, "true"), (40, "true"), (150, "false")]
)
def test_long_histories_with_nulls_and_duplicates_match_sql(
    spark, tmp_path, block_size, adaptive
):
    rng = random.Random(5)

    def make_random_flight(flight_numbers):
        return DEFAULT_FLIGHT | {
            "airline": rng.choice([None, "", "A1"]),
            "flight_number": rng.choice(flight_numbers),
            "arrival_delay": rng.choice([None, 0, 0, 0, 0, 9]),
            "reported_at": rng.choice(
                [None, None, datetime(2015, 3, rng.randint(1, 31))]
            ),
        }

    kinds = ["upsert"] * 7 + ["delete"]
    changes = [
        make_random_flight([None, 1, 2])
        | {"revision_id": n, "change_kind": rng.choice(kinds)}
        for n in range(-200, 400)
    ]
    initial_rows = [make_random_flight([None, 1, 3]) for _ in range(20)] + [{}]
    input_dir = write_data_folder(
        tmp_path,
        {"flights": initial_rows * 2, "flight_revisions": changes + changes[::3]},
    )
    revisions_df = read_table(spark, input_dir, "flight_revisions")
    with settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        history_df = history.flight_history(
            read_flights(spark, input_dir), revisions_df, block_size
        )
        assert_matches_sql(
            history_df, get_sql_definition(queries.flight_record_history), input_dir
        )


def test_duplicate_or_null_revision_ids_use_latest_reported_at(spark):
    days = [datetime(2015, 3, 10 + n) for n in range(4)]
    columns = ("revision_id", "change_kind", "arrival_delay", "reported_at")
    changes = [
        (None, "upsert", 0, days[1]),
        (1, "upsert", 9, days[2]),
        (1, "upsert", 9, days[3]),
    ]
    changes += [(2, None, 9, None)]
    revisions_df = frame(
        spark, REVISIONS, [DEFAULT_FLIGHT | dict(zip(columns, c)) for c in changes]
    )
    history_df = history.flight_history(
        flights(spark, {"reported_at": days[0]}), revisions_df
    )
    assert rows(
        history_df, "version_no", "revision_id", "deleted", "valid_from", "valid_to"
    ) == multiset(
        (1, None, False, days[1], days[3]),
        (2, 1, False, days[3], days[3]),
        (3, 2, None, days[3], None),
    )
