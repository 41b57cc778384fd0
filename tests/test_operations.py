"""Test boundary conditions of the operational analyses against hand-computed results."""

import random
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from aerotally.definitions import get_sql_definition
from aerotally.operations import aircraft, airports, passengers, queries
from aerotally.workspace import fewer_shuffle_partitions
from tests.awkward import write_data_folder
from tests.support import (
    DEFAULT_FLIGHT,
    assert_matches_sql,
    multiset,
    flights,
    get_physical_plan,
    rows,
    shuffled_rows,
)


@pytest.mark.parametrize("block_minutes", [1, 200])
def test_delay_chains_are_independent_of_block_size(
    awkward, awkward_inputs, block_minutes
):
    chains_df = aircraft.knock_on_delay_chains(awkward_inputs.flights, block_minutes)
    assert_matches_sql(
        chains_df, get_sql_definition(queries.knock_on_delay_chains), awkward
    )


def test_peak_hour_spans_month_boundary(spark):
    times = [(3, 31, 2330), (3, 31, 2400), (4, 1, 29), (4, 1, 30)]
    columns = ("month", "day", "scheduled_departure")
    peaks_df = airports.airport_peak_hour(
        flights(spark, *[dict(zip(columns, t)) for t in times])
    )
    assert rows(peaks_df, "month", "peak_start", "peak_departures") == multiset(
        (3, datetime(2015, 3, 31, 23, 30), 3), (4, datetime(2015, 4, 1), 3)
    )


def test_replacement_flight_is_strictly_later_and_within_two_days(spark):
    flights_df = flights(
        spark,
        {"cancelled": 1, "flight_number": 1},
        {"cancelled": 1, "flight_number": 2, "day": 11},
        {"airline": "SAME TIME"},
        {"day": 11, "airline": None},
        {"day": 11, "airline": "B1"},
        {"day": 13, "scheduled_departure": 801},
    )
    waits_df = passengers.rebooking_waits(flights_df)
    assert rows(waits_df, "flight_number", "next_airline", "wait_minutes") == multiset(
        (1, "B1", 2880), (2, None, None)
    )


def test_connection_window_bounds_are_inclusive(spark):
    def make_outbound_flight(departure_time, delay=0):
        route = {"origin_airport": "BBB", "destination_airport": "CCC"}
        return route | {"scheduled_departure": departure_time, "departure_delay": delay}

    inbound = [{"arrival_delay": 16}] * 2
    outbound = [
        make_outbound_flight(944),
        make_outbound_flight(945),
        make_outbound_flight(945, 1),
        make_outbound_flight(1200),
        make_outbound_flight(1201),
    ]
    result_df = passengers.missed_connections(flights(spark, *inbound, *outbound))
    assert rows(result_df) == multiset(("BBB", "A1", 6, 2, 1 / 3))


def test_connections_in_dense_timetable_match_pairwise_sql_count(spark, tmp_path):
    rng = random.Random(8)
    timetable = [
        {
            **DEFAULT_FLIGHT,
            "origin_airport": rng.choice("AB"),
            "destination_airport": rng.choice("AB"),
            "scheduled_departure": rng.randrange(24) * 100
            + rng.choice([0, 1, 15, 30, 45, 59]),
            "departure_delay": rng.choice([-15, -1, 0, 15, 200]),
            "arrival_delay": rng.choice([0, 14, 15, 16, 30, 150, 400]),
        }
        for _ in range(1500)
    ]
    folder = write_data_folder(tmp_path, {"flights": timetable})
    result_df = queries.missed_connections(spark, folder)
    assert_matches_sql(
        result_df, get_sql_definition(queries.missed_connections), folder
    )


def test_counts_ten_billion_connections_without_materializing_pairs(spark):
    outbound = {
        "origin_airport": "BBB",
        "destination_airport": "CCC",
        "scheduled_departure": 1000,
    }
    pair_df = flights(spark, {"arrival_delay": 45}, outbound)
    hub_df = pair_df.selectExpr("*", "explode(sequence(1, 100000))")
    assert rows(passengers.missed_connections(hub_df)) == multiset(
        ("BBB", "A1", 10**10, 10**10, 1.0)
    )


@pytest.mark.parametrize(("copies", "tasks"), [(125_000, 2), (500_000, 8)])
def test_connection_partitions_scale_with_flight_count(spark, copies, tasks):
    outbound = {
        "origin_airport": "BBB",
        "destination_airport": "CCC",
        "scheduled_departure": 1000,
    }
    pair_df = flights(spark, {"arrival_delay": 45}, outbound)
    hub_df = spark.range(0, copies, 1, 3).crossJoin(pair_df)
    with fewer_shuffle_partitions(spark, 1):
        result_df = passengers.missed_connections(hub_df)
        partition_counts = re.findall(
            r"block#\w+, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(result_df)
        )
        assert partition_counts == [str(tasks)]
        assert rows(result_df) == multiset(("BBB", "A1", copies**2, copies**2, 1.0))


def make_missed_connection_per_carrier(spark, num_carriers):
    outbound = {
        "origin_airport": "BBB",
        "destination_airport": "CCC",
        "scheduled_departure": 700,
    }
    pair_df = flights(
        spark, {"scheduled_departure": 500, "arrival_delay": 45}, outbound
    )
    return (
        spark.range(0, num_carriers, 1, 3)
        .crossJoin(pair_df)
        .withColumn("airline", F.hex("id"))
    )


def test_unskewed_departures_and_arrivals_are_shuffled_once(spark):
    result_df = passengers.missed_connections(
        make_missed_connection_per_carrier(spark, 1000)
    )
    # For each carrier: two departures, two arrivals, and two per-origin totals.
    assert shuffled_rows(result_df) == 1000 * (4 + 2)
    assert rows(result_df, "airport_code", "connections", "missed") == {
        ("BBB", 1, 1): 1000
    }


def test_connection_partitions_scale_with_carrier_count(spark):
    with fewer_shuffle_partitions(spark, 1):
        result_df = passengers.missed_connections(
            make_missed_connection_per_carrier(spark, 250_000)
        )
        assert re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(result_df)
        ) == ["4"]


def test_connections_preaggregate_mostly_duplicate_timetable(spark):
    duplicated_df = make_missed_connection_per_carrier(spark, 1000).selectExpr(
        "*", "explode(sequence(1, 3))"
    )
    result_df = passengers.missed_connections(duplicated_df)
    assert "Union" not in get_physical_plan(result_df) and "_salt" in get_physical_plan(
        result_df
    )
    assert rows(result_df, "airport_code", "connections", "missed") == {
        ("BBB", 9, 9): 1000
    }


def test_connections_match_sql_with_skewed_regular_and_edge_case_flights(
    spark, tmp_path
):
    rng = random.Random(3)
    days = [
        {"year": 1969, "month": 12, "day": 31},
        {"year": 1970, "month": 1, "day": 1},
    ]
    timetable = [
        {
            **DEFAULT_FLIGHT,
            **rng.choice([*days, *days, {"day": None}, {"day": 32}]),
            "airline": rng.choice([None, "", "A1", "a1"]),
            "flight_number": number or None,
            "origin_airport": rng.choice([None, "", *"ABCDEFGH"]),
            "destination_airport": rng.choice([None, "", *"ABCDEFGH"]),
            "scheduled_departure": rng.randrange(25) * 100
            + rng.choice([0, 15, 45, 59]),
            "departure_delay": rng.choice([None, -(2**31), -15, 0, 0, 200]),
            "arrival_delay": rng.choice([None, -(2**31), 0, 16, 150, 2**31 - 1]),
        }
        for number in range(8000)
    ]
    duplicate_flight = {
        **DEFAULT_FLIGHT,
        **days[0],
        "origin_airport": "A",
        "destination_airport": "B",
    }
    folder = write_data_folder(
        tmp_path,
        {"flights": [*timetable, *timetable[::5], *[duplicate_flight] * 3000, {}]},
    )
    result_df = queries.missed_connections(spark, folder)
    assert "Union" in get_physical_plan(result_df) and "_salt" in get_physical_plan(
        result_df
    )
    assert_matches_sql(
        result_df, get_sql_definition(queries.missed_connections), folder
    )
