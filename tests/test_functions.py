"""Tests comparing column expressions with plain Python reference results."""

import random
from datetime import date, datetime, timedelta
from itertools import product

from aerotally.functions import clock, csv_text, delays
from aerotally.functions.routes import route_key
from aerotally.schema import CAUSES, DELAYS
from tests.awkward import csv_line
from tests.support import multiset, frame, rows


def test_delay_expressions_handle_all_null_and_sign_combinations(spark):
    combinations = list(product([None, -1, 0, 1], repeat=len(DELAYS)))
    result_df = frame(
        spark, ", ".join(f"{name} int" for name in DELAYS), combinations
    ).select(
        *DELAYS,
        delays.all_null_or_zero(),
        delays.delay_filter(),
        delays.any_positive(),
        delays.recorded_delays(),
        delays.leading_cause(),
    )

    def build_expected_row(values):
        non_null = {
            name: value for name, value in zip(DELAYS, values) if value is not None
        }
        return (
            *values,
            not any(non_null.values()),
            non_null != {"late_aircraft_delay": 0},
            1 in values,
            tuple(name.upper() for name in non_null),
            next((name.upper() for name in CAUSES if non_null.get(name) == 1), None),
        )

    assert rows(result_df) == multiset(*map(build_expected_row, combinations))


def test_route_key_falls_back_to_destination(spark):
    routes = [("A", "B"), ("B", "A"), ("A", "A"), (None, "B"), ("A", None)]
    df = frame(spark, "origin_airport string, destination_airport string", routes)
    expected = [("A", "B"), ("A", "B"), ("A", "A"), ("B", "B"), (None, None)]
    assert list(map(tuple, df.select(*route_key()).collect())) == expected


def test_flight_date_matches_python_date(spark):
    def try_make_date(*parts):
        try:
            return date(*parts)
        except (TypeError, ValueError):
            return None

    years = [None, 0, 1, 1582, 1900, 2000, 2015, 2016, 9999, 10_000]
    dates = list(
        product(years, [None, *range(14)], [None, 0, 1, 10, 28, 29, 30, 31, 32])
    )
    result_df = frame(spark, "year int, month int, day int", dates).select(
        "*", clock.flight_date()
    )
    assert rows(result_df) == multiset(
        *[(*parts, try_make_date(*parts)) for parts in dates]
    )


def test_scheduled_times_ignore_dst_transition(spark):
    offsets = {
        0: 0,
        230: 150,
        2359: 1439,
        2400: 1440,
        2401: None,
        860: None,
        -1: None,
        None: None,
    }
    schema = "year int, month int, day int, scheduled_departure int"
    result_df = (
        frame(spark, schema, [(2015, 3, 8, hhmm) for hhmm in offsets])
        .withColumn("minute", clock.scheduled_epoch_minute())
        .withColumn("at", clock.minute_to_timestamp("minute"))
        .withColumn("back", clock.timestamp_to_minute("at"))
    )
    for row in result_df.collect():
        offset = offsets[row.scheduled_departure]
        assert row.back == row.minute
        expected = (
            None if offset is None else datetime(2015, 3, 8) + timedelta(minutes=offset)
        )
        assert row.at == expected


def test_split_fields_round_trips_csv_lines(spark):
    rng = random.Random(1)
    fragments = ["", "a", " ", ",", '"', "é🛫", ",,", '","']
    records = [
        tuple("".join(rng.choices(fragments, k=3)) for _ in range(rng.randint(1, 5)))
        for _ in range(500)
    ]
    records.append(("x", '", ' * 50_000))
    df = frame(spark, "line string", [(csv_line(record),) for record in records])
    assert rows(df.select(csv_text.split_fields("line"))) == multiset(
        *[(r,) for r in records]
    )


def test_split_fields_returns_null_for_unclosed_quotes(spark):
    # Synthetic malformed lines.
    df = frame(spark, "line string", [('a,"b',), ('a,"b\\"',), ('"a","b,"c"',), ('"',)])
    assert rows(df.select(csv_text.split_fields("line"))) == multiset(*[(None,)] * 4)


def test_parse_int_lenient(spark):
    expected = {" 5 ": 5, "+5": 5, "-007.0": -7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(
        ["2147483648", "5.5", "5.00", "1e3", "NA", "", "5\n", "٣"]
    )
    df = frame(spark, "text string", [(text,) for text in expected])
    assert rows(df.select("text", csv_text.parse_int_lenient("text"))) == multiset(
        *expected.items()
    )


def test_type_mask_accepts_only_valid_timestamps(spark):
    invalid = [
        "2015-02-29 00:00:00",
        "2015-01-01 24:00:00",
        "2015-01-01 00:00:60",
        "2015-01-01",
    ]
    expected = dict.fromkeys(
        [*invalid, "0000-01-01 00:00:00", " 2015-01-01 00:00:00"], 0
    )
    expected["2015-03-08 02:30:00"] = csv_text.TYPE_BITS["timestamp"]
    df = frame(spark, "text string", [(text,) for text in expected])
    assert rows(df.select("text", csv_text.compatible_type_mask("text"))) == multiset(
        *expected.items()
    )
