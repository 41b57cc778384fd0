"""Test the standard reports on a small synthetic dataset against hand-computed results."""

import pytest

from aerotally.reports import standard
from aerotally.schema import AIRLINES, AIRPORTS, DELAYS, FLIGHTS, REPORT_COLUMNS
from tests.support import multiset, flights, frame, rows

_ = None
RECORDS = [
    (2015, 1, "A1", "AAA", "BBB", 0, _, 0, 0),
    (2015, 1, "A2", "AAA", "BBB", 0, _, -5, -2),
    (2014, 1, "A1", "AAA", "CCC", 0, _, 0, 0),
    (2015, 2, "A1", "BBB", "AAA", 0, _, 40, 35, 5, 0, 20, 15, 0),
    (2015, 1, "B1", "AAA", "BBB", 0, _, 0, 0),
    (2015, 2, "B1", "DDD", "AAA", 1, "B"),
    (2015, 2, "B1", "DDD", "AAA", 1, "B"),
    (2015, 3, "C1", "CCC", "BBB", 0, _, 10),
    (2015, 3, "C1", "CCC", "AAA", 0, "C", _, 12),
    (2015, 3, "D1", "EEE", "AAA", 1, "A", _, _, _, _, _, 0),
    (2015, 4, "ZZ", "BBB", "DDD", 1, "A"),
    (2015, 4, "C1", "99999", "AAA", 0, _, 20, 20),
    (2015, 5, "C1", "AAA", _, 0, _, 3, 3),
    (2015, 5, "C1", "BBB", _, 0, _, 3, 3),
    (2015, 5, "C1", _, "CCC", 0, _, 3, 3),
    (2015, 5, "C1", "CCC", "CCC", 0, _, 3, 3),
]
DELAY_LABELS = tuple(name.upper() for name in DELAYS)


@pytest.fixture(scope="module", params=["per record", "condensed"])
def counts(spark, request):
    flights_df = frame(
        spark, FLIGHTS, [dict(zip(REPORT_COLUMNS, record)) for record in RECORDS]
    )
    counts_df = standard.tally(flights_df.repartition(3))
    return (
        standard.roll_up_counts(counts_df)
        if request.param == "condensed"
        else counts_df
    )


@pytest.fixture(scope="module")
def airlines(spark):
    names = {
        "A1": "Alder",
        "A2": "Alder",
        "B1": "Birch",
        "C1": "Cedar",
        "D1": "Dogwood",
    }
    return frame(spark, AIRLINES, [*names.items(), ("E1", "Elm")])


@pytest.fixture(scope="module")
def airports(spark):
    names = {
        "AAA": "Alpha",
        "BBB": "Bravo",
        "CCC": "Charlie",
        "DDD": "Delta",
        "EEE": "Echo",
    }
    return frame(spark, AIRPORTS, names.items())


def test_monthly_counts_group_by_name_across_years_and_sort_ascending(
    counts, airlines, airports
):
    report_df = standard.monthly_flight_counts(counts, airlines, airports)
    assert rows(report_df) == multiset(
        ("Alder", "Bravo", 2, 1),
        ("Birch", "Alpha", 1, 1),
        ("Cedar", "Alpha", 5, 1),
        ("Cedar", "Bravo", 5, 1),
        ("Cedar", "Charlie", 5, 1),
        ("Dogwood", "Echo", 3, 1),
        ("Birch", "Delta", 2, 2),
        ("Cedar", "Charlie", 3, 2),
        ("Alder", "Alpha", 1, 3),
    )
    assert [row.number_of_flights for row in report_df.collect()] == [1] * 6 + [2, 2, 3]


def test_on_time_percentage_skips_early_flights_and_can_exceed_100(counts, airlines):
    report_df = standard.on_time_percentage(counts, airlines)
    assert rows(report_df) == multiset(("Alder", 1, 4, 25.0), ("Birch", 3, 1, 300.0))


def test_on_time_year_is_configurable(spark, airlines):
    flights_df = flights(
        spark, {"year": 2014}, {"year": 2014}, {"year": 2015}, {"year": None}
    )
    report_df = standard.on_time_percentage(standard.tally(flights_df, 2014), airlines)
    assert rows(report_df) == multiset(("Alder", 2, 4, 50.0))


def test_delay_counts_sort_descending_and_exclude_only_single_zero_delay(
    counts, airlines
):
    report_df = standard.delay_counts_by_airline(counts, airlines)
    assert list(map(tuple, report_df.collect())) == [
        ("Cedar", 7),
        ("Alder", 4),
        ("Birch", 3),
    ]


def test_duplicate_lookup_codes_double_counts(counts, airlines):
    report_df = standard.delay_counts_by_airline(counts, airlines.union(airlines))
    assert rows(report_df) == multiset(("Cedar", 14), ("Alder", 8), ("Birch", 6))


def test_cancellation_reasons_ignore_cancelled_flag_and_carrier(counts, airports):
    assert rows(standard.cancellation_reasons(counts, airports)) == multiset(
        ("Bravo", "A"), ("Charlie", "C"), ("Delta", "B"), ("Echo", "A")
    )


def test_delay_reasons_are_arrays_in_column_order(counts, airports):
    assert rows(standard.delay_reasons(counts, airports)) == multiset(
        ("Alpha", DELAY_LABELS[:2]),
        ("Bravo", DELAY_LABELS),
        ("Charlie", DELAY_LABELS[:2]),
        ("Delta", ()),
    )


def test_delay_reason_counts_and_summary_alternate_labels_and_counts(counts, airports):
    non_null_counts = {
        "Alpha": "5500000",
        "Bravo": "2211111",
        "Charlie": "2200000",
        "Delta": "0000000",
    }
    summaries = {
        name: sum(zip(DELAY_LABELS, digits), ())
        for name, digits in non_null_counts.items()
    }
    wide_rows = [(name, *values) for name, values in summaries.items()]
    assert rows(standard.delay_reason_counts(counts, airports)) == multiset(*wide_rows)
    assert rows(standard.delay_reason_summary(counts, airports)) == multiset(
        *summaries.items()
    )


def test_unique_routes_with_null_endpoints_and_tied_carriers(counts, airlines):
    assert rows(standard.unique_routes(counts, airlines)) == multiset(
        ("Alder", "AAA", "BBB"),
        ("Alder", "AAA", "CCC"),
        ("Birch", "DDD", "AAA"),
        ("Cedar", "CCC", "BBB"),
        ("Dogwood", "EEE", "AAA"),
        ("Cedar", "99999", "AAA"),
        ("Cedar", "AAA", None),
        ("Cedar", None, "CCC"),
    )
