"""Small hand-computed cases for the additional reports, covering ties, nulls and boundaries."""

from datetime import date, datetime

import pytest

from aerotally.catalogue import discover_queries
from aerotally.schema import REPORT_COLUMNS
from tests.awkward import write_data_folder
from tests.support import DEFAULT_FLIGHT, multiset, rows

AIRLINES = [
    ("A1", "Alder"),
    ("A2", "Alder"),
    ("B1", "Birch"),
    ("B1", "Birch"),
    ("N1", None),
]
AIRPORTS = [("AAA", "Alpha"), ("BBB", "Beta"), ("BBB", "Bay"), (None, "Nowhere")]
NULL_DELAYS = {"departure_delay": None, "arrival_delay": None}


def each(columns: str, *values, **shared_overrides) -> list[dict]:
    """Build one flight per value, overriding the given columns of DEFAULT_FLIGHT."""
    value_rows = (value if isinstance(value, tuple) else (value,) for value in values)
    return [
        DEFAULT_FLIGHT | shared_overrides | dict(zip(columns.split(), row))
        for row in value_rows
    ]


def enumerate_file_lines(**files: list[str]) -> list[tuple]:
    return [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]


ROUTE_COLUMNS = "airline origin_airport destination_airport"
CASES = {
    "punctuality_rate": (
        each(
            "airline arrival_delay",
            ("A1", 0),
            ("A2", -5),
            ("A1", 1),
            ("A1", None),
            ("B1", 9),
        )
        + each("year cancelled", (2014, 0), (2015, None)),
        [("Alder", 4, 2, 50.0), ("Birch", 2, 0, 0.0)],
    ),
    "late_flight_counts": (
        each(
            "airline weather_delay",
            ("A1", 1),
            ("A2", 9),
            ("A1", -1),
            ("B1", 1),
            ("N1", 0),
            ("X", 9),
        ),
        [("Alder", 3, 2, 1), ("Birch", 2, 2, 1), (None, 1, 0, 3)],
    ),
    "cancellation_reason_shares": (
        each("cancelled cancellation_reason", (1, "A"), (1, None), (0, "A"), (2, "B")),
        [("Alpha", "A", 1, 0.5, 0.25), ("Alpha", None, 1, 0.5, 0.25)],
    ),
    "positive_delay_reasons": (
        each("arrival_delay weather_delay", (5, 2), (7, -2), (0, None)),
        [("Alpha", "ARRIVAL_DELAY", 2, 12), ("Alpha", "WEATHER_DELAY", 1, 2)],
    ),
    "route_counts_by_airline": (
        each(
            ROUTE_COLUMNS,
            ("A1", "P", "Q"),
            ("A2", "Q", "P"),
            ("B1", "P", "R"),
            ("N1", "R", "P"),
        )
        + each(
            ROUTE_COLUMNS,
            ("N1", "R", "S"),
            ("B1", "P", "P"),
            ("B1", "P", None),
            ("X", "P", "Q"),
        ),
        [(None, 2, 1, 1), ("Alder", 1, 1, 2), ("Birch", 1, 0, 2)],
    ),
    "traffic_rollup": (
        each("month cancelled", (None, 1), (3, 2), airline="N1"),
        [
            ("month", None, "Alpha", None, 1, 1),
            ("month", None, "Alpha", 3, 1, 0),
            ("airport", None, "Alpha", None, 2, 1),
            ("airline", None, None, None, 2, 1),
            ("total", None, None, None, 2, 1),
        ],
    ),
    "airline_monthly_scorecard": (
        each(
            "arrival_delay origin_airport diverted",
            (15, "P", 0),
            (-4, None, 0),
            (None, "p", 1),
        )
        + each("month cancelled", (None, 1)),
        [
            ("Alder", 2015, 3, 3, 0, 1, 2, 0.5, 5.5, 2),
            ("Alder", 2015, None, 1, 1, 0, 0, None, None, 1),
        ],
    ),
    "airport_movements": (
        each(
            "origin_airport departure_delay arrival_delay",
            ("BBB", 4, None),
            (None, 0, 6),
        )
        + each("origin_airport cancelled", ("X", 1)),
        [
            ("AAA", True, "Alpha", 0, 0, None, None),
            ("BBB", True, "Bay", 1, 2, 4.0, 6.0),
            ("X", False, None, 0, 0, None, None),
        ],
    ),
    "year_over_year_traffic": (
        each(
            "year month",
            (2014, 1),
            (2015, 2),
            (2014, 12),
            *[(2015, 12)] * 3,
            (2015, 13),
            (2016, 1),
        ),
        [("AAA", 1, 0, 1, -100.0), ("AAA", 2, 1, 0, None), ("AAA", 12, 3, 1, 200.0)],
    ),
    "delay_cause_shares": (
        each(
            "month security_delay weather_delay", (3, 5, -9), (3, None, 5), (4, 0, -1)
        ),
        [("A1", 2015, 3, 10, 0.0, 0.5, 0.0, 0.0, 0.5, "SECURITY_DELAY")],
    ),
    "route_delay_percentiles": (
        each("arrival_delay", *range(-3, 7), None)
        + each("arrival_delay cancelled", (99, 1)),
        [("AAA", "BBB", 10, 1, 5, 6, 6)],
    ),
    # 2015-03-09 was a Monday.
    "delays_by_weekday_hour": (
        each(
            "day scheduled_departure departure_delay",
            (8, 2400, 15),
            (9, 59, 14),
            (9, 60, 0),
            (8, 2359, -2),
        ),
        [("AAA", 1, 0, 2, 1, 14.5), ("AAA", 7, 23, 1, 0, -2.0)],
    ),
    "rolling_punctuality": (
        each("day arrival_delay", (1, 0), (28, None), (29, 1), (32, 0)),
        [
            ("A1", date(2015, 3, 1), 1, 1, 1, 100.0),
            ("A1", date(2015, 3, 28), 1, 2, 1, 50.0),
            ("A1", date(2015, 3, 29), 1, 2, 0, 0.0),
        ],
    ),
    "worst_delays_per_airport": (
        each("departure_delay", *[9] * 9, 1, weather_delay=0)
        + each("departure_delay airline_delay weather_delay", (5, 2, 2), (5, 2, 3)),
        [("AAA", 1, 2015, 3, 9, "A1", 1, 9, None)] * 9
        + [
            ("AAA", 10, 2015, 3, 9, "A1", 1, 5, cause)
            for cause in ("AIRLINE_DELAY", "WEATHER_DELAY")
        ],
    ),
    "chronically_late_flights": (
        each(
            "cancelled arrival_delay",
            (1, None),
            (None, 31),
            (0, 40),
            (0, 30),
            (None, None),
        )
        + each("arrival_delay", 99, 99, 99, 0, 0, 0, month=4)
        + each("arrival_delay", 99, 99, 99, 99, month=5),
        [("A1", 1, "AAA", "BBB", 2015, 3, 5, 3, 40)],
    ),
    "busiest_routes_per_airline": (
        each("destination_airport", *"aEDCBz", "z", "AAA")
        + each(ROUTE_COLUMNS, ("A1", "z", "AAA")),
        [("A1", 1, "AAA", "z", 3, 0.375)]
        + [("A1", rank, "AAA", code, 1, 0.125) for rank, code in enumerate("BCDE", 2)],
    ),
    "route_competition": (
        each(
            ROUTE_COLUMNS,
            ("b", "P", "Q"),
            ("C", "Q", "P"),
            (None, "P", "Q"),
            ("b", "P", "P"),
        ),
        [("P", "Q", 2015, 2, 2, "C", 0.5, 0.5)],
    ),
    "delay_presence_patterns": (
        each(
            "late_aircraft_delay weather_delay",
            (0, None),
            (0, 0),
            (None, None),
            **NULL_DELAYS,
        ),
        [("Alpha", "LATE_AIRCRAFT_DELAY;WEATHER_DELAY", 1, 2), ("Alpha", "", 1, 2)],
    ),
    "unmatched_codes": (
        each(ROUTE_COLUMNS, ("A1", None, "BBB"), ("a1", None, "AAA")),
        [
            ("airline", "a1", 0, 1, "unlisted"),
            ("origin_airport", None, 0, 2, "null"),
            ("destination_airport", "BBB", 2, 1, "repeated"),
        ],
    ),
    "reporting_lag": (
        each("day", 31, 29, 28, 23, 22, 32, reported_at=datetime(2015, 3, 30, 23, 59))
        + each("day", 28, 27, month=2, reported_at=datetime(2015, 3, 30)),
        [
            ("A1", "early", 1, 0.125, -1),
            ("A1", "0-1", 1, 0.125, 1),
            ("A1", "2-7", 2, 0.25, 7),
            ("A1", "8-30", 2, 0.25, 30),
            ("A1", "31+", 1, 0.125, 31),
            ("A1", "unknown", 1, 0.125, None),
        ],
    ),
    "aircraft_turnarounds": (
        each(
            "scheduled_departure departure_delay origin_airport",
            *[(800, 0, "AAA")] * 2,
            (700, 110, "BBB"),
            (2400, 0, "CCC"),
            (900, None, "AAA"),
        ),
        [
            ("T1", 2, datetime(2015, 3, 9, 8, 50), "BBB", "BBB", -10, True),
            ("T1", 3, datetime(2015, 3, 10), "CCC", "BBB", 850, False),
        ],
    ),
    "airport_disruption_spells": (
        each(
            "month day departure_delay",
            (2, 28, 15),
            (3, 1, 15),
            (3, 1, 14),
            (3, 1, None),
            (3, 3, 99),
        )
        + each("cancelled", 1, 0, 2, None, day=4),
        [("AAA", date(2015, 2, 28), date(2015, 3, 1), 2, 4, 2)],
    ),
    "approx_busiest_routes": (
        each("destination_airport", *["B"] * 997, "C", "D", "AAA", None)
        + each(ROUTE_COLUMNS, (None, "C", "AAA")),
        [("AAA", "B", 997, 1000), ("AAA", "C", 2, 1000)],
    ),
}


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(name, **tables):
        data_dir = write_data_folder(
            tmp_path, {"airlines": AIRLINES, "airports": AIRPORTS, **tables}
        )
        return discover_queries()[name](spark, data_dir)

    return run_query


@pytest.mark.parametrize("name", CASES)
def test_flight_report_returns_expected_rows(answer, name):
    flights, expected = CASES[name]
    assert rows(answer(name, flights=flights)) == multiset(*expected)


def test_column_profiles_compare_values_using_native_types(answer):
    reported_at = datetime(2015, 3, 9, 1, 2, 3, 400)
    flights = each(
        "distance remarks reported_at",
        (9, "", reported_at),
        (10, "a", None),
        (10, "B", None),
    )
    actual_rows = rows(answer("profile_flight_columns", flights=flights))
    assert actual_rows.total() == 33
    assert actual_rows > multiset(
        ("distance", 3, 0, 2, "9", "10"),
        ("remarks", 3, 0, 3, "", "a"),
        ("reported_at", 3, 2, 1, "2015-03-09 01:02:03", "2015-03-09 01:02:03"),
        ("taxi_in", 3, 3, 0, None, None),
    )


def test_revision_impact_lists_only_changed_months(answer):
    changes = [
        (2, "upsert", 1, 15),
        (1, "delete", 1, 0),
        (3, "upsert", 2, 14),
        (4, "delete", None, 0),
    ]
    revisions = each(
        "revision_id change_kind month arrival_delay", *changes, (5, "delete", 9, 0)
    )
    result_df = answer(
        "revision_impact",
        flights=each("month", 1, 1, 2, None),
        flight_revisions=revisions,
    )
    assert rows(result_df) == multiset(
        ("A1", 2015, 1, 2, 1, 0, 0, 0, 1), ("A1", 2015, None, 1, 0, 0, 0, 0, 0)
    )


def test_header_drift_uses_first_file_as_baseline_on_tie(answer):
    inbox = enumerate_file_lines(
        B=[",".join(REPORT_COLUMNS).upper()],
        a=[",".join(["z, year", *REPORT_COLUMNS[1:]]), "", "x"],
    )
    assert rows(answer("csv_header_drift", inbox_csv=inbox)) == multiset(
        ("B", 14, 0, "", "", True, True), ("a", 15, 1, "year", " year;z", False, False)
    )


def test_infers_narrowest_compatible_types(answer):
    data_lines = [
        "2147483647,2147483648,5.0, 5,",
        "-007,1,1e3,5,",
        "too,few",
        'x,x,x,x,"unclosed',
    ]
    result_df = answer(
        "infer_csv_types", inbox_csv=enumerate_file_lines(f=["A,B,C,D,E", *data_lines])
    )
    assert rows(result_df.drop("file_name")) == multiset(
        (1, "a", "int", 2),
        (2, "b", "bigint", 2),
        (3, "c", "double", 2),
        (4, "d", "string", 2),
        (5, "e", "string", 0),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [("quietest_origins_first", "CEADB"), ("busiest_airlines_first", "BDAEC")],
)
def test_drill_downs_are_sorted_by_flight_count(answer, name, expected):
    flights = each(
        "airline origin_airport", *[(code, code) for code in "AAABBBBBCDDDDEE"]
    )
    assert (
        "".join(row[0] for row in answer(name, flights=flights).collect()) == expected
    )
