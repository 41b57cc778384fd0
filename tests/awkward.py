"""Generate a small dataset of edge cases.

Low-cardinality airports, aircraft and dates make ties and boundary cases common. Duplicates of one
record make up a third of the flights. All rows, including the deliberately malformed CSV lines,
are synthetic.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from aerotally.schema import (
    AIRLINES,
    AIRPORTS,
    CAUSES,
    FLIGHT_KEY,
    FLIGHTS,
    REPORT_COLUMNS,
)
from aerotally.sources.tables import TABLE_SCHEMAS
from tests.support import arrow_table, write_files

INT_MAX = 2**31 - 1

AIRLINE_ROWS = [
    ("A1", "Alder Air"),
    ("A2", "Alder Air"),
    ("B1", 'Birch "Air", Ltd. '),
    ("B1", 'Birch "Air", Ltd. '),
    ("C1", "Cèdre"),
    ("C1", "cèdre"),
    ("D1", None),
    ("E1", "Never flies"),
    (None, "No code"),
]
AIRPORT_ROWS = [
    ("AAA", "Alpha Field", "Alpha", "AL", "Quil", 10.5, -20.25),
    ("BBB", "Bravo, 🛬 Field", "Bravo", "AL", "Quil", 11.0, -21.0),
    ("BBB", "Alpha Field", None, None, None, None, None),
    ("CCC", None, "Charlie", "CH", "Quil", -3.0, 179.5),
    ("00123", " Padded ", "Delta", "DE", "Quil", 0.0, 0.0),
    ("00123", " Padded ", "Delta", "DE", "Quil", 0.0, 0.0),
    ("ZZZ", "Unused", "Zulu", "ZU", "Quil", 1.0, 1.0),
    (None, "No code", None, None, None, None, None),
]

# "Ａ" sorts before "🛫" by code point, but after it in UTF-16.
_AIRPORT_CODES = (
    ["AAA"] * 8 + ["BBB"] * 4 + ["CCC", "00123", "aaa", "AAA ", "", "Ａ", "🛫"]
)
_CARRIER_CODES = ["A1"] * 6 + ["A2", "B1", "B1", "C1", "D1", "a1", "", "ZZ"]

# Month and year boundaries, leap days, a DST transition, the epoch, and invalid dates.
_DATES = [
    *[
        (2014, 12, 30),
        (2014, 12, 31),
        (2015, 1, 1),
        (2015, 1, 2),
        (2015, 1, 27),
        (2015, 1, 28),
    ]
    * 2,
    *[
        (2015, 3, 7),
        (2015, 3, 8),
        (2014, 3, 8),
        (2015, 5, 31),
        (2015, 6, 1),
        (2015, 6, 30),
    ]
    * 2,
    *[
        (2015, 7, 1),
        (2015, 8, 1),
        (2016, 2, 28),
        (2016, 2, 29),
        (2016, 3, 1),
        (1969, 12, 31),
    ],
    *[
        (1970, 1, 1),
        (1582, 10, 10),
        (2, 1, 1),
        (2000, 2, 29),
        (1900, 2, 29),
        (2015, 2, 29),
    ],
    *[(2015, 4, 31), (2015, 13, 1), (2015, -1, 0), (0, 1, 1), (10_000, 1, 1)],
]
_HHMM_TIMES = [
    0,
    5,
    59,
    100,
    145,
    230,
    400,
    600,
    601,
    800,
    1200,
    1800,
    2301,
    2359,
    2400,
] * 3
_HHMM_TIMES += [-5, 860, 2401, 2500]


def _generate_flight(rng: random.Random) -> dict:
    year, month, day = rng.choice(_DATES)
    base_date = datetime(2015, 7, 1)
    if year in (2014, 2015, 2016) and 1 <= month <= 12:
        base_date = datetime(year, month, 1) + timedelta(days=day - 1)
    record = {name: rng.randrange(1, 30) for name in FLIGHTS.names}
    record.update(
        {name: rng.choice([None, None, None, 0, 0, -3, 15, 15, 40]) for name in CAUSES}
    )
    record.update(
        year=year,
        month=month,
        day=day,
        airline=rng.choice(_CARRIER_CODES),
        flight_number=rng.choice([1, 1, 2, 2**40]),
        tail_number=rng.choice(["T1", "T1", "T1", "T2", "t2", "T3", "T4", ""]),
        origin_airport=rng.choice(_AIRPORT_CODES),
        destination_airport=rng.choice(_AIRPORT_CODES),
        scheduled_departure=rng.choice(_HHMM_TIMES),
        scheduled_time=rng.choice([14, 15, 16, 59, 60, 61, 180, 1500, 0, -10]),
        distance=rng.choice([100, 250, 900, 0, -1, INT_MAX]),
        departure_delay=rng.choice(
            [None, -20, -1, 0, 0, 1, 14, 15, 16, rng.randrange(300)]
        ),
        arrival_delay=rng.choice(
            [None, -20, 0, 0, 1, 14, 15, 30, 31, rng.randrange(300)]
        ),
        diverted=rng.choice([0, 0, 0, 1]),
        cancelled=rng.choice([0] * 8 + [1, 1, 2]),
        cancellation_reason=rng.choice([None] * 6 + ["A", "B", "A ", "b", ""]),
        reported_at=base_date
        + timedelta(days=rng.choice([-1, 0, 0.105, 1, 2, 7, 8, 30, 31])),
        remarks=rng.choice([None, None, "", ' said "no", twice ', "🛠" * 300]),
    )
    if rng.random() < 0.01:
        record.update(
            dict.fromkeys([*CAUSES, "scheduled_time", "elapsed_time"], INT_MAX)
        )
    if rng.random() < 0.03:
        record.update(dict.fromkeys([*CAUSES, "arrival_delay", "departure_delay"]))
        record["late_aircraft_delay"] = 0
    return {
        name: None if rng.random() < 0.03 else value for name, value in record.items()
    }


def _generate_flights(rng: random.Random) -> list[dict]:
    records = [_generate_flight(rng) for _ in range(3000)]
    complete_records = (
        r for r in records if None not in r.values() and r["year"] == 2015
    )
    duplicate = dict(
        next(complete_records), month=3, day=8, cancelled=0, scheduled_departure=230
    )
    records += rng.choices(records, k=200) + [duplicate] * 1600
    rng.shuffle(records)
    return records


def _generate_revisions(rng: random.Random, flights: list[dict]) -> list[dict]:
    flights_to_revise = rng.sample(flights, 150) + [
        _generate_flight(rng) for _ in range(30)
    ]
    revisions = []
    for revision_id in range(400):
        flight = rng.choice(flights_to_revise)
        change_kind = rng.choice(["upsert", "upsert", "delete", "DELETE"])
        values = {} if change_kind == "delete" else _generate_flight(rng)
        key = {name: flight[name] for name in FLIGHT_KEY}
        revisions.append(
            {**values, **key, "revision_id": revision_id, "change_kind": change_kind}
        )
    revisions += rng.choices(revisions, k=60)
    rng.shuffle(revisions)
    return revisions


def csv_line(values) -> str:
    """Format values as one line in the source files' CSV dialect."""
    fields = []
    for value in values:
        text = "" if value is None else str(value)
        needs_quotes = "," in text or '"' in text
        fields.append('"' + text.replace('"', '\\"') + '"' if needs_quotes else text)
    return ",".join(fields)


def _build_csv_lines(header: list[str], records: list[dict]) -> list[str]:
    lines = [
        csv_line(record.get(name.lower()) for name in header) for record in records
    ]
    return [",".join(header), *lines]


def _number_lines(rng: random.Random, files: dict[str, list[str]]) -> list[tuple]:
    rows = [
        (name, *entry) for name, lines in files.items() for entry in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    return rows


def _build_inbox_files(flights: list[dict]) -> dict[str, list[str]]:
    header = [name.upper() for name in FLIGHTS.names]
    numbers = [
        " 5 ",
        "+5",
        "-0",
        "5.0",
        "5.00",
        "5.",
        "NA",
        " NA ",
        "na",
        "1e3",
        "٣",
        "  ",
        "0007",
    ]
    numbers += [INT_MAX, INT_MAX + 1, -INT_MAX - 1, "0" * 30 + "1", "5,0", "\t5", "- 5"]
    numeric_edge_cases = [dict(flights[0], arrival_delay=number) for number in numbers]
    narrow_csv = _build_csv_lines(
        list(REPORT_COLUMNS), numeric_edge_cases + flights[:30]
    )
    dst_gap_ts = "2015-03-08 02:30:00"
    return {
        "usual_1.csv": _build_csv_lines(header, flights[:40])
        + ["", ",".join(header), "1,2", " "],
        "usual_2.csv": _build_csv_lines(header, []),
        "reversed.csv": _build_csv_lines(header[::-1], flights[40:80]),
        "extra.csv": _build_csv_lines(["GATE", *header, " YEAR"], flights[80:99]),
        "missing.csv": _build_csv_lines(header[1:], flights[:5])
        + [",".join(header[1:])],
        "short_1.csv": [
            *narrow_csv,
            narrow_csv[1] + ",",
            '2015,1,A1,X,Y,0,,1,1,,,,,"cut off, then',
        ],
        "short_2.csv": [
            narrow_csv[0].upper(),
            '"2015",1,"","a,b","\\"",0,,,,,,,,',
            "," * 13,
        ],
        "types.csv": [
            "a,b,c,d,e,f,g,h",
            f"1,1,1,{dst_gap_ts},2015-02-28 00:00:00,,1,{2**63}",
            f"-{2**31},{2**31},1.5e-3,2016-02-29 23:59:59,2015-02-29 00:00:00,,{dst_gap_ts},1",
        ],
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for all seven tables, keyed by table name."""
    rng = random.Random(seed)
    flights = _generate_flights(rng)
    header = [name.upper() for name in FLIGHTS.names]
    flight_files = {
        "one.csv": _build_csv_lines(header, flights[:300]) + ["", "2015,1,2"],
        "two + 100%.csv": [*_build_csv_lines(header, flights[300:400]), "," * 40],
        "three.csv": _build_csv_lines(header, []),
    }
    lookup_files = {
        "airlines.csv": [
            ",".join(AIRLINES.names).upper(),
            *map(csv_line, AIRLINE_ROWS),
        ],
        "airports.csv": [
            ",".join(AIRPORTS.names),
            *map(csv_line, AIRPORT_ROWS),
            "",
            "XXX,Short",
        ],
    }
    return {
        "flights": flights,
        "airlines": AIRLINE_ROWS,
        "airports": AIRPORT_ROWS,
        "flight_revisions": _generate_revisions(rng, flights),
        "flight_csv": _number_lines(rng, flight_files),
        "lookup_csv": _number_lines(rng, lookup_files),
        "inbox_csv": _number_lines(rng, _build_inbox_files(flights)),
    }


def write_data_folder(output_dir: Path, tables: dict[str, list]) -> str:
    """Write all tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table = arrow_table(schema, tables.get(name, []))
        (output_dir / f"{name}.parquet").mkdir()
        # Write two files so that groups are split across tasks.
        for part, rows in enumerate(
            [table[: len(table) // 2], table[len(table) // 2 :]]
        ):
            pq.write_table(rows, output_dir / f"{name}.parquet" / f"{part}.parquet")
    return str(output_dir)


def write_csv_delivery(output_dir: Path, tables: dict[str, list]) -> str:
    """Write the flights (split across several files) and both lookup tables as CSV."""
    header = [name.upper() for name in FLIGHTS.names]
    files = {
        f"flights_{n}.csv": _build_csv_lines(header, tables["flights"][n::3])
        for n in range(3)
    }
    for name in ("airlines", "airports"):
        files[f"{name}.csv"] = [
            ",".join(TABLE_SCHEMAS[name].names),
            *map(csv_line, tables[name]),
        ]
    return write_files(output_dir, files)
