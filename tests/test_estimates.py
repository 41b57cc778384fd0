"""Tests comparing approximate queries with exact results."""

import pytest

from aerotally.estimates import audit, queries
from aerotally.sources.tables import read_flights
from aerotally.sources.targets import FolderTarget
from tests.support import database, rows


def index_by_key(records, key_length):
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in records}


def near(exact):
    return pytest.approx(exact, rel=0.05, abs=2 if exact else 0)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = database(data_dir).sql("""SELECT airline, year, count(*),
                  count(DISTINCT list_sort([origin_airport, destination_airport]))
                      FILTER (origin_airport <> destination_airport),
                  count(DISTINCT tail_number), count(DISTINCT flight_number)
           FROM flights GROUP BY ALL""")
    expected = {row[:2]: (row[2], *map(near, row[3:])) for row in exact.fetchall()}
    assert (
        index_by_key(queries.approx_distinct_routes(spark, data_dir).collect(), 2)
        == expected
    )


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = database(data_dir).sql(
        """SELECT origin_airport, list(departure_delay) FROM flights
           WHERE cancelled = 0 AND origin_airport IS NOT NULL AND departure_delay IS NOT NULL
           GROUP BY ALL"""
    )
    delays_by_origin = dict(exact.fetchall())
    actual = queries.approx_delay_percentiles(spark, data_dir).collect()
    assert {row.origin_airport: row.departures for row in actual} == {
        origin: len(values) for origin, values in delays_by_origin.items()
    }
    for origin, size, *estimates in actual:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in delays_by_origin[origin]
            assert (
                sum(v < estimate for v in delays_by_origin[origin])
                <= (quantile + 0.005) * size
            )
            assert (
                sum(v <= estimate for v in delays_by_origin[origin])
                >= (quantile - 0.005) * size
            )


def test_quarterly_fleet_estimate_is_within_tolerance(spark, data_dir):
    exact = database(data_dir).sql(
        """SELECT origin_airport, year, ceil(month / 3)::INT, count(DISTINCT month),
                  count(DISTINCT tail_number)
           FROM flights
           WHERE origin_airport IS NOT NULL AND tail_number IS NOT NULL AND year IS NOT NULL
             AND month BETWEEN 1 AND 12
           GROUP BY ALL"""
    )
    expected = {
        key: (months, near(n))
        for key, (months, n) in index_by_key(exact.fetchall(), 3).items()
    }
    assert (
        index_by_key(queries.approx_quarterly_fleet(spark, data_dir).collect(), 3)
        == expected
    )


def test_audit_sample_is_persisted_and_representative(spark, tmp_path, data_dir):
    exact = database(data_dir).sql(
        """SELECT airline, count(*), avg((arrival_delay <= 0)::INT) * 100 FROM flights
           WHERE cancelled = 0 AND airline IS NOT NULL AND arrival_delay IS NOT NULL
           GROUP BY ALL"""
    )
    expected = {
        (airline,): (
            size,
            min(size, 1000),
            pytest.approx(rate, abs=8 if size > 1000 else 1e-9),
        )
        for airline, size, rate in exact.fetchall()
    }
    result_df = queries.sampled_punctuality(spark, data_dir, 7, str(tmp_path))
    assert index_by_key(result_df.collect(), 1) == expected

    sample_rows = rows(
        FolderTarget(str(tmp_path)).read(spark, audit.SAMPLE_TABLE).drop("population")
    )
    assert sample_rows.total() == sum(size for _, size, _ in expected.values())
    assert sample_rows <= rows(read_flights(spark, data_dir))
