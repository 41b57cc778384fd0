"""Test data quality checks and quarantine, using synthetic corrupt lines and records."""

from pyspark.sql import functions as F

from aerotally.quality import codes, inbox, queries, rules
from aerotally.reports.queries import monthly_flight_counts
from aerotally.schema import CSV_LINES, FLIGHTS, REPORT_COLUMNS
from aerotally.sources.tables import read_flight_tables
from aerotally.sources.targets import FolderTarget
from tests.support import multiset, flights, frame, rows


def test_inbox_lines_are_routed_to_typed_table_or_quarantine(spark, tmp_path):
    header = ",".join(reversed(REPORT_COLUMNS)).upper()
    rejected_lines = [
        ("a.csv", 3, header, "repeated_header"),
        ("a.csv", 5, "1,2,3", "bad_shape"),
        ("a.csv", 6, "," * 13 + '"2015', "bad_shape"),
        ("a.csv", 7, "," * 13 + "20x5", "bad_number"),
        ("b.csv", 2, "year", "missing_column"),
    ]
    lines = [
        ("a.csv", 1, header),
        ("a.csv", 2, ',,,,NA, +5 ,7.0,NA,0,"B,B",00123, A1,3,2015'),
        ("a.csv", 4, ""),
        ("b.csv", 1, "year"),
        *rejected_lines,
    ]
    target = FolderTarget(str(tmp_path))
    inbox.load_inbox(frame(spark, CSV_LINES, lines), target)
    assert rows(target.read(spark, inbox.QUARANTINE_TABLE)) == multiset(*rejected_lines)
    assert rows(target.read(spark, inbox.ACCEPTED_TABLE)) == multiset(
        ("a.csv", 2, 2015, 3, " A1", "00123", "B,B", 0, "NA", 7, 5, *[None] * 5)
    )


def test_invalid_record_lists_all_violated_rules(spark):
    flights_df = flights(
        spark,
        {},
        {"day": None, "month": 13},
        {"day": 32, "scheduled_departure": 2460},
        {"cancelled": 1, "arrival_delay": 20, "weather_delay": 19},
    )
    assert rows(rules.filter_invalid_flights(flights_df), "broken_rules") == multiset(
        (("missing_key",),),
        (("bad_date", "bad_clock"),),
        (("missing_reason", "cancelled_but_arrived", "cause_mismatch"),),
    )


def test_every_record_either_passes_or_is_quarantined(
    spark, tmp_path, awkward, awkward_inputs
):
    summary_df = queries.flight_quality_checks(spark, awkward, str(tmp_path))
    quarantine_df = FolderTarget(str(tmp_path)).read(spark, rules.QUARANTINE_TABLE)
    valid_df = rules.filter_valid_flights(awkward_inputs.flights)
    assert rows(valid_df) + rows(quarantine_df, *FLIGHTS.names) == rows(
        awkward_inputs.flights
    )

    violation_counts_df = (
        quarantine_df.selectExpr("explode(broken_rules) AS rule")
        .groupBy("rule")
        .count()
    )
    assert rows(violation_counts_df) == rows(summary_df, "rule_name", "failed_rows")


def test_reconciliation_matches_reported_counts(spark, awkward):
    reconciliation_df = queries.reconcile_monthly_counts(spark, awkward).where(
        "reported > 0"
    )
    reported_df = (
        monthly_flight_counts(spark, awkward).groupBy("month").sum("number_of_flights")
    )
    assert rows(reconciliation_df.groupBy("month").sum("reported")) == rows(reported_df)


def test_suggests_origin_repairs_for_month_with_different_code_system(spark, sample):
    flights_df, _, airports_df = read_flight_tables(spark, sample)
    recoded_origin = F.expr(
        "IF(year = 2014 AND month = 6, concat('#', origin_airport), origin_airport)"
    )
    result_df = codes.suggest_origin_repairs(
        flights_df.withColumn("origin_airport", recoded_origin), airports_df
    )
    suggestions = result_df.where("code LIKE '#%' AND evidence = 'timetable'").collect()
    correct_count = sum(
        row.flights for row in suggestions if row.code == f"#{row.suggested_code}"
    )
    assert correct_count >= 0.95 * sum(row.flights for row in suggestions) > 0
