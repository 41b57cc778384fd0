"""Test the physical plan properties that queries rely on to scale."""

import re
from types import SimpleNamespace

import pytest

from aerotally import workspace
from aerotally.drilldowns import queries as drilldowns
from aerotally.reports import queries as reports
from tests.support import get_physical_plan, rows, settings


def get_flight_scans(df):
    return [
        line for line in get_physical_plan(df).splitlines() if "flights.parquet" in line
    ]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (reports.monthly_flight_counts, 3),
        (reports.on_time_percentage, 10),
        (reports.delay_counts_by_airline, 8),
        (reports.cancellation_reasons, 2),
        (reports.delay_reasons, 8),
        (reports.delay_reason_counts, 8),
        (reports.unique_routes, 3),
    ],
)
def test_report_scans_once_prunes_columns_and_aggregates_before_joining(
    spark, sample, query, columns
):
    report_df = query(spark, sample)
    (scan,) = get_flight_scans(report_df)
    assert re.search(r"ReadSchema: struct<(.*)>", scan).group(1).count(":") == columns
    plan_above_scan = get_physical_plan(report_df).partition(scan)[0]
    assert re.findall("Aggregate|Exchange|Join", plan_above_scan)[-1] == "Aggregate"


def test_filters_are_pushed_down_to_scan(spark, sample):
    (scan,) = get_flight_scans(reports.punctuality_rate(spark, sample))
    assert "EqualTo(year,2015)" in scan and "EqualTo(cancelled,0)" in scan


def test_lookup_tables_are_broadcast_only_below_threshold(spark, awkward):
    broadcast_join_df = drilldowns.star_join(spark, awkward)
    assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_join_df)
    expected = rows(broadcast_join_df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        shuffle_join_df = drilldowns.star_join(spark, awkward)
        assert "Broadcast" not in get_physical_plan(shuffle_join_df)
        assert rows(shuffle_join_df) == expected


def test_intermediate_tables_are_materialized_in_configured_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    materialized_df, count = workspace.materialize_with_count(spark.range(5))
    assert count == materialized_df.count() == 5
    assert all(shared_folder in file for file in materialized_df.inputFiles())


def test_scratch_path_raises_on_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
