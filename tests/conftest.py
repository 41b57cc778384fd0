"""Shared fixtures for the Spark session and test datasets."""

import pytest

from aerotally.session import build_session
from aerotally.sources.tables import read_flight_tables
from tests.awkward import (
    generate_edge_case_tables,
    write_csv_delivery,
    write_data_folder,
)
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            # A time zone with DST exposes accidental use of timezone-aware timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        }
    )
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_csv(tmp_path_factory):
    return write_csv_delivery(
        tmp_path_factory.mktemp("delivery"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_inputs(spark, awkward):
    return read_flight_tables(spark, awkward)
