"""Tests for running and resuming the batch job that turns CSV files into published tables."""

import uuid
from dataclasses import dataclass, field

import pytest
from aerotally.plans.resuming import ResumableTarget
from aerotally.schema import FLIGHTS
from aerotally.sources.targets import ConnectorTarget, CsvTarget, FolderTarget
from tests.support import SimulatedFailure, rows


@dataclass(frozen=True)
class SpyFolderTarget(FolderTarget):
    """Target that records written tables and fails after a partial write of ``crash_at``."""

    crash_at: str | None = None
    written: list[str] = field(default_factory=list)

    def overwrite(self, df, name):
        super().overwrite(df.limit(1) if name == self.crash_at else df, name)
        if name == self.crash_at:
            raise SimulatedFailure
        self.written.append(name)


@pytest.fixture(scope="module")
def inputs(awkward_inputs):
    """Return the inputs as read from CSV, where empty strings are indistinguishable from null."""
    return awkward_inputs._replace(flights=awkward_inputs.flights.replace("", None))


def read_tables(spark, target, table_names):
    return {name: rows(target.read(spark, name)) for name in table_names}


class MultiPassFolderTarget(FolderTarget):
    """Simulated database sink that evaluates its input twice and is inefficient to read back."""

    def overwrite(self, df, name):
        df.count()
        super().overwrite(df, name)

    def is_columnar(self):
        return False


def test_restart_rewrites_table_modified_by_another_run(spark, tmp_path):
    tables_dir = str(tmp_path / "tables")
    journal_dir = str(tmp_path / "journal")
    first_target = ResumableTarget(FolderTarget(tables_dir), journal_dir, "first")
    first_target.overwrite(spark.range(3), "t")
    other_target = ResumableTarget(
        SpyFolderTarget(tables_dir, crash_at="t"), journal_dir, "other"
    )
    with pytest.raises(SimulatedFailure):
        other_target.overwrite(spark.range(9), "t")
    first_target.overwrite(spark.range(3), "t")
    assert first_target.read(spark, "t").count() == 3
