"""Resume a publishing job that was interrupted between writes."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerotally.filesystem import join_path, read_text, write_text
from aerotally.sources.targets import Target


@dataclass(frozen=True)
class ResumableTarget(Target):
    """A target that records in ``journal_dir`` which run wrote each of its tables.

    ``run_id`` identifies the input, for example by delivery date. A job restarted with the same
    ID skips its completed tables and writes all others, including any that were partially written
    or have since been overwritten by another run. Every run on the target must use the same
    journal, and a changed input needs a new ID.
    """

    target: Target
    journal_dir: str
    run_id: str

    def __post_init__(self) -> None:
        if not self.run_id:
            raise ValueError("A resumable run needs an id")

    def overwrite(self, df: DataFrame, name: str) -> None:
        spark = df.sparkSession
        entry_path = join_path(self.journal_dir, name)
        if self.pending(spark, [name]):
            # Clear the journal entry first, so no run treats a partial write as complete.
            write_text(spark, entry_path, "")
            self.target.overwrite(df, name)
            write_text(spark, entry_path, self.run_id)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return self.target.read(spark, name)

    def is_columnar(self) -> bool:
        return self.target.is_columnar()

    def writes_at_once(self) -> int:
        return self.target.writes_at_once()

    def pending(self, spark: SparkSession, names: Iterable[str]) -> list[str]:
        """Return the tables in ``names`` that are not marked as written by this run."""
        return [
            name
            for name in names
            if read_text(spark, join_path(self.journal_dir, name)) != self.run_id
        ]
