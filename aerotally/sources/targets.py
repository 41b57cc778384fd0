"""Output targets: directories, the Spark catalog, JDBC databases and other connectors."""

import os
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from aerotally.concurrency import MAX_CONCURRENT_JOBS, run_together
from aerotally.filesystem import exists, join_path
from aerotally.workspace import materialize, release, scratch_path

COLUMNAR_FORMATS = ("parquet", "orc")

USER_ENV_VAR = "AEROTALLY_DB_USER"
PASSWORD_ENV_VAR = "AEROTALLY_DB_PASSWORD"


class Target(ABC):
    """A storage backend that reads and writes tables by name."""

    @abstractmethod
    def overwrite(self, df: DataFrame, name: str) -> None:
        """Create the table, or overwrite its existing schema and data."""

    @abstractmethod
    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a table from this target."""

    def is_columnar(self) -> bool:
        """Return whether the format preserves types and is cheap for Spark to rescan."""
        return False

    def writes_at_once(self) -> int:
        """Return the maximum number of concurrent table writes."""
        return MAX_CONCURRENT_JOBS

    def overwrite_all(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Overwrite multiple tables concurrently."""
        writes = [partial(self.overwrite, df, name) for name, df in tables.items()]
        run_together(spark, writes, self.writes_at_once())

    def read_all(
        self, spark: SparkSession, names: Collection[str]
    ) -> dict[str, DataFrame]:
        """Read multiple tables concurrently."""
        return dict(
            zip(
                names,
                run_together(spark, [partial(self.read, spark, n) for n in names]),
            )
        )


@dataclass(frozen=True)
class FolderTarget(Target):
    """Store each table in a directory under ``path``, in a self-describing format.

    An existing table is kept until its replacement has been fully materialized.
    """

    path: str
    format: str = "parquet"

    def overwrite(self, df: DataFrame, name: str) -> None:
        folder = _table_folder(self.path, name)
        with _stage_for_overwrite(df, folder) as staged_df:
            staged_df.write.save(folder, format=self.format, mode="overwrite")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.load(_table_folder(self.path, name), format=self.format)

    def is_columnar(self) -> bool:
        return self.format in COLUMNAR_FORMATS


@dataclass(frozen=True)
class CsvTarget(Target):
    """Store each table as a directory of RFC 4180 CSV files with headers.

    Strings round-trip unchanged: surrounding whitespace and line breaks are preserved, and empty
    strings are quoted to distinguish them from null. Nested columns are serialized as JSON.
    All columns are read back as strings.
    """

    path: str

    _DIALECT = {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }

    def overwrite(self, df: DataFrame, name: str) -> None:
        folder = _table_folder(self.path, name)
        with _stage_for_overwrite(nested_as_json(df), folder) as staged_df:
            staged_df.write.options(**self._DIALECT).csv(folder, mode="overwrite")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        # With Spark's default nullValue, quoted empty strings would also be read as null.
        reader = spark.read.options(**self._DIALECT, multiLine="true", nullValue="\0")
        return reader.csv(_table_folder(self.path, name))


@dataclass(frozen=True)
class CatalogTarget(Target):
    """Store tables as ``database.schema.table``, where ``database`` is a Spark catalog.

    The schema is created if it does not exist. If ``location`` is set, tables are external and
    stored under that directory.
    """

    schema: str
    database: str = "spark_catalog"
    location: str | None = None
    format: str = "parquet"

    def overwrite(self, df: DataFrame, name: str) -> None:
        df.sparkSession.sql(f"CREATE SCHEMA IF NOT EXISTS {self._qualified()}")
        options = {"path": _table_folder(self.location, name)} if self.location else {}
        df.write.saveAsTable(self._qualified(name), self.format, "overwrite", **options)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self._qualified(name))

    def is_columnar(self) -> bool:
        return self.format in COLUMNAR_FORMATS

    def _qualified(self, *table: str) -> str:
        """Return a fully qualified name, which a temporary view cannot shadow."""
        parts = (self.database, self.schema, *table)
        return ".".join("`" + part.strip().replace("`", "``") + "`" for part in parts)


@dataclass(frozen=True)
class ConnectorTarget(Target):
    """Store tables through any Spark connector on the classpath, such as a cloud warehouse's.

    ``secrets`` maps connector options to the environment variables that hold their values.
    Nested columns are serialized as JSON unless ``nested_types`` indicates connector support.
    ``at_once`` limits concurrent writes; more than one can deadlock on a database's system catalog.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    secrets: Mapping[str, str] = field(default_factory=dict)
    table_option: str = "dbtable"
    nested_types: bool = False
    at_once: int = 1

    def overwrite(self, df: DataFrame, name: str) -> None:
        output_df = df if self.nested_types else nested_as_json(df)
        output_df.write.format(self.format).options(**self._options(name)).save(
            mode="overwrite"
        )

    def writes_at_once(self) -> int:
        return self.at_once

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.format(self.format).options(**self._options(name)).load()

    def _options(self, name: str) -> dict[str, str]:
        options = {option: value.strip() for option, value in self.options.items()}
        secrets = {
            option: os.environ[env_var] for option, env_var in self.secrets.items()
        }
        return {**options, **secrets, self.table_option: name}


@dataclass(frozen=True)
class JdbcTarget(Target):
    """Store tables in a SQL database over JDBC. Nested columns are serialized as JSON.

    ``database`` replaces ``{database}`` in the URL if present, and otherwise qualifies table names.
    Credentials come from the ``AEROTALLY_DB_USER`` and ``AEROTALLY_DB_PASSWORD`` environment
    variables. ``connections`` limits the connections per table read or write. ``options`` are
    passed to Spark's JDBC data source.
    """

    url: str = field(repr=False)
    database: str = ""
    schema: str = ""
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    attempts: int = 3

    def overwrite(self, df: DataFrame, name: str) -> None:
        """Overwrite the table, retrying on a row count mismatch.

        Each task commits independently, so a task that fails just after committing is retried
        and inserts duplicate rows.
        """
        expected_count = df.count()
        writer = nested_as_json(df).write.format("jdbc").mode("overwrite")
        writer = writer.options(**self._options(dbtable=self._qualified(name)))
        for _ in range(self.attempts):
            writer.save()
            (actual_count,) = self._ask(df.sparkSession, name, "COUNT(*) AS row_count")
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{name} holds {actual_count} rows after writing {expected_count}"
        )

    def writes_at_once(self) -> int:
        """Return 1, because concurrent DDL can deadlock on the database's system catalog."""
        return 1

    def read(
        self, spark: SparkSession, name: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table, optionally range-partitioned on the integer column ``split_by``."""
        options = self._options(dbtable=self._qualified(name))
        if split_by:
            column = self._quoted(spark, split_by)
            low, high = self._ask(
                spark, name, f"MIN({column}) AS low, MAX({column}) AS high"
            )
            if low is not None:
                options.update(
                    partitionColumn=split_by, lowerBound=low, upperBound=high + 1
                )
        return spark.read.format("jdbc").options(**options).load()

    def _ask(self, spark: SparkSession, name: str, aggregates: str) -> tuple:
        """Push an aggregate query down to the database and return its single result row."""
        options = self._options(
            query=f"SELECT {aggregates} FROM {self._qualified(name)}"
        )
        return tuple(spark.read.format("jdbc").options(**options).load().first())

    def _options(self, **overrides: str) -> dict:
        env_vars = {"user": USER_ENV_VAR, "password": PASSWORD_ENV_VAR}
        credentials = {
            key: os.environ[name]
            for key, name in env_vars.items()
            if name in os.environ
        }
        defaults = {
            "numPartitions": self.connections,
            "batchsize": 10_000,
            "fetchsize": 10_000,
        }
        return {
            "url": self._address(),
            **defaults,
            **credentials,
            **self.options,
            **overrides,
        }

    def _address(self) -> str:
        return self.url.replace("{database}", self.database.strip())

    def _qualified(self, name: str) -> str:
        database = "" if "{database}" in self.url else self.database
        return ".".join(
            part.strip() for part in (database, self.schema, name) if part.strip()
        )

    def _quoted(self, spark: SparkSession, column: str) -> str:
        """Quote a column name with the JDBC dialect that Spark used to create the table."""
        dialects = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self._address()).quoteIdentifier(column)


def nested_as_json(df: DataFrame) -> DataFrame:
    """Serialize array, map and struct columns as JSON, for formats without nested types."""
    nested = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]
    return df.withColumns({name: F.to_json(name) for name in nested})


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, falling back to a scratch directory for trial runs."""
    return output_dir or scratch_path(spark, "output")


@contextmanager
def _stage_for_overwrite(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Materialize ``df`` if ``folder`` exists, as Spark deletes it before computing new rows."""
    if not exists(df.sparkSession, folder):
        yield df
        return
    staged_df = materialize(df)
    yield staged_df
    release(staged_df)


def _table_folder(base_path: str, name: str) -> str:
    """Return the table path, validating ``name`` so an overwrite cannot delete other data."""
    if not name.isidentifier():
        raise ValueError(f"Not a table name: {name!r}")
    return join_path(base_path, name)
