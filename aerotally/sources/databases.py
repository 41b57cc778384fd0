"""Resolve the default JDBC target for a session."""

from urllib.parse import urlparse

from pyspark.sql import SparkSession

from aerotally.sources.targets import JdbcTarget
from aerotally.workspace import scratch_path

URL_SETTING = "spark.aerotally.jdbc.url"
DATABASE_SETTING = "spark.aerotally.jdbc.database"
SCHEMA_SETTING = "spark.aerotally.jdbc.schema"


def configured_database(spark: SparkSession) -> JdbcTarget:
    """Return the JDBC target from the session config, falling back to an embedded database."""
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        return embedded_database(spark)
    return JdbcTarget(
        url, spark.conf.get(DATABASE_SETTING, ""), spark.conf.get(SCHEMA_SETTING, "")
    )


def embedded_database(spark: SparkSession) -> JdbcTarget:
    """Return a target for a new in-process Derby database, for trial runs without a server.

    Raises outside local mode, because executors in other processes cannot access the database.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    properties = spark._jvm.java.lang.System.getProperties()
    # A bulk insert may lock the table; other tasks must wait rather than time out.
    properties.putIfAbsent("derby.locks.waitTimeout", "-1")

    scratch_uri = urlparse(scratch_path(spark, "database"))
    if scratch_uri.scheme in ("", "file"):
        # Derby would otherwise write its log to the working directory.
        properties.putIfAbsent("derby.stream.error.file", f"{scratch_uri.path}.log")
        database = scratch_uri.path
    else:
        database = f"memory:{scratch_uri.path}"
    return JdbcTarget("jdbc:derby:{database};create=true", database, "reporting")
