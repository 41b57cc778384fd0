"""SparkSession setup for the CLI. Library functions use the caller's session instead."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing a Python call site for every column expression dominates short query runtimes.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("aerotally")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
