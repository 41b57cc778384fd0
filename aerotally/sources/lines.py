"""Read text files as numbered lines, the input format for inbox validation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators.numbering import number_rows


def source_file(metadata_field: str = "file_name") -> Column:
    """Return the decoded ``file_name`` or ``file_path`` of each row's source file."""
    # Spark percent-encodes the value. Escape plus signs so they are not decoded as spaces.
    return F.expr(f"url_decode(replace(_metadata.{metadata_field}, '+', '%2B'))")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``file_name`` (full path), ``line_no``, ``line_text``."""
    lines = spark.read.text(path).select(
        source_file("file_path").alias("file_name"),
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("place_in_task"),
        F.col("value").alias("line_text"),
    )
    numbered = number_rows(
        lines, ["file_name"], ["file_block_start", "place_in_task"], "line_no"
    )
    return numbered.select("file_name", "line_no", "line_text")
