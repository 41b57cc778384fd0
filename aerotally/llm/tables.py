"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerotally.filesystem import join_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: doc_id, text, lang, source and n_chars."""
    return spark.read.parquet(join_path(data_dir, "documents.parquet"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: page_id, url and html."""
    return spark.read.parquet(join_path(data_dir, "pages.parquet"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training data: item_id and text."""
    return spark.read.parquet(join_path(data_dir, "benchmark.parquet"))
