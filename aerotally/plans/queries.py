"""Publishing jobs for a data directory. Each returns the data read back from its target."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.delays import join_labels
from aerotally.sources.databases import configured_database
from aerotally.sources.tables import read_flight_tables
from aerotally.sources.targets import (
    CsvTarget,
    FolderTarget,
    JdbcTarget,
    Target,
    resolve_output_folder,
)
