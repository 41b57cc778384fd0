"""Data profiling for flight records: column statistics and reporting lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType, TimestampType

from aerotally.functions.clock import flight_date
from aerotally.operators.unions import stack


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's row, null and exact distinct counts, and min and max (as strings).

    Columns of the same type are unpivoted and counted per value, so each is scanned once and its
    values are distributed across the cluster regardless of cardinality.
    """
    by_type: dict[DataType, list[str]] = {}
    for field in df.schema:
        by_type.setdefault(field.dataType, []).append(field.name)
    return stack(
        _profile_columns_of_type(df, columns, data_type)
        for data_type, columns in by_type.items()
    )


def _profile_columns_of_type(
    df: DataFrame, columns: list[str], data_type: DataType
) -> DataFrame:
    stack_args = ", ".join(f"{index}, `{name}`" for index, name in enumerate(columns))
    unpivoted = df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (place, value)")
    histogram = unpivoted.groupBy("place", "value").count()
    # Add a zero null count per column so that an empty table's columns still appear in the profile.
    zero_counts = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    is_timestamp = isinstance(data_type, (TimestampNTZType, TimestampType))
    cast_template = (
        "substring_index(string({}), '.', 1)" if is_timestamp else "string({})"
    )
    profile = (
        histogram.union(zero_counts)
        .groupBy("place")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr(f"{cast_template.format('min(value)')} AS min_value"),
            F.expr(f"{cast_template.format('max(value)')} AS max_value"),
        )
    )
    return profile.select(
        F.get(F.lit(columns), "place").alias("column_name"), "*"
    ).drop("place")


def reporting_lag(flights: DataFrame) -> DataFrame:
    """Count each carrier code's records, bucketed by days from flight date to reporting date."""
    lag_band = F.expr("""CASE WHEN lag_days IS NULL THEN 'unknown'
                WHEN lag_days < 0 THEN 'early'
                WHEN lag_days <= 1 THEN '0-1'
                WHEN lag_days <= 7 THEN '2-7'
                WHEN lag_days <= 30 THEN '8-30'
                ELSE '31+' END AS lag_band""")
    band_counts = (
        flights.withColumn(
            "lag_days", F.datediff(F.expr("date(reported_at)"), flight_date())
        )
        .groupBy("airline", lag_band)
        .agg(F.expr("count(*) AS records"), F.expr("max(lag_days) AS max_lag_days"))
    )
    share = F.col("records") / F.sum("records").over(Window.partitionBy("airline"))
    return band_counts.select(
        "airline", "lag_band", "records", share.alias("record_share"), "max_lag_days"
    )
