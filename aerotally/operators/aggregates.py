"""Grouped operators that aggregate map-side, so large groups add no shuffle cost."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_flights(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows of each group as ``flights``."""
    return df.groupBy(*keys).agg(F.expr("count(*) AS flights"))


def sum_counts(
    df: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum ``count_columns`` by ``keys``, keeping their names."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"sum({name}) AS {name}") for name in count_columns]
    )


def count_non_null(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count each column's non-null values per group, as ``count_<column>``."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"count({name}) AS count_{name}") for name in columns]
    )


def collect_sets(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect each column's distinct non-null values per group, in ascending order.

    Each array must fit in a single row, so use this only for low-cardinality columns.
    """
    set_exprs = [
        F.expr(f"sort_array(collect_set({name})) AS {name}") for name in columns
    ]
    return df.groupBy(*keys).agg(*set_exprs)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep each group's first row, sorted by ``order_by`` ascending with nulls first.

    The remaining columns break ties, so the result never depends on partitioning. Any
    ``aggregates`` are computed over the whole group and appended.
    """
    return _select_one_per_group(df, keys, order_by, F.min, aggregates)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_group`, but keep the last row."""
    return _select_one_per_group(df, keys, order_by, F.max, aggregates)


def _select_one_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    columns = [name if name in keys else f"_row.{name}" for name in df.columns]
    return aggregated.select(*columns, *aggregates)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute nearest-rank percentiles of a discrete ``column`` per group.

    Returns a ``p<percentile>`` column for each percentile and the ``observations`` count. Ranks
    come from a histogram, so a group needs only one row per distinct value. Nulls are ignored.
    """
    histogram = df.where(F.isnotnull(column)).groupBy(*keys, column).count()
    group_window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "at_or_below": F.sum("count").over(group_window.orderBy(column)),
            "observations": F.sum("count").over(group_window),
        }
    )
    percentile_exprs = [
        F.expr(
            f"min({column}) FILTER (WHERE 100 * at_or_below >= {p} * observations) AS p{p}"
        )
        for p in percentiles
    ]
    return cumulative.groupBy(*keys, "observations").agg(*percentile_exprs)
