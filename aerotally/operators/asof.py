"""Forward as-of join: match each row to the next event after it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.workspace import materialize


def asof_join_forward(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    within: int,
) -> DataFrame:
    """Add the struct ``next``: the first strictly later event, with ``within`` as the tolerance.

    ``time_column`` is an integer column on both sides; ``events`` must be unique by keys and time.
    ``next`` holds the event's time and other non-key columns, and is null if there is no match.

    To avoid a range join, time is bucketed into blocks of length ``within``. Each distinct left
    time is unioned with the events of its own and the following block, and a window finds the
    next event. A window partition thus has at most three rows per time unit of one block.
    """
    block = f"floor({time_column} / {within:d})"
    value_columns = [
        name for name in events.columns if name not in (*keys, time_column)
    ]
    candidates = events.select(
        *keys,
        time_column,
        F.expr(f"{block} AS block"),
        F.struct(time_column, *value_columns).alias("event"),
    )
    left_times = (
        left.select(*keys, time_column)
        .distinct()
        .withColumn("block", F.expr(f"explode(array({block}, {block} + 1))"))
    )
    descending_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(F.desc(time_column), F.isnotnull("event"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Materialize the matches into a plain join input, so Spark can split a skewed left side.
    matches = materialize(
        candidates.unionByName(left_times, allowMissingColumns=True)
        .withColumn("next", F.last("event", ignorenulls=True).over(descending_window))
        .where(f"event IS NULL AND next.{time_column} - {time_column} <= {within:d}")
        .groupBy(*keys, time_column)
        .agg(F.min("next").alias("next"))
    )
    return left.join(matches, [*keys, time_column], "left")
