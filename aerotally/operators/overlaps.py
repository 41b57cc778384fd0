"""Pairwise set intersection sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.workspace import shuffle_partitions


def set_overlaps(
    df: DataFrame, owner_column: str, item_columns: Sequence[str]
) -> DataFrame:
    """Count the items shared by each pair of owners, given distinct (owner, item) rows.

    Returns ``owner_a < owner_b``, ``shared``, ``size_a`` and ``size_b``. To avoid a self-join,
    items with the same owners are first aggregated into one weighted row. Rows are partitioned by
    owner before the pairs are exploded and summed, so only overlapping pairs are generated and
    no partial pair counts are shuffled.
    """
    owner_sets = (
        df.groupBy(*item_columns)
        .agg(F.expr(f"sort_array(collect_list({owner_column})) AS owners"))
        .where("size(owners) > 1")
        .groupBy("owners")
        .agg(F.expr("count(*) AS items"))
    )
    pair_counts = (
        owner_sets.selectExpr(
            "items", "owners", "posexplode(owners) AS (place, owner_a)"
        )
        .selectExpr(
            "owner_a", "items", "slice(owners, place + 2, size(owners)) AS partners"
        )
        .repartition(shuffle_partitions(df.sparkSession), "owner_a")
        .selectExpr("owner_a", "explode(partners) AS owner_b", "items")
        .groupBy("owner_a", "owner_b")
        .agg(F.expr("sum(items) AS shared"))
    )
    set_sizes = df.groupBy(owner_column).count()
    return pair_counts.join(set_sizes.toDF("owner_a", "size_a"), "owner_a").join(
        set_sizes.toDF("owner_b", "size_b"), "owner_b"
    )
