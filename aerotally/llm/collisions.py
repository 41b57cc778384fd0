"""Find colliding hash keys in a large dataset where most keys are unique."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerotally.llm.arrays import is_duplicated
from aerotally.llm.frames import compute_task_count
from aerotally.llm.packing import (
    ENTRIES_PER_BATCH,
    Arrays,
    Layout,
    coalesce_batches,
    group_by_part,
)

SQL_TYPES = {np.int32: "int", np.int64: "long"}


def find_colliding_keys(
    df: DataFrame,
    key_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[Arrays]],
    payload: Mapping[str, type],
    expected_keys: float,
) -> DataFrame:
    """Return one row of ``key`` and payload fields for every occurrence of a duplicated key.

    ``key_fn`` maps batches of ``df`` to arrays of 64-bit keys and payload fields. A key duplicated
    within a batch is already known to collide. One occurrence goes to its hash partition and the
    rest are spread over all partitions, which avoids skew from hot keys. For task retries to
    partition them identically, ``df`` must have a deterministic row order, as a file scan does.
    """
    layout = Layout(key=np.uint64, known=np.bool_, **payload)
    num_partitions = compute_task_count(
        df.sparkSession, expected_keys, ENTRIES_PER_BATCH
    )

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for entries in coalesce_batches(key_fn(batches)):
            keys = entries["key"]
            is_batch_duplicate = is_duplicated(keys)
            duplicate_indices = np.flatnonzero(is_batch_duplicate)
            extra_indices = np.delete(
                duplicate_indices,
                np.unique(keys[duplicate_indices], return_index=True)[1],
            )
            partition_ids = keys % num_partitions
            partition_ids[extra_indices] = np.linspace(
                0, num_partitions, len(extra_indices), endpoint=False
            )
            yield layout.scatter(partition_ids, known=is_batch_duplicate, **entries)

    def keep_collisions(rows: pa.Table) -> pa.Table:
        entries = layout.gather(rows)
        is_collision = entries.known | is_duplicated(entries.key)
        fields = {name: getattr(entries, name)[is_collision] for name in payload}
        return pa.table({"key": entries.key[is_collision].view(np.int64), **fields})

    schema = ", ".join(
        ["key long", *(f"{name} {SQL_TYPES[t]}" for name, t in payload.items())]
    )
    return group_by_part(
        df.mapInArrow(partition_entries, layout.schema), num_partitions
    ).applyInArrow(keep_collisions, schema)
