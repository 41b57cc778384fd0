"""Pack arrays into rows, for shuffles that have an entry for every word in a corpus.

Spark's per-row overhead far exceeds the few bytes of such an entry, so entries with the same
``part`` are packed into one row, with each field serialized as a binary column.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from aerotally.llm.arrays import is_run_start

Arrays = dict[str, np.ndarray]

ENTRIES_PER_BATCH = 1 << 20


class Layout:
    """Packed row schema: a ``part`` id, a ``total`` that Spark can sum, and typed arrays."""

    def __init__(self, **types: type) -> None:
        self.types = types
        self.schema = ", ".join(
            ["part int", "total long", *(f"{name} binary" for name in types)]
        )

    def pack(self, part: int, total: int = 0, **arrays: np.ndarray) -> pa.Table:
        """Serialize the arrays into a single-row table."""
        return pa.Table.from_batches(
            [self._rows([part], [total], [slice(None)], arrays)]
        )

    def scatter(self, part_ids: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
        """Pack the entries into one row per distinct part, with the entry count as ``total``."""
        downcast_ids = part_ids.astype(np.min_scalar_type(part_ids.max(initial=0)))
        order = np.argsort(downcast_ids, kind="stable")
        bounds = np.append(
            np.flatnonzero(is_run_start(downcast_ids[order])), len(order)
        )
        runs = [slice(*run) for run in pairwise(bounds)]
        sorted_arrays = {name: values[order] for name, values in arrays.items()}
        return self._rows(
            part_ids[order[bounds[:-1]]], np.diff(bounds), runs, sorted_arrays
        )

    def gather(self, rows: pa.Table | pa.RecordBatch) -> SimpleNamespace:
        """Deserialize each array column that is present, concatenating across rows."""
        return SimpleNamespace(
            **{
                name: np.frombuffer(b"".join(rows[name].drop_null().to_pylist()), dtype)
                for name, dtype in self.types.items()
                if name in rows.column_names
            }
        )

    def in_role(self, rows: pa.Table, role: str) -> SimpleNamespace:
        """Deserialize the rows tagged with ``role`` by :func:`union_with_roles`."""
        return self.gather(rows.filter(pc.equal(rows["role"], role)))

    def each(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, SimpleNamespace]]:
        """Yield the part id and deserialized arrays of each row."""
        for batch in batches:
            for row, part in enumerate(batch["part"].to_pylist()):
                yield part, self.gather(batch[row : row + 1])

    def _rows(
        self, part_ids, totals, runs: list[slice], arrays: Arrays
    ) -> pa.RecordBatch:
        columns = {
            "part": pa.array(part_ids, pa.int32()),
            "total": pa.array(totals, pa.int64()),
        }
        for name, dtype in self.types.items():
            values = np.asarray(arrays[name], dtype)
            columns[name] = pa.array(
                [values[run].tobytes() for run in runs], pa.binary()
            )
        return pa.record_batch(columns)


def group_by_part(df: DataFrame, num_partitions: int) -> GroupedData:
    """Repartition and group by ``part``: one part per task and file, given enough partitions."""
    return df.repartitionById(num_partitions, "part").groupBy("part")


def union_with_roles(**dfs: DataFrame) -> DataFrame:
    """Union a task's input DataFrames by name, tagging each with a ``role`` column."""
    tagged_dfs = (df.withColumn("role", F.lit(role)) for role, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def coalesce_batches(batches: Iterable[Arrays]) -> Iterator[Arrays]:
    """Concatenate batches of equal-length arrays until they reach ``ENTRIES_PER_BATCH`` entries."""
    buffer, num_entries = [], 0
    for arrays in batches:
        buffer.append(arrays)
        num_entries += len(next(iter(arrays.values())))
        if num_entries >= ENTRIES_PER_BATCH:
            yield _flush_buffer(buffer)
            num_entries = 0
    if num_entries:
        yield _flush_buffer(buffer)


def _flush_buffer(buffer: list[Arrays]) -> Arrays:
    merged = {
        name: np.concatenate([arrays[name] for arrays in buffer]) for name in buffer[0]
    }
    buffer.clear()
    return merged
