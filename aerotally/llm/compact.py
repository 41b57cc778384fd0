"""Packed-row encodings for word statistics, where most counts are small and equal keys adjacent.

Spark copies and compresses a row's bytes several times between two Python steps, so the cost of a
job on packed rows is roughly proportional to the size of its arrays. These lossless encodings
reduce that size.
"""

from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerotally.llm.arrays import is_run_start
from aerotally.llm.packing import Arrays, Layout

OVERFLOW_MARKER = 255


class ByteEncodedCounts:
    """One-byte encoding of 64-bit integers, with an overflow array for large values.

    A byte equal to ``OVERFLOW_MARKER`` refers to the next value in the overflow array.
    """

    schema = "struct<small: binary, large: binary>"

    def write(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode the values as one row per pair of consecutive offsets."""
        values = np.ascontiguousarray(values, np.int64)
        byte_values = np.minimum(values.view(np.uint64), OVERFLOW_MARKER).astype(
            np.uint8
        )
        overflow_indices = np.flatnonzero(byte_values == OVERFLOW_MARKER)
        return _to_struct_array(
            small=Plain(np.uint8).write(byte_values, offsets),
            large=Plain(np.int64).write(
                values[overflow_indices], np.searchsorted(overflow_indices, offsets)
            ),
        )

    def read(self, column: pa.ChunkedArray) -> np.ndarray:
        """Decode all rows into one concatenated array."""
        byte_values = Plain(np.uint8).read(pc.struct_field(column, "small"))
        values = byte_values.astype(np.int64)
        values[byte_values == OVERFLOW_MARKER] = Plain(np.int64).read(
            pc.struct_field(column, "large")
        )
        return values


class RunLengthEncoded(NamedTuple):
    """Run-length encoding, which stores each run of equal values as a value and a length."""

    kind: type
    schema = f"struct<firsts: binary, lengths: {ByteEncodedCounts.schema}>"

    def write(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode the values as one row per pair of consecutive offsets."""
        start_mask = is_run_start(values)
        start_mask[offsets[offsets < len(values)]] = True
        run_starts = np.flatnonzero(start_mask)
        offsets = np.searchsorted(run_starts, offsets)
        return _to_struct_array(
            firsts=Plain(self.kind).write(values[run_starts], offsets),
            lengths=ByteEncodedCounts().write(
                np.diff(run_starts, append=len(values)), offsets
            ),
        )

    def read(self, column: pa.ChunkedArray) -> np.ndarray:
        """Decode all rows into one concatenated array."""
        run_values = Plain(self.kind).read(pc.struct_field(column, "firsts"))
        return run_values.repeat(
            ByteEncodedCounts().read(pc.struct_field(column, "lengths"))
        )


class Plain(NamedTuple):
    """Plain encoding as raw NumPy bytes, shared zero-copy with Arrow where possible."""

    kind: type
    schema = "binary"

    def write(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Encode the values as one row per pair of consecutive offsets."""
        values = np.ascontiguousarray(values, self.kind)
        _, byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()
        buffers = [None, byte_offsets, pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def read(self, column: pa.ChunkedArray) -> np.ndarray:
        """Decode all rows into one concatenated array."""
        buffers = [row.as_buffer() for row in column if row.is_valid]
        return np.frombuffer(b"".join(buffers), self.kind)


class CompactLayout(Layout):
    """A layout whose fields may be ``ByteEncodedCounts``, ``RunLengthEncoded`` or a NumPy type."""

    def __init__(self, **types: type | ByteEncodedCounts | RunLengthEncoded) -> None:
        self.types = {
            name: Plain(spec) if isinstance(spec, type) else spec
            for name, spec in types.items()
        }
        fields = (f"{name} {encoding.schema}" for name, encoding in self.types.items())
        self.schema = ", ".join(["part int", "total long", *fields])

    def gather(self, rows: pa.Table | pa.RecordBatch) -> SimpleNamespace:
        """Decode each field present in ``rows`` into one concatenated array."""
        rows = pa.table(rows)
        names = (name for name in self.types if name in rows.column_names)
        return SimpleNamespace(
            **{name: self.types[name].read(rows[name]) for name in names}
        )

    def _rows(
        self, parts, totals, slices: list[slice], arrays: Arrays
    ) -> pa.RecordBatch:
        columns = {
            "part": pa.array(parts, pa.int32()),
            "total": pa.array(totals, pa.int64()),
        }
        starts = np.array([row_slice.start or 0 for row_slice in slices], np.int64)
        for name, encoding in self.types.items():
            values = np.asarray(arrays[name])
            columns[name] = encoding.write(values, np.append(starts, len(values)))
        return pa.record_batch(columns)


def _to_struct_array(**fields: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
