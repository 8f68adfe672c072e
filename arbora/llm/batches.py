"""Working on Arrow batches of a DataFrame without losing its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE = 4 << 20  # bytes of text worked on at a time


def slices(batch: pa.RecordBatch, column: int, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts have about ``size`` bytes together (one row at least)."""
    lengths = np.array(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), np.int64)
    ends = np.cumsum(lengths)
    low = 0
    while low < len(ends):
        done = ends[low - 1] if low else 0
        high = max(int(np.searchsorted(ends, done + size, "right")), low + 1)
        yield batch.slice(low, high - low)
        low = high


def shrink(values: np.ndarray) -> bytes:
    """Compress integers byte by byte of their places, since the upper bytes hardly vary."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + (pa.compress(planes.tobytes(), codec="zstd", asbytes=True) if len(values) else b"")


def restore(data: bytes, kind: type) -> np.ndarray:
    """Undo ``shrink``."""
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * size, codec="zstd", asbytes=True) if n else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def without(frame: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns that would clash with ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return frame.select(*[frame[f"`{c}`"] for c in frame.columns if c.lower() not in taken])


def add_columns(
    frame: DataFrame, text_column: str, make: Callable[[pa.Array], list[pa.Array]], added: T.StructType
) -> DataFrame:
    """Add the columns that ``make`` derives from a text column, in place of any of the same names."""
    kept = without(frame, [n for n in added.names if n.lower() != text_column.lower()])
    at = [c.lower() for c in kept.columns].index(text_column.lower())
    names = [*kept.columns, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                yield pa.RecordBatch.from_arrays([*part.columns, *make(part.column(at))], names)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added.fields]))
