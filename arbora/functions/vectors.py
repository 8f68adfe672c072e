"""Column expressions over stored ML vectors (STRUCT<type, size, indices, values>).

All checks are null-safe and safe under ANSI mode: nothing indexes outside an
array and no sparse vector is decoded before its indices are known valid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def indices_valid(vec: Column | str) -> Column:
    """True when a sparse vector's indices and values pair up and the indices
    are strictly ascending within ``[0, size)``."""
    v = _col(vec)
    ix, vals, size = v["indices"], v["values"], v["size"]
    return F.coalesce(
        ix.isNotNull()
        & vals.isNotNull()
        & size.isNotNull()
        & (F.size(ix) == F.size(vals))
        & (F.sort_array(F.array_distinct(ix)) == ix)
        & F.coalesce(F.array_min(ix) >= 0, F.lit(True))
        & F.coalesce(F.array_max(ix) < size, F.lit(True)),
        F.lit(False),
    )


def shape_reason(vec: Column | str, expected: int) -> Column:
    """First shape problem of a stored vector, or ``'ok'``.

    Order: null_vector, bad_type, bad_size, bad_indices.
    """
    v = _col(vec)
    t = v["type"]
    dense_len = F.coalesce(F.size(v["values"]), F.lit(-1))
    return (
        F.when(v.isNull(), F.lit("null_vector"))
        .when(t.isNull() | ~t.isin(0, 1), F.lit("bad_type"))
        .when((t == 1) & (dense_len != expected), F.lit("bad_size"))
        .when((t == 0) & (F.coalesce(v["size"], F.lit(-1)) != expected), F.lit("bad_size"))
        .when((t == 0) & ~indices_valid(v), F.lit("bad_indices"))
        .otherwise(F.lit("ok"))
    )


def decodes_to(vec: Column | str, expected: int) -> Column:
    """True when the vector decodes to exactly ``expected`` positions."""
    return shape_reason(vec, expected) == F.lit("ok")


def decode_dense(vec: Column | str, expected: int) -> Column:
    """ARRAY<DOUBLE> of ``expected`` positions, or null when the vector does
    not decode to that length.  Sparse positions not stored are 0.0; stored
    values (explicit zeros, -0.0, NaN, infinities) are kept as stored."""
    v = _col(vec)
    ix, vals = v["indices"], v["values"]
    sparse = F.transform(
        F.sequence(F.lit(0), F.lit(expected - 1)),
        lambda i: F.coalesce(
            F.get(vals, (F.array_position(ix, i) - 1).cast("int")), F.lit(0.0)
        ),
    )
    return F.when(decodes_to(v, expected), F.when(v["type"] == 1, vals).otherwise(sparse))


def _dense_arrays(vectors: pa.StructArray, expected: int) -> pa.ListArray:
    """What ``decode_dense`` gives, for a whole batch of stored vectors at once."""
    kind, size, indices, values = (dict(zip((f.name for f in vectors.type), vectors.flatten(), strict=True))[c] for c in ("type", "size", "indices", "values"))
    kind, size = (c.fill_null(-1).to_numpy(zero_copy_only=False) for c in (kind, size))
    paired = ~(indices.is_null().to_numpy(zero_copy_only=False) | values.is_null().to_numpy(zero_copy_only=False))
    listed, stored = (c.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) for c in (indices, values))
    first = np.cumsum(stored) - stored
    cells = values.flatten()
    absent, cells = cells.is_null().to_numpy(zero_copy_only=False), cells.to_numpy(zero_copy_only=False)

    row, place = np.repeat(np.arange(len(kind)), listed), indices.flatten()
    unnamed, place = place.is_null().to_numpy(zero_copy_only=False), place.fill_null(-1).to_numpy(zero_copy_only=False)
    wrong = ~unnamed & ((place < 0) | (place >= expected))
    wrong[1:] |= (row[1:] == row[:-1]) & (place[1:] <= place[:-1])
    dense = (kind == 1) & (stored == expected)
    sparse = (kind == 0) & (size == expected) & paired & (listed == stored) & (np.bincount(row[wrong], minlength=len(kind)) == 0)

    found, missing = np.zeros((len(kind), expected)), np.zeros((len(kind), expected), bool)
    at = first[dense][:, None] + np.arange(expected)
    found[dense], missing[dense] = cells[at], absent[at]
    own = np.flatnonzero(sparse[row] & ~unnamed)
    at = first[row[own]] + own - (np.cumsum(listed) - listed)[row[own]]
    found[row[own], place[own]] = np.where(absent[at], 0.0, cells[at])
    whole = dense | sparse
    offsets = np.append(0, np.cumsum(whole * expected)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(found[whole].ravel(), mask=missing[whole].ravel()), mask=pa.array(~whole))


def with_dense(frame: DataFrame, column: str, expected: int, name: str) -> DataFrame:
    """Add ``name``, the vectors of ``column`` as ``decode_dense`` gives them.

    It decodes whole batches, which for tables of many rows is far faster than an expression.
    """
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _dense_arrays(batch[column], expected)], [*batch.schema.names, name])

    return frame.mapInArrow(decoded, T.StructType([*frame.schema.fields, T.StructField(name, T.ArrayType(T.DoubleType()))]))


def sparse_entries(vec: Column | str) -> Column:
    """ARRAY<STRUCT<index INT, value DOUBLE>> of the stored entries of a vector
    (every position for a dense vector)."""
    v = _col(vec)
    dense_idx = F.sequence(F.lit(0), F.greatest(F.size(v["values"]) - 1, F.lit(0)))
    idx = F.when(v["type"] == 1, F.slice(dense_idx, 1, F.size(v["values"]))).otherwise(v["indices"])
    return F.arrays_zip(idx.alias("index"), v["values"].alias("value"))


def is_category(value: Column, arity: Column | int) -> Column:
    """True when a double holds an integer category in ``[0, arity)``."""
    a = arity if isinstance(arity, Column) else F.lit(arity)
    return F.coalesce(
        ~F.isnan(value) & (value == F.floor(value)) & (value >= 0) & (value < a),
        F.lit(False),
    )


def zero_normalized(value: Column) -> Column:
    """Map -0.0 to 0.0 so both compare and group as one value."""
    return F.when(value == 0.0, F.lit(0.0)).otherwise(value)
