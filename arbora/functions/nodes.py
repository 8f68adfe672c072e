"""Node addressing in heap order: root 1, children 2i (left) and 2i+1 (right).

Everything is exact integer arithmetic on BIGINT ids (no floating log2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def node_depth(node_id: Column) -> Column:
    """floor(log2(node_id)): the bit length minus one."""
    return (F.length(F.bin(node_id)) - 1).cast("int")


def parent(node_id: Column) -> Column:
    return F.when(node_id > 1, F.shiftright(node_id, 1))


def is_left(node_id: Column) -> Column:
    return F.when(node_id > 1, (node_id % 2) == 0)


def shift_right(value: Column, bits: Column) -> Column:
    """``value >> bits`` with a per-row shift amount."""
    return F.call_function("shiftright", value, bits.cast("int"))


def ancestor(node_id: Column, depth: Column | int) -> Column:
    """Ancestor of ``node_id`` at ``depth`` (the node itself at its own depth)."""
    d = depth if isinstance(depth, Column) else F.lit(depth)
    return shift_right(node_id, node_depth(node_id) - d)


def ancestors(node_id: Column) -> Column:
    """ARRAY<BIGINT> of ids from the root down to the parent (empty for 1)."""
    depth = node_depth(node_id)
    steps = F.slice(F.sequence(F.lit(0), F.greatest(depth - 1, F.lit(0))), 1, depth)
    return F.transform(steps, lambda k: shift_right(node_id, depth - k))
