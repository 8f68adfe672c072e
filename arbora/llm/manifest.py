"""A manifest of hashes over a dataset: one root, and for each row a proof that it belongs to it.

Rows are the leaves of a hash tree per group (a source, say), and the groups' roots
those of one more tree above.  Sorted leaves are cut into aligned blocks that each
make a whole subtree.  The blocks then exchange roots as in a butterfly network: in
round k, every block takes the roots of its neighbouring subtrees of k levels from
one block of each and hashes its own next ancestor.  All blocks of a subtree hash
the same ancestors, but each ends with the whole upper part of its proofs, so none
waits for answers from the top.

A proof is text: for each level, the digests of the run that a node belongs to,
with ``.`` in its own place and ``/`` at the end.  ``fold`` recomputes the root from it.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.llm.batches import without
from arbora.session import Scratch

_OWN = ["_tree", "_of", "_place", "_block"]
_FOUND = ["subroot", "root", "proof"]


def digest(*columns: Column | str) -> Column:
    """SHA-256 of several values: ``-`` for null, else the value's length in bytes, ``:`` and the value."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    leaf, proof = (F.col(c) if isinstance(c, str) else c for c in (leaf, proof))
    steps = F.filter(F.split(proof, "/"), lambda step: step != "")
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.replace(step, F.lit("."), node), 256))


def _placed(scratch: Scratch, rows: DataFrame, order: list[str]) -> DataFrame:
    """Store rows with their place in their ``_tree`` by ``order`` and the number of its rows.

    Equal rows may come in any order, and are dealt to several partitions.
    """
    order = ["_tree", *order, "_seen"]
    ranged = rows.withColumn("_seen", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    stored = scratch.keep(ranged.drop("_seen").withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    runs = stored.groupBy("_tree", part.alias("_part")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")
    runs = scratch.keep(runs.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_of")))
    placed = stored.withColumn("_part", part).join(runs, ["_tree", "_part"])
    return placed.withColumn("_place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _exchange(scratch: Scratch, nodes: DataFrame, fanout: int) -> DataFrame:
    """Give each node of ``(_tree, _place, _of, node)`` its tree's root and its proof.

    A partner that an incomplete subtree lacks is replaced by another block of it.
    """
    state = scratch.keep(nodes.select("_tree", "_place", "_of", "node", F.lit("").alias("proof")))
    width, largest = 1, state.agg(F.max("_of")).first()[0] or 0
    while width < largest:
        own = F.floor(F.col("_place") / width)
        first = own - own % fanout
        last = F.least(first + fanout - 1, F.floor((F.col("_of") - 1) / width))
        asked = state.select("_tree", "_place", "_of", "proof", own.alias("_own"), F.explode(F.sequence(first, last)).alias("_sibling"))
        start = F.col("_sibling") * width
        partner = start + (F.col("_place") % width) % F.least(F.lit(width), F.col("_of") - start)
        asked = asked.withColumn("_partner", partner).withColumn("proof", F.when(F.col("_sibling") == F.col("_own"), F.col("proof")))
        answers = state.select("_tree", F.col("_place").alias("_partner"), "node")
        run = F.array_sort(F.collect_list(F.struct("_sibling", "node")))
        met = asked.join(answers, ["_tree", "_partner"]).groupBy("_tree", "_place", "_of", "_own").agg(run.alias("_run"), F.max("proof").alias("proof"))
        digests = F.concat_ws("", F.transform("_run", lambda x: x["node"]))
        step = F.concat_ws("", F.transform("_run", lambda x: F.when(x["_sibling"] == F.col("_own"), ".").otherwise(x["node"])))
        done = F.col("_of") <= width
        state = scratch.keep(
            met.select(
                "_tree", "_place", "_of",
                F.when(done, digests).otherwise(F.sha2(digests, 256)).alias("node"),
                F.when(done, F.col("proof")).otherwise(F.concat("proof", step, F.lit("/"))).alias("proof"),
            )
        )
        width *= fanout
    return state


def _subtree(digests: list[str], total: int, fanout: int, height: int) -> list[list[str]]:
    """Nodes of a block level by level: up to its tree's root, or as far as blocks reach."""
    levels = [digests]
    while total > 1 and len(levels) <= height:
        below = levels[-1]
        levels.append([sha256("".join(below[i : i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
        total = -(-total // fanout)
    return levels


def _block_root(leaf: str, fanout: int, height: int) -> Callable[[pa.Table], pa.Table]:
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_place")
        tree, block, of = (rows[c][0].as_py() for c in ("_tree", "_block", "_of"))
        root = _subtree(rows[leaf].to_pylist(), of, fanout, height)[-1][0]
        return pa.table({"_tree": [tree], "_place": [block], "_of": [-(-of // fanout**height)], "node": [root]})

    return run


def _block_proofs(leaf: str, fanout: int, height: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("_place")
        subroot, root, above = (upper[c][0].as_py() for c in _FOUND)
        proofs = [above]
        for nodes in reversed(_subtree(rows[leaf].to_pylist(), rows["_of"][0].as_py(), fanout, height)[:-1]):
            runs = [(nodes[i : i + fanout], proofs[i // fanout]) for i in range(0, len(nodes), fanout)]
            proofs = ["".join([*run[:i], ".", *run[i + 1 :], "/", proof]) for run, proof in runs for i in range(len(run))]
        found = [[subroot] * len(proofs), [root] * len(proofs), proofs]
        return pa.table([*rows.drop_columns(_OWN).columns, *map(pa.array, found)], [c for c in rows.column_names if c not in _OWN] + _FOUND)

    return run


def prove(rows: DataFrame, *, leaf: str = "leaf", group: str = "source", order: str = "doc_id", fanout: int = 3, height: int = 8) -> DataFrame:
    """Add the ``subroot`` of each row's group, the ``root`` of all and the row's ``proof``.

    ``leaf`` holds the rows' digests as hexadecimal text (see ``digest``; null counts
    as empty).  A group's rows ascend by ``order``, then by digest, and groups by
    their names' bytes; null comes first in both.  Equal rows are leaves of their own,
    and a table without rows has no root.  Columns named like results are replaced.
    ``fanout`` nodes make one of the level above; a task hashes ``height`` levels at once.
    """
    scratch = Scratch(rows.sparkSession, "manifest")
    kept = without(rows, [*_OWN, *_FOUND]).withColumn(leaf, F.coalesce(leaf, F.lit("")))
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # a name for null, before all others
    leaves = _placed(scratch, kept.withColumn("_tree", tree), [order, leaf]).withColumn("_block", F.floor(F.col("_place") / fanout**height))
    grouped = leaves.groupBy("_tree", "_block")
    blocks = grouped.applyInArrow(_block_root(leaf, fanout, height), "_tree string, _place long, _of long, node string")
    blocks = _exchange(scratch, blocks, fanout)
    groups = _placed(scratch, blocks.where("_place = 0").select(F.lit("").alias("_tree"), F.col("_tree").alias("_name"), "node"), ["_name"])
    groups = scratch.keep(groups)
    tops = _exchange(scratch, groups, fanout).select("_place", F.col("node").alias("root"), F.col("proof").alias("_top"))
    tops = groups.join(tops, "_place").select(F.col("_name").alias("_tree"), F.col("node").alias("subroot"), "root", "_top")
    upper = blocks.join(tops, "_tree").select("_tree", F.col("_place").alias("_block"), "subroot", "root", F.concat("proof", "_top").alias("proof"))
    schema = T.StructType([*kept.schema.fields, *[T.StructField(c, T.StringType()) for c in _FOUND]])
    return grouped.cogroup(scratch.keep(upper).groupBy("_tree", "_block")).applyInArrow(_block_proofs(leaf, fanout, height), schema)
