"""Finish small nodes at once: all rows of a node in one task, which grows its whole subtree.

Deep trees have many small nodes, and a Spark job for each level costs the same
however few rows are left.  Once a node's rows fit a fixed amount of memory, they
are sent to one task with those of other small nodes.  There, a level of all their
subtrees is one series of numpy passes over the values of each feature, sorted once.  The rules and the order of arithmetic are those of ``operators.splits``, so
a node gets the same split wherever it is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from arbora.functions.impurity import Impurity
from arbora.session import shuffle_partitions

PARAMS = ["p_max_depth", "p_min_gain", "p_min_inst", "p_ulimit"]
_ARROW_SCHEMA = pa.schema([
    ("tree", pa.int64()), ("node_id", pa.int64()), ("depth", pa.int32()), ("n", pa.int64()), ("stats", pa.list_(pa.float64())),
    ("impurity", pa.float64()), ("prediction", pa.float64()), ("gain", pa.float64()), ("feature", pa.int32()), ("kind", pa.string()),
    ("threshold", pa.float64()), ("left_categories", pa.list_(pa.int32())), ("num_categories", pa.int32()), ("is_leaf", pa.bool_()),
])

Stats = list[np.ndarray]


def impurity_of(name: str, stats: Stats) -> np.ndarray:
    """Impurity of many sets of rows; 0 for an empty one."""
    if name == "variance":
        n, total, squares = stats
        return np.where(n > 0, (squares - total * total / np.maximum(n, 1)) / np.maximum(n, 1), 0.0)
    n = sum(stats[1:], stats[0])
    shares = [c / np.maximum(n, 1) for c in stats]
    if name == "gini":
        squares = [p * p for p in shares]
        return np.where(n > 0, 1.0 - sum(squares[1:], squares[0]), 0.0)
    terms = [p * np.log2(np.where(p > 0, p, 1.0)) for p in shares]
    return -sum(terms[1:], terms[0])


def _running(stats: Stats, starts: np.ndarray, owner: np.ndarray) -> Stats:
    """Sums of each statistic from the start of each element's group up to the element."""
    sums = [np.cumsum(one) for one in stats]
    return [s - np.append(0.0, s[starts[1:] - 1])[owner] for s in sums]


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in ascending order, and the place of each code among them."""
    size = int(codes.max(initial=-1)) + 1
    if size > 16 * len(codes):
        return np.unique(codes, return_inverse=True)
    seen = np.zeros(size, bool)  # marking them is much faster than sorting
    seen[codes] = True
    return np.flatnonzero(seen), (np.cumsum(seen) - 1)[codes]


class Level:
    """Split search for the nodes of one level of many subtrees.

    ``stats`` holds for each row what splits are judged by: its class, or 1 and its
    target's distance from the node's mean, which is enough for the gain in variance.
    ``total`` has their sums for each node.  A row may also stand for several, with their sums.
    ``classes`` gives each row's class once more, as a small number that is quick to look up.
    """

    def __init__(self, impurity: Impurity, stats: Stats, total: Stats, whole: np.ndarray, params: dict[str, np.ndarray], classes: np.ndarray | None = None):
        self.classes = classes
        self.impurity, self.stats, self.total, self.whole, self.params = impurity, stats, total, whole, params
        self.n = self._count(self.total)
        self.score = params["p_min_gain"].astype(float)
        self.gain, self.threshold = np.zeros(len(whole)), np.full(len(whole), np.nan)
        self.feature, self.choice = np.full(len(whole), -1, np.int32), np.zeros(len(whole), np.int64)

    def _count(self, stats: Stats) -> np.ndarray:
        return sum(stats[1:], stats[0]) if self.impurity.is_classification else stats[0]

    def _likely(self, at: np.ndarray, left: Stats) -> np.ndarray:
        """Candidates that may have the greatest Gini gain of their node, by a shorter sum that tells all but almost equal ones apart."""
        low, n, least = self._count(left), self.n[at], self.params["p_min_inst"][at]
        high, ones, others = n - low, np.zeros(len(at)), np.zeros(len(at))
        for one, total in zip(left, self.total, strict=True):
            ones += one * one
            right = total[at] - one
            others += right * right
        purity = np.where((low >= least) & (high >= least), (ones / np.maximum(low, 1) + others / np.maximum(high, 1)) / n, -1.0)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        return np.flatnonzero(purity >= np.repeat(np.maximum.reduceat(purity, first), np.diff(np.append(first, len(at)))) - 1e-9)

    def _offer(self, at: np.ndarray, left: Stats, feature: np.ndarray, threshold: np.ndarray, choice: np.ndarray) -> None:
        """Keep the best candidate of each node, and the first of equals; candidates come in the order of nodes."""
        if not len(at):
            return
        if self.impurity.name == "gini":
            some = self._likely(at, left)
            at, left, feature, threshold, choice = at[some], [s[some] for s in left], feature[some], threshold[some], choice[some]
        right = [self.total[i][at] - s for i, s in enumerate(left)]
        n, low, high = self.n[at], self._count(left), self._count(right)
        if self.impurity.is_classification:
            name = self.impurity.name
            gain = self.whole[at] - (low / n) * impurity_of(name, left) - (high / n) * impurity_of(name, right)
        else:
            gain = (left[1] ** 2 / np.maximum(low, 1) + right[1] ** 2 / np.maximum(high, 1) - self.total[1][at] ** 2 / n) / n
        least = self.params["p_min_inst"][at]
        score = np.where((low >= least) & (high >= least), np.round(gain, self.impurity.decimals), -1.0)
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        best = np.flatnonzero(score == np.repeat(np.maximum.reduceat(score, first), np.diff(np.append(first, len(at)))))
        best = best[np.append(True, at[best[1:]] != at[best[:-1]])]
        held, own = self.score[at[best]], self.feature[at[best]]
        best = best[(score[best] > held) | ((score[best] == held) & (feature[best] < own))]
        own = at[best]
        self.score[own], self.gain[own], self.feature[own] = score[best], gain[best], feature[best]
        self.threshold[own], self.choice[own] = threshold[best], choice[best]

    def thresholds(self, node: np.ndarray, feature: np.ndarray, value: np.ndarray, row: np.ndarray) -> None:
        """Search continuous features; entries are sorted by node, feature and value, and zeros may be left out."""
        if not len(node):
            return
        fresh = np.append(True, (node[1:] != node[:-1]) | (feature[1:] != feature[:-1]))
        starts, owner = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        ends = np.flatnonzero(np.append(fresh[1:] | (value[1:] != value[:-1]), True))
        group, final = owner[ends], np.append(starts[1:], len(node)) - 1
        left, zero = [], []
        label = None if self.classes is None else self.classes[row]
        for k, (one, total) in enumerate(zip(self.stats, self.total, strict=True)):
            sums = np.cumsum(one[row] if label is None else label == k)
            before = np.append(0.0, sums[starts[1:] - 1])
            left.append(sums[ends] - before[group])
            zero.append(total[node[starts]] - (sums[final] - before))
        unseen = self._count(zero) > 0.5
        top = np.maximum.reduceat(np.where(np.isnan(value), -np.inf, value), starts)
        top = np.where(unseen, np.maximum(top, 0.0), top)
        threshold = value[ends]
        if unseen.any():  # zeros lie below every positive value, and are a threshold of their own
            above = threshold > 0
            same = np.append(False, group[1:] == group[:-1])
            first = above & unseen[group] & ~(same & np.append(False, above[:-1]))
            below = [np.where(same, np.append(0.0, s[:-1]), 0.0) + z[group] for s, z in zip(left, zero, strict=True)]
            left = [np.append(s + np.where(above, z[group], 0.0), b[first]) for s, z, b in zip(left, zero, below, strict=True)]
            group, threshold = np.append(group, group[first]), np.append(threshold, np.zeros(first.sum()))
            order = np.lexsort((threshold, group))
            group, threshold, left = group[order], threshold[order], [s[order] for s in left]
        valid = threshold < top[group]
        group, threshold = group[valid], threshold[valid]
        self._offer(node[starts[group]], [s[valid] for s in left], feature[starts[group]], threshold, np.zeros(len(group), np.int64))

    def categories(self, feature: int, arity: int, node: np.ndarray, category: np.ndarray, row: np.ndarray) -> _Sides:
        """Search one categorical feature: every subset of few categories, else prefixes in the order of their centroids."""
        cells, cell = _distinct(node * arity + category)
        at, own = cells // arity, cells % arity
        stats = [np.bincount(cell, one[row], len(cells)) for one in self.stats]
        imp = self.impurity
        subsets = (arity <= self.params["p_ulimit"]) & (imp.is_classification and imp.num_classes > 2 and arity > 1)
        some = np.flatnonzero(subsets[at])
        if len(some):
            nodes, which = np.unique(at[some], return_inverse=True)
            masks = np.arange(1, 1 << (arity - 1))
            held = (masks[:, None] >> own[some]) & 1
            left = [np.stack([np.bincount(which, one[some] * h, len(nodes)) for h in held], 1).ravel() for one in stats]
            count = len(nodes) * len(masks)
            self._offer(np.repeat(nodes, len(masks)), left, np.full(count, feature), np.full(count, np.nan), np.tile(masks, len(nodes)))
        n = self._count(stats)
        if imp.is_classification:
            centre = (stats[1] - stats[0]) / n if imp.num_classes == 2 else impurity_of(imp.name, stats)
        else:
            centre = stats[1] / n
        order = np.lexsort((own, np.round(centre, imp.decimals), at))
        fresh = np.append(True, at[order][1:] != at[order][:-1])
        starts, owner = np.flatnonzero(fresh), np.cumsum(fresh) - 1
        place = np.arange(len(cells)) - starts[owner] + 1
        rank = np.empty(len(cells), np.int64)
        rank[order] = place
        prefix = np.flatnonzero(~subsets[at[order]] & ~np.append(fresh[1:], True))
        left = [s[prefix] for s in _running([one[order] for one in stats], starts, owner)]
        self._offer(at[order][prefix], left, np.full(len(prefix), feature), np.full(len(prefix), np.nan), place[prefix])
        return _Sides(at, own, cell, rank, subsets)


@dataclass
class _Sides:
    """Categories present in each node, and their ranks, from which a chosen split's sides follow."""

    node: np.ndarray
    category: np.ndarray
    cell: np.ndarray
    rank: np.ndarray
    subsets: np.ndarray

    def left(self, choice: np.ndarray) -> np.ndarray:
        """Whether each category present in a node goes left under the node's choice."""
        chosen = choice[self.node]
        return np.where(self.subsets[self.node], (chosen >> np.minimum(self.category, 62)) & 1 == 1, self.rank <= chosen)

    def lists(self, nodes: np.ndarray, choice: np.ndarray, arity: int) -> dict[int, list[int]]:
        """Left categories of ``nodes``; a subset names also those that no row has."""
        found = {int(i): np.flatnonzero(int(choice[i]) >> np.arange(arity) & 1).tolist() for i in nodes[self.subsets[nodes]]}
        cells = np.flatnonzero(self.left(choice) & ~self.subsets[self.node] & np.isin(self.node, nodes))
        cuts = np.flatnonzero(np.diff(self.node[cells])) + 1
        return found | {int(self.node[c[0]]): self.category[c].tolist() for c in np.split(cells, cuts) if len(c)}


def _tested(table: pa.Table, arities: dict[int, int]) -> tuple[list[tuple[np.ndarray, ...]], dict[int, np.ndarray]]:
    """Row, feature and value of what the rows store of continuous features, sorted by feature and value, and each row's categories.

    Entries come in parts of about as many as there are rows, none of which divides a
    feature, since a search over one part needs much more memory than the part.  -0.0 becomes 0.0.
    """
    count = len(table)
    if "indices" not in table.column_names:
        values = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(count, -1)
        parts = []
        for f in range(values.shape[1]):
            if f not in arities:
                own = values[:, f] + 0.0
                order = np.argsort(own, kind="stable").astype(np.int32)
                parts.append((order, np.full(count, f, np.int32), own[order]))
        return parts, {f: values[:, f].astype(np.int64) for f in arities}
    lists = table["values"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    value = lists.flatten().to_numpy(zero_copy_only=False) + 0.0
    feature = table["indices"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int32)
    row = np.repeat(np.arange(count, dtype=np.int32), sizes)
    category = {f: np.zeros(count, np.int64) for f in arities}
    for f, own in category.items():
        own[row[feature == f]] = value[feature == f].astype(np.int64)
    entry = np.flatnonzero(~np.isin(feature, list(arities)) & (value != 0))
    entry = entry[np.lexsort((value[entry], feature[entry]))]
    row, feature, value = row[entry], feature[entry], value[entry]
    starts = np.flatnonzero(np.append(True, feature[1:] != feature[:-1])) if len(entry) else np.zeros(0, np.int64)
    cuts = starts[1:][np.diff(starts // max(count, 1)) > 0]
    return list(zip(*(np.split(one, cuts) for one in (row, feature, value)), strict=True)), category


def _grown(table: pa.Table, impurity: Impurity, arities: dict[int, int]) -> Iterator[pa.Table]:
    """Node rows of the subtrees below the nodes that ``table``'s rows are in, a table for each level."""
    y = table["y"].to_numpy()
    parts, category = _tested(table, arities)
    if impurity.is_classification:
        stats = full = [(y == k).astype(float) for k in range(impurity.num_classes)]
        classes = y.astype(np.min_scalar_type(impurity.num_classes))
    else:
        classes = None
        full = [np.ones(len(y)), y, y * y]

    keys = np.stack([table["tree"].to_numpy(), table["node_id"].to_numpy()], 1)
    keys, first, node = np.unique(keys, axis=0, return_index=True, return_inverse=True)
    tree, node_id, node = keys[:, 0], keys[:, 1], node.ravel()
    params = {p: table[p].to_numpy()[first] for p in PARAMS}
    depth = np.array([int(i).bit_length() - 1 for i in node_id])
    while len(node_id):
        live = np.flatnonzero(node >= 0)
        total = [np.bincount(node[live], one[live], len(node_id)) for one in full]
        whole = impurity_of(impurity.name, total)
        if not impurity.is_classification:
            stats = [full[0], y - (total[1] / total[0])[node]]
        level = Level(impurity, stats, [np.bincount(node[live], one[live], len(node_id)) for one in stats], whole, params, classes)
        sought = (whole > 0) & (level.n >= 2 * params["p_min_inst"]) & (depth < params["p_max_depth"])
        small, counts = node.astype(np.int32), []
        for i, (row, feature, value) in enumerate(parts):
            own = small[row]
            kept = np.flatnonzero((own >= 0) & sought[own])
            kept = kept[np.argsort(own[kept].astype(np.min_scalar_type(len(node_id))), kind="stable")]
            own = own[kept]
            parts[i] = row, feature, value = row[kept], feature[kept], value[kept]
            counts.append(np.bincount(own, minlength=len(node_id)))
            level.thresholds(own, feature, value, row)
        live = live[sought[node[live]]]
        sides = {f: level.categories(f, arity, node[live], category[f][live], live) for f, arity in arities.items() if len(live)}

        split = level.feature >= 0
        right = np.zeros(len(y), bool)
        tested = np.zeros(len(y))
        for (row, feature, value), count in zip(parts, counts, strict=True):
            hit = feature == np.repeat(level.feature, count)  # entries are in the order of nodes
            tested[row[hit]] = value[hit]
        right[live] = ~(tested[live] <= level.threshold[node[live]])
        lists: dict[int, list[int]] = {}
        for f, side in sides.items():
            chosen = level.feature == f
            lists |= side.lists(np.flatnonzero(chosen), level.choice, arities[f])
            own = chosen[node[live]]
            right[live[own]] = ~side.left(level.choice)[side.cell[own]]
        discrete = np.isin(level.feature, list(arities)) & split
        yield pa.table({
            "tree": tree, "node_id": node_id, "depth": depth, "n": level.n.astype(np.int64), "stats": pa.array(np.stack(total, 1).tolist()), "impurity": whole,
            "prediction": np.argmax(total, 0).astype(float) if impurity.is_classification else total[1] / total[0],
            "gain": pa.array(level.gain, mask=~split), "feature": pa.array(level.feature, mask=~split),
            "kind": pa.array(np.where(discrete, "categorical", "continuous").tolist(), mask=~split),
            "threshold": pa.array(level.threshold, mask=~split | discrete),
            "left_categories": pa.array([lists.get(i) for i in range(len(node_id))], pa.list_(pa.int32())),
            "num_categories": pa.array([arities.get(int(f)) for f in level.feature], pa.int32()), "is_leaf": ~split,
        }).cast(_ARROW_SCHEMA)

        node = np.where((node >= 0) & split[node], 2 * (np.cumsum(split) - 1)[node] + right, -1)
        parents = np.repeat(np.flatnonzero(split), 2)
        tree, depth, params = tree[parents], depth[parents] + 1, {p: v[parents] for p, v in params.items()}
        node_id = node_id[parents] * 2 + np.arange(len(parents)) % 2


def packed_nodes(nodes: DataFrame, most_rows: int) -> DataFrame:
    """Add ``_bin``: nodes of the same ``_part`` and bin have at most ``most_rows`` rows ``n`` together."""
    half, order = max(most_rows // 2, 1), "over (partition by _part order by tree, node_id)"
    return nodes.withColumn("_bin", F.expr(
        f"if(n > {half}, -row_number() {order}, sum(if(n > {half}, 0, n)) {order} div {half})"
    ))


def grow_subtrees(rows: DataFrame, nodes: DataFrame, impurity: Impurity, arities: dict[int, int], most_rows: int) -> DataFrame:
    """Grow the subtrees of ``nodes`` to the end and return their node rows, their roots included.

    ``rows`` holds ``tree``, ``node_id``, ``y`` and the features, ``nodes`` the keys,
    row counts ``n`` (at most ``most_rows`` each) and parameters.  Small nodes are packed
    together and large ones stay alone, so no task holds more than ``most_rows`` rows at once.
    """
    parts = shuffle_partitions(rows.sparkSession)
    dealt = nodes.select("tree", "node_id", "n", *PARAMS, F.pmod(F.hash("tree", "node_id"), F.lit(parts)).alias("_part"))
    packed = packed_nodes(dealt, most_rows).drop("n")

    def run(table: pa.Table) -> pa.Table:
        return pa.concat_tables(_grown(table, impurity, arities))

    # A stated number of partitions keeps the small inputs of these long tasks apart.
    together = rows.join(packed, ["tree", "node_id"]).repartition(parts, "_part", "_bin")
    return together.groupBy("_part", "_bin").applyInArrow(run, from_arrow_schema(_ARROW_SCHEMA))
