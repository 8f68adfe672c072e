"""Level-wise growth of exact decision trees on DataFrames.

Many trees can grow at once: every input row carries a ``tree`` key (an
account, a fold, a month, a parameter set, ...), and every aggregation is
keyed by (tree, node).  Trees of one batch share the impurity; depth, minimum
gain, minimum rows per side and the subset-search arity limit may differ per
tree (``tree_params``).  Per level:

1. rows carry their current node in a persisted frame, advanced by one join
   with the previous level's splits (broadcast when their count allows);
   rows of finished nodes drop out;
2. label statistics are counted by bins of values in each task and added up per
   node; they tell which few values can be the best threshold
   (``operators.bins``).  Sparse rows, and levels whose best split is wanted for
   every feature, have the statistics of all values aggregated instead
   (``operators.splits``);
3. one best split per node is chosen among the candidates of every kind with a
   deterministic tie order;
4. the chosen splits are written with a reliable checkpoint: they are both
   the next level's routing table and this level's node rows.

A node whose rows fit the memory of a task leaves these levels: its whole
subtree grows in one task (``operators.subtrees``), so a deep tree needs few
levels of Spark jobs, however deep it is.  All such nodes wait for the last level
and then grow side by side.

The driver reads one summary row per level (node count, frontier size,
largest node), which picks broadcast versus shuffle joins and the plain versus
range-partitioned prefix sums.  No row, column or label array is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbora.functions.impurity import Impurity
from arbora.operators import routing
from arbora.operators.bins import Bins, binned_candidates
from arbora.operators.splits import (
    NODE_KEYS,
    CandidateSearch,
    best_per_feature,
    best_per_node,
    sparse_value_stats,
    unordered_arity_limit,
    value_stats,
)
from arbora.operators.subtrees import grow_subtrees
from arbora.session import Scratch, checkpoint_dir, shuffle_partitions, sized_side, subtree_cell_limit, window_group_limit
from arbora.sources.catalog import FeatureSpec

MAX_SUPPORTED_DEPTH = 62

# Most levels whose row frames are chained by persist() alone before one is
# written with a reliable checkpoint.  Each cached frame's plan description
# embeds the previous one's (twice under adaptive execution), so planning
# cost doubles with every chained level; a checkpoint starts a fresh plan.
MAX_PERSIST_CHAIN = 4

# What a task holds of each value besides its label statistics: the value, its row, its feature and their order.
SORTED_COPIES = 4

NODE_COLUMNS = [
    "node_id", "depth", "is_leaf", "n", "stats", "impurity", "gain", "prediction",
    "feature", "kind", "threshold", "left_categories",
]


@dataclass(frozen=True)
class TreeParams:
    """Training parameters.  Splits need gain (rounded to the impurity's
    decimals) > ``min_info_gain`` and at least ``min_instances`` rows on each
    side.  Categorical features of arity up to
    floor(log2(max_bins div 2 + 1) + 1) are searched over all subsets in
    multiclass classification, the others over ordered prefixes."""

    impurity: Impurity
    max_depth: int = 5
    max_bins: int = 32
    min_info_gain: float = 0.0
    min_instances: int = 1

    def validate(self) -> "TreeParams":
        if not 0 <= self.max_depth <= MAX_SUPPORTED_DEPTH:
            raise ValueError(f"max_depth must be in [0, {MAX_SUPPORTED_DEPTH}], got {self.max_depth}")
        if self.max_bins < 2:
            raise ValueError(f"max_bins must be >= 2, got {self.max_bins}")
        if not self.min_info_gain >= 0:
            raise ValueError(f"min_info_gain must be >= 0, got {self.min_info_gain}")
        if self.min_instances < 1:
            raise ValueError(f"min_instances must be >= 1, got {self.min_instances}")
        return self

    @property
    def unordered_limit(self) -> int:
        return unordered_arity_limit(self.max_bins)


def _level_frame(frame: DataFrame, impurity: Impurity, depth: int) -> DataFrame:
    """Node rows of one level from (tree, node_id, t_<stat>...)."""
    return frame.select(
        *NODE_KEYS,
        F.lit(depth).alias("depth"),
        *[F.col("t_" + s) for s in impurity.stat_names],
        impurity.count("t_").cast("long").alias("n"),
        impurity.impurity("t_").alias("impurity"),
        impurity.prediction("t_").alias("prediction"),
    )


def _node_rows(level: DataFrame, best: DataFrame | None, impurity: Impurity) -> DataFrame:
    """Final node-table rows of a level: internal where a split was chosen."""
    base = level.select(
        *NODE_KEYS, "depth", "n", impurity.stats_array("t_").alias("stats"), "impurity", "prediction"
    )
    if best is None:
        split = F.lit(None)
        return base.select(
            "*", F.lit(True).alias("is_leaf"), split.cast("double").alias("gain"),
            split.cast("int").alias("feature"), split.cast("string").alias("kind"),
            split.cast("double").alias("threshold"), split.cast("array<int>").alias("left_categories"),
            split.cast("int").alias("num_categories"),
        )
    chosen = best.select(*NODE_KEYS, "gain", "feature", "kind", "threshold", "left_categories", "num_categories")
    return base.join(chosen, NODE_KEYS, "left").withColumn("is_leaf", F.col("feature").isNull())


def spread(rows: DataFrame) -> DataFrame:
    """Deal rows evenly over all cores."""
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, shuffle_partitions(rows.sparkSession)))


class TreeGrower:
    """Grows one batch of trees; see the module docstring for the plan.

    ``points`` columns: ``tree`` (integral key), ``y`` (class index or
    target) and either ``features`` ARRAY<DOUBLE> (dense) or ``indices`` /
    ``values`` (sparse, ``sparse=True``; positions not stored are 0.0).

    ``tree_params`` optionally gives per-tree (tree, max_depth, min_info_gain,
    min_instances, max_bins) overriding ``params``; ``tree_params_rows`` is its
    row count (a bound used to broadcast it) and ``max_depth`` the greatest
    depth among them.  ``even`` says that the points are dealt evenly over all cores
    already: points that many trees share should be, before they are copied for each.
    """

    def __init__(self, spec: FeatureSpec, params: TreeParams, sparse: bool = False,
                 checkpoint_interval: int = 10, tree_params: DataFrame | None = None,
                 tree_params_rows: int = 0, max_depth: int | None = None, even: bool = False):
        self.even = even
        self.spec = spec
        self.params = params.validate()
        self.sparse = sparse
        self.checkpoint_interval = max(1, checkpoint_interval)
        self.search = CandidateSearch(params.impurity, spec.arities)
        self.tree_params = tree_params
        self.tree_params_rows = tree_params_rows
        self.max_depth = params.max_depth if max_depth is None else max_depth

    def _value(self):
        return routing.sparse_value() if self.sparse else routing.dense_value()

    def _with_params(self, level: DataFrame) -> DataFrame:
        p = self.params
        if self.tree_params is None:
            return level.select(
                "*",
                F.lit(p.max_depth).alias("p_max_depth"),
                F.lit(float(p.min_info_gain)).alias("p_min_gain"),
                F.lit(p.min_instances).alias("p_min_inst"),
                F.lit(p.unordered_limit).alias("p_ulimit"),
            )
        tp = self.tree_params.select(
            F.col("tree").cast("long").alias("tree"),
            F.col("max_depth").alias("p_max_depth"),
            F.col("min_info_gain").cast("double").alias("p_min_gain"),
            F.col("min_instances").alias("p_min_inst"),
            F.floor(F.log2(F.floor(F.col("max_bins") / 2) + 1) + 1).cast("int").alias("p_ulimit"),
        )
        return level.join(sized_side(level.sparkSession, tp, self.tree_params_rows), "tree")

    def _num_categories(self) -> F.Column:
        expr = F.lit(None).cast("int")
        for f, a in sorted(self.spec.arities.items()):
            expr = F.when(F.col("feature") == f, F.lit(a)).otherwise(expr)
        return expr

    def _task_rows(self, rows: DataFrame) -> int:
        """Rows of a node that one task can hold, by the most values a row stores."""
        width = self.spec.num_features
        if self.sparse:
            width = rows.agg(F.max(F.size("indices"))).first()[0] or 1
        return subtree_cell_limit(rows.sparkSession) // (width * (len(self.params.impurity.stat_names) + SORTED_COPIES))

    def candidates(self, rows: DataFrame, totals: DataFrame, totals_rows: int, max_n: int) -> DataFrame:
        """All valid split candidates of the nodes in ``totals``."""
        spark = rows.sparkSession
        imp = self.params.impurity
        vs = sparse_value_stats(rows, imp) if self.sparse else value_stats(rows, imp)
        return self.search.candidates(
            vs, totals, totals_rows, lambda df, n: sized_side(spark, df, n),
            ranged=max_n > window_group_limit(spark), num_partitions=shuffle_partitions(spark),
            group_rows=totals_rows * self.spec.num_features,
        )

    def fit(self, points: DataFrame, levels_out: list | None = None) -> DataFrame:
        """Grow the trees; return the node table (tree, NODE_COLUMNS..., num_categories).

        Rows carry their current node in a persisted frame that each level
        advances by one join with that level's splits, so every level runs
        the same plan shape (compiled code is reused across levels).  The
        frame is checkpointed every ``checkpoint_interval`` levels to bound
        its lineage.  With ``levels_out``, each level's best split per
        (tree, node, feature) is appended as ``(depth, frame)``.
        """
        spark = points.sparkSession
        checkpoint_dir(spark)
        imp = self.params.impurity
        stats = ["t_" + s for s in imp.stat_names]
        vec_cols = ["indices", "values"] if self.sparse else ["features"]
        assigned = points.select(
            F.col("tree").cast("long").alias("tree"), F.lit(1).cast("long").alias("node_id"), "y", *vec_cols
        )
        # Exploding rows costs far more than their bytes suggest, so few input files are spread over all cores.
        assigned = (assigned if self.even else spread(assigned)).persist(StorageLevel.MEMORY_AND_DISK)
        scratch = Scratch(spark, "tree-levels")
        stale: list[DataFrame] = []
        try:
            root = assigned.groupBy(*NODE_KEYS).agg(*imp.aggregations("y", prefix="t_"))
            level = scratch.keep(_level_frame(root, imp, 0))
            most_rows = 0 if levels_out is not None else self._task_rows(assigned)
            node_frames: list[DataFrame] = []
            can_split = (
                (F.col("impurity") > 0) & (F.col("n") >= 2 * F.col("p_min_inst"))
                & (F.col("depth") < F.col("p_max_depth"))
            )
            small, large = can_split & (F.col("n") <= most_rows), can_split & (F.col("n") > most_rows)
            last_splits, bins = None, None
            waiting: list[tuple[DataFrame, DataFrame]] = []  # small nodes and their rows, grown together at the end
            chained = 0
            for depth in range(self.max_depth + 1):
                level_p = self._with_params(level)
                info = level_p.agg(
                    F.count(F.lit(1)).alias("nodes"),
                    F.count_if(small).alias("small"),
                    F.count_if(large).alias("frontier"),
                    F.max(F.when(large, F.col("n"))).alias("max_n"),
                ).first()
                frontier_rows = int(info["frontier"] or 0)
                rows = assigned
                if last_splits is not None:
                    splits = int(info["nodes"]) // 2
                    rows = routing.step(assigned, last_splits, ["tree"], self._value(), splits, keep_unsplit=False,
                                        listed=splits * max(self.spec.arities.values(), default=0))
                if info["small"]:
                    ended = level_p.filter(small)
                    part = rows.drop("bins").join(sized_side(spark, ended.select(*NODE_KEYS), int(info["small"])), NODE_KEYS, "left_semi")
                    waiting.append((scratch.keep(part) if frontier_rows else part, ended))
                    level = level_p.filter(~small)
                if waiting and not frontier_rows:
                    together, ended = (reduce(DataFrame.unionByName, frames) for frames in zip(*waiting, strict=True))
                    node_frames.append(scratch.keep(grow_subtrees(together, ended, imp, self.spec.arities, most_rows)))
                if not frontier_rows:
                    node_frames.append(_node_rows(level, None, imp))
                    break
                frontier = level_p.filter(large).select(
                    *NODE_KEYS, *stats, "p_min_inst", "p_min_gain", "p_ulimit"
                )
                if last_splits is not None or info["small"]:
                    moved = rows.join(
                        sized_side(spark, frontier.select(*NODE_KEYS), frontier_rows), NODE_KEYS, "left_semi"
                    )
                    stale.append(assigned)
                    chained += 1
                    if depth % self.checkpoint_interval == 0 or chained >= MAX_PERSIST_CHAIN:
                        assigned = scratch.keep(moved)
                        chained = 0
                    else:
                        assigned = moved.persist(StorageLevel.MEMORY_AND_DISK)
                if self.sparse or levels_out is not None:
                    cands = self.candidates(assigned, frontier, frontier_rows, int(info["max_n"]))
                else:
                    if bins is None:
                        stale.append(assigned)
                        bins = Bins.fit(assigned, self.spec)
                        assigned = bins.add(assigned).persist(StorageLevel.MEMORY_AND_DISK)
                    cands = binned_candidates(assigned, frontier, frontier_rows, bins, imp, scratch.keep)
                if levels_out is not None:
                    cands = cands.persist(StorageLevel.MEMORY_AND_DISK)
                    levels_out.append((depth, best_per_feature(cands).checkpoint()))
                best = scratch.keep(best_per_node(cands).withColumn("num_categories", self._num_categories()))
                if levels_out is not None:
                    cands.unpersist()
                while stale:
                    stale.pop().unpersist()
                node_frames.append(scratch.keep(_node_rows(level, best, imp)))
                last_splits = best.select(
                    *NODE_KEYS,
                    F.col("feature").alias("s_feature"), F.col("kind").alias("s_kind"),
                    F.col("threshold").alias("s_threshold"), F.col("left_categories").alias("s_left"),
                    F.col("num_categories").alias("s_num_categories"),
                )
                children = best.select(
                    "tree", (F.col("node_id") * 2).alias("node_id"),
                    *[F.col("l_" + s).alias("t_" + s) for s in imp.stat_names],
                ).unionByName(best.select(
                    "tree", (F.col("node_id") * 2 + 1).alias("node_id"),
                    *[F.col("r_" + s).alias("t_" + s) for s in imp.stat_names],
                ))
                level = _level_frame(children, imp, depth + 1)
            nodes = reduce(DataFrame.unionByName, node_frames)
            return nodes.select("tree", *NODE_COLUMNS, "num_categories").checkpoint()
        finally:
            for frame in stale:
                frame.unpersist()
            assigned.unpersist()
            scratch.close()


def fit_trees(points: DataFrame, spec: FeatureSpec, params: TreeParams, sparse: bool = False,
              tree_params: DataFrame | None = None, tree_params_rows: int = 0,
              max_depth: int | None = None, even: bool = False) -> DataFrame:
    """Grow one tree per distinct ``tree`` key of ``points``; see ``TreeGrower``."""
    return TreeGrower(spec, params, sparse, tree_params=tree_params, tree_params_rows=tree_params_rows,
                      max_depth=max_depth, even=even).fit(points)
