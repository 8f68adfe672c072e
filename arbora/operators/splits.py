"""Exact split search as one aggregation and one window pass per level.

Every distinct value of a continuous feature is a candidate threshold (no
binning).  Rows are exploded to (tree, node, feature, value) and label
statistics aggregated per distinct value, with partial aggregation before the
shuffle.  A single window partitioned by (tree, node, feature) then serves all
three split kinds:

* continuous: ordered by value, running sums give the left side of every
  threshold ``value <= t``; NaN sorts last and always goes right; the largest
  non-NaN value is not a candidate;
* ordered categorical: ordered by the category's centroid (its own impurity,
  or mean target for regression) then category, the first k categories form
  the left set for k = 1..present-1;
* unordered categorical: the group's category statistics are collected once
  (at most the declared arity of rows) and every mask 1..2^(K-1)-1 sums the
  categories whose bit is set; the top category is always right.

Rows of sparse vectors only carry non-zero entries.  The implicit zeros of a
(node, feature) are the node totals minus the group's sum, folded into the
same window: thresholds above zero include them on the left, and the
threshold 0.0 itself is emitted from the smallest positive value's row.
Dense rows have no implicit zeros, so both layouts share the plan.

Candidates of all kinds come out of one ``inline`` with a common schema:
tree, node_id, feature, kind, threshold, left_categories, mask, tie, l_<stat>.
Choosing the best split is one ``max_by`` with a deterministic order: highest
gain rounded to the impurity's decimals, then the lower feature, then the
lower threshold / mask / shorter prefix.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbora.functions.impurity import Impurity
from arbora.functions.vectors import zero_normalized
from arbora.operators.prefix import running_sums

NODE_KEYS = ["tree", "node_id"]
GROUP_KEYS = ["tree", "node_id", "feature"]


def unordered_arity_limit(max_bins: int) -> int:
    """Largest arity searched over all subsets: floor(log2(maxBins div 2 + 1) + 1)."""
    return int(math.floor(math.log2(max_bins // 2 + 1) + 1))


def split_kind(arity: int | None, impurity: Impurity, max_bins: int) -> str:
    """``continuous``, ``unordered`` or ``ordered`` for one feature."""
    if arity is None:
        return "continuous"
    if impurity.is_classification and impurity.num_classes > 2 and 1 < arity <= unordered_arity_limit(max_bins):
        return "unordered"
    return "ordered"


# -- value statistics ------------------------------------------------------

def value_stats(rows: DataFrame, impurity: Impurity) -> DataFrame:
    """(tree, node_id, feature, value, stats) from dense rows
    (tree, node_id, y, features ARRAY<DOUBLE>).  -0.0 is folded into 0.0."""
    long = rows.select(*NODE_KEYS, "y", F.posexplode("features").alias("feature", "value"))
    long = long.select(
        *NODE_KEYS, "y", F.col("feature").cast("int").alias("feature"),
        zero_normalized(F.col("value")).alias("value"),
    )
    return long.groupBy(*GROUP_KEYS, "value").agg(*impurity.aggregations("y"))


def sparse_value_stats(rows: DataFrame, impurity: Impurity) -> DataFrame:
    """Statistics of the non-zero stored entries of sparse rows
    (tree, node_id, y, indices, values); zeros are implicit."""
    long = rows.select(
        *NODE_KEYS, "y", F.posexplode("indices").alias("_pos", "feature"), "values"
    ).select(*NODE_KEYS, "y", "feature", F.get(F.col("values"), F.col("_pos")).alias("value"))
    long = long.filter(F.col("value") != 0.0)
    return long.groupBy(*GROUP_KEYS, "value").agg(*impurity.aggregations("y"))


# -- candidates ------------------------------------------------------------

def _case_features(mapping: dict[int, object], default: str) -> str:
    if not mapping:
        return default
    groups: dict[object, list[int]] = {}
    for f, v in mapping.items():
        groups.setdefault(v, []).append(f)
    whens = " ".join(
        f"WHEN feature IN ({', '.join(str(f) for f in sorted(fs))}) THEN {v}" for v, fs in groups.items()
    )
    return f"(CASE {whens} ELSE {default} END)"


class CandidateSearch:
    """Builds split candidates for one level of one or more trees."""

    def __init__(self, impurity: Impurity, arities: dict[int, int]):
        self.imp = impurity
        self.arities = arities
        self.has_categorical = bool(arities)
        self.arity_sql = _case_features(arities, "CAST(NULL AS INT)")
        multi = impurity.is_classification and impurity.num_classes > 2
        # 0 continuous, 1 ordered, 2 unordered; p_ulimit is the per-tree
        # largest arity searched over all subsets.
        if not self.has_categorical:
            self.kind_code = "0"
        elif multi:
            self.kind_code = "(CASE WHEN arity IS NULL THEN 0 WHEN arity > 1 AND arity <= p_ulimit THEN 2 ELSE 1 END)"
        else:
            self.kind_code = "(CASE WHEN arity IS NULL THEN 0 ELSE 1 END)"

    # SQL fragments -----------------------------------------------------
    def _is_double(self, s: str) -> bool:
        return not self.imp.is_classification and s != "n"

    def _zero(self, s: str) -> str:
        return "0D" if self._is_double(s) else "0L"

    def _struct(self, kind: str, threshold: str, left: str, mask: str, tie: str, lefts: dict[str, str]) -> str:
        fields = [
            f"'kind', '{kind}'",
            f"'threshold', CAST({threshold} AS DOUBLE)",
            f"'left_categories', CAST({left} AS ARRAY<INT>)",
            f"'mask', CAST({mask} AS INT)",
            f"'tie', CAST({tie} AS DOUBLE)",
        ] + [
            f"'l_{s}', CAST({lefts[s]} AS {'DOUBLE' if self._is_double(s) else 'BIGINT'})"
            for s in self.imp.stat_names
        ]
        return "named_struct(" + ", ".join(fields) + ")"

    def candidate_array_sql(self) -> str:
        stats = self.imp.stat_names
        zero = {s: f"(t_{s} - g_{s})" for s in stats}
        nz = "(" + " + ".join(zero[s] for s in stats) + ")" if self.imp.is_classification else zero["n"]
        vmax_all = f"greatest(vmax, CASE WHEN {nz} > 0 THEN 0D END)"
        main = self._struct(
            "continuous", "value", "NULL", "NULL", "value",
            {s: f"l_{s} + CASE WHEN value > 0 THEN {zero[s]} ELSE {self._zero(s)} END" for s in stats},
        )
        at_zero = self._struct("continuous", "0D", "NULL", "NULL", "0D",
                               {s: f"l_{s} - {s} + {zero[s]}" for s in stats})
        continuous = (
            f"concat(CASE WHEN value < {vmax_all} THEN array({main}) ELSE array() END, "
            f"CASE WHEN {nz} > 0 AND value = minpos THEN array({at_zero}) ELSE array() END)"
        )
        if not self.has_categorical:
            return continuous
        ordered = self._struct("categorical", "NULL", "array_sort(catlist)", "NULL", "k", {s: f"l_{s}" for s in stats})
        bit = "(shiftright(m, x.cat) & 1) = 1"
        unordered = self._struct(
            "categorical", "NULL", "filter(sequence(0, arity - 1), j -> (shiftright(m, j) & 1) = 1)", "m", "m",
            {s: f"aggregate(allcats, {self._zero(s)}, (acc, x) -> acc + CASE WHEN {bit} THEN x.{s} "
                f"ELSE {self._zero(s)} END)" for s in stats},
        )
        return (
            f"CASE WHEN kc = 0 THEN {continuous} "
            f"WHEN kc = 1 THEN (CASE WHEN k < present THEN array({ordered}) ELSE array() END) "
            f"ELSE (CASE WHEN k = 1 THEN transform(sequence(1, shiftleft(1, arity - 1) - 1), m -> {unordered}) "
            f"ELSE array() END) END"
        )

    # plans -------------------------------------------------------------
    def _windowed(self, v: DataFrame) -> DataFrame:
        stats = self.imp.stat_names
        order = Window.partitionBy(*GROUP_KEYS).orderBy("okey", "okey2")
        run = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        grp = Window.partitionBy(*GROUP_KEYS)
        cols = [
            *[F.sum(s).over(run).alias("l_" + s) for s in stats],
            *[F.sum(s).over(grp).alias("g_" + s) for s in stats],
            F.max(F.expr("CASE WHEN kc = 0 AND NOT isnan(value) THEN value END")).over(grp).alias("vmax"),
            F.min(F.expr("CASE WHEN kc = 0 AND value > 0 AND NOT isnan(value) THEN value END")).over(grp)
            .alias("minpos"),
        ]
        if self.has_categorical:
            cat_struct = "named_struct('cat', CAST(value AS INT), " + ", ".join(f"'{s}', {s}" for s in stats) + ")"
            cols += [
                F.row_number().over(order).alias("k"),
                F.count(F.lit(1)).over(grp).alias("present"),
                F.collect_list(F.expr("CASE WHEN kc = 1 THEN CAST(value AS INT) END")).over(run).alias("catlist"),
                F.collect_list(F.expr(f"CASE WHEN kc = 2 THEN {cat_struct} END")).over(grp).alias("allcats"),
            ]
        return v.select("*", *cols)

    def _ranged(self, v: DataFrame, num_partitions: int, group_rows: int, sized, allcats_type) -> DataFrame:
        """Continuous features of huge nodes: range-partitioned prefix sums."""
        stats = self.imp.stat_names
        cum = running_sums(v, GROUP_KEYS, "value", stats, "l_", ranged=True, num_partitions=num_partitions)
        per_group = v.groupBy(*GROUP_KEYS).agg(
            *[F.sum(s).alias("g_" + s) for s in stats],
            F.max(F.expr("CASE WHEN NOT isnan(value) THEN value END")).alias("vmax"),
            F.min(F.expr("CASE WHEN value > 0 AND NOT isnan(value) THEN value END")).alias("minpos"),
        )
        out = cum.join(sized(per_group, group_rows), GROUP_KEYS)
        if self.has_categorical:
            out = out.select(
                "*", F.lit(None).cast("int").alias("k"), F.lit(None).cast("long").alias("present"),
                F.lit(None).cast("array<int>").alias("catlist"), F.lit(None).cast(allcats_type).alias("allcats"),
            )
        return out

    def candidates(self, vs: DataFrame, totals: DataFrame, totals_rows: int, sized,
                   ranged: bool = False, num_partitions: int = 200, group_rows: int | None = None) -> DataFrame:
        """All valid candidates with their gain.

        ``vs`` holds value statistics, ``totals`` the node statistics
        (tree, node_id, t_<stat>...) of at most ``totals_rows`` nodes with the
        tree's parameters ``p_min_inst``, ``p_min_gain`` and ``p_ulimit``.
        """
        stats = self.imp.stat_names
        v = vs.join(sized(totals, totals_rows), NODE_KEYS)
        if self.has_categorical:
            v = v.withColumn("arity", F.expr(self.arity_sql))
        v = v.withColumn("kc", F.expr(self.kind_code))
        v = v.withColumn("okey", F.expr(f"CASE WHEN kc = 1 THEN {self.imp.centroid_sql()} ELSE value END"))
        v = v.withColumn("okey2", F.expr("CASE WHEN kc = 1 THEN value ELSE 0D END"))
        if ranged:
            v = v.persist(StorageLevel.MEMORY_AND_DISK)
            if self.has_categorical:
                cat = self._windowed(v.filter("kc <> 0"))
                cont = self._ranged(v.filter("kc = 0"), num_partitions, group_rows or totals_rows, sized,
                                    cat.schema["allcats"].dataType)
                windowed = cont.unionByName(cat)
            else:
                windowed = self._ranged(v, num_partitions, group_rows or totals_rows, sized, None)
        else:
            # Explicit partition count: the window stage is CPU-heavy per row,
            # so it keeps the configured parallelism instead of being merged.
            windowed = self._windowed(v.repartition(num_partitions, *GROUP_KEYS))
        keep = [*GROUP_KEYS, *["t_" + s for s in stats], "p_min_inst", "p_min_gain"]
        cands = windowed.select(*keep, F.inline(F.expr(self.candidate_array_sql())))
        cands = cands.select("*", *[F.expr(f"t_{s} - l_{s}").alias("r_" + s) for s in stats])
        valid = f"{self.imp.count_sql('l_')} >= p_min_inst AND {self.imp.count_sql('r_')} >= p_min_inst"
        return (
            cands.filter(valid)
            .withColumn("gain", self.imp.gain("t_", "l_", "r_"))
            .withColumn("rgain", F.round(F.col("gain"), self.imp.decimals))
        )


# -- choosing --------------------------------------------------------------

def _payload(cands: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in cands.columns if c not in keys and not c.startswith(("t_", "p_"))]


def best_per_feature(cands: DataFrame) -> DataFrame:
    """Best candidate per (tree, node, feature) with rounded gain above the
    tree's ``p_min_gain``; ties go to the lower threshold / mask / prefix."""
    return (
        cands.filter(F.col("rgain") > F.col("p_min_gain"))
        .groupBy(*GROUP_KEYS)
        .agg(F.max_by(F.struct(*_payload(cands, GROUP_KEYS)), F.struct(F.col("rgain"), -F.col("tie"))).alias("_b"))
        .select(*GROUP_KEYS, "_b.*")
    )


def best_per_node(cands: DataFrame) -> DataFrame:
    """Best split per (tree, node): highest rounded gain above the tree's
    ``p_min_gain``, then lower feature, then lower tie key."""
    order = F.struct(F.col("rgain"), -F.col("feature"), -F.col("tie"))
    return (
        cands.filter(F.col("rgain") > F.col("p_min_gain"))
        .groupBy(*NODE_KEYS)
        .agg(F.max_by(F.struct(*_payload(cands, NODE_KEYS)), order).alias("_b"))
        .select(*NODE_KEYS, "_b.*")
    )
