"""Root-level split searches: the best split each feature offers over all rows.

These run the same candidate search as tree growth (``operators.splits``)
on a single node holding every row, so they show what the first level of a
tree chooses from.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.impurity import Impurity, label_counts_array
from arbora.operators.splits import (
    CandidateSearch,
    best_per_feature,
    best_per_node,
    sparse_value_stats,
    unordered_arity_limit,
    value_stats,
)
from arbora.plans.training import SPARSE_WIDTH, sparse_training_rows
from arbora.session import shuffle_partitions, sized_side, window_group_limit
from arbora.sources.catalog import FeatureSpec, load_feature_spec
from arbora.sources.ingest import NUM_CLASSES, clean_points
from arbora.sources.settings import validated_settings
from arbora.sources.tables import read_table


def root_candidates(rows: DataFrame, spec: FeatureSpec, impurity: Impurity, features: list[int] | None = None,
                    ulimit: int = 0, sparse: bool = False) -> DataFrame:
    """All valid root candidates of rows (y, features) or (y, indices, values)."""
    spark = rows.sparkSession
    vec = ["indices", "values"] if sparse else ["features"]
    pts = rows.select(F.lit(0).cast("long").alias("tree"), F.lit(1).cast("long").alias("node_id"), "y", *vec)
    totals = pts.groupBy("tree", "node_id").agg(*impurity.aggregations("y", prefix="t_")).select(
        "*", F.lit(1).alias("p_min_inst"), F.lit(0.0).alias("p_min_gain"), F.lit(ulimit).alias("p_ulimit")
    )
    vs = sparse_value_stats(pts, impurity) if sparse else value_stats(pts, impurity)
    if features is not None:
        vs = vs.filter(F.col("feature").isin(features))
    search = CandidateSearch(impurity, {f: a for f, a in spec.arities.items() if features is None or f in features})
    # The root holds every row: past the window limit its running sums are
    # spread over range slices instead of one window task per feature.
    totals = totals.persist(StorageLevel.MEMORY_AND_DISK)
    n = totals.select(impurity.count("t_").alias("n")).first()
    ranged = n is not None and n["n"] is not None and n["n"] > window_group_limit(spark)
    width = len(features) if features is not None else spec.num_features
    return search.candidates(vs, totals, 1, lambda df, k: sized_side(spark, df, k), ranged=ranged,
                             num_partitions=shuffle_partitions(spark), group_rows=width)


def _feature_rows(spark: SparkSession, features: list[int]) -> DataFrame:
    return spark.createDataFrame([(f,) for f in features], "feature int")


def _classification(spark, base):
    spec = load_feature_spec(spark, base)
    rows = clean_points(spark, base, spec).select(F.col("label").cast("int").alias("y"), "features")
    return spec, rows


def _regression(spark, base):
    spec = load_feature_spec(spark, base)
    rows = clean_points(spark, base, spec).filter(F.col("target").isNotNull() & ~F.isnan("target")).select(
        F.col("target").alias("y"), "features"
    )
    return spec, rows


def _best_continuous_classification(spark, base, name: str) -> DataFrame:
    spec, rows = _classification(spark, base)
    imp = Impurity(name, NUM_CLASSES)
    best = best_per_feature(root_candidates(rows, spec, imp, spec.continuous))
    return _feature_rows(spark, spec.continuous).join(best, "feature", "left").select(
        "feature", "threshold", F.coalesce("gain", F.lit(0.0)).alias("gain"),
        imp.count("l_").cast("long").alias("n_left"), imp.count("r_").cast("long").alias("n_right"),
        F.when(F.col("gain").isNotNull(), label_counts_array(imp, "l_")).alias("left_counts"),
    )


def best_split_continuous_gini(spark: SparkSession, base: str) -> DataFrame:
    """Exact best Gini threshold of every continuous feature at the root."""
    return _best_continuous_classification(spark, base, "gini")


def best_split_continuous_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Exact best entropy threshold of every continuous feature at the root."""
    return _best_continuous_classification(spark, base, "entropy")


def best_split_continuous_variance(spark: SparkSession, base: str) -> DataFrame:
    """Exact threshold of every continuous feature that most reduces target variance."""
    spec, rows = _regression(spark, base)
    imp = Impurity("variance")
    best = best_per_feature(root_candidates(rows, spec, imp, spec.continuous))
    return _feature_rows(spark, spec.continuous).join(best, "feature", "left").select(
        "feature", "threshold", F.coalesce("gain", F.lit(0.0)).alias("gain"),
        F.col("l_n").cast("long").alias("n_left"), F.col("r_n").cast("long").alias("n_right"),
        (F.col("l_s") / F.col("l_n")).alias("left_mean"), (F.col("r_s") / F.col("r_n")).alias("right_mean"),
    )


def _categorical_output(spark, spec, best, imp, features, with_mask=False) -> DataFrame:
    cols = ["feature"] + (["mask"] if with_mask else []) + ["left_categories"]
    return _feature_rows(spark, features).join(best, "feature", "left").select(
        *cols, F.coalesce("gain", F.lit(0.0)).alias("gain"),
        imp.count("l_").cast("long").alias("n_left"), imp.count("r_").cast("long").alias("n_right"),
    )


def best_split_ordered_multiclass(spark: SparkSession, base: str) -> DataFrame:
    """Best ordered (prefix) split of every categorical feature, categories
    sorted by their Gini impurity, whatever the arity."""
    spec, rows = _classification(spark, base)
    imp = Impurity("gini", NUM_CLASSES)
    best = best_per_feature(root_candidates(rows, spec, imp, spec.categorical, ulimit=0))
    return _categorical_output(spark, spec, best, imp, spec.categorical)


def best_split_ordered_regression(spark: SparkSession, base: str) -> DataFrame:
    """Best prefix split of every categorical feature for the target,
    categories sorted by mean target."""
    spec, rows = _regression(spark, base)
    imp = Impurity("variance")
    best = best_per_feature(root_candidates(rows, spec, imp, spec.categorical))
    return _categorical_output(spark, spec, best, imp, spec.categorical)


def best_split_unordered(spark: SparkSession, base: str, max_arity: int = 5) -> DataFrame:
    """Best subset split of every categorical feature of arity <= ``max_arity``."""
    spec, rows = _classification(spark, base)
    imp = Impurity("gini", NUM_CLASSES)
    small = [f for f in spec.categorical if spec.arities[f] <= max_arity]
    best = best_per_feature(root_candidates(rows, spec, imp, small, ulimit=max_arity))
    return _categorical_output(spark, spec, best, imp, small, with_mask=True)


def best_split_sparse_gini(spark: SparkSession, base: str) -> DataFrame:
    """Best root split over all sparse positions for the binary label."""
    rows = sparse_training_rows(spark, base).select(F.col("label").cast("int").alias("y"), "indices", "values")
    imp = Impurity("gini", 2)
    best = best_per_node(root_candidates(rows, FeatureSpec(SPARSE_WIDTH, {}), imp, sparse=True))
    one = spark.range(1).select(F.lit(1).cast("long").alias("node_id"))
    return one.join(best, "node_id", "left").select(
        "feature", "threshold", F.coalesce("gain", F.lit(0.0)).alias("gain"),
        imp.count("l_").cast("long").alias("n_left"), imp.count("r_").cast("long").alias("n_right"),
    )


# What category_subsets returns, in plain SQL over the feature catalog.
CATEGORY_SUBSETS_SQL = """
SELECT feature,
       CAST(mask AS INTEGER) AS mask,
       list_filter(range(arity), lambda j: (mask >> j) & 1 = 1) AS left_categories,
       list_filter(range(arity), lambda j: (mask >> j) & 1 = 0) AS right_categories
FROM (
    SELECT feature, arity, unnest(range(1, 1 << (arity - 1))) AS mask
    FROM feature_catalog
    WHERE kind = 'categorical' AND arity BETWEEN 2 AND 5
)
"""


def category_subsets(spark: SparkSession, base: str, max_arity: int = 5) -> DataFrame:
    """Every left set the subset search tries for categorical features of
    arity <= ``max_arity``: masks 1..2^(K-1)-1, bit j = category j left."""
    cat = read_table(spark, base, "feature_catalog").filter(
        (F.col("kind") == "categorical") & (F.col("arity") <= max_arity) & (F.col("arity") >= 2)
    )
    masks = cat.select("feature", "arity", F.explode(F.expr("sequence(1, shiftleft(1, arity - 1) - 1)")).alias("mask"))
    every = F.sequence(F.lit(0), F.col("arity") - 1)
    left = F.filter(every, lambda j: F.call_function("shiftright", F.col("mask"), j).bitwiseAND(1) == 1)
    right = F.filter(every, lambda j: F.call_function("shiftright", F.col("mask"), j).bitwiseAND(1) == 0)
    return masks.select("feature", F.col("mask").cast("int").alias("mask"), left.alias("left_categories"),
                        right.alias("right_categories"))


def split_kinds(spark: SparkSession, base: str, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Split search kind and candidate count per (valid setting, feature)."""
    settings = validated_settings(read_table(spark, base, "fit_settings")).filter("valid")
    spec = load_feature_spec(spark, base)
    # The feature catalog is metadata: one literal entry per vector position.
    features = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(spec.arities.get(f)).cast("int").alias("arity"))
        for f in range(spec.num_features)
    ])
    grid = settings.select("setting_id", "task", "max_bins", F.explode(features).alias("f")).select(
        "setting_id", "task", "max_bins", "f.feature", "f.arity"
    )
    limit = F.floor(F.log2(F.floor(F.col("max_bins") / 2) + 1) + 1)
    unordered = (F.col("task") == "classification") & F.lit(num_classes > 2) & (F.col("arity") > 1) & (
        F.col("arity") <= limit)
    kind = F.when(F.col("arity").isNull(), F.lit("continuous")).when(unordered, F.lit("unordered")).otherwise(
        F.lit("ordered"))
    cands = (
        F.when(F.col("arity").isNull(), F.lit(None).cast("long"))
        .when(unordered, F.expr("shiftleft(1L, arity - 1) - 1"))
        .otherwise((F.col("arity") - 1).cast("long"))
    )
    return grid.select("setting_id", "feature", kind.alias("split_kind"), cands.alias("candidates"))


__all__ = [
    "best_split_continuous_gini", "best_split_continuous_entropy", "best_split_continuous_variance",
    "best_split_ordered_multiclass", "best_split_ordered_regression", "best_split_unordered",
    "best_split_sparse_gini", "category_subsets", "split_kinds", "root_candidates", "unordered_arity_limit",
]
