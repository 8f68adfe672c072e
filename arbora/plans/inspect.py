"""Inspection of stored trees as queries over their node tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.functions.nodes import ancestors, is_left, node_depth, parent, shift_right
from arbora.sources.models import load_valid_models


def categorical_sides(nodes: DataFrame) -> DataFrame:
    """Left / right categories and the unknown-value side of categorical splits."""
    cat = nodes.filter(~F.col("is_leaf") & (F.col("kind") == "categorical"))
    left = F.array_sort(F.array_distinct("left_categories"))
    every = F.sequence(F.lit(0), F.col("num_categories") - 1)
    return cat.select(
        "model_id", "node_id", "feature",
        left.alias("left"),
        F.array_sort(F.array_except(every, left)).alias("right"),
        (F.size(left) > F.floor(F.col("num_categories") / 2)).alias("unknown_left"),
    )


def split_categories(spark: SparkSession, base: str) -> DataFrame:
    """Left and right categories of every categorical split of the valid trees."""
    return categorical_sides(load_valid_models(spark, base))


def node_paths(spark: SparkSession, base: str) -> DataFrame:
    """Parent, depth, side and ancestor list of every node of the valid trees."""
    nodes = load_valid_models(spark, base)
    nid = F.col("node_id")
    return nodes.select(
        "model_id", "node_id", parent(nid).alias("parent_id"), node_depth(nid).alias("depth"),
        is_left(nid).alias("is_left"), ancestors(nid).alias("ancestors"),
    )


def tree_summary(spark: SparkSession, base: str) -> DataFrame:
    """Depth, size, leaves, greatest split feature and features used per valid tree."""
    nodes = load_valid_models(spark, base)
    split_feature = F.when(~F.col("is_leaf"), F.col("feature"))
    return nodes.groupBy("model_id").agg(
        F.max(node_depth(F.col("node_id"))).alias("depth"),
        F.count(F.lit(1)).cast("int").alias("nodes"),
        F.count_if("is_leaf").cast("int").alias("leaves"),
        F.max(split_feature).alias("max_feature"),
        F.array_sort(F.collect_set(split_feature)).alias("features_used"),
    )


def path_rules(nodes: DataFrame) -> DataFrame:
    """For every leaf of the trees, one row per step of its root path: the
    ancestor's split, the side taken and the categories that side holds."""
    leaves = nodes.filter(F.col("is_leaf") & (F.col("node_id") > 1)).select(
        "model_id", F.col("node_id").alias("leaf_id")
    )
    depth = node_depth(F.col("leaf_id"))
    steps = leaves.select(
        "model_id", "leaf_id", F.explode(F.sequence(F.lit(0), depth - 1)).alias("step")
    ).select(
        "model_id", "leaf_id", F.col("step").cast("int").alias("step"),
        shift_right(F.col("leaf_id"), depth - F.col("step")).alias("node_id"),
        (shift_right(F.col("leaf_id"), depth - F.col("step") - 1) % 2 == 0).alias("goes_left"),
    )
    splits = nodes.filter(~F.col("is_leaf")).select(
        "model_id", "node_id", "feature", "kind", "threshold",
        F.array_sort(F.array_distinct("left_categories")).alias("_left"), "num_categories",
    )
    every = F.sequence(F.lit(0), F.col("num_categories") - 1)
    cats = F.when(F.col("kind") == "categorical", F.when(
        F.col("goes_left"), F.col("_left")).otherwise(F.array_sort(F.array_except(every, F.col("_left")))))
    return steps.join(splits, ["model_id", "node_id"]).select(
        "model_id", "leaf_id", "step", "node_id", "feature", "goes_left",
        F.when(F.col("kind") == "continuous", F.col("threshold")).alias("threshold"),
        cats.alias("categories"),
    )


def tree_rules(spark: SparkSession, base: str) -> DataFrame:
    """The rules of every leaf of the valid trees."""
    return path_rules(load_valid_models(spark, base))


def leaf_regions(nodes: DataFrame) -> DataFrame:
    """What each leaf takes, per feature tested on its path: values above ``lower``
    and up to ``upper``, or ``categories``.

    A bound that the path does not set is null; NaN counts as above every number.
    A path has few steps, so the categories that pass all its tests are met in one row.
    """
    steps = path_rules(nodes)
    tests = F.collect_list("categories")
    common = F.aggregate(F.slice(tests, 2, 64), F.get(tests, 0), lambda held, more: F.array_intersect(held, more))
    return steps.groupBy("model_id", "leaf_id", "feature").agg(
        F.max(F.when(~F.col("goes_left"), F.col("threshold"))).alias("lower"),
        F.min(F.when(F.col("goes_left"), F.col("threshold"))).alias("upper"),
        F.array_sort(common).alias("categories"),
    )


def split_feature_usage(spark: SparkSession, base: str) -> DataFrame:
    """Splits and total recorded gain per (valid tree, feature), with the
    feature's share of the tree's total gain."""
    nodes = load_valid_models(spark, base).filter(~F.col("is_leaf"))
    per = nodes.groupBy("model_id", "feature").agg(
        F.count(F.lit(1)).cast("int").alias("splits"),
        F.sum(F.coalesce("gain", F.lit(0.0))).alias("total_gain"),
    )
    totals = per.groupBy("model_id").agg(F.sum("total_gain").alias("_all"))
    return per.join(totals, "model_id").select(
        "model_id", "feature", "splits", "total_gain",
        F.when(F.col("_all") != 0, F.col("total_gain") / F.col("_all")).alias("share"),
    )


def leaf_contributions(nodes: DataFrame, leaf_counts: DataFrame) -> DataFrame:
    """How much each feature on a leaf's path raises or lowers the share of each class.

    ``leaf_counts`` holds the training rows of each leaf per class.  Each step of the
    path changes the share, and the change belongs to the feature that the step
    tests.  Nodes without training rows keep their parent's share.  Returns
    ``model_id, leaf_id, prediction, feature, contribution``.
    """
    leaves = nodes.filter("is_leaf").select("model_id", "node_id").join(leaf_counts.dropDuplicates(["model_id", "node_id"]), ["model_id", "node_id"])
    path = F.concat(ancestors(F.col("node_id")), F.array("node_id"))
    below = leaves.select("model_id", F.explode(path).alias("node_id"), "class_counts")
    counts = below.select("model_id", "node_id", F.posexplode("class_counts").alias("class", "count")).groupBy("model_id", "node_id", "class").agg(F.sum("count").alias("count"))
    total = F.sum("count").over(Window.partitionBy("model_id", "node_id"))
    shares = counts.withColumn("total", total).select("model_id", "node_id", "class", F.when(F.col("total") > 0, F.col("count") / F.col("total")).alias("share"))
    before = shares.select("model_id", F.col("node_id").alias("parent_id"), "class", F.coalesce("share", F.lit(0.0)).alias("before"))
    tested = nodes.filter(~F.col("is_leaf")).select("model_id", F.col("node_id").alias("parent_id"), "feature")
    steps = shares.filter("node_id > 1").withColumn("parent_id", F.shiftright("node_id", 1)).join(before, ["model_id", "parent_id", "class"])
    steps = steps.join(tested, ["model_id", "parent_id"]).select("model_id", "node_id", "class", "feature", F.coalesce(F.col("share") - F.col("before"), F.lit(0.0)).alias("change"))
    paths = nodes.filter("is_leaf").select("model_id", F.col("node_id").alias("leaf_id"), F.explode(path).alias("node_id"))
    return paths.join(steps, ["model_id", "node_id"]).groupBy("model_id", "leaf_id", F.col("class").cast("double").alias("prediction"), "feature").agg(
        F.round(F.sum("change"), 12).alias("contribution")
    )
