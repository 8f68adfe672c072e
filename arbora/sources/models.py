"""Stored tree models: import with completeness checks, model store, export.

A stored model is a node table (one row per node; node i has children 2i
and 2i+1).  Import drops exact copies, checks each model is a complete binary
tree with usable splits and predictions, writes valid models to the model
store and invalid ones to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.nodes import node_depth
from arbora.session import new_store_path
from arbora.sources.tables import SCHEMAS, read_table

MODEL_COLUMNS = [f.name for f in SCHEMAS["tree_models"].fields]


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """Node rows with exact copies removed (same model_id, node_id)."""
    return nodes.dropDuplicates(["model_id", "node_id"])


def model_report(nodes: DataFrame) -> DataFrame:
    """Per model: task, status, nodes, leaves, depth, missing_nodes.

    Valid iff node 1 exists, every other node's parent exists and is
    internal, every internal node has both children, a feature, a kind and a
    threshold (continuous) or non-empty left categories with num_categories
    (categorical), and every leaf has a prediction.
    """
    n = distinct_nodes(nodes)
    parents = n.select(
        "model_id", F.col("node_id").alias("parent_id"), F.col("is_leaf").alias("parent_is_leaf")
    )
    orphan = (
        n.filter(F.col("node_id") != 1)
        .withColumn("parent_id", F.shiftright("node_id", 1))
        .join(parents, ["model_id", "parent_id"], "left")
        .filter(F.col("parent_is_leaf").isNull() | F.col("parent_is_leaf"))
        .groupBy("model_id").agg(F.count(F.lit(1)).alias("orphans"))
    )
    children = n.filter(~F.col("is_leaf")).select(
        "model_id", F.explode(F.array(F.col("node_id") * 2, F.col("node_id") * 2 + 1)).alias("node_id")
    )
    missing = (
        children.join(n.select("model_id", "node_id"), ["model_id", "node_id"], "left_anti")
        .groupBy("model_id").agg(F.count(F.lit(1)).alias("missing_nodes"))
    )
    split_ok = F.col("feature").isNotNull() & (
        ((F.col("kind") == "continuous") & F.col("threshold").isNotNull())
        | ((F.col("kind") == "categorical") & (F.coalesce(F.size("left_categories"), F.lit(0)) > 0)
           & F.col("num_categories").isNotNull())
    )
    bad_node = F.when(F.col("is_leaf"), F.col("prediction").isNull()).otherwise(~F.coalesce(split_ok, F.lit(False)))
    summary = n.groupBy("model_id").agg(
        F.first("task", ignorenulls=True).alias("task"),
        F.count(F.lit(1)).cast("int").alias("nodes"),
        F.count_if("is_leaf").cast("int").alias("leaves"),
        F.max(node_depth(F.col("node_id"))).cast("int").alias("depth"),
        F.max((F.col("node_id") == 1).cast("int")).alias("has_root"),
        F.count_if(bad_node).alias("bad_nodes"),
    )
    joined = summary.join(orphan, "model_id", "left").join(missing, "model_id", "left")
    valid = (
        (F.col("has_root") == 1) & (F.coalesce("orphans", F.lit(0)) == 0)
        & (F.coalesce("missing_nodes", F.lit(0)) == 0) & (F.col("bad_nodes") == 0)
    )
    return joined.select(
        "model_id", "task",
        F.when(valid, F.lit("valid")).otherwise(F.lit("invalid")).alias("status"),
        "nodes", "leaves", "depth",
        F.coalesce("missing_nodes", F.lit(0)).cast("int").alias("missing_nodes"),
    )


def valid_model_nodes(nodes: DataFrame) -> DataFrame:
    """Distinct node rows of the valid models only."""
    report = model_report(nodes).filter(F.col("status") == "valid").select("model_id")
    return distinct_nodes(nodes).join(report, "model_id", "left_semi")


def load_valid_models(spark: SparkSession, base: str) -> DataFrame:
    """Valid models' node rows from ``tree_models`` below ``base``."""
    return valid_model_nodes(read_table(spark, base, "tree_models"))


def import_tree_models(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Check the stored trees, write valid ones to the model store and invalid
    ones to quarantine, and return the per-model report."""
    store = store or new_store_path(spark, "models")
    raw = read_table(spark, base, "tree_models")
    report = model_report(raw)
    report.write.mode("overwrite").parquet(f"{store}/report")
    report = spark.read.parquet(f"{store}/report")
    nodes = distinct_nodes(raw)
    valid_ids = report.filter(F.col("status") == "valid").select("model_id")
    nodes.join(valid_ids, "model_id", "left_semi").write.mode("overwrite").parquet(f"{store}/valid")
    nodes.join(valid_ids, "model_id", "left_anti").write.mode("overwrite").parquet(f"{store}/quarantine")
    return report


def export_model_roundtrip(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write the valid models' node rows with the declared schema and read
    them back; the read-back table is the result."""
    path = f"{store or new_store_path(spark, 'export')}/tree_models"
    valid = load_valid_models(spark, base).select(*MODEL_COLUMNS)
    valid.write.mode("overwrite").parquet(path)
    return spark.read.schema(SCHEMAS["tree_models"]).parquet(path)
