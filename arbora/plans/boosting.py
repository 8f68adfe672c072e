"""Gradient boosting for squared error: small exact trees, each fitted to what the earlier ones left over."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.impurity import Impurity
from arbora.plans.grow import NODE_COLUMNS, TreeParams, fit_trees
from arbora.plans.scoring import ModelSet
from arbora.plans.training import stored_points
from arbora.plans.upkeep import later_than_training
from arbora.session import Scratch, new_store_path
from arbora.sources.catalog import FeatureSpec, load_feature_spec

REPORT = "round int, nodes int, train_rmse double, later_rmse double"


def boost(rows: DataFrame, spec: FeatureSpec, path: str, *, rounds: int = 10, rate: float = 0.3, max_depth: int = 3, min_instances: int = 20) -> DataFrame:
    """Fit ``rounds`` trees to ``rows (target, later, features)`` and report the errors after each.

    Rows that are ``later`` only measure.  The trees go below ``path`` as one node
    table with their ``round``; the model predicts the training rows' mean target
    plus ``rate`` times the sum of its trees, and round 0 is a leaf with that mean.
    Every round writes the rows with their new predictions and drops the last ones.
    """
    spark, params = rows.sparkSession, TreeParams(Impurity("variance"), max_depth=max_depth, min_instances=min_instances)
    mean, n = rows.where(~F.col("later")).agg(F.avg("target"), F.count("*")).first()
    if not n:
        return spark.createDataFrame([], REPORT)
    kept = Scratch(spark, "boosting")
    current = kept.keep(rows.select("target", "later", "features", F.lit(mean).alias("current")))
    alone = rows.where(~F.col("later")).select(F.lit(0).alias("tree"), F.col("target").alias("y"), "features")
    whole = fit_trees(alone, spec, TreeParams(params.impurity, max_depth=0))
    whole.select(*NODE_COLUMNS, "num_categories").write.mode("overwrite").parquet(f"{path}/round=0")
    report = []
    for number in range(rounds + 1):
        nodes = 0
        if number:
            left = current.where(~F.col("later")).select(F.lit(0).alias("tree"), (F.col("target") - F.col("current")).alias("y"), "features")
            fit_trees(left, spec, params).select(*NODE_COLUMNS, "num_categories").write.mode("overwrite").parquet(f"{path}/round={number}")
            tree = ModelSet(spark.read.parquet(f"{path}/round={number}").withColumn("model_id", F.lit(0)).withColumn("task", F.lit("regression")))
            walked = tree.walk(current.withColumn("model_id", F.lit(0)))
            following = Scratch(spark, "boosting")
            current = following.keep(walked.select("target", "later", "features", (F.col("current") + rate * F.col("prediction")).alias("current")))
            kept.close()
            kept, nodes = following, tree.node_rows
        square = (F.col("target") - F.col("current")) ** 2
        errors = [F.sqrt(F.avg(F.when(F.col("later") == later, square))) for later in (False, True)]
        report.append((number, nodes, *current.agg(*errors).first()))
    kept.close()
    return spark.createDataFrame(report, REPORT)


def fit_boosted_regressor(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Boost ten small trees on earlier observations, save them as one model and measure each round on later ones."""
    spec = load_feature_spec(spark, base)
    points = stored_points(spark, base, spec, store).where(F.col("target").isNotNull() & ~F.isnan("target") & (F.abs("target") < float("inf")))
    path = f"{store.rstrip('/')}/boosted-trees" if store else new_store_path(spark, "boosted-trees")
    return boost(points.select("target", later_than_training("observed_at").alias("later"), "features"), spec, path)
