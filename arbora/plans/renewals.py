"""Renewal trees: predict open renewals and describe customer segments.

Training points are the clean labeled points whose renewal is settled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.plans.estimators import ExactTreeClassifier
from arbora.plans.inspect import leaf_regions
from arbora.plans.training import fit_classifier_binary_ordered, write_table
from arbora.session import new_store_path
from arbora.sources.catalog import load_feature_spec
from arbora.sources.ingest import clean_points
from arbora.sources.tables import read_table

TEXTS = ["town", "offer"]


def renewal_points(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Clean points with their renewal, written once: ``row_id, points, renewed, town, offer``; exact copies count once."""
    renewals = read_table(spark, base, "renewals").distinct()
    points = clean_points(spark, base).select("row_id", F.col("features").alias("points")).join(renewals, "row_id")
    return write_table(points, spark, "renewal-points", store)


def fit_with_texts(settled: DataFrame, arities: dict[int, int], width: int, max_depth: int = 10) -> PipelineModel:
    """Fit a renewal tree in which each text column is one more categorical feature after the ``width`` others.

    A text's category is its place among the training texts in alphabetic order.
    A text that training never saw becomes a value outside all categories.
    """
    indexed = [f"{c}_index" for c in TEXTS]
    indexer = StringIndexer(inputCols=TEXTS, outputCols=indexed, stringOrderType="alphabetAsc", handleInvalid="keep").fit(settled)
    joined = SQLTransformer(statement=f"SELECT *, concat(points, array({', '.join(indexed)})) AS features FROM __THIS__")
    texts = {width + i: len(labels) for i, labels in enumerate(indexer.labelsArray)}
    tree = ExactTreeClassifier(labelCol="renewed", maxDepth=max_depth, categoricalFeatures=arities | texts)
    return Pipeline(stages=[indexer, joined, tree]).fit(settled)


def saved_renewal_model(spark: SparkSession, base: str, points: DataFrame, store: str | None = None) -> PipelineModel:
    """Learn from the settled ones of ``points``, save the model with its texts and return it read back."""
    spec = load_feature_spec(spark, base)
    path = f"{store.rstrip('/')}/renewal-model" if store else new_store_path(spark, "renewal-model")
    fit_with_texts(points.where("renewed in (0, 1)"), spec.arities, spec.num_features).write().overwrite().save(path)
    model = PipelineModel.load(path)
    model.stages[-1].setLeafCol("leaf_id")
    return model


def with_chance(model: PipelineModel, points: DataFrame) -> DataFrame:
    """Predict renewals and add the ``chance`` of one."""
    return model.transform(points).withColumn("chance", F.get(vector_to_array("probability"), F.lit(1)))


def predict_open_renewals(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Learn from settled renewals and predict every open one with the saved model."""
    points = renewal_points(spark, base, store)
    found = with_chance(saved_renewal_model(spark, base, points, store), points.where("renewed is null"))
    return found.select("row_id", "leaf_id", "prediction", F.col("chance").alias("probability"))


def recommend_renewal_offers(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Find for every open renewal the offer that gives it the best chance, its own one on ties.

    Every point is predicted once with each offer that training saw, a short list.
    """
    points = renewal_points(spark, base, store)
    model = saved_renewal_model(spark, base, points, store)
    offers = F.array(*map(F.lit, model.stages[0].labelsArray[TEXTS.index("offer")]))
    opened = points.where("renewed is null").withColumn("own", F.col("offer"))
    tried = with_chance(model, opened.withColumn("offer", F.explode(F.array_union(offers, F.array("own")))))
    own, listed = F.col("offer") == F.col("own"), F.array_contains(offers, F.col("offer"))
    order = F.when(listed, F.struct(-F.col("chance"), (~own).cast("int"), "offer"))
    return tried.groupBy("row_id", F.col("own").alias("offer")).agg(
        F.max(F.when(own, F.col("chance"))).alias("probability"), F.min_by("offer", order).alias("best_offer"), F.max(F.when(listed, F.col("chance"))).alias("best_probability"),
    )


def renewal_segments(spark: SparkSession, base: str) -> DataFrame:
    """Describe each leaf of the renewal tree by the values it takes, its size and its renewal rate."""
    nodes = fit_classifier_binary_ordered(spark, base)
    catalog = read_table(spark, base, "feature_catalog").select("feature", "name", F.col("arity").alias("num_categories"))
    regions = leaf_regions(nodes.join(catalog, "feature", "left").withColumn("model_id", F.lit(0)))
    leaves = nodes.where("is_leaf").select(F.col("node_id").alias("leaf_id"), "n", (F.get("stats", F.lit(1)) / F.col("n")).alias("renewal_rate"))
    found = regions.join(leaves, "leaf_id").join(catalog, "feature")
    return found.select("leaf_id", "feature", "name", "lower", "upper", "categories", "n", "renewal_rate")
