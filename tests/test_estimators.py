"""The estimator interface: fit on ML vectors with attribute metadata,
transform, persistence and use inside a Pipeline."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from arbora.plans.estimators import ExactTreeClassifier, ExactTreeModel, ExactTreeRegressor
from brute_tree import brute_predict, brute_tree
from sample_rows import ARITIES, sample_rows

METADATA = {
    "ml_attr": {
        "attrs": {
            "numeric": [{"idx": 0, "name": "x0"}, {"idx": 1, "name": "x1"}],
            "nominal": [{"idx": 2, "name": "c2", "num_vals": 3}, {"idx": 3, "name": "c3", "num_vals": 7}],
        },
        "num_attrs": 4,
    }
}


def _vector_frame(spark, X, y):
    data = [(i, float(v), Vectors.dense([float(a) for a in row])) for i, (row, v) in enumerate(zip(X, y))]
    df = spark.createDataFrame(data, ["id", "label", "features"])
    return df.withColumn("features", F.col("features").alias("features", metadata=METADATA))


def _node_dict(model):
    return {r["node_id"]: r.asDict() for r in model.nodes.collect()}


def test_classifier_fit_and_transform_match_brute_force(spark):
    X, y, _ = sample_rows(21)
    df = _vector_frame(spark, X, y)
    model = ExactTreeClassifier(maxDepth=4, impurity="entropy").fit(df)
    want = brute_tree(X, y, ARITIES, "entropy", num_classes=model.numClasses, max_depth=4)
    got = _node_dict(model)
    assert sorted(got) == sorted(want)
    for node_id, w in want.items():
        assert got[node_id]["is_leaf"] == w["is_leaf"]
        assert got[node_id]["feature"] == w["feature"]
    scored = {r["id"]: r for r in model.transform(df).collect()}
    assert len(scored) == len(y)
    for i, row in enumerate(X):
        leaf = brute_predict(want, row, ARITIES)
        r = scored[i]
        assert r["prediction"] == want[leaf]["prediction"]
        assert math.isclose(sum(r["probability"]), 1.0, rel_tol=1e-12)
        assert list(r["rawPrediction"]) == [float(c) for c in want[leaf]["stats"]]


def test_regressor_transform_matches_brute_force(spark):
    X, _, y = sample_rows(22)
    df = _vector_frame(spark, X, y)
    model = ExactTreeRegressor(maxDepth=3, minInstancesPerNode=3).fit(df)
    want = brute_tree(X, y, ARITIES, "variance", max_depth=3, min_instances=3)
    scored = {r["id"]: r["prediction"] for r in model.transform(df).collect()}
    for i, row in enumerate(X):
        assert math.isclose(scored[i], want[brute_predict(want, row, ARITIES)]["prediction"], rel_tol=1e-9)


def test_model_save_and_load_keep_predictions(spark):
    X, y, _ = sample_rows(23)
    df = _vector_frame(spark, X, y)
    model = ExactTreeClassifier(maxDepth=3, predictionCol="p").fit(df)
    path = os.path.join(tempfile.mkdtemp(prefix="arbora-model-"), "model")
    model.save(path)
    loaded = ExactTreeModel.load(spark, path)
    assert loaded.getPredictionCol() == "p"
    assert loaded.numClasses == model.numClasses and loaded.arities == model.arities
    a = {r["id"]: r["p"] for r in model.transform(df).collect()}
    b = {r["id"]: r["p"] for r in loaded.transform(df).collect()}
    assert a == b


def test_pipeline_with_declared_categories(spark):
    X, y, _ = sample_rows(24)
    pdf = [dict(id=i, x0=float(r[0]), x1=float(r[1]), c2=float(r[2]), c3=float(r[3]), label=float(v))
           for i, (r, v) in enumerate(zip(X, y))]
    df = spark.createDataFrame(pdf)
    assembler = VectorAssembler(inputCols=["x0", "x1", "c2", "c3"], outputCol="features", handleInvalid="keep")
    tree = ExactTreeClassifier(maxDepth=3, categoricalFeatures={2: 3, 3: 7})
    fitted = Pipeline(stages=[assembler, tree]).fit(df)
    out = fitted.transform(df)
    assert out.count() == len(y)
    want = brute_tree(X, y, ARITIES, "gini", num_classes=fitted.stages[-1].numClasses, max_depth=3)
    scored = {r["id"]: r["prediction"] for r in out.select("id", "prediction").collect()}
    for i, row in enumerate(X):
        assert scored[i] == want[brute_predict(want, row, ARITIES)]["prediction"]


def test_bad_labels_are_refused(spark):
    df = spark.createDataFrame([(0.5, Vectors.dense([1.0])), (1.0, Vectors.dense([2.0]))], ["label", "features"])
    with pytest.raises(ValueError):
        ExactTreeClassifier().fit(df)
    with pytest.raises(ValueError):
        ExactTreeRegressor(impurity="gini")


def test_two_classes_split_categories_by_their_balance(spark):
    rows = [(float(c), 1.0 if c in (0, 3) else 0.0) for c in range(4) for _ in range(5)]
    df = spark.createDataFrame([(label, Vectors.dense([c])) for c, label in rows], ["label", "features"])
    model = ExactTreeClassifier(categoricalFeatures={0: 4}).setMaxDepth(1).fit(df)
    root = _node_dict(model)[1]
    assert root["left_categories"] == [1, 2] and math.isclose(root["gain"], 0.5)


def test_categories_with_reordered_class_counts_tie(spark):
    counts = {0: (3, 0, 0, 1, 1), 1: (0, 0, 1, 1, 3), 2: (1, 3, 0, 1, 0)}
    rows = [(float(k), Vectors.dense([float(c)])) for c, own in counts.items() for k, n in enumerate(own) for _ in range(n)]
    df = spark.createDataFrame(rows, ["label", "features"])
    model = ExactTreeClassifier(categoricalFeatures={0: 3}, maxDepth=1, maxBins=2).fit(df)
    assert _node_dict(model)[1]["left_categories"] in ([0], [0, 1])


@pytest.mark.parametrize("value", [5.0, 1.5, -1.0, float("nan")])
def test_fit_refuses_values_that_are_no_category(spark, value):
    df = spark.createDataFrame([(0.0, Vectors.dense([0.0])), (1.0, Vectors.dense([value]))], ["label", "features"])
    for estimator in (ExactTreeClassifier, ExactTreeRegressor):
        with pytest.raises(ValueError, match="not categories"):
            estimator(categoricalFeatures={0: 2}).fit(df)
