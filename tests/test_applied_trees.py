"""Subtrees grown in one task, sparse rows, text categories and leaf regions, against direct versions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from arbora.functions.impurity import Impurity
from arbora.plans import renewals, training
from arbora.plans.estimators import ExactTreeClassifier
from arbora.plans.grow import TreeParams, fit_trees
from arbora.session import SUBTREE_CELLS_CONF
from arbora.sources.catalog import FeatureSpec, load_feature_spec
from brute_tree import brute_predict, brute_tree
from sample_rows import ARITIES, sample_rows

FACTS = ["tree", "node_id", "depth", "is_leaf", "n", "feature", "kind", "threshold", "left_categories", "num_categories"]


def _trees(nodes):
    return sorted(((tuple(r[c] for c in FACTS), round(r.gain or 0, 9), round(r.impurity, 9)) for r in nodes.collect()), key=lambda r: r[0][:2])


@pytest.mark.parametrize("name", ["gini", "entropy", "variance"])
def test_same_tree_whatever_a_task_holds(spark, name):
    rows = []
    for tree in range(3):
        X, labels, target = sample_rows(40 + tree)
        y = target if name == "variance" else labels
        rows += [(tree, float(v), [float(a) for a in row]) for row, v in zip(X, y, strict=True)]
    impurity = Impurity(name) if name == "variance" else Impurity(name, 5)
    frame = spark.createDataFrame(rows, "tree long, y double, features array<double>").withColumn("y", F.col("y").cast("double" if name == "variance" else "int"))
    found = []
    for cells in (0, 60 * 4 * len(impurity.stat_names), 10_000_000):  # none, some and all nodes end in one task
        spark.conf.set(SUBTREE_CELLS_CONF, cells)
        found.append(_trees(fit_trees(frame, FeatureSpec(4, ARITIES), TreeParams(impurity, max_depth=5, min_instances=2))))
    spark.conf.unset(SUBTREE_CELLS_CONF)
    assert found[0] == found[1] == found[2] and len(found[0]) > 20


def _sparse_rows():
    """Rows of 40 positions, mostly zero, some stored zeros, negative values and NaN."""
    rng = np.random.default_rng(8)
    X = np.where(rng.random((150, 40)) < 0.08, rng.integers(-3, 4, (150, 40)), 0).astype(float)
    X[rng.random(X.shape) < 0.005] = np.nan
    return X, (np.nan_to_num(X[:, :9]).sum(1) + rng.integers(0, 2, 150) > 0).astype(float)


def test_sparse_vectors_give_the_same_tree_as_dense_ones(spark):
    X, y = _sparse_rows()
    sparse = [(i, float(v), Vectors.sparse(40, [(j, float(a)) for j, a in enumerate(row) if a != 0 or j == i % 40])) for i, (row, v) in enumerate(zip(X, y, strict=True))]
    frame = spark.createDataFrame(sparse, ["id", "label", "features"])
    want = brute_tree(X, y, {}, "gini", num_classes=2, max_depth=6)
    leaves = [brute_predict(want, row, {}) for row in X]
    for cells in (0, 10_000_000):
        spark.conf.set(SUBTREE_CELLS_CONF, cells)
        model = ExactTreeClassifier(maxDepth=6).setLeafCol("leaf").fit(frame)
        assert {r.node_id: r.feature for r in model.nodes.collect()} == {k: v["feature"] for k, v in want.items()}
        assert [r.leaf for r in model.transform(frame).orderBy("id").collect()] == leaves
        dense = frame.withColumn("features", F.array(*[F.lit(float("nan"))] * 40)).limit(1)
        assert model.transform(dense).count() == 1
    spark.conf.unset(SUBTREE_CELLS_CONF)


def test_texts_are_categories_and_unseen_ones_are_unknown(spark, tmp_path):
    texts = [("b", 1.0), ("a", 0.0), ("", 1.0), ("B", 0.0), ("é", 0.0)] * 4
    rows = [(i, [0.0], y, town, "x") for i, (town, y) in enumerate(texts)] + [(99, [0.0], None, "new", "x")]
    frame = spark.createDataFrame(rows, "row_id long, points array<double>, renewed double, town string, offer string")
    renewals.fit_with_texts(frame.where("renewed is not null"), {}, 1).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    [split] = model.stages[-1].nodes.where("not is_leaf").collect()
    assert (split.feature, split.left_categories, split.num_categories) == (1, [1, 2, 4], 5)  # "", B, a, b, é
    found = {r.row_id: r.prediction for r in model.transform(frame).collect()}
    assert found == {i: y for i, (_, y) in enumerate(texts)} | {99: 0.0}  # with the larger side
    assert [tuple(r) for r in model.stages[-1].regions().orderBy("leaf_id").collect()] == [(2, 1, None, None, [1, 2, 4]), (3, 1, None, None, [0, 3])]


def test_unfitted_pipeline_keeps_its_settings(tmp_path):
    tree = ExactTreeClassifier(categoricalFeatures={3: 7}).setFeaturesCol("f").setLabelCol("y").setPredictionCol("p").setSeed(5).setMaxDepth(9)
    Pipeline(stages=[tree]).save(str(tmp_path / "pipeline"))
    [loaded] = Pipeline.load(str(tmp_path / "pipeline")).getStages()
    assert (loaded.getFeaturesCol(), loaded.getLabelCol(), loaded.getPredictionCol(), loaded.getMaxDepth(), loaded.getSeed()) == ("f", "y", "p", 9, 5)


def test_open_renewals_match_a_direct_tree(spark, small_dir):
    points = renewals.renewal_points(spark, small_dir).collect()
    settled = [r for r in points if r.renewed in (0.0, 1.0)]
    places = [{text: float(i) for i, text in enumerate(sorted({r[c] for r in settled}))} for c in renewals.TEXTS]
    row = lambda r: [*r.points, places[0].get(r.town, 1e6), places[1].get(r.offer, 1e6)]
    arities = load_feature_spec(spark, small_dir).arities | {20: len(places[0]), 21: len(places[1])}
    want = brute_tree(np.array([row(r) for r in settled]), np.array([r.renewed for r in settled]), arities, "gini", num_classes=2, max_depth=10)
    found = {r.row_id: r for r in renewals.predict_open_renewals(spark, small_dir).collect()}
    assert len(found) == sum(r.renewed is None for r in points) > 0
    for r in points:
        if r.renewed is None:
            leaf = brute_predict(want, row(r), arities)
            zero, one = want[leaf]["stats"]
            assert (found[r.row_id].leaf_id, found[r.row_id].prediction) == (leaf, want[leaf]["prediction"])
            assert math.isclose(found[r.row_id].probability, one / (zero + one))


def test_every_training_row_fits_one_segment(spark, small_dir):
    segments = {}
    for r in renewals.renewal_segments(spark, small_dir).collect():
        segments.setdefault((r.leaf_id, r.n, r.renewal_rate), []).append(r)
    settled = [r for r in renewals.renewal_points(spark, small_dir).collect() if r.renewed in (0.0, 1.0)]

    def fits(value: float, s) -> bool:
        if s.categories is not None:
            return int(value) in s.categories
        above = s.lower is None or value > s.lower or math.isnan(value)
        return above and (s.upper is None or value <= s.upper)

    members = {leaf: [r for r in settled if all(fits(r.points[s.feature], s) for s in tests)] for leaf, tests in segments.items()}
    assert sum(map(len, members.values())) == len(settled)
    for (_, n, rate), rows in members.items():
        assert len(rows) == n and math.isclose(sum(r.renewed for r in rows) / n, rate)


def test_late_sparse_rows_reach_the_leaves_of_a_direct_walk(spark, small_dir, tmp_path):
    found = {r.row_id: r for r in training.classify_new_sparse_rows(spark, small_dir, str(tmp_path)).collect()}
    nodes = {r.node_id: r.asDict() for r in spark.read.parquet(str(tmp_path / "deep-sparse-tree")).collect()}
    rows = training.usable_sparse_rows(spark, small_dir).where("ingested_at >= timestamp'2026-06-01 00:00:00+00:00'").collect()
    assert len(rows) == len(found) > 0
    for r in rows:
        dense = np.zeros(training.SPARSE_WIDTH)
        dense[r["indices"]] = r["values"]
        leaf = brute_predict(nodes, dense, {})
        zero, one = nodes[leaf]["stats"]
        assert (found[r.row_id].leaf_id, found[r.row_id].prediction) == (leaf, float(one > zero))
        assert math.isclose(found[r.row_id].probability, one / (zero + one))
