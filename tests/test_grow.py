"""Exact tree growth against a direct single-machine builder.

Inputs are small rows built here, including the awkward cases: repeated rows,
tied values, NaN and -0.0 feature values, an empty category and a class that
never occurs.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.functions.impurity import Impurity
from arbora.plans.grow import TreeParams, fit_trees
from arbora.sources.catalog import FeatureSpec
from brute_tree import brute_tree
from sample_rows import ARITIES, sample_rows

SPEC = FeatureSpec(4, ARITIES)


def _frame(spark, tree_rows):
    schema = T.StructType([
        T.StructField("tree", T.LongType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ])
    data = [(int(t), float(v), [float(a) for a in row]) for t, X, y in tree_rows for row, v in zip(X, y)]
    return spark.createDataFrame(data, schema)


def _compare(got, want, regression):
    assert sorted(got) == sorted(want)
    for node_id, w in want.items():
        g = got[node_id]
        assert g["n"] == w["n"], node_id
        assert g["is_leaf"] == w["is_leaf"], node_id
        assert g["depth"] == w["depth"], node_id
        assert math.isclose(g["impurity"], w["impurity"], rel_tol=1e-9, abs_tol=1e-9), node_id
        assert math.isclose(g["prediction"], w["prediction"], rel_tol=1e-9, abs_tol=1e-9), node_id
        if not w["is_leaf"]:
            assert g["feature"] == w["feature"], node_id
            assert g["kind"] == w["kind"], node_id
            if w["kind"] == "continuous":
                assert g["threshold"] == w["threshold"], node_id
            else:
                assert sorted(g["left_categories"]) == sorted(w["left_categories"]), node_id
            assert math.isclose(g["gain"], w["gain"], rel_tol=1e-7, abs_tol=1e-9), node_id


def _collect(nodes):
    out = {}
    for r in nodes.collect():
        out.setdefault(r["tree"], {})[r["node_id"]] = r.asDict()
    return out


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_classification_matches_brute_force(spark, impurity):
    X, y, _ = sample_rows(1)
    params = TreeParams(Impurity(impurity, 5), max_depth=4)
    nodes = fit_trees(_frame(spark, [(0, X, y)]).withColumn("y", F.col("y").cast("int")), SPEC, params)
    got = _collect(nodes)[0]
    want = brute_tree(X, y, ARITIES, impurity, num_classes=5, max_depth=4)
    _compare(got, want, regression=False)


def test_regression_matches_brute_force(spark):
    X, _, y = sample_rows(2)
    params = TreeParams(Impurity("variance"), max_depth=4)
    nodes = fit_trees(_frame(spark, [(0, X, y)]), SPEC, params)
    got = _collect(nodes)[0]
    want = brute_tree(X, y, ARITIES, "variance", max_depth=4)
    _compare(got, want, regression=True)


def test_many_trees_grow_independently(spark):
    batches = [(t, *sample_rows(10 + t)[:2]) for t in range(3)]
    params = TreeParams(Impurity("gini", 5), max_depth=3, min_instances=2)
    frame = _frame(spark, batches).withColumn("y", F.col("y").cast("int"))
    got = _collect(fit_trees(frame, SPEC, params))
    assert sorted(got) == [0, 1, 2]
    for t, X, y in batches:
        want = brute_tree(X, y, ARITIES, "gini", num_classes=5, max_depth=3, min_instances=2)
        _compare(got[t], want, regression=False)


def test_min_info_gain_stops_growth(spark):
    X, y, _ = sample_rows(3)
    params = TreeParams(Impurity("gini", 5), max_depth=5, min_info_gain=0.05)
    got = _collect(fit_trees(_frame(spark, [(0, X, y)]).withColumn("y", F.col("y").cast("int")), SPEC, params))[0]
    want = brute_tree(X, y, ARITIES, "gini", num_classes=5, max_depth=5, min_info_gain=0.05)
    _compare(got, want, regression=False)


def test_depth_zero_is_one_leaf(spark):
    X, y, _ = sample_rows(4)
    params = TreeParams(Impurity("gini", 5), max_depth=0)
    got = _collect(fit_trees(_frame(spark, [(0, X, y)]).withColumn("y", F.col("y").cast("int")), SPEC, params))[0]
    assert list(got) == [1]
    assert got[1]["is_leaf"] and got[1]["n"] == len(y)


def test_invalid_parameters_are_refused():
    with pytest.raises(ValueError):
        TreeParams(Impurity("gini", 5), max_depth=-1).validate()
    with pytest.raises(ValueError):
        TreeParams(Impurity("gini", 5), min_instances=0).validate()
    with pytest.raises(ValueError):
        Impurity("mse")
