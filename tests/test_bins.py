"""Large nodes are searched by bins first; splits must be those of a search over all values.

A low limit of values in one task makes every node of these small tables a large one.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbora.functions.impurity import Impurity
from arbora.operators import bins
from arbora.plans.grow import TreeParams, fit_trees
from arbora.session import SUBTREE_CELLS_CONF
from arbora.sources.catalog import FeatureSpec
from brute_tree import brute_tree
from sample_rows import ARITIES, sample_rows
from test_grow import _collect, _compare, _frame

SPEC = FeatureSpec(4, ARITIES)


@pytest.fixture
def all_nodes_large(spark):
    spark.conf.set(SUBTREE_CELLS_CONF, "1")
    yield
    spark.conf.unset(SUBTREE_CELLS_CONF)


@pytest.mark.parametrize("impurity, least", [("gini", 1), ("entropy", 3), ("variance", 1), ("variance", 5)])
def test_splits_match_brute_force(spark, all_nodes_large, impurity, least):
    classes = 0 if impurity == "variance" else 5
    X, labels, targets = sample_rows(41, n=400)
    y = labels if classes else targets
    frame = _frame(spark, [(0, X, y)]).withColumn("y", F.col("y").cast("int" if classes else "double"))
    got = _collect(fit_trees(frame, SPEC, TreeParams(Impurity(impurity, classes), max_depth=3, min_instances=least)))[0]
    want = brute_tree(X, y, ARITIES, impurity, num_classes=classes, max_depth=3, min_instances=least)
    _compare(got, want, regression=not classes)


@pytest.mark.parametrize("name, classes", [("gini", 3), ("entropy", 3), ("gini", 9), ("variance", 0)])
def test_no_split_inside_a_bin_gains_more_than_its_bound(name, classes):
    rng, impurity = np.random.default_rng(5), Impurity(name, classes)
    y = rng.integers(0, classes, 600) if classes else rng.standard_normal(600) ** 3
    rows = np.eye(classes)[y] if classes else np.stack([np.ones(600), y, y * y], 1)
    upto = np.cumsum(rows, 0)
    ends = np.arange(19, 600, 20)
    own = np.diff(upto[ends], axis=0, prepend=0)
    bound = bins._bounds(impurity, upto[-1], upto[ends] - own, own)
    gain = bins._gain(impurity, upto[-1], upto).reshape(-1, 20).max(1)
    assert (gain <= bound + 1e-9).all()
