"""Huge nodes take the range-sliced running sums instead of one window task
per feature; both paths must give the same splits.  The slicing is forced
here by lowering the group-size limit."""

from __future__ import annotations

import contextlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.functions.impurity import Impurity
from arbora.plans import search
from arbora.plans.grow import TreeParams, fit_trees
from arbora.session import WINDOW_GROUP_CONF
from arbora.sources.catalog import FeatureSpec
from sample_rows import ARITIES, sample_rows


@contextlib.contextmanager
def group_limit(spark, rows: int):
    spark.conf.set(WINDOW_GROUP_CONF, str(rows))
    try:
        yield
    finally:
        spark.conf.unset(WINDOW_GROUP_CONF)


def _rows(df):
    def norm(v):
        if isinstance(v, float):
            return round(v, 9)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("impurity", ["gini", "variance"])
def test_growth_same_with_sliced_sums(spark, impurity):
    X, y_cls, y_reg = sample_rows(31, n=300)
    y = y_reg if impurity == "variance" else y_cls
    schema = T.StructType([
        T.StructField("tree", T.LongType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
    ])
    frame = spark.createDataFrame([(0, float(v), [float(a) for a in r]) for r, v in zip(X, y)], schema)
    if impurity != "variance":
        frame = frame.withColumn("y", F.col("y").cast("int"))
    imp = Impurity(impurity, 5) if impurity != "variance" else Impurity("variance")
    params = TreeParams(imp, max_depth=4)
    spec = FeatureSpec(4, ARITIES)
    plain = _rows(fit_trees(frame, spec, params))
    with group_limit(spark, 10):
        sliced = _rows(fit_trees(frame, spec, params))
    assert plain == sliced


@pytest.mark.parametrize("job", [
    "best_split_continuous_gini", "best_split_continuous_variance", "best_split_ordered_multiclass",
    "best_split_sparse_gini",
])
def test_root_search_same_with_sliced_sums(spark, small_dir, job):
    fn = getattr(search, job)
    plain = _rows(fn(spark, small_dir))
    with group_limit(spark, 10):
        sliced = _rows(fn(spark, small_dir))
    assert plain == sliced
