"""Trees of several settings grown together."""

from __future__ import annotations

from pyspark.sql import functions as F

from arbora.plans import training
from arbora.plans.grow import TreeGrower
from arbora.sources.catalog import FeatureSpec
from sample_rows import ARITIES, sample_rows


def test_settings_that_differ_in_depth_share_a_tree(spark, monkeypatch):
    X, labels, targets = sample_rows(7)
    clean = spark.createDataFrame([(float(c), float(t), x.tolist()) for c, t, x in zip(labels, targets, X, strict=True)], "label double, target double, features array<double>")
    settings = spark.createDataFrame(
        [(1, "gini", 2, 32, 0.0, 1), (2, "gini", 5, 32, 0.0, 1), (3, "gini", 5, 32, 0.0, 9), (4, "gini", 0, 32, 0.0, 1)],
        "setting_id int, impurity_norm string, max_depth int, max_bins int, min_info_gain double, min_instances int",
    )
    grown, fit = [], TreeGrower.fit

    def counted(self, points, *args):
        grown.append(points.select("tree").distinct().count())
        return fit(self, points, *args)

    monkeypatch.setattr(TreeGrower, "fit", counted)
    spec = FeatureSpec(4, ARITIES)
    rows = lambda frame: sorted(map(str, frame.collect()))
    together = training.fit_each_setting(clean, spec, settings)
    assert grown == [2]
    for i in (1, 4):
        assert rows(together.where(F.col("setting_id") == i)) == rows(training.fit_each_setting(clean, spec, settings.where(F.col("setting_id") == i)))
