"""Trees that are chosen, saved and applied, against direct versions on the smallest tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from arbora.plans import boosting, renewals
from arbora.sources.catalog import FeatureSpec
from arbora.sources.ingest import clean_points
from brute_tree import brute_predict, brute_tree
from sample_rows import ARITIES, sample_rows


def test_recommended_offers_never_lower_the_chance(spark, small_dir):
    chances = {r.row_id: r.probability for r in renewals.predict_open_renewals(spark, small_dir).collect()}
    found = renewals.recommend_renewal_offers(spark, small_dir).collect()
    assert {r.row_id: r.probability for r in found} == chances
    assert all(r.best_probability >= r.probability for r in found) and any(r.best_offer != r.offer for r in found)
    assert all(r.best_offer == r.offer for r in found if r.best_probability == r.probability)


@pytest.mark.parametrize("measured", [0, 60])
def test_boosting_follows_its_definition(spark, tmp_path, measured):
    X, _, y = sample_rows(71)
    later = np.arange(len(y)) < measured
    rows = [(float(t), bool(f), [float(a) for a in row]) for t, f, row in zip(y, later, X, strict=True)]
    frame = spark.createDataFrame(rows, "target double, later boolean, features array<double>")
    found = boosting.boost(frame, FeatureSpec(4, ARITIES), str(tmp_path / "trees"), rounds=3, min_instances=5).orderBy("round").collect()
    current = np.full(len(y), y[~later].mean())
    for number in range(4):
        size = 0
        if number:
            tree = brute_tree(X[~later], (y - current)[~later], ARITIES, "variance", max_depth=3, min_instances=5)
            current = current + 0.3 * np.array([tree[brute_predict(tree, row, ARITIES)]["prediction"] for row in X])
            size = len(tree)
        errors = [math.sqrt(np.mean((y - current)[part] ** 2)) if part.any() else None for part in (~later, later)]
        assert (found[number].round, found[number].nodes) == (number, size)
        assert [found[number].train_rmse, found[number].later_rmse] == [e if e is None else pytest.approx(e) for e in errors]
    assert spark.read.parquet(str(tmp_path / "trees")).select("round").distinct().count() == 4
