"""Jobs over small tables that the tests build, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arbora.plans import scoring, training
from arbora.session import sized_side
from arbora.sources import ingest
from arbora.sources.tables import SCHEMAS


def _points(spark):
    day = lambda d: dt.datetime(2026, 1, d, 12)
    rows = [(1, day(1), 0.0, 1.0), (1, day(1), 0.0, 1.0), (1, day(3), 2.0, 1.0), (2, day(2), None, 5.0), (2, day(3), None, 5.0), (3, day(2), 1.0, None)]
    return spark.createDataFrame(rows, "row_id long, ingested_at timestamp, label double, target double").withColumn("batch", F.to_date("ingested_at"))


def test_failed_merge_runs_again_without_counting_twice(spark, tmp_path):
    points, store = _points(spark), str(tmp_path / "store")
    ingest.VersionedPointStore(spark, store).merge(points.where("batch < '2026-01-03'"))
    points.write.parquet(f"{store}/v000002/table")  # what a merge leaves that failed halfway
    for _ in range(2):
        ingest.VersionedPointStore(spark, store).merge(points)
    found = ingest.version_report(ingest.VersionedPointStore(spark, store).current())
    rows = {r.row_id: (r.versions, r.label, r.target, r.changed) for r in found.collect()}
    assert rows == {1: (2, 2.0, 1.0, True), 2: (2, None, 5.0, False), 3: (1, 1.0, None, False)}


def test_merge_takes_rows_that_arrive_later_the_same_day(spark, tmp_path):
    points, store = _points(spark), str(tmp_path / "store")
    later = points.limit(1).withColumn("ingested_at", F.lit(dt.datetime(2026, 1, 1, 20))).withColumn("label", F.lit(4.0))
    for rows in (points, points.unionByName(later), later):
        ingest.VersionedPointStore(spark, store).merge(rows)
    found = {r.row_id: (r.versions, r.label, r.changed) for r in ingest.version_report(ingest.VersionedPointStore(spark, store).current()).collect()}
    assert found == {1: (3, 2.0, True), 2: (2, None, False), 3: (1, 1.0, False)}


def test_level_profile_counts_searched_and_moved_rows(spark):
    nodes = [(0, False, 10, [6.0, 4.0]), (1, True, 4, [4.0, 0.0]), (1, False, 6, [2.0, 4.0]), (2, True, 3, [1.0, 2.0]), (2, True, 3, [1.0, 2.0])]
    frame = spark.createDataFrame(nodes, "depth int, is_leaf boolean, n long, stats array<double>")
    found = sorted(tuple(r) for r in training.level_profile(frame, 2).collect())
    assert found == [(0, 1, 1, 10, 10, 10), (1, 2, 1, 6, 6, 6), (2, 2, 0, 0, 0, 0)]


def test_no_valid_setting_gives_an_empty_grid(spark, tmp_path):
    bad = [(1, "regression", "gini", 3, 32, 0.0, 1)]
    spark.createDataFrame(bad, SCHEMAS["fit_settings"]).write.parquet(str(tmp_path / "fit_settings.parquet"))
    found = training.fit_settings_grid(spark, str(tmp_path))
    assert found.columns == ["setting_id", *training.NODE_COLUMNS] and found.count() == 0


def test_calibration_adds_up_to_the_models_accuracy(spark, small_dir):
    found = scoring.leaf_probability_calibration(spark, small_dir)
    assert found.where("not mean_probability between bucket / 10 - 1e-9 and (bucket + 1) / 10 + 1e-9").count() == 0
    whole = {r.model_id: (r.n, r.hits / r.n) for r in found.groupBy("model_id").agg(F.sum("requests").alias("n"), F.sum("hits").alias("hits")).collect()}
    quality = scoring.evaluate_models_on_outcomes(spark, small_dir).where("task = 'classification'").collect()
    assert whole == {r.model_id: (r.n, pytest.approx(r.accuracy)) for r in quality}


def test_unusable_sparse_rows_are_set_aside_with_a_reason(spark, tmp_path):
    width = training.SPARSE_WIDTH
    good, short = (0, width, [1, 7], [1.0, 2.0]), (0, 10, [1], [1.0])
    made = [(1, 1.0, good), (2, None, good), (3, 2.0, good), (4, 0.0, short), (5, None, None), (6, 0.0, (0, width, [7, 1], [1.0, 2.0])), (3, 2.0, good)]
    schema = SCHEMAS["sparse_points"]
    names = [f.name for f in schema.fields]
    rows = [tuple({"row_id": i, "label": y, "features": v}.get(n) for n in names) for i, y, v in made]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "sparse_points.parquet"))
    found = sorted((r.row_id, r.reason) for r in training.unusable_sparse_rows(spark, str(tmp_path)).collect())
    assert found == [(2, "bad_label"), (3, "bad_label"), (4, "bad_size"), (5, "null_vector"), (6, "bad_indices")]
    assert [r.row_id for r in training.sparse_training_rows(spark, str(tmp_path)).collect()] == [1]


def test_sides_are_broadcast_by_rows_and_bytes(spark):
    side = spark.range(3)
    hinted = lambda *size: "broadcast" in sized_side(spark, side, *size)._jdf.queryExecution().logical().toString().lower()
    assert hinted(3) and hinted(3, 1_000_000)
    assert not hinted(3_000_000) and not hinted(3, 40_000_000)
