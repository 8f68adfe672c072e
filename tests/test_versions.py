"""Latest versions of points, and their vectors decoded by whole batches."""

from __future__ import annotations

from pyspark.sql import functions as F

from arbora.functions.vectors import decode_dense, with_dense
from arbora.sources.ingest import latest_versions
from arbora.sources.tables import SCHEMAS


def test_whole_batches_decode_like_single_vectors(spark):
    stored = [
        (1, None, None, [1.5, -0.0, float("nan")]), (1, None, None, [1.0, None, 3.0]), (1, None, None, [1.0]), (1, None, None, None),
        (0, 3, [0, 2], [4.0, 5.0]), (0, 3, [], []), (0, 3, [1], [None]), (0, 3, [2, 0], [4.0, 5.0]), (0, 3, [1, 1], [4.0, 5.0]),
        (0, 3, [3], [4.0]), (0, 3, [-1], [4.0]), (0, 3, [1], [4.0, 5.0]), (0, 4, [1], [4.0]), (0, 3, None, [1.0]), (2, 3, [1], [1.0]), None,
    ]
    vectors = spark.createDataFrame([(v,) for v in stored], f"features {SCHEMAS['labeled_points']['features'].dataType.simpleString()}")
    both = with_dense(vectors, "features", 3, "batch").select(F.col("batch").cast("string"), decode_dense("features", 3).cast("string").alias("single")).collect()
    assert [r["batch"] for r in both] == [r["single"] for r in both]
    assert sum(r["batch"] is not None for r in both) == 5


def test_latest_version_of_rows_with_one_or_several(spark):
    rows = [(1, 5, 0.0), (2, 5, 1.0), (2, 7, 2.0), (2, 7, 2.0), (3, None, 3.0), (None, 4, 4.0), (None, 6, 5.0)]
    latest = latest_versions(spark.createDataFrame(rows, "row_id long, ingested_at long, label double"))
    assert sorted(map(tuple, latest.collect()), key=str) == sorted([(1, 5, 0.0), (2, 7, 2.0), (3, None, None), (None, 6, 5.0)], key=str)
