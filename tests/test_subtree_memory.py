"""Tasks that place bins or grow subtrees hold few rows or values at a time, which bounds their memory."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from arbora.operators.bins import _quantiles
from arbora.operators.subtrees import _distinct, _tested, packed_nodes
from sample_rows import sample_rows


def test_subtrees_search_a_few_values_at_a_time():
    X, _, _ = sample_rows(3)
    dense = pa.table({"features": X.tolist()})
    sparse = pa.table({"indices": [[0, 1, 2, 3]] * len(X), "values": X.tolist()})
    for table in (dense, sparse):
        parts, _ = _tested(table, {})
        assert len(parts) > 1 and max(len(row) for row, _, _ in parts) < 2 * len(X)
        stored = {f for _, feature, _ in parts for f in feature.tolist()}
        assert stored == {0, 1, 2, 3}


def test_categories_are_told_apart_without_sorting(monkeypatch):
    codes = np.random.default_rng(4).integers(0, 900, 500)
    want, places = np.unique(codes, return_inverse=True)
    monkeypatch.setattr(np, "unique", None)
    found, place = _distinct(codes)
    assert found.tolist() == want.tolist() and place.tolist() == places.tolist()
    assert [x.tolist() for x in _distinct(codes[:0])] == [[], []]


def test_no_task_gets_more_rows_than_the_limit(spark):
    sizes = np.random.default_rng(5).integers(1, 21, 300).tolist() + [100, 51, 50, 1]
    nodes = spark.createDataFrame([(0, i, n, i % 3) for i, n in enumerate(sizes)], "tree long, node_id long, n long, _part int")
    packed = packed_nodes(nodes, 100)
    together = [r["rows"] for r in packed.groupBy("_part", "_bin").agg({"n": "sum"}).withColumnRenamed("sum(n)", "rows").collect()]
    assert sum(together) == sum(sizes) and max(together) <= 100
    assert len(together) <= 2 * sum(sizes) / 100 + 3


def test_offered_borders_do_not_keep_the_values_they_come_from():
    values = np.random.default_rng(6).normal(size=(6400, 2))
    offered = _quantiles(values)
    assert offered.base is None and offered.tolist() == np.sort(values, axis=0)[::64].tolist()
