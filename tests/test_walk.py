"""Rows walk through a tree in compiled code, and equal ones are counted before depths are compared."""

from __future__ import annotations

import re

from arbora.operators.routing import dense_value, walk

SPLITS = "node_id long, s_feature int, s_kind string, s_threshold double, s_left array<int>, s_num_categories int"


def test_each_step_of_a_walk_is_compiled_alone(spark):
    splits = spark.createDataFrame([(1, 0, "continuous", 0.5, None, None), (2, 1, "categorical", None, [0, 2], 3)], SPLITS)
    rows = spark.createDataFrame([(i, [i / 4, float(i)]) for i in range(5)] + [(5, [0.0, 7.0])], "row_id long, features array<double>")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        walked = walk(rows, splits, [], 4, dense_value(), 2, 2)
        plan = walked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    methods = re.findall(r"\*\((\d+)\) Broadcast\w+Join", plan)
    assert len(methods) == len(set(methods)) == 4
    assert {r["row_id"]: r["node_id"] for r in walked.collect()} == {0: 4, 1: 5, 2: 4, 3: 3, 4: 3, 5: 4}
