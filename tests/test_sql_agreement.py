"""Jobs whose result plain SQL can state, checked against that SQL run by
DuckDB over the same parquet tables (the regular sample and the odd one with
nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pytest

from arbora.plans import scoring, search, statistics
from arbora.sources import ingest
from arbora.streaming import scoring as stream

CASES = {
    "event_lateness_by_model": (scoring.event_lateness_by_model, scoring.EVENT_LATENESS_BY_MODEL_SQL),
    "merge_labeled_point_versions": (ingest.merge_labeled_point_versions, ingest.MERGE_LABELED_POINT_VERSIONS_SQL),
    "num_classes": (statistics.num_classes, statistics.NUM_CLASSES_SQL),
    "category_subsets": (search.category_subsets, search.CATEGORY_SUBSETS_SQL),
    "stream_dedup_events": (stream.stream_dedup_events, stream.STREAM_DEDUP_EVENTS_SQL),
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    assert sorted(rel.columns) == sorted(columns)
    rows = rel.project(", ".join(f'"{c}"' for c in columns)).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, name, scale):
    job, sql = CASES[name]
    folder = os.path.join(data_dir, scale)
    result = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in r) for r in result.collect()), key=repr)
    want = _duckdb_rows(folder, sql, result.columns)
    assert len(got) == len(want)
    assert got == want
