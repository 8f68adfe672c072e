"""The scoring stream stopped midway and resumed, against the batch jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arbora.plans import scoring
from arbora.sources.tables import read_table
from arbora.streaming import scoring as stream


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_stopped_stream_resumes_to_the_batch_result(spark, small_dir, tmp_path):
    base, sink, checkpoint = (str(tmp_path / name) for name in ("tables", "sink", "checkpoint"))
    events = read_table(spark, small_dir, "scoring_events")
    read_table(spark, small_dir, "tree_models").write.parquet(f"{base}/tree_models.parquet")
    middle = events.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    for part in (F.col("arrived_at") <= middle, F.col("arrived_at") > middle):
        events.where(part).coalesce(1).write.mode("append").parquet(f"{base}/scoring_events.parquet")
        stream.run_scoring_stream(spark, base, sink, checkpoint).awaitTermination()
    written = spark.read.parquet(sink)
    assert written.select("batch_id").distinct().count() == 2
    assert _rows(stream.scored_table(written)) == _rows(scoring.score_events_batch(spark, base))
    wanted = scoring.first_arrivals(events).select("event_id", "arrived_at", F.col("copies").cast("int"))
    assert _rows(stream.dedup_table(written).select("event_id", "arrived_at", "copies")) == _rows(wanted)


def test_later_file_may_bring_an_earlier_arrival(spark, small_dir, tmp_path):
    base, sink, checkpoint = (str(tmp_path / name) for name in ("tables", "sink", "checkpoint"))
    events = read_table(spark, small_dir, "scoring_events")
    read_table(spark, small_dir, "tree_models").write.parquet(f"{base}/tree_models.parquet")
    for hours in (0, -3, 5):  # made-up replays of every event
        moved = events.withColumn("arrived_at", F.col("arrived_at") + F.make_dt_interval(hours=F.lit(hours)))
        moved.coalesce(1).write.mode("append").parquet(f"{base}/scoring_events.parquet")
        stream.run_scoring_stream(spark, base, sink, checkpoint).awaitTermination()
    written = spark.read.parquet(sink)
    assert _rows(stream.scored_table(written)) == _rows(scoring.score_events_batch(spark, base))
    wanted = scoring.first_arrivals(read_table(spark, base, "scoring_events")).withColumn("copies", F.col("copies").cast("int"))
    found = stream.dedup_table(written)
    assert _rows(found) == _rows(wanted.select(*found.columns))


def test_hourly_windows_resume_with_late_requests(spark, small_dir, tmp_path):
    base, folder = str(tmp_path / "tables"), str(tmp_path / "run")
    events = read_table(spark, small_dir, "scoring_events")
    read_table(spark, small_dir, "tree_models").write.parquet(f"{base}/tree_models.parquet")
    # Made-up times within two days, so that every run brings late requests to hours of the run before.
    hour = F.timestamp_seconds(F.lit(1_780_000_000) + F.pmod(F.xxhash64("event_id"), F.lit(8)) * 21_600)
    events = events.withColumn("event_time", hour).withColumn("arrived_at", hour + F.expr("INTERVAL 1 MINUTE"))
    place = F.pmod(F.hash("event_id"), F.lit(3))
    for part in range(3):
        events.where(place == part).coalesce(1).write.mode("append").parquet(f"{base}/scoring_events.parquet")
        accuracy = stream.stream_accuracy_hourly(spark, base, folder)
        counts = stream.stream_prediction_counts(spark, base, folder)
    assert spark.read.parquet(f"{folder}/sink").select("batch_id").distinct().count() == 3
    changed = spark.read.parquet(f"{folder}/accuracy").groupBy("model_id", "hour").count()
    assert changed.where("count > 1").count() > 0  # some hours got late requests in a later run
    scored = scoring.scored_events(spark, base).withColumn("is_first", F.lit(True))
    wanted = {(r.model_id, r.hour): (r.n, r.correct, r.abs_error) for r in stream.hourly_accuracy(scored).collect()}
    found = {(r.model_id, r.hour): (r.n, r.correct, r.abs_error) for r in accuracy.collect()}
    assert found.keys() == wanted.keys()
    assert all(found[k][:2] == v[:2] and found[k][2] == (v[2] and pytest.approx(v[2])) for k, v in wanted.items())
    assert _rows(counts) == _rows(stream.hourly_prediction_counts(scored))


def test_unreadable_sink_is_no_empty_history(spark, small_dir, tmp_path):
    scorer = stream.StreamScorer(spark, small_dir, str(tmp_path / "sink"))
    since = F.current_timestamp()
    assert scorer._history(0, since) is None
    (tmp_path / "sink" / "batch_id=0").mkdir(parents=True)
    (tmp_path / "sink" / "batch_id=0" / "part-0.parquet").write_bytes(b"damaged for this test")
    with pytest.raises(Exception, match="(?i)parquet|footer|read"):
        scorer._history(1, since)
