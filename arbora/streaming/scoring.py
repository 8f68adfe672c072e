"""Continuous scoring of the request stream with replay removal.

The request stream replays events (same content, later ``arrived_at``).
One ``foreachBatch`` pipeline serves every stream job:

1. within the micro-batch, each event_id keeps its earliest arrival and its
   number of stored copies (a ``min_by`` aggregate);
2. events already written by earlier batches are found in the sink itself,
   reading only rows that arrived within the replay window (48 hours) before
   the batch's first arrival, so the lookup stays bounded as the sink grows;
3. new events are scored with the valid stored models (a static table,
   loaded once per query);
4. the batch's rows are written to ``<sink>/batch_id=<N>`` with overwrite, so
   a batch re-run after a failure replaces its own output: together with the
   query checkpoint this appends every batch exactly once.

A row is either an event's first appearance (``is_first``, with its score) or
the earliest arrival and copy count of an event seen in an earlier batch.  The
result tables are views over the sink, which take the earliest arrival over all
of an event's rows: a later file may bring an earlier one.

Hourly summaries are a second stream, over the sink: windows of event time whose
state is kept until they are five days old.  Every batch writes the windows that
it changed, and the latest version of each counts.

Every job takes an optional folder.  A run that is given the folder of an earlier
one resumes from its checkpoints and reads only what is new since.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.plans.scoring import ModelSet, first_arrivals, score_requests
from arbora.session import new_store_path, sized_side
from arbora.sources.models import load_valid_models
from arbora.sources.tables import read_stream

REPLAY_WINDOW = dt.timedelta(hours=48)
LATENESS = "5 days"  # by which a request may arrive after its event time

# Error conditions of reading a sink that no batch has finished writing to.
_NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")

EVENT_COLUMNS = ["event_id", "model_id", "entity_id", "event_time", "arrived_at", "outcome"]


class FirstArrivals:
    """foreachBatch handler writing each request's first arrival and its replay counts."""

    carried = EVENT_COLUMNS

    def __init__(self, spark: SparkSession, sink: str, replay_window: dt.timedelta = REPLAY_WINDOW):
        self.spark = spark
        self.sink = sink.rstrip("/")
        self.replay_window = replay_window

    def _describe(self, new: DataFrame) -> DataFrame:
        """What to write of requests that arrived for the first time."""
        return new

    def _history(self, batch_id: int, since) -> DataFrame | None:
        try:
            written = self.spark.read.parquet(self.sink)
        except AnalysisException as error:
            if error.getCondition() not in _NOTHING_WRITTEN:
                raise  # a failed read must not pass for an empty history, or replays count as new
            return None
        return written.filter(
            (F.col("batch_id") < batch_id) & F.col("is_first") & (F.col("arrived_at") >= F.lit(since))
        ).select("event_id").distinct()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        firsts = first_arrivals(batch.select(*self.carried)).persist()
        try:
            self._write(firsts, batch_id)
        finally:
            firsts.unpersist()

    def _write(self, firsts: DataFrame, batch_id: int) -> None:
        first_seen = firsts.agg(F.min("arrived_at")).first()[0]
        if first_seen is None:
            return
        history = self._history(batch_id, first_seen - self.replay_window)
        if history is not None:
            seen = firsts.join(history, "event_id", "left_semi")
            new = firsts.join(history, "event_id", "left_anti")
        else:
            seen = firsts.limit(0)
            new = firsts
        replays = seen.select(*EVENT_COLUMNS, "copies", F.lit(False).alias("is_first"))
        out = self._describe(new).withColumn("is_first", F.lit(True)).unionByName(replays, allowMissingColumns=True)
        out.write.mode("overwrite").parquet(f"{self.sink}/batch_id={batch_id}")


class StreamScorer(FirstArrivals):
    """Writes first arrivals with the leaf and prediction of their stored model."""

    carried = [*EVENT_COLUMNS, "features"]

    def __init__(self, spark: SparkSession, models_base: str, sink: str,
                 replay_window: dt.timedelta = REPLAY_WINDOW):
        super().__init__(spark, sink, replay_window)
        self.models = ModelSet(load_valid_models(spark, models_base))

    def _describe(self, new: DataFrame) -> DataFrame:
        scored = score_requests(new, self.models).join(
            sized_side(self.spark, self.models.tasks, self.models.node_rows), "model_id", "left"
        )
        return scored.select(*EVENT_COLUMNS, "status", "leaf_id", "prediction", "task", "copies")


def run_stream(spark: SparkSession, base: str, handler: FirstArrivals, checkpoint: str,
               files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume from ``checkpoint``) reading ``scoring_events`` below
    ``base`` into ``handler``; returns the streaming query."""
    events = read_stream(spark, base, "scoring_events", files_per_batch)
    writer = events.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_scoring_stream(spark: SparkSession, base: str, sink: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True):
    """Start (or resume from ``checkpoint``) the scoring stream over
    ``scoring_events`` below ``base``; returns the streaming query."""
    return run_stream(spark, base, StreamScorer(spark, base, sink), checkpoint, files_per_batch, available_now)


def scored_table(sink_rows: DataFrame) -> DataFrame:
    """Scored table: one row per distinct event with its earliest arrival, whichever batch brought it."""
    scored = F.max_by(F.struct("model_id", "status", "leaf_id", "prediction"), "is_first")
    events = sink_rows.groupBy("event_id").agg(scored.alias("_s"), F.min("arrived_at").alias("arrived_at"))
    return events.select("event_id", "_s.model_id", "arrived_at", "_s.status", "_s.leaf_id", "_s.prediction")


def dedup_table(sink_rows: DataFrame) -> DataFrame:
    """Each request once with the columns of its earliest arrival and its copy count."""
    first = F.min_by(F.struct("model_id", "entity_id", "event_time", "arrived_at", "outcome"), "arrived_at")
    events = sink_rows.groupBy("event_id").agg(first.alias("_f"), F.sum("copies").cast("int").alias("copies"))
    return events.select("event_id", "_f.*", "copies")


def hourly_accuracy(sink_rows: DataFrame) -> DataFrame:
    """Per (model, hour of event time): known-outcome rows, correct
    predictions (classification) and summed absolute error (regression)."""
    rows = sink_rows.filter(
        F.col("is_first") & (F.col("status") == "ok") & F.col("outcome").isNotNull() & ~F.isnan("outcome")
    )
    cls = F.col("task") == "classification"
    agg = rows.groupBy("model_id", F.window("event_time", "1 hour"), "task").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction") == F.col("outcome")).alias("_correct"),
        F.sum(F.abs(F.col("prediction") - F.col("outcome"))).alias("_abs"),
    )
    return agg.select("model_id", F.col("window.start").alias("hour"), "n", F.when(cls, F.col("_correct")).alias("correct"),
                      F.when(~cls, F.col("_abs")).alias("abs_error"))


def hourly_prediction_counts(sink_rows: DataFrame) -> DataFrame:
    """Per (classification model, event-time hour, predicted class): requests."""
    rows = sink_rows.filter(F.col("is_first") & (F.col("status") == "ok") & (F.col("task") == "classification"))
    counted = rows.groupBy("model_id", F.window("event_time", "1 hour"), "prediction").agg(F.count(F.lit(1)).alias("events"))
    return counted.select("model_id", F.col("window.start").alias("window_start"), "prediction", "events")


def run_window_stream(spark: SparkSession, sink: str, summarize: Callable[[DataFrame], DataFrame], out: str, checkpoint: str):
    """Bring the windows below ``out`` up to date with the rows of ``sink``; returns the streaming query.

    ``summarize`` groups the rows by windows of ``event_time``.  Start this only
    after the stream that fills the sink has ended without an error: a batch that
    it must write again would count twice.
    """
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    rows = spark.readStream.schema(spark.read.parquet(sink).schema).parquet(sink).withWatermark("event_time", LATENESS)
    writer = summarize(rows).writeStream.outputMode("update").foreachBatch(write)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def latest_windows(written: DataFrame, keys: list[str]) -> DataFrame:
    """The last version of each window, of all that the batches wrote."""
    values = [c for c in written.columns if c not in (*keys, "batch_id")]
    return written.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, "_v.*")


def _scored_sink(spark: SparkSession, base: str, root: str) -> str:
    """Score all requests that are new since the last run in ``root``."""
    run_scoring_stream(spark, base, f"{root}/sink", f"{root}/checkpoint").awaitTermination()
    return f"{root}/sink"


def _windows(spark: SparkSession, base: str, folder: str | None, name: str, summarize: Callable[[DataFrame], DataFrame], keys: list[str]) -> DataFrame:
    root = folder or new_store_path(spark, "stream")
    out = f"{root}/{name}"
    run_window_stream(spark, _scored_sink(spark, base, root), summarize, out, f"{out}-checkpoint").awaitTermination()
    return latest_windows(spark.read.parquet(out), keys)


def score_events_stream(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the requests to the end and return the scored table."""
    return scored_table(spark.read.parquet(_scored_sink(spark, base, folder or new_store_path(spark, "stream"))))


# What stream_dedup_events ends with once the whole stream is read, in plain
# SQL over the raw table: each event once, as first arrived, with its copies.
STREAM_DEDUP_EVENTS_SQL = """
SELECT event_id,
       arg_min_null(model_id, arrived_at) AS model_id,
       arg_min_null(entity_id, arrived_at) AS entity_id,
       arg_min_null(event_time, arrived_at) AS event_time,
       min(arrived_at) AS arrived_at,
       arg_min_null(outcome, arrived_at) AS outcome,
       CAST(count(*) AS INTEGER) AS copies
FROM scoring_events
GROUP BY event_id
"""


def stream_dedup_events(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the requests to the end, unscored, and return each once with its copies."""
    root = f"{folder or new_store_path(spark, 'stream')}/unscored"
    run_stream(spark, base, FirstArrivals(spark, f"{root}/sink"), f"{root}/checkpoint").awaitTermination()
    return dedup_table(spark.read.parquet(f"{root}/sink"))


def stream_accuracy_hourly(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the requests to the end and return hourly model quality."""
    return _windows(spark, base, folder, "accuracy", hourly_accuracy, ["model_id", "hour"])


def stream_prediction_counts(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Stream the requests to the end and return hourly prediction counts."""
    return _windows(spark, base, folder, "predictions", hourly_prediction_counts, ["model_id", "window_start", "prediction"])
