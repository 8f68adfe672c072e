"""Scoring with stored trees, and quality measures on known outcomes.

Each valid model is packed into one row of node arrays; requests join their
model's row (broadcast when the counted node total allows, so a model
serving most requests adds no shuffle skew) and walk from the root with one
array-indexed step per level, up to that model's depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.functions.calendar import utc_date, utc_week
from arbora.functions.vectors import decode_dense
from arbora.plans.inspect import leaf_contributions
from arbora.session import checkpoint_dir, new_store_path, sized_side
from arbora.sources.models import load_valid_models
from arbora.sources.tables import read_table

NUM_FEATURES = 20


def _walk_sql(features: str, trail: bool, indices: str | None = None) -> str:
    """SQL walking one row through its model's packed node arrays.

    With ``indices``, a row whose indices are not null is sparse: ``features`` holds
    the values stored at them, and every other position is 0.

    Node i of a model is at array index i (root 0); ``m_leaf``, ``m_feat``,
    ``m_cont``, ``m_thr``, ``m_lcat``, ``m_ncat``, ``m_left``, ``m_right``
    hold its fields and children's indices.  The walk takes ``m_depth`` steps,
    staying put once at a leaf.
    """
    def value(i: str) -> str:
        if indices is None:
            return f"{features}[m_feat[{i}]]"
        stored = f"coalesce(get({features}, CAST(array_position({indices}, m_feat[{i}]) AS INT) - 1), 0D)"
        return f"(CASE WHEN {indices} IS NULL THEN get({features}, m_feat[{i}]) ELSE {stored} END)"

    def test(i: str) -> str:
        v = value(i)
        known = f"(NOT isnan({v}) AND {v} = floor({v}) AND {v} >= 0 AND {v} < m_ncat[{i}])"
        categorical = (
            f"(CASE WHEN coalesce({known}, false) THEN array_contains(m_lcat[{i}], CAST({v} AS INT)) "
            f"ELSE size(array_distinct(m_lcat[{i}])) > m_ncat[{i}] div 2 END)"
        )
        return f"(CASE WHEN m_cont[{i}] THEN coalesce({v} <= m_thr[{i}], false) ELSE {categorical} END)"

    def nxt(i: str) -> str:
        return f"(CASE WHEN m_leaf[{i}] THEN {i} WHEN {test(i)} THEN m_left[{i}] ELSE m_right[{i}] END)"

    if not trail:
        return f"aggregate(sequence(1, greatest(m_depth, 1)), 0, (i, step) -> {nxt('i')})"
    v = value("s.i")
    unknown = (
        f"(NOT m_leaf[s.i] AND NOT m_cont[s.i] AND NOT coalesce(NOT isnan({v}) AND {v} = floor({v}) "
        f"AND {v} >= 0 AND {v} < m_ncat[s.i], false))"
    )
    return (
        "aggregate(sequence(1, greatest(m_depth, 1)), named_struct('i', 0, 't', CAST(array() AS ARRAY<BIGINT>)), "
        f"(s, step) -> named_struct('i', {nxt('s.i')}, "
        f"'t', CASE WHEN {unknown} THEN concat(s.t, array(m_node[s.i])) ELSE s.t END))"
    )


class ModelSet:
    """Valid stored models packed for scoring: one row per model holding its
    nodes as parallel arrays (node index, fields, children's indices).

    A model's size is fixed by the model, not by the data scored; the packed
    table is broadcast when its counted node total is within the limit.
    """

    def __init__(self, nodes: DataFrame):
        self.nodes = nodes
        spark = nodes.sparkSession
        order = Window.partitionBy("model_id").orderBy("node_id")
        indexed = nodes.withColumn("idx", (F.row_number().over(order) - 1).cast("int")).persist()
        kids = indexed.select("model_id", F.col("node_id").alias("child_id"), F.col("idx").alias("child_idx"))
        lk = kids.withColumnRenamed("child_id", "lid").withColumnRenamed("child_idx", "left_idx")
        rk = kids.withColumnRenamed("child_id", "rid").withColumnRenamed("child_idx", "right_idx")
        linked = (
            indexed.withColumn("lid", F.col("node_id") * 2).withColumn("rid", F.col("node_id") * 2 + 1)
            .join(lk, ["model_id", "lid"], "left").join(rk, ["model_id", "rid"], "left")
        )
        packed = linked.groupBy("model_id").agg(
            F.sort_array(F.collect_list(F.struct(
                "idx", "node_id", "is_leaf", "feature", (F.col("kind") == "continuous").alias("cont"),
                "threshold", "left_categories", "num_categories", "left_idx", "right_idx", "prediction",
            ))).alias("_n"),
            F.max(F.length(F.bin("node_id")) - 1).alias("m_depth"),
            F.first("task").alias("m_task"),
        )
        self.packed = packed.select(
            "model_id", "m_depth", "m_task",
            F.col("_n.node_id").alias("m_node"), F.col("_n.is_leaf").alias("m_leaf"),
            F.col("_n.feature").alias("m_feat"), F.col("_n.cont").alias("m_cont"),
            F.col("_n.threshold").alias("m_thr"), F.col("_n.left_categories").alias("m_lcat"),
            F.col("_n.num_categories").alias("m_ncat"), F.col("_n.left_idx").alias("m_left"),
            F.col("_n.right_idx").alias("m_right"), F.col("_n.prediction").alias("m_pred"),
        ).persist()
        listed = F.sum(F.greatest(F.size("left_categories"), F.lit(0)))
        info = indexed.agg(F.count(F.lit(1)).alias("nodes"), listed.alias("listed")).first()
        indexed.unpersist()
        self.node_rows = int(info["nodes"] or 0)
        self.node_values = self.node_rows * len(self.packed.columns) + int(info["listed"] or 0)
        self.tasks = self.packed.select("model_id", F.col("m_task").alias("task"))
        self._spark = spark

    def walk(self, rows: DataFrame, trail_unknown: bool = False, features: str = "features",
             indices: str | None = None) -> DataFrame:
        """Add ``leaf_id`` and ``prediction`` to rows (model_id, features ...);
        with ``trail_unknown`` also ``unknown_nodes``, the categorical nodes on
        the path where the row's value was not a known category.  ``features``
        names the ARRAY<DOUBLE> column of the rows, or that of the values stored at
        ``indices`` where those are not null."""
        packed = sized_side(self._spark, self.packed.drop("m_task"), self.node_rows, self.node_values)
        joined = rows.join(packed, "model_id")
        if trail_unknown:
            walked = joined.withColumn("_s", F.expr(_walk_sql(features, True, indices)))
            walked = walked.withColumn("_i", F.col("_s.i")).withColumn("unknown_nodes", F.col("_s.t")).drop("_s")
        else:
            walked = joined.withColumn("_i", F.expr(_walk_sql(features, False, indices)))
        out = walked.withColumn("leaf_id", F.expr("m_node[_i]")).withColumn("prediction", F.expr("m_pred[_i]"))
        return out.drop("_i", *[c for c in self.packed.columns if c.startswith("m_")])


def first_arrivals(events: DataFrame) -> DataFrame:
    """One row per event_id: its earliest arrival (replays carry the same
    content), plus ``copies`` = stored rows of the event.  A ``min_by``
    aggregate, so replays combine before the shuffle."""
    cols = [c for c in events.columns if c != "event_id"]
    return events.groupBy("event_id").agg(
        F.min_by(F.struct(*cols), F.col("arrived_at")).alias("_f"), F.count(F.lit(1)).alias("copies")
    ).select("event_id", "_f.*", "copies")


def score_requests(events: DataFrame, models: ModelSet, trail_unknown: bool = False) -> DataFrame:
    """Score distinct requests: status, leaf_id and prediction (null unless ok)."""
    decoded = events.withColumn("features_d", decode_dense("features", NUM_FEATURES))
    marked = decoded.join(
        sized_side(events.sparkSession, models.packed.select("model_id", F.lit(True).alias("_valid")), models.node_rows),
        "model_id", "left",
    )
    status = (
        F.when(F.col("_valid").isNull(), F.lit("invalid_model"))
        .when(F.col("features_d").isNull(), F.lit("bad_vector"))
        .otherwise(F.lit("ok"))
    )
    marked = marked.withColumn("status", status).drop("_valid")
    ok = marked.filter(F.col("status") == "ok").withColumn("features", F.col("features_d"))
    scored = models.walk(ok, trail_unknown)
    extra = ["unknown_nodes"] if trail_unknown else []
    not_ok = marked.filter(F.col("status") != "ok").select(
        "*", F.lit(None).cast("long").alias("leaf_id"), F.lit(None).cast("double").alias("prediction"),
        *[F.lit(None).cast("array<bigint>").alias(c) for c in extra],
    )
    cols = [c for c in not_ok.columns if c not in ("features", "features_d")]
    return scored.select(*cols).unionByName(not_ok.select(*cols))


def scored_events(spark: SparkSession, base: str, trail_unknown: bool = False) -> DataFrame:
    """All distinct scoring requests scored with their stored model."""
    models = ModelSet(load_valid_models(spark, base))
    events = first_arrivals(read_table(spark, base, "scoring_events"))
    return score_requests(events, models, trail_unknown).join(
        sized_side(spark, models.tasks, models.node_rows), "model_id", "left"
    )


def score_events_batch(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write leaf and prediction per distinct request, with its earliest arrival, and return the table."""
    scored = scored_events(spark, base).select("event_id", "model_id", "arrived_at", "status", "leaf_id", "prediction")
    path = f"{store.rstrip('/')}/scored-events" if store else new_store_path(spark, "scored-events")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def leaf_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Leaf and prediction of every clean point in every valid stored tree."""
    from arbora.sources.ingest import clean_points

    valid = load_valid_models(spark, base)
    models = ModelSet(valid)
    # Model ids of the valid models: one row per stored model.
    ids = [r["model_id"] for r in valid.select("model_id").distinct().collect()]
    points = clean_points(spark, base).select(
        "row_id", "features", F.explode(F.array(*[F.lit(i).cast("long") for i in ids])).alias("model_id")
    )
    return models.walk(points).select("row_id", "model_id", "leaf_id", "prediction")


def _known_outcomes(spark: SparkSession, base: str) -> DataFrame:
    scored = scored_events(spark, base)
    return scored.filter((F.col("status") == "ok") & F.col("outcome").isNotNull() & ~F.isnan("outcome"))


def evaluate_models_on_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy (classification) or RMSE and MAE (regression) per valid model
    on requests with a known outcome."""
    rows = _known_outcomes(spark, base)
    cls = F.col("task") == "classification"
    diff = F.col("prediction") - F.col("outcome")
    agg = rows.groupBy("model_id", "task").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("outcome")).cast("double")).alias("_acc"),
        F.avg(diff * diff).alias("_mse"),
        F.avg(F.abs(diff)).alias("_mae"),
    )
    return agg.select(
        "model_id", "task", "n",
        F.when(cls, F.col("_acc")).alias("accuracy"),
        F.when(~cls, F.sqrt("_mse")).alias("rmse"),
        F.when(~cls, F.col("_mae")).alias("mae"),
    )


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Counts of (actual, predicted) per classification model."""
    rows = _known_outcomes(spark, base).filter(F.col("task") == "classification")
    return rows.groupBy("model_id", F.col("outcome").alias("actual"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def leaf_probability_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class probability against the observed outcome rate, per
    classification model and tenth of probability.

    A prediction's probability is its class's share of the training rows of the
    leaf.  Tenths are cut on whole counts, so a share on a border never slips.
    """
    counts = read_table(spark, base, "leaf_counts").distinct().withColumnRenamed("node_id", "leaf_id")
    rows = _known_outcomes(spark, base).filter(F.col("task") == "classification")
    joined = rows.join(sized_side(spark, counts, counts.count()), ["model_id", "leaf_id"])
    own = F.get("class_counts", F.col("prediction").cast("int")).cast("long")
    total = F.aggregate("class_counts", F.lit(0).cast("long"), lambda so_far, count: so_far + count.cast("long"))
    shares = joined.withColumn("_own", own).withColumn("_total", total)
    hits = F.count_if(F.col("prediction") == F.col("outcome"))
    return shares.groupBy("model_id", F.expr("cast(least(9, 10 * _own div _total) as int)").alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"), F.avg(F.col("_own") / F.col("_total")).alias("mean_probability"),
        hits.alias("hits"), (hits / F.count(F.lit(1))).alias("observed_rate"),
    )


def explain_event_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Tell for every predicted class how much each feature on the request's path raised or lowered its share.

    The explanation depends on the leaf alone, so it is worked out once for each leaf.
    """
    checkpoint_dir(spark)
    nodes = load_valid_models(spark, base).filter("task = 'classification'")
    leaves = nodes.filter("is_leaf").select("model_id", "node_id").join(read_table(spark, base, "leaf_counts"), ["model_id", "node_id"], "left")
    counts = leaves.withColumn("class_counts", F.coalesce("class_counts", F.array(*[F.lit(0.0)] * 5)))
    parts = leaf_contributions(nodes, counts).checkpoint()
    scored = scored_events(spark, base).filter("status = 'ok' and task = 'classification'").select("event_id", "model_id", "leaf_id", "prediction")
    return scored.join(sized_side(spark, parts, parts.count()), ["model_id", "leaf_id", "prediction"]).select(
        "event_id", "feature", "model_id", "prediction", "contribution"
    )


def leaf_population(spark: SparkSession, base: str) -> DataFrame:
    """Scored requests per leaf of every valid tree, unused leaves included."""
    valid = load_valid_models(spark, base)
    scored = scored_events(spark, base).filter(F.col("status") == "ok")
    per_leaf = scored.groupBy("model_id", "leaf_id").agg(F.count(F.lit(1)).alias("events"))
    per_model = scored.groupBy("model_id").agg(F.count(F.lit(1)).alias("_total"))
    leaves = valid.filter("is_leaf").select("model_id", F.col("node_id").alias("leaf_id"))
    return leaves.join(per_leaf, ["model_id", "leaf_id"], "left").join(per_model, "model_id", "left").select(
        "model_id", "leaf_id", F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        (F.coalesce("events", F.lit(0)) / F.col("_total")).alias("share"),
    )


def model_agreement(spark: SparkSession, base: str) -> DataFrame:
    """How often each pair of valid classification trees predicts the same
    class on the same requests (every decodable request, whatever model it
    names).  Predictions are pivoted to one row per request with one column
    per model, then every model pair is one conditional count."""
    valid = load_valid_models(spark, base)
    cls_nodes = valid.filter(F.col("task") == "classification")
    models = ModelSet(cls_nodes)
    # Classification model ids: one row per stored model.
    ids = sorted(r["model_id"] for r in cls_nodes.select("model_id").distinct().collect())
    events = first_arrivals(read_table(spark, base, "scoring_events")).select(
        "event_id", decode_dense("features", NUM_FEATURES).alias("features")
    ).filter(F.col("features").isNotNull())
    fanned = events.select("event_id", "features", F.explode(F.array(*[F.lit(i).cast("long") for i in ids])).alias("model_id"))
    preds = models.walk(fanned).groupBy("event_id").pivot("model_id", ids).agg(F.first("prediction"))
    pairs = [(a, b) for i, a in enumerate(ids) for b in ids[i + 1:]]
    if not pairs:
        return spark.createDataFrame([], "model_a bigint, model_b bigint, events bigint, agree bigint, agreement double")
    sums = preds.agg(
        F.count(F.lit(1)).alias("events"),
        *[F.count_if(F.col(f"`{a}`") == F.col(f"`{b}`")).alias(f"agree_{k}") for k, (a, b) in enumerate(pairs)],
    )
    stacked = sums.select(
        "events",
        F.explode(F.array(*[
            F.struct(F.lit(a).cast("long").alias("model_a"), F.lit(b).cast("long").alias("model_b"),
                     F.col(f"agree_{k}").alias("agree"))
            for k, (a, b) in enumerate(pairs)
        ])).alias("p"),
    )
    return stacked.select(
        "p.model_a", "p.model_b", F.col("events").cast("long").alias("events"),
        F.col("p.agree").cast("long").alias("agree"), F.try_divide("p.agree", "events").alias("agreement"),
    )


def prediction_drift_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly (Monday-based, UTC) share of each predicted class per
    classification model."""
    rows = scored_events(spark, base).filter((F.col("status") == "ok") & (F.col("task") == "classification"))
    counts = rows.groupBy(
        "model_id", utc_week("event_time").alias("week"), "prediction"
    ).agg(F.count(F.lit(1)).alias("events"))
    totals = counts.groupBy("model_id", "week").agg(F.sum("events").alias("_total"))
    return counts.join(totals, ["model_id", "week"]).select(
        "model_id", "week", "prediction", "events", (F.col("events") / F.col("_total")).alias("share")
    )


def route_unknown_categories(spark: SparkSession, base: str) -> DataFrame:
    """Requests routed through a categorical split by a value outside its
    categories, per model and node, with the side such values take."""
    scored = scored_events(spark, base, trail_unknown=True).filter(F.col("status") == "ok")
    hits = scored.select("model_id", F.explode("unknown_nodes").alias("node_id"))
    counts = hits.groupBy("model_id", "node_id").agg(F.count(F.lit(1)).alias("events"))
    nodes = load_valid_models(spark, base).filter(~F.col("is_leaf")).select(
        "model_id", "node_id", "feature",
        (F.size(F.array_distinct("left_categories")) > F.floor(F.col("num_categories") / 2)).alias("went_left"),
    )
    return counts.join(nodes, ["model_id", "node_id"]).select("model_id", "node_id", "feature", "events", "went_left")


# What event_lateness_by_model returns, in plain SQL over the raw table (the
# tests run it with DuckDB).
EVENT_LATENESS_BY_MODEL_SQL = """
WITH firsts AS (
    SELECT event_id,
           arg_min_null(model_id, arrived_at) AS model_id,
           arg_min_null(event_time, arrived_at) AS event_time,
           min(arrived_at) AS arrived_at,
           count(*) AS copies
    FROM scoring_events
    GROUP BY event_id
)
SELECT model_id,
       CAST(event_time AS DATE) AS day,
       count(*) AS events,
       count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(event_time) > 3600000000) AS late_events,
       max(CAST(trunc((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000) AS BIGINT)) AS max_delay_seconds,
       sum(copies) - count(*) AS replays
FROM firsts
GROUP BY model_id, CAST(event_time AS DATE)
"""


def event_lateness_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Per model and UTC day of event time: distinct events, late first
    arrivals (> 1 hour), greatest delay in whole seconds and replays."""
    firsts = first_arrivals(read_table(spark, base, "scoring_events").select(
        "event_id", "model_id", "event_time", "arrived_at"
    ))
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    return firsts.groupBy("model_id", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(delay_us > 3_600_000_000).alias("late_events"),
        F.max(F.expr("(unix_micros(arrived_at) - unix_micros(event_time)) div 1000000")).alias("max_delay_seconds"),
        (F.sum("copies") - F.count(F.lit(1))).alias("replays"),
    ).select("model_id", "day", "events", "late_events", F.col("max_delay_seconds").cast("long"),
             F.col("replays").cast("long"))
