"""Label statistics, feature profiles and layout jobs over the clean points.

All are aggregations keyed by small sets (feature, category, account, month)
with partial aggregation before every shuffle; none collects rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.functions.calendar import utc_month
from arbora.functions.impurity import Impurity, label_counts_array
from arbora.functions.vectors import decode_dense, is_category, shape_reason, zero_normalized
from arbora.operators import layout
from arbora.session import new_store_path
from arbora.sources.catalog import load_feature_spec
from arbora.sources.ingest import NUM_CLASSES, clean_points, latest_versions
from arbora.sources.tables import read_table

GINI = Impurity("gini", NUM_CLASSES)
ENTROPY = Impurity("entropy", NUM_CLASSES)
VARIANCE = Impurity("variance")


def _valid_target(df: DataFrame) -> DataFrame:
    return df.filter(F.col("target").isNotNull() & ~F.isnan("target"))


def _category_cells(clean: DataFrame, arities: dict[int, int], extra: list[str]) -> DataFrame:
    cells = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.get(F.col("features"), f).cast("int").alias("category"))
        for f in sorted(arities)
    ])
    return clean.select(*extra, F.explode(cells).alias("_c")).select(*extra, "_c.feature", "_c.category")


def class_stats_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Class counts, Gini and majority class per (categorical feature, category)."""
    spec = load_feature_spec(spark, base)
    cells = _category_cells(clean_points(spark, base, spec), spec.arities, ["label"])
    agg = cells.groupBy("feature", "category").agg(*GINI.aggregations("label"))
    return agg.select(
        "feature", "category", GINI.count().cast("long").alias("n"), label_counts_array(GINI).alias("counts"),
        GINI.impurity().alias("gini"), GINI.prediction().cast("int").alias("majority"),
    )


def moment_stats_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum, sum of squares, mean and variance of the target per category."""
    spec = load_feature_spec(spark, base)
    cells = _category_cells(_valid_target(clean_points(spark, base, spec)), spec.arities, ["target"])
    agg = cells.groupBy("feature", "category").agg(*VARIANCE.aggregations("target"))
    return agg.select("feature", "category", F.col("n").cast("long").alias("n"), "s", "q",
                      (F.col("s") / F.col("n")).alias("mean"), VARIANCE.impurity().alias("variance"))


def stats_complement(spark: SparkSession, base: str) -> DataFrame:
    """Inside / outside class counts per category and the Gini gain of
    splitting the category off from all other rows."""
    spec = load_feature_spec(spark, base)
    clean = clean_points(spark, base, spec)
    inside = _category_cells(clean, spec.arities, ["label"]).groupBy("feature", "category").agg(
        *GINI.aggregations("label")
    )
    # One row of totals, joined on a constant key.
    totals = clean.agg(*GINI.aggregations("label", prefix="t_")).withColumn("_k", F.lit(1))
    joined = inside.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k")
    stats = GINI.stat_names
    out = joined.select(
        "feature", "category", *[F.col(s).alias("l_" + s) for s in stats], *[F.col("t_" + s) for s in stats],
        *[(F.col("t_" + s) - F.col(s)).alias("r_" + s) for s in stats],
    )
    return out.select(
        "feature", "category", label_counts_array(GINI, "l_").alias("inside"),
        label_counts_array(GINI, "r_").alias("outside"), GINI.gain("t_", "l_", "r_").alias("gain"),
    )


def stats_running_merge(spark: SparkSession, base: str) -> DataFrame:
    """Class counts per (account, month) and their running element-wise sum."""
    clean = clean_points(spark, base)
    monthly = clean.groupBy("entity_id", utc_month("observed_at").alias("month")).agg(
        *GINI.aggregations("label")
    )
    w = Window.partitionBy("entity_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = monthly.select("*", *[F.sum(s).over(w).alias("r_" + s) for s in GINI.stat_names])
    return running.select(
        "entity_id", "month", label_counts_array(GINI).alias("counts"), label_counts_array(GINI, "r_").alias("running"),
        GINI.count("r_").cast("long").alias("running_n"),
    )


def _entity_counts(spark, base) -> DataFrame:
    return clean_points(spark, base).groupBy("entity_id").agg(*GINI.aggregations("label"))


def impurity_gini_by_entity(spark: SparkSession, base: str) -> DataFrame:
    """Gini impurity of the labels of each account."""
    return _entity_counts(spark, base).select(
        "entity_id", GINI.count().cast("long").alias("n"), label_counts_array(GINI).alias("counts"),
        GINI.impurity().alias("gini"),
    )


def impurity_entropy_by_entity(spark: SparkSession, base: str) -> DataFrame:
    """Entropy (bits) of the labels of each account."""
    return _entity_counts(spark, base).select(
        "entity_id", ENTROPY.count().cast("long").alias("n"), ENTROPY.impurity().alias("entropy")
    )


def impurity_variance_by_entity(spark: SparkSession, base: str) -> DataFrame:
    """Population variance of the target of each account."""
    agg = _valid_target(clean_points(spark, base)).groupBy("entity_id").agg(*VARIANCE.aggregations("target"))
    return agg.select("entity_id", F.col("n").cast("long").alias("n"), "s", "q", VARIANCE.impurity().alias("variance"))


def node_prediction_by_entity(spark: SparkSession, base: str) -> DataFrame:
    """Single-leaf prediction per account: majority class, its share, mean target."""
    clean = clean_points(spark, base)
    valid_t = F.col("target").isNotNull() & ~F.isnan("target")
    agg = clean.groupBy("entity_id").agg(
        *GINI.aggregations("label"), F.avg(F.when(valid_t, F.col("target"))).alias("mean_target")
    )
    majority = GINI.prediction()
    counts = label_counts_array(GINI)
    return agg.select(
        "entity_id", GINI.count().cast("long").alias("n"), majority.alias("majority"),
        (F.get(counts, majority.cast("int")) / GINI.count()).alias("probability"), "mean_target",
    )


# What num_classes returns, in plain SQL over the raw table.
NUM_CLASSES_SQL = """
WITH latest AS (
    SELECT row_id, arg_max_null(label, ingested_at) AS label
    FROM labeled_points
    GROUP BY row_id
)
SELECT CAST(max(label) FILTER (WHERE label >= 0 AND label = floor(label)) + 1 AS INTEGER) AS num_classes,
       count(DISTINCT label) AS distinct_labels,
       count(*) FILTER (WHERE label IS NOT NULL AND (label < 0 OR label <> floor(label))) AS invalid_labels,
       count(*) FILTER (WHERE label IS NULL) AS null_labels
FROM latest
"""


def num_classes(spark: SparkSession, base: str) -> DataFrame:
    """Number of classes implied by the labels of the latest versions, and
    counts of labels that cannot be class indices."""
    latest = latest_versions(read_table(spark, base, "labeled_points").select("row_id", "ingested_at", "label"))
    label = F.col("label")
    index_like = label.isNotNull() & (label >= 0) & (label == F.floor(label))
    return latest.agg(
        (F.max(F.when(index_like, label)) + 1).cast("int").alias("num_classes"),
        F.count_distinct(label).alias("distinct_labels"),
        F.count_if(label.isNotNull() & ((label < 0) | (label != F.floor(label)))).alias("invalid_labels"),
        F.count_if(label.isNull()).alias("null_labels"),
    )


def category_arity(spark: SparkSession, base: str) -> DataFrame:
    """Declared against observed categories of the latest decodable points."""
    spec = load_feature_spec(spark, base)
    latest = latest_versions(read_table(spark, base, "labeled_points").select("row_id", "ingested_at", "features"))
    decoded = latest.select(decode_dense("features", spec.num_features).alias("features")).filter(
        F.col("features").isNotNull()
    )
    cells = decoded.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(a).alias("arity"), F.get(F.col("features"), f).alias("value"))
        for f, a in sorted(spec.arities.items())
    ])).alias("c")).select("c.*")
    agg = cells.groupBy("feature", "arity").agg(
        F.max("value").alias("observed_max"),
        F.count_distinct(zero_normalized(F.col("value"))).alias("distinct_values"),
        F.count_if(~is_category(F.col("value"), F.col("arity"))).alias("out_of_range"),
    )
    return agg.select("feature", "arity", "observed_max", "distinct_values", F.col("out_of_range").cast("long"),
                      (F.floor("observed_max") + 1).cast("int").alias("inferred_arity"))


def _continuous_cells(clean: DataFrame, continuous: list[int], extra: list[str] | None = None) -> DataFrame:
    extra = extra or []
    cells = clean.select(*extra, F.posexplode("features").alias("feature", "value"))
    return cells.filter(F.col("feature").isin(continuous)).select(
        *extra, F.col("feature").cast("int").alias("feature"), zero_normalized(F.col("value")).alias("value")
    )


def distinct_thresholds_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact candidate-threshold counts per continuous feature at the root."""
    spec = load_feature_spec(spark, base)
    cells = _continuous_cells(clean_points(spark, base, spec), spec.continuous)
    v = F.col("value")
    agg = cells.groupBy("feature").agg(
        F.count_distinct(F.when(~F.isnan(v), v)).alias("distinct_values"),
        F.count_if(F.isnan(v)).alias("nan_rows"),
        F.count_if(v.isin(float("inf"), float("-inf"))).alias("infinite_rows"),
    )
    return agg.select("feature", "distinct_values", F.greatest(F.col("distinct_values") - 1, F.lit(0)).alias("candidates"),
                      F.col("nan_rows").cast("long"), F.col("infinite_rows").cast("long"))


def distinct_values_approx(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NaN values per continuous feature."""
    spec = load_feature_spec(spark, base)
    cells = _continuous_cells(clean_points(spark, base, spec), spec.continuous)
    return cells.groupBy("feature").agg(
        F.approx_count_distinct(F.when(~F.isnan("value"), F.col("value")), rsd).cast("long").alias("approx_distinct")
    )


QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def feature_quantiles_approx(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error 1/accuracy) of every continuous
    feature's non-NaN values, from mergeable per-partition sketches."""
    spec = load_feature_spec(spark, base)
    cells = _continuous_cells(clean_points(spark, base, spec), spec.continuous).filter(~F.isnan("value"))
    agg = cells.groupBy("feature").agg(F.percentile_approx("value", list(QUANTILES), accuracy).alias("q"))
    return agg.select("feature", F.posexplode("q").alias("i", "value")).select(
        "feature", F.element_at(F.array(*[F.lit(p) for p in QUANTILES]), F.col("i") + 1).alias("p"), "value"
    )


def feature_drift_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Monthly profile of every continuous feature in training points and in
    scoring requests: finite count, mean, population stddev, NaN share."""
    from arbora.plans.scoring import NUM_FEATURES, first_arrivals

    spec = load_feature_spec(spark, base)
    train = clean_points(spark, base, spec).select(
        F.lit("training").alias("source"), utc_month("observed_at").alias("month"), "features"
    )
    events = first_arrivals(read_table(spark, base, "scoring_events").select("event_id", "event_time", "arrived_at",
                                                                             "features"))
    score = events.select(
        F.lit("scoring").alias("source"), utc_month("event_time").alias("month"),
        decode_dense("features", NUM_FEATURES).alias("features"),
    ).filter(F.col("features").isNotNull())
    cells = _continuous_cells(train.unionByName(score), spec.continuous, ["source", "month"])
    v = F.col("value")
    finite = ~F.isnan(v) & ~v.isin(float("inf"), float("-inf"))
    return cells.groupBy("source", "month", "feature").agg(
        F.count_if(finite).alias("n"),
        F.avg(F.when(finite, v)).alias("mean"),
        F.stddev_pop(F.when(finite, v)).alias("stddev"),
        (F.count_if(F.isnan(v)) / F.count(F.lit(1))).alias("nan_share"),
    )


def vector_shape_check(spark: SparkSession, base: str) -> DataFrame:
    """Stored vectors per (table, shape problem), every stored row counted."""
    parts = [
        read_table(spark, base, name).select(F.lit(name).alias("table_name"),
                                             shape_reason("features", width).alias("reason"))
        for name, width in (("labeled_points", 20), ("sparse_points", 5000), ("scoring_events", 20))
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def nonzeros_per_column(spark: SparkSession, base: str) -> DataFrame:
    """Non-zero values per position in the clean points and the sparse rows."""
    from arbora.plans.training import SPARSE_WIDTH

    spec = load_feature_spec(spark, base)
    dense = layout.nonzeros_dense(clean_points(spark, base, spec), spec.num_features, "labeled_points")
    sparse = layout.nonzeros_sparse(valid_sparse_rows(spark, base), SPARSE_WIDTH, "sparse_points")
    return dense.unionByName(sparse)


def valid_sparse_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sparse rows of the declared width with valid indices, any label."""
    from arbora.plans.training import SPARSE_WIDTH

    raw = read_table(spark, base, "sparse_points").dropDuplicates(["row_id"])
    ok = raw.filter(shape_reason("features", SPARSE_WIDTH) == "ok")
    dense_idx = F.sequence(F.lit(0), F.lit(SPARSE_WIDTH - 1))
    return ok.select(
        "row_id",
        F.when(F.col("features.type") == 1, dense_idx).otherwise(F.col("features.indices")).alias("indices"),
        F.col("features.values").alias("values"),
    )


def columns_dense(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write the clean points as a dense column store of 4096-row blocks."""
    spec = load_feature_spec(spark, base)
    out = layout.columns_dense(clean_points(spark, base, spec), spec.num_features)
    path = store or new_store_path(spark, "columns-dense")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def columns_sparse(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write the valid sparse rows as a sparse column store of 4096-row blocks."""
    from arbora.plans.training import SPARSE_WIDTH

    out = layout.columns_sparse_store(valid_sparse_rows(spark, base), SPARSE_WIDTH)
    path = store or new_store_path(spark, "columns-sparse")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def columns_to_rows(spark: SparkSession, base: str) -> DataFrame:
    """Row vectors rebuilt from the stored column blocks (complete rows only)."""
    spec = load_feature_spec(spark, base)
    return layout.column_store_rows(read_table(spark, base, "column_blocks"), spec.num_features)


def column_blocks_check(spark: SparkSession, base: str) -> DataFrame:
    """Audit of the stored column blocks against the clean rows."""
    spec = load_feature_spec(spark, base)
    return layout.column_blocks_audit(read_table(spark, base, "column_blocks"), clean_points(spark, base, spec),
                                      spec.num_features)
