"""Ingest of raw labeled points: latest version per row, decoding, validation.

Raw points arrive with repeats and later corrections of the same ``row_id``.
The latest version (greatest ``ingested_at``) of each row wins; exact copies
collapse.  The winner is decoded to a dense ARRAY<DOUBLE> and checked; clean
winners form the training table and the others go to a quarantine table with
the first rule they fail.

The latest-version step is a ``max_by`` aggregate keyed by ``row_id`` over the
rows that have several versions: partial aggregation combines copies before the
shuffle, so even a row_id repeated across a large share of the input never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.functions.vectors import is_category, with_dense
from arbora.sources.catalog import FeatureSpec, load_feature_spec
from arbora.sources.tables import read_table
from arbora.session import checkpoint_dir, new_store_path, sized_side

CLASS_LABELS = (0.0, 1.0, 2.0, 3.0, 4.0)
NUM_CLASSES = len(CLASS_LABELS)

CLEAN_COLUMNS = ["row_id", "entity_id", "observed_at", "ingested_at", "label", "target", "features"]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One row per ``row_id``: the version with the greatest ``ingested_at``.

    Only rows that have several versions are grouped; the others stay where they are.
    """
    spark = raw.sparkSession
    checkpoint_dir(spark)
    others = [c for c in raw.columns if c != "row_id"]
    versions = raw.groupBy("row_id").agg(F.count("*").alias("versions"), F.max("ingested_at").alias("last"))
    several = versions.where("versions > 1 or last is null").select(F.col("row_id").alias("_several")).checkpoint()
    side, same = sized_side(spark, several, several.count()), F.col("row_id").eqNullSafe(F.col("_several"))
    latest = (
        raw.join(side, same, "left_semi").groupBy("row_id")
        .agg(F.max_by(F.struct(*others), F.col("ingested_at")).alias("_w"))
        .select("row_id", "_w.*")
    )
    return raw.join(side, same, "left_anti").select("row_id", *others).unionByName(latest)


def first_bad_category(features: Column, spec: FeatureSpec) -> Column:
    """Lowest categorical position of a decoded vector whose value is not a category in ``[0, arity)``."""
    checks = [F.when(~is_category(F.get(features, F.lit(f)), arity), F.lit(f)) for f, arity in sorted(spec.arities.items())]
    if not checks:
        return F.lit(None).cast("int")
    return F.coalesce(*checks)


def validated(latest: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``decoded``, ``reason`` (null when clean) and ``bad_feature``."""
    decoded = with_dense(latest, "features", spec.num_features, "decoded")
    bad = first_bad_category(F.col("decoded"), spec)
    label = F.col("label")
    reason = (
        F.when(label.isNull(), F.lit("null_label"))
        .when(~label.isin(*CLASS_LABELS), F.lit("bad_label"))
        .when(F.col("features").isNull(), F.lit("null_vector"))
        .when(F.col("decoded").isNull(), F.lit("bad_shape"))
        .when(bad.isNotNull(), F.lit("bad_category"))
    )
    return decoded.withColumn("reason", reason).withColumn(
        "bad_feature", F.when(F.col("reason") == "bad_category", bad)
    )


def clean_points(spark: SparkSession, base: str, spec: FeatureSpec | None = None) -> DataFrame:
    """Clean training rows (lazy): latest valid version of each row_id with
    ``features`` decoded to ARRAY<DOUBLE> in position order."""
    spec = spec or load_feature_spec(spark, base)
    checked = validated(latest_versions(read_table(spark, base, "labeled_points")), spec)
    return checked.filter(F.col("reason").isNull()).select(
        "row_id", "entity_id", "observed_at", "ingested_at", "label", "target",
        F.col("decoded").alias("features"),
    )


def quarantined_points(spark: SparkSession, base: str, spec: FeatureSpec | None = None) -> DataFrame:
    """Latest versions that fail validation, with the first failed rule."""
    spec = spec or load_feature_spec(spark, base)
    checked = validated(latest_versions(read_table(spark, base, "labeled_points")), spec)
    return checked.filter(F.col("reason").isNotNull()).select(
        "row_id", "ingested_at", "reason", F.col("bad_feature").alias("feature")
    )


def ingest_labeled_points(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Write the clean table and the quarantine table, return the clean table.

    Both tables come from one pass over the validated latest versions (cached
    for the two writes).  Writes overwrite, so a rerun yields the same tables.
    """
    spec = load_feature_spec(spark, base)
    store = store or new_store_path(spark, "ingest")
    checked = validated(latest_versions(read_table(spark, base, "labeled_points")), spec)
    checked = checked.select(
        *[c for c in CLEAN_COLUMNS if c != "features"], "decoded", "reason", "bad_feature"
    ).persist()
    try:
        (checked.filter(F.col("reason").isNull())
         .select(*[c for c in CLEAN_COLUMNS if c != "features"], F.col("decoded").alias("features"))
         .write.mode("overwrite").parquet(f"{store}/clean"))
        (checked.filter(F.col("reason").isNotNull())
         .select("row_id", "ingested_at", "reason", F.col("bad_feature").alias("feature"))
         .write.mode("overwrite").parquet(f"{store}/quarantine"))
    finally:
        checked.unpersist()
    return spark.read.parquet(f"{store}/clean")


def merge_versions_summary(rows: DataFrame) -> DataFrame:
    """Per-row_id version summary of a batch (associative building block).

    Columns: row_id, versions, first_ingested_at, last_ingested_at,
    first_label, first_target, label, target.
    """
    distinct_versions = rows.select("row_id", "ingested_at", "label", "target").dropDuplicates(
        ["row_id", "ingested_at"]
    )
    return distinct_versions.groupBy("row_id").agg(
        F.count(F.lit(1)).cast("int").alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min_by(F.struct("label", "target"), "ingested_at").alias("_first"),
        F.max_by(F.struct("label", "target"), "ingested_at").alias("_last"),
    ).select(
        "row_id", "versions", "first_ingested_at", "last_ingested_at",
        F.col("_first.label").alias("first_label"), F.col("_first.target").alias("first_target"),
        F.col("_last.label").alias("label"), F.col("_last.target").alias("target"),
    )


def combine_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two version summaries keyed by row_id (an upsert).

    Versions add up because a version (row_id, ingested_at) is merged once; earliest and latest fields come from the side holding the
    earliest / latest ingestion time.
    """
    both = a.unionByName(b)
    return both.groupBy("row_id").agg(
        F.sum("versions").cast("int").alias("versions"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.min_by(F.struct("first_label", "first_target"), "first_ingested_at").alias("_first"),
        F.max_by(F.struct("label", "target"), "last_ingested_at").alias("_last"),
    ).select(
        "row_id", "versions", "first_ingested_at", "last_ingested_at",
        F.col("_first.first_label").alias("first_label"),
        F.col("_first.first_target").alias("first_target"),
        F.col("_last.label").alias("label"), F.col("_last.target").alias("target"),
    )


def version_report(summary: DataFrame) -> DataFrame:
    """Final columns of the versioned point table."""
    changed = (F.col("versions") > 1) & ~(
        F.col("first_label").eqNullSafe(F.col("label"))
        & F.col("first_target").eqNullSafe(F.col("target"))
    )
    return summary.select(
        "row_id", "versions", "first_ingested_at", "last_ingested_at", "label", "target",
        changed.alias("changed"),
    )


class VersionedPointStore:
    """A point table keyed by row_id that batches of raw points are upserted into.

    Every merge writes a new snapshot: the table, then the versions it added, whose
    success marker completes the snapshot.  Versions are known by row_id and
    ingestion time, so a batch may be merged again, or grow and be merged again,
    and each version counts once.  A merge that fails leaves the last complete
    snapshot in force.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _snapshots(self, below: str = "") -> list[str]:
        """Folders of the snapshots that have a file or folder ``below`` them, oldest first."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/v*{below}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        return sorted(f"{self.path}/{s.getPath().toString().removesuffix(below).rsplit('/', 1)[1]}" for s in found)

    def current(self) -> DataFrame | None:
        """Version summary of every row_id, or None before the first merge."""
        complete = self._snapshots("/added/_SUCCESS")
        return self.spark.read.parquet(f"{complete[-1]}/table") if complete else None

    def merge(self, rows: DataFrame) -> None:
        """Upsert those versions among raw points that the table lacks."""
        table, complete = self.current(), self._snapshots("/added/_SUCCESS")
        if complete:
            added = self.spark.read.parquet(*[f"{snapshot}/added" for snapshot in complete])
            rows = rows.join(added, ["row_id", "ingested_at"], "left_anti")
        merged = merge_versions_summary(rows)
        if table is not None:
            merged = combine_summaries(table, merged)
        last = max(self._snapshots(), default="v0").rsplit("v", 1)[1]
        snapshot = f"{self.path}/v{int(last) + 1:06d}"
        merged.write.parquet(f"{snapshot}/table")
        rows.select("row_id", "ingested_at").distinct().write.parquet(f"{snapshot}/added")


# What merge_labeled_point_versions returns for a new table, in plain SQL over the raw points.
MERGE_LABELED_POINT_VERSIONS_SQL = """
SELECT row_id,
       CAST(count(DISTINCT ingested_at) AS INTEGER) AS versions,
       min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at,
       arg_max_null(label, ingested_at) AS label,
       arg_max_null(target, ingested_at) AS target,
       arg_min_null(label, ingested_at) IS DISTINCT FROM arg_max_null(label, ingested_at)
           OR arg_min_null(target, ingested_at) IS DISTINCT FROM arg_max_null(target, ingested_at) AS changed
FROM labeled_points
GROUP BY row_id
"""


def merge_labeled_point_versions(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Merge the daily batches of ``labeled_points`` into a point table and report each row's versions.

    With a ``store`` that holds a table already, only versions it lacks are merged.
    """
    points = VersionedPointStore(spark, store or new_store_path(spark, "point-versions"))
    points.merge(read_table(spark, base, "labeled_points"))
    return version_report(points.current())
