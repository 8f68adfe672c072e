"""Training jobs: exact trees over the clean labeled points and other inputs.

Each job validates its parameters before running anything, builds its
training rows with DataFrame operations, grows the trees with
``plans.grow`` and writes the node table to the store folder (by default
under the session's checkpoint folder), returning the table read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from arbora.functions.impurity import Impurity
from arbora.functions.vectors import shape_reason
from arbora.operators import routing
from arbora.operators.splits import unordered_arity_limit
from arbora.plans.grow import NODE_COLUMNS, TreeGrower, TreeParams, fit_trees, spread
from arbora.plans.scoring import ModelSet
from arbora.session import new_store_path, sized_side
from arbora.sources.catalog import FeatureSpec, load_feature_spec
from arbora.sources.ingest import NUM_CLASSES, clean_points
from arbora.operators.layout import column_store_rows
from arbora.sources.settings import validated_settings
from arbora.sources.tables import read_table

SPARSE_WIDTH = 5000
GRID_SCHEMA = (
    "setting_id int, node_id long, depth int, is_leaf boolean, n long, stats array<double>, impurity double, "
    "gain double, prediction double, feature int, kind string, threshold double, left_categories array<int>"
)


def write_table(df: DataFrame, spark: SparkSession, name: str, store: str | None = None) -> DataFrame:
    """Write ``df`` as parquet below the store and return it read back."""
    path = f"{store.rstrip('/')}/{name}" if store else new_store_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stored_points(spark: SparkSession, base: str, spec: FeatureSpec, store: str | None = None) -> DataFrame:
    """The clean points, written once for jobs that read them several times."""
    return write_table(clean_points(spark, base, spec), spark, "points", store)


def classification_rows(clean: DataFrame, tree: str | int = 0) -> DataFrame:
    t = F.lit(tree) if isinstance(tree, int) else F.col(tree)
    return clean.select(t.cast("long").alias("tree"), F.col("label").cast("int").alias("y"), "features", *[
        c for c in clean.columns if c not in ("label", "features", "tree", "y")
    ])


def regression_rows(clean: DataFrame, tree: str | int = 0) -> DataFrame:
    t = F.lit(tree) if isinstance(tree, int) else F.col(tree)
    ok = clean.filter(F.col("target").isNotNull() & ~F.isnan("target"))
    return ok.select(t.cast("long").alias("tree"), F.col("target").alias("y"), "features", *[
        c for c in ok.columns if c not in ("target", "features", "tree", "y")
    ])


def node_table(nodes: DataFrame) -> DataFrame:
    return nodes.select(*NODE_COLUMNS)


def fit_single(spark: SparkSession, base: str, impurity: str, max_depth: int, store: str | None = None,
               name: str = "tree") -> DataFrame:
    """Train one exact tree on the clean points (label for gini/entropy,
    target for variance) and write its node table."""
    imp = Impurity(impurity, NUM_CLASSES) if impurity != "variance" else Impurity("variance")
    params = TreeParams(imp, max_depth=max_depth).validate()
    spec = load_feature_spec(spark, base)
    clean = clean_points(spark, base, spec)
    rows = regression_rows(clean) if impurity == "variance" else classification_rows(clean)
    nodes = fit_trees(rows, spec, params)
    return write_table(node_table(nodes), spark, name, store)


def fit_classifier_gini(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Exact, unbinned, unpruned depth-5 Gini classification tree."""
    return fit_single(spark, base, "gini", 5, store, "gini-tree")


def fit_classifier_entropy(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Exact depth-5 classification tree with entropy impurity."""
    return fit_single(spark, base, "entropy", 5, store, "entropy-tree")


def fit_regressor_variance(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Exact depth-5 regression tree on the target with variance impurity."""
    return fit_single(spark, base, "variance", 5, store, "variance-tree")


def fit_deep_classifier(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Exact Gini classification tree grown to depth 20."""
    return fit_single(spark, base, "gini", 20, store, "deep-tree")


def fit_classifier_binary_ordered(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Exact depth-5 Gini tree that tells settled renewals from losses.

    Categories are ordered by their class balance, so the best prefix is the
    best of all ways to divide them.
    """
    params = TreeParams(Impurity("gini", 2), max_depth=5).validate()
    spec = load_feature_spec(spark, base)
    settled = read_table(spark, base, "renewals").where("renewed in (0, 1)").select("row_id", F.col("renewed").alias("label")).distinct()
    rows = classification_rows(clean_points(spark, base, spec).drop("label").join(settled, "row_id"))
    return write_table(node_table(fit_trees(rows, spec, params)), spark, "renewal-tree", store)


def fit_depth0(spark: SparkSession, base: str) -> DataFrame:
    """Single-leaf trees from global statistics, one row per task."""
    spec = load_feature_spec(spark, base)
    clean = clean_points(spark, base, spec)
    gini = Impurity("gini", NUM_CLASSES)
    var = Impurity("variance")
    cls = clean.agg(*gini.aggregations("label")).select(
        F.lit("classification").alias("task"), gini.count().cast("long").alias("n"),
        gini.stats_array().alias("stats"), gini.impurity().alias("impurity"), gini.prediction().alias("prediction"),
    )
    reg = clean.filter(F.col("target").isNotNull() & ~F.isnan("target")).agg(*var.aggregations("target")).select(
        F.lit("regression").alias("task"), F.col("n").cast("long").alias("n"),
        var.stats_array().alias("stats"), var.impurity().alias("impurity"), var.prediction().alias("prediction"),
    )
    return cls.unionByName(reg)


def _cut_at_depth(trees: DataFrame) -> DataFrame:
    """Trees as they would be if grown to ``max_depth`` only: deeper nodes go, and those at that depth are leaves."""
    last = F.col("depth") == F.col("max_depth")
    split = ["gain", "feature", "kind", "threshold", "left_categories", "num_categories"]
    return trees.where("depth <= max_depth").withColumns({c: F.when(~last, F.col(c)) for c in split} | {"is_leaf": F.col("is_leaf") | last})


def fit_each_setting(clean: DataFrame, spec: FeatureSpec, settings: DataFrame) -> DataFrame | None:
    """Grow one exact tree per row of ``settings`` on the clean points; None without settings.

    Settings sharing an impurity grow together as one batch of trees (rows are
    replicated once per tree of the batch), with depth, minimum gain, minimum rows
    and subset-search limit per tree.  Settings that differ in depth only share the
    deepest one's tree, of which every shallower tree is the upper part.
    """
    # Parameter sets are a small configuration table: one row per submitted set.
    chosen = settings.select("setting_id", F.col("impurity_norm").alias("impurity"), "max_depth", "max_bins", "min_info_gain", "min_instances").collect()
    out = []
    for imp_name in ("gini", "entropy", "variance"):
        alike: dict[tuple, list[Row]] = {}
        for r in chosen:
            if r["impurity"] == imp_name:
                searched = tuple(f for f, arity in spec.arities.items() if arity <= unordered_arity_limit(r["max_bins"]))
                alike.setdefault((r["min_info_gain"], r["min_instances"], searched), []).append(r)
        if not alike:
            continue
        imp = Impurity(imp_name, NUM_CLASSES) if imp_name != "variance" else Impurity("variance")
        deepest = [max(group, key=lambda r: (r["max_depth"], r["setting_id"])) for group in alike.values()]
        ids = [int(r["setting_id"]) for r in deepest]
        tp = settings.filter(F.col("setting_id").isin(ids)).select(
            F.col("setting_id").alias("tree"), "max_depth", "min_info_gain", "min_instances", "max_bins"
        )
        base_rows = regression_rows(clean) if imp_name == "variance" else classification_rows(clean)
        rows = spread(base_rows).withColumn("tree", F.explode(F.array(*[F.lit(i).cast("long") for i in ids])))
        grower = TreeGrower(spec, TreeParams(imp, max_depth=0), tree_params=tp, tree_params_rows=len(ids),
                            max_depth=max(int(r["max_depth"]) for r in deepest), even=True)
        trees = grower.fit(rows)
        for own, group in zip(ids, alike.values(), strict=True):
            wanted = F.explode(F.array(*[F.struct(F.lit(r["setting_id"]).alias("setting_id"), F.lit(r["max_depth"]).alias("max_depth")) for r in group]))
            shared = trees.where(F.col("tree") == own).select("*", wanted.alias("setting")).select("*", "setting.*")
            out.append(_cut_at_depth(shared).select(F.col("setting_id").cast("int"), *NODE_COLUMNS, "num_categories"))
    return reduce(DataFrame.unionByName, out) if out else None


def fit_settings_grid(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """One exact tree per valid submitted parameter set, all in one node table."""
    settings = validated_settings(read_table(spark, base, "fit_settings")).filter("valid")
    spec = load_feature_spec(spark, base) if settings.count() else FeatureSpec(0)
    trees = fit_each_setting(stored_points(spark, base, spec, store), spec, settings) if spec.num_features else None
    trees = spark.createDataFrame([], GRID_SCHEMA) if trees is None else trees.drop("num_categories")
    return write_table(trees, spark, "settings-trees", store)


def fit_per_entity(spark: SparkSession, base: str, store: str | None = None, min_rows: int = 50,
                   max_depth: int = 3) -> DataFrame:
    """One depth-3 Gini tree per account with at least ``min_rows`` clean points,
    all grown in one batch keyed by ``entity_id``."""
    params = TreeParams(Impurity("gini", NUM_CLASSES), max_depth=max_depth).validate()
    spec = load_feature_spec(spark, base)
    clean = clean_points(spark, base, spec)
    big = clean.groupBy("entity_id").count().filter(F.col("count") >= min_rows).select("entity_id")
    rows = classification_rows(clean.join(big, "entity_id", "left_semi"), tree="entity_id")
    nodes = fit_trees(rows, spec, params)
    return write_table(nodes.select(F.col("tree").alias("entity_id"), *NODE_COLUMNS), spark, "entity-trees", store)


def fit_from_column_blocks(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Depth-5 variance tree whose features come from the stored column blocks
    and targets from the clean rows; rows missing a feature are left out."""
    params = TreeParams(Impurity("variance"), max_depth=5).validate()
    spec = load_feature_spec(spark, base)
    cells = column_store_rows(read_table(spark, base, "column_blocks"), spec.num_features)
    targets = clean_points(spark, base, spec).filter(F.col("target").isNotNull() & ~F.isnan("target")).select(
        "row_id", "target"
    )
    rows = cells.join(targets, "row_id").select(F.lit(0).cast("long").alias("tree"), F.col("target").alias("y"),
                                                 "features")
    nodes = fit_trees(rows, spec, params)
    return write_table(node_table(nodes), spark, "column-block-tree", store)


def usable_sparse_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sparse rows with a valid 5000-wide vector: (row_id, label, ingested_at, indices, values)."""
    ok = read_table(spark, base, "sparse_points").dropDuplicates(["row_id"]).filter(shape_reason("features", SPARSE_WIDTH) == "ok")
    dense_idx = F.sequence(F.lit(0), F.lit(SPARSE_WIDTH - 1))
    return ok.select(
        "row_id", "label", "ingested_at",
        F.when(F.col("features.type") == 1, dense_idx).otherwise(F.col("features.indices")).alias("indices"),
        F.col("features.values").alias("values"),
    )


def sparse_training_rows(spark: SparkSession, base: str) -> DataFrame:
    """Usable sparse rows with a 0/1 label: (row_id, label, indices, values)."""
    return usable_sparse_rows(spark, base).filter(F.col("label").isin(0.0, 1.0)).drop("ingested_at")


def _sparse_fit(spark, rows: DataFrame, store, name, max_depth: int = 5) -> DataFrame:
    params = TreeParams(Impurity("gini", 2), max_depth=max_depth).validate()
    spec = FeatureSpec(SPARSE_WIDTH, {})
    pts = rows.select(F.lit(0).cast("long").alias("tree"), F.col("label").cast("int").alias("y"), "indices", "values")
    nodes = fit_trees(pts, spec, params, sparse=True)
    return write_table(node_table(nodes), spark, name, store)


def unusable_sparse_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct sparse rows that no tree is trained on, with the first reason: a vector's shape, or ``bad_label``."""
    shape = shape_reason("features", SPARSE_WIDTH)
    known = F.coalesce(F.col("label").isin(0.0, 1.0), F.lit(False))
    reason = F.when(shape != "ok", shape).when(~known, "bad_label")
    rows = read_table(spark, base, "sparse_points").dropDuplicates(["row_id"])
    return rows.withColumn("reason", reason).where("reason is not null")


def fit_sparse_classifier(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Depth-5 Gini tree over the 5000 sparse positions (binary label).

    Rows it cannot be trained on are written to the table ``sparse-rows-set-aside`` of the store.
    """
    write_table(unusable_sparse_rows(spark, base), spark, "sparse-rows-set-aside", store)
    return _sparse_fit(spark, sparse_training_rows(spark, base), store, "sparse-tree")


def classify_new_sparse_rows(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Train a depth-15 tree on the sparse rows ingested before June 2026 and classify all later ones.

    Rows stay sparse: the walk looks a tested position up among the stored ones.
    """
    rows = usable_sparse_rows(spark, base)
    late = F.col("ingested_at") >= F.lit("2026-06-01 00:00:00+00:00").cast("timestamp")
    nodes = _sparse_fit(spark, rows.filter(~late & F.col("label").isin(0.0, 1.0)), store, "deep-sparse-tree", max_depth=15)
    stored = nodes.select("*", F.lit(0).alias("model_id"), F.lit("classification").alias("task"), F.lit(None).cast("int").alias("num_categories"))
    models = ModelSet(stored)
    walked = models.walk(rows.filter(late).withColumn("model_id", F.lit(0)), features="values", indices="indices")
    share = (F.get("stats", F.lit(1)) / F.col("n")).alias("probability")
    leaves = sized_side(spark, nodes.select(F.col("node_id").alias("leaf_id"), share), models.node_rows)
    return walked.join(leaves, "leaf_id").select("row_id", "leaf_id", "prediction", "probability")


def fit_sparse_from_columns(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The sparse tree trained from the sparse column store plus labels.

    Rows are regrouped from the (block, feature) records of the column store
    (their non-zero entries), so no dense or row-vector decoding of the raw
    table happens; labels come from the distinct valid sparse rows.
    """
    from arbora.operators.layout import columns_sparse_store, sparse_rows_from_columns

    rows = sparse_training_rows(spark, base)
    columns = columns_sparse_store(rows.select("row_id", "indices", "values"), SPARSE_WIDTH)
    entries = sparse_rows_from_columns(columns)
    labelled = rows.select("row_id", "label").join(entries, "row_id", "left").select(
        "row_id", "label",
        F.coalesce("indices", F.array().cast("array<int>")).alias("indices"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )
    return _sparse_fit(spark, labelled, store, "sparse-column-tree")


# -- inspection of the Gini tree's growth ------------------------------------

def split_candidates_level2(spark: SparkSession, base: str) -> DataFrame:
    """Best split of every feature at each depth-2 node of the Gini tree."""
    params = TreeParams(Impurity("gini", NUM_CLASSES), max_depth=3).validate()
    spec = load_feature_spec(spark, base)
    rows = classification_rows(clean_points(spark, base, spec))
    levels: list = []
    nodes = TreeGrower(spec, params).fit(rows, levels_out=levels)
    per_feature = [frame for depth, frame in levels if depth == 2]
    nodes2 = nodes.filter((F.col("depth") == 2) & (F.col("impurity") > 0)).select("node_id")
    grid = nodes2.select("node_id", F.explode(F.sequence(F.lit(0), F.lit(spec.num_features - 1))).alias("feature"))
    if per_feature:
        best = per_feature[0].select("node_id", "feature", "threshold", "left_categories", "gain")
        grid = grid.join(best, ["node_id", "feature"], "left")
    else:
        grid = grid.select("*", F.lit(None).cast("double").alias("threshold"),
                           F.lit(None).cast("array<int>").alias("left_categories"),
                           F.lit(None).cast("double").alias("gain"))
    return grid.select("node_id", "feature", "threshold", "left_categories",
                       F.coalesce("gain", F.lit(0.0)).alias("gain"))


def level_profile(nodes: DataFrame, max_depth: int) -> DataFrame:
    """Work that each level of a classification tree brought: its nodes, those
    searched for a split with their rows, and the rows moved on to children."""
    classes = F.size(F.filter("stats", lambda count: count > 0))
    searched = (F.col("depth") < max_depth) & (classes > 1)
    sought = F.when(searched, F.col("n")).otherwise(0)
    return nodes.groupBy("depth").agg(
        F.count(F.lit(1)).alias("nodes"), F.count_if(searched).alias("frontier_nodes"),
        F.sum(sought).alias("frontier_rows"), F.max(sought).alias("largest_node"),
        F.sum(F.when(F.col("is_leaf"), 0).otherwise(F.col("n"))).alias("routed_rows"),
    )


def fit_level_profile(spark: SparkSession, base: str) -> DataFrame:
    """Grow the depth-20 Gini tree and profile its levels, to size training runs."""
    return level_profile(fit_deep_classifier(spark, base), 20)


def tree_walk(rows: DataFrame, nodes: DataFrame, keys: list[str], steps: int) -> DataFrame:
    """Route dense rows (keys..., features) through trained node tables to the
    node reached after at most ``steps`` levels; adds ``node_id``."""
    internal = nodes.filter(~F.col("is_leaf") & (F.col("depth") < steps))
    splits = routing.split_table(internal, keys)
    count, listed = internal.agg(F.count("*"), F.sum(F.greatest(F.size("left_categories"), F.lit(0)))).first()
    return routing.walk(rows, splits, keys, steps, routing.dense_value(), count, listed or 0)


def assign_depth3(spark: SparkSession, base: str) -> DataFrame:
    """Node of every clean point after three levels of the Gini tree."""
    spec = load_feature_spec(spark, base)
    clean = clean_points(spark, base, spec)
    nodes = fit_trees(classification_rows(clean), spec,
                      TreeParams(Impurity("gini", NUM_CLASSES), max_depth=5)).drop("tree")
    walked = tree_walk(clean.select("row_id", "features"), nodes, [], 3)
    return walked.select("row_id", "node_id", (F.length(F.bin("node_id")) - 1).cast("int").alias("depth"))


def fit_and_score_training(spark: SparkSession, base: str, store: str | None = None,
                           max_depth: int = 5) -> DataFrame:
    """Train the Gini tree, write it, then score its own training rows: the
    leaf reached, its prediction and the leaf's share of the predicted class."""
    params = TreeParams(Impurity("gini", NUM_CLASSES), max_depth=max_depth).validate()
    spec = load_feature_spec(spark, base)
    clean = clean_points(spark, base, spec)
    nodes = write_table(fit_trees(classification_rows(clean), spec, params).drop("tree"), spark, "scored-tree", store)
    walked = tree_walk(clean.select("row_id", "label", "features"), nodes, [], max_depth)
    # A depth-d binary tree has fewer than 2^(d+1) nodes: a proven broadcast bound.
    leaves = nodes.select("node_id", "prediction", "stats", "n")
    scored = walked.join(sized_side(spark, leaves, 2 ** (max_depth + 1)), "node_id").select(
        "row_id", F.col("node_id").alias("leaf_id"), "prediction",
        (F.get(F.col("stats"), F.col("prediction").cast("int")) / F.col("n")).alias("probability"),
        (F.col("prediction") == F.col("label")).alias("correct"),
    )
    return write_table(scored, spark, "scored-rows", store)
