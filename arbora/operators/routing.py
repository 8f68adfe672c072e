"""Routing rows through tree splits with equi-joins on (tree, node).

A row's node at depth d follows from its features and the splits of levels
0..d-1, so rows carry no training state: each level joins the rows with that
level's split table (broadcast when its counted size allows) and computes the
child id ``2 * node + (0 if left else 1)``.  Rows whose node has no split drop
out (training) or stay where they are (scoring).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arbora.functions.vectors import is_category
from arbora.session import sized_side

SPLIT_COLUMNS = ["s_feature", "s_kind", "s_threshold", "s_left", "s_num_categories"]


def dense_value(features: str = "features") -> Column:
    """Value of the split feature in a dense ARRAY<DOUBLE>."""
    return F.get(F.col(features), F.col("s_feature"))


def sparse_value(indices: str = "indices", values: str = "values") -> Column:
    """Value of the split feature in a sparse row: the stored entry or 0.0."""
    pos = F.array_position(F.col(indices), F.col("s_feature"))
    return F.coalesce(F.get(F.col(values), (pos - 1).cast("int")), F.lit(0.0))


def goes_left(value: Column, chained: bool = False) -> Column:
    """Split test against the ``s_*`` columns.

    Continuous: ``value <= threshold`` (NaN goes right).  Categorical: a value
    that is a category in ``[0, num_categories)`` goes left iff it is listed;
    any other value goes left iff the list holds more than half of the
    categories (``num_categories div 2``), i.e. it follows the larger side.

    With ``chained``, a lambda looks the value up, which keeps each of several steps in
    generated code of its own: the JVM would leave one method with all of them uncompiled.
    """
    left = F.col("s_left")
    ncat = F.col("s_num_categories")
    known = is_category(value, ncat)
    listed = F.exists(left, lambda category: category == value) if chained else F.array_contains(left, F.when(known, value).cast("int"))
    unknown_left = F.size(F.array_distinct(left)) > F.floor(ncat / 2)
    categorical = F.when(known, F.coalesce(listed, F.lit(False))).otherwise(unknown_left)
    continuous = F.coalesce(value <= F.col("s_threshold"), F.lit(False))
    return F.when(F.col("s_kind") == "continuous", continuous).otherwise(categorical)


def split_table(nodes: DataFrame, keys: list[str]) -> DataFrame:
    """Internal nodes as (keys..., node_id, s_*) for routing."""
    return nodes.filter(~F.col("is_leaf")).select(
        *keys, "node_id",
        F.col("feature").alias("s_feature"),
        F.col("kind").alias("s_kind"),
        F.col("threshold").alias("s_threshold"),
        F.col("left_categories").alias("s_left"),
        F.col("num_categories").alias("s_num_categories"),
    )


def step(rows: DataFrame, splits: DataFrame, keys: list[str], value: Column, split_rows: int,
         keep_unsplit: bool, listed: int = 0) -> DataFrame:
    """Move rows one level down.  ``keep_unsplit`` keeps rows whose node has
    no split (scoring); otherwise they are dropped (training).  ``listed`` bounds
    the categories that all splits list together."""
    spark = rows.sparkSession
    how = "left" if keep_unsplit else "inner"
    joined = rows.join(sized_side(spark, splits, split_rows, listed), [*keys, "node_id"], how)
    # The old node_id appears once in the new one: steps chained in one plan
    # then grow the expression by a constant per step.  (A form naming it
    # twice doubles in size per step once the optimizer inlines it.)
    split = F.col("s_feature").isNotNull()
    moved = (
        F.col("node_id") * F.when(split, F.lit(2)).otherwise(F.lit(1))
        + F.when(split & ~goes_left(value, chained=keep_unsplit), F.lit(1)).otherwise(F.lit(0))
    )
    return joined.withColumn("node_id", moved.cast("long")).drop(*SPLIT_COLUMNS)


def walk(rows: DataFrame, splits: DataFrame, keys: list[str], steps: int, value: Column,
         split_rows: int, listed: int = 0) -> DataFrame:
    """Route every row from node 1 down to a leaf of its tree.

    ``splits`` holds the internal nodes of all trees (see ``split_table``);
    ``steps`` is the greatest depth to walk.  Each step is one hash join
    against the split table, broadcast when ``split_rows`` and ``listed`` allow.
    """
    cur = rows.withColumn("node_id", F.lit(1).cast("long"))
    for _ in range(steps):
        cur = step(cur, splits, keys, value, split_rows, keep_unsplit=True, listed=listed)
    return cur
