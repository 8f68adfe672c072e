"""Row store <-> column store conversion and column-store audits.

A column store holds, per block of consecutive rows (in row_id order) and per
feature, the block's row ids and that feature's values.  Rows are numbered
globally without a single-partition window: a range-partitioned running count
(``operators.prefix``) gives each row its position, and blocks of 4096
positions are grouped with one aggregation keyed by (block, feature), so no
task ever holds more than one block of one feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbora.functions.vectors import zero_normalized
from arbora.operators.prefix import running_sums
from arbora.session import shuffle_partitions

BLOCK_ROWS = 4096


def number_rows(df: DataFrame, order: str = "row_id") -> DataFrame:
    """Add ``position`` 0..N-1 in ``order`` (unique) using a range-partitioned
    running count, so numbering spreads over all tasks."""
    counted = running_sums(df.withColumn("_one", F.lit(1).cast("long")), [], order, ["_one"], "pos_",
                           ranged=True, num_partitions=shuffle_partitions(df.sparkSession))
    return counted.withColumn("position", F.col("pos__one") - 1).drop("_one", "pos__one")


def _sorted_lists(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Group cells (keys..., row_id, value) into row_ids / values sorted by row_id."""
    return cells.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("row_id", "value"))).alias("_c")).select(
        *keys,
        F.col("_c.row_id").alias("row_ids"),
        F.col("_c.value").alias("values"),
    )


def columns_dense(rows: DataFrame, num_features: int) -> DataFrame:
    """Dense column store of rows (row_id, features ARRAY<DOUBLE>):
    one record per (block, feature) with all the block's rows."""
    numbered = number_rows(rows.select("row_id", "features"))
    cells = numbered.select(
        (F.col("position") / BLOCK_ROWS).cast("int").alias("block"), "row_id",
        F.posexplode("features").alias("feature", "value"),
    ).select("block", F.col("feature").cast("int").alias("feature"), "row_id", "value")
    return _sorted_lists(cells, ["block", "feature"]).select("block", "feature", "row_ids", "values")


def columns_sparse_store(rows: DataFrame, width: int) -> DataFrame:
    """Sparse column store of rows (row_id, indices, values): per (block,
    feature) the rows holding a non-zero value; every feature of every block
    has a record, empty when no row of the block holds it."""
    numbered = number_rows(rows.select("row_id", "indices", "values"))
    blocked = numbered.withColumn("block", (F.col("position") / BLOCK_ROWS).cast("int"))
    cells = blocked.select(
        "block", "row_id", F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("values").alias("value")))
    ).filter(F.col("value") != 0.0)
    lists = _sorted_lists(cells, ["block", "feature"])
    grid = blocked.select("block").distinct().select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("feature")
    )
    return grid.join(lists, ["block", "feature"], "left").select(
        "block", "feature",
        F.coalesce("row_ids", F.array().cast("array<bigint>")).alias("row_ids"),
        F.coalesce("values", F.array().cast("array<double>")).alias("values"),
    )


def sparse_rows_from_columns(columns: DataFrame) -> DataFrame:
    """Rows (row_id, indices, values) rebuilt from a sparse column store."""
    cells = columns.select(
        "feature", F.inline(F.arrays_zip(F.col("row_ids").alias("row_id"), F.col("values").alias("value")))
    )
    return cells.groupBy("row_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("feature").cast("int").alias("f"), "value"))).alias("_e")
    ).select("row_id", F.col("_e.f").alias("indices"), F.col("_e.value").alias("values"))


def column_cells(blocks: DataFrame) -> DataFrame:
    """Cells (block_id, feature, row_id, value) of stored column blocks;
    exact duplicate records count once."""
    distinct = blocks.dropDuplicates(["block_id", "feature"])
    return distinct.select(
        "block_id", "feature",
        F.inline(F.arrays_zip(F.col("row_ids").alias("row_id"), F.col("values").alias("value"))),
    )


def column_store_rows(blocks: DataFrame, num_features: int) -> DataFrame:
    """Row vectors (row_id, features) from stored column blocks, keeping only
    rows that have a cell for every feature 0..num_features-1."""
    cells = column_cells(blocks)
    per_row = cells.groupBy("row_id").agg(
        F.array_sort(F.array_distinct(F.collect_list(F.struct("feature", "value")))).alias("_c")
    )
    complete = per_row.filter(
        (F.size("_c") == num_features)
        & (F.size(F.array_distinct(F.col("_c.feature"))) == num_features)
        & (F.array_min(F.col("_c.feature")) == 0)
        & (F.array_max(F.col("_c.feature")) == num_features - 1)
    )
    return complete.select("row_id", F.col("_c.value").alias("features"))


def column_blocks_audit(blocks: DataFrame, clean: DataFrame, num_features: int) -> DataFrame:
    """Per stored block: distinct records, duplicates, missing features, rows
    and cells disagreeing with the clean rows (NaN equals NaN, -0.0 equals 0.0)."""
    records = blocks.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("stored"),
        F.count_distinct("feature").alias("records"),
        F.max(F.size("row_ids")).alias("rows"),
    )
    cells = column_cells(blocks)
    truth = clean.select("row_id", F.col("features").alias("_truth"))
    checked = cells.join(truth, "row_id", "left").select(
        "block_id",
        F.when(
            F.col("_truth").isNull(), F.lit(True)
        ).otherwise(
            ~zero_normalized(F.get(F.col("_truth"), F.col("feature"))).eqNullSafe(zero_normalized(F.col("value")))
        ).alias("bad"),
    )
    bad = checked.groupBy("block_id").agg(F.count_if("bad").alias("mismatches"))
    return records.join(bad, "block_id", "left").select(
        "block_id",
        F.col("records").cast("int").alias("records"),
        (F.col("stored") - F.col("records")).cast("int").alias("duplicates"),
        (F.lit(num_features) - F.col("records")).cast("int").alias("missing_features"),
        F.col("rows").cast("int").alias("rows"),
        F.coalesce("mismatches", F.lit(0)).cast("long").alias("mismatches"),
    )


def nonzeros_dense(rows: DataFrame, width: int, table_name: str) -> DataFrame:
    """Non-zero count per position of dense rows (features ARRAY<DOUBLE>);
    NaN and infinities count, -0.0 does not."""
    return _nonzeros(rows.select(F.posexplode("features").alias("feature", "value")), width, table_name)


def nonzeros_sparse(rows: DataFrame, width: int, table_name: str) -> DataFrame:
    """Non-zero count per position of sparse rows (indices, values), zero
    counts included for positions never stored."""
    cells = rows.select(F.inline(F.arrays_zip(F.col("indices").alias("feature"), F.col("values").alias("value"))))
    return _nonzeros(cells, width, table_name)


def _nonzeros(cells: DataFrame, width: int, table_name: str) -> DataFrame:
    """Non-zero count of every position below ``width``, those without cells included."""
    counts = cells.groupBy("feature").agg(F.count_if(F.col("value") != 0.0).alias("nonzeros"))
    every = cells.sparkSession.range(width).select(F.col("id").cast("int").alias("feature"))
    return every.join(counts, "feature", "left").select(
        F.lit(table_name).alias("table_name"), "feature", F.coalesce("nonzeros", F.lit(0)).cast("long").alias("nonzeros")
    )
