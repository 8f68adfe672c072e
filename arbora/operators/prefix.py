"""Running sums over ordered values within groups, safe for huge groups.

A split search needs, per (tree, node, feature), the cumulative label
statistics of all values up to each candidate threshold.  A window partitioned
by the group puts each group in one task; at the root a single group holds
every distinct value of a feature, which at scale is one task doing a third
of the work or more.

``running_sums(..., ranged=True)`` spreads every group over many tasks:

1. range-partition rows by (group, value), so each task gets a contiguous,
   balanced slice of the global order and a big group spans many slices;
2. running sums within each (slice, group) and the slice totals, one window;
3. a tiny table of slice totals per group (at most slices + groups rows)
   turned into offsets by a second window over slices;
4. offsets joined back and added.

The running sums and slice totals are written with a reliable checkpoint
before the offsets are taken from them: slice ids come from the range
exchange, and two separate runs of it (a plan whose branches are pruned
differently, or a recomputation after executor loss) may cut the ranges at
other points, so both sides must read the same materialized slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arbora.session import checkpoint_dir


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: str,
    cols: list[str],
    prefix: str,
    ranged: bool = False,
    num_partitions: int = 200,
) -> DataFrame:
    """Add ``prefix + c`` = sum of ``c`` over rows of the same ``keys`` whose
    ``order`` value is at most this row's (``order`` unique within a group)."""
    if not ranged:
        w = Window.partitionBy(*keys).orderBy(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.select("*", *[F.sum(c).over(w).alias(prefix + c) for c in cols])

    sliced = df.repartitionByRange(num_partitions, *keys, order).withColumn(
        "_slice", F.spark_partition_id()
    )
    w_run = Window.partitionBy("_slice", *keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_slice = Window.partitionBy("_slice", *keys)
    checkpoint_dir(df.sparkSession)
    local = sliced.select(
        "*",
        *[F.sum(c).over(w_run).alias("_run_" + c) for c in cols],
        *[F.sum(c).over(w_slice).alias("_tot_" + c) for c in cols],
    ).checkpoint()
    slices = local.groupBy("_slice", *keys).agg(*[F.max("_tot_" + c).alias("_tot_" + c) for c in cols])
    w_before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        "_slice", *keys,
        *[F.coalesce(F.sum("_tot_" + c).over(w_before), F.lit(0)).alias("_off_" + c) for c in cols],
    )
    joined = local.join(offsets, ["_slice", *keys])
    return joined.select(
        *df.columns,
        *[(F.col("_run_" + c) + F.col("_off_" + c)).alias(prefix + c) for c in cols],
    )
