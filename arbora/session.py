"""Session helpers: shared checkpoint folder, table store and join sizing.

Lineage of iterative jobs (tree growth, model import) is cut with reliable
``DataFrame.checkpoint()`` into the folder the cluster names in
``spark.checkpoint.dir``.  Written tables (clean points, node tables, scored
rows) go to a store folder below it unless the caller names one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest small side (rows) that is broadcast in a join; beyond it the join
# shuffles both sides and adaptive execution splits skewed partitions.
BROADCAST_ROWS_CONF = "arbora.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 2_000_000

# Its largest size in bytes, since rows with lists may be few and still large.
BROADCAST_BYTES_CONF = "arbora.broadcast.maxBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# Largest group (rows of one tree node) whose running sums are computed by a
# single window task; bigger nodes use the range-partitioned prefix sum.
WINDOW_GROUP_CONF = "arbora.window.maxGroupRows"
DEFAULT_WINDOW_GROUP_ROWS = 4_000_000

# Largest tree node whose subtree is grown by a single task, as rows x values a
# row stores x (label statistics + 4); about 8 bytes each, with a few copies.
SUBTREE_CELLS_CONF = "arbora.subtree.maxCells"
DEFAULT_SUBTREE_CELLS = 30_000_000


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it only when unset.

    On a cluster the folder must be given as ``spark.checkpoint.dir`` (a shared
    file system).  Only a local-mode session without one gets a fresh folder
    under the machine's temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="arbora-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(HDFS, S3, ...) so iterative jobs survive executor loss"
    )


def default_store(spark: SparkSession) -> str:
    """Folder for tables written by jobs when the caller names none."""
    return checkpoint_dir(spark).rstrip("/") + "/arbora-store"


def new_store_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the store, unique to this call."""
    return f"{default_store(spark)}/{name}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """Frames of one job, kept as Parquet below the shared store until it ends.

    Unlike a checkpoint, a frame read back has the size of its files, so the
    planner's estimates stay small however many frames follow from each other.
    ``close`` deletes the folder made for them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.count = spark, new_store_path(spark, name), 0

    def keep(self, frame: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def close(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _int_conf(spark: SparkSession, key: str, default: int) -> int:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return int(value) if value is not None else default


def broadcast_row_limit(spark: SparkSession) -> int:
    return _int_conf(spark, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)


def window_group_limit(spark: SparkSession) -> int:
    return _int_conf(spark, WINDOW_GROUP_CONF, DEFAULT_WINDOW_GROUP_ROWS)


def subtree_cell_limit(spark: SparkSession) -> int:
    return _int_conf(spark, SUBTREE_CELLS_CONF, DEFAULT_SUBTREE_CELLS)


def sized_side(spark: SparkSession, small: DataFrame, rows: int, listed: int = 0) -> DataFrame:
    """Mark ``small`` for broadcast when its known size is within the limits.

    ``rows`` must be a proven bound (a count taken by the caller, or a bound
    that follows from metadata such as the number of features), and so must
    ``listed``, the values that its array columns hold in all rows together.
    Each value counts as 8 bytes.  Past a limit the side is returned as is and
    the planner shuffles it.
    """
    size = 8 * (rows * (len(small.columns) + 2) + listed)
    if rows <= broadcast_row_limit(spark) and size <= _int_conf(spark, BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES):
        return F.broadcast(small)
    return small


def shuffle_partitions(spark: SparkSession) -> int:
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        return 200
