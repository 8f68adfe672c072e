"""Shuffle a corpus of any size into shards of equal row counts.

Two passes: rows are scattered over buckets that fit in memory by a seeded hash,
then each bucket is put into random order by a Fisher-Yates shuffle and written.
Laid end to end the shuffled buckets are a random order of the corpus, and each
shard is one stretch of it, so a bucket is written to one or two shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.llm.batches import without
from arbora.session import new_store_path
from arbora.sources.tables import table_path

BUCKET_BYTES = 24 << 20


def shuffle_into_shards(
    documents: DataFrame, *, shards: int = 40, seed: int = 1, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Give every row a ``shard`` and its ``slot`` there, in an order that depends on the seed alone.

    Shards differ by one row at most and slots have no gaps.  All input columns
    stay but for any named like the two added ones.  A null text counts as
    empty, a null id as any other; rows equal in id and text are interchangeable.
    """
    documents = without(documents, ["shard", "slot", "_bucket"])
    size = documents.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + F.lit(64))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    scattered = documents.withColumn("_bucket", F.pmod(F.xxhash64(F.lit(seed), id_column, text_column), F.lit(buckets)))
    held = np.zeros(buckets, np.int64)
    for row in scattered.groupBy("_bucket").count().collect():  # a number for each bucket of many megabytes
        held[row["_bucket"]] = row["count"]
    first, total = np.cumsum(held) - held, int(held.sum())
    kinds = T.StructType([*documents.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])

    def shuffled(key: tuple, rows: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        rows = rows.drop_columns("_bucket")
        order = np.array(pa.compute.sort_indices(rows.select([id_column, text_column]), [(id_column, "ascending"), (text_column, "ascending")]))
        np.random.default_rng([seed, bucket]).shuffle(order)  # Fisher-Yates, from an order that a rerun finds again
        place = first[bucket] + np.arange(len(order))
        shard = ((place + 1) * shards - 1) // total
        return rows.take(pa.array(order)).append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(place - shard * total // shards))

    return scattered.repartition(buckets, "_bucket").groupBy("_bucket").applyInArrow(shuffled, kinds)


def write_shards(documents: DataFrame, path: str, **options) -> DataFrame:
    """Write the shuffled shards below ``path``, a folder for each, and return them as read back."""
    shuffled = shuffle_into_shards(documents, **options)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(shuffled.schema).parquet(path)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ``documents`` into 40 shuffled shards and describe each row from the files."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    return write_shards(documents, new_store_path(spark, "shards")).select(
        "doc_id",
        (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
