"""Declared schemas and readers for the tables the jobs consume.

Every reader passes an explicit schema, so no job depends on schema inference
and a file with drifted types fails at read time instead of mid-training.
Parquet column pruning and filter pushdown apply as usual.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Stored form of an ML vector: type 1 dense (values hold every position),
# type 0 sparse (size, ascending indices, stored values).
VECTOR = T.StructType(
    [
        T.StructField("type", T.ByteType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "labeled_points": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("entity_id", T.LongType()),
            T.StructField("observed_at", T.TimestampType()),
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("label", T.DoubleType()),
            T.StructField("target", T.DoubleType()),
            T.StructField("features", VECTOR),
        ]
    ),
    "column_blocks": T.StructType(
        [
            T.StructField("block_id", T.LongType()),
            T.StructField("feature", T.IntegerType()),
            T.StructField("row_ids", T.ArrayType(T.LongType())),
            T.StructField("values", T.ArrayType(T.DoubleType())),
        ]
    ),
    "sparse_points": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("label", T.DoubleType()),
            T.StructField("features", VECTOR),
            T.StructField("ingested_at", T.TimestampType()),
        ]
    ),
    "scoring_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("model_id", T.LongType()),
            T.StructField("entity_id", T.LongType()),
            T.StructField("event_time", T.TimestampType()),
            T.StructField("arrived_at", T.TimestampType()),
            T.StructField("features", VECTOR),
            T.StructField("outcome", T.DoubleType()),
        ]
    ),
    "tree_models": T.StructType(
        [
            T.StructField("model_id", T.LongType()),
            T.StructField("node_id", T.LongType()),
            T.StructField("task", T.StringType()),
            T.StructField("num_classes", T.IntegerType()),
            T.StructField("is_leaf", T.BooleanType()),
            T.StructField("prediction", T.DoubleType()),
            T.StructField("impurity", T.DoubleType()),
            T.StructField("gain", T.DoubleType()),
            T.StructField("feature", T.IntegerType()),
            T.StructField("kind", T.StringType()),
            T.StructField("threshold", T.DoubleType()),
            T.StructField("left_categories", T.ArrayType(T.IntegerType())),
            T.StructField("num_categories", T.IntegerType()),
        ]
    ),
    "feature_catalog": T.StructType(
        [
            T.StructField("feature", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("arity", T.IntegerType()),
        ]
    ),
    "renewals": T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("renewed", T.DoubleType()),
            T.StructField("town", T.StringType()),
            T.StructField("offer", T.StringType()),
        ]
    ),
    "leaf_counts": T.StructType(
        [
            T.StructField("model_id", T.LongType()),
            T.StructField("node_id", T.LongType()),
            T.StructField("class_counts", T.ArrayType(T.DoubleType())),
        ]
    ),
    "fit_settings": T.StructType(
        [
            T.StructField("setting_id", T.IntegerType()),
            T.StructField("task", T.StringType()),
            T.StructField("impurity", T.StringType()),
            T.StructField("max_depth", T.IntegerType()),
            T.StructField("max_bins", T.IntegerType()),
            T.StructField("min_info_gain", T.DoubleType()),
            T.StructField("min_instances", T.IntegerType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_stream(spark: SparkSession, base: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(base, name)
    if os.path.isfile(path):
        # A file stream watches a folder: watch the table's folder for its file name.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
