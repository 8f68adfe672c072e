"""Prepare a text corpus for training: clean it, mix it and cut it into shards.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)``, where
``docs`` is what the step before kept and ``folder`` holds the raw tables, and
returns a DataFrame.  ``run`` applies all of them, with each result written to
the shared store, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arbora.llm import contamination, language, mixing, sharding, simhash
from arbora.session import new_store_path
from arbora.sources.tables import table_path

#: Part of the corpus's tokens that the mix keeps.  Each document is used once, so the sources that
#: exceed their weight the most give up the rest.
MIX_SHARE = 0.9


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is recognised."""
    named = language.identify_languages(docs, language.learn_languages(docs))
    return named.where("accepted").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link within four bits."""
    return simhash.keep_one_of_each(docs, shingle=4, max_bits=4)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no item of the ``benchmark`` table."""
    return contamination.remove_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Even out domains, languages and sources, using no document twice."""
    return mixing.mix(docs, mixing.source_tree(), share=MIX_SHARE, max_epochs=1).select(*docs.columns)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shuffle what is left and give each document its shard and slot."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_items", remove_benchmark_items),
    ("mix_sources", mix_sources),
    ("shuffle_into_shards", shuffle_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = new_store_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
