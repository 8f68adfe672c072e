"""Mix a corpus to target weights over a tree such as domain, language and source.

The token budget is shared out from the root down.  Among siblings each gets its
weight's share, but no more than its documents can give over the allowed epochs;
what one cannot use goes to its siblings.  A branch is bounded by all that lies
below it, so a shortage reaches an ancestor's siblings only when the whole
branch is used up.  Each leaf then takes its documents in a seeded order, epoch
after epoch, until its budget is spent.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.llm.batches import without
from arbora.session import sized_side
from arbora.sources.tables import table_path

LEVELS = ("domain", "lang", "source")
SLOTS = 4096  # stretches of a leaf's seeded order; only the one where the budget ends is sorted


def word_count(text: str) -> Column:
    """Words of a text column, the token measure of a mix; null and blank texts have none."""
    trimmed = F.trim(F.regexp_replace(text, r"[ \t-\r]+", " "))
    return F.coalesce(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "))) + (trimmed != "").cast("int"), F.lit(0)).cast("long")


def share_out(leaves: DataFrame, levels: list[str], weights: Mapping[tuple, float], total: Column | float) -> DataFrame:
    """Add each leaf's ``budget`` to ``leaves`` (the levels and ``capacity``).

    ``weights`` gives a node's weight among its siblings by its path from the
    root; one that is not named weighs 1.
    """
    shared = leaves.withColumn("budget", F.lit(total).cast("double"))
    for depth in range(1, len(levels) + 1):
        path, above = levels[:depth], levels[: depth - 1]
        nodes = shared.groupBy(*path).agg(F.sum("capacity").alias("most"), F.first("budget").alias("given"))
        weight = F.lit(1.0)
        for name, value in weights.items():
            if len(name) == depth:
                same = F.lit(True)
                for level, part in zip(path, name, strict=True):
                    same &= F.col(level) == F.lit(part)
                weight = F.when(same, F.lit(float(value))).otherwise(weight)
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        fullest = siblings.orderBy(F.col("most") / F.col("weight"), *path)
        nodes = (
            nodes.withColumn("weight", weight)
            .where("weight > 0")
            .withColumn("most_so_far", F.sum("most").over(fullest))
            .withColumn("weight_after", F.sum("weight").over(siblings) - F.sum("weight").over(fullest))
            .withColumn("full", F.expr("most_so_far + weight_after * most / weight <= given"))
            .withColumn("used_up", F.sum(F.expr("if(full, most, 0)")).over(siblings))
            .withColumn("open_weight", F.sum(F.expr("if(full, 0, weight)")).over(siblings))
            .withColumn("budget", F.expr("if(full, most, weight * (given - used_up) / open_weight)"))
        )
        shared = shared.drop("budget").join(nodes.select(*path, "budget"), path, "left").fillna(0.0, ["budget"])
    return shared


def mix(
    documents: DataFrame,
    levels: Mapping[str, Column],
    *,
    weights: Mapping[tuple, float] | None = None,
    tokens: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 4,
    seed: int = 1,
    id_column: str = "doc_id",
) -> DataFrame:
    """Select documents for a mix of ``share`` times the corpus's tokens.

    ``levels`` names the tree's levels from the root and the value of each for a
    row; a null value is a branch of its own, named by the empty text.  Every
    chosen row comes once for each ``epoch`` it is taken in (from 0), with all
    its columns but for ones named ``epoch``.  A leaf's last epoch ends with the
    last document that fits into its budget.  A row without tokens is part of
    every epoch that its leaf reaches.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    own = without(documents, ["epoch"])
    counted = own.withColumns(
        dict(zip(names, (F.coalesce(c.cast("string"), F.lit("")) for c in levels.values()), strict=True))
        | {"_tokens": F.coalesce(word_count("text") if tokens is None else tokens, F.lit(0)).cast("long")}
    )
    sums = counted.groupBy(*names).agg(F.sum("_tokens").alias("held")).checkpoint()
    row = sums.agg(F.count("*"), F.sum("held")).first()
    total = share * (row[1] or 0)
    leaves = share_out(sums.withColumn("capacity", F.col("held") * F.lit(float(max_epochs))), names, weights or {}, total)
    leaves = leaves.withColumn("_full", F.floor((F.col("budget") + 1e-6) / F.greatest("held", F.lit(1))).cast("int")).select(
        *names, "_full", (F.col("budget") + 1e-6 - F.col("_full") * F.col("held")).alias("_rest")
    ).checkpoint()
    draw = F.xxhash64(F.lit(seed), "_full", id_column)
    placed = counted.join(sized_side(documents.sparkSession, leaves, row[0]), names).withColumn("_draw", draw).withColumn("_slot", F.pmod("_draw", F.lit(SLOTS)))
    slots = placed.where("_rest > 0").groupBy(*names, "_slot", "_rest").agg(F.sum("_tokens").alias("held"))
    so_far = F.sum("held").over(Window.partitionBy(*names).orderBy("_slot"))
    ends = slots.withColumn("_after", so_far).where("_after > _rest").groupBy(*names).agg(F.min(F.struct("_slot", (F.col("_after") - F.col("held")).alias("before"))).alias("_end")).checkpoint()
    placed = placed.join(sized_side(documents.sparkSession, ends, row[0]), names, "left")
    inside = (F.col("_rest") > 0) & (F.col("_end").isNull() | (F.col("_slot") < F.col("_end._slot")))
    at_end = F.coalesce((F.col("_rest") > 0) & (F.col("_slot") == F.col("_end._slot")), F.lit(False))
    sure = placed.where(~at_end).withColumn("_times", F.col("_full") + F.coalesce(inside, F.lit(False)).cast("int"))
    running = F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_draw", id_column).rowsBetween(Window.unboundedPreceding, 0))
    edge = placed.where(at_end).withColumn("_times", F.col("_full") + (F.col("_end.before") + running <= F.col("_rest")).cast("int"))
    taken = sure.unionByName(edge).where("_times > 0")
    return taken.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1))).select(*own.columns, "epoch")


def source_tree() -> dict[str, Column]:
    """Domain, language and source of a document; sources named alike but for a number share a domain."""
    return {"domain": F.regexp_replace("source", "[0-9]+$", ""), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all ``documents`` to even weights at each level, over as many tokens as there are."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "lang", "source", "text")
    counted = documents.withColumn("n_tokens", word_count("text")).drop("text")
    return mix(counted, source_tree(), tokens=F.col("n_tokens"))
