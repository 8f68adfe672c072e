"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbora.session import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it can reach.

    Alternates two steps until nothing changes: each node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Both keep the
    number of edges bounded by the start, need a logarithmic number of turns on
    long chains, and use only minima per node, so a node with very many
    neighbours is never gathered in one task.  Returns ``node, root``; a node
    without edges to others is absent, and so is every null.
    """
    scratch = Scratch(edges.sparkSession, "components")
    current = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current, state = _fixed(scratch, current)
    while state[0]:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        linked = smaller.select(
            F.explode(
                F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
            ).alias("edge")
        )
        following, after = _fixed(scratch, linked.select("edge.*").where("a != b").distinct())
        if after == state:
            break
        current, state = following, after
    current = current.checkpoint()
    scratch.close()
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _fixed(scratch: Scratch, edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Store the edges and describe the set by its size and checksum."""
    edges = scratch.keep(edges)
    row = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.sum(F.expr("xxhash64(b, a) >> 24"))).first()
    return edges, tuple(row)
