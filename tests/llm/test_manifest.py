"""Proofs of a dataset manifest against a tree hashed directly.  All rows are made up for the test."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from arbora.llm import manifest


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def climb(nodes: list[str], fanout: int) -> tuple[str, list[str]]:
    """Root of a row of nodes, and each node's proof."""
    at, proofs = list(range(len(nodes))), [""] * len(nodes)
    while len(nodes) > 1:
        for k, place in enumerate(at):
            low = place - place % fanout
            run = [*nodes[low:place], ".", *nodes[place + 1 : low + fanout]]
            proofs[k] += "".join(run) + "/"
            at[k] = place // fanout
        nodes = [h("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def test_digest_tells_null_empty_and_joined_values_apart(spark):
    rows = spark.createDataFrame([(1, "é", None), (None, "", "a1:b"), (11, "", None), (1, "1", None)], "a int, b string, c string")
    found = [r[0] for r in rows.select(manifest.digest("a", F.col("b"), "c")).collect()]
    assert found == [h("1:12:é-"), h("-0:4:a1:b"), h("2:110:-"), h("1:11:1-")]


@pytest.mark.parametrize(("fanout", "height"), [(3, 1), (3, 2), (2, 1), (4, 8)])
def test_proofs_lead_to_the_root(spark, fanout, height):
    sizes = {None: 1, "": 2, "hot": 61, "b": 9, "Z": 28, "é": 3, "a": 10}
    rows = [(7 * i % size, name, f"{name} {7 * i % size}", 5) for name, size in sizes.items() for i in range(size)]
    rows += [(3, "a", "a 3", 5), (None, "a", "no id", 5)]  # a repeated row and one without an id
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, proof int").repartition(5)
    proved = manifest.prove(frame.withColumn("leaf", manifest.digest("text")), fanout=fanout, height=height)
    assert proved.columns == ["doc_id", "source", "text", "leaf", "subroot", "root", "proof"]

    groups = defaultdict(list)
    for doc, source, text, _ in rows:
        groups[source].append((doc is not None, doc or 0, h(f"{len(text.encode())}:{text}")))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subtrees = {name: climb([leaf for *_, leaf in sorted(groups[name])], fanout) for name in names}
    root, tops = climb([subtrees[name][0] for name in names], fanout)
    want = [
        (name or "", leaf, subtrees[name][0], root, proof + top)
        for name, top in zip(names, tops, strict=True)
        for (*_, leaf), proof in zip(sorted(groups[name]), subtrees[name][1], strict=True)
    ]
    found = proved.withColumn("folded", manifest.fold("leaf", "proof")).collect()
    assert sorted((r.source or "", r.leaf, r.subroot, r.root, r.proof) for r in found) == sorted(want)
    assert {r.folded for r in found} == {root}


def test_single_and_missing_rows(spark):
    one = spark.createDataFrame([(1, None, None)], "doc_id long, source string, leaf string")
    assert [tuple(r)[2:] for r in manifest.prove(one).collect()] == [("", "", "", "")]
    assert manifest.prove(one.limit(0)).count() == 0
