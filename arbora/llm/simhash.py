"""Near-duplicate documents by SimHash fingerprints within a bit distance.

Two 64-bit fingerprints differ in at most ``2 r`` bits exactly if some value
lies within ``r`` bits of both.  So every fingerprint stands for all values
within ``r`` bits of it (its ball), equal values are brought together, and each
value that several fingerprints share links them.  The shuffle deals the values
out by their leading bits: a fingerprint travels once to each lead its ball
touches, and the values with that lead are written out only in the task that
compares them.  That sends some 60 copies of a fingerprint instead of 2,081, and
211 at most, since a larger corpus is dealt out by more leading bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.components import connected_components
from arbora.session import checkpoint_dir, shuffle_partitions, sized_side
from arbora.sources.tables import table_path

LEAST_LEAD, MOST_LEAD = 10, 20  # leading bits by which ball values are dealt out
_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of the word shingles of one UTF-8 text, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(len(words) - shingle + 1, 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    last = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, last, strict=True)], np.uint64)
    if n < 200:
        votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    else:
        octets = hashes.view(np.uint8).reshape(-1, 8)
        votes = np.concatenate([np.bincount(octets[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


@cache
def _masks(bits: int, flips: int) -> np.ndarray:
    """All values of ``bits`` bits with at most ``flips`` of them set."""
    return np.array([sum(1 << b for b in c) for k in range(flips + 1) for c in combinations(range(bits), k)], np.uint64)


@cache
def _ball_sizes(bits: int, flips: int) -> np.ndarray:
    """Number of values of ``bits`` bits within 0, 1, ... ``flips`` bits of a given one."""
    return np.cumsum([comb(bits, k) for k in range(flips + 1)])


def _passes(prints: np.ndarray, lead: int, lead_bits: int, flips: int, most: int, part: int = 0, parts: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Values of the fingerprints' balls that begin with ``lead``, and the fingerprint of each, ``most`` at a time.

    Too many values are halved by their next bit, as often as it takes.  A
    fingerprint goes on to the half of its own bit, and to the other one while it
    has changes left, so every value is made once, in one pass.  Of
    ``parts`` that share a lead, each makes the values of its own passes only.
    """
    rest = 64 - lead_bits
    left = flips - np.bitwise_count((prints >> np.uint64(rest)) ^ np.uint64(lead)).astype(np.int8)
    turn = 0
    waiting = [(np.flatnonzero(left >= 0).astype(np.int32), left[left >= 0], rest, lead << rest)]
    while waiting:
        own, left, bits, start = waiting.pop()
        if bits and _ball_sizes(bits, flips)[left].sum() > most:
            bits -= 1
            ones = (prints[own] >> np.uint64(bits)) & np.uint64(1)
            for bit in (0, 1):
                after = left - (ones != bit)
                waiting.append((own[after >= 0], after[after >= 0], bits, start | bit << bits))
        elif len(own) > 1:
            turn += 1
            if turn % parts != part:
                continue
            values, owners = [], []
            for changes in range(flips + 1):
                some, masks = own[left == changes], _masks(bits, changes)
                tail = prints[some] & np.uint64((1 << bits) - 1)
                values.append((tail[:, None] ^ masks).ravel() | np.uint64(start))
                owners.append(np.repeat(some, len(masks)))
            yield np.concatenate(values), np.concatenate(owners)


def _links(prints: np.ndarray, values: np.ndarray, owners: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints, by place, that follow each other at a shared value and are near enough."""
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    same = np.flatnonzero(values[1:] == values[:-1])
    pairs = np.unique(np.stack([owners[same], owners[same + 1]], 1), axis=0)
    near = np.bitwise_count(prints[pairs[:, 0]] ^ prints[pairs[:, 1]]) <= max_bits
    return pairs[near, 0], pairs[near, 1]


def _first_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` nodes that each can reach over the links ``a, b``."""
    first = np.arange(n)
    while (apart := first[a] != first[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(first, np.maximum(first[a], first[b]), np.minimum(first[a], first[b]))
        while (further := first[first] != first).any():
            first[further] = first[first[further]]
    return first


def linked_fingerprints(prints: DataFrame, max_bits: int, *, group_values: int = 1 << 25, pass_values: int = 1 << 22) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``fingerprint`` values within ``max_bits`` of each other.

    Fingerprints that share a ball value form a chain of verified links instead
    of all their pairs, and each task gives its chains as stars.  That joins the
    same ones without growing with their square, and leaves short ways between
    them.  An edge may repeat.

    The more fingerprints there are, the more leading bits deal them out, so that
    a group has some ``group_values`` ball values.  A lead with over four times as
    many shares its passes of ``pass_values`` among several groups.
    """
    if max_bits % 2 or not 0 <= max_bits <= 8:
        raise ValueError("max_bits must be an even number from 0 to 8")
    flips = max_bits // 2
    wanted = prints.count() * int(_ball_sizes(64, flips)[-1]) // group_values
    lead_bits = min(max(wanted.bit_length(), LEAST_LEAD), MOST_LEAD)
    rest, near = 64 - lead_bits, _masks(lead_bits, flips)
    counted = prints.groupBy(F.shiftrightunsigned("fingerprint", rest).alias("lead")).count().toArrow()  # 2 ** MOST_LEAD rows at most
    held, leads, load = np.zeros(1 << lead_bits, np.int64), np.arange(1 << lead_bits), np.zeros(1 << lead_bits, np.int64)
    held[counted.column("lead").to_numpy()] = counted.column("count").to_numpy()
    for change in near.tolist():
        load += held[leads ^ change] * _ball_sizes(rest, flips)[flips - change.bit_count()]
    parts = np.maximum(1, -(-load // (4 * group_values))).astype(np.int32)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            if not len(own):
                continue
            to = ((own >> np.uint64(rest))[:, None] ^ near).ravel().astype(np.int64)
            order = np.argsort(to, kind="stable")
            sent, to = np.repeat(own, len(near))[order], to[order]
            lead, first = np.unique(to, return_index=True)
            rows = [(int(k), p, x.tobytes()) for k, x in zip(lead, np.split(sent, first[1:]), strict=True) for p in range(parts[k])]
            for i in range(0, len(rows), 4096):
                k, p, x = zip(*rows[i : i + 4096], strict=True)
                yield pa.record_batch([pa.array(k, pa.int32()), pa.array(p, pa.int32()), pa.array(x, pa.binary())], ["lead", "part", "prints"])

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        own = np.unique(np.frombuffer(b"".join(group.column("prints").to_pylist()), np.uint64))
        lead, part = key[0].as_py(), key[1].as_py()
        linked = first = np.zeros(0, np.int64)
        for values, owners in _passes(own, lead, lead_bits, flips, pass_values, part, int(parts[lead])):
            a, b = _links(own, values, owners, max_bits)
            reached = _first_reachable(len(own), np.append(linked, a), np.append(first, b))
            linked = np.flatnonzero(reached != np.arange(len(own)))
            first = reached[linked]
        return pa.table({"a": own[linked].view(np.int64), "b": own[first].view(np.int64)})

    dealt = prints.select("fingerprint").mapInArrow(deal, "lead int, part int, prints binary")
    # Comparing costs far more than the bytes sent suggest, so the partitions keep their number.
    dealt = dealt.repartition(shuffle_partitions(prints.sparkSession), "lead", "part")
    return dealt.groupBy("lead", "part").applyInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents whose fingerprints link within ``max_bits`` differing bits, directly or by way of others.

    Returns one row for each input row: the id, ``fingerprint`` (long, the 64
    bits) and ``component_id``, the smallest id of its group.  A null or blank
    text has fingerprint 0 and links like any other; a text shorter than a
    shingle counts as one.  Repeated rows stay, and a group whose ids are all
    null has a null ``component_id``.  Other columns are not read, so their
    names cannot clash.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.array([fingerprint(t.as_py() or b"", shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.record_batch([batch.column(0), pa.array(prints)], ["id", "fingerprint"])

    chosen = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = chosen.schema["id"].dataType.simpleString()
    printed = chosen.mapInArrow(fingerprints, f"id {kind}, fingerprint long").checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = roots.join(distinct, "fingerprint")
    smallest = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    known = grouped.join(smallest, "root").select("fingerprint", "component_id")
    labels = distinct.join(known, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return printed.join(labels, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_of_each(documents: DataFrame, *, id_column: str = "doc_id", **options) -> DataFrame:
    """Remove every document but the one with the smallest id from each group of near-duplicates.

    Columns stay as they are.  A row without an id cannot be told from others
    and stays; rows that repeat an id are one document and stay together.
    """
    found = near_duplicates(documents, id_column=id_column, **options)
    removed = found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct().checkpoint()
    return documents.join(sized_side(documents.sparkSession, removed, removed.count()), id_column, "left_anti").select(*documents.columns)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and group of every row of ``documents``."""
    found = near_duplicates(spark.read.parquet(table_path(folder, "documents")))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
