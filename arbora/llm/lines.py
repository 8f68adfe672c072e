"""Remove lines that say nearly the same as an earlier line of the corpus.

An exact set-similarity join on the lines' words.  Each line's different words
are ordered by rarity; two lines of Jaccard similarity s share one of the first
few, so a line meets others only at those (the prefix filter).  Pairs whose
lengths, positions or signatures rule the similarity out are dropped at once, the
others are verified on all their words, and the later line goes.  Lines with the
same words are one line with copies, so a much copied line costs no more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.llm.batches import restore, shrink, slices, without
from arbora.llm.words import hash_words, mix, text_bytes
from arbora.session import checkpoint_dir, shuffle_partitions, sized_side
from arbora.sources.tables import table_path

COUNTERS = 1 << 24  # word counters; each keeps a rarity class of one byte, whatever the corpus
TRIED = 16  # earlier lines verified for each shared word before the exhaustive search
_OPEN = 1_000_000  # lines searched exhaustively in one pass
_PARTS = 64
_WORD = np.uint64(2**43 - 1)  # bits that tell words apart
_FIELDS = ("word", "place", "size", "key", "sign0", "sign1", "doc", "line")


def _among(words: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Whether each word is one of ``some``, which are sorted; the rarity in their upper bits doesn't count."""
    low = np.uint64(0xFFFF)
    likely = np.zeros(1 << 16, bool)
    likely[some & low] = True
    found = likely[words & low]
    words = words[found] & _WORD
    found[found] = some[np.minimum(np.searchsorted(some, words), len(some) - 1)] == words
    return found


def _lines(column: pa.Array, rarity: np.ndarray, some: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, line number, first word's place, and words in order of rarity, of all lines with words, or with ``some`` of them."""
    data, offsets = text_bytes(column)
    words = hash_words(data, offsets)
    breaks = np.flatnonzero(data == 10)
    count = np.diff(words.bounds)
    row = np.repeat(np.arange(len(count)), count)
    line = np.cumsum(np.bincount(np.searchsorted(words.starts, breaks), minlength=len(row)))[: len(row)] - np.repeat(np.searchsorted(breaks, offsets[:-1]), count)
    fresh = np.ones(len(row), bool)
    fresh[1:] = (row[1:] != row[:-1]) | (line[1:] != line[:-1])
    hashes = words.hashes
    if some is not None and len(row):
        kept = np.logical_or.reduceat(_among(hashes >> np.uint64(21), some), np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
        row, line, fresh, hashes = row[kept], line[kept], fresh[kept], hashes[kept]
    firsts = np.append(np.flatnonzero(fresh), len(row))
    for low in range(0, len(firsts) - 1, 1 << 16):  # 16 bits for the line, 5 for the rarity, 43 for the word
        ends = firsts[low : low + (1 << 16) + 1]
        own = hashes[ends[0] : ends[-1]]
        number = np.repeat(np.arange(len(ends) - 1, dtype=np.uint64), np.diff(ends))
        known = rarity[own >> np.uint64(40)].astype(np.uint64)
        ranked = np.sort(number << np.uint64(48) | known << np.uint64(43) | own >> np.uint64(21))  # many times faster than np.unique
        ranked = ranked[np.append(True, ranked[1:] != ranked[:-1])]
        starts = np.searchsorted(ranked >> np.uint64(48), np.arange(len(ends) - 1, dtype=np.uint64))
        yield row[ends[:-1]], line[ends[:-1]], starts, ranked & np.uint64(2**48 - 1)


def _keys(starts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One hash for each line's set of words."""
    return mix(np.add.reduceat(mix(words & _WORD), starts)).view(np.int64)


def _rarity(texts: DataFrame) -> np.ndarray:
    """Rarity class of every word counter: 0 if it was met once in the corpus, else the bits of its count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                cells, times = np.unique((hash_words(*text_bytes(part.column(1))).hashes >> np.uint64(40)).astype(np.int32), return_counts=True)
                cuts = np.searchsorted(cells, np.arange(1, _PARTS) * (COUNTERS // _PARTS))
                steps = np.diff(cells, prepend=np.int32(0))  # mostly small, so they take little room
                packed = [pa.array([shrink(x) for x in np.split(v, cuts)], pa.binary()) for v in (steps, np.minimum(times, 2**31 - 1).astype(np.int32))]
                first = pa.array(np.append(0, cells)[np.append(0, cuts)].astype(np.int32))
                yield pa.record_batch([pa.array(range(_PARTS)), first, *packed], ["part", "after", "steps", "times"])

    def classed(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.zeros(COUNTERS // _PARTS, np.int64)
        for after, steps, times in zip(*(rows.column(c).to_pylist() for c in ("after", "steps", "times")), strict=True):
            total[after + np.cumsum(restore(steps, np.int32)) - key[0].as_py() * len(total)] += restore(times, np.int32)
        classes = np.minimum(np.frexp(np.maximum(total - 1, 0).astype(np.float64))[1], 31).astype(np.uint8)
        return pa.table({"part": [key[0].as_py()], "classes": [classes.tobytes()]})

    out = np.zeros(COUNTERS, np.uint8)
    counted = texts.mapInArrow(count, "part long, after int, steps binary, times binary").groupBy("part").applyInArrow(classed, "part long, classes binary")
    for row in counted.collect():  # one byte a counter
        out[row["part"] * (COUNTERS // _PARTS) :][: COUNTERS // _PARTS] = np.frombuffer(row["classes"], np.uint8)
    return out


def _without_copies(rows: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Keep the first of the lines with equal words at each posting; of the others tell the places in ``rows``, which are sorted."""
    order = np.argsort(mix(rows["word"]) ^ rows["key"].view(np.uint64), kind="stable")
    word, key = rows["word"][order], rows["key"][order]
    copy = np.zeros(len(order), bool)
    copy[order[1:]] = (word[1:] == word[:-1]) & (key[1:] == key[:-1])
    return {k: v[~copy] for k, v in rows.items()}, np.flatnonzero(copy & (rows["place"] == 0))


def _candidates(rows: dict[str, np.ndarray], least: float, tried: int, seekers: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Postings of a bucket, sorted by word and line, paired with earlier ones that share the word: later, earlier, and whether more may follow."""
    count = len(rows["word"])
    fresh = np.ones(count, bool)
    fresh[1:] = rows["word"][1:] != rows["word"][:-1]
    first = np.maximum.accumulate(np.where(fresh, np.arange(count), 0))
    here = np.flatnonzero(~fresh if seekers is None else ~fresh & np.isin(rows["key"], seekers))
    found, left, later, earlier, more = np.zeros(count, np.int64), 0, [], [], []
    while len(here):
        other = first[here] + left
        a, b = rows["size"][here], rows["size"][other]
        sized = np.flatnonzero(np.minimum(a, b) >= least * np.maximum(a, b) - 1e-9)  # most pairs end here, before the costlier tests
        hit, other, a, b = here[sized], other[sized], a[sized], b[sized]
        shared = np.ceil(least / (1 + least) * (a + b) - 1e-9)
        apart = np.bitwise_count(rows["sign0"][hit] ^ rows["sign0"][other]).astype(np.int64) + np.bitwise_count(rows["sign1"][hit] ^ rows["sign1"][other])
        place, before = rows["place"][hit], rows["place"][other]
        fits = (np.minimum(a - place, b - before) + np.minimum(place, before) >= shared) & (apart <= a + b - 2 * shared)
        hit = hit[fits]
        found[hit] += 1
        later.append(hit)
        earlier.append(other[fits])
        more.append(found[hit] == tried)
        left += 1
        here = here[(first[here] + left < here) & (found[here] < tried)]
    join = lambda x: np.concatenate([np.zeros(0, np.int64), *x])
    return join(later), join(earlier), join(more).astype(bool)


def _placed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Add each row's ``_doc``, the numbers of its ``_first`` line and of the line after its last (``_end``), and ``_again``.

    Rows that share an id are parts of one document: their lines are numbered on
    from text to text, in the order of the texts' hashes.  ``_again`` marks all
    but one of the rows with the same id and text.
    """
    spark = documents.sparkSession
    rows = documents.withColumn("_doc", F.col(id_column).cast("long"))
    plain = rows.withColumns({"_first": F.lit(0), "_end": F.lit(2**31 - 1), "_again": F.lit(False)})
    shared = rows.where("_doc is not null").groupBy("_doc").count().where("count > 1").select("_doc").checkpoint()
    n = shared.count()
    if not n:
        return plain
    shared = sized_side(spark, shared, n)
    size = F.coalesce(F.size(F.split(text_column, "\n", -1)), F.lit(0))
    parts = rows.join(shared, "_doc").withColumns({"_row": F.monotonically_increasing_id(), "_code": F.xxhash64(text_column)}).checkpoint()
    texts = parts.groupBy("_doc", "_code").agg(F.min("_row").alias("_kept"), F.max(F.greatest(size, F.lit(0))).alias("_size"))
    end = F.sum("_size").over(Window.partitionBy("_doc").orderBy("_code")).cast("int")
    texts = texts.withColumn("_end", end).withColumn("_first", F.col("_end") - F.col("_size")).checkpoint()
    parts = parts.join(sized_side(spark, texts, texts.count()), ["_doc", "_code"]).withColumn("_again", F.col("_row") != F.col("_kept"))
    return plain.join(shared, "_doc", "left_anti").select(*plain.columns).unionByName(parts.select(*plain.columns))


def similar_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8) -> DataFrame:
    """List the lines that have ``least`` similarity or more with an earlier one: ``doc, line``, counted from 0.

    Earlier means a smaller document id, then a smaller line number.  Lines
    without words are never listed, nor those of documents without an id.  Rows
    that share an id are one document with their lines numbered on from row to
    row; of equal rows only one counts.
    """
    checkpoint_dir(documents.sparkSession)
    return _similar(_placed(documents, id_column, text_column), text_column, least)


def _similar(placed: DataFrame, text_column: str, least: float) -> DataFrame:
    """``similar_lines`` of rows with their places."""
    spark = placed.sparkSession
    texts = placed.where("not _again").select(F.col("_doc").alias("doc"), F.col(text_column).cast("string").alias("text"), F.col("_first").alias("first"))
    texts = texts.where("doc is not null and text is not null")
    rarity = spark.sparkContext.broadcast(_rarity(texts))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(max(shuffle_partitions(spark), size // (24 << 20) + 1))

    def postings(batches: Iterator[pa.RecordBatch], some: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                docs, firsts = part.column(0).to_numpy(), part.column(2).to_numpy()
                for row, line, starts, words in _lines(part.column(1), rarity.value, some):
                    line = line + firsts[row].astype(np.int64)
                    keys = _keys(starts, words)
                    order = np.lexsort((line, docs[row], keys))
                    copy = np.zeros(len(keys), bool)
                    copy[order[1:]] = keys[order[1:]] == keys[order[:-1]]
                    gone_doc, gone_line = docs[row[copy]], line[copy]  # copies within these texts end here, so no bucket gets them all
                    sizes = np.diff(np.append(starts, len(words)))
                    owner = np.repeat(np.arange(len(starts)), sizes)
                    place = np.arange(len(words)) - starts[owner]
                    bit = np.uint64(1) << (words & np.uint64(63))
                    side = (words & np.uint64(64)) > 0
                    signs = [np.bitwise_xor.reduceat(np.where(side == s, bit, np.uint64(0)), starts) for s in (False, True)]
                    prefix = sizes - np.ceil(least * sizes - 1e-9).astype(np.int64) + 1
                    sent = np.flatnonzero(~copy[owner] & (place < prefix[owner]) & (words >> np.uint64(43) > 0))
                    sent = sent if some is None else sent[_among(words[sent], some)]
                    to = (mix(words[sent]) % np.uint64(buckets)).astype(np.int64)
                    sent, to = sent[(by := np.argsort(to, kind="stable"))], to[by]
                    o = owner[sent]
                    values = (words[sent], place[sent].astype(np.int32), sizes[o].astype(np.int32), keys[o], signs[0][o], signs[1][o], docs[row][o], line[o].astype(np.int32))
                    own, cuts = np.unique(to, return_index=True)
                    packed = [pa.array([shrink(x) for x in np.split(v, cuts[1:])] if len(own) else [], pa.binary()) for v in values]
                    told = [[b""] * len(own) for _ in range(2)]
                    if len(own):  # a copy's words were met before, so some posting exists
                        told[0][len(gone_doc) % len(own)] = gone_doc.tobytes()
                        told[1][len(gone_doc) % len(own)] = gone_line.tobytes()
                    yield pa.record_batch([pa.array(own), *packed, *[pa.array(t, pa.binary()) for t in told]], ["bucket", *_FIELDS, "gone_doc", "gone_line"])

    kinds = dict(zip(_FIELDS, (np.uint64, np.int32, np.int32, np.int64, np.uint64, np.uint64, np.int64, np.int32), strict=True))

    def pair(seekers: np.ndarray | None, tried: int):
        def run(key: tuple, group: pa.Table) -> pa.Table:
            rows = {k: np.concatenate([restore(x, t) for x in group.column(k).to_pylist()]) for k, t in kinds.items()}
            order = np.lexsort((rows["line"], rows["doc"], rows["word"]))
            rows = {k: v[order] for k, v in rows.items()}
            once, copies = _without_copies(rows)
            a, b, more = _candidates(once, least, tried, seekers)
            found = {"key": once["key"][a], "word": (once["word"][a] & _WORD).astype(np.int64), "doc": once["doc"][a], "line": once["line"][a], "other_doc": once["doc"][b], "other_line": once["line"][b], "more": more}
            gone = [np.frombuffer(b"".join(group.column(f"gone_{k}").to_pylist()), np.int64) for k in ("doc", "line")]
            docs, lines = np.append(rows["doc"][copies], gone[0]), np.append(rows["line"][copies], gone[1]).astype(np.int32)
            same = {"doc": docs, "line": lines, "more": np.zeros(len(docs), bool)}
            kinds_out = {"key": pa.int64(), "word": pa.int64(), "doc": pa.int64(), "line": pa.int32(), "other_doc": pa.int64(), "other_line": pa.int32(), "more": pa.bool_()}
            parts = [pa.table({k: pa.array(t[k], v) if k in t else pa.nulls(len(t["doc"]), v) for k, v in kinds_out.items()}) for t in (found, same)]
            return pa.concat_tables(parts if seekers is None else parts[:1]).combine_chunks()

        return run

    schema = "key long, word long, doc long, line int, other_doc long, other_line int, more boolean"

    def paired(some: np.ndarray | None, seekers: np.ndarray | None, tried: int) -> DataFrame:
        dealt = texts.mapInArrow(lambda batches: postings(batches, some), "bucket long, " + ", ".join(f"{k} binary" for k in (*_FIELDS, "gone_doc", "gone_line")))
        return dealt.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(pair(seekers, tried), schema).checkpoint()

    found = paired(None, None, TRIED)
    pairs, copies = found.where("other_doc is not null"), found.where("other_doc is null")
    similar = _verified(texts, pairs, least).checkpoint()
    unsettled = pairs.where("more").select("key", "word", "doc", "line").distinct().join(similar, ["doc", "line"], "left_anti").select("key", "word").checkpoint()
    for keys, words in _blocks(unsettled):  # a line has met all others at the words where it was not stopped
        similar = similar.unionByName(_verified(texts, paired(np.unique(words), np.unique(keys), 2**62), least))
    return copies.select("doc", "line").unionByName(similar).select("doc", F.col("line").cast("long")).distinct()


def _blocks(unsettled: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of lines and the words at which to search on, no more than a million at a time."""
    block = []
    for row in unsettled.toLocalIterator():
        block.append(tuple(row))
        if len(block) == _OPEN:
            yield np.array([k for k, _ in block]), np.array([w for _, w in block], np.uint64)
            block = []
    if block:
        yield np.array([k for k, _ in block]), np.array([w for _, w in block], np.uint64)


def _verified(texts: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """Later lines of the pairs that are as similar as asked, by all their words."""
    pairs = pairs.select("doc", "line", "other_doc", "other_line").distinct()
    ends = pairs.select("doc", "line").unionByName(pairs.select(F.col("other_doc").alias("doc"), F.col("other_line").alias("line")))
    wanted = ends.groupBy("doc").agg(F.collect_set("line").alias("wanted")).checkpoint()

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, first, lines in zip(*batch.columns, strict=True):
                parts, first = text.as_py().encode().split(b"\n"), first.as_py()
                own = [i for i in lines.as_py() if first <= i < first + len(parts)]
                sets = [b" ".join(set(parts[i - first].lower().split())).decode() for i in own]
                yield pa.record_batch([pa.array([doc.as_py()] * len(own), pa.int64()), pa.array(own, pa.int32()), pa.array(sets, pa.string())], ["doc", "line", "words"])

    read = texts.join(sized_side(texts.sparkSession, wanted, wanted.count()), "doc").select("doc", "text", "first", "wanted")
    sets = read.mapInArrow(words, "doc long, line int, words string").checkpoint()
    other = sets.select(F.col("doc").alias("other_doc"), F.col("line").alias("other_line"), F.col("words").alias("other_words"))
    both = pairs.join(sets, ["doc", "line"]).join(other, ["other_doc", "other_line"])
    both = both.select("doc", "line", F.split("words", " ").alias("words"), F.split("other_words", " ").alias("other_words"))
    shared = F.size(F.array_intersect("words", "other_words"))
    return both.where(shared >= least * (F.size("words") + F.size("other_words") - shared) - 1e-9).select("doc", "line").distinct()


def remove_similar_lines(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", least: float = 0.8) -> DataFrame:
    """Delete every line that is similar to an earlier one, and add ``removed``, the numbers of those lines.

    A null text stays null, and a document that loses all its lines is left with
    an empty one.  Of equal rows one keeps its lines.  All other columns stay but
    for one named ``removed``.
    """
    documents = without(documents, ["removed"])
    checkpoint_dir(documents.sparkSession)
    placed = _placed(documents, id_column, text_column)
    gone = _similar(placed, text_column, least).groupBy("doc").agg(F.sort_array(F.collect_list("line")).alias("_gone")).withColumnRenamed("doc", "_doc").checkpoint()
    count, listed = gone.agg(F.count("*"), F.sum(F.size("_gone"))).first()
    own = F.expr("transform(filter(_gone, x -> x >= _first and x < _end), x -> x - _first)")
    worded = F.filter(F.transform(F.split(text_column, "\n", -1), lambda x, i: F.when(x.rlike(r"[^ \t-\r]"), i.cast("long"))), lambda i: i.isNotNull())
    joined = placed.join(sized_side(documents.sparkSession, gone, count, listed or 0), "_doc", "left").withColumn("removed", F.when(F.col("_again"), worded).otherwise(own)).select(*documents.columns, "removed")
    left = F.expr(f"array_join(filter(split(`{text_column}`, '\\n', -1), (x, i) -> not array_contains(removed, cast(i as bigint))), '\\n')")
    return joined.withColumn(text_column, F.when(F.col("removed").isNull(), F.col(text_column)).otherwise(left)).withColumn(
        "removed", F.coalesce("removed", F.array().cast("array<bigint>"))
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every row of ``documents`` without the lines that others had before."""
    return remove_similar_lines(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
