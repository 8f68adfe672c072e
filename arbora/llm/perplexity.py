"""Score texts with a hierarchical Pitman-Yor model of their words and spelling.

A word is predicted from the words before it in its text, which are customers of
the text's own restaurant.  The parent of all texts' restaurants seats the words
of the training texts, and its parent spells new words byte by byte, each from
the three before it, across word ends too.  Every such context
is a restaurant whose customers are the bytes that followed it in the training
texts; what it has not seen it takes from the restaurant of the next shorter
context, which contexts with the same ending share.  A table of a restaurant is a
customer of that parent.  Gibbs sweeps seat the customers of each byte anew, given
everybody else, and the predictions of several sweeps are averaged.

Bytes are first mapped to 64 symbols, the most frequent ones to one each, so the
whole model has a fixed size whatever the corpus: 64 ** 4 probabilities.  Counts
come from all training texts, summed by Spark.  For comparison each text also
gets the score of plain word frequencies, for which blocks of documents ask
buckets of words for their counts in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.batches import restore, shrink, slices
from arbora.llm.words import words_of
from arbora.session import new_store_path, shuffle_partitions
from arbora.sources.tables import table_path

WORDS = 1 << 19  # words scored at a time
SYMBOLS = 64
ORDER = 4
CELLS = SYMBOLS**ORDER
_END = b"\n"  # ends a text and stands before its first word; a text's own white space becomes single spaces


def normal_bytes(text: bytes) -> bytes:
    """Words in lower case with a space after each, between the opening context and the end."""
    return _END * (ORDER - 1) + b" ".join([*text.lower().split(), _END])


def _stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Normal bytes of all texts of a column, and where each begins."""
    texts = [normal_bytes(t.as_py() or b"") for t in column.cast(pa.binary())]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes) - sizes


def _cells(data: np.ndarray, starts: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cell of each position's symbol after its context, and which positions are predicted."""
    code = symbols[data].astype(np.int32)
    cells = code.copy()
    for back in range(1, ORDER):
        cells[back:] += code[:-back] << np.int32(6 * back)
    real = np.ones(len(data), bool)
    for back in range(ORDER - 1):
        real[starts + back] = False
    return cells, real


def seat(customers: np.ndarray, opening: np.ndarray, parent: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of each dish one after another and return its number of tables.

    ``opening`` is the weight of a new table in the dish's restaurant without
    its own tables, ``parent`` the parent's probability of the dish.  Past 32
    customers they come in parties of a sixteenth of those seated.
    """
    tables = np.ones(len(customers))
    here, seated = np.flatnonzero(customers > 1), 1
    while len(here):
        party = np.minimum(max(1, seated // 16), customers[here] - seated)
        new = (opening[here] + discount * tables[here]) * parent[here]
        tables[here] += rng.binomial(party.astype(np.int64), new / (new + seated - discount * tables[here]))
        seated += max(1, seated // 16)
        here = here[customers[here] > seated]
    return np.minimum(tables, customers)


def fit_cells(cells: np.ndarray, counts: np.ndarray, *, warm: int = 3, samples: int = 4, strength: float = 1.0, seed: int = 3) -> np.ndarray:
    """Probability of each symbol in each context, from the counts of the cells that occur."""
    rng = np.random.default_rng(seed)
    keys = [cells % SYMBOLS ** (n + 1) for n in range(ORDER)]
    levels = [np.unique(k) for k in keys]  # dishes of each level, from no context to the longest
    above = [None, *[np.searchsorted(levels[n - 1], levels[n] % SYMBOLS**n) for n in range(1, ORDER)]]
    sizes = [None] * (ORDER - 1) + [counts[np.argsort(cells)].astype(np.float64)]
    tables = [np.ones(len(x)) for x in levels]
    for n in range(ORDER - 1, 0, -1):
        sizes[n - 1] = np.bincount(above[n], tables[n], len(levels[n - 1]))
    total = np.zeros(CELLS, np.float32)
    for sweep in range(warm + samples):
        dense = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
        rules = []
        for n in range(ORDER):
            once, twice = (sizes[n] == 1).sum(), (sizes[n] == 2).sum()
            discount = float(np.clip((once + 1) / (once + 2 * twice + 2), 0.05, 0.95))
            place, contexts = levels[n] // SYMBOLS, SYMBOLS**n
            held = np.bincount(place, sizes[n], contexts)
            parent = dense[levels[n] % len(dense)].astype(np.float64)
            rules.append((discount, strength + discount * (np.bincount(place, tables[n], contexts)[place] - tables[n]), parent))
            spread = (strength + discount * np.bincount(place, tables[n], contexts)) / (strength + held)
            dense = (spread.astype(np.float32)[:, None] * dense.reshape(-1, SYMBOLS)[np.arange(contexts) % (len(dense) // SYMBOLS)]).ravel()
            dense[levels[n]] += ((sizes[n] - discount * tables[n]) / (strength + held[place])).astype(np.float32)
        if sweep >= warm:
            total += dense
        for n in range(ORDER - 1, -1, -1):
            discount, opening, parent = rules[n]
            tables[n] = seat(sizes[n], opening, parent, discount, rng)
            if n:
                sizes[n - 1] = np.bincount(above[n], tables[n], len(levels[n - 1]))
    return total / samples


def train(texts: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model to the one text column of ``texts``.

    Returns each byte's symbol, its log10 share of the symbol, and the log10
    probability of every cell.
    """

    def bytes_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(256, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                seen += np.bincount(_stream(part.column(0))[0], minlength=256)
        yield pa.record_batch([pa.array(np.arange(256)), pa.array(seen)], ["byte", "n"])

    seen = np.zeros(256)
    for row in texts.mapInArrow(bytes_seen, "byte long, n long").groupBy("byte").sum("n").collect():
        seen[row[0]] = row[1]
    order = np.argsort(-seen, kind="stable")
    symbols = np.full(256, SYMBOLS - 1, np.uint8)
    symbols[order[: SYMBOLS - 1]] = np.arange(SYMBOLS - 1)
    share = (seen + 1) / np.bincount(symbols, seen + 1)[symbols]

    def cells_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                cells, real = _cells(*_stream(part.column(0)), symbols)
                own, times = np.unique(cells[real], return_counts=True)
                cuts = np.searchsorted(own, np.arange(1, 64) * (CELLS // 64))
                packed = [pa.array([x.tobytes() for x in np.split(v, cuts)], pa.binary()) for v in (own, times.astype(np.int64))]
                yield pa.record_batch([pa.array(np.arange(64)), *packed], ["part", "cells", "counts"])

    def summed(key: tuple, rows: pa.Table) -> pa.Table:
        total = np.zeros(CELLS // 64, np.int64)
        first = key[0].as_py() * (CELLS // 64)
        for cells, counts in zip(rows.column("cells"), rows.column("counts"), strict=True):
            total[np.frombuffer(cells.as_py(), np.int32) - first] += np.frombuffer(counts.as_py(), np.int64)
        own = np.flatnonzero(total)
        return pa.table({"cells": [(own + first).astype(np.int64).tobytes()], "counts": [total[own].tobytes()]})

    parts = texts.mapInArrow(cells_seen, "part long, cells binary, counts binary").groupBy("part").applyInArrow(summed, "cells binary, counts binary").collect()
    cells = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(p["cells"], np.int64) for p in parts]])
    counts = np.concatenate([np.zeros(0, np.int64), *[np.frombuffer(p["counts"], np.int64) for p in parts]])
    order = np.argsort(cells)
    chance = fit_cells(cells[order], counts[order]) if len(cells) else np.full(CELLS, 1 / SYMBOLS, np.float32)
    return symbols, np.log10(share).astype(np.float32), np.log10(chance).astype(np.float16)


def score_texts(
    documents: DataFrame, training: Column, *, id_column: str = "doc_id", text_column: str = "text", strength: float = 150.0, discount: float = 0.85, spelled: float = 0.1
) -> DataFrame:
    """Score every whole text with a model of the rows where ``training`` holds.

    Returns the id, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (those that occur in training texts), ``train_tokens``, ``base_score`` (log10
    probability by word frequencies plus one) and ``score`` (that of the model).
    ``strength`` and ``discount`` are those of a text's restaurant, and
    ``spelled`` is the strength of their parent as a share of its customers.
    A null text is an empty one; a null ``training`` counts as false.  Without
    training texts every byte is as likely as any other.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"))
    model = spark.sparkContext.broadcast(train(rows.where("training").select("text")))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(spark), size // (32 << 20) + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, share, chance = model.value
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 0, 16 << 20):
                spelling = []
                for few in slices(part, 0):
                    data, starts = _stream(few.column(0))
                    cells, real = _cells(data, starts, symbols)
                    first = np.zeros(len(data), bool)
                    first[1:] = data[:-1] == 32
                    first[starts + ORDER - 1] = True
                    sums = np.add.reduceat(np.where(real, chance[cells] + share[data], 0), np.flatnonzero(first), dtype=np.float64)
                    spelling.append(_coded(sums).tobytes())
                words = words_of(part.column(0))
                own, place = np.unique(words.hashes, return_inverse=True)
                learned = np.repeat(np.array(part.column(2)), np.diff(words.bounds))
                times = np.bincount(place[learned], minlength=len(own)).astype(np.int32)
                cuts = np.searchsorted(own, [np.uint64(b * 2**64 // buckets) for b in range(1, buckets)])
                asked = [pa.array([None, *[x.tobytes() for x in np.split(v, cuts)]], pa.binary()) for v in (own, times)]
                texts = {
                    "ids": part.column(1).to_pylist(), "training": part.column(2).to_pylist(), "n": np.diff(words.bounds).tolist(),
                    "spelling": shrink(np.frombuffer(b"".join(spelling), np.uint16)), "places": shrink(place.astype(np.uint32)),
                }
                told = pa.array([texts, *[None] * buckets], pa.struct([(k, kind) for k, kind in arrow_kinds.items()]))
                yield pa.record_batch([pa.array([block] * (buckets + 1)), pa.array(range(-1, buckets)), *asked, told], ["block", "bucket", "words", "times", "texts"])
                block += 1

    id_kind = rows.schema["id"].dataType.simpleString()
    arrow_kinds = {"ids": pa.list_(_arrow_type(rows)), "training": pa.list_(pa.bool_()), "n": pa.list_(pa.int64()), "spelling": pa.binary(), "places": pa.binary()}
    told = f"struct<ids: array<{id_kind}>, training: array<boolean>, n: array<long>, spelling: binary, places: binary>"
    path = new_store_path(spark, "scored-blocks")
    rows.mapInArrow(read, f"block long, bucket long, words binary, times binary, texts {told}").write.parquet(path)
    stored = spark.read.parquet(path)

    def answer(key: tuple, asked: pa.Table) -> pa.Table:
        words = [np.frombuffer(w.as_py(), np.uint64) for w in asked.column("words")]
        own, place = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(place, np.concatenate([np.frombuffer(t.as_py(), np.int32) for t in asked.column("times")]), len(own)).astype(np.int64)
        found = np.split(counts[place], np.cumsum([len(w) for w in words])[:-1])
        known = int((counts > 0).sum())
        return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"), "counts": pa.array([shrink(f) for f in found], pa.binary()), "known": [known] * len(found)})

    answers = stored.where("bucket >= 0").select("block", "bucket", "words", "times").groupBy("bucket").applyInArrow(answer, "block long, bucket long, counts binary, known long").checkpoint()
    learned = stored.where("bucket < 0").select(F.explode(F.arrays_zip("texts.training", "texts.n")).alias("t")).where("t.training").agg(F.count("*"), F.sum("t.n")).first()
    ends, tokens = learned[0], learned[0] + (learned[1] or 0)
    distinct = (answers.groupBy("bucket").agg(F.max("known").alias("n")).agg(F.sum("n")).first()[0] or 0) + (ends > 0)
    gathered = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("bucket", "counts"))).alias("answers")).select("block", "answers.counts")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, reliance = np.log10(tokens + distinct + 1), max(spelled * tokens, 1)
        for batch in batches:
            for texts, parts in zip(batch.column(0), batch.column(1), strict=True):
                sizes = np.array(texts["n"].values, np.int64)
                places = restore(texts["places"].as_py(), np.uint32)
                known_counts = np.concatenate([restore(x.as_py(), np.int64) for x in parts.values])
                spelled_all = restore(texts["spelling"].as_py(), np.uint16)
                ends_at, low = np.cumsum(sizes), 0
                while low < len(sizes):  # some texts at a time, so that few arrays are as long as the block
                    start = int(ends_at[low] - sizes[low])
                    high = max(int(np.searchsorted(ends_at, start + WORDS, "right")), low + 1)
                    n, stop = sizes[low:high], int(ends_at[high - 1])
                    place = places[start:stop].astype(np.int64)
                    counts = known_counts[place]
                    bounds = np.concatenate([[0], np.cumsum(n)])
                    ending = bounds[1:] + np.arange(len(n))  # each text's end among all its tokens
                    spelling = _decoded(spelled_all[start + low : stop + high])
                    # Natural logarithms throughout: the chance of a long word is too small for a float.
                    general = [_log_sum(own + np.log(reliance), known) - np.log(reliance + tokens) for own, known in ((np.delete(spelling, ending), counts), (spelling[ending], ends))]
                    text = np.repeat(np.arange(len(n)), n)
                    before, tables = _earlier(text * (int(place.max(initial=0)) + 1) + place, bounds, text)
                    seated = np.arange(len(text)) - bounds[text]
                    chance = _log_sum(np.log(strength + discount * tables) + general[0], before - discount * (before > 0)) - np.log(strength + seated)
                    ended = np.log(strength + discount * _different(before, bounds)) + general[1] - np.log(strength + n)
                    sums = [np.bincount(text, v, len(n)) for v in (np.log10(counts + 1), counts > 0, chance)]
                    scores = (sums[2] + ended) / np.log(10)
                    base = sums[0] + np.log10(ends + 1) - (n + 1) * whole
                    own = [texts[k].values.slice(low, high - low) for k in ("ids", "training")]
                    columns = [*own, pa.array(n + 1), pa.array(sums[1].astype(np.int64) + (ends > 0)), pa.array(np.full(len(n), tokens)), pa.array(base), pa.array(scores)]
                    yield pa.record_batch(columns, names)
                    low = high

    names = [id_column, "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    joined = stored.where("bucket < 0").select("block", "texts").join(gathered, "block").select("texts", "counts")
    return joined.mapInArrow(finish, f"`{id_column}` {id_kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _coded(scores: np.ndarray) -> np.ndarray:
    """Log10 probabilities in 16 bits each, to a fortieth of a percent, for words of up to gigabytes."""
    return np.clip(np.round((np.log(np.maximum(-scores, 1e-4)) + 9.25) * 2000), 0, 2**16 - 1).astype(np.uint16)


def _decoded(codes: np.ndarray) -> np.ndarray:
    """Natural logarithms of the probabilities that ``_coded`` packed."""
    return -np.exp(codes / 2000 - 9.25) * np.log(10)


def _log_sum(logs: np.ndarray, plain: np.ndarray) -> np.ndarray:
    """Logarithm of the sum of values given by their logarithms and plain ones, which may be 0."""
    with np.errstate(divide="ignore"):
        return np.logaddexp(logs, np.log(plain))


def _earlier(keys: np.ndarray, bounds: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word, how often it came before in its text, and how many different words did."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.ones(len(keys), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    before = np.empty(len(keys), np.int64)
    before[order] = np.arange(len(keys)) - np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    distinct = np.concatenate([[0], np.cumsum(before == 0)])
    return before, distinct[:-1] - distinct[bounds[text]]


def _different(before: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Different words of each whole text."""
    distinct = np.concatenate([[0], np.cumsum(before == 0)])
    return np.diff(distinct[bounds])


def _arrow_type(rows: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(rows.schema["id"].dataType)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every row of ``documents`` with a model learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scored = score_texts(spark.read.parquet(table_path(folder, "documents")), ~held_out)
    return scored.withColumn("held_out", ~F.col("training")).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
