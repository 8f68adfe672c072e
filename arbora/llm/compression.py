"""Token ids of a corpus in patched frame-of-reference blocks.

Ids are stored in blocks of 512.  Of each block the minimum is subtracted and the
rest packed at the width that holds most of it; the few larger values keep their
upper bits in an exception list.  A segment is a run of blocks with an index of
where each begins, so any id is found without unpacking those before it.

Segment: magic ``PFB1``, ids (u32), then the start of each block from the end of
the index (u32 each).  Block: minimum (u32), width (u8), 0 (u8), exceptions (u16),
packed bits, exception positions (u16 each), their upper bits (u32 each).  All
little-endian.  Segments are rows of a Parquet table, next to the ids and lengths
of their documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from arbora.llm.batches import slices
from arbora.llm.token_counts import MEMORY, TokenCounter, span_places
from arbora.session import new_store_path, sized_side
from arbora.sources.tables import table_path

BLOCK = 512
MAGIC = b"PFB1"
PACKED_SHARE = 0.95  # share of a block's ids that its width holds
REMEMBERED = 8 << 20  # ids of parts that a worker remembers from one text to the next

# The character that stands for each byte in their vocabularies: printable ones stand for themselves.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_ALPHABET = {b: chr(b) for b in _PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}


def _squeeze(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the lower ``width`` bits of each value; eight values fill ``width`` bytes."""
    values = blocks.reshape(-1, 8).astype(np.uint64) & np.uint64((1 << width) - 1)
    out = np.zeros((len(values), width), np.uint8)
    for i in range(8):
        first, bit = divmod(i * width, 8)
        moved = values[:, i] << np.uint64(bit)
        for k in range(-(-(bit + width) // 8)):
            out[:, first + k] |= (moved >> np.uint64(8 * k)).astype(np.uint8)
    return out.reshape(len(blocks), BLOCK // 8 * width)


def _spread(packed: np.ndarray, width: int) -> np.ndarray:
    """Values of blocks that ``_squeeze`` packed."""
    octets = packed.reshape(len(packed) * BLOCK // 8, width)
    out = np.zeros((len(octets), 8), np.uint32)
    for i in range(8):
        first, bit = divmod(i * width, 8)
        held = np.zeros(len(octets), np.uint64)
        for k in range(-(-(bit + width) // 8)):
            held |= octets[:, first + k].astype(np.uint64) << np.uint64(8 * k)
        out[:, i] = held >> np.uint64(bit) & np.uint64((1 << width) - 1)
    return out.reshape(len(packed), BLOCK)


def pack(ids: np.ndarray) -> bytes:
    """Pack unsigned 32-bit ids into one segment."""
    n = len(ids)
    blocks = np.full(-(-n // BLOCK) * BLOCK, ids[-1] if n else 0, np.uint32)
    blocks[:n] = ids
    blocks = blocks.reshape(-1, BLOCK)
    least = blocks.min(1) if n else np.zeros(0, np.uint32)
    rest = blocks - least[:, None]
    needed = np.frexp(rest.astype(np.float64))[1]
    widths = np.partition(needed, int(PACKED_SHARE * (BLOCK - 1)), axis=1)[:, int(PACKED_SHARE * (BLOCK - 1))] if n else needed
    bodies: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths) if n else ():
        own = np.flatnonzero(widths == width)
        packed = _squeeze(rest[own], int(width))
        for row, i in enumerate(own):
            more = np.flatnonzero(needed[i] > width)
            head = least[i].tobytes() + bytes([width, 0]) + np.uint16(len(more)).tobytes()
            upper = (rest[i, more].astype(np.uint64) >> np.uint64(width)).astype(np.uint32)
            bodies[i] = head + packed[row].tobytes() + more.astype(np.uint16).tobytes() + upper.tobytes()
    starts = np.cumsum([0, *map(len, bodies[:-1])], dtype=np.uint32)[: len(bodies)]
    return MAGIC + np.uint32(n).tobytes() + starts.tobytes() + b"".join(bodies)


def unpack(segment: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (not included) of a segment, reading only the blocks that hold them."""
    if segment[:4] != MAGIC:
        raise ValueError("not a segment of packed ids")
    n = int.from_bytes(segment[4:8], "little")
    last = n if last is None else min(last, n)
    if first >= last:
        return np.zeros(0, np.uint32)
    starts = np.frombuffer(segment, np.uint32, -(-n // BLOCK), 8)
    base = 8 + 4 * len(starts)
    low, high = first // BLOCK, (last - 1) // BLOCK + 1
    heads = [base + int(s) for s in starts[low:high]]
    widths = np.array([segment[h + 4] for h in heads])
    out = np.zeros((high - low, BLOCK), np.uint32)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        size = BLOCK * int(width) // 8
        packed = np.stack([np.frombuffer(segment, np.uint8, size, heads[i] + 8) for i in own])
        out[own] = _spread(packed, int(width))
        for i in own:
            more = int.from_bytes(segment[heads[i] + 6 : heads[i] + 8], "little")
            at = heads[i] + 8 + size
            places = np.frombuffer(segment, np.uint16, more, at)
            out[i, places] |= (np.frombuffer(segment, np.uint32, more, at + 2 * more).astype(np.uint64) << np.uint64(width)).astype(np.uint32)
            out[i] += np.frombuffer(segment, np.uint32, 1, heads[i])[0]
    return out.ravel()[first - low * BLOCK : last - low * BLOCK]


class Encoder:
    """A tokenizer that remembers the ids of the parts of texts it has met, which most are.

    Texts are parted, and remembered ids put together, by numpy passes over many
    texts.  Only new parts are merged, by the tokenizer itself, which gets them many
    at a time in the alphabet of its vocabulary, with line breaks between them.
    """

    def __init__(self, content: str):
        self.parter = TokenCounter(content)
        self.tokenizer = Tokenizer.from_str(content)
        [self.line_break] = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.merger = Tokenizer.from_str(content)
        self.merger.pre_tokenizer = Split(_ALPHABET[10], "isolated")
        self.whole = Tokenizer.from_str(content)
        self.whole.pre_tokenizer = Split("\0", "isolated")  # which the alphabet lacks, so that parts stay whole
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(1 << MEMORY, np.uint64)
        self.first, self.sizes = np.zeros(1 << MEMORY, np.int64), np.zeros(1 << MEMORY, np.int64)
        self.pool, self.used = np.zeros(REMEMBERED, np.uint32), 0

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts one after another, each with ``end`` behind it, and their numbers."""
        found: list[np.ndarray] = []

        def collect(data: np.ndarray, starts: np.ndarray, token: np.ndarray) -> np.ndarray:
            first, sizes = self._places(data, starts)
            sizes = np.where(token == -1, sizes, token >= 0)
            ids = self.pool[span_places(first, sizes)]
            special = np.flatnonzero(token >= 0)
            ids[(np.cumsum(sizes) - sizes)[special]] = token[special]
            found.append(ids)
            return sizes

        sizes = self.parter.measure(texts, collect)
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        return np.insert(ids, np.cumsum(sizes), np.uint32(end)), sizes + 1

    def _places(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each part are remembered, and their number."""
        if self.used + len(data) > len(self.pool):  # a part has no more ids than bytes
            self._forget()
            self.pool = np.zeros(max(REMEMBERED, len(data)), np.uint32)
        lengths = np.diff(np.append(starts, len(data)))
        hashes = self.parter.hashes(data, starts, lengths)
        place = hashes >> np.uint64(64 - MEMORY)
        first, sizes = self.first[place], self.sizes[place]
        new = np.flatnonzero(self.known[place] != hashes)
        if len(new):
            _, at, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            at = new[at]
            merged, counts = self._merged(data, starts[at], lengths[at])
            begin = self.used + np.cumsum(counts) - counts
            self.pool[self.used : self.used + len(merged)] = merged
            self.used += len(merged)
            first[new], sizes[new] = begin[which], counts[which]
            self.known[place[at]], self.first[place[at]], self.sizes[place[at]] = hashes[at], begin, counts
        return first, sizes

    def _merged(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokenizer's ids of some parts, one part after another, and their numbers."""
        lined = np.full(int(lengths.sum()) + len(lengths), 10, np.uint8)
        own = span_places(np.cumsum(lengths + 1) - lengths - 1, lengths)
        lined[own] = data[span_places(starts, lengths)]
        broken = np.flatnonzero(np.add.reduceat(lined == 10, np.cumsum(lengths + 1) - lengths - 1) > 1)
        if len(broken):  # parts with line breaks of their own, which are few
            spelled = [data[starts[i] : starts[i] + lengths[i]].tobytes().decode("latin-1").translate(_ALPHABET) for i in broken]
            encoded = [x.ids for x in self.whole.encode_batch_fast(spelled, add_special_tokens=False)]
            plain = np.setdiff1d(np.arange(len(lengths)), broken)
            ids, counts = self._merged(data, starts[plain], lengths[plain]) if len(plain) else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
            sizes = np.zeros(len(lengths), np.int64)
            sizes[plain], sizes[broken] = counts, [len(x) for x in encoded]
            out = np.zeros(sizes.sum(), np.uint32)
            begin = np.cumsum(sizes) - sizes
            out[span_places(begin[plain], sizes[plain])] = ids
            out[span_places(begin[broken], sizes[broken])] = np.concatenate(encoded)
            return out, sizes
        text = lined.tobytes().decode("latin-1").translate(_ALPHABET)
        ids = np.array(self.merger.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        breaks = np.flatnonzero(ids == self.line_break)
        return np.delete(ids, breaks), np.diff(np.append(-1, breaks)) - 1


@cache
def _encoder(content: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
    return Encoder(content)


def write_packed(documents: DataFrame, path: str, tokenizer: str, *, id_column: str = "doc_id", text_column: str = "text", end: int = 0) -> None:
    """Encode every whole text and write the ids below ``path`` in the order of the documents' ids.

    ``tokenizer`` is the content of a byte-level encoder's JSON file.  Each
    document ends with the id ``end``; null and blank texts have at least that.
    A special token's string inside a text becomes that token, as is the encoder's default.
    Null ids come first, and rows that repeat an id follow each other.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    kept = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = _encoder(kept.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, 1):
                ids, sizes = encoder.encode(rows.column(1), end)
                columns = [pa.array([part]), pa.array([place]), pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())), pa.array([sizes.tolist()]), pa.array([len(ids)])]
                yield pa.record_batch([*columns, pa.array([pack(ids)], pa.binary())], ["part", "place", "ids", "sizes", "n", "segment"])
                place += 1

    ordered = texts.repartitionByRange(size // (16 << 20) + 1, "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(packed, "part long, place long, ids array<long>, sizes array<long>, n long, segment binary").write.parquet(path)


def read_packed(spark: SparkSession, path: str, id_column: str = "doc_id") -> DataFrame:
    """Read packed documents back: id, ``start`` among all ids, ``n_tokens`` and the ``tokens`` as packed 32-bit integers."""
    stored = spark.read.parquet(path)
    within = Window.partitionBy("part").orderBy("place")
    index = stored.select("part", "place", "n").withColumn("_before", F.sum("n").over(within) - F.col("n"))
    parts = {r["part"]: r["n"] for r in stored.groupBy("part").agg(F.sum("n").alias("n")).collect()}  # a number for each file
    starts, total = {}, 0
    for part in sorted(parts):
        starts[part] = total
        total += parts[part]

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, before, ids, sizes, segment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ends = np.cumsum(sizes)
                tokens = unpack(segment)
                found = [tokens[e - n : e].tobytes() for e, n in zip(ends, sizes, strict=True)]
                first = starts[part] + before + ends - sizes
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(first, pa.int64()), pa.array(sizes, pa.int64()), pa.array(found, pa.binary())], names)

    names = [id_column, "start", "n_tokens", "tokens"]
    placed = stored.drop("n").join(sized_side(spark, index.drop("n"), stored.count()), ["part", "place"])
    return placed.select("part", "_before", "ids", "sizes", "segment").mapInArrow(unpacked, f"`{id_column}` long, start long, n_tokens long, tokens binary")


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` as packed blocks and describe each document from the files.

    ``tokenizer_folder`` holds ``byte_bpe_50k.json``; by default the environment
    variable ``TOKENIZER_DIR`` names it.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = new_store_path(spark, "token-ids")
    write_packed(spark.read.parquet(table_path(folder, "documents")), path, tokenizer)
    return read_packed(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
