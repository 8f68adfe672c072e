"""Count the tokens that a byte-level encoder makes of every text, without building their ids.

All texts of a batch are parted at once by numpy passes over their bytes, as the
encoder's own pattern parts them.  The parts are ragged arrays of symbols: in each
turn every part merges its pair of lowest rank, all parts at the same time, until
none has a pair left to merge.  What survives is the part's number of tokens.
Workers remember the numbers of parts they have met.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from arbora.llm.batches import add_columns
from arbora.llm.words import mix, text_bytes
from arbora.sources.tables import table_path

CHUNK = 1 << 20  # bytes parted at a time
MEMORY = 20  # bits of the number of parts a worker remembers

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)
_NONE = np.int32(2**31 - 1)  # rank of a pair that never merges
_CODES = np.random.default_rng(7_919).integers(1, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_CUT = re.compile(rb"[!-~](?=[\t-\r ])")  # texts may be parted separately between a visible character and a space
_ADDED = T.StructType([T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])

# The character that stands for each byte in byte-level vocabularies: printable ones stand for themselves.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - _PRINTABLE))}


@cache
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def span_places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places of all elements of several spans, one span after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class TokenCounter:
    """Counts the tokens of texts for one byte-level encoder, given as the content of its JSON file."""

    def __init__(self, content: str):
        facts = json.loads(content)
        model, splitter = facts["model"], facts["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        odd = [k for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
        marked = [t for t in facts["added_tokens"] if t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"]]
        if not plain or odd or marked or facts["normalizer"]:
            raise ValueError("only plain byte-level encoders are counted")
        self.splitter = Tokenizer.from_str(content).pre_tokenizer
        self.added = {t["content"].encode(): t["id"] for t in facts["added_tokens"]}
        self.special = re.compile(b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None

        ids = model["vocab"]
        self.symbol = np.zeros(256, np.int64)
        for character, byte in _BYTE_OF.items():
            self.symbol[byte] = ids[character]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        self.size = max(ids.values()) + 1
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        born = np.full(self.size, -1)
        born[made] = np.arange(len(made))
        if len(pairs) and (np.maximum(born[keys // self.size], born[keys % self.size]) >= np.arange(len(pairs))).any():
            raise ValueError("a pair ranks before the symbols it consists of")
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int32), made
        self.touching = np.zeros(1 << 16, bool)  # pairs of bytes that some merge brings together
        self.touching[[_BYTE_OF[a[-1]] << 8 | _BYTE_OF[b[0]] for a, b in pairs]] = True

        self.kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self.byte_kinds = np.array([self._kind(c) if c < 128 else UNKNOWN for c in range(256)], np.uint8)
        self.known = np.zeros(1 << MEMORY, np.uint64)
        self.known_counts = np.zeros(1 << MEMORY, np.int32)

    def _kind(self, code: int) -> int:
        """What the encoder's pattern takes a character for: it joins only its own kind."""
        mates = (("a", LETTER), ("1", NUMBER), ("!", OTHER))
        return next((kind for mate, kind in mates if len(self.splitter.pre_tokenize_str(mate + chr(code))) == 1), SPACE)

    def _kinds_of(self, data: np.ndarray) -> np.ndarray:
        """Kind of the character that each byte belongs to."""
        kinds = self.byte_kinds[data]
        lead = np.flatnonzero(data >= 0xC0)
        if not len(lead):
            return kinds
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int32)
        width = 2 + (data[lead] >= 0xE0).astype(np.int64) + (data[lead] >= 0xF0)
        code = padded[lead] & (0x7F >> width)
        for i in range(1, 4):
            code = np.where(width > i, code << 6 | padded[lead + i] & 0x3F, code)
        code = np.minimum(code, 0x10FFFF)
        for new in np.unique(code[self.kinds[code] == UNKNOWN]):
            self.kinds[new] = self._kind(int(new)) if not 0xD800 <= new < 0xE000 else OTHER
        for i in range(4):
            own = np.flatnonzero((width > i) & (lead + i < len(data)))
            kinds[lead[own] + i] = self.kinds[code[own]]
        return kinds

    def _starts(self, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """First byte of every part; ``edges`` are the first bytes of sections that are parted separately."""
        kinds = self._kinds_of(data)
        edge = np.zeros(len(data) + 1, bool)
        edge[edges] = edge[-1] = True
        cut = edge.copy()
        cut[1:-1] |= kinds[1:] != kinds[:-1]
        # The last of several spaces leaves the others; a plain one joins what follows.
        ends = np.flatnonzero(cut[1:] & ~edge[1:] & (kinds == SPACE)) + 1
        last = ends - 1
        for _ in range(3):
            last = last - (data[last] & 0xC0 == 0x80)
        blank = data[last] == 32
        # An apostrophe that no space or sign precedes takes the ending after it along.
        padded = np.append(data, np.zeros(3, np.uint8))
        mark = np.flatnonzero((data == 39) & cut[:-1] & ~edge[1:])
        mark = mark[edge[mark] | (padded[mark - 1] != 32)]
        one, two = padded[mark + 1], padded[mark + 2]
        short = np.isin(one, list(b"stmd"))
        long = (((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)) & ~edge[np.minimum(mark + 2, len(data))]
        cut[last] = True
        cut[ends[blank]] = False
        cut[mark[short | long] + 1] = False
        cut[mark[short] + 2] = True
        cut[mark[long] + 3] = True
        # No merge crosses two bytes that none brings together.
        cut[1:-1] |= ~self.touching[data[:-1].astype(np.uint16) << 8 | data[1:]]
        return np.flatnonzero(cut[:-1])

    def _survivors(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Symbols left of each part once nothing more merges; ``symbols`` holds the parts one after another."""
        counts = sizes.copy()
        own = np.arange(len(sizes))
        ranks = self._ranks(symbols[:-1], symbols[1:])
        ranks = np.append(ranks, _NONE)
        ranks[np.cumsum(sizes) - 1] = _NONE
        while len(own):
            least = np.minimum.reduceat(ranks, np.cumsum(sizes) - sizes)
            counts[own] = sizes
            going = least != _NONE
            if not going.all():
                kept = np.repeat(going, sizes)
                symbols, ranks, own, sizes, least = symbols[kept], ranks[kept], own[going], sizes[going], least[going]
                if not len(own):
                    break
            hit = np.flatnonzero(ranks == np.repeat(least, sizes))
            fresh = np.append(True, np.diff(hit) != 1)  # of pairs that overlap, every other one merges
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
            symbols[hit] = self.made[ranks[hit]]
            final = np.zeros(len(symbols), bool)
            final[np.cumsum(sizes) - 1] = True
            final[hit] = final[hit + 1]
            stays = np.ones(len(symbols), bool)
            stays[hit + 1] = False
            sizes = sizes - np.bincount(np.searchsorted(np.cumsum(sizes), hit, "right"), minlength=len(sizes))
            hit = hit - np.arange(len(hit))
            symbols, ranks, final = symbols[stays], ranks[stays], final[stays]
            changed = np.concatenate([hit, hit[hit > 0] - 1])
            ranks[changed] = _NONE
            changed = changed[~final[changed]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], _NONE)

    def hashes(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One hash for the bytes of each part."""
        room = 1 << int(len(data)).bit_length()
        sums = np.add.reduceat(_CODES[data] * _powers(_BASE, room)[: len(data)], starts)
        return mix(sums * _powers(pow(_BASE, -1, 2**64), room)[starts] ^ sizes.astype(np.uint64))

    def _part_counts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Number of tokens of each part."""
        sizes = np.diff(np.append(starts, len(data)))
        hashes = self.hashes(data, starts, sizes)
        place = hashes >> np.uint64(64 - MEMORY)
        counts = self.known_counts[place].astype(np.int64)
        new = np.flatnonzero(self.known[place] != hashes)
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            found = self._survivors(self.symbol[data[span_places(starts[first], sizes[first])]], sizes[first])
            counts[new] = found[which]
            self.known[place[first]], self.known_counts[place[first]] = hashes[first], found
        return counts

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """First byte, byte after the last, and token of every special string inside a text."""
        spans = []
        if self.special and self.special.search(data):
            found = [m.start() for m in self.special.finditer(data)]
            for row in np.unique(np.searchsorted(offsets, found, "right") - 1):
                text = data[offsets[row] : offsets[row + 1]]
                spans += [(offsets[row] + m.start(), offsets[row] + m.end(), self.added[m.group()]) for m in self.special.finditer(text)]
        return np.array(spans, np.int64).reshape(-1, 3)

    def measure(self, texts: pa.Array, sizes_of: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum over each text of what ``sizes_of`` gives its parts; a null text has none.

        It gets some bytes, where their parts start, and a token for each part: that
        of a special string for the first part of one, -2 for its others, else -1.
        """
        data, offsets = text_bytes(texts)
        spans = self._special_spans(data, offsets)
        edges = np.unique(np.concatenate([offsets, spans[:, 0], spans[:, 1]]))
        total = np.zeros(len(offsets), np.int64)  # sum before each text
        low, before = 0, 0
        while low < len(data):
            found = _CUT.search(data, low + CHUNK)
            high = found.end() if found else len(data)
            inner = edges[np.searchsorted(edges, low) : np.searchsorted(edges, high)] - low
            starts = self._starts(data[low:high], np.append(0, inner))
            token = np.full(len(starts), -1)
            if len(spans):
                own = np.searchsorted(spans[:, 0], starts + low, "right") - 1
                inside = np.flatnonzero((own >= 0) & (starts + low < spans[own, 1]))
                token[inside] = np.where(starts[inside] + low == spans[own[inside], 0], spans[own[inside], 2], -2)
            ends = np.append(0, np.cumsum(sizes_of(data[low:high], starts, token))) + before
            here = slice(np.searchsorted(offsets, low, "right"), np.searchsorted(offsets, high, "right"))
            total[here] = ends[np.searchsorted(starts, offsets[here] - low)]
            low, before = high, ends[-1]
        return np.diff(total)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; a special string is one, whatever its parts would make."""
        return self.measure(texts, lambda data, starts, token: np.where(token == -1, self._part_counts(data, starts), token >= 0))


@cache
def _counter(content: str) -> TokenCounter:
    return TokenCounter(content)


def count_tokens(documents: DataFrame, tokenizer: str, *, limit: int = 1024, text_column: str = "text") -> DataFrame:
    """Add each whole text's UTF-8 bytes, its tokens and whether they exceed ``limit``.

    ``tokenizer`` is the content of a byte-level encoder's JSON file.  No token is
    added at the ends of a text, and a special token's string inside a text counts
    as that token.  A null or empty text has no bytes and no tokens.  The results
    take the place of columns named ``n_bytes``, ``n_tokens`` and ``over_limit``.
    """
    kept = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def counted(texts: pa.Array) -> list[pa.Array]:
        n = _counter(kept.value).count(texts)
        return [pa.array(np.diff(text_bytes(texts)[1])), pa.array(n), pa.array(n > limit)]

    return add_columns(documents, text_column, counted, _ADDED)


def counted_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Count the tokens of all ``documents`` to find those too long for a window of 1,024.

    ``tokenizer_folder`` holds ``byte_bpe_50k.json``; by default the environment
    variable ``TOKENIZER_DIR`` names it.
    """
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    return count_tokens(documents, tokenizer).drop("text")
