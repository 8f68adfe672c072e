"""Find benchmark items that appear inside documents.

An item counts as contained if a document holds at least a given share of its
word shingles.  Candidates come from MinHash: since a short item and a long
document share few of the document's shingles, items are partitioned by size
and each partition is searched in passages of a fitting length.  A passage is
two neighbouring blocks, so every stretch as long as a block lies in one whole.
Every candidate is then verified on the exact shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.llm.batches import slices
from arbora.llm.words import Words, windows, words_of
from arbora.sources.tables import table_path

HASHES = 64  # one shared minimum suffices; a full copy is missed once in 10 ** 8 times, see tests
ITEM_BLOCK = 20_000  # items searched in one pass over the documents
_FACTORS = np.random.default_rng(5).integers(0, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(text: str, width: int) -> set[bytes]:
    words = text.encode().lower().split()
    return {b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}


@dataclass
class ItemIndex:
    """MinHash signatures of a block of items, by shingle width and size class."""

    ids: list = field(default_factory=list)
    shingles: list[set[bytes]] = field(default_factory=list)
    tables: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    @classmethod
    def build(cls, items: list[tuple[object, str | None]], width: int) -> ItemIndex:
        """Index items; one shorter than a shingle is searched as one shingle of its own length."""
        index, parts = cls(), defaultdict(list)
        for key, text in items:
            hashes = words_of(pa.array([text], pa.string())).hashes
            if not len(hashes):
                continue
            own = min(width, len(hashes))
            found = windows(hashes, own)
            size = 1 << int(len(found) - 1).bit_length()
            parts[own, size].append((len(index.ids), (found[:, None] * _FACTORS).min(0)))
            index.ids.append(key)
            index.shingles.append(_shingles(text, own))
        for part, rows in parts.items():
            index.tables[part] = np.array([i for i, _ in rows]), np.array([s for _, s in rows])
        return index

    def candidates(self, words: Words) -> set[tuple[int, int]]:
        """Pairs of a text's row and an item that may be inside it."""
        found: set[tuple[int, int]] = set()
        for width in {w for w, _ in self.tables}:
            hashes = windows(words.hashes, width)
            row = np.searchsorted(words.bounds, np.arange(len(words.hashes)), "right") - 1
            whole = np.flatnonzero(row[: len(hashes)] == row[width - 1 :]) if len(hashes) else np.zeros(0, int)
            hashes, row = hashes[whole], row[whole]
            if not len(hashes):
                continue
            for size in sorted(s for w, s in self.tables if w == width):
                items, signatures = self.tables[width, size]
                starts = np.arange(0, len(hashes), size)
                for i in range(HASHES):
                    least = np.minimum.reduceat(hashes * _FACTORS[i], starts)
                    least[:-1] = np.minimum(least[:-1], least[1:])
                    order = np.argsort(signatures[:, i])
                    known = signatures[order, i]
                    at = np.searchsorted(known, least)
                    for hit in np.flatnonzero(known[np.minimum(at, len(known) - 1)] == least):
                        last = min(starts[hit] + 2 * size, len(row)) - 1
                        same = order[at[hit] : np.searchsorted(known, least[hit], "right")]
                        found.update((r, int(items[k])) for r in range(row[starts[hit]], row[last] + 1) for k in same)
        return found

    def matches(self, column: pa.Array, least: float) -> list[tuple[int, int, float]]:
        """Row, item and exact containment of every item inside a text of the column."""
        by_row = defaultdict(list)
        for row, item in self.candidates(words_of(column)):
            by_row[int(row)].append(item)
        out = []
        for row, items in sorted(by_row.items()):
            words = (column[row].as_py() or "").encode().lower().split()
            for width in {self._width(i) for i in items}:
                own = {b" ".join(words[i : i + width]) for i in range(len(words) - width + 1)}
                for item in sorted(i for i in items if self._width(i) == width):
                    share = len(self.shingles[item] & own) / len(self.shingles[item])
                    if share >= least:
                        out.append((row, item, share))
        return out

    def _width(self, item: int) -> int:
        return next(iter(self.shingles[item])).count(b" ") + 1


def item_blocks(items: DataFrame, id_column: str, text_column: str, width: int) -> Iterator[ItemIndex]:
    """Index the items block by block, so that no more than a block is held at once."""
    block = []
    for row in items.select(id_column, text_column).toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == ITEM_BLOCK:
            yield ItemIndex.build(block, width)
            block = []
    if block:
        yield ItemIndex.build(block, width)


def find_contained_items(
    documents: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    width: int = 5,
    least: float = 0.8,
) -> DataFrame:
    """List every document and item with at least ``least`` of the item's shingles in the document.

    Returns ``id_column, item_id_column, containment``.  Null and blank texts
    contain nothing and are contained nowhere; repeated rows and items each get
    their own rows.  The documents are read once for every block of items.
    """
    texts = documents.select(F.col(id_column), F.col(text_column).cast("string"))
    schema = T.StructType([texts.schema[0], items.schema[item_id_column], T.StructField("containment", T.DoubleType())])

    def search(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    found = index.matches(part.column(1), least)
                    ids = part.column(0).take(pa.array([r for r, *_ in found], pa.int64()))
                    known = pa.array([index.ids[i] for _, i, _ in found])
                    kind = T.StructType([schema[1]])
                    known = known.cast(pa.int64()) if kind[0].dataType == T.LongType() else known
                    yield pa.record_batch([ids, known, pa.array([s for *_, s in found], pa.float64())], schema.names)

        return run

    out = None
    for index in item_blocks(items, item_id_column, item_text_column, width):
        pairs = texts.mapInArrow(search(index), schema)
        out = pairs if out is None else out.unionAll(pairs)
    return out if out is not None else documents.sparkSession.createDataFrame([], schema)


def remove_contaminated(
    documents: DataFrame, items: DataFrame, *, text_column: str = "text", item_text_column: str = "text", width: int = 5, least: float = 0.8
) -> DataFrame:
    """Keep the documents that contain no item; nothing is shuffled and no column changes."""
    at = documents.columns.index(text_column)

    def clean(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, at):
                    kept = np.ones(part.num_rows, bool)
                    kept[[row for row, *_ in index.matches(part.column(at), least)]] = False
                    yield part.filter(pa.array(kept))

        return run

    for index in item_blocks(items.withColumn("_item", F.lit(0)), "_item", item_text_column, width):
        documents = documents.mapInArrow(clean(index), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of ``documents`` that holds an item of ``benchmark``, with the item and the share found."""
    return find_contained_items(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
