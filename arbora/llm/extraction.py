"""Main text of web pages, with each site's recurring parts removed.

Every container element of a page (a list, a division, a table ...) is hashed
with all it holds.  Spark counts the hashes for each host; one that recurs on
many of a host's pages belongs to the site's template, and the element is
deleted wherever it stands.  Parts that HTML itself names as no content, such as
menus or forms, go in any case, and where a page marks its article, the text is
taken from there.  Single paragraphs are never taken for template, since
articles quote and repeat each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.llm.batches import add_columns
from arbora.session import sized_side
from arbora.sources.tables import table_path

# Elements without content of the article.
_APART = frozenset("aside button dialog fieldset footer form head iframe menu nav noscript object select template".split())
# Elements that are counted as possible parts of a template.
_CONTAINERS = frozenset("aside center details div dl fieldset figure footer form header menu nav ol section table ul".split())
_BLOCKS = _CONTAINERS | frozenset(
    "address article blockquote body caption dd dt figcaption h1 h2 h3 h4 h5 h6 hr html li main p pre summary tbody td tfoot th thead tr".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end an open one of these kinds when they begin.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"td", "th", "tr", "p"}}
# Words in a class, id or role that mark a part as no content of the article.
_NAMED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|menu|modal|nav|navbar"
    r"|navigation|newsletter|notices?|pagination|popup|promo|related|search|share|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])"
)
# Whole names that mark a block as no content even inside an article, where others may well describe what it is about.
_NAMED_INSIDE = re.compile(
    r"(?:^|\s)(?:ads?|adverts?|advertisement|banner|breadcrumbs?|(?:reader-|user-)?comments?(?:-(?:area|form|list|section))?|consent|cookies?|disqus(?:_thread)?"
    r"|(?:cookie-)?notices?|footer|menu|nav|navbar|navigation|newsletter|pagination|popup|promo|related|sidebar|sponsored|subscribe)(?:$|\s)"
)
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|textarea|title|svg)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""",
    re.I | re.S,
)


class Page:
    """The elements and text pieces of one page, in order; badly closed elements end with their parents."""

    def __init__(self, html: str):
        self.tags, self.parents, self.apart, self.spans = ["#page"], [0], [False], [[0, 0]]
        self.pieces: list[str | None] = []  # None parts two blocks
        self.owners: list[int] = []
        stack, at = [0], 0
        for token in _TOKEN.finditer(html):
            self._add(html[at : token.start()], stack[-1])
            at = token.end()
            if not token[3]:
                continue
            tag = token[3].lower()
            if tag in _BLOCKS:
                self._add(None, stack[-1])
            elif tag == "br":
                self._add(" ", stack[-1])
            if token[2]:
                if tag in (self.tags[e] for e in stack):
                    while self._close(stack) != tag:
                        pass
            elif tag not in _EMPTY:
                self._open(tag, token[4], stack)
        self._add(html[at:], stack[-1])
        while stack:
            self._close(stack)

    def _add(self, piece: str | None, owner: int) -> None:
        if piece != "":
            self.pieces.append(piece)
            self.owners.append(owner)

    def _close(self, stack: list[int]) -> str:
        element = stack.pop()
        self.spans[element][1] = len(self.pieces)
        return self.tags[element]

    def _open(self, tag: str, attributes: str, stack: list[int]) -> None:
        label = " ".join(filter(None, (part for found in _LABEL.findall(attributes) for part in found))).lower() if "=" in attributes else ""
        main = tag in ("article", "main")
        inside = any(self.tags[e] in ("article", "main") for e in stack)
        named = _NAMED.search(label) if not inside else tag in _BLOCKS and _NAMED_INSIDE.search(label)
        apart = tag in _APART or bool(_HIDDEN.search(attributes)) or bool(label and named)
        if tag == "header":
            apart = not inside
        if tag not in _BLOCKS and not apart:
            return  # inline: its text belongs to the element around it
        ends = _ENDS.get(tag, {"p"} if tag in _BLOCKS else ())
        while self.tags[stack[-1]] in ends:
            self._close(stack)
        if main and not apart:  # an article is never part of a menu that was left open
            while any(self.apart[e] and self.tags[e] in _APART for e in stack):
                self._close(stack)
        self.tags.append(tag)
        self.parents.append(stack[-1])
        self.apart.append(apart)
        self.spans.append([len(self.pieces), 0])
        stack.append(len(self.tags) - 1)

    def subtrees(self) -> dict[int, int]:
        """Hash of each container element that holds text but no article, with everything in it."""
        sums, steps = [0], [1]
        for piece, owner in zip(self.pieces, self.owners, strict=True):
            code = xxhash.xxh64_intdigest(f"{self.tags[owner]}\0{' '.join((piece or '').split())}")
            sums.append((sums[-1] * 1_000_003 + code) % (2**61 - 1))
            steps.append(steps[-1] * 1_000_003 % (2**61 - 1))
        articles = set()
        for element, tag in enumerate(self.tags):
            while tag in ("article", "main") and element not in articles and element:
                articles.add(element)
                element = self.parents[element]
        out = {}
        for element, (low, high) in enumerate(self.spans):
            if self.tags[element] in _CONTAINERS and element not in articles and any(p and not p.isspace() for p in self.pieces[low:high]):
                out[element] = (sums[high] - sums[low] * steps[high - low]) % (2**61 - 1)
        return out

    def text(self, template: set[int]) -> str:
        """Text of the article, or of the page if none is marked, without the subtrees in ``template``."""
        dropped = {e for e, code in self.subtrees().items() if code in template} if template else set()
        gone, inside = [False], [False]
        for element in range(1, len(self.tags)):
            above = self.parents[element]
            gone.append(gone[above] or self.apart[element] or element in dropped)
            inside.append(inside[above] or self.tags[element] in ("article", "main"))
        marked = any(i and not g for i, g in zip(inside, gone, strict=True))
        blocks, block = [], []
        for piece, owner in zip([*self.pieces, None], [*self.owners, 0], strict=True):
            if piece is None:
                blocks.append(" ".join(unescape("".join(block)).split()))
                block = []
            elif not gone[owner] and (inside[owner] or not marked):
                block.append(piece)
        return "\n".join(filter(None, blocks))


def host(url: str) -> Column:
    """Lower-case host of a URL column; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//([^/?#\s]+)", 1)), F.lit(""))


def extract_main_text(
    pages: DataFrame, *, url_column: str = "url", html_column: str = "html", least_pages: int = 5, least_share: float = 0.1
) -> DataFrame:
    """Add the main ``text`` and its length ``n_chars`` to every page.

    An element belongs to a site's template if the same subtree stands on at
    least ``least_pages`` of the host's pages and ``least_share`` of them.  Pages
    of a host with the same article count as one, since copies and near copies
    would make all its parts recur.  A null page is empty, and one without a host loses
    only what its own markup sets apart.  Columns named like the added ones are
    replaced.
    """
    keyed = pages.withColumn("_host", host(url_column)).withColumn("_page", F.xxhash64(url_column, html_column))

    def hashed(column: pa.Array) -> list[pa.Array]:
        codes, articles = [], []
        for value in column:
            page = Page(value.as_py() or "")
            codes.append(sorted(set(page.subtrees().values())))
            articles.append(xxhash.xxh64_intdigest(page.text(set()) or value.as_py() or "") >> 1)
        return [pa.array(codes, pa.list_(pa.int64())), pa.array(articles, pa.int64())]

    sited = keyed.where("_host is not null").select("_host", "_page", html_column)
    found = add_columns(sited, html_column, hashed, T.StructType().add("_codes", T.ArrayType(T.LongType())).add("_article", T.LongType()))
    subtrees = found.select("_host", "_page", "_article", F.explode_outer("_codes").alias("_code")).checkpoint()
    sizes = subtrees.groupBy("_host").agg(F.count_distinct("_article").alias("pages"))
    counts = subtrees.groupBy("_host", "_code").agg(F.count_distinct("_article").alias("seen")).where(F.col("seen") >= least_pages).join(sizes, "_host")
    template = counts.where(F.col("seen") >= F.col("pages") * least_share).select("_host", "_code").checkpoint()
    repeated = subtrees.join(sized_side(pages.sparkSession, template, template.count()), ["_host", "_code"])
    repeated = repeated.groupBy("_page").agg(F.collect_set("_code").alias("_template"))
    packed = keyed.join(repeated, "_page", "left").withColumn("_input", F.struct(html_column, "_template")).drop("_host", "_page", "_template")

    names = [c for c in packed.columns if c.lower() not in ("text", "n_chars", "_input")]
    kinds = [packed.schema[c] for c in names]

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html, template = batch.column(len(names)).flatten()
            texts = [Page(h.as_py()).text(set(t.as_py() or ())) if h.as_py() else "" for h, t in zip(html, template, strict=True)]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(texts, pa.string()), pa.array(sizes)], [*names, "text", "n_chars"])

    schema = T.StructType([*kinds, T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])
    return packed.select(*names, "_input").mapInArrow(extracted, schema)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of ``pages``."""
    return extract_main_text(spark.read.parquet(table_path(folder, "pages")).select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
