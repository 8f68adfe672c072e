"""Exact split search of large nodes that looks at single values only where the best split can be.

Sending every value of every feature through a shuffle costs far more than reading
it.  So each task first counts the labels of its rows by bins of values, and only these
counts travel.  They give the exact gain at the end of every bin and a bound on the gain
anywhere inside it.  Bins whose bound is below the best gain at an end hold no best split;
the values of the others, mostly a few in a thousand, are searched one by one.

Where the bins lie decides how many values are searched, never which split is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.functions.impurity import Impurity
from arbora.operators.splits import GROUP_KEYS, NODE_KEYS
from arbora.operators.subtrees import Level, impurity_of
from arbora.session import shuffle_partitions, sized_side
from arbora.sources.catalog import FeatureSpec

BINS = 512
QUANTILE_STEP = 64  # each task offers every 64th of its sorted values as a border,
MOST_OFFERED = 4096  # or fewer, if these were more than so many for a feature
CHUNK_ROWS = 1 << 16
CELL_LIMIT = 12_000_000  # statistics that a task holds before it passes them on
MOST_SUBSETS = 6  # classes up to which a bin's bound tries every way to divide them


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK_ROWS:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _matrix(table: pa.Table, column: str, width: int) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _quantiles(values: np.ndarray) -> np.ndarray:
    """Some of each column's sorted values, copied, since a slice would keep all of them in memory."""
    return np.sort(values, axis=0)[::QUANTILE_STEP].copy()


@dataclass(frozen=True)
class Bins:
    """Upper borders of each continuous feature's bins.  Past the last border there is one
    more bin, and one for NaN; a category is a bin of its own."""

    spec: FeatureSpec
    borders: dict[int, np.ndarray]

    @classmethod
    def fit(cls, rows: DataFrame, spec: FeatureSpec) -> Bins:
        """Place the borders so that bins hold about equally many of ``rows``; a frequent value gets its own bin."""
        continuous, width = spec.continuous, spec.num_features

        def offered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [_quantiles(_matrix(table, "features", width)[:, continuous] + 0.0) for table in _chunks(batches)]
            if held:
                values = np.sort(np.concatenate(held), axis=0)
                step = -(-len(values) // MOST_OFFERED)
                values = values[::step]
                yield pa.record_batch({
                    "feature": np.tile(np.array(continuous, np.int32), len(values)), "value": values.ravel(), "times": np.full(values.size, step),
                })

        def placed(table: pa.Table) -> pa.Table:
            table = table.sort_by("value")
            value, upto = table["value"].to_numpy(), np.cumsum(table["times"].to_numpy())
            value, times = np.unique(value[np.searchsorted(upto, upto[-1] * np.arange(1, BINS) / BINS)], return_counts=True)
            value = np.unique(np.append(value, np.nextafter(value[times > 1], -np.inf)))
            return pa.table({"feature": table["feature"][:1], "borders": pa.array([value])})

        found = rows.select("features").mapInArrow(offered, "feature int, value double, times long").where("not isnan(value)")
        borders = {f: np.array(own) for f, own in found.groupBy("feature").applyInArrow(placed, "feature int, borders array<double>").collect()}
        return cls(spec, {f: borders.get(f, np.zeros(0)) for f in continuous})

    @property
    def sizes(self) -> list[int]:
        return [self.spec.arities.get(f) or len(self.borders[f]) + 2 for f in range(self.spec.num_features)]

    def alone(self, feature: int) -> np.ndarray:
        """Whether each bin, but that of NaN, can hold one value only."""
        borders = self.borders[feature]
        return np.append(np.append(False, borders[:-1] == np.nextafter(borders[1:], -np.inf))[:len(borders)], False)

    def add(self, rows: DataFrame) -> DataFrame:
        """Add ``bins``, the bin of each feature's value."""
        width, borders, arities = self.spec.num_features, self.borders, self.spec.arities

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = _matrix(pa.Table.from_batches([batch]), "features", width) + 0.0
                bins = np.empty(values.shape, np.int32)
                for f in range(width):
                    own = values[:, f]
                    bins[:, f] = own if f in arities else np.where(np.isnan(own), len(borders[f]) + 1, np.searchsorted(borders[f], own))
                lists = pa.ListArray.from_arrays(np.arange(0, bins.size + 1, width, dtype=np.int32), bins.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "bins"])

        return rows.mapInArrow(placed, T.StructType([*rows.schema.fields, T.StructField("bins", T.ArrayType(T.IntegerType()))]))


def _counted(rows: DataFrame, bins: Bins, impurity: Impurity) -> DataFrame:
    """Label statistics by bin, as one array for each node and task."""
    offsets, kinds = np.cumsum([0, *bins.sizes]), len(impurity.stat_names)
    cells, width, classes = int(offsets[-1]), bins.spec.num_features, impurity.is_classification

    def sums(cell: np.ndarray, y: np.ndarray) -> np.ndarray:
        if classes:
            return np.bincount((cell * kinds + y[:, None]).ravel(), minlength=cells * kinds)
        each = np.repeat(y, width)
        return np.stack([np.bincount(cell.ravel(), w, cells) for w in (None, each, each * each)], 1).ravel()

    def packed(held: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        for (tree, node), stats in held.items():
            yield pa.record_batch({"tree": [tree], "node_id": [node], "stats": pa.ListArray.from_arrays([0, len(stats)], stats.astype(float))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for table in _chunks(batches):
            keys = np.stack([table["tree"].to_numpy(), table["node_id"].to_numpy()], 1)
            order = np.lexsort((keys[:, 1], keys[:, 0]))
            y, cell = table["y"].to_numpy(), _matrix(table, "bins", width) + offsets[:-1]
            for own in np.split(order, np.flatnonzero(np.any(np.diff(keys[order], axis=0), 1)) + 1):
                key = tuple(keys[own[0]].tolist())
                held[key] = held.get(key, 0) + sums(cell[own], y[own])
                if len(held) * cells * kinds > CELL_LIMIT:
                    yield from packed(held)
                    held = {}
        yield from packed(held)

    return rows.select(*NODE_KEYS, "y", "bins").mapInArrow(run, "tree long, node_id long, stats array<double>")


def _size(impurity: Impurity, stats: np.ndarray) -> np.ndarray:
    """Number of rows behind statistics, which are the last axis."""
    return stats.sum(-1) if impurity.is_classification else stats[..., 0]


def _weighted(impurity: Impurity, stats: np.ndarray) -> np.ndarray:
    """Impurity times the number of rows."""
    return _size(impurity, stats) * impurity_of(impurity.name, list(np.moveaxis(stats, -1, 0)))


def _gain(impurity: Impurity, total: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Gain of splits by the statistics of their left sides."""
    return (_weighted(impurity, total) - _weighted(impurity, left) - _weighted(impurity, total - left)) / _size(impurity, total)


def _bounds(impurity: Impurity, total: np.ndarray, before: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The most that a split inside each bin can gain.

    Gain is convex in the left side's statistics, so it is greatest at a corner of what
    the bin's rows can add to them: for classes, all or none of each.  For a numeric label,
    a part of m rows differs from its share of their sum by at most half of
    sqrt(m * squared distances from their mean).  Nor can a split gain more than if the
    bin's rows were set apart without any impurity.
    """
    n = _size(impurity, total)
    apart = (_weighted(impurity, total) - _weighted(impurity, before) - _weighted(impurity, total - before - own)) / n
    if impurity.is_classification:
        if len(total) > MOST_SUBSETS:
            return apart
        corners = np.array(list(product((0, 1), repeat=len(total))))
        return np.minimum(apart, _gain(impurity, total, before[:, None] + own[:, None] * corners).max(1))
    m, mean = own[:, 0], total[1] / total[0]
    spread = np.sqrt(np.maximum(m * own[:, 2] - own[:, 1] ** 2, 0)) / 2
    best = np.zeros(len(own))
    for share, sign in product((0, 1), (-1, 1)):
        low = before[:, 0] + share * m
        off = before[:, 1] + share * own[:, 1] - mean * low + sign * spread
        with np.errstate(divide="ignore", invalid="ignore"):
            best = np.maximum(best, np.where((low > 0) & (low < n), off ** 2 / low + off ** 2 / (n - low), np.inf) / n)
    return np.minimum(apart, best)


def _category_split(impurity: Impurity, spec: FeatureSpec, cells: list[np.ndarray], total: np.ndarray, params: dict[str, np.ndarray]) -> dict | None:
    """The best split of one node by a categorical feature."""
    present = {f: np.flatnonzero(_size(impurity, cells[f]) > 0) for f in spec.arities}
    if not present:
        return None
    stats = np.concatenate([cells[f][own] for f, own in present.items()])
    whole = impurity_of(impurity.name, [np.array([t]) for t in total])
    if not impurity.is_classification:
        mean = total[1] / total[0]
        stats, centred = np.stack([stats[:, 0], stats[:, 1] - mean * stats[:, 0]], 1), np.array([total[0], 0.0])
    level = Level(impurity, list(stats.T), [np.array([t]) for t in (total if impurity.is_classification else centred)], whole, params)
    start, sides = 0, {}
    for f, own in present.items():
        rows = np.arange(start, start := start + len(own))
        sides[f] = level.categories(f, spec.arities[f], np.zeros(len(own), np.int64), own, rows)
    f = int(level.feature[0])
    if f < 0:
        return None
    left = cells[f][present[f]][sides[f].left(level.choice)].sum(0)
    listed = sides[f].lists(np.array([0]), level.choice, spec.arities[f])[0]
    return {"feature": f, "gain": float(level.gain[0]), "score": float(level.score[0]), "left_categories": listed, "before": [left.tolist()]}


_FOUND = pa.schema([
    ("tree", pa.int64()), ("node_id", pa.int64()), ("feature", pa.int32()), ("gain", pa.float64()), ("left_categories", pa.list_(pa.int32())),
    ("place", pa.list_(pa.int32())), ("before", pa.list_(pa.list_(pa.float64()))), ("top", pa.int32()),
])
_FOUND_SQL = "tree long, node_id long, feature int, gain double, left_categories array<int>, place array<int>, before array<array<double>>, top int"


def _narrowed(counted: DataFrame, bins: Bins, impurity: Impurity) -> DataFrame:
    """Per node, the best categorical split and, for each continuous feature that may hold a better one, where.

    ``place`` gives for each bin its place among those to search, or null, ``before`` the
    statistics below each of them, and ``top`` the place of the one with the greatest number.
    """
    offsets, kinds, spec = np.cumsum([0, *bins.sizes]), len(impurity.stat_names), bins.spec

    def run(table: pa.Table) -> pa.Table:
        stats = sum(part.values.to_numpy() for part in table["stats"]).reshape(-1, kinds)
        cells = [stats[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        total = cells[0].sum(0)
        params = {p: table[p].to_numpy()[:1] for p in ("p_min_gain", "p_min_inst", "p_ulimit")}
        category = _category_split(impurity, spec, cells, total, params)
        best = max(float(params["p_min_gain"][0]), category["score"] if category else 0.0)
        tried = {}
        for f in spec.continuous:
            own = cells[f][:-1]
            filled = np.flatnonzero(_size(impurity, own) > 0)
            if not len(filled):
                continue
            upto = np.cumsum(own, 0)[filled]
            own, low = own[filled], _size(impurity, upto)
            ends = _gain(impurity, total, upto)
            least = params["p_min_inst"][0]
            ends = np.where((low >= least) & (_size(impurity, total) - low >= least), ends, -np.inf)
            ends[-1] = -np.inf
            best = max(best, ends.max())
            tried[f] = filled, upto - own, np.where(bins.alone(f)[filled], ends, _bounds(impurity, total, upto - own, own))
        near = 10.0 ** (1 - impurity.decimals) * (1 + abs(float(impurity_of(impurity.name, list(total)))))
        key = {"tree": table["tree"][0].as_py(), "node_id": table["node_id"][0].as_py()}
        found = [key | {k: category[k] for k in ("feature", "gain", "left_categories", "before")}] if category else []
        for f, (filled, before, bound) in tried.items():
            open_ = np.flatnonzero(bound >= best - near)
            if len(open_):
                place = np.full(len(cells[f]), -1)
                place[filled[open_]] = np.arange(len(open_))
                top = int(place[filled[-1]])
                found.append(key | {"feature": f, "place": [None if p < 0 else p for p in place.tolist()], "before": before[open_].tolist(), "top": top})
        return pa.Table.from_pylist(found, _FOUND)

    return counted.groupBy(*NODE_KEYS).applyInArrow(run, _FOUND_SQL)


def binned_candidates(rows: DataFrame, totals: DataFrame, totals_rows: int, bins: Bins, impurity: Impurity, keep) -> DataFrame:
    """Split candidates of the nodes in ``totals``, the best of each among them, as ``CandidateSearch.candidates`` gives them.

    ``rows`` have their ``bins``; ``keep`` stores a frame that is read several times.
    """
    spark, stats = rows.sparkSession, impurity.stat_names
    nodes = sized_side(spark, totals, totals_rows)
    counted = _counted(rows, bins, impurity).join(sized_side(spark, totals.select(*NODE_KEYS, "p_min_gain", "p_min_inst", "p_ulimit"), totals_rows), NODE_KEYS)
    found = keep(_narrowed(counted.repartition(shuffle_partitions(spark), *NODE_KEYS), bins, impurity))
    kind = {s: "long" if impurity.is_classification or s == "n" else "double" for s in stats}

    opened = found.where("place is not null")
    features = totals_rows * bins.spec.num_features
    places = sized_side(spark, opened.select(*GROUP_KEYS, "place"), features, features * max(bins.sizes))
    values = rows.join(places, NODE_KEYS).select(
        *GROUP_KEYS, "y", F.get("place", F.get("bins", F.col("feature"))).alias("part"), (F.get("features", F.col("feature")) + F.lit(0.0)).alias("value"),
    ).where("part is not null")
    parts = [*GROUP_KEYS, "part"]
    # A stated number of partitions keeps the few but costly values apart.
    counts = values.groupBy(*parts, "value").agg(*impurity.aggregations("y")).repartition(shuffle_partitions(spark), *parts)
    below = opened.select(*GROUP_KEYS, "top", F.posexplode("before").alias("part", "before"))
    order = Window.partitionBy(*parts).orderBy("value")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = counts.select(*parts, "value", F.lead("value").over(order).isNull().alias("last"), *[F.sum(s).over(upto).alias(s) for s in stats])
    numbers = sums.join(sized_side(spark, below, features * max(bins.sizes), features * max(bins.sizes) * len(stats)), parts).where("not (last and part = top)").select(
        *GROUP_KEYS, F.lit("continuous").alias("kind"), F.col("value").alias("threshold"), F.lit(None).cast("array<int>").alias("left_categories"),
        F.col("value").alias("tie"), *[(F.get("before", F.lit(i)) + F.col(s)).cast(kind[s]).alias(f"l_{s}") for i, s in enumerate(stats)],
    )
    categories = found.where("place is null").select(
        *GROUP_KEYS, F.lit("categorical").alias("kind"), F.lit(None).cast("double").alias("threshold"), "left_categories",
        F.lit(0.0).alias("tie"), *[F.get(F.get("before", F.lit(0)), F.lit(i)).cast(kind[s]).alias(f"l_{s}") for i, s in enumerate(stats)],
    )
    both = numbers.unionByName(categories).join(nodes, NODE_KEYS).select("*", *[F.expr(f"t_{s} - l_{s}").alias(f"r_{s}") for s in stats])
    enough = f"{impurity.count_sql('l_')} >= p_min_inst AND {impurity.count_sql('r_')} >= p_min_inst"
    return both.where(enough).withColumn("gain", impurity.gain("t_", "l_", "r_")).withColumn("rgain", F.round("gain", impurity.decimals))
