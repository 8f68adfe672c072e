"""Whiten embeddings along the leading directions of their covariance.

The covariance itself is never built.  Spark only multiplies it with a few vectors
at a time: each task centres its rows and adds up their part of the product.  A
Jacobi-Davidson search on the driver, whose memory depends on the vectors' length
alone, finds the leading eigenvectors: it improves those of a small subspace by
corrections that MINRES solves for, again by products, and locks what is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.llm.batches import without
from arbora.session import Scratch
from arbora.sources.tables import table_path

STEPS = 256  # an entry is read as a whole number of 256ths
BLOCK = 4 << 20  # bytes of vectors multiplied at once
SPARE = 2  # directions past those wanted that are searched too, so that none is missed
EXACT = 1e-14  # residual, relative to the largest eigenvalue, at which a direction is locked
INNER = 2  # products for each correction
ROOM = 12  # vectors of the searched subspace for each direction, before it is reduced
TURNS = 200

Product = Callable[[np.ndarray], np.ndarray]


class Whitening(NamedTuple):
    """What was learned of ``n`` different vectors.  ``directions`` holds a unit vector in each column."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approach the solution of a symmetric system for each column of ``right``."""
    norm = np.linalg.norm(right, axis=0)
    solution, w, w_before = (np.zeros_like(right) for _ in range(3))
    before, current, beta, beta_before = right, right, norm, norm
    bar, epsilon, sine, cosine, rest = 0.0, 0.0, 0.0, -1.0, norm
    tiny = np.finfo(float).tiny
    for step in range(steps):
        unit = current / np.maximum(beta, tiny)
        following = product(unit) - (beta / np.maximum(beta_before, tiny) * before if step else 0)
        alpha = (unit * following).sum(0)
        following = following - alpha / np.maximum(beta, tiny) * current
        before, current, beta_before, beta = current, following, beta, np.linalg.norm(following, axis=0)
        delta, gamma = cosine * bar + sine * alpha, sine * bar - cosine * alpha
        old, epsilon, bar = epsilon, sine * beta, -cosine * beta
        length = np.maximum(np.hypot(gamma, beta), tiny)
        cosine, sine = gamma / length, beta / length
        w, w_before = (unit - old * w_before - delta * w) / length, w
        solution, rest = solution + cosine * rest * w, sine * rest
    return solution


def _basis(new: np.ndarray, old: np.ndarray) -> np.ndarray:
    """Unit vectors that span what ``new`` adds to the orthonormal columns ``old``."""
    for _ in range(3):
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 1e-10 * size.max(initial=0)]
        new = new / np.linalg.norm(new, axis=0)
        new = new - old @ (old.T @ new)
    left, values, _ = np.linalg.svd(new, full_matrices=False)
    return left[:, values > 1e-8]


def leading_directions(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues and their unit eigenvectors of a symmetric matrix known only by its products.

    A direction is locked once its residual is at the limit of double precision:
    it is not corrected again, and all further corrections are at right angles to it.
    """
    want = min(count + SPARE, size)
    space = _basis(np.random.default_rng(5).standard_normal((size, min(2 * want, size))), np.zeros((size, 0)))
    image = product(space)
    before = np.inf
    for _ in range(TURNS):
        found, turn = np.linalg.eigh((space.T @ image + image.T @ space) / 2)
        found, space, image = found[::-1], space @ turn[:, ::-1], image @ turn[:, ::-1]
        residual = image[:, :want] - space[:, :want] * found[:want]
        error = np.linalg.norm(residual, axis=0) / max(found[0], np.finfo(float).tiny)
        worst = error[:count].max()
        if (worst <= EXACT or before / 2 < worst < 50 * EXACT) and (error < 1e-4).all():
            break
        before = worst
        if space.shape[1] > ROOM * want:
            space, image = space[:, : 2 * want], image[:, : 2 * want]
        open_ = error > EXACT
        aimed, shift, locked = space[:, :want][:, open_], found[:want][open_], space[:, :want][:, ~open_]

        def projected(vectors: np.ndarray, aimed: np.ndarray = aimed, locked: np.ndarray = locked) -> np.ndarray:
            vectors = vectors - locked @ (locked.T @ vectors)
            return vectors - aimed * (aimed * vectors).sum(0)

        def corrected(vectors: np.ndarray, shift: np.ndarray = shift, projected: Product = projected) -> np.ndarray:
            vectors = projected(vectors)
            return projected(product(vectors) - vectors * shift)

        new = _basis(_minres(corrected, -projected(residual[:, open_]), INNER), space)
        space = np.hstack([space, new])
        image = np.hstack([image, product(new)]) if new.shape[1] else product(space)  # again, free of old rounding
    return found[:count], space[:, :count]


def _whole(column: str) -> Column:
    """Entries as whole numbers of steps; null for a vector that is null or holds null or no finite number."""
    entries = F.col(column).cast("array<double>")
    finite = F.forall(entries, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite & (F.size(entries) > 0), F.transform(entries, lambda x: F.floor(x * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists have equal lengths."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather vectors in blocks, with their number and exact sums."""
    for batch in batches:
        rows = _matrix(batch.column(0)) if len(batch) else np.zeros((0, 1), np.int64)
        step = max(BLOCK // (8 * rows.shape[1]), 1)
        for part in (rows[i : i + step] for i in range(0, len(rows), step)):
            yield pa.record_batch([pa.array([len(part)]), pa.array([part.sum(0).tolist()]), pa.array([part.astype(float).tobytes()])], ["n", "sums", "data"])


def _added(frame: DataFrame, column: str) -> np.ndarray:
    """Sum of a column of equally long lists, place by place."""
    places = frame.select(F.posexplode(column)).groupBy("pos").agg(F.sum("col").alias("sum")).collect()
    return np.array([r["sum"] for r in sorted(places)])


def learn_whitening(vectors: DataFrame, column: str = "embedding", components: int = 4) -> Whitening | None:
    """Learn the leading directions of the different vectors of a column; None if it has no vector that counts.

    Vectors are compared after reading their entries as whole 256ths.  Null vectors,
    those with a null or infinite entry or NaN, and those of another length than most
    are left out.  Directions without variance are not returned.
    """
    whole = vectors.select(_whole(column).alias("x")).where("x is not null")
    width = whole.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if width is None:
        return None
    scratch = Scratch(vectors.sparkSession, "whitening")
    different = whole.where(F.size("x") == width["size"]).distinct()
    blocks = scratch.keep(different.mapInArrow(_packed, "n long, sums array<long>, data binary")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, sums = blocks.agg(F.sum("n")).first()[0], _added(blocks, "sums")
        mean = sums / n

        def added(part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            """Sum over all blocks of what ``part`` makes of their centred rows, divided by the rows."""

            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = 0.0
                for batch in batches:
                    for data in batch.column(0):
                        total = total + part(np.frombuffer(data.as_buffer()).reshape(-1, len(mean)) - mean)
                if np.ndim(total):
                    yield pa.record_batch([pa.array([total.ravel().tolist()])], ["part"])

            return _added(blocks.select("data").mapInArrow(run, "part array<double>"), "part") / n

        def product(directions: np.ndarray) -> np.ndarray:
            return added(lambda rows: rows.T @ (rows @ directions)).reshape(directions.shape)

        trace = added(lambda rows: (rows * rows).sum(0)).sum()
        values, found = leading_directions(product, len(mean), components)
        own = values > 1e-12 * trace
        values, found = values[own], found[:, own] * np.sign(found[np.abs(found).argmax(0), np.arange(len(values))])[own]
        white = found / np.sqrt(values)
        error = float(np.abs(white.T @ product(white) - np.eye(len(values))).max()) if len(values) else 0.0
    finally:
        blocks.unpersist()
        scratch.close()
    return Whitening(n, sums, found, values, values / trace if len(values) else values, error)


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add each vector's coordinates along the model's directions, in units of their spread.

    ``whitened`` is an array with the greatest variance first.  ``deviation`` is the
    exact sum over all entries of ``(n * x - sum) ** 2``, null if past a long.  Rows
    whose vector the model could not have learned from are left out, and columns
    named like results are replaced.
    """
    n, sums = model.n, model.sums
    mean, white = sums / n, model.directions / np.sqrt(model.variances)
    kept = without(vectors, ["deviation", "whitened", "_x"])
    whole = kept.withColumn("_x", _whole(column)).where(F.size("_x") == len(sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(place))
            reach = n * float(np.abs(x).max()) + float(np.abs(sums).max())
            exact = x if reach**2 * len(sums) < 2**62 else x.astype(object)
            deviation = [int(d) if d < 2**63 else None for d in ((exact * n - sums) ** 2).sum(1)]
            whitened = pa.array(((x - mean) @ white).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(deviation, pa.int64()), whitened], names)

    names, place = [*kept.columns, "deviation", "whitened"], len(kept.columns)
    added = [T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType()))]
    return whole.mapInArrow(run, T.StructType([*kept.schema.fields, *added]))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all ``embeddings`` along four directions, one row for each vector and direction."""
    vectors = spark.read.parquet(table_path(folder, "embeddings")).select("vec_id", "embedding")
    model = learn_whitening(vectors)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], schema)
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    share = F.get(F.array(*[F.lit(float(e)) for e in model.explained]), F.col("place"))
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        share.alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
