"""Language identification from averaged embeddings of hashed subwords.

A text is the mean of the embeddings of its 3- and 4-byte subwords, and a linear
softmax over that mean names the language.  Embeddings and softmax are trained
together by stochastic gradient descent on a bounded sample of labelled
passages; a held-back part of the sample calibrates the probabilities and the
rejection.  A text that mixes known languages is uncertain as a whole but not in
its single passages, while one in an unlearned language is uncertain in nearly
all of them, so a text is rejected by the certainty of its best passages.  Once trained, embedding and softmax are
one table, so predicting takes a table look-up for each subword.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbora.llm.batches import add_columns
from arbora.sources.tables import table_path

BUCKETS = 1 << 15
UNKNOWN = "und"
_PIECE = 1 << 20
PASSAGE = 256  # bytes of text judged at a time for rejection; divides _PIECE
CERTAIN = 0.1  # share of a text's passages that have to be certain

_LETTERS = np.full(256, 32, np.uint32)  # A-Z as a-z; bytes of other letters as they are; the rest parts words
_LETTERS[128:] = np.arange(128, 256)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` has each subword's share in every language's logit."""

    languages: tuple[str, ...]
    table: np.ndarray
    sharpness: float
    least_score: float

    def judge(self, text: bytes) -> tuple[np.ndarray, float]:
        """Calibrated probability of each language for one text, and the certainty that its best passages reach."""
        sums, sizes = [np.zeros((0, len(self.languages)))], [np.zeros(0, np.int64)]
        for found, at in subwords(text):
            shares, passage = self.table[found], np.minimum(at // PASSAGE, _PIECE // PASSAGE - 1)
            sizes.append(np.bincount(passage))
            sums.append(np.stack([np.bincount(passage, share, len(sizes[-1])) for share in shares.T], 1))
        total, held = np.concatenate(sums), np.concatenate(sizes)
        chances = _softmax(self.sharpness * total.sum(0) / max(held.sum(), 1))
        full = (held > 0) & (2 * held >= held.max(initial=0))  # a few letters at the end prove nothing
        if not full.any():
            return chances, float(chances.max())
        logits = self.sharpness * total[full] / held[full, None]
        best = np.sort(1 / np.exp(logits - logits.max(1, keepdims=True)).sum(1))
        return chances, float(best[-int(np.ceil(CERTAIN * len(best)))])


def subwords(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a text's subwords and their places, in pieces of bounded size."""
    for low in range(0, len(text), _PIECE):
        code = _LETTERS[np.frombuffer(b" " * (low == 0) + text[low : low + _PIECE + 3] + b" ", np.uint8)]
        inside = code[1:-1] != 32
        three = (code[:-2] * np.uint32(257) + code[1:-1]) * np.uint32(257) + code[2:]
        four = three[:-1] * np.uint32(257) + code[3:]
        both = np.concatenate([three[inside], four[inside[:-1]] ^ np.uint32(0x5BD1E995)])
        at = np.flatnonzero(inside)
        yield (both * np.uint32(2654435761)) >> np.uint32(32 - 15), np.concatenate([at, at[at < len(inside) - 1]])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def has_letter(text: str) -> bool:
    """Whether any character is a letter of some script."""
    return any(map(str.isalpha, text))


def fit(
    passages: list[tuple[str, str]], *, size: int = 16, epochs: int = 12, rate: float = 20.0, lost: float = 0.001, seed: int = 7
) -> LanguageModel:
    """Train on ``(language, text)`` passages, a fifth of which only calibrate.

    ``lost`` is the share of rightly named passages that rejection may cost.
    The model of no passages knows no language.
    """
    languages = tuple(sorted({name for name, _ in passages}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), 1.0, 1.0)
    rng = np.random.default_rng(seed)
    bags = []
    for name, text in passages:
        found = [buckets for buckets, _ in subwords(text.encode())]
        if found and len(all_ := np.concatenate(found)):
            own, times = np.unique(all_, return_counts=True)
            bags.append((own, (times / times.sum()).astype(np.float32), languages.index(name), text))
    rng.shuffle(bags)
    checks, lessons = bags[: len(bags) // 5], bags[len(bags) // 5 :]
    embeddings = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    softmax = np.zeros((size, len(languages)), np.float32)
    for step in range(epochs * len(lessons)):
        own, share, label, _ = lessons[step % len(lessons)]
        pace = rate * (1 - step / (epochs * len(lessons)))
        mean = share @ embeddings[own]
        error = _softmax(mean @ softmax)
        error[label] -= 1
        back = softmax @ error
        softmax -= 0.05 * pace * np.outer(mean, error)
        embeddings[own] -= pace * share[:, None] * back
    table = embeddings @ softmax
    logits = np.array([share @ table[own] for own, share, *_ in checks or lessons])
    truth = np.array([label for *_, label, _ in checks or lessons], int)
    chance = lambda k: np.apply_along_axis(_softmax, 1, k * logits)
    loss = lambda k: -np.log(np.maximum(chance(k)[np.arange(len(truth)), truth], 1e-12)).mean()
    sharpness = min((float(k) for k in np.geomspace(0.05, 5, 25)), key=loss) if len(truth) else 1.0
    model = LanguageModel(languages, table.astype(np.float32), sharpness, 0.0)
    judged = [(model.judge(text.encode()), label) for *_, label, text in checks or lessons]
    right = [certainty for (chances, certainty), label in judged if chances.argmax() == label]
    return replace(model, least_score=float(np.quantile(right, lost)) if right else 1.0)


def learn_languages(
    labelled: DataFrame, *, lang_column: str = "lang", text_column: str = "text", each: int = 400, passage: int = 2000, seed: int = 7
) -> LanguageModel:
    """Fit a model on about ``each`` passages of up to ``passage`` characters for every language.

    The sample is the bound on what the training machine holds; which rows and
    which part of a text it takes follows from a seeded hash.  Rows without a
    language or a text are left out.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where("lang is not null and text is not null")
    held = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not held:
        return fit([])
    share = F.create_map(*[F.lit(x) for lang, n in held.items() for x in (lang, min(1.0, each / n))])
    draw = F.xxhash64(F.lit(seed), "text")
    start = F.pmod(draw, F.greatest(F.length("text") - passage, F.lit(0)) + 1).cast("int") + 1
    chosen = rows.where(F.pmod(draw, F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    found = chosen.select("lang", F.substring("text", start, F.lit(passage)).alias("text")).distinct().collect()
    return fit(sorted((r["lang"], r["text"]) for r in found), seed=seed)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``accepted`` to every row, from its whole text alone.

    A null text or one without any letter gets ``und``, score 0 and is not
    accepted, as does every text if the model knows no language.  Others are
    accepted if a tenth of their passages are certain enough.  Columns with the
    added names are replaced; all others stay.
    """

    def predict(column: pa.Array) -> list[pa.Array]:
        names, scores, accepted = [], [], []
        for value in column:
            text = value.as_py()
            chances, certainty = model.judge(text.encode()) if model.languages and text and has_letter(text) else (np.zeros(1), 0.0)
            best = int(chances.argmax())
            names.append(model.languages[best] if chances[best] else UNKNOWN)
            scores.append(float(chances[best]))
            accepted.append(bool(certainty and certainty >= model.least_score))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())]

    added = T.StructType().add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return add_columns(documents, text_column, predict, added)


def _fold(key: Column, folds: int) -> Column:
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(-1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every row of ``documents``, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(table_path(folder, "documents")).withColumn("held_out", _fold(F.col("doc_id"), 3) == 1)
    model = learn_languages(documents.where("not held_out"))
    named = identify_languages(documents.select("doc_id", "held_out", "text"), model)
    return named.select("doc_id", "held_out", "lang_pred", "score", "accepted")
