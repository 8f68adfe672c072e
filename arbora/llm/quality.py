"""Reject documents whose text statistics lie far from those of their kind.

For each language and source the usual statistics are described by a robust mean
and covariance: the minimum-covariance-determinant estimate, which fits the three
quarters of the documents that lie closest together and so ignores the junk it is
meant to find.  A document is rejected by its Mahalanobis distance from them.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.session import sized_side
from arbora.sources.tables import table_path

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Transformed statistics, each close to normal among ordinary texts, and the least standard deviation that
# counts: most texts have no symbols or repeats at all, and any would otherwise be infinitely far away.
FEATURES = {
    "length": ("ln(n_words)", 1.0),
    "word_length": ("ln(word_chars / n_words)", 0.15),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.05),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.2),
    "line_repeats": ("ln(1 + n_dup_lines)", 1.0),
}
CUTOFF = 25.745  # squared distance; the 0.9999 quantile of chi-square with five degrees of freedom
CORE = 0.75  # share of a group that the estimate fits
SPREAD = 1.41  # covariance of a normal group against that of its closest three quarters, in five dimensions
LEAST_ROWS = 50  # a smaller group is judged with its whole language


def text_statistics(text: str) -> dict[str, Column]:
    """SQL expressions of the words, symbols and repeats in a whole text column; zeros for null."""
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^ \t-\r]"))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return {
        "n_words": F.coalesce(F.size(words), F.lit(0)).cast("long"),
        "word_chars": F.coalesce(F.length(F.regexp_replace(text, r"[ \t-\r]+", "")), F.lit(0)).cast("long"),
        "n_symbols": F.coalesce(symbols, F.lit(0)).cast("long"),
        "n_dup_lines": F.coalesce(F.size(lines) - F.size(F.array_distinct(lines)), F.lit(0)).cast("long"),
    }


def repeated_words(windows: str, width: int = 5) -> Column:
    """Words that lie in a window found twice or more, from the array of a text's window hashes."""
    ranked = f"array_sort(transform({windows}, (h, i) -> struct(h, i)))"
    twice = (
        f"transform(filter(transform({ranked}, (x, j) -> struct(x.h as h, x.i as i, j)), "
        "x -> coalesce(get(_ranked, x.j - 1).h = x.h, false) or coalesce(get(_ranked, x.j + 1).h = x.h, false)), x -> x.i)"
    )
    bound = f"transform(array({ranked}), _ranked -> array_sort({twice.replace(ranked, '_ranked')}))[0]"
    covered = f"aggregate({bound}, struct(0L as n, -{width} as last), (a, i) -> struct(a.n + least({width}, i - a.last) as n, i as last), a -> a.n)"
    return F.expr(f"if(size({windows}) <= size(array_distinct({windows})), 0L, {covered})")


def measure(documents: DataFrame, text_column: str = "text", width: int = 5) -> DataFrame:
    """Replace the text column by its statistics."""
    words = F.filter(F.split(F.coalesce(text_column, F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    measured = documents.withColumns(text_statistics(text_column) | {"_words": words}).drop(text_column)
    windows = F.expr(f"if(size(_words) < {width}, array(), transform(sequence(1, size(_words) - {width - 1}), i -> xxhash64(slice(_words, i, {width}))))")
    return measured.withColumn("_windows", windows).withColumn("n_repeat_words", repeated_words("_windows", width)).drop("_words", "_windows")


def _estimate(rows: DataFrame, names: list[str]) -> DataFrame:
    """Mean and Cholesky factor of the covariance for each group of ``rows``."""
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    sums = rows.groupBy("_group").agg(
        *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)], *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs]
    )
    floors = [floor for _, floor in FEATURES.values()]
    for i, j in pairs:  # Cholesky: each column needs only those before it
        rest = SPREAD * F.col(f"c{i}_{j}") + (floors[i] ** 2 if i == j else 0.0)
        for k in range(j):
            rest -= F.col(f"l{i}_{k}") * F.col(f"l{j}_{k}")
        sums = sums.withColumn(f"l{i}_{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}_{j}"))
    return sums.select("_group", *[f"m{i}" for i in range(len(names))], *[f"l{i}_{j}" for i, j in pairs]).checkpoint()


def _distance(rows: DataFrame, estimate: DataFrame, names: list[str], groups: int) -> DataFrame:
    """Add each row's squared Mahalanobis distance from its group's estimate."""
    joined = rows.join(sized_side(rows.sparkSession, estimate, groups), "_group")
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"m{i}")
        for k in range(i):
            rest -= F.col(f"l{i}_{k}") * F.col(f"z{k}")
        joined = joined.withColumn(f"z{i}", rest / F.col(f"l{i}_{i}"))
    return joined.select(*rows.columns, sum((F.col(f"z{i}") * F.col(f"z{i}") for i in range(len(names))), F.lit(0.0)).alias("_distance"))


def reject_outliers(measured: DataFrame, groups: list[str], *, steps: int = 4) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents with their ``STATISTICS``.

    A document fails at the base with under ten words or with over a fifth of
    them in repeated windows.  The others are judged by distance within their
    group of equal ``groups`` (language first; null is a value of its own).  Each
    of the ``steps`` fits the estimate to the closest three quarters under the
    one before, which never makes its determinant larger.  A group with under
    ``LEAST_ROWS`` documents is judged by the estimate of its whole language, in
    which the documents of large groups count too.  A language with under
    ``LEAST_ROWS`` documents is too small to judge, and they are kept.
    """
    names = list(FEATURES)
    failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    rows = measured.withColumn("base_failed", failed).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    judged = rows.where("not base_failed").select("_row", F.struct(*groups).alias("_own"), F.struct(groups[0]).alias("_all"), *[F.expr(e).alias(n) for n, (e, _) in FEATURES.items()])
    judged = judged.withColumn("_own", F.to_json("_own")).withColumn("_all", F.concat(F.lit("all "), F.to_json("_all")))
    held = judged.groupBy("_own", "_all").count().checkpoint()
    mixed = held.groupBy("_all").agg((F.min("count") < LEAST_ROWS).alias("_mixed"))
    held = held.join(mixed, "_all").select("_own", (F.col("count") >= LEAST_ROWS).alias("_large"), "_mixed").checkpoint()
    judged = judged.join(sized_side(rows.sparkSession, held, held.count()), "_own")
    # Where a language has small groups, its other documents stand in the language's group as well, without being judged there.
    places = "filter(array(struct(_own as g, _large as j), struct(_all as g, not _large as j)), (x, i) -> if(i = 0, _large, _mixed))"
    judged = judged.selectExpr("_row", *names, f"inline({places}) as (_group, _judged)").checkpoint()
    n = judged.select("_group").distinct().count()
    middle = judged.groupBy("_group").agg(F.count("*").alias("_rows"), *[F.percentile_approx(x, 0.5).alias(f"m_{x}") for x in names]).checkpoint()
    middle = sized_side(rows.sparkSession, middle, n)
    start = sum((F.pow((F.col(x) - F.col(f"m_{x}")) / floor, F.lit(2)) for x, (_, floor) in FEATURES.items()), F.lit(0.0))
    current = judged.join(middle, "_group").select(*judged.columns, start.alias("_distance"))
    for _ in range(steps):
        limit = current.groupBy("_group").agg(F.percentile_approx("_distance", CORE, 10_000).alias("_limit"))
        core = current.join(sized_side(rows.sparkSession, limit, n), "_group").where("_distance <= _limit")
        current = _distance(judged, _estimate(core, names), names, n)
    far = current.where("_judged").join(middle.select("_group", "_rows"), "_group").where((F.col("_rows") >= LEAST_ROWS) & (F.col("_distance") > CUTOFF))
    verdict = rows.join(far.select("_row", F.lit(True).alias("_far")), "_row", "left")
    return verdict.withColumn("kept", ~F.col("base_failed") & F.col("_far").isNull()).drop("_row", "_far")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every row of ``documents``."""
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "lang", "source", "text")
    judged = reject_outliers(measure(documents), ["lang", "source"])
    return judged.select("doc_id", *STATISTICS, "base_failed", "kept")
