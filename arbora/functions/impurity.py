"""Label statistics and impurity measures as SQL expressions.

Classification statistics are class counts ``c0..c{K-1}`` kept as separate
BIGINT columns (one ``count_if`` each, so aggregation stays in whole-stage
codegen); regression statistics are ``n, s, q`` = count, sum and sum of
squares of the target.  Every impurity and prediction is an expression over a
prefix of those columns, so the same code scores a node, the left side of a
candidate split or its complement.  Expressions are produced as SQL text (one
``F.expr`` per expression), which keeps planning cheap when a level builds
dozens of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

IMPURITIES = ("gini", "entropy", "variance")


@dataclass(frozen=True)
class Impurity:
    """An impurity measure with the statistics it is computed from.

    ``name`` is ``gini``, ``entropy`` or ``variance``; ``num_classes`` is the
    number of classes for the first two.  ``decimals`` is the rounding applied
    before gains are compared, so floating noise falls to the tie rules.
    """

    name: str
    num_classes: int = 0

    def __post_init__(self):
        if self.name not in IMPURITIES:
            raise ValueError(f"unknown impurity {self.name!r}")
        if self.name != "variance" and self.num_classes < 1:
            raise ValueError("classification needs num_classes >= 1")

    @property
    def is_classification(self) -> bool:
        return self.name != "variance"

    @property
    def decimals(self) -> int:
        return 12 if self.is_classification else 9

    @property
    def stat_names(self) -> list[str]:
        if self.is_classification:
            return [f"c{k}" for k in range(self.num_classes)]
        return ["n", "s", "q"]

    def cols(self, prefix: str = "") -> list[Column]:
        return [F.col(prefix + s) for s in self.stat_names]

    # -- aggregation -----------------------------------------------------
    def aggregations(self, y: str = "y", prefix: str = "") -> list[Column]:
        """Aggregate expressions producing the statistics from label column ``y``."""
        if self.is_classification:
            return [
                F.expr(f"count_if({y} = {k})").alias(f"{prefix}c{k}")
                for k in range(self.num_classes)
            ]
        return [
            F.expr("count(1)").alias(prefix + "n"),
            F.expr(f"sum({y})").alias(prefix + "s"),
            F.expr(f"sum({y} * {y})").alias(prefix + "q"),
        ]

    # -- SQL text over statistics -------------------------------------------
    def count_sql(self, prefix: str = "") -> str:
        if self.is_classification:
            return "(" + " + ".join(prefix + s for s in self.stat_names) + ")"
        return prefix + "n"

    def impurity_sql_of(self, stats: list[str]) -> str:
        """Impurity of the statistics given as SQL terms; 0 for an empty side."""
        if self.name == "variance":
            n, s, q = stats
            return f"(CASE WHEN {n} > 0 THEN ({q} - {s} * {s} / {n}) / {n} ELSE 0D END)"
        n = "(" + " + ".join(stats) + ")"
        if self.name == "gini":
            body = "1D - (" + " + ".join(f"({c} / {n}) * ({c} / {n})" for c in stats) + ")"
        else:
            body = "-(" + " + ".join(
                f"(CASE WHEN {c} > 0 THEN ({c} / {n}) * log2({c} / {n}) ELSE 0D END)" for c in stats
            ) + ")"
        return f"(CASE WHEN {n} > 0 THEN {body} ELSE 0D END)"

    def impurity_sql(self, prefix: str = "") -> str:
        return self.impurity_sql_of([prefix + s for s in self.stat_names])

    def prediction_sql(self, prefix: str = "") -> str:
        """Majority class (lowest on ties) or mean target; 0 when empty."""
        if self.is_classification:
            stats = [prefix + s for s in self.stat_names]
            if len(stats) == 1:
                return "0D"
            best = "greatest(" + ", ".join(stats) + ")"
            cases = " ".join(f"WHEN {c} = {best} THEN {float(k)}D" for k, c in enumerate(stats[:-1]))
            return f"(CASE {cases} ELSE {float(len(stats) - 1)}D END)"
        return f"(CASE WHEN {prefix}n > 0 THEN {prefix}s / {prefix}n ELSE 0D END)"

    def centroid_sql(self, prefix: str = "") -> str:
        """Order key of a category in the ordered (prefix) search: the balance
        ``(c1 - c0) / n`` of two classes, the category's own impurity for more,
        its mean target for regression.  Rounded, so equal categories tie."""
        if self.is_classification and self.num_classes == 2:
            key = f"CAST({prefix}c1 - {prefix}c0 AS DOUBLE) / {self.count_sql(prefix)}"
        elif self.is_classification:
            key = self.impurity_sql(prefix)
        else:
            key = f"{prefix}s / {prefix}n"
        return f"round({key}, {self.decimals})"

    def gain_sql(self, total: str, left: str, right: str) -> str:
        """``I(total) - nL/n * I(left) - nR/n * I(right)``."""
        n = f"CAST({self.count_sql(total)} AS DOUBLE)"
        nl = f"CAST({self.count_sql(left)} AS DOUBLE)"
        nr = f"CAST({self.count_sql(right)} AS DOUBLE)"
        return (
            f"({self.impurity_sql(total)} - ({nl} / {n}) * {self.impurity_sql(left)}"
            f" - ({nr} / {n}) * {self.impurity_sql(right)})"
        )

    # -- Column wrappers ------------------------------------------------------
    def count(self, prefix: str = "") -> Column:
        return F.expr(self.count_sql(prefix))

    def impurity(self, prefix: str = "") -> Column:
        return F.expr(self.impurity_sql(prefix))

    def prediction(self, prefix: str = "") -> Column:
        return F.expr(self.prediction_sql(prefix))

    def centroid(self, prefix: str = "") -> Column:
        return F.expr(self.centroid_sql(prefix))

    def gain(self, total: str, left: str, right: str) -> Column:
        return F.expr(self.gain_sql(total, left, right))

    def stats_array(self, prefix: str = "") -> Column:
        """Statistics as ARRAY<DOUBLE> in the node-table layout."""
        return F.expr("array(" + ", ".join(f"CAST({prefix}{s} AS DOUBLE)" for s in self.stat_names) + ")")


def label_counts_array(impurity: Impurity, prefix: str = "") -> Column:
    """Class counts as ARRAY<BIGINT>."""
    return F.expr("array(" + ", ".join(f"CAST({prefix}{s} AS BIGINT)" for s in impurity.stat_names) + ")")
