"""Feature metadata: which vector positions are categorical and their arities.

The catalog is schema-like metadata (one row per feature position), so it is
read to the driver once and turned into per-feature column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from arbora.sources.tables import read_table


@dataclass(frozen=True)
class FeatureSpec:
    """Number of vector positions and the arity of each categorical one."""

    num_features: int
    arities: dict[int, int] = field(default_factory=dict)

    @property
    def continuous(self) -> list[int]:
        return [f for f in range(self.num_features) if f not in self.arities]

    @property
    def categorical(self) -> list[int]:
        return sorted(self.arities)

    def kind(self, feature: int) -> str:
        return "categorical" if feature in self.arities else "continuous"


def load_feature_spec(spark: SparkSession, base: str) -> FeatureSpec:
    """Read ``feature_catalog`` below ``base``; positions are ``0..max(feature)``."""
    rows = read_table(spark, base, "feature_catalog").collect()
    if not rows:
        raise ValueError("feature_catalog is empty")
    arities = {}
    for r in rows:
        if r["kind"] == "categorical":
            if r["arity"] is None or r["arity"] < 1:
                raise ValueError(f"categorical feature {r['feature']} lacks an arity")
            arities[int(r["feature"])] = int(r["arity"])
    return FeatureSpec(max(int(r["feature"]) for r in rows) + 1, arities)
