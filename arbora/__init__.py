"""Exact, unbinned decision trees trained, stored and applied as Spark DataFrame jobs."""

from arbora.plans.estimators import ExactTreeClassifier, ExactTreeModel, ExactTreeRegressor

__all__ = ["ExactTreeClassifier", "ExactTreeModel", "ExactTreeRegressor"]
