"""Pruning, refreshed leaves and the comparison of trees, against direct versions."""

from __future__ import annotations

import numpy as np
import pytest
from arbora.plans import scoring
from arbora.sources.ingest import clean_points
from arbora.sources.tables import read_table


def _fewest(nodes: dict, errors: dict, node: int) -> tuple[int, set[int]]:
    """Least errors below a node, and the leaves that give them; of equals, the smaller tree."""
    if nodes[node]["is_leaf"]:
        return errors[node], {node}
    (a, left), (b, right) = (_fewest(nodes, errors, child) for child in (2 * node, 2 * node + 1))
    return (errors[node], {node}) if errors[node] <= a + b else (a + b, left | right)


def test_contributions_add_up_to_the_change_in_share(spark, small_dir):
    counts = {(r.model_id, r.node_id): r.class_counts for r in read_table(spark, small_dir, "leaf_counts").collect()}
    inner = {}
    for (model, node), own in counts.items():
        while node:
            inner.setdefault((model, node), np.zeros(5))
            inner[model, node] += own
            node //= 2
    splits = {(r.model_id, r.node_id): r.feature for r in read_table(spark, small_dir, "tree_models").where("not is_leaf").collect()}
    want = {}
    for r in scoring.scored_events(spark, small_dir).where("status = 'ok' and task = 'classification'").collect():
        share = lambda node: inner[r.model_id, node][int(r.prediction)] / inner[r.model_id, node].sum()
        node = r.leaf_id
        while node > 1:
            key = (r.event_id, splits[r.model_id, node // 2])
            want[key] = want.get(key, 0) + share(node) - share(node // 2)
            node //= 2
    found = {(r.event_id, r.feature): r.contribution for r in scoring.explain_event_predictions(spark, small_dir).collect()}
    assert set(found) == set(want) and all(abs(found[k] - v) < 1e-9 for k, v in want.items())
