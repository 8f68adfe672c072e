"""A direct, single-machine exact tree builder used only to check the Spark one.

It enumerates every candidate split with numpy, following the documented
rules literally: thresholds are data values, NaN goes right, ties go to the
lower feature then the lower threshold / mask / shorter prefix, gains are
compared after rounding.
"""

from __future__ import annotations

import math

import numpy as np


def _stats(y, task, k):
    if task == "classification":
        return np.bincount(y.astype(int), minlength=k).astype(float)
    return np.array([len(y), float(np.sum(y)), float(np.sum(y * y))])


def impurity(st, name):
    if name == "variance":
        n, s, q = st
        return (q - s * s / n) / n if n > 0 else 0.0
    n = 0.0
    for c in st:
        n += c
    if n == 0:
        return 0.0
    if name == "gini":
        acc = 0.0
        for c in st:
            acc += (c / n) * (c / n)
        return 1.0 - acc
    acc = 0.0
    for c in st:
        if c > 0:
            acc += (c / n) * math.log2(c / n)
    return -acc


def count(st, name):
    return st[0] if name == "variance" else float(sum(st))


def prediction(st, name):
    if name == "variance":
        return st[1] / st[0] if st[0] > 0 else 0.0
    return float(int(np.argmax(st)))


def gain(t, l, r, name):
    n, nl, nr = count(t, name), count(l, name), count(r, name)
    return impurity(t, name) - (nl / n) * impurity(l, name) - (nr / n) * impurity(r, name)


def brute_tree(X, y, arities, name, num_classes=5, max_depth=5, max_bins=32, min_info_gain=0.0,
               min_instances=1):
    """Return {node_id: dict} for rows X (n x F, float) and labels y."""
    task = "regression" if name == "variance" else "classification"
    dec = 9 if task == "regression" else 12
    ulimit = int(math.floor(math.log2(max_bins // 2 + 1) + 1))
    multi = task == "classification" and num_classes > 2
    X = np.where(X == 0.0, 0.0, X)
    nodes = {}

    def side_stats(mask, ys):
        return _stats(ys[mask], task, num_classes)

    def best_split(idx):
        ys = y[idx]
        tot = _stats(ys, task, num_classes)
        best = None
        for f in range(X.shape[1]):
            x = X[idx, f]
            cands = []
            if f in arities:
                cats = np.unique(x.astype(int))
                K = arities[f]
                if multi and 1 < K <= ulimit:
                    for m in range(1, 2 ** (K - 1)):
                        left = [j for j in range(K) if (m >> j) & 1]
                        cands.append(("categorical", None, left, m, float(m), np.isin(x.astype(int), left)))
                else:
                    cstats = {c: _stats(ys[x.astype(int) == c], task, num_classes) for c in cats}
                    if task == "regression":
                        cent = {c: round(cstats[c][1] / cstats[c][0], dec) for c in cats}
                    elif num_classes == 2:
                        cent = {c: round((cstats[c][1] - cstats[c][0]) / sum(cstats[c]), dec) for c in cats}
                    else:
                        cent = {c: round(impurity(cstats[c], name), dec) for c in cats}
                    order = sorted(cats, key=lambda c: (cent[c], c))
                    for k in range(1, len(order)):
                        left = sorted(int(c) for c in order[:k])
                        cands.append(("categorical", None, left, None, float(k), np.isin(x.astype(int), left)))
            else:
                vals = np.unique(x[~np.isnan(x)])
                for t in vals[:-1]:
                    cands.append(("continuous", float(t), None, None, float(t), x <= t))
            for kind, t, left, mask, tie, lm in cands:
                ls = side_stats(lm, ys)
                rs = tot - ls
                if count(ls, name) < min_instances or count(rs, name) < min_instances:
                    continue
                g = gain(tot, ls, rs, name)
                rg = round(g, dec)
                if not rg > min_info_gain:
                    continue
                key = (rg, -f, -tie)
                if best is None or key > best[0]:
                    best = (key, f, kind, t, left, g, lm)
        return best

    def grow(node_id, idx, depth):
        st = _stats(y[idx], task, num_classes)
        imp = impurity(st, name)
        node = dict(node_id=node_id, depth=depth, n=len(idx), stats=list(st), impurity=imp,
                    prediction=prediction(st, name), is_leaf=True, feature=None, kind=None,
                    threshold=None, left_categories=None, gain=None)
        nodes[node_id] = node
        if depth >= max_depth or not imp > 0 or len(idx) < 2 * min_instances:
            return
        best = best_split(idx)
        if best is None:
            return
        _, f, kind, t, left, g, lm = best
        node.update(is_leaf=False, feature=f, kind=kind, threshold=t, left_categories=left, gain=g)
        grow(2 * node_id, idx[lm], depth + 1)
        grow(2 * node_id + 1, idx[~lm], depth + 1)

    grow(1, np.arange(len(y)), 0)
    return nodes


def brute_predict(nodes, x, arities):
    """Leaf id a row reaches: ``value <= threshold`` goes left (NaN right);
    a category goes left when in the left set, an unknown one when the left
    set is the larger side."""
    node_id = 1
    while not nodes[node_id]["is_leaf"]:
        node = nodes[node_id]
        v = x[node["feature"]]
        if node["kind"] == "continuous":
            left = bool(v <= node["threshold"])
        else:
            arity = arities[node["feature"]]
            known = not math.isnan(v) and v == math.floor(v) and 0 <= v < arity
            left = int(v) in node["left_categories"] if known else len(node["left_categories"]) > arity // 2
        node_id = 2 * node_id + (0 if left else 1)
    return node_id
