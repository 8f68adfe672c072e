"""Small training rows built for the tests, with the awkward cases: repeated
rows, tied values, NaN and -0.0 feature values, an unused category and a
class that never occurs."""

from __future__ import annotations

import numpy as np

ARITIES = {2: 3, 3: 7}


def sample_rows(seed: int, n: int = 160):
    rng = np.random.default_rng(seed)
    x0 = np.round(rng.normal(size=n), 1)           # many ties
    x1 = rng.integers(0, 6, size=n).astype(float)  # few distinct values
    x2 = rng.integers(0, 3, size=n).astype(float)  # unordered categorical
    x3 = rng.integers(0, 6, size=n).astype(float)  # ordered categorical, category 6 unused
    x0[::17] = np.nan
    x1[::13] = -0.0
    X = np.column_stack([x0, x1, x2, x3])
    y_cls = ((x0 > 0).astype(int) + (x2 == 1) + (x3 > 3)).astype(int)  # class 4 never occurs
    y_cls = np.where(rng.random(n) < 0.1, rng.integers(0, 4, size=n), y_cls)
    y_reg = np.nan_to_num(x0) * 2.0 + x3 + rng.normal(scale=0.5, size=n)
    X = np.vstack([X, X[:5]])  # repeated rows
    y_cls = np.concatenate([y_cls, y_cls[:5]])
    y_reg = np.concatenate([y_reg, y_reg[:5]])
    return X, y_cls, y_reg
