"""Whitening against a dense decomposition.  All vectors are made up for the test."""

from __future__ import annotations

import numpy as np

from arbora.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened int"


def test_directions_of_matrices_known_by_products():
    rng = np.random.default_rng(3)
    for size, count in ((90, 4), (300, 3), (5, 4), (1, 4)):
        rows = rng.standard_normal((400, size)) * rng.uniform(0.5, 2, size)
        matrix = rows.T @ rows
        values, directions = whitening.leading_directions(lambda v, m=matrix: m @ v, size, count)
        want = np.linalg.eigvalsh(matrix)[::-1][:count]
        assert np.allclose(values, want, rtol=1e-12)
        assert np.abs(matrix @ directions - directions * values).max() < 1e-12 * want[0]
        assert np.allclose(directions.T @ directions, np.eye(len(want)), atol=1e-12)


def test_whitened_rows_match_a_dense_decomposition(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(0.2, 1, 12)).astype(np.float32).tolist()
    odd = [None, [], [1.0] * 11, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11]
    frame = spark.createDataFrame([(i, v, 0) for i, v in enumerate([*vectors, *vectors[:1] * 100, *odd])], SCHEMA)
    model = whitening.learn_whitening(frame)
    found = {r.vec_id: r for r in whitening.whiten(frame, model).collect()}
    assert sorted(found) == list(range(400))

    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = np.abs((x - fit.mean(0)) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1]))
    assert np.allclose(np.abs([found[i].whitened for i in range(300)]), want, atol=1e-9)
    assert [found[i].deviation for i in range(300)] == ((len(fit) * x - fit.sum(0)) ** 2).sum(1).tolist()
    assert model.n == len(fit) and np.allclose(model.explained, values[:-5:-1] / values.sum())
    assert model.identity_error < 1e-10 and found[350].whitened == found[0].whitened


def test_vectors_without_spread(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0), (3, None, 0)], SCHEMA)
    model = whitening.learn_whitening(frame)
    assert [(r.vec_id, r.deviation, r.whitened) for r in whitening.whiten(frame, model).collect()] == [(1, 0, []), (2, 0, [])]
    assert whitening.learn_whitening(frame.where("vec_id > 2")) is None


def test_deviation_stays_exact_for_large_entries(spark):
    frame = spark.createDataFrame([(1, [1e6, 0.0], 0), (2, [0.0, 1e6], 0), (3, [1e9, 3.0], 0)], SCHEMA)
    model = whitening.learn_whitening(frame)
    found = {r.vec_id: r.deviation for r in whitening.whiten(frame, model).collect()}
    x = [[int(256e6), 0], [0, int(256e6)], [int(256e9), 768]]
    want = [sum((3 * v - sum(c)) ** 2 for v, c in zip(row, zip(*x, strict=True), strict=True)) for row in x]
    assert [found[i + 1] for i in range(3)] == [w if w < 2**63 else None for w in want]
