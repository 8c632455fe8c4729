"""Whitening and its updates against numpy's own eigenvectors. All vectors are made up for the tests."""

import numpy as np
import pytest

from balmarket.llm import spectrum, whitening


def check(d, q, matrix):
    size = max(1.0, np.abs(matrix).max())
    assert np.allclose(q.T @ q, np.eye(len(d)), atol=1e-11)
    assert np.allclose(q * d @ q.T, matrix, atol=1e-10 * size)
    assert (np.diff(d) >= 0).all()


@pytest.mark.parametrize("case", ["random", "few", "copies", "axes", "scales"])
def test_updates(case):
    draw = np.random.default_rng(3)
    rows = draw.normal(size=(300, 12))
    if case == "few":
        rows[:, 5:] = 0
    if case == "copies":
        rows[50:] = rows[7]
    if case == "axes":
        rows = np.eye(12)[draw.integers(0, 12, 300)]
    if case == "scales":
        rows *= 10.0 ** np.arange(-6, 6)
    d, q, matrix = np.zeros(12), np.eye(12), np.zeros((12, 12))
    for row in rows:
        d, q = spectrum.add(d, q, row, 0.5)
        matrix += 0.5 * np.outer(row, row)
    check(d, q, matrix)


def test_components_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED", 2)
    draw = np.random.default_rng(4)
    good = (draw.normal(size=(400, 9)) @ draw.normal(size=(9, 9))).astype(np.float32)
    good[250:] = good[3]
    bad = [None, [], [1.0] * 8 + [None], [float("nan")] * 9, [float("inf")] + [0.0] * 8, [1.0] * 8]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(good)] + [(1000 + i, row) for i, row in enumerate(bad)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, n int").repartition(5)
    found = {r.id: r for r in whitening.whiten(table, most=6).collect()}
    assert set(found) == set(range(400))
    x = np.floor(64 * good.astype(float)) + 1_000_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    values, vectors = values[::-1], vectors[:, ::-1]
    expected = centred @ vectors[:, :6] / np.sqrt(values[:6])
    white = np.array([found[i].whitened for i in range(400)])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert found[0].identity_error < 1e-10 and found[0].n == 400
    assert np.allclose(found[5].explained, values[:6] / values.sum())
    sums = x.astype(int).sum(axis=0)
    assert [found[i].deviation for i in range(9)] == [int(((400 * row.astype(int) - sums) ** 2).sum()) for row in x[:9]]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (1, [1.0, 2.0])]])
def test_tables_without_spread(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    assert [r.whitened for r in found] == [[] for _, v in rows if v]
