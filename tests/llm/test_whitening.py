"""Whitened vectors against a direct eigendecomposition of the covariance."""

import numpy as np
import pytest

from panelkit.llm import queries, whitening
from panelkit.llm.whitening import Spectrum, secular_update


def _whitened(spark, rows, components=8, parts=3):
    df = spark.createDataFrame([(i, [float(x) for x in row]) for i, row in enumerate(rows)], "n long, v array<double>").repartition(parts)
    fitted = whitening.fit_whitening(df, "v", components)
    out = {r.n: r.whitened for r in whitening.whiten(df, fitted, "v").collect()}
    return fitted, np.array([out[i] for i in range(len(rows))])


@pytest.mark.parametrize("seed", range(3))
def test_secular_update_solves_the_changed_matrix(seed):
    rng = np.random.default_rng(seed)
    poles, z = np.sort(rng.exponential(size=12)), rng.normal(size=12) * 10.0 ** -rng.integers(0, 7, 12)
    values, vectors = secular_update(poles, z)
    matrix = np.diag(poles) + np.outer(z, z)
    assert np.allclose(values, np.linalg.eigvalsh(matrix), rtol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(12), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_blocks_merge_to_the_whole_scatter():
    rng = np.random.default_rng(4)
    rows = 1e6 + np.floor(rng.normal(size=(500, 6)) * [1, 5, 9, 9, 40, 300])
    rows[:200] = rows[0]
    total = Spectrum.of_block(rows[:1])
    for part in (rows[1:3], rows[3:400], rows[400:]):
        total = total.merge(Spectrum.of_block(part))
    centred = rows - rows.mean(axis=0)
    assert total.count == 500 and np.allclose(total.sums, rows.sum(axis=0), rtol=1e-15)
    assert np.allclose((total.vectors * total.values) @ total.vectors.T, centred.T @ centred, atol=1e-6)


def test_whitened_vectors_equal_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    rows = 1e6 + np.floor(rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * 50)
    fitted, out = _whitened(spark, rows, components=4, parts=40)
    variances, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    want = (rows - rows.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    assert np.allclose(out * np.sign((out * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose(fitted.explained, variances[::-1][:4] / variances.sum(), rtol=1e-10)
    assert fitted.identity_error < 1e-9


def test_directions_without_variance_are_no_components(spark):
    fitted, out = _whitened(spark, [[1, 5, 2], [2, 5, 4], [3, 5, 6], [3, 5, 6]])
    assert out.shape == (4, 1) and np.isclose(out.var(), 1) and np.isclose(fitted.explained[0], 1)
    assert _whitened(spark, [[1, 2], [1, 2]])[1].shape == (2, 0)


def test_unusable_vectors_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, [3.0]), (7, []), (8, [0.0, 1.0])]
    df = spark.createDataFrame(rows, "n long, v array<double>")
    assert sorted(r.n for r in whitening.usable_vectors(df, "v").collect()) == [1, 8]
    assert whitening.fit_whitening(whitening.usable_vectors(df.where("n = 2"), "v"), "v", 3) is None


def test_query_on_odd_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    held = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    usable = {r.vec_id: r.embedding for r in held if all(c is not None and np.isfinite(c) for c in r.embedding)}
    codes = {i: [int(np.floor(64 * float(c))) + 1_000_000 for c in e] for i, e in usable.items()}
    sums = [sum(column) for column in zip(*codes.values())]
    rows = queries.whitened_vectors(spark, folder).collect()
    assert {(r.vec_id, r.component) for r in rows} == {(i, c) for i in usable for c in range(1, 33)}
    for r in rows:
        assert r.n == len(codes) and r.deviation == sum((r.n * x - s) ** 2 for x, s in zip(codes[r.vec_id], sums))
    assert rows[0].identity_error <= 1e-9
    assert 0 < sum(r.explained for r in rows[:32]) < 1
