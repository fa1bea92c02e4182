import math

import numpy as np
import pytest

from kpiloom.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, label int, component int, n long"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2, 3) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def spectrum(values, seed=1):
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize(
    "values",
    [
        [9, 8.999, 5, 4, 3, 2, 1, 0.5, 0.4, 0.1],
        np.linspace(1000, 900, 64),
        [3.0] * 12,  # all equal
        [7, 7, 7, 1, 1, 1, 1, 1, 1, 0, 0, 0],
        np.geomspace(1e6, 1e-3, 40),
        [5.0],
    ],
)
def test_components_match_a_full_decomposition(values):
    matrix = spectrum(np.array(values, float))
    expected = np.linalg.eigvalsh(matrix)[::-1]
    found, vectors = whitening.principal_components(matrix, 8)
    wanted = min(8, int((expected > 1e-12 * expected[0]).sum()))
    assert len(found) == wanted
    assert np.allclose(found, expected[:wanted], rtol=1e-10)
    assert np.allclose(vectors.T @ vectors, np.eye(wanted), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-10 * expected[0])


def test_many_components_come_from_several_intervals():
    matrix = spectrum(np.linspace(1, 2, 80))
    form = whitening.tridiagonal(matrix)
    cuts = whitening.intervals(form, 40, 3.0)
    assert len(cuts) == 3 and sum(count for *_, count in cuts) == 40
    found, vectors = whitening.principal_components(matrix, 40)
    assert np.allclose(found, np.linspace(2, 1, 80)[:40]) and np.allclose(vectors.T @ vectors, np.eye(40), atol=1e-12)


def test_inertia_counts_eigenvalues():
    matrix = spectrum(np.array([4.0, 3, 3, 1, 0, -2]))
    form = whitening.tridiagonal(matrix)
    assert [whitening.count_above(form, x) for x in (5, 3.5, 2, 0.5, -1, -3)] == [0, 1, 3, 4, 5, 6]


def test_rows_match_plain_numpy(spark):
    vectors = np.random.default_rng(5).standard_normal((300, 10)) * np.arange(1, 11) * 0.1
    vectors[20:120] = vectors[20]  # one vector is a third of the table
    odd = [None, [None] * 10, [math.nan] + [0.1] * 9, [math.inf] + [0.1] * 9, [0.5] * 3, []]
    rows = whitening.whiten(table(spark, [*vectors, *odd])).collect()

    x = np.floor(1024 * vectors.astype(np.float32).astype(float)) + 100_000
    away = x - x.mean(0)
    values, directions = np.linalg.eigh(away.T @ away / len(x))
    sums = x.astype(int).sum(0)
    assert len(rows) == 300 * 8 and {row.n for row in rows} == {300}
    for row in rows:
        value, direction = values[-row.component], directions[:, -row.component]
        assert row.deviation == ((300 * x[row.vec_id].astype(int) - sums) ** 2).sum()
        assert row.explained == pytest.approx(value / values.sum(), rel=1e-9)
        assert abs(row.whitened) == pytest.approx(abs(away[row.vec_id] @ direction) / math.sqrt(value), abs=1e-6)
        assert row.identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    rows = whitening.whiten(table(spark, [[1e30, 0], [-1e30, 0], [0, 1], [0, 0]])).collect()
    side = 1024 * 2**20
    expected = {i: (4 * a) ** 2 + (4 * b - 1024) ** 2 for i, (a, b) in enumerate([(side, 0), (-side, 0), (0, 1024), (0, 0)])}
    assert {row.vec_id: row.deviation for row in rows} == {i: x if x < 2**63 else None for i, x in expected.items()}


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2]] * 5, [[]]])
def test_tables_without_variance_give_no_rows(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).collect() == []
