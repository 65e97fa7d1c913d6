import numpy as np
import pytest

from tablelens.llm import whitening


def frame(spark, rows):
    return spark.createDataFrame(rows, "id long, vector array<long>").repartition(3)


def test_factors_give_the_eigenvalues_and_components():
    random = np.random.default_rng(5)
    for size, rank in ((1, 1), (7, 7), (12, 5), (33, 20)):
        half = random.normal(size=(size, rank)) * 10.0 ** random.integers(-4, 4, rank)
        matrix = half @ half.T
        factor = whitening.pivoted_cholesky(matrix)
        assert np.allclose(factor @ factor.T, matrix, rtol=0, atol=1e-12 * matrix.max())
        columns = whitening.orthogonal_columns(factor)
        values = (columns**2).sum(axis=0)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: values.size], rtol=0, atol=1e-12 * matrix.max())
        unit = columns / np.sqrt(values)
        assert np.allclose(unit.T @ unit, np.eye(values.size), atol=1e-12)
    assert whitening.pivoted_cholesky(np.zeros((4, 4))).shape == (4, 0)


@pytest.mark.parametrize("scale", [1, 2**25])
def test_matches_an_eigenvalue_solver_and_exact_deviations(spark, scale):
    random = np.random.default_rng(6)
    x = (random.normal(size=(300, 6)) @ random.normal(size=(6, 6)) * 900).astype(np.int64) * scale + 100_000
    found = whitening.whiten(frame(spark, [(i, v.tolist()) for i, v in enumerate(x)]), k=4).toPandas()
    assert len(found) == 1200 and (found["n"] == 300).all()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 300)
    wide = found.pivot(index="id", columns="component", values="whitened").to_numpy()
    want = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(wide * np.sign(wide[0]), want * np.sign(want[0]), atol=1e-8)
    assert np.allclose(found["explained"][:4], values[::-1][:4] / values.sum())
    assert 0 <= found["identity_error"][0] < 1e-9
    sums = [sum(column) for column in x.T.tolist()]
    exact = [sum((300 * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]
    assert [int(d) for d in found.groupby("id")["deviation"].first()] == exact


def test_unusable_rows_repeats_and_few_dimensions(spark):
    rows = [(1, [1, 5]), (1, [1, 5]), (None, [3, 5]), (3, [8, 5]), (4, None), (5, [None, 1]), (6, []), (7, [2**62, 0]), (8, [1])]
    df = frame(spark, rows).selectExpr("*", "1 as scores", "2 as deviation", "3 as component")
    found = whitening.whiten(df).collect()
    assert sorted((r.id or 0, r.component, r.n) for r in found) == [(0, 1, 4), (1, 1, 4), (1, 1, 4), (3, 1, 4)]
    assert all(abs(r.explained - 1) < 1e-12 for r in found)
    assert whitening.whiten(df.where("id = 1")).count() == 0
    assert whitening.whiten(df.where("false")).count() == 0
