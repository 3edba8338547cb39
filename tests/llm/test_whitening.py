"""Exact whitening against numpy's own decomposition, on random vectors."""

import numpy as np
from pyspark.sql import functions as F

from incimart.llm import whitening


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "c") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")


def test_components_match_numpy(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 12)) * np.linspace(1, 3, 12)
    x = np.floor(vectors * 256).astype(int)
    found = whitening.whiten(table(spark, [*vectors, vectors[0]])).toPandas()
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 301 * 4 and set(found["n"]) == {300} and found["identity_error"].max() < 1e-12
    first = found[found["component"] == 1].set_index("vec_id")["deviation"]
    assert (first.loc[range(300)] == ((300 * x - x.sum(0)) ** 2).sum(1)).all() and first.loc[300] == first.loc[0]
    for k in range(4):
        part = found[found["component"] == k + 1].set_index("vec_id").sort_index()
        expected = (x - x.mean(0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        got = part["whitened"].to_numpy()[:300]
        assert min(abs(got - expected).max(), abs(got + expected).max()) < 1e-10
        assert np.allclose(part["explained"], values[-1 - k] / values.sum(), rtol=1e-12)


def test_odd_vectors(spark):
    nan, far = float("nan"), float("inf")
    rows = [None, [], [1.0, None], [nan, 1.0], [far, 1.0], [1.0, 2.0, 3.0], [0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [0.0, 1.0], [-0.0, 0.0]]
    found = whitening.whiten(table(spark, rows)).collect()
    assert {r.vec_id for r in found} == {6, 7, 8, 9, 10} and {r.n for r in found} == {3}
    assert whitening.whiten(table(spark, rows[:5])).count() == 0 == whitening.whiten(table(spark, [[1.0, 2.0]] * 3)).count()


def test_products_are_exact_for_large_numbers():
    x = np.array([[2**62, -(2**63), 3], [5, -7, 2**40 + 1]])
    assert (whitening.exact_product(x) == x.astype(object).T @ x.astype(object)).all()


def test_equal_and_missing_eigenvalues():
    matrix = np.diag([5, 5, 2, 0]).astype(object)
    prime = 2147483647
    polynomial = [int(c) - prime if 2 * int(c) > prime else int(c) for c in whitening.polynomials_modulo(matrix, [prime])[0]]
    assert polynomial == [0, -50, 45, -12, 1]
    roots = whitening.largest_roots(polynomial, 4)
    axes = whitening.eigenvectors(matrix, roots)
    assert [float(r) for r in roots] == [5, 5, 2] and np.allclose(axes @ axes.T, np.eye(3)) and np.allclose(axes[:2, 2:], 0)


def test_whole_numbers_round_down(spark):
    row = spark.range(1).select(whitening.whole_numbers(F.array(F.lit(-0.001), F.lit(0.999)))).first()
    assert row[0] == [-1, 255]
