import numpy as np
import pytest

from hybridrec.operators import svd

COLUMNS = "user_id string, product_id string, rating double"


def cells(spark, x):
    return spark.createDataFrame([(f"u{i}", f"p{j}", float(x[i, j])) for i, j in zip(*np.nonzero(x))], COLUMNS)


@pytest.mark.parametrize("case", ["sparse", "low rank"])
def test_leading_components_match_dense_decomposition(spark, case, monkeypatch):
    monkeypatch.setattr(svd, "SPARE", 3)  # small blocks, so that several steps are needed
    pick = np.random.default_rng(3)
    x = pick.integers(1, 6, (90, 70)) * (pick.random((90, 70)) < 0.2)
    if case == "low rank":
        x = pick.integers(1, 4, (90, 3)) @ pick.integers(1, 4, (3, 70))
    u, s, v = np.linalg.svd(x, full_matrices=False)
    model = svd.fit_svd(cells(spark, x), 5)
    k = 5 if case == "sparse" else 3
    np.testing.assert_allclose(model.singular_values, s[:k], rtol=1e-8)
    got = {r.user_id: r.factors for r in svd.user_factors(cells(spark, x), model).collect()}
    got = np.array([got[f"u{i}"] for i in range(90)])
    want = u[:, :k] * s[:k]
    np.testing.assert_allclose(got @ got.T, want @ want.T, atol=1e-3)


def test_tables_without_ratings_or_with_one_product(spark):
    empty = spark.createDataFrame([], COLUMNS)
    model = svd.fit_svd(empty)
    assert model.singular_values == [] and svd.user_factors(empty, model).count() == 0
    one = spark.createDataFrame([("a", "p", 3.0), ("b", "p", 4.0)], COLUMNS)
    np.testing.assert_allclose(svd.fit_svd(one).singular_values, [5.0])
