"""Whitening against numpy's own eigensolver, and its behaviour on degenerate tables."""

import numpy as np
import pytest

from grantscope.llm.whitening import orthogonalised, pivoted_cholesky, whitened_components


def test_factor_gives_eigenvalues_over_many_magnitudes():
    rng = np.random.default_rng(1)
    basis, _ = np.linalg.qr(rng.normal(size=(9, 9)))
    values = 10.0 ** np.arange(4, -5, -1)
    matrix = (basis * values) @ basis.T
    factor = pivoted_cholesky(matrix)
    assert np.allclose(factor @ factor.T, matrix)
    found = np.sort((orthogonalised(factor) ** 2).sum(axis=0))[::-1]
    assert np.allclose(found, values, rtol=1e-6)


def test_factor_of_a_deficient_matrix_has_its_rank():
    vectors = np.random.default_rng(2).normal(size=(7, 3))
    assert pivoted_cholesky(vectors @ vectors.T).shape == (7, 3)
    assert pivoted_cholesky(np.zeros((4, 4))).shape == (4, 0)


@pytest.mark.parametrize("dimensions", [1, 2, 5, 12])
def test_components_equal_those_of_numpy(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = (rng.normal(size=(60, dimensions)) @ rng.normal(size=(dimensions, dimensions)) * 300).astype(int) + 100_000
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    # A repeated row, one without an id and one of another length.
    rows += [rows[0], (None, rows[1][1], "y"), (99, [1] * (dimensions + 1), "z")]
    used = np.array([r[1] for r in rows[:-1]])
    got = whitened_components(spark.createDataFrame(rows, "vec_id long, vector array<long>, component string"), 4).toPandas()
    kept = min(4, dimensions)
    assert len(got) == len(used) * kept and set(got.n) == {len(used)}
    values, axes = np.linalg.eigh(np.cov(used.T, bias=True).reshape(dimensions, dimensions))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (used - used.mean(axis=0)) @ axes[:, :kept] / np.sqrt(values[:kept])
    deviation = ((len(used) * used - used.sum(axis=0)) ** 2).sum(axis=1)
    for component in range(kept):
        some = got[got.component == component + 1].drop_duplicates("vec_id").set_index("vec_id")
        assert np.allclose(np.abs(some.whitened[range(60)]), np.abs(expected[:60, component]), atol=1e-9)
        assert np.allclose(some.explained, values[component] / values.sum())
        assert (some.deviation[range(60)].to_numpy() == deviation[:60]).all()
    assert got.identity_error.iloc[0] < 1e-9


def test_degenerate_tables_have_fewer_components(spark):
    schema = "vec_id long, vector array<long>"
    assert whitened_components(spark.createDataFrame([], schema)).isEmpty()
    assert whitened_components(spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], schema)).isEmpty()
    line = spark.createDataFrame([(i, [i, 2 * i]) for i in range(5)], schema)
    assert {r.component for r in whitened_components(line).collect()} == {1}


def test_a_deviation_beyond_64_bits_is_null(spark):
    far = spark.createDataFrame([(1, [1 << 40]), (2, [0]), (3, [0])], "vec_id long, vector array<long>")
    assert {r.deviation for r in whitened_components(far).collect()} == {None}
