"""Co-moments merged over batches and partitions against NumPy, with values whose squares have no digits left for their variation."""

import numpy as np
import pytest

from fleetlens.operators.profile import co_moments, correlation_matrix
from fleetlens.operators.segments import pca_axes
from fleetlens.session import settings


@pytest.fixture(scope="module")
def numbers():
    r = np.random.default_rng(5)
    a = r.normal(size=900)
    x = np.column_stack([1e9 + a, 1e9 - 0.5 * a + r.normal(size=900), r.normal(size=900) * 1e-3, np.full(900, 7.0)])
    x[::7, 1] = np.nan
    x[::5, 2] = np.nan
    return x


def test_correlations_of_large_values_with_gaps(spark, numbers):
    rows = spark.createDataFrame([[None if np.isnan(v) else float(v) for v in row] for row in numbers], "a double, `b c` double, d double, e double")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        found = {(r.col_a, r.col_b): (r.n, r.r) for r in correlation_matrix(rows.repartition(5), rows.columns).collect()}
        moments = {(r.a, r.b): r for r in co_moments(rows.repartition(5), rows.columns).collect()}
    assert len(found) == 16 and len(moments) == 10
    for i, a in enumerate(rows.columns):
        for j, b in enumerate(rows.columns):
            both = ~np.isnan(numbers[:, i]) & ~np.isnan(numbers[:, j])
            n, r = found[a, b]
            assert n == both.sum() and found[b, a] == (n, r)
            if "e" in (a, b):
                assert r is None
                continue
            x, y = (numbers[both, k] - numbers[both, k].mean() for k in (i, j))
            assert r == pytest.approx((x @ y) / np.sqrt((x @ x) * (y @ y)), abs=1e-7)
            if i <= j:
                assert moments[i, j].mean_a == pytest.approx(numbers[both, i].mean(), rel=1e-12)


def test_axes_of_large_values(spark, numbers):
    x = numbers[~np.isnan(numbers).any(axis=1)][:, :2]
    mean, axes = pca_axes(spark.createDataFrame(x.tolist(), "a double, b double"), ["a", "b"])
    vectors = np.linalg.svd(x - x.mean(0), full_matrices=False)[2]
    assert mean == pytest.approx(x.mean(0).tolist())
    assert np.abs(np.array(axes) @ vectors.T) == pytest.approx(np.eye(2), abs=1e-5)


def test_no_rows(spark):
    found = correlation_matrix(spark.createDataFrame([], "a double, b double"), ["a", "b"]).collect()
    assert {(r.col_a, r.col_b, r.n, r.r) for r in found} == {(a, b, 0, None) for a in "ab" for b in "ab"}
