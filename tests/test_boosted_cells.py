"""Boosted trees fitted on cells of equal ranges against the same trees fitted on all rows."""

import numpy as np
from pyspark.ml.regression import GBTRegressor

from fleetlens.operators.models import fit_boosted_cells


def test_cells_give_the_trees_that_all_rows_give(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(4000, 2))
    y = np.round(10 * np.sin(x[:, 0]) + 5 * (x[:, 1] > 0.3) + rng.normal(size=4000), 2)
    df = spark.createDataFrame([tuple(map(float, r)) for r in np.column_stack([x, y])], "a double, b double, y double")
    model = fit_boosted_cells(df, ["a", "b"], "y", rounds=5, depth=3, bins=8)
    binned = model.stages[1].transform(model.stages[0].transform(df)).cache()
    by_row = GBTRegressor(labelCol="y", maxIter=5, maxDepth=3, maxBins=8, seed=42).fit(binned)
    expected = [r["prediction"] for r in by_row.transform(binned).collect()]
    found = [r["prediction"] for r in model.stages[2].transform(binned).collect()]
    assert binned.select("features").distinct().count() <= 64
    assert len(set(expected)) > 10 and np.allclose(found, expected, rtol=1e-6)
