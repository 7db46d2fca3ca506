"""Absolute-loss regression on made-up rows with gross outliers."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fleetlens.operators.models import fit_least_absolute


def test_least_absolute_error(spark):
    r = np.random.default_rng(11)
    x = r.normal(size=(400, 3))
    y = x @ [2.0, -1.0, 0.5] + 3 + r.normal(size=400) * 0.1
    y[::4] += r.exponential(60, size=100)
    df = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "a array<double>, y double").select(
        array_to_vector("a").alias("features"), "y").cache()

    def error(weights, intercept):
        return np.abs(y - x @ weights - intercept).mean()

    model = fit_least_absolute(df, "y", reg=0.0, floor=1e-3, steps=40)
    weights, intercept = model.coefficients.toArray(), model.intercept
    found = error(weights, intercept)
    assert weights == pytest.approx([2.0, -1.0, 0.5], abs=0.05) and intercept == pytest.approx(3.0, abs=0.1)
    for loss in ("squaredError", "huber"):
        other = LinearRegression(labelCol="y", loss=loss, maxIter=200).fit(df)
        assert found <= error(other.coefficients.toArray(), other.intercept) + 1e-9
    steps = r.normal(size=(2000, 4)) * 0.01
    assert found <= min(error(weights + s[:3], intercept + s[3]) for s in steps) * 1.001
    assert model.transform(df).agg(F.avg(F.abs(F.col("y") - F.col("prediction")))).first()[0] == pytest.approx(found)
