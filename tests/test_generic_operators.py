"""Generic operators and model wrappers on rows built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from fleetlens.functions import columns
from fleetlens.operators import asof, evaluate, forecast, models, relational, timeseries
from fleetlens.session import new_output_path


def test_boosted_multiclass_learns_a_planted_rule_and_reloads(spark):
    rows = [(float(i % 7), float(i % 5), (i % 7) // 3) for i in range(300)]
    df = spark.createDataFrame(rows, "a double, b double, y int")
    model = models.fit_boosted_multiclass(df, ["a", "b"], "y", iterations=10)
    pred = model.transform(df.withColumn("y", F.col("y").cast("double")))
    acc = pred.select(F.avg((F.col("prediction") == F.col("y")).cast("double"))).first()[0]
    assert acc > 0.95
    path = new_output_path(spark, "model")
    model.save(path)
    again = PipelineModel.load(path).transform(df.withColumn("y", F.col("y").cast("double")))
    assert [r["prediction"] for r in pred.orderBy("a", "b").collect()] == [
        r["prediction"] for r in again.orderBy("a", "b").collect()]
    imp = models.feature_importance(model, ["a", "b"])
    assert imp[0][0] == "a" and sum(v for _, v in imp) == pytest.approx(1.0)


def test_best_iteration_is_first_minimum(spark):
    df = spark.createDataFrame([(float(i), float(i) * 2 + (i % 3), i % 4 == 0) for i in range(200)],
                               "x double, y double, v boolean")
    model = models.fit_boosted_regressor(df.filter(~F.col("v")), ["x"], "y", rounds=8)
    curve = models.select_best_iteration(model, df.filter("v"), "y")
    assert len(curve) == 8 and sum(b for _, _, b in curve) == 1
    best = [c for c in curve if c[2]][0]
    assert best[1] == min(c[1] for c in curve)


def test_reshape_and_json_helpers(spark):
    df = spark.createDataFrame([([0.0, 1.0, 2.0, 3.0, 4.0, 5.0], '{"a": {"b": 3}}')], "v array<double>, j string")
    r = df.select(columns.reshape_tensor("v", 2, 3, 0.5).alias("m"), columns.json_field("j", "$.a.b").alias("b")).first()
    assert r["m"] == [[0.0, 0.5, 1.0], [1.5, 2.0, 2.5]] and r["b"] == "3"


def test_cross_entropy_and_future_frame(spark):
    df = spark.createDataFrame([(0, [0.0, 0.0]), (1, [0.0, 0.0])], "y int, l array<double>")
    assert evaluate.cross_entropy(df, "y", "l") == pytest.approx(0.6931471805599453)
    days = spark.createDataFrame([(1, dt.date(2022, 1, 1)), (1, dt.date(2022, 1, 2))], "s long, ds date")
    f = forecast.future_frame(days, ["s"], "ds", 3)
    assert f.filter("is_future").count() == 3 and f.agg(F.max("ds")).first()[0] == dt.date(2022, 1, 5)


def test_as_of_and_fills_keep_keys_apart(spark):
    left = spark.createDataFrame([(1, 5), (2, 5)], "k long, t long")
    right = spark.createDataFrame([(1, 3, "x"), (1, 5, "y"), (2, 6, "z")], "k long, t2 long, v string")
    out = {r["k"]: r["v"] for r in asof.asof_backward(left, right, ["k"], "t", "t2", ["v"]).collect()}
    assert out == {1: "y", 2: None}
    df = spark.createDataFrame([(1, 1, 1.0), (1, 2, None), (2, 1, None)], "k long, t long, v double")
    filled = {(r["k"], r["t"]): r["v"] for r in timeseries.forward_fill(df, ["k"], "t", ["v"]).collect()}
    assert filled == {(1, 1): 1.0, (1, 2): 1.0, (2, 1): None}


def test_backtest_folds_roles(spark):
    from fleetlens.operators import prepare

    base = dt.datetime(2022, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(hours=h),) for h in range(0, 100, 10)], "t timestamp_ntz")
    f = prepare.backtest_folds(df, "t", [base + dt.timedelta(hours=50)], gap_hours=24)
    roles = sorted((r["t"].hour + 24 * (r["t"].day - 1), r["role"]) for r in f.collect())
    assert roles == [(0, "train"), (10, "train"), (20, "train"), (50, "test"), (60, "test"), (70, "test"),
                     (80, "test"), (90, "test")]


def test_tensor_examples_round_trip(spark):
    import numpy as np
    from pyspark.sql import types as T

    from fleetlens.sources import records

    df = spark.createDataFrame([(1, [[1.0, 2.0], [3.0, None]], 7)], "k long, w array<array<double>>, y long")
    path = new_output_path(spark, "tensors")
    records.write_tensor_examples(df, path, "w", "y", ["k"])
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("timestep", T.LongType()),
                           T.StructField("fshape", T.LongType()), T.StructField("feature_raw", T.BinaryType()),
                           T.StructField("label", T.LongType())])
    r = records.read_examples(spark, path, schema).first()
    vals = np.frombuffer(r["feature_raw"], dtype="<f8")
    assert (r["timestep"], r["fshape"], r["label"]) == (2, 2, 7)
    assert vals[:3].tolist() == [1.0, 2.0, 3.0] and np.isnan(vals[3])


def test_aligned_frames_equal_a_chain_of_full_joins(spark):
    a = spark.createDataFrame([(1, "x", 1), (1, "x", 2), (2, "y", 3), (None, "y", 4)], "k long, `l m` string, a int")
    b = spark.createDataFrame([(1, "x", 10), (3, "z", 11), (None, "y", 12)], "k long, `l m` string, b int")
    c = spark.createDataFrame([(1, "x", 20), (1, "x", 20), (3, "z", None), (2, "q", 22)], "k long, `l m` string, `c.d` int")
    keys = ["k", "l m"]
    chain = a.join(b, keys, "full").join(c, keys, "full")
    found = relational.align_columns([a, b, c], keys)
    assert found.columns == chain.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, chain.collect()))
