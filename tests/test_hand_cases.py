"""Small hand-worked cases for the core rules, on rows built in the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import anomaly, evaluate, forecast, maintenance, prepare
from fleetlens.plans import fleet


def ts(day, hour=0, minute=0):
    return dt.datetime(2022, 1, day, hour, minute)


def test_pewma_example(spark):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([10, 12, 14, 10])], "k long, t long, x double")
    rows = anomaly.pewma(df, ["k"], ["t"], "x").orderBy("t").collect()
    assert [r["mean"] for r in rows] == pytest.approx([10, 12, 13, 12])
    assert [r["var"] for r in rows] == pytest.approx([0, 0, 1, 8 / 3])
    assert [r["row_index"] for r in rows] == [0, 1, 2, 3]


def test_pewma_series_never_mix_and_ignore_partitioning(spark):
    data = [(k, i, float((i * 7 + k * 3) % 11)) for k in (1, 2, 3) for i in range(60)]
    df = spark.createDataFrame(data, "k long, t long, x double")
    a = {(r["k"], r["t"]): r["mean"] for r in anomaly.pewma(df, ["k"], ["t"], "x", partitions=1).collect()}
    b = {(r["k"], r["t"]): r["mean"] for r in anomaly.pewma(df.repartition(5), ["k"], ["t"], "x", partitions=7).collect()}
    alone = {(r["k"], r["t"]): r["mean"] for r in anomaly.pewma(df.filter("k = 2"), ["k"], ["t"], "x").collect()}
    assert a == pytest.approx(b)
    assert {k: v for k, v in a.items() if k[0] == 2} == pytest.approx(alone)


def test_sensor_features_on_a_ramp(spark):
    # One machine, hourly values 0, 1, 2, ... from 1 January 06:00.
    start = dt.datetime(2022, 1, 1, 6)
    rows = [(start + dt.timedelta(hours=i), 1, float(i)) for i in range(40)]
    df = spark.createDataFrame(rows, "reading_time timestamp_ntz, machine_id long, v double")
    hourly = maintenance.hourly_means(df, ["machine_id"], "reading_time", ["v"])
    out = maintenance.telemetry_features(hourly, ["machine_id"], ["v"]).orderBy("label_time").collect()
    # The long window is the 24 hours T-26h .. T-3h, so it first fills at 09:00.
    first = out[0]
    assert first["label_time"] == dt.datetime(2022, 1, 2, 9)
    assert first["v_mean_3h"] == pytest.approx(25)
    assert first["v_sd_3h"] == pytest.approx(1)
    assert first["v_mean_24h"] == pytest.approx(12.5)
    assert first["v_std_24h"] == pytest.approx(math.sqrt(50))
    assert (out[1]["v_mean_3h"], out[1]["v_mean_24h"]) == pytest.approx((28, 15.5))


def test_component_age_is_inclusive_and_keyed(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2022, 1, 1, 6)), (2, dt.datetime(2022, 1, 1, 6))],
                                 "machine_id long, label_time timestamp_ntz")
    maint = spark.createDataFrame([(dt.datetime(2021, 12, 31, 18), 1, "comp1")],
                                  "maint_time timestamp_ntz, machine_id long, comp string")
    out = {r["machine_id"]: r["comp1_age"] for r in maintenance.component_ages(
        rows, maint, ["machine_id"], "label_time", "maint_time", "comp", ["comp1"]).collect()}
    assert out[1] == pytest.approx(0.5)
    assert out[2] is None


def test_failure_label_covers_eight_grid_rows(spark):
    f = spark.createDataFrame([(ts(5, 6), 1, "comp2")], "failure_time timestamp_ntz, machine_id long, failure string")
    lab = maintenance.failure_labels(f, ["machine_id"], "failure_time", "failure").collect()
    times = sorted(dt.datetime(1970, 1, 1) + dt.timedelta(hours=r["tidx"]) for r in lab)
    assert times[0] == ts(4, 9) and times[-1] == ts(5, 6) and len(times) == 8


def test_intervals_and_countdown(spark):
    bounds = spark.createDataFrame([(1, ts(1, 0), ts(1, 5))], "machine_id long, obs_start timestamp_ntz, obs_end timestamp_ntz")
    fails = spark.createDataFrame([(ts(1, 3), 1, "comp1"), (ts(1, 3), 1, "comp2")],
                                  "failure_time timestamp_ntz, machine_id long, failure string")
    iv = maintenance.failure_intervals(bounds, fails, ["machine_id"], "obs_start", "obs_end", "failure_time")
    assert sorted((r["hours"], r["censored"]) for r in iv.collect()) == [(2, True), (3, False)]
    readings = spark.createDataFrame([(1, ts(1, h)) for h in range(6)], "machine_id long, reading_time timestamp_ntz")
    cd = maintenance.time_to_next_boundary(readings, iv, ["machine_id"], "reading_time").orderBy("reading_time").collect()
    assert [r["hours_to_failure"] for r in cd] == [3, 2, 1, 2, 1]
    assert [r["censored"] for r in cd] == [False, False, False, True, True]


def test_remaining_life_and_label(spark):
    df = spark.createDataFrame([(1, c) for c in range(1, 41)], "unit_id long, cycle long")
    out = maintenance.label_horizon(maintenance.remaining_life(df, "unit_id", "cycle"), "rul", 30).orderBy("cycle").collect()
    assert out[0]["rul"] == 39 and out[-1]["rul"] == 0
    assert [r["cycle"] for r in out if r["label_30"] == 1] == list(range(10, 41))


def test_censored_remaining_life(spark):
    df = spark.createDataFrame([(1, c) for c in (1, 2, 3)], "unit_id long, cycle long")
    truth = spark.createDataFrame([(1, 10)], "unit_id long, more long")
    out = maintenance.remaining_life_censored(df, truth, "unit_id", "cycle").orderBy("cycle").collect()
    assert [r["rul"] for r in out] == [12, 11, 10]


def test_seasonal_naive(spark):
    rows = [(1, p, 100.0 if p == 0 else (110.0 if p == 52 else 1.0)) for p in range(105)]
    df = spark.createDataFrame(rows, "s long, position long, y double")
    out = forecast.seasonal_naive(df, ["s"], "position", "y").filter("position = 104").first()
    assert out["forecast"] == pytest.approx(121.0)


def test_scaler_fit_and_apply(spark):
    train = spark.createDataFrame([(2.0,), (4.0,), (6.0,)], "x double")
    model = prepare.ColumnScaler(inputCols=["x"]).fit(train)
    assert [r["x"] for r in model.transform(train).orderBy("x").collect()] == pytest.approx([0, 0.5, 1])
    assert model.transform(spark.createDataFrame([(8.0,)], "x double")).first()["x"] == pytest.approx(1.5)
    const = prepare.ColumnScaler(inputCols=["x"]).fit(spark.createDataFrame([(3.0,), (3.0,)], "x double"))
    assert const.transform(spark.createDataFrame([(3.0,)], "x double")).first()["x"] == 0.0


def test_class_report_binary_case(spark):
    data = [("n", "n")] * 5 + [("n", "p")] + [("p", "n")] * 2 + [("p", "p")] * 2
    df = spark.createDataFrame(data, "a string, p string")
    rep = {(r["metric"], r["class"]): r["value"] for r in evaluate.class_report(df, "a", "p", ["n", "p"]).collect()}
    assert rep[("accuracy", "all")] == pytest.approx(0.7)
    assert rep[("precision", "p")] == pytest.approx(2 / 3)
    assert rep[("recall", "p")] == pytest.approx(0.5)
    assert rep[("f1", "p")] == pytest.approx(4 / 7)
    assert rep[("kappa", "all")] == pytest.approx(8 / 23)


def test_cost_curve_minimum(spark):
    df = spark.createDataFrame([(0.2, 0), (0.4, 1), (0.8, 1)], "score double, label int")
    rows = evaluate.cost_curve(df, "label", "score").collect()
    best = [r for r in rows if r["cheapest"]]
    assert len(rows) == 99 and len(best) == 1
    assert best[0]["cost"] == 200 and best[0]["cutoff"] == pytest.approx(0.20)


def test_stand_in_failure_prediction(spark):
    cols = {f"error{i}_count": 0 for i in range(1, 6)}
    df = spark.createDataFrame([dict(cols, error3_count=2, error2_count=1), dict(cols)])
    got = [r["predicted"] for r in fleet.stand_in_failure_prediction(df).collect()]
    assert got == ["comp2", "none"]


def test_all_null_rows_are_quarantined_but_counted(spark):
    from fleetlens.sources.tables import SCHEMAS

    t0, t1 = ts(1, 0), ts(1, 1)
    rows = [(t0, 1, None, None, None, None, ts(1, 0, 5)), (t0, 1, 1.0, 2.0, 3.0, 4.0, ts(1, 0, 1)),
            (t1, 1, None, None, None, None, ts(1, 1, 1)),
            (t0, 2, 5.0, None, 1.0, 1.0, ts(1, 0, 1)), (t0, 2, 4.0, None, 1.0, 1.0, ts(1, 0, 1))]
    clean, bad = fleet.clean_readings(spark.createDataFrame(rows, SCHEMAS["telemetry"]))
    got = {(r["machine_id"], r["reading_time"]): (r["volt"], r["n_copies"]) for r in clean.collect()}
    assert got == {(1, t0): (1.0, 2), (2, t0): (4.0, 2)}
    assert bad.count() == 2 and {r["reason"] for r in bad.collect()} == {"all sensors null"}
