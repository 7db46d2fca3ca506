"""Held-out quality of two fitted models against their naive baselines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fleetlens.plans import air, drilling


def test_drilling_network_beats_majority_share(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    pred = drilling.drilling_anomaly_classifier(spark, d)
    acc = pred.select(F.avg((F.col("has_anomaly") == F.col("predicted")).cast("double"))).first()[0]
    major = pred.groupBy("has_anomaly").count().agg(F.max("count")).first()[0] / pred.count()
    assert acc > major
    assert pred.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_pollution_forecaster_beats_persistence(spark, sf001):
    pred = air.pm25_sequence_forecaster(spark, sf001)
    mae = pred.select(F.avg(F.abs("residual"))).first()[0]
    test = air.chronological_split(air.supervised(spark, sf001)).filter(F.col("split") == "test")
    persistence = test.select(F.avg(F.abs(F.col("target") - F.col("var1_t1")))).first()[0]
    assert mae < persistence
