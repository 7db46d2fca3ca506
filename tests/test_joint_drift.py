"""Joint drift of several sensors against a reading-by-reading version."""

import numpy as np

from pyspark.sql import functions as F

from fleetlens.operators.anomaly import joint_drift
from fleetlens.session import settings

COLS = ["a", "b", "c"]


def plain(x):
    mean, cov, z, out = x.mean(axis=0), np.cov(x.T), 0.0, []
    for i, row in enumerate(x, 1):
        z = 0.1 * (row - mean) + 0.9 * z
        out.append(float(z @ np.linalg.inv(0.1 / 1.9 * (1 - 0.9 ** (2 * i)) * cov) @ z))
    return out


def test_joint_drift_equals_plain_recurrence(spark):
    rng = np.random.default_rng(3)
    series = {k: rng.normal(size=(n, 3)) * [1, 20, 0.1] + [5, 100, 0] for k, n in ((1, 700), (2, 40), (3, 3), (4, 30), (5, 30))}
    series[1][600:] += [1, 20, 0.1]
    series[4][:, 1] = 7.0  # constant
    series[5][:, 2] = series[5][:, 0] * 2 + 1  # determined by another column
    rows = [(k, i, *map(float, r)) for k, x in series.items() for i, r in enumerate(x)] + [(2, 99, None, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "k long, i long, a double, b double, c double")
    found = {}
    for r in joint_drift(df, "k", "i", COLS).orderBy("k", "i").collect():
        found.setdefault(r["k"], []).append((r["t2"], r["alarm"]))
    for k in (1, 2):
        expected = plain(series[k])
        assert np.allclose([t for t, _ in found[k]], expected, rtol=1e-8)
        assert [a for _, a in found[k]] == [t > 12.73 for t in expected]
    assert any(a for _, a in found[1])
    assert all(f == (None, False) for k in (3, 4, 5) for f in found[k])
    assert [len(found[k]) for k in sorted(found)] == [700, 40, 3, 30, 30]


def test_stretches_go_on_from_each_other_and_spread_over_tasks(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 3)) * [1, 20, 0.1] + [5, 100, 0]
    df = spark.createDataFrame([(1, i, *map(float, r)) for i, r in enumerate(x)], "k long, i long, a double, b double, c double")
    # Stretches of 1, 2, 4 ... readings, so some are shorter than the smoothing reaches back.
    out = joint_drift(df, "k", "i", COLS, stretch=F.floor(F.log2(F.col("i") + 1)))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        found = sorted(out.withColumn("part", F.spark_partition_id()).collect(), key=lambda r: r["i"])
    assert len({r["part"] for r in found}) > 1
    assert np.allclose([r["t2"] for r in found], plain(x), rtol=1e-8)
    assert len(found) == 900
