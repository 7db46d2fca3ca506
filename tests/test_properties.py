"""Properties: results do not depend on input order or partitioning, splits are exact
and disjoint, and one machine's rows never change another machine's results."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators import prepare
from fleetlens.plans import fleet
from fleetlens.sources.tables import SCHEMAS, read_table


def _readings(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.datetime(2022, 3, 1)
    rows = []
    for _ in range(n):
        t = base + dt.timedelta(hours=rnd.randrange(6))
        recv = t + dt.timedelta(minutes=rnd.choice([1, 1, 5]))
        vals = [rnd.choice([None, 1.0, 2.0, 3.0]) for _ in range(4)]
        rows.append((t, rnd.choice([1, 2]), *vals, recv))
    return rows


@settings(max_examples=4, deadline=None)
@given(seed=st.integers(0, 10_000), n=st.integers(1, 40))
def test_clean_readings_ignore_order_and_partitions(spark, seed, n):
    rows = _readings(seed, n)
    a = spark.createDataFrame(rows, SCHEMAS["telemetry"])
    shuffled = list(rows)
    random.Random(seed + 1).shuffle(shuffled)
    b = spark.createDataFrame(shuffled + shuffled[:3], SCHEMAS["telemetry"]).repartition(3)
    ca, _ = fleet.clean_readings(a)
    cb, _ = fleet.clean_readings(b)
    key = ["machine_id", "reading_time"]
    got_a = {tuple(r[:7]) for r in ca.orderBy(*key).collect()}
    got_b = {tuple(r[:7]) for r in cb.orderBy(*key).collect()}
    assert got_a == got_b


@settings(max_examples=4, deadline=None)
@given(n=st.integers(1, 300), seed=st.integers(0, 100))
def test_exact_split_sizes(spark, n, seed):
    df = spark.range(n).withColumnRenamed("id", "k")
    s = prepare.split_random(df, "k", [0.7, 0.2, 0.1], ["a", "b", "c"], seed=seed)
    counts = {r[0]: r[1] for r in s.groupBy("split").count().collect()}
    a, b = int(0.7 * n + 1e-9), int(0.2 * n + 1e-9)
    assert counts.get("a", 0) == a and counts.get("b", 0) == b and counts.get("c", 0) == n - a - b
    assert s.select("k").distinct().count() == n


def test_other_machines_do_not_change_feature_rows(spark, sf001):
    t = fleet.load_telemetry(spark, sf001)
    errors = read_table(spark, sf001, "error_log")
    maint = read_table(spark, sf001, "maint_log")
    failures = read_table(spark, sf001, "failure_log")
    machines = read_table(spark, sf001, "machines")
    one = t.select("machine_id").distinct().orderBy("machine_id").first()[0]
    full = fleet.failure_features(t, errors, maint, failures, machines).filter(F.col("machine_id") == one)
    alone = fleet.failure_features(t.filter(F.col("machine_id") == one), errors, maint, failures, machines)
    assert sorted(map(tuple, full.collect())) == sorted(map(tuple, alone.collect()))
