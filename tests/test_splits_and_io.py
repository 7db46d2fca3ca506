"""Splits, samples, example records and exports."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import prepare
from fleetlens.plans import churn, drilling
from fleetlens.session import local_path, new_output_path
from fleetlens.sources import records


def test_random_split_exact_disjoint_and_stable(spark):
    df = spark.range(1, 1001).withColumnRenamed("id", "account_id")
    a = prepare.split_random(df, "account_id", [0.7, 0.2, 0.1], ["train", "validation", "test"], seed=5)
    b = prepare.split_random(df.repartition(7), "account_id", [0.7, 0.2, 0.1], ["train", "validation", "test"], seed=5)
    counts = {r[0]: r[1] for r in a.groupBy("split").count().collect()}
    assert counts == {"train": 700, "validation": 200, "test": 100}
    assert a.count() == 1000 and a.select("account_id").distinct().count() == 1000
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}
    c = prepare.split_random(df, "account_id", [0.7, 0.2, 0.1], ["train", "validation", "test"], seed=6)
    assert {tuple(r) for r in a.collect()} != {tuple(r) for r in c.collect()}


def test_seeded_sample_size(spark, sf001):
    n = drilling.runs(spark, sf001).count()
    s = drilling.seeded_sample(spark, sf001)
    assert s.count() == round(0.05 * n)
    assert s.select("run_id").distinct().count() == s.count()


def test_example_records_round_trip_and_checksum(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("x", T.DoubleType()),
                           T.StructField("s", T.StringType()), T.StructField("a", T.ArrayType(T.DoubleType()))])
    rows = [(1, 0.1, "a", [1.0, 2.5]), (2, None, "b", [3.0]), (3, 2.0, None, None)]
    df = spark.createDataFrame(rows, schema)
    path = new_output_path(spark, "records-test")
    records.write_examples(df.repartition(2), path)
    back = sorted(records.read_examples(spark, path, schema).collect())
    assert back[0]["x"] == pytest.approx(0.1, rel=1e-7) and back[1]["x"] is None and back[2]["s"] is None
    assert back[0]["a"] == [1.0, 2.5]
    files = sorted(glob.glob(os.path.join(local_path(path), "*.tfrecord")))
    target = next(f for f in files if os.path.getsize(f) > 0)
    # A deliberately corrupted copy, made for this test.
    bad_dir = new_output_path(spark, "records-bad")
    os.makedirs(local_path(bad_dir))
    data = bytearray(open(target, "rb").read())
    data[-5] ^= 0xFF
    with open(os.path.join(local_path(bad_dir), "part-bad.tfrecord"), "wb") as fh:
        fh.write(bytes(data))
    with pytest.raises(Exception, match="part-bad.tfrecord"):
        records.read_examples(spark, bad_dir, schema).collect()


def test_libsvm_lines_parse_with_spark_reader(spark, sf001):
    lines = churn.churn_libsvm_export(spark, sf001)
    first = lines.first()["line"].split(" ")
    assert first[0] in ("0", "1")
    idx = [int(t.split(":")[0]) for t in first[1:]]
    assert idx == sorted(idx) and idx[0] >= 1


def test_json_batches_hold_every_test_row(spark, sf001):
    import json

    rows, _ = churn.encoded(spark, sf001)
    test = sorted((r["account_id"], r["features"]) for r in rows.filter("split = 'test'").collect())
    batches = sorted(churn.json_instance_batches(spark, sf001).collect(), key=lambda r: r["batch"])
    inst = [x for b in batches for x in json.loads(b["payload"])["instances"]]
    assert [list(f) for _, f in test] == inst
    assert all(b["n"] <= 500 for b in batches)
