"""Round trips of the text and binary formats, on rows built in the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.session import local_path, new_output_path
from fleetlens.sources import files


def test_csv_round_trip_with_na(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType())])
    df = spark.createDataFrame([(1, 2.5), (2, None)], schema)
    path = new_output_path(spark, "csv")
    df.write.option("header", True).option("nullValue", "NA").csv(path)
    back = sorted(files.read_csv(spark, path, schema).collect())
    assert back == sorted(df.collect())


def test_delimited_with_trailing_spaces(spark):
    path = new_output_path(spark, "txt")
    os.makedirs(local_path(path))
    with open(os.path.join(local_path(path), "runs.txt"), "w") as fh:
        fh.write("1 1 0.5 7  \n1 2 0.25 8  \n")
    df = files.read_delimited(spark, path, ["id", "cycle", "s1", "s2"], ["long", "long", "double", "double"])
    assert [tuple(r) for r in df.orderBy("cycle").collect()] == [(1, 1, 0.5, 7.0), (1, 2, 0.25, 8.0)]


def test_libsvm_round_trip(spark):
    df = spark.createDataFrame([(1, [0.0, 2.0, 0.0, 3.5]), (0, [1.0, 0.0, 0.0, 0.0])], "label int, features array<double>")
    path = new_output_path(spark, "libsvm")
    files.write_libsvm(df, path, shards=2)
    back = files.read_libsvm(spark, path, 4).collect()
    got = sorted((r["label"], tuple(r["features"].toArray())) for r in back)
    assert got == [(0.0, (1.0, 0.0, 0.0, 0.0)), (1.0, (0.0, 2.0, 0.0, 3.5))]


def test_training_csv_label_first(spark):
    df = spark.createDataFrame([("train", 1, [0.5, 2.0]), ("test", 0, [1.0, None])], "split string, label int, features array<double>")
    path = new_output_path(spark, "train-csv")
    files.write_training_csv(df, path)
    lines = spark.read.text(path + "/split=test").collect()
    assert [r["value"] for r in lines] == ["0,1.0,"]


def test_fallback_reader(spark):
    good = new_output_path(spark, "fallback")
    spark.range(3).write.parquet(good)
    df, used = files.read_with_fallback(spark, good + "-missing", good)
    assert used == good and df.count() == 3


def test_image_tensors(spark):
    path = new_output_path(spark, "images")
    os.makedirs(local_path(path))
    with open(os.path.join(local_path(path), "img.raw"), "wb") as fh:
        fh.write(bytes([0, 255, 51, 102]))
    row = files.read_image_tensors(spark, path, 2, 2).first()
    assert row["pixels"] == pytest.approx([0.0, 1.0, 0.2, 0.4])
