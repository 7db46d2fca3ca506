"""Folds of the component-failure backtest."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import evaluate
from fleetlens.sources import files


def test_generic_backtest_keeps_folds_without_rows(spark):
    rows = [(1, "train", "a"), (1, "test", "a"), (1, "test", "b"), (2, "test", "b"), (3, "train", "a")]
    folded = spark.createDataFrame(rows, "fold int, role string, y string")
    found = evaluate.backtest(folded, lambda train: lambda test: test.withColumn("predicted", F.lit("a")), "y", ["a", "b"]).collect()
    accuracy = {r["fold"]: r["value"] for r in found if r["metric"] == "accuracy"}
    assert accuracy == {1: 0.5, 2: 0.0, 3: 0.0}
    assert len({sum(r["fold"] == k for r in found) for k in (1, 2, 3)}) == 1


def test_shards_grow_with_the_rows(spark, tmp_path):
    df = spark.range(50).select(F.col("id").cast("double").alias("x"), F.lit(1).alias("label"))
    assert files.shard_count(df, rows_per_shard=7) == 8 and files.shard_count(df) == 4
    files.write_dense_matrix(df, str(tmp_path / "m"), ["x", "x"], "label", shards=6)
    back = spark.read.parquet(str(tmp_path / "m"))
    assert len(back.inputFiles()) == 6
    assert sorted(r.features for r in back.collect()) == [[float(i)] * 2 for i in range(50)]
