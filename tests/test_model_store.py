"""Bundles found by another application, changed training data noticed, and drift of planted shifts."""

import subprocess
import sys

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fleetlens.operators import drift
from fleetlens.sources.models import find_bundle, fingerprint, same_rows, save_bundle

OTHER = """
import sys
from pyspark.sql import SparkSession
from fleetlens.sources.models import find_bundle
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
bundle = find_bundle(spark, "line")
rows = bundle.model.transform(spark.createDataFrame([(10.0, "b")], "x double, kind string")).collect()
print("answer", round(rows[0].prediction, 3), bundle.features, bundle.levels["kind"], bundle.table("profile").count())
"""


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set("fleetlens.model.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("fleetlens.model.dir")


def fit(rows, seed=0):
    return Pipeline(stages=[StringIndexer(inputCol="kind", outputCol="k", stringOrderType="alphabetAsc"),
                            VectorAssembler(inputCols=["x", "k"], outputCol="v"),
                            LinearRegression(featuresCol="v", labelCol="y")]).fit(rows)


def test_another_application_finds_and_uses_the_bundle(spark, store):
    rows = spark.range(40).select(F.col("id").cast("double").alias("x"), F.element_at(F.array(F.lit("a"), F.lit("b")), (F.col("id") % 2 + 1).cast("int")).alias("kind"))
    rows = rows.withColumn("y", 3 * F.col("x") + F.when(F.col("kind") == "b", 7).otherwise(0))
    assert find_bundle(spark, "line") is None
    saved = save_bundle("line", fit(rows), rows, ["x", "kind"], {"profile": drift.profile_features(rows, ["x"])})
    assert find_bundle(spark, "line", rows.repartition(3)).path.endswith(saved.path.rsplit("/", 1)[-1])
    changed = rows.withColumn("x", F.when(F.col("x") == 7, 7.001).otherwise(F.col("x")))
    relabelled = rows.withColumn("kind", F.when(F.col("x") == 7, "a").otherwise(F.col("kind")))
    assert find_bundle(spark, "line", changed) is None
    assert find_bundle(spark, "line", relabelled) is None
    (store / "line" / "99999999-unfinished" / "model").mkdir(parents=True)
    out = subprocess.run([sys.executable, "-c", OTHER, str(store)], capture_output=True, text=True, timeout=300)
    assert "answer 37.0 ['x', 'kind'] ['a', 'b'] 1" in out.stdout, out.stderr[-2000:]


def test_fingerprints_ignore_order_and_last_digits_only(spark):
    rows = spark.createDataFrame([(1, 0.1, "a"), (2, float("nan"), None), (3, None, "b"), (3, None, "b")], "i long, v double, s string")
    mark = fingerprint(rows)
    assert same_rows(mark, fingerprint(rows.orderBy(F.desc("i")).withColumn("v", F.col("v") + 1e-16)))
    assert not same_rows(mark, fingerprint(rows.dropDuplicates()))
    assert not same_rows(mark, fingerprint(rows.withColumnRenamed("s", "t")))
    assert same_rows(fingerprint(rows.limit(0)), fingerprint(rows.limit(0)))


def test_drift_is_zero_for_equal_shares_and_large_for_a_shift(spark):
    old = spark.range(1000).select((F.col("id") % 100).cast("double").alias("a"), F.lit(None).cast("double").alias("never"), F.lit(5.0).alias("fixed"))
    profile = drift.profile_features(old, old.columns)
    new = old.withColumn("month", F.lit("same")).union(
        old.select(F.col("a") + 60, F.lit(1.0), F.when(F.col("a") < 50, 5.0), F.lit("moved")))
    found = {(r.feature, r.month): (r.outside, r.psi) for r in drift.compare_with_profile(new, profile, old.columns, "month").collect()}
    assert found["a", "same"] == (0.0, 0.0) and found["fixed", "same"] == (0.0, 0.0) and found["never", "same"] == (None, 0.0)
    assert found["a", "moved"][0] == pytest.approx(0.6) and found["a", "moved"][1] > 1
    assert found["never", "moved"][0] is None and found["never", "moved"][1] > 5
    assert found["fixed", "moved"][0] == 0.0 and found["fixed", "moved"][1] > 1
