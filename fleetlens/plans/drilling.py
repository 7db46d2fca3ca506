"""Drilling-run jobs: min-max scaled process measures, an exact seeded sample,
and a small dense anomaly network saved as a pipeline bundle (feature list,
scaling statistics and weights) that batch and streaming scoring share."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import evaluate, prepare, profile
from fleetlens.session import materialize, write_report
from fleetlens.sources.models import Bundle, find_bundle, save_bundle
from fleetlens.sources.tables import read_table

KEY = "run_id"
MEASURES = ["avg_pressure", "avg_motor", "avg_spindle", "duration"]
LAYERS = [4, 4, 4, 2]
SEED = 42


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per run (repeated rows are copies)."""
    return read_table(spark, data_dir, "drill_runs").dropDuplicates([KEY])


def drilling_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four process measures min-max scaled to 0..1 over all runs."""
    df = runs(spark, data_dir)
    return prepare.apply_minmax(df, prepare.minmax_stats(df, MEASURES)).select(KEY, "has_anomaly", *MEASURES)


def seeded_sample(spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = SEED) -> DataFrame:
    """Exactly round(fraction * n) runs (half to even), seeded, without replacement."""
    return prepare.sample_exact(runs(spark, data_dir), KEY, fraction, seed)


def anomaly_pipeline() -> Pipeline:
    """Scaler fitted on training rows, feature assembly and a 4-4-4-2 dense network."""
    return Pipeline(stages=[
        prepare.ColumnScaler(inputCols=MEASURES),
        VectorAssembler(inputCols=MEASURES, outputCol="features"),
        MultilayerPerceptronClassifier(layers=LAYERS, labelCol="label", featuresCol="features", maxIter=300,
                                       blockSize=64, seed=SEED),
    ])


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Class and anomaly probability from a saved bundle; raw measures in, unclipped scaling."""
    out = model.transform(df)
    prob = vector_to_array("probability")[1]
    return out.withColumn("probability", prob).withColumn("predicted", F.col("prediction").cast("int"))


def labelled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    df = runs(spark, data_dir).dropna(subset=MEASURES).withColumn("label", F.col("has_anomaly").cast("double"))
    return prepare.split_random(df, KEY, [0.8, 0.2], ["train", "test"], seed=SEED)


def train_anomaly_model(data: DataFrame) -> Bundle:
    """Fit on the training split and save the bundle."""
    train = data.filter(F.col("split") == "train")
    return save_bundle("drilling_anomaly", anomaly_pipeline().fit(train), train, MEASURES)


def anomaly_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """The saved anomaly bundle of these runs, trained first if there is none."""
    data = materialize(labelled_runs(spark, data_dir))
    return find_bundle(spark, "drilling_anomaly", data.filter(F.col("split") == "train")) or train_anomaly_model(data)


def drilling_anomaly_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense anomaly network: trained, saved, reloaded and used to score the held-out runs."""
    data = materialize(labelled_runs(spark, data_dir))
    model = train_anomaly_model(data).model
    scored = materialize(score(model, data.filter(F.col("split") == "test")).select(
        KEY, "has_anomaly", "predicted", "probability"))
    write_report(drilling_test_metrics(scored), "drilling_anomaly_metrics")
    return scored


def drilling_test_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, precision and recall of scored test runs."""
    return evaluate.binary_counts(scored, "has_anomaly", "predicted")


def drilling_anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures of every abnormal run lie outside the normal runs' quartiles by more than 1.5 times their distance."""
    df = runs(spark, data_dir)
    quartiles = profile.exact_quantiles(profile.to_long(df.filter("has_anomaly = 0"), MEASURES), "column", "value", [0.25, 0.75])
    found = {(r["column"], r["q"]): r["quantile"] for r in quartiles.collect()}
    flags = []
    for measure, high, low in (("avg_pressure", "pressure_high", "pressure_low"), ("avg_motor", "motor_high", "motor_low"),
                               ("avg_spindle", "spindle_high", "spindle_low"),
                               ("duration", "duration_too_long", "duration_too_short")):
        q1, q3 = (F.lit(found.get((measure, q))).cast("double") for q in (0.25, 0.75))
        flags += [(F.col(measure) > q3 + 1.5 * (q3 - q1)).alias(high), (F.col(measure) < q1 - 1.5 * (q3 - q1)).alias(low)]
    return df.filter("has_anomaly = 1").select(KEY, "rig_id", *flags)
