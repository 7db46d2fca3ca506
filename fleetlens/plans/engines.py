"""Turbofan run-to-failure jobs: remaining-life targets, scaled and smoothed
sensors, look-back and look-ahead windows, lifetime distribution, exports,
and the failure classifiers, RUL regressor and survival model.

Engines are keyed by ``unit_id`` and ordered by ``cycle``; every window is
``partitionBy(unit_id)``, so units never mix.  Scaling statistics come from
the training runs only (one aggregation) and are applied to both sets.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import normal_pdf
from fleetlens.functions.packing import pack_float64
from fleetlens.operators import maintenance, prepare, timeseries
from fleetlens.operators.evaluate import binary_counts
from fleetlens.session import materialize, new_output_path, write_report
from fleetlens.sources.files import write_dense_matrix
from fleetlens.sources.tables import ENGINE_SENSORS, ENGINE_SETTINGS, read_table

KEY, ORDER = "unit_id", "cycle"
SCALED = ENGINE_SETTINGS + ENGINE_SENSORS + ["cycle_norm"]
MODEL_FEATURES = ENGINE_SETTINGS + ["cycle_norm"] + ENGINE_SENSORS
RAW_WINDOW_FEATURES = ENGINE_SETTINGS + ENGINE_SENSORS
OUT = ["unit_id", "cycle", "rul", "label_30", "cycle_norm", *ENGINE_SETTINGS, *ENGINE_SENSORS]
HORIZON = 30


def engine_runs(spark: SparkSession, data_dir: str, run_set: str) -> DataFrame:
    """Rows of one run set, each (unit, cycle) once, with ``cycle_norm`` = cycle."""
    df = read_table(spark, data_dir, "engine_cycles").filter(F.col("run_set") == run_set)
    # One shuffle by unit serves both the de-duplication and every per-unit window
    # (a unit has a few hundred cycles, so the partitioning cannot skew).
    df = df.repartition(KEY).dropDuplicates([KEY, ORDER])
    return df.drop("run_set").withColumn("cycle_norm", F.col(ORDER).cast("double"))


def training_scaler(spark: SparkSession, data_dir: str):
    """Ranges of the training rows; repeated rows can't change them, so the table is read as it is."""
    rows = read_table(spark, data_dir, "engine_cycles").filter(F.col("run_set") == "train")
    return prepare.ColumnScaler(inputCols=SCALED).fit(rows.withColumn("cycle_norm", F.col(ORDER).cast("double")))


def scaled_train(spark: SparkSession, data_dir: str, scaler=None) -> DataFrame:
    """Training rows with rul, label_30 and min-max scaled columns (not smoothed)."""
    scaler = scaler or training_scaler(spark, data_dir)
    df = maintenance.remaining_life(engine_runs(spark, data_dir, "train"), KEY, ORDER)
    df = maintenance.label_horizon(df, "rul", HORIZON)
    return scaler.transform(df).select(*OUT)


def scaled_test(spark: SparkSession, data_dir: str, scaler=None) -> DataFrame:
    """Test rows with rul from the truth table (null without one), scaled with training statistics."""
    scaler = scaler or training_scaler(spark, data_dir)
    truth = read_table(spark, data_dir, "engine_truth")
    df = maintenance.remaining_life_censored(engine_runs(spark, data_dir, "test"), truth, KEY, ORDER)
    df = maintenance.label_horizon(df, "rul", HORIZON)
    return scaler.transform(df).select(*OUT)


def smoothed(df: DataFrame) -> DataFrame:
    return timeseries.smooth(df, [KEY], ORDER, SCALED, n=10).select(*OUT)


def engine_rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining cycles, 30-cycle label and scaled, 10-cycle smoothed sensors of training runs."""
    return smoothed(scaled_train(spark, data_dir))


def engine_test_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining cycles and 30-cycle label of unfinished runs, sensors scaled with training statistics."""
    return scaled_test(spark, data_dir)


def engine_lookback_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10-cycle history of scaled features ending at each cycle (complete windows only)."""
    w = timeseries.lookback_sequences(scaled_train(spark, data_dir), [KEY], ORDER, MODEL_FEATURES, n=10)
    return w.select(KEY, ORDER, "window", "label_30", "rul")


def engine_lifetime_distribution(spark: SparkSession, data_dir: str, bins: int = 60) -> DataFrame:
    """Lifetime per training engine, a normal fit and the density at each histogram edge."""
    life = engine_runs(spark, data_dir, "train").groupBy(KEY).agg(F.max(ORDER).cast("double").alias("life"))
    st = life.agg(F.count("life").alias("n"), F.avg("life").alias("mu"), F.stddev_pop("life").alias("sigma"),
                  F.min("life").alias("lo"), F.max("life").alias("hi"))
    spark_ = spark
    s = st.first()
    if not s["n"]:
        return spark_.createDataFrame([], "edge_index int, edge double, count bigint, density double, mu double, sigma double")
    lo, hi, mu, sigma = s["lo"], s["hi"], s["mu"], s["sigma"]
    if hi == lo:
        return spark_.createDataFrame([(0, lo, s["n"], None, mu, sigma)],
                                      "edge_index int, edge double, count bigint, density double, mu double, sigma double")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("life") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = life.groupBy(b.alias("edge_index")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark_.range(0, bins + 1).select(F.col("id").cast("int").alias("edge_index"))
    out = edges.join(counts, "edge_index", "left").withColumn(
        "count", F.when(F.col("edge_index") < bins, F.coalesce("count", F.lit(0).cast("long"))))
    edge = F.lit(lo) + F.col("edge_index") * F.lit((hi - lo) / bins)
    return out.select("edge_index", edge.alias("edge"), "count",
                      normal_pdf(edge, mu, sigma).alias("density"), F.lit(mu).alias("mu"), F.lit(sigma).alias("sigma"))


def engine_dense_matrix_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed training features as float32 arrays with rul labels, written as sharded Parquet."""
    path = new_output_path(spark, "engine_dense_matrix")
    write_dense_matrix(materialize(engine_rul_labels(spark, data_dir)), path, MODEL_FEATURES, "rul", [KEY, ORDER])
    return spark.read.parquet(path)


LOOKAHEAD_SCHEMA = T.StructType([
    T.StructField("unit_id", T.LongType()), T.StructField("cycle", T.LongType()),
    T.StructField("timestep", T.LongType()), T.StructField("fshape", T.LongType()),
    T.StructField("label", T.LongType()), T.StructField("feature_raw", T.BinaryType())])


def engine_lookahead_windows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Five-cycle forward windows of the 24 raw readings as float64 tensor records, labelled by rul."""
    from fleetlens.session import ship_package
    from fleetlens.sources.records import read_examples, write_examples

    ship_package(spark)
    df = maintenance.remaining_life(engine_runs(spark, data_dir, "train"), KEY, ORDER)
    w = timeseries.lookahead_sequences(df, [KEY], ORDER, RAW_WINDOW_FEATURES, n=n)
    out = w.select(KEY, ORDER, F.lit(n).cast("long").alias("timestep"),
                   F.lit(len(RAW_WINDOW_FEATURES)).cast("long").alias("fshape"),
                   F.col("rul").alias("label"), pack_float64("window").alias("feature_raw"))
    path = new_output_path(spark, "engine_lookahead")
    write_examples(out, path)
    return read_examples(spark, path, LOOKAHEAD_SCHEMA)


# --- models -------------------------------------------------------------------------------

def feature_vector(df: DataFrame, cols: list, name: str = "features") -> DataFrame:
    """Dense vector of the columns with nulls as 0 (keys are never features)."""
    arr = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    return df.withColumn(name, array_to_vector(arr))


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearly unregularised logistic model (C = 1e5) on smoothed scaled sensors; test cycles with truth."""
    scaler = training_scaler(spark, data_dir)
    train = feature_vector(smoothed(scaled_train(spark, data_dir, scaler)), MODEL_FEATURES)
    train = materialize(train.withColumn("label", F.col("label_30").cast("double")).select("features", "label"))
    n = train.count()
    model = LogisticRegression(regParam=1.0 / (1e5 * max(n, 1)), standardization=False, maxIter=200,
                               featuresCol="features", labelCol="label").fit(train)
    test = smoothed(scaled_test(spark, data_dir, scaler)).filter(F.col("rul").isNotNull())
    pred = model.transform(feature_vector(test, MODEL_FEATURES))
    prob = vector_to_array("probability")[1]
    return pred.select(KEY, ORDER, "label_30", (prob > 0.5).cast("int").alias("predicted"),
                       prob.alias("probability"))


def engine_failure_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-within-30-cycles logistic classifier evaluated on the test runs; accuracy,
    precision and recall of the test rows are written as a report."""
    pred = materialize(logistic_predictions(spark, data_dir))
    write_report(binary_counts(pred, "label_30", "predicted"), "engine_failure_logistic_metrics")
    return pred


def sequence_predictions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Classifier on each cycle's flattened 10-cycle history of scaled features."""
    scaler = training_scaler(spark, data_dir)
    tr = timeseries.lookback_sequences(scaled_train(spark, data_dir, scaler), [KEY], ORDER, MODEL_FEATURES, n=n)
    te = timeseries.lookback_sequences(
        scaled_test(spark, data_dir, scaler).filter(F.col("rul").isNotNull()), [KEY], ORDER, MODEL_FEATURES, n=n)

    def vec(df):
        flat = F.transform(F.flatten("window"), lambda x: F.coalesce(x, F.lit(0.0)))
        return df.withColumn("features", array_to_vector(flat)).withColumn("label", F.col("label_30").cast("double"))

    model = LogisticRegression(regParam=1e-3, maxIter=200).fit(materialize(vec(tr).select("features", "label")))
    pred = model.transform(vec(te))
    prob = vector_to_array("probability")[1]
    return pred.select(KEY, ORDER, "label_30", (prob > 0.5).cast("int").alias("predicted"),
                       prob.alias("probability"))


def engine_sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-within-30-cycles prediction from each engine's last 10 cycles; its test metrics
    are written next to the logistic model's in one report."""
    pred = materialize(sequence_predictions(spark, data_dir))
    lg = logistic_predictions(spark, data_dir)
    both = pred.withColumn("model", F.lit("sequence")).unionByName(lg.withColumn("model", F.lit("logistic")))
    write_report(binary_counts(both, "label_30", "predicted", ["model"]), "engine_classifier_metrics")
    return pred


def engine_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision and recall of the two classifiers on the test cycles both cover."""
    lg = logistic_predictions(spark, data_dir).withColumn("model", F.lit("logistic"))
    sq = sequence_predictions(spark, data_dir).withColumn("model", F.lit("sequence"))
    common = lg.select(KEY, ORDER).join(sq.select(KEY, ORDER), [KEY, ORDER])
    both = lg.join(common, [KEY, ORDER]).unionByName(sq.join(common, [KEY, ORDER]))
    m = binary_counts(both, "label_30", "predicted", ["model"])
    return m.select("model", "n", "accuracy", "precision", "recall", "tp", "fp", "fn", "tn")


def engine_warning_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cycles between each test engine's first logistic alarm and its end of life."""
    pred = logistic_predictions(spark, data_dir)
    truth = read_table(spark, data_dir, "engine_truth")
    ends = engine_runs(spark, data_dir, "test").groupBy(KEY).agg(F.max(ORDER).alias("last")).join(truth, KEY)
    alarms = pred.groupBy(KEY).agg(F.min(F.when(F.col("predicted") == 1, F.col(ORDER))).alias("first_alarm_cycle"))
    out = ends.join(alarms, KEY, "left").withColumn("end_cycle", F.col("last") + F.col("more"))
    return out.select(KEY, "end_cycle", "first_alarm_cycle",
                      (F.col("end_cycle") - F.col("first_alarm_cycle")).alias("lead"),
                      F.lit(HORIZON).cast("int").alias("target"))


def rul_regressor_model(spark: SparkSession, data_dir: str, scaler=None):
    scaler = scaler or training_scaler(spark, data_dir)
    train = feature_vector(smoothed(scaled_train(spark, data_dir, scaler)), MODEL_FEATURES)
    train = materialize(train.withColumn("rul_d", F.col("rul").cast("double")).select("features", "rul_d"))
    return GBTRegressor(featuresCol="features", labelCol="rul_d", maxIter=50, maxDepth=5, stepSize=0.1,
                        seed=7).fit(train)


def engine_rul_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted squared-error regression of remaining cycles; truth, prediction and residual per test cycle."""
    scaler = training_scaler(spark, data_dir)
    model = rul_regressor_model(spark, data_dir, scaler)
    test = smoothed(scaled_test(spark, data_dir, scaler)).filter(F.col("rul").isNotNull())
    pred = model.transform(feature_vector(test, MODEL_FEATURES))
    out = materialize(pred.select(KEY, ORDER, "rul", F.col("prediction").alias("predicted"),
                                  (F.col("rul") - F.col("prediction")).alias("residual")))
    from fleetlens.operators.evaluate import regression_metrics
    write_report(regression_metrics(out, "rul", "predicted"), "engine_rul_regressor_metrics")
    return out


def engine_survival_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accelerated failure time model of remaining cycles with unfinished runs as censored rows."""
    scaler = training_scaler(spark, data_dir)
    train = smoothed(scaled_train(spark, data_dir, scaler)).filter(F.col("rul") > 0).select(
        *MODEL_FEATURES, F.col("rul").cast("double").alias("time"), F.lit(1.0).alias("censor"))
    test_all = smoothed(scaled_test(spark, data_dir, scaler))
    seen = test_all.withColumn("__left", F.max(ORDER).over(Window.partitionBy(KEY)) - F.col(ORDER))
    censored = seen.filter(F.col("__left") > 0).select(
        *MODEL_FEATURES, F.col("__left").cast("double").alias("time"), F.lit(0.0).alias("censor"))
    fit_rows = materialize(feature_vector(train.unionByName(censored), MODEL_FEATURES).select("features", "time", "censor"))
    model = AFTSurvivalRegression(featuresCol="features", labelCol="time", censorCol="censor",
                                  maxIter=200).fit(fit_rows)
    test = feature_vector(test_all.filter(F.col("rul").isNotNull()), MODEL_FEATURES)
    return model.transform(test).select(KEY, ORDER, "rul", F.col("prediction").alias("predicted"))


def rul_prediction_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Shapley contributions and bias of each test-cycle prediction of the RUL regressor."""
    from fleetlens.operators.explain import contributions

    scaler = training_scaler(spark, data_dir)
    model = rul_regressor_model(spark, data_dir, scaler)
    test = smoothed(scaled_test(spark, data_dir, scaler)).filter(F.col("rul").isNotNull())
    pred = model.transform(feature_vector(test, MODEL_FEATURES)).withColumn(
        "__x", vector_to_array("features")).withColumnRenamed("prediction", "predicted")
    out = contributions(pred, model, "__x", [KEY, ORDER, "predicted"], len(MODEL_FEATURES))
    return out.select(KEY, ORDER, "predicted", "bias", "contributions")
