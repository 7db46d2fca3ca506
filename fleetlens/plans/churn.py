"""Telecom churn jobs: level shares, crosstabs, histograms, correlations,
collinear-column removal, encoded training exports (CSV, LibSVM, JSON request
batches), a boosted churn classifier, its feature importances and the cost
curve of acting on its scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators import evaluate, prepare, profile
from fleetlens.session import materialize, new_output_path
from fleetlens.sources.files import libsvm_line, shard_count, write_training_csv
from fleetlens.sources.models import Bundle, find_bundle, save_bundle
from fleetlens.sources.tables import read_table

KEY = "account_id"
CATEGORICAL = ["state", "area_code", "intl_plan", "vmail_plan"]
NUMERIC = ["account_length", "vmail_message", "day_mins", "day_calls", "day_charge", "eve_mins", "eve_calls",
           "eve_charge", "night_mins", "night_calls", "night_charge", "intl_mins", "intl_calls", "intl_charge",
           "custserv_calls"]
CORR_COLUMNS = ["account_length", "area_code"] + NUMERIC[1:]
MODEL_NUMERIC = [c for c in NUMERIC if not c.endswith("_charge")]
SPLITS = (["train", "validation", "test"], [0.7, 0.2, 0.1])
SEED = 42


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account (repeated rows are copies)."""
    return subscribers(spark, data_dir).dropDuplicates([KEY])


def churn_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each level in every categorical subscriber column (null is a level)."""
    return profile.frequency_table(subscribers(spark, data_dir), ["state", "area_code", "intl_plan", "vmail_plan", "churn"])


def churn_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and within-class shares of each categorical level by churn outcome."""
    return profile.crosstab(subscribers(spark, data_dir),
                            ["state", "area_code", "intl_plan", "vmail_plan", "custserv_calls"], "churn")


def churn_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histograms of every numeric column, overall and per churn class with shared edges."""
    return profile.histogram(subscribers(spark, data_dir), NUMERIC, bins=30, by="churn",
                             groups=["True.", "False."])


def churn_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations between all numeric subscriber columns."""
    return profile.correlation_matrix(subscribers(spark, data_dir), CORR_COLUMNS)


def churn_drop_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.95) -> DataFrame:
    """Subscriber rows without the later column of every near-collinear numeric pair."""
    df = subscribers(spark, data_dir)
    corr = profile.correlation_matrix(df, CORR_COLUMNS).collect()
    dropped = prepare.drop_correlated(corr, CORR_COLUMNS, threshold)
    return df.drop(*dropped)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disjoint seeded splits of exactly floor(0.7 n), floor(0.2 n) and the rest of the accounts."""
    names, fractions = SPLITS
    return prepare.split_random(accounts(spark, data_dir).select(KEY), KEY, fractions, names, SEED)


# --- encoding and exports ------------------------------------------------------------------

def encoded(spark: SparkSession, data_dir: str):
    """(rows with account_id, split, label, features array, feature names)."""
    df = accounts(spark, data_dir)
    names, fractions = SPLITS
    df = prepare.split_random(df, KEY, fractions, names, SEED)
    feats = [F.col(c).cast("double") for c in MODEL_NUMERIC]
    feature_names = list(MODEL_NUMERIC)
    for c in CATEGORICAL:
        for lv in prepare.sorted_levels(df, c):
            feats.append(F.when(F.col(c).isNotNull(), (F.col(c) == F.lit(lv)).cast("double")))
            feature_names.append(f"{c}_{lv}")
    out = df.select(KEY, "split", (F.col("churn") == "True.").cast("int").alias("label"),
                    F.array(*feats).alias("features"))
    return out, feature_names


def churn_training_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded churn rows written as headerless CSV, label first, one folder per split,
    with the feature name list beside them."""
    rows, names = encoded(spark, data_dir)
    path = new_output_path(spark, "churn_training")
    rows = materialize(rows)
    write_training_csv(rows, path + "/data")
    spark.createDataFrame([(i, n) for i, n in enumerate(names)], "position int, feature string").coalesce(1).write.mode(
        "error").json(path + "/features")
    return rows


def churn_libsvm_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows as sparse LibSVM lines written into several shards."""
    rows, _ = encoded(spark, data_dir)
    out = rows.filter(F.col("split") == "train").select(KEY, libsvm_line("label", "features").alias("line"))
    path = new_output_path(spark, "churn_libsvm")
    out = materialize(out)
    out.select("line").repartition(shard_count(out)).write.mode("error").text(path)
    return out


def json_instance_batches(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Test rows in account order packed into request batches of ``size`` JSON instances."""
    rows, _ = encoded(spark, data_dir)
    test = rows.filter(F.col("split") == "test").select(KEY, "features")
    ranked = prepare.global_rank(test, [KEY], "position")
    b = ranked.withColumn("batch", F.floor(F.col("position") / F.lit(size)).cast("long"))
    # Each group holds at most `size` rows by construction.
    g = b.groupBy("batch").agg(
        F.count(F.lit(1)).alias("n"), F.min(KEY).alias("first_account_id"), F.max(KEY).alias("last_account_id"),
        F.sort_array(F.collect_list(F.struct("position", "features"))).alias("__rows"))
    payload = F.to_json(F.struct(F.lit("serving_default").alias("signature_name"),
                                 F.transform("__rows", lambda r: r["features"]).alias("instances")))
    out = g.select("batch", "n", "first_account_id", "last_account_id", payload.alias("payload"))
    path = new_output_path(spark, "json_instances")
    out = materialize(out)
    out.select("payload").write.mode("error").text(path)
    return out


# --- model and costs -------------------------------------------------------------------------

def churn_bundle(rows: DataFrame, names: list) -> Bundle:
    """Fit the boosted churn classifier on the training split of encoded rows and save it with its feature names."""
    train = with_vector(rows.filter(F.col("split") == "train")).withColumn("label_d", F.col("label").cast("double"))
    gbt = GBTClassifier(featuresCol="vec", labelCol="label_d", maxDepth=5, stepSize=0.2, subsamplingRate=0.8,
                        maxIter=100, seed=SEED)
    return save_bundle("churn_boosted", Pipeline(stages=[gbt]).fit(train), rows.filter(F.col("split") == "train"), names)


def with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vec", array_to_vector(F.transform("features", lambda v: F.coalesce(v, F.lit(0.0)))))


def churn_model_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted churn classifier, test scores and the cost of acting above each cutoff."""
    rows, names = encoded(spark, data_dir)
    rows = materialize(rows)
    write_training_csv(rows.select("split", "label", "features"), new_output_path(spark, "churn_model") + "/training")
    scored = churn_bundle(rows, names).model.transform(with_vector(rows.filter(F.col("split") == "test")))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    return evaluate.cost_curve(scored, "label", "score")


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the saved boosted churn model ranked by importance, descending."""
    rows, names = encoded(spark, data_dir)
    rows = materialize(rows)
    bundle = find_bundle(spark, "churn_boosted", rows.filter(F.col("split") == "train")) or churn_bundle(rows, names)
    imp = bundle.model.stages[-1].featureImportances.toArray().tolist()
    total = sum(imp) or 1.0
    df = spark.createDataFrame([(n, float(v) / total) for n, v in zip(bundle.features, imp)], "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("importance").desc(), F.col("feature").asc())).cast("int"))


def churn_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost at 99 cutoffs of a stand-in score (day minutes min-max scaled)."""
    df = accounts(spark, data_dir)
    stats = prepare.minmax_stats(df, ["day_mins"])
    scored = prepare.apply_minmax(df, stats, suffix="_score").withColumn(
        "label", (F.col("churn") == "True.").cast("int"))
    return evaluate.cost_curve(scored, "label", "day_mins_score")
