"""Smart-home usage jobs: monthly usage profiles per customer, k-means
segments (elbow, size-named segments, fixed-centre assignment, monthly
transitions), a PCA view and a linear SVM segment classifier."""

from __future__ import annotations

import json

from pyspark.ml.classification import LinearSVC, OneVsRest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.operators import prepare, segments
from fleetlens.session import materialize, new_output_path
from fleetlens.sources.tables import read_table

DEVICES = ["thermostat", "lighting", "camera", "door_lock"]
FEATURES = [f"{d}_s" for d in DEVICES]
# Fixed segment centres (seconds per month: thermostat, lighting, camera, door lock).
CENTRES = {"A": [3000, 3000, 600, 600], "B": [1000, 1000, 6000, 800], "C": [800, 1200, 1500, 5000]}


def usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of use per customer, calendar month and device type."""
    u = read_table(spark, data_dir, "home_usage").dropDuplicates()
    u = u.filter((F.col("interaction") == "use") & F.col("seconds").isNotNull() & (F.col("seconds") > 0))
    month = F.trunc(F.to_date("started_at"), "month")
    g = u.groupBy("customer_id", month.alias("month")).agg(*[
        F.coalesce(F.sum(F.when(F.col("device_type") == d, F.col("seconds"))), F.lit(0.0)).alias(f"{d}_s")
        for d in DEVICES])
    total = F.col(FEATURES[0]) + F.col(FEATURES[1]) + F.col(FEATURES[2]) + F.col(FEATURES[3])
    return g.withColumn("total_s", total)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the four device sums over all months divided by 12 (seconds per month)."""
    p = usage_profile(spark, data_dir)
    return p.groupBy("customer_id").agg(*[(F.sum(c) / F.lit(12.0)).alias(c) for c in FEATURES])


def usage_segment_elbow(spark: SparkSession, data_dir: str, ks=range(2, 11)) -> DataFrame:
    """Within-cluster sum of squares of k-means fixed points for k = 2..10."""
    feats = materialize(customer_features(spark, data_dir))
    rows = []
    for k in ks:
        centres = segments.kmeans_fixed_point(feats, FEATURES, k)
        rows.append((int(k), segments.wcss(feats, FEATURES, centres)))
    return spark.createDataFrame(rows, "k int, wcss double")


def segment_customers(spark: SparkSession, data_dir: str, k: int = 3):
    feats = materialize(customer_features(spark, data_dir))
    centres = segments.kmeans_fixed_point(feats, FEATURES, k)
    names = segments.names_by_size(feats, FEATURES, centres)
    return feats, centres, names


def usage_segments(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Customers in three usage segments named by size; the segment profile table and the
    centres are written beside the result."""
    feats, centres, names = segment_customers(spark, data_dir, k)
    out = segments.assign(feats, FEATURES, centres, names).select("customer_id", *FEATURES, "segment")
    path = new_output_path(spark, "usage_segments")
    out.groupBy("segment").agg(F.count(F.lit(1)).alias("members"), *[F.avg(c).alias(c) for c in FEATURES]).write.mode(
        "error").parquet(path + "/profile")
    spark.createDataFrame([(n, json.dumps(c)) for n, c in zip(names, centres)], "segment string, centre string").write.mode(
        "error").json(path + "/centres")
    return out


def usage_segment_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-dimensional principal-component view of the customers' usage features."""
    feats = customer_features(spark, data_dir)
    mean, axes = segments.pca_axes(feats, FEATURES, 2)
    return segments.project(feats, FEATURES, mean, axes, ["pc1", "pc2"]).select("customer_id", "pc1", "pc2")


def assign_usage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fixed segment centre per customer and the distance to it."""
    feats = customer_features(spark, data_dir)
    names = sorted(CENTRES)
    n = segments.nearest(FEATURES, [CENTRES[x] for x in names], "__n")
    arr = F.array(*[F.lit(x) for x in names])
    return feats.select("customer_id", F.element_at(arr, n["i"] + 1).alias("segment"), F.sqrt(n["d"]).alias("distance"))


def usage_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers moving between fixed-centre segments from one calendar month to the next."""
    names = sorted(CENTRES)
    p = usage_profile(spark, data_dir)
    n = segments.nearest(FEATURES, [CENTRES[x] for x in names], "__n")
    arr = F.array(*[F.lit(x) for x in names])
    s = p.select("customer_id", "month", F.element_at(arr, n["i"] + 1).alias("seg"))
    w = Window.partitionBy("customer_id").orderBy("month")
    s = s.withColumn("prev_month", F.lag("month").over(w)).withColumn("from_segment", F.lag("seg").over(w))
    moves = s.filter(F.col("prev_month").isNotNull() & (F.add_months("prev_month", 1) == F.col("month")))
    return moves.groupBy("month", "from_segment", F.col("seg").alias("to_segment")).agg(
        F.count(F.lit(1)).alias("customers"))


def usage_segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear SVM (one-vs-rest) predicting a customer's usage segment; held-out 20%."""
    feats, centres, names = segment_customers(spark, data_dir)
    labelled = segments.assign(feats, FEATURES, centres, list(range(len(centres))), "label_i")
    labelled = labelled.withColumn("segment", F.element_at(F.array(*[F.lit(x) for x in names]), F.col("label_i") + 1))
    split = prepare.split_random(labelled, "customer_id", [0.8, 0.2], ["train", "test"], seed=11)
    stats = prepare.minmax_stats(split.filter(F.col("split") == "train"), FEATURES)
    data = prepare.apply_minmax(split, stats).withColumn(
        "features", array_to_vector(F.array(*[F.col(c) for c in FEATURES]))).withColumn(
        "label", F.col("label_i").cast("double"))
    data = materialize(data.select("customer_id", "segment", "split", "features", "label"))
    model = OneVsRest(classifier=LinearSVC(maxIter=100, regParam=1e-4), parallelism=3).fit(
        data.filter(F.col("split") == "train"))
    pred = model.transform(data.filter(F.col("split") == "test"))
    arr = F.array(*[F.lit(x) for x in names])
    return pred.select("customer_id", "segment", F.element_at(arr, F.col("prediction").cast("int") + 1).alias("predicted"))


def device_type_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers who still use a type of device, by months since they first used it."""
    month = F.trunc(F.to_date("started_at"), "month")
    used = materialize(read_table(spark, data_dir, "home_usage").filter("interaction = 'use' and seconds > 0").select(
        "customer_id", "device_type", month.alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id", "device_type"))
    cohort = ["device_type", "first_month"]
    later = F.months_between("month", "first_month").cast("int")
    active = used.withColumn("first_month", first).groupBy(*cohort, later.alias("months_later")).agg(F.count("*").alias("active"))
    newest = used.agg(F.max("month")).first()[0]
    months = F.sequence(F.lit(0), F.months_between(F.lit(newest).cast("date"), "first_month").cast("int"))
    grid = active.filter("months_later = 0").select(*cohort, F.col("active").alias("customers"), F.explode(months).alias("months_later"))
    out = grid.join(active, [*cohort, "months_later"], "left").na.fill(0, ["active"])
    return out.select(*cohort, "months_later", "customers", "active", (F.col("active") / F.col("customers")).alias("retention"))
