"""Machine-fleet jobs: clean readings, hourly grid, feature table, failure
intervals and countdowns, PEWMA anomalies, sensor profile and error counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import epoch_seconds, from_epoch_seconds, ntz_lit
from fleetlens.operators import anomaly, maintenance, profile, timeseries
from fleetlens.operators.evaluate import class_report
from fleetlens.session import lean_planning, materialize, new_output_path
from fleetlens.sources import files
from fleetlens.sources.tables import SENSORS, nan_to_null, read_table

KEYS = ["machine_id"]
ERROR_CODES = ["error1", "error2", "error3", "error4", "error5"]
COMPONENTS = ["comp1", "comp2", "comp3", "comp4"]
MODELS = ["model1", "model2", "model3", "model4"]
FAILURE_CLASSES = ["none", "comp1", "comp2", "comp3", "comp4"]
FEATURE_NAMES = ([f"{s}_mean_3h" for s in SENSORS] + [f"{s}_sd_3h" for s in SENSORS]
                 + [f"{s}_mean_24h" for s in SENSORS] + [f"{s}_std_24h" for s in SENSORS])
FEATURE_COLUMNS = (["machine_id", "label_time"] + FEATURE_NAMES
                   + [f"{e}_count" for e in ERROR_CODES] + [f"{c}_age" for c in COMPONENTS]
                   + ["model", "age", "failure"])
CLEAN_COLUMNS = ["machine_id", "reading_time", *SENSORS, "received_at", "n_copies"]


# --- inputs -----------------------------------------------------------------

def load_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry with NaN sensor values as null."""
    return nan_to_null(read_table(spark, data_dir, "telemetry"), SENSORS)


def normalized_errors(errors: DataFrame) -> DataFrame:
    """Error log with exact repeats once and codes trimmed and lower-cased."""
    return errors.dropDuplicates().withColumn("error_id", F.lower(F.trim("error_id")))


# --- clean readings -----------------------------------------------------------

def clean_readings(telemetry: DataFrame):
    """(clean, quarantine): one reading per (machine, time), latest received wins.

    Rows whose four sensors are all null are quarantined and never win;
    ``n_copies`` counts every input row with the pair.
    """
    _good, bad = maintenance.split_all_null(telemetry, SENSORS)
    clean = maintenance.latest_reading(telemetry, ["machine_id", "reading_time"], "received_at", SENSORS,
                                       valid=maintenance.any_value(SENSORS))
    return clean.select(*CLEAN_COLUMNS), bad


def telemetry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw telemetry, collapse repeats and re-sends, and write the clean table.

    The clean table is written partitioned by reading month and the
    quarantined rows (all four sensors null) beside it with a reason.
    Returns the clean table as written.
    """
    clean, bad = clean_readings(load_telemetry(spark, data_dir))
    out = new_output_path(spark, "telemetry_clean")
    month = F.date_format("reading_time", "yyyy-MM")
    clean.withColumn("reading_month", month).write.mode("error").partitionBy("reading_month").parquet(out + "/clean")
    bad.write.mode("error").parquet(out + "/quarantine")
    return spark.read.parquet(out + "/clean").select(*CLEAN_COLUMNS)


def telemetry_hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each machine's readings averaged onto a gap-free hourly grid, gaps filled forward."""
    t = load_telemetry(spark, data_dir).dropDuplicates()
    return timeseries.regularize(t, KEYS, "reading_time", SENSORS, 3600, out_ts="hour_time")


# --- feature table ---------------------------------------------------------------

def failure_features(telemetry: DataFrame, errors: DataFrame, maint: DataFrame,
                     failures: DataFrame, machines: DataFrame) -> DataFrame:
    """The labelled 3-hourly feature table from the five logs (no I/O).

    ``telemetry`` must already have NaN as null.  Hourly means, two window
    passes for the sensor features, error counts and failure labels expanded to
    their label times and joined on ``(machine, label time)``, and a running
    window for component ages.  The result is materialized (planned with
    constraint propagation off, see ``lean_planning``).
    """
    with lean_planning(telemetry.sparkSession):
        return materialize(_failure_features(telemetry, errors, maint, failures, machines))


def _failure_features(telemetry: DataFrame, errors: DataFrame, maint: DataFrame,
                      failures: DataFrame, machines: DataFrame) -> DataFrame:
    t = telemetry.select("machine_id", "reading_time", *SENSORS, "received_at").dropDuplicates()
    hourly = maintenance.hourly_means(t, KEYS, "reading_time", SENSORS)
    # Stored once: the label-time rows are a third of the hourly rows, and cutting the
    # lineage here keeps later joins from re-planning (and re-running) the window stage.
    feats = materialize(maintenance.telemetry_features(hourly, KEYS, SENSORS))
    errs = maintenance.error_counts(normalized_errors(errors), KEYS, "error_time", "error_id", ERROR_CODES)
    labels = maintenance.failure_labels(failures.dropDuplicates(), KEYS, "failure_time", "failure")
    ages = maintenance.component_ages(feats.select(*KEYS, "tidx", "label_time"), maint.dropDuplicates(), KEYS,
                                      "label_time", "maint_time", "comp", COMPONENTS).drop("label_time")
    out = (feats.join(errs, [*KEYS, "tidx"], "left").join(labels, [*KEYS, "tidx"], "left")
           .join(ages, [*KEYS, "tidx"], "left")
           .join(machines.select("machine_id", "model", "age"), "machine_id", "left"))
    counts = {f"{e}_count": F.coalesce(F.col(f"{e}_count"), F.lit(0).cast("long")) for e in ERROR_CODES}
    out = out.withColumns(counts).withColumn("failure", F.coalesce("failure", F.lit("none")))
    return out.select(*FEATURE_COLUMNS)


def build_failure_features(spark: SparkSession, data_dir: str, telemetry: DataFrame | None = None) -> DataFrame:
    t = telemetry if telemetry is not None else load_telemetry(spark, data_dir)
    return failure_features(t, read_table(spark, data_dir, "error_log"),
                            read_table(spark, data_dir, "maint_log"),
                            read_table(spark, data_dir, "failure_log"),
                            read_table(spark, data_dir, "machines"))


def write_feature_table(spark: SparkSession, df: DataFrame, name: str = "failure_features") -> str:
    path = new_output_path(spark, name)
    df.withColumn("label_month", F.date_format("label_time", "yyyy-MM")).write.mode("error").partitionBy(
        "label_month").parquet(path)
    return path


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


def failure_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry, error, maintenance, failure and machine logs to the labelled
    3-hourly feature table, written partitioned by label month."""
    path = write_feature_table(spark, build_failure_features(spark, data_dir))
    return read_feature_table(spark, path)


# --- intervals and countdowns ------------------------------------------------------

def observation_bounds(telemetry: DataFrame) -> DataFrame:
    return telemetry.groupBy("machine_id").agg(F.min("reading_time").alias("obs_start"),
                                               F.max("reading_time").alias("obs_end"))


def intervals_for(telemetry: DataFrame, failures: DataFrame) -> DataFrame:
    return maintenance.failure_intervals(observation_bounds(telemetry), failures, KEYS,
                                         "obs_start", "obs_end", "failure_time")


def failure_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between each machine's observation start, its failures and its observation end."""
    return intervals_for(read_table(spark, data_dir, "telemetry"), read_table(spark, data_dir, "failure_log"))


def reading_pairs(telemetry: DataFrame) -> DataFrame:
    """One row per (machine, time) with the winning reading (null values when every copy was
    all-null) and the copy count: the single aggregation that clean readings and
    observation bounds both start from."""
    return maintenance.latest_reading(telemetry, ["machine_id", "reading_time"], "received_at", SENSORS,
                                      valid=maintenance.any_value(SENSORS), keep_empty=True)


def hours_to_failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # Clean readings and observation bounds come from the same per-pair aggregate, so
    # the raw readings are scanned and shuffled once (the exchange is reused).
    pairs = reading_pairs(load_telemetry(spark, data_dir))
    clean = pairs.filter(F.col("received_at").isNotNull()).select(*CLEAN_COLUMNS)
    iv = intervals_for(pairs, read_table(spark, data_dir, "failure_log"))
    out = maintenance.time_to_next_boundary(clean, iv, KEYS, "reading_time")
    return out.select("machine_id", "reading_time", *SENSORS, "hours_to_failure", "censored")


HOURS_TO_FAILURE_SCHEMA = T.StructType([
    T.StructField("machine_id", T.LongType()), T.StructField("reading_time", T.TimestampNTZType()),
    *[T.StructField(s, T.DoubleType()) for s in SENSORS],
    T.StructField("hours_to_failure", T.LongType()), T.StructField("censored", T.BooleanType())])


def hours_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly countdown to each machine's next failure joined to its clean readings,
    written as headered CSV; returns the written rows."""
    path = new_output_path(spark, "hours_to_failure")
    files.write_csv(hours_to_failure_rows(spark, data_dir), path)
    return spark.read.schema(HOURS_TO_FAILURE_SCHEMA).option("header", True).option(
        "timestampNTZFormat", files.TIME_FORMAT).csv(path)


# --- PEWMA ---------------------------------------------------------------------------

def pewma_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """PEWMA mean and variance of each machine's vibration over its clean readings."""
    clean, _ = clean_readings(load_telemetry(spark, data_dir))
    src = clean.select("machine_id", "reading_time", F.col("vibration").alias("value"))
    out = anomaly.pewma(src, KEYS, ["reading_time"], "value")
    return out.select("machine_id", "reading_time", "row_index", "value", "mean", "var", "std")


def pewma_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings strictly outside four standard deviations of the running PEWMA mean."""
    out = anomaly.band_anomalies(pewma_scores(spark, data_dir), z=4.0)
    return out.select("machine_id", "reading_time", "value", "mean", "std", "lower", "upper")


def outlier_filtered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly vibration per machine with PEWMA-flagged readings removed."""
    s = pewma_scores(spark, data_dir).withColumn("__flag", anomaly.band_flag(z=4.0))
    h = F.floor(epoch_seconds("reading_time") / F.lit(3600)) * F.lit(3600)
    g = s.groupBy("machine_id", h.alias("__h")).agg(
        F.avg(F.when(~F.col("__flag"), F.col("value"))).alias("vibration"),
        F.count_if(~F.col("__flag")).alias("n_kept"), F.count_if("__flag").alias("n_dropped"))
    return g.filter(F.col("n_kept") > 0).select(
        "machine_id", from_epoch_seconds("__h").alias("hour_time"), "vibration", "n_kept", "n_dropped")


# --- profile and counts ---------------------------------------------------------------

def sensor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles, max and nulls per sensor."""
    return profile.describe(load_telemetry(spark, data_dir), SENSORS)


def error_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each normalised error type across the fleet, descending, with machines and rank."""
    e = normalized_errors(read_table(spark, data_dir, "error_log"))
    g = e.groupBy("error_id").agg(F.count(F.lit(1)).alias("count"),
                                   F.countDistinct("machine_id").alias("machines"))
    from pyspark.sql import Window
    return g.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("count").desc(), F.col("error_id").asc())).cast("int"))


# --- feature-table derived jobs -------------------------------------------------------------

def split_by_time(df: DataFrame, ts: str, ranges: list) -> DataFrame:
    """Assign ``split`` from ``[(name, start, end), ...]`` (start inclusive, end exclusive;
    None is open); rows in no range are dropped."""
    expr = None
    for name, lo, hi in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond &= F.col(ts) >= ntz_lit(lo)
        if hi is not None:
            cond &= F.col(ts) < ntz_lit(hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("split", expr).filter(F.col("split").isNotNull())


def time_split_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, validation and test time ranges over the feature table with 24-hour gaps."""
    import datetime as dt
    ranges = [("train", None, dt.datetime(2022, 8, 1)),
              ("validation", dt.datetime(2022, 8, 2), dt.datetime(2022, 10, 1)),
              ("test", dt.datetime(2022, 10, 2), None)]
    f = build_failure_features(spark, data_dir)
    return split_by_time(f, "label_time", ranges).select("machine_id", "label_time", "failure", "split")


def oversample(df: DataFrame, label: str, copy: str = "copy") -> DataFrame:
    """Repeat rows of each class ``floor(m / c)`` times (m = largest class count)."""
    from pyspark.sql import Window
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__c"))
    counts = counts.withColumn("__k", F.floor(F.max("__c").over(Window.partitionBy(F.lit(1))) / F.col("__c")))
    j = df.join(counts.select(label, "__k"), label)
    return j.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("__k").cast("int")))).drop("__k")


def minority_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of rare failure classes repeated so each class approaches the largest."""
    f = build_failure_features(spark, data_dir).select("machine_id", "label_time", "failure")
    return oversample(f, "failure").select("machine_id", "label_time", "failure", "copy")


def stand_in_failure_prediction(df: DataFrame) -> DataFrame:
    """compN for the smallest N with errorN_count > 0, else 'none'."""
    pred = F.lit("none")
    for n in range(4, 0, -1):
        pred = F.when(F.col(f"error{n}_count") > 0, F.lit(f"comp{n}")).otherwise(pred)
    return df.withColumn("predicted", pred)


def failure_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class, macro, micro, kappa and baseline metrics of the stand-in predictions."""
    f = stand_in_failure_prediction(build_failure_features(spark, data_dir))
    return class_report(f, "failure", "predicted", FAILURE_CLASSES)


def telemetry_quality_report(spark: SparkSession, data_dir: str, late_hours: float = 1.0) -> DataFrame:
    """Per machine: span, coverage and gaps of its readings, exact repeats, re-sent readings,
    late arrivals and missing sensor values; the numbers behind ingestion monitoring.

    Two aggregation levels: per ``(machine, time)`` pair first (bounded groups:
    the copies of one reading), then per machine, so a machine that sends many
    readings an hour spreads over many groups before its single final row.
    """
    t = load_telemetry(spark, data_dir)
    delay = (F.col("received_at") - F.col("reading_time")).cast("decimal(20,6)").cast("double") / 3600.0
    nulls = sum(F.col(s).isNull().cast("long") for s in SENSORS)
    per_pair = t.groupBy("machine_id", "reading_time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.size(F.collect_set(F.struct(*SENSORS, "received_at"))).alias("distinct_rows"),
        F.size(F.collect_set(F.struct(*SENSORS))).alias("distinct_values"),
        F.count_if(delay > late_hours).alias("late_rows"), F.max(delay).alias("max_delay"),
        F.sum(nulls).alias("missing_values"))
    hour = F.floor(epoch_seconds("reading_time") / F.lit(3600))
    g = per_pair.groupBy("machine_id").agg(
        F.min("reading_time").alias("first_reading"), F.max("reading_time").alias("last_reading"),
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_times"),
        F.sum(F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        F.count_if(F.col("distinct_values") > 1).alias("resent_times"),
        F.sum("late_rows").alias("late_rows"), F.max("max_delay").alias("max_delay_hours"),
        F.sum("missing_values").alias("missing_values"),
        F.countDistinct(hour).alias("hours_covered"), F.min(hour).alias("__h0"), F.max(hour).alias("__h1"))
    span = (F.col("__h1") - F.col("__h0") + 1).cast("long")
    return g.select("machine_id", "first_reading", "last_reading", "rows", "distinct_times", "exact_repeats",
                    "resent_times", "late_rows", "max_delay_hours", "missing_values", "hours_covered",
                    (span - F.col("hours_covered")).alias("missing_hours"))
