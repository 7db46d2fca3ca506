"""Reliability jobs over the machine-fleet logs: runs of anomalous readings, how well error codes
warn of failures, component survival, a daily record per machine, and joint drift of the sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import add_hours, elapsed, ntz_lit
from fleetlens.operators import anomaly
from fleetlens.operators.asof import asof_backward
from fleetlens.plans import fleet
from fleetlens.session import materialize
from fleetlens.sources.tables import SENSORS, read_table


def fleet_pewma_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive readings outside the PEWMA band, with their largest deviation.

    One reading within the band ends a run; a gap in time does not.
    """
    flagged = fleet.pewma_scores(spark, data_dir).filter(anomaly.band_flag(z=4.0))
    # Positions that follow each other keep the same distance to their rank among flagged rows.
    rank = F.row_number().over(Window.partitionBy("machine_id").orderBy("row_index"))
    deviation = F.col("value") - F.col("mean")
    peak = F.struct(F.abs(deviation), -F.col("row_index"), F.col("reading_time").alias("at"), deviation.alias("by"))
    runs = flagged.withColumn("run", F.col("row_index") - rank).groupBy("machine_id", "run").agg(
        F.min("reading_time").alias("start_time"), F.max("reading_time").alias("end_time"),
        F.count("*").alias("n_readings"), F.max(peak).alias("peak"))
    return runs.select("machine_id", "start_time", "end_time", "n_readings", F.col("peak.at").alias("peak_time"),
                       F.col("peak.by").alias("peak_deviation"))


def error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors with normalised codes; rows that are then equal count once."""
    return fleet.normalized_errors(read_table(spark, data_dir, "error_log")).dropDuplicates()


def error_warning_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and lead time of each error code as a warning of each component's failure within 24 hours."""
    errors = error_log(spark, data_dir)
    failures = read_table(spark, data_dir, "failure_log").select(
        "machine_id", "failure_time", F.col("failure").alias("component")).distinct()
    # A failure within 24 hours falls on the error's day or the next, so days are a join key.
    day = F.to_date("error_time")
    near = errors.withColumn("day", F.explode(F.array(day, F.date_add(day, 1)))).join(
        failures.withColumn("day", F.to_date("failure_time")), ["machine_id", "day"]).filter(
        (F.col("failure_time") >= F.col("error_time")) & (F.col("failure_time") < add_hours("error_time", 24)))
    pair = ["error_id", "component"]
    followed = near.groupBy("machine_id", "error_time", *pair).agg(
        F.min(elapsed("error_time", "failure_time")).alias("lead")).groupBy(*pair).agg(
        F.count("*").alias("n_followed"), F.avg("lead").alias("mean_lead_hours"))
    warned = near.select("machine_id", "failure_time", *pair).distinct().groupBy(*pair).agg(F.count("*").alias("n_warned"))
    # One row per code meets one row per component: the result has exactly these pairs.
    pairs = errors.groupBy("error_id").agg(F.count("*").alias("n_errors")).crossJoin(
        failures.groupBy("component").agg(F.count("*").alias("n_failures")))
    out = pairs.join(followed, pair, "left").join(warned, pair, "left").na.fill(0, ["n_followed", "n_warned"])
    return out.select(*pair, "n_errors", "n_followed", (F.col("n_followed") / F.col("n_errors")).alias("precision"),
                      "n_failures", "n_warned", (F.col("n_warned") / F.col("n_failures")).alias("recall"), "mean_lead_hours")


def component_lives(maint: DataFrame, failures: DataFrame) -> DataFrame:
    """``machine_id, component, installed_at, age_days, failed, running`` for each installed component, up to its replacement or the end of the logs.

    A replacement within 24 hours of a failure is that failure's repair and no installation of its own.
    """
    key = ["machine_id", "component"]
    failed = failures.select("machine_id", F.col("failure").alias("component"), F.col("failure_time").alias("at")).distinct()
    replaced = maint.select("machine_id", F.col("comp").alias("component"), F.col("maint_time").alias("at")).distinct()
    end = failed.select("at").union(replaced.select("at")).agg(F.max("at")).first()[0]
    m, f = replaced.alias("m"), failed.alias("f")
    planned = m.join(f, (F.col("m.machine_id") == F.col("f.machine_id")) & (F.col("m.component") == F.col("f.component"))
                     & F.col("f.at").between(add_hours("m.at", -24), add_hours("m.at", 24)), "left_anti")
    installed = failed.withColumn("failed", F.lit(True)).unionByName(planned.withColumn("failed", F.lit(False)))
    following = Window.partitionBy(*key).orderBy("at")
    until = F.coalesce(F.lead("at").over(following), ntz_lit(end).cast("timestamp_ntz"))
    return installed.select(*key, F.col("at").alias("installed_at"), elapsed("at", until, "days", truncate=True).alias("age_days"),
                            F.coalesce(F.lead("failed").over(following), F.lit(False)).alias("failed"),
                            F.lead("at").over(following).isNull().alias("running"))


def survival_by_age(lives: DataFrame) -> DataFrame:
    """Kaplan-Meier share of each component type still working, at each age at which one failed."""
    ages = lives.groupBy("component", "age_days").agg(F.count("*").alias("lives"), F.count_if("failed").alias("failures"))
    by_age = Window.partitionBy("component").orderBy("age_days")
    at_risk = ages.withColumn("at_risk", F.sum("lives").over(by_age.rowsBetween(0, Window.unboundedFollowing)))
    survival = F.product(1 - F.col("failures") / F.col("at_risk")).over(by_age)
    return at_risk.filter("failures > 0").select("component", "age_days", "at_risk", "failures", survival.alias("survival"))


def component_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier share of each component type still working by days since installation."""
    return survival_by_age(component_lives(read_table(spark, data_dir, "maint_log"), read_table(spark, data_dir, "failure_log")))


def component_failure_risk(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Chance that each component now installed fails within the next ``days``, given its age."""
    lives = materialize(component_lives(read_table(spark, data_dir, "maint_log"), read_table(spark, data_dir, "failure_log")))
    curve = survival_by_age(lives).select("component", F.col("age_days").alias("listed"), "survival")
    out = lives.filter("running").withColumn("later", F.col("age_days") + days)
    for age, prefix in (("age_days", "now_"), ("later", "then_")):
        out = asof_backward(out, curve, ["component"], age, "listed", ["survival"], prefix=prefix, stretch=365)
    still = F.coalesce("then_survival", F.lit(1.0)) / F.coalesce("now_survival", F.lit(1.0))
    return out.select("machine_id", "component", "installed_at", "age_days",
                      F.when(F.col("now_survival") == 0, 0.0).otherwise(1 - still).alias("risk_30d"))


def fleet_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time between failures per machine model and component; a null stands for all of them.

    Components of a machine that fail at one time are one failure in the totals over components.
    """
    observed = read_table(spark, data_dir, "telemetry").groupBy("machine_id").agg(
        F.min("reading_time").alias("start"), F.max("reading_time").alias("end"))
    fleet_machines = observed.join(read_table(spark, data_dir, "machines").select("machine_id", "model"), "machine_id")
    fleet_machines = materialize(fleet_machines.withColumn("hours", elapsed("start", "end")))
    failed = materialize(read_table(spark, data_dir, "failure_log").distinct().join(fleet_machines, "machine_id").filter(
        "failure_time > start and failure_time < end").select("machine_id", "failure_time", "model", F.col("failure").alias("component")))
    sizes = fleet_machines.cube("model").agg(F.count("*").alias("machines"), F.sum("hours").alias("observed_hours"))
    components = failed.cube("component").agg(F.count("*")).select("component").union(
        spark.createDataFrame([(None,)], "component string")).distinct()
    counts = failed.cube("model", "component").agg(F.count_distinct("machine_id", "failure_time").alias("failures"))
    # One row per model meets one row per component: the result has exactly these pairs.
    pairs, c = sizes.crossJoin(components).alias("p"), counts.alias("c")
    out = pairs.join(c, F.col("p.model").eqNullSafe(F.col("c.model")) & F.col("p.component").eqNullSafe(F.col("c.component")), "left")
    failures = F.coalesce("failures", F.lit(0).cast("long"))
    return out.select("p.model", "p.component", "machines", "observed_hours", failures.alias("failures"),
                      F.try_divide("observed_hours", failures).alias("mtbf_hours"))


def machine_daily_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per machine and day with any reading, error, replacement or failure.

    Each log is aggregated to days before it is joined, so records never multiply each other.
    """
    def daily(df: DataFrame, at: str, *aggregates) -> DataFrame:
        return df.groupBy("machine_id", F.to_date(at).alias("day")).agg(*aggregates)

    clean, _ = fleet.clean_readings(fleet.load_telemetry(spark, data_dir))
    days = daily(clean, "reading_time", F.count("*").alias("n_readings"), *[F.avg(s).alias(s) for s in SENSORS])
    for part in (daily(error_log(spark, data_dir), "error_time", F.count("*").alias("n_errors")),
                 daily(read_table(spark, data_dir, "maint_log"), "maint_time", F.sort_array(F.collect_set("comp")).alias("replaced")),
                 daily(read_table(spark, data_dir, "failure_log"), "failure_time", F.sort_array(F.collect_set("failure")).alias("failed"))):
        days = days.join(part, ["machine_id", "day"], "full")
    none = F.array().cast("array<string>")
    machines = read_table(spark, data_dir, "machines").select("machine_id", "model", "age")
    return days.na.fill(0, ["n_readings", "n_errors"]).join(machines, "machine_id", "left").select(
        "machine_id", "day", "n_readings", *SENSORS, "n_errors", F.coalesce("replaced", none).alias("replaced"),
        F.coalesce("failed", none).alias("failed"), "model", "age")


def multivariate_sensor_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings at which a machine's four sensors have drifted together further than chance allows."""
    clean, _ = fleet.clean_readings(fleet.load_telemetry(spark, data_dir))
    month = F.trunc(F.to_date("reading_time"), "month")
    return anomaly.joint_drift(clean, "machine_id", "reading_time", SENSORS, stretch=month)
