"""Roadside-device jobs over landed device messages: shadow-update triage,
latest desired and reported light state per device, camera detections
matched against a watchlist, and detections tagged with the latest GPS fix.

The parsing functions work on batch and streaming DataFrames alike; the
streaming jobs in ``fleetlens.streaming.devices`` reuse them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.asof import asof_backward
from fleetlens.operators.relational import match_terms
from fleetlens.sources.tables import read_table

# Watchlist terms, in priority order (first match wins).
WATCHLIST = ["truck", "van", "fire engine"]

_LIGHT = T.StructType([T.StructField("light", T.StringType())])
SHADOW_PAYLOAD = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("code", T.LongType()),
    T.StructField("state", T.StructType([
        T.StructField("light", T.StringType()), T.StructField("desired", _LIGHT),
        T.StructField("reported", _LIGHT)]))])
DETECT_PAYLOAD = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("time", T.StringType())])
GPS_PAYLOAD = T.StructType([
    T.StructField("class", T.StringType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()), T.StructField("time", T.StringType())])


def is_json_object(col: str = "payload"):
    """True when the whole text is one JSON object.

    The parser stops after the first value, so the text is also parsed inside an array and before
    another key: text after the object breaks one or the other.
    """
    text = F.col(col)
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    ends = F.get_json_object(F.concat(F.lit('{"object":'), text, F.lit(',"after":1}')), "$.after").isNotNull()
    return F.json_object_keys(text).isNotNull() & alone & ends


def iso_time(col):
    """ISO-8601 UTC text (``...Z``) to ``timestamp_ntz``; null when it does not parse."""
    text = F.regexp_replace(F.regexp_replace(col, "Z$", ""), "T", " ")
    return text.try_cast("timestamp_ntz")


def parse_shadow(messages: DataFrame) -> DataFrame:
    """Shadow-update messages with status, version, code, desired/delta light and reported light."""
    m = messages.filter(F.col("topic").startswith("shadow/update/"))
    ok = is_json_object()
    p = F.from_json("payload", SHADOW_PAYLOAD)
    status = F.when(ok, F.element_at(F.split("topic", "/"), -1)).otherwise(F.lit("malformed"))
    m = m.withColumns({"__ok": ok, "__p": p}).withColumn("status", status)
    light = (F.when(F.col("status") == "delta", F.col("__p.state.light"))
             .when(F.col("status") == "accepted", F.col("__p.state.desired.light")))
    return m.select(
        "msg_id", "device_id", "received_at", "status",
        F.when(F.col("__ok"), F.col("__p.version")).alias("version"),
        F.when(F.col("__ok"), F.col("__p.code")).alias("code"),
        F.when(F.col("__ok"), light).alias("light"),
        F.when(F.col("__ok") & (F.col("status") == "accepted"), F.col("__p.state.reported.light")).alias("reported"),
        "payload")


TRIAGE_COLUMNS = ["msg_id", "device_id", "received_at", "status", "version", "code", "light"]


def triage(messages: DataFrame) -> DataFrame:
    return parse_shadow(messages).select(*TRIAGE_COLUMNS)


def device_message_triage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triage over the landed table (the streaming job gives the same final rows)."""
    return triage(read_table(spark, data_dir, "device_messages").dropDuplicates(["msg_id"]))


def shadow_values(parsed: DataFrame) -> DataFrame:
    """One row per (device, kind, value) candidate: desired from delta and accepted, reported from accepted."""
    d = parsed.filter(F.col("status").isin("delta", "accepted")).select(
        "device_id", "version", "received_at", "msg_id", F.lit("desired").alias("kind"), F.col("light").alias("value"))
    r = parsed.filter(F.col("status") == "accepted").select(
        "device_id", "version", "received_at", "msg_id", F.lit("reported").alias("kind"), F.col("reported").alias("value"))
    return d.unionByName(r).filter(F.col("version").isNotNull() & F.col("value").isNotNull())


def latest_per_kind(values: DataFrame) -> DataFrame:
    """Latest value per (device, kind): largest version, then later received, then larger msg_id."""
    return values.groupBy("device_id", "kind").agg(
        F.max(F.struct("version", "received_at", "msg_id", "value")).alias("best"))


def shadow_state(latest: DataFrame) -> DataFrame:
    """Desired and reported state side by side with an in-sync flag."""
    g = latest.groupBy("device_id").agg(
        F.max(F.when(F.col("kind") == "desired", F.col("best"))).alias("d"),
        F.max(F.when(F.col("kind") == "reported", F.col("best"))).alias("r"))
    insync = F.when(F.col("d.value").isNotNull() & F.col("r.value").isNotNull(), F.col("d.value") == F.col("r.value"))
    return g.select("device_id", F.col("d.value").alias("desired"), F.col("d.version").alias("desired_version"),
                    F.col("r.value").alias("reported"), F.col("r.version").alias("reported_version"),
                    insync.alias("in_sync"))


def device_shadow_state_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = parse_shadow(read_table(spark, data_dir, "device_messages").dropDuplicates(["msg_id"]))
    return shadow_state(latest_per_kind(shadow_values(parsed)))


def detections(messages: DataFrame) -> DataFrame:
    """Camera detections with label, score and time present; detected_at from the ISO time."""
    d = messages.filter((F.col("topic") == "detect") & is_json_object()).withColumn(
        "__p", F.from_json("payload", DETECT_PAYLOAD))
    d = d.filter(F.col("__p.label").isNotNull() & F.col("__p.score").isNotNull() & F.col("__p.time").isNotNull())
    return d.select("msg_id", "device_id", iso_time(F.col("__p.time")).alias("detected_at"),
                    F.col("__p.label").alias("label"), F.col("__p.score").alias("score"))


def watchlist_hits(dets: DataFrame, terms: list = WATCHLIST) -> DataFrame:
    """Detections whose label contains a term (case-sensitive), with the first matching term."""
    return dets.withColumn("term", match_terms("label", terms)).filter(F.col("term").isNotNull())


def watchlist_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Camera detections whose class name contains any watchlist term."""
    msgs = read_table(spark, data_dir, "device_messages").dropDuplicates(["msg_id"])
    return watchlist_hits(detections(msgs)).select("msg_id", "device_id", "detected_at", "label", "score", "term")


def position_fixes(messages: DataFrame) -> DataFrame:
    """GPS position reports of class TPV with a latitude and longitude."""
    g = messages.filter((F.col("topic") == "gps") & is_json_object()).withColumn("__p", F.from_json("payload", GPS_PAYLOAD))
    g = g.filter((F.col("__p.class") == "TPV") & F.col("__p.lat").isNotNull() & F.col("__p.lon").isNotNull())
    return g.select("msg_id", "device_id", iso_time(F.col("__p.time")).alias("fix_time"),
                    F.col("__p.lat").alias("lat"), F.col("__p.lon").alias("lon")).filter(F.col("fix_time").isNotNull())


def geotagged_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection tagged with its device's latest position fix at or before it."""
    msgs = read_table(spark, data_dir, "device_messages").dropDuplicates(["msg_id"])
    dets = detections(msgs)
    fixes = position_fixes(msgs).withColumnRenamed("msg_id", "fix_msg_id")
    out = asof_backward(dets, fixes, ["device_id"], "detected_at", "fix_time", ["lat", "lon"],
                        inclusive=True, right_order=["fix_msg_id"])
    return out.select("msg_id", "device_id", "detected_at", "label", "score", "lat", "lon", "fix_time")


def light_command_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether and how fast a device reported the light that each command asked for.

    A report answers the command with the largest version below its own; a report that shares a
    command's version answers none.
    """
    parsed = parse_shadow(read_table(spark, data_dir, "device_messages").dropDuplicates(["msg_id"])).filter(
        "version is not null").withColumn("sent", F.get_json_object("payload", "$.timestamp").try_cast("long"))
    is_command = (F.col("status") == "delta") & F.col("light").isNotNull()
    is_report = (F.col("status") == "accepted") & F.col("reported").isNotNull()
    version = F.when(is_command, F.col("version"))
    device = Window.partitionBy("device_id")
    up_to_here = device.orderBy("version").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = parsed.filter(is_command | is_report).withColumns({
        "command": F.max(version).over(up_to_here), "newest": F.max(version).over(device)})
    answers = rows.filter(is_report & (F.col("command") < F.col("version"))).groupBy(
        "device_id", F.col("command").alias("version"), F.col("reported").alias("light")).agg(
        F.min(F.struct("version", "msg_id", "sent")).alias("answer"))
    outcome = (F.when(F.col("answer").isNotNull(), "confirmed").when(F.col("newest") > F.col("version"), "replaced")
               .otherwise("waiting"))
    return rows.filter(is_command).join(answers, ["device_id", "version", "light"], "left").select(
        "msg_id", "device_id", "version", "light", outcome.alias("outcome"), F.col("answer.version").alias("answer_version"),
        (F.col("answer.sent") - F.col("sent")).alias("seconds"))
