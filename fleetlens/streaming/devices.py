"""Streaming device-message jobs: triage with quarantine, shadow state in
update mode, and watchlist alerts to a checkpointed file sink.

Messages are delivered again at times, and may be late by any time.  Every
delivery is written and readers keep one row per message, so no message is lost
and the streams hold no state for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans import devices
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.common import batch_folder, file_stream, run_available


def messages(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, SCHEMAS["device_messages"], files_per_trigger)


def run_triage(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Triage shadow updates; malformed payloads also go to ``out/quarantine``."""
    parsed = devices.parse_shadow(messages(spark, source))

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.dropDuplicates(["msg_id"]).persist()
        df.select(*devices.TRIAGE_COLUMNS).write.mode("overwrite").parquet(batch_folder(out + "/rows", batch_id))
        df.filter(F.col("status") == "malformed").select(
            "msg_id", "device_id", "received_at", "payload", F.lit("payload is not a JSON object").alias("reason")
        ).write.mode("overwrite").parquet(batch_folder(out + "/quarantine", batch_id))
        df.unpersist()

    run_available(parsed.writeStream.foreachBatch(sink), checkpoint)


def read_triage(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out + "/rows").select(*devices.TRIAGE_COLUMNS).dropDuplicates(["msg_id"])


def run_shadow_state(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Latest desired and reported value per device, emitted in update mode each batch.

    Re-delivered messages cannot change a maximum, so no de-duplication state
    is needed; the aggregation state holds two rows per device.
    """
    parsed = devices.parse_shadow(messages(spark, source))
    latest = devices.latest_per_kind(devices.shadow_values(parsed))

    def sink(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(batch_folder(out + "/updates", batch_id))

    run_available(latest.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def read_shadow_state(spark: SparkSession, out: str) -> DataFrame:
    """Current state: the latest update of each (device, kind), read on merge."""
    updates = spark.read.parquet(out + "/updates").select("device_id", "kind", "best")
    latest = updates.groupBy("device_id", "kind").agg(F.max("best").alias("best"))
    return devices.shadow_state(latest)


ALERT_COLUMNS = ["msg_id", "device_id", "detected_at", "label", "term"]


def run_alerts(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Append an alert for every delivery of a watchlist detection to a checkpointed Parquet file sink."""
    hits = devices.watchlist_hits(devices.detections(messages(spark, source)))
    run_available(hits.select(*ALERT_COLUMNS).writeStream.format("parquet").option("path", out)
                  .outputMode("append"), checkpoint)


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert per watchlist detection."""
    return spark.read.parquet(out).select(*ALERT_COLUMNS).dropDuplicates(["msg_id", "term"])
