"""Shared streaming helpers: file sources, idempotent per-batch sinks, runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import epoch_lit, epoch_micros


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing under ``path`` (any depth); a micro-batch takes all that have landed, or the oldest few.

    Files written by one job hold rows of the same time.  Taken one by one, the first would move the
    watermark past rows of the others.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id:010d}"


def run_available(writer, checkpoint: str):
    """Start with ``availableNow`` (process everything landed, then stop) and wait."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def event_time(df: DataFrame, ts: str, name: str = "__event_time") -> DataFrame:
    """Add a zoned copy of a ``timestamp_ntz`` column, which watermarks and windows need.

    It is the instant at which clocks in UTC show this time, whatever the session's zone, so
    windows of whole hours begin on whole hours.
    """
    return df.withColumn(name, F.timestamp_micros(epoch_micros(ts)))


def wall_time(col: str) -> Column:
    """The ``timestamp_ntz`` that an :func:`event_time` stands for."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch_lit())
