"""Streaming scoring of drilling runs with a saved anomaly bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans import drilling
from fleetlens.sources.models import Bundle
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming.common import file_stream, run_available

COLUMNS = ["run_id", "started_at", "predicted", "probability"]


def run_scoring(spark: SparkSession, source: str, out: str, checkpoint: str, bundle: Bundle) -> None:
    """Score every arriving run, however late, and append to a checkpointed file sink."""
    model = bundle.model
    runs = file_stream(spark, source, SCHEMAS["drill_runs"]).dropna(subset=drilling.MEASURES)
    scored = drilling.score(model, runs).select(*COLUMNS)
    run_available(scored.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def read_scores(spark: SparkSession, out: str) -> DataFrame:
    """One score per run; a run that arrived again has equal scores."""
    return spark.read.parquet(out).select(*COLUMNS).dropDuplicates(["run_id"])
