"""Model bundles that other applications can find.

A bundle is a folder of its own below the model folder, with the fitted pipeline, small tables
saved with it, and a manifest: the features in order, the levels of text columns, and a
fingerprint of the training rows.  The manifest is written last, so a bundle without one is
unfinished and is passed over.  Bundles are never changed or deleted.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.relational import q
from fleetlens.session import ensure_checkpoint_dir


def model_folder(spark: SparkSession) -> str:
    """Where bundles lie: ``fleetlens.model.dir``, else ``fleetlens.output.dir``, else the shared
    checkpoint folder as configured, which outlives an application.

    Only a local session without any of these uses its own temporary folder.
    """
    for setting in ("fleetlens.model.dir", "fleetlens.output.dir", "spark.checkpoint.dir"):
        folder = spark.conf.get(setting, None)
        if folder:
            return f"{folder.rstrip('/')}/fleetlens-models"
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set fleetlens.model.dir to a lasting folder that all machines share")
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/fleetlens-models"


def fingerprint(df: DataFrame) -> dict:
    """What tells these rows from others, whatever their order.

    Whole numbers, text and times are hashed exactly.  Fractions, which may differ in their last
    digits from run to run, are summed up per column.
    """
    wide = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    exact = [F.col(q(c)) for c in sorted(set(df.columns) - set(wide))]
    known = {c: F.when(~F.isnan(q(c)), F.col(q(c)).cast("double")) for c in sorted(wide)}
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.xxhash64(F.lit(0), *exact).cast("decimal(38,0)")).alias("hash"),
                 *[fn(x).alias(f"{name}{i}") for i, x in enumerate(known.values())
                   for name, fn in (("count", F.count), ("sum", F.sum), ("size", lambda v: F.sum(F.abs(v))))]).first()
    return {"rows": row.rows, "hash": str(row.hash), "columns": sorted(df.columns),
            "sums": {c: [row[f"count{i}"], row[f"sum{i}"], row[f"size{i}"]] for i, c in enumerate(known)}}


def same_rows(a: dict, b: dict) -> bool:
    """Whether two fingerprints are of the same rows; sums may differ by a billionth of the values' size."""
    if any(a[k] != b[k] for k in ("rows", "hash", "columns")):
        return False
    return all(n == m and (n == 0 or math.isclose(x, y, rel_tol=0, abs_tol=1e-9 * max(s, t)) or x == y)
               for (n, x, s), (m, y, t) in ((a["sums"][c], b["sums"][c]) for c in a["sums"]))


@dataclass(frozen=True)
class Bundle:
    """A saved model: ``features`` in the order of the model's vector and ``levels`` of text columns."""

    spark: SparkSession
    path: str
    features: list
    levels: dict
    rows: dict

    @property
    def model(self) -> PipelineModel:
        return PipelineModel.load(self.path + "/model")

    def table(self, name: str) -> DataFrame:
        """A table that was saved with the model."""
        return self.spark.read.parquet(f"{self.path}/{name}")


def save_bundle(name: str, model: PipelineModel, training: DataFrame, features: list, tables: dict | None = None) -> Bundle:
    """Save a model fitted on ``training``, with small ``tables`` that belong to it."""
    spark = training.sparkSession
    at = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{model_folder(spark)}/{name}/{at}-{uuid.uuid4().hex[:8]}"
    model.write().save(path + "/model")
    for table, df in (tables or {}).items():
        df.write.mode("error").parquet(f"{path}/{table}")
    levels = {s.getInputCol(): list(s.labels) for s in model.stages if isinstance(s, StringIndexerModel) and s.isSet("inputCol")}
    manifest = {"features": features, "levels": levels, "rows": fingerprint(training)}
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("error").text(path + "/manifest")
    return Bundle(spark, path, **manifest)


def find_bundle(spark: SparkSession, name: str, training: DataFrame | None = None) -> Bundle | None:
    """The newest bundle of this name, whichever application saved it; None if there is none.

    With ``training`` only a bundle fitted on just these rows counts, so changed data is noticed.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{model_folder(spark)}/{name}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((str(s.getPath().toString()) for s in files.listStatus(folder)), reverse=True) if files.exists(folder) else []
    wanted = fingerprint(training) if training is not None and found else None
    for path in found:
        if not files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/manifest")):
            continue
        manifest = spark.read.text(path + "/manifest").first()
        bundle = manifest and Bundle(spark, path, **json.loads(manifest[0]))
        if bundle and (wanted is None or same_rows(bundle.rows, wanted)):
            return bundle
    return None
