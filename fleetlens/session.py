"""Session and workspace helpers.

Jobs that write tables (clean readings, feature tables, exports) write below a
workspace folder.  The workspace is the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) unless ``fleetlens.output.dir`` is set.  On a local
master with neither set, a fresh temporary folder is used so tests can run.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_spark(app: str = "fleetlens", master: str | None = None, partitions: int = 8) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    The session time zone is pinned to UTC and adaptive query execution is on
    so that shuffle partitions coalesce and skewed joins are split at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a temporary one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a shared folder is required on a cluster"
        )
    folder = tempfile.mkdtemp(prefix="fleetlens-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_dir(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    configured = spark.conf.get("fleetlens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one job's output."""
    return f"{work_dir(spark)}/fleetlens/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open the folder directly."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``fleetlens`` importable in executor Python workers (once per application).

    Operators that run Python on executors (``mapInArrow``, ``applyInPandas``)
    call this; it zips the installed package and adds it with ``addPyFile``.
    """
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    # The archive is built on the driver; Spark distributes it to every executor.
    folder = tempfile.mkdtemp(prefix="fleetlens-py-")
    archive = os.path.join(folder, "fleetlens.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used before iterative work (model fitting, repeated passes) and to cut long
    plans: later passes read stored columns (with pruning) instead of
    recomputing the lineage, and a lost executor does not force a recomputation
    from the raw tables.  Unlike ``DataFrame.checkpoint`` the rows are computed
    only once.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/fleetlens-tables/{uuid.uuid4().hex}"
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


@contextmanager
def settings(spark: SparkSession, values: dict):
    """Session settings for the work inside the block."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def lean_planning(spark: SparkSession):
    """A block in which the optimizer does not propagate constraints.

    Constraint propagation only infers extra filters; on wide plans with many
    window columns, joins and unions it can take longer than the job itself,
    and adaptive execution repeats it at every stage.  Jobs that build such
    plans run them inside this block and materialize the result before
    leaving, so the setting only affects their own planning.
    """
    return settings(spark, {"spark.sql.constraintPropagation.enabled": "false"})


def write_report(df, name: str) -> str:
    """Write a small metrics table for a job beside its outputs; returns the folder."""
    path = new_output_path(df.sparkSession, name)
    df.coalesce(1).write.mode("error").json(path)
    return path
