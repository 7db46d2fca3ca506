"""Streaming telemetry: upserts into the clean readings table, live window
statistics, and PEWMA with per-machine state.

Event time is ``reading_time``; the watermark trails the largest reading time
seen by 73 hours (readings arrive up to 72 hours late).
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from fleetlens.functions.columns import epoch_lit, epoch_micros
from fleetlens.operators import maintenance
from fleetlens.operators.anomaly import PewmaState
from fleetlens.plans import fleet
from fleetlens.session import settings, ship_package
from fleetlens.sources.tables import SCHEMAS, SENSORS, nan_to_null
from fleetlens.streaming.common import batch_folder, event_time, file_stream, run_available, wall_time

KEYS = ["machine_id", "reading_time"]
LATENESS = "73 hours"


def readings(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    return nan_to_null(file_stream(spark, source, SCHEMAS["telemetry"], files_per_trigger), SENSORS)


# --- upsert into the clean table ----------------------------------------------------

def _order_struct():
    order = [F.col("received_at").alias("__r")]
    for i, v in enumerate(SENSORS):
        order += [F.col(v).isNotNull().alias(f"__nn{i}"), (-F.col(v)).alias(f"__neg{i}")]
    return F.struct(*order, *[F.col(v).alias(v) for v in SENSORS], F.col("received_at").alias("received_at"))


def append_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Add one micro-batch to the clean table: its winning reading and row count per machine and time.

    Every batch has a folder of its own and nothing else is touched, so a stop at any point loses
    nothing and a replayed batch replaces itself.  Only valid rows can win, but every row counts; a
    key seen only in invalid rows keeps a null winner until a valid row arrives.
    """
    _good, bad = maintenance.split_all_null(batch, SENSORS)
    bad.write.mode("overwrite").parquet(batch_folder(out + "/quarantine", batch_id))
    best = F.max(F.when(maintenance.any_value(SENSORS), _order_struct()))
    fresh = batch.groupBy(*KEYS).agg(best.alias("best"), F.count(F.lit(1)).alias("n_copies"))
    fresh.write.mode("overwrite").parquet(batch_folder(out + "/clean", batch_id))


def run_ingest(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    run_available(readings(spark, source).writeStream.foreachBatch(lambda df, batch_id: append_batch(df, batch_id, out)), checkpoint)


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    """The clean table: of all batches' readings of a machine and time the latest received, then that with the smallest values."""
    merged = spark.read.parquet(out + "/clean").groupBy(*KEYS).agg(F.max("best").alias("best"), F.sum("n_copies").alias("n_copies"))
    return merged.filter("best is not null").select(*KEYS, *[f"best.{c}" for c in [*SENSORS, "received_at"]], "n_copies").select(
        *fleet.CLEAN_COLUMNS)


# --- live window statistics ----------------------------------------------------------------

def window_stats(df: DataFrame, width_hours: int, slide_hours: int | None = None) -> DataFrame:
    """Per machine and window: row count, mean and sample std of each sensor (stream or batch)."""
    w = F.window("__event_time", f"{width_hours} hours", f"{slide_hours or width_hours} hours")
    aggs = [F.count(F.lit(1)).alias("n")]
    for s in SENSORS:
        aggs += [F.avg(s).alias(f"{s}_mean"), F.stddev_samp(s).alias(f"{s}_std")]
    g = df.groupBy("machine_id", w.alias("w")).agg(*aggs)
    return g.select("machine_id", F.lit(width_hours).cast("int").alias("width_hours"),
                    wall_time("w.start").alias("window_start"), wall_time("w.end").alias("window_end"), "n",
                    *[c for s in SENSORS for c in (f"{s}_mean", f"{s}_std")])


def run_window_stats(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Tumbling 3-hour and sliding 24-hour (every 3 hours) windows, appended once closed."""
    base = event_time(readings(spark, source), "reading_time").withWatermark("__event_time", LATENESS)
    base = base.dropDuplicates(["machine_id", "reading_time", *SENSORS, "received_at", "__event_time"])
    for width, slide in ((3, 3), (24, 3)):
        stats = window_stats(base, width, slide)
        run_available(stats.writeStream.format("parquet").option("path", f"{out}/width={width}")
                      .outputMode("append"), f"{checkpoint}/width={width}")


def read_window_stats(spark: SparkSession, out: str) -> DataFrame:
    cols = ["machine_id", "width_hours", "window_start", "window_end", "n"] + [
        c for s in SENSORS for c in (f"{s}_mean", f"{s}_std")]
    return spark.read.option("basePath", out).parquet(f"{out}/width=3", f"{out}/width=24").select(*cols)


# --- PEWMA with per-machine state ------------------------------------------------------------

DAY = 86_400_000_000
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
SCORES = "machine_id long, at long, value double, mean double, std double, flag boolean"
WAITING = "readings array<struct<at:long,received:long,volt:double,rotate:double,pressure:double,vibration:double>>"


def _rank(reading: tuple) -> tuple:
    """The smallest wins among readings of one time: latest received, then smallest values, nulls last."""
    return (-reading[1], *[(v is None, v or 0.0) for v in reading[2:]])


class PewmaProcessor(StatefulProcessor):
    """PEWMA of each machine's vibration as readings arrive.

    Readings wait in the machine's state, one entry for each day, so a batch writes only the days
    that it touches.  A timer at the earliest one goes off once the watermark has passed it, and
    all readings that the watermark has passed then go into the running mean and variance in order
    of time.
    """

    def __init__(self, warmup: int = 20, alpha: float = 0.99, beta: float = 0.5, z: float = 4.0):
        self.settings, self.z = (warmup, alpha, beta), z

    def init(self, handle) -> None:
        self.handle = handle
        self.series = handle.getValueState("series", "n long, mean double, var double")
        self.waiting = handle.getMapState("waiting", "day long", WAITING)

    def wake_at(self, earliest: int) -> None:
        self.handle.registerTimer(earliest // 1000 + 1)

    def handleInputRows(self, key, rows, timerValues):
        days: dict[int, list] = {}
        for pdf in rows:
            pdf = pdf[["at", "received", *SENSORS]].dropna(subset=SENSORS, how="all")
            for at, received, *values in pdf.itertuples(index=False, name=None):
                days.setdefault(at // DAY, []).append((at, received, *[None if math.isnan(v) else float(v) for v in values]))
        for day, fresh in days.items():
            known = self.waiting.getValue((day,))
            best: dict[int, tuple] = {}
            for reading in [*([tuple(r) for r in known[0]] if known else []), *fresh]:
                at = reading[0]
                best[at] = min(best.get(at, reading), reading, key=_rank)
            self.waiting.updateValue((day,), ([best[at] for at in sorted(best)],))
        if days:
            self.wake_at(min(reading[0] for reading in days[min(days)]))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        state = PewmaState(*self.series.get()) if self.series.exists() else PewmaState()
        out = []
        for day, readings_of_day in sorted((day, list(found)) for (day,), (found,) in self.waiting.iterator()):
            later = [r for r in readings_of_day if r[0] >= passed]
            for at, *_, value in readings_of_day[:len(readings_of_day) - len(later)]:
                if value is None:
                    continue
                state.update(value, *self.settings)
                std = math.sqrt(state.var)
                out.append((int(key[0]), at, value, state.mean, std, abs(value - state.mean) > self.z * std))
            if not later:
                self.waiting.removeKey((day,))
                continue
            if len(later) < len(readings_of_day):
                self.waiting.updateValue((day,), ([tuple(r) for r in later],))
            self.wake_at(later[0][0])
            break
        if out:
            self.series.update((state.n, state.mean, state.var))
            yield pd.DataFrame(out, columns=["machine_id", "at", "value", "mean", "std", "flag"])


def run_pewma(spark: SparkSession, source: str, out: str, checkpoint: str) -> None:
    """Append scores once the watermark has passed them, and how many rows of this run came too late for that."""
    ship_package(spark)
    base = event_time(readings(spark, source), "reading_time").withWatermark("__event_time", LATENESS)
    rows = base.select("machine_id", "__event_time", epoch_micros("reading_time").alias("at"), epoch_micros("received_at").alias("received"), *SENSORS)
    scored = rows.groupBy("machine_id").transformWithStateInPandas(PewmaProcessor(), SCORES, "append", "EventTime")
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": ROCKS_DB, "spark.sql.streaming.numRecentProgressUpdates": "1000000"}):
        query = run_available(scored.writeStream.format("parquet").option("path", out + "/scores").outputMode("append"), checkpoint)
    late = sum(operator.numRowsDroppedByWatermark for progress in query.recentProgress for operator in progress.stateOperators)
    spark.createDataFrame([(str(query.runId), late)], "run string, dropped long").coalesce(1).write.mode("append").parquet(out + "/late")


def read_pewma(spark: SparkSession, out: str) -> DataFrame:
    time = F.timestamp_add("MICROSECOND", F.col("at"), epoch_lit())
    return spark.read.parquet(out + "/scores").select("machine_id", time.alias("reading_time"), "value", "mean", "std", "flag")


def dropped_late(spark: SparkSession, out: str) -> int:
    """Readings of all runs that arrived behind the watermark."""
    return int(spark.read.parquet(out + "/late").agg(F.sum("dropped")).first()[0] or 0)
