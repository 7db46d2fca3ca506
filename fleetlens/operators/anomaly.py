"""Contextual anomaly detection: probabilistic exponentially weighted moving
average (PEWMA) and band tests.

PEWMA is a non-linear recurrence, so it is parallel across series only.  The
rows are hash-partitioned by key and sorted within partitions; one
``mapInArrow`` pass streams Arrow batches through a small Python loop that
carries ``(count, mean, var)`` from batch to batch.  No series ever has to fit
in memory and no group is collected.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


class PewmaState:
    """State of one series: rows seen, mean and variance after the last update."""

    __slots__ = ("n", "mean", "var")

    def __init__(self, n: int = 0, mean: float = 0.0, var: float = 0.0):
        self.n, self.mean, self.var = n, mean, var

    def update(self, x: float, warmup: int, alpha: float, beta: float) -> None:
        """Fold one reading into the state (the state after the row's own update)."""
        if self.n == 0:
            self.mean, self.var = x, 0.0
        else:
            t = self.n - 1
            d = x - self.mean
            if self.var > 0.0:
                z = d / math.sqrt(self.var)
                p = _INV_SQRT_2PI * math.exp(-0.5 * z * z)
            else:
                p = 0.0
            a = 1.0 - 1.0 / (t + 1) if t <= warmup else alpha * (1.0 - beta * p)
            self.mean = self.mean + (1.0 - a) * d
            self.var = a * (self.var + (1.0 - a) * d * d)
        self.n += 1


def pewma_arrow_step(keys: list, value: str, warmup: int, alpha: float, beta: float):
    """Build the per-partition function for ``mapInArrow`` (rows sorted by key, order)."""

    def run(batches):
        current = None
        state = PewmaState()
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            key_arrays = [batch.column(batch.schema.get_field_index(k)).to_pylist() for k in keys]
            xs = batch.column(batch.schema.get_field_index(value)).to_numpy(zero_copy_only=False)
            idx = np.empty(n, dtype=np.int64)
            means = np.empty(n, dtype=np.float64)
            variances = np.empty(n, dtype=np.float64)
            for i in range(n):
                k = tuple(a[i] for a in key_arrays)
                if k != current:
                    current, state = k, PewmaState()
                idx[i] = state.n
                state.update(float(xs[i]), warmup, alpha, beta)
                means[i] = state.mean
                variances[i] = state.var
            cols = {name: batch.column(batch.schema.get_field_index(name)) for name in batch.schema.names}
            cols["row_index"] = pa.array(idx)
            cols["mean"] = pa.array(means)
            cols["var"] = pa.array(variances)
            cols["std"] = pa.array(np.sqrt(variances))
            yield pa.RecordBatch.from_pydict(cols)

    return run


def pewma(df: DataFrame, keys: list, order: list, value: str, warmup: int = 20, alpha: float = 0.99,
          beta: float = 0.5, partitions: int | None = None) -> DataFrame:
    """PEWMA mean, variance and std of ``value`` per series, reading by reading.

    Rows with a null value are skipped.  Output adds ``row_index`` (0-based),
    ``mean``, ``var`` and ``std`` (the state after each row's own update).
    """
    from fleetlens.session import ship_package

    ship_package(df.sparkSession)
    order = [order] if isinstance(order, str) else list(order)
    src = df.filter(F.col(value).isNotNull())
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    src = src.repartition(n, *keys).sortWithinPartitions(*keys, *order)
    schema = T.StructType(list(src.schema.fields) + [
        T.StructField("row_index", T.LongType()), T.StructField("mean", T.DoubleType()),
        T.StructField("var", T.DoubleType()), T.StructField("std", T.DoubleType())])
    return src.mapInArrow(pewma_arrow_step(keys, value, warmup, alpha, beta), schema)


def band_flag(value: str = "value", mean: str = "mean", std: str = "std", z: float = 4.0):
    """True when the value lies strictly outside ``mean +/- z * std``."""
    lo = F.col(mean) - F.lit(z) * F.col(std)
    hi = F.col(mean) + F.lit(z) * F.col(std)
    return (F.col(value) < lo) | (F.col(value) > hi)


def band_anomalies(df: DataFrame, value: str = "value", mean: str = "mean", std: str = "std",
                   z: float = 4.0) -> DataFrame:
    """Rows strictly outside the band, with ``lower`` and ``upper`` attached."""
    return df.filter(band_flag(value, mean, std, z)).withColumns({
        "lower": F.col(mean) - F.lit(z) * F.col(std), "upper": F.col(mean) + F.lit(z) * F.col(std)})


def _drift_step(width: int, weight: float, limit: float, block: int = 256):
    """Per-partition function of ``joint_drift``: key, time, sensors and stretch heads in, statistic and alarm out.

    The row before each stretch of a series has no reading but the stretch's head: how many readings
    came before, their smoothed values, and the moments of the whole series.
    """
    keep = 1.0 - weight
    age = np.arange(block)
    # Row i of the matrix weighs the readings up to i, so a block is smoothed by one product.
    smooth = weight * np.tril(keep ** np.abs(age[:, None] - age[None, :]))
    upper = np.triu_indices(width)

    def inverse(moments: np.ndarray):
        """Inverse covariance; None for few readings, a constant sensor or sensors that determine each other."""
        cov = np.zeros((width, width))
        cov[upper] = moments[1 + width:]
        cov = np.triu(cov) + np.triu(cov, 1).T
        sd = np.sqrt(np.diag(cov))
        if moments[0] < width + 1 or not (sd > 0).all():
            return None
        corr = cov / np.outer(sd, sd)
        if np.linalg.matrix_rank(corr, tol=1e-12, hermitian=True) < width:
            return None
        return np.linalg.inv(corr) / np.outer(sd, sd)

    def run(batches):
        seen, z, mean, inv, known = 0, np.zeros(width), None, None, None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = np.column_stack([batch.column(2 + i).to_numpy(zero_copy_only=False) for i in range(width)])
            is_head = batch.column(2 + width).is_valid()
            at_heads = np.flatnonzero(is_head.to_numpy(zero_copy_only=False))
            heads = batch.column(2 + width).flatten().to_numpy(zero_copy_only=False).reshape(-1, 2 + 2 * width + len(upper[0]))
            t2 = np.full(n, np.nan)
            for head, start, stop in zip([None, *heads], [0, *(at_heads + 1)], [*at_heads, n]):
                if head is not None:
                    seen, moments = int(head[0]), head[1 + width:]
                    if known is None or not np.array_equal(moments, known):
                        known, mean, inv = moments, moments[1:1 + width], inverse(moments)
                    z = head[1:1 + width] - (1 - keep ** seen) * mean
                if inv is None:
                    continue
                for at in range(start, stop, block):
                    d = x[at:min(at + block, stop)] - mean
                    k = len(d)
                    path = smooth[:k, :k] @ d + keep ** (age[:k, None] + 1) * z
                    spread = weight / (2 - weight) * (1 - keep ** (2.0 * (seen + age[:k] + 1)))
                    t2[at:at + k] = np.einsum("ij,jk,ik->i", path, inv, path) / spread
                    seen, z = seen + k, path[-1]
            out = pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(t2, mask=np.isnan(t2)),
                                              pa.array(t2 > limit)], ["key", "time", "t2", "alarm"])
            yield out.filter(batch.column(2 + width).is_null())

    return run


def _smoothed_before(rows: DataFrame, key: str, order: str, cols: list, weight: float) -> DataFrame:
    """``(key, __stretch, __before)``: how many readings come before each stretch, and their smoothed values.

    A stretch adds its own smoothed values, which fade with each later reading; after ``40 / weight``
    readings less is left of them than a double can show.
    """
    keep, fade = F.lit(1.0 - weight), math.ceil(40 / weight)
    back = F.row_number().over(Window.partitionBy(key, "__stretch").orderBy(F.col(order).desc())) - 1
    ends = rows.withColumn("__share", F.pow(keep, back) * weight).groupBy(key, "__stretch").agg(
        F.count("*").alias("__n"), F.array(*[F.sum(F.col("__share") * F.col(c)) for c in cols]).alias("__end"))
    series = Window.partitionBy(key).orderBy("__stretch")
    ends = ends.withColumn("__upto", F.sum("__n").over(series))
    earlier = F.collect_list(F.struct("__upto", "__end")).over(series.rowsBetween(-fade, -1))
    ends = ends.withColumn("__earlier", earlier).withColumn("__seen", F.col("__upto") - F.col("__n"))

    def smoothed(i: int):
        return F.aggregate("__earlier", F.lit(0.0), lambda total, e: total + e["__end"][i] * F.pow(keep, F.col("__seen") - e["__upto"]))

    return ends.select(key, "__stretch", F.array(F.col("__seen").cast("double"), *[smoothed(i) for i in range(len(cols))]).alias("__before"))


def joint_drift(df: DataFrame, key: str, order: str, cols: list, weight: float = 0.1, limit: float = 12.73,
                stretch: Column | None = None) -> DataFrame:
    """Multivariate exponentially weighted moving average: ``(key, order, t2, alarm)`` per complete reading.

    ``t2`` is the squared distance of the smoothed readings from the series' mean, measured by its own
    covariance, so units and offsets don't matter and small shifts of several columns add up.  It is null,
    and never an alarm, where the covariance has no inverse.  Rows are sorted by series and streamed.

    ``stretch`` cuts long series, so that no task has to sort a whole one: it must never fall as ``order``
    rises, such as the month of a time.  Each stretch goes on from the smoothed values before it.
    """
    from fleetlens.session import materialize, ship_package

    ship_package(df.sparkSession)
    whole = F.lit(0) if stretch is None else stretch
    rows = materialize(df.select(key, whole.alias("__stretch"), order, *cols).dropna(subset=[key, *cols]))
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    moments = rows.groupBy(key).agg(F.array(F.count("*").cast("double"), *[F.avg(c) for c in cols], *[
        F.coalesce(F.covar_samp(a, b), F.lit(0.0)) for a, b in pairs]).alias("__moments"))
    heads = _smoothed_before(rows, key, order, cols, weight).join(moments, key).select(
        key, "__stretch", F.concat("__before", "__moments").alias("__head"))
    ordered = rows.unionByName(heads, allowMissingColumns=True).repartition(key, "__stretch").sortWithinPartitions(
        key, "__stretch", F.col("__head").isNull(), order).select(key, order, *cols, "__head")
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    out = ordered.mapInArrow(_drift_step(len(cols), weight, limit), f"key {types[key]}, time {types[order]}, t2 double, alarm boolean")
    return out.withColumnsRenamed({"key": key, "time": order})
