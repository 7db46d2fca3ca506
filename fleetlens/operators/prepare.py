"""Feature preparation and splits: min-max scaling as a saveable ML stage,
label and one-hot encoding, trend and season features, dropping collinear
columns, ordered, timed, seeded and exact-size splits, sampling and batching.

Exact-size seeded splits need a global rank.  ``global_rank`` range-partitions
the rows by a hash of ``(seed, id)``, stores them in the shared checkpoint
folder, counts each partition and adds offsets, so the ranking is
distributed and never sorts everything in one task.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import minmax, ntz_lit
from fleetlens.operators.relational import q


# --- min-max scaling ------------------------------------------------------------

def minmax_stats(df: DataFrame, cols: list) -> dict:
    """Min and max of the non-null values of each column (one aggregation)."""
    row = df.agg(*[F.struct(F.min(q(c)).cast("double"), F.max(q(c)).cast("double")).alias(c) for c in cols]).first()
    return {c: (row[c][0], row[c][1]) for c in cols}


def apply_minmax(df: DataFrame, stats: dict, eps: float = 0.0, suffix: str = "") -> DataFrame:
    """``(x - min + eps) / (max - min + eps)`` with given statistics, no clipping; 0 for a zero range."""
    out = {}
    for c, (lo, hi) in stats.items():
        if lo is None:
            out[c + suffix] = F.lit(None).cast("double")
        else:
            out[c + suffix] = minmax(F.col(q(c)).cast("double"), F.lit(lo), F.lit(hi), eps)
    return df.withColumns(out)


def inverse_minmax(df: DataFrame, col: str, lo: float, hi: float, name: str | None = None) -> DataFrame:
    """Return a scaled column to original units."""
    return df.withColumn(name or col, F.col(col) * F.lit(hi - lo) + F.lit(lo))


class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)
    eps = Param(Params._dummy(), "eps", "added to numerator and range", TypeConverters.toFloat)


class ColumnScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Min-max scaler over named columns, fitted on the rows it is given.

    Unlike ``pyspark.ml.feature.MinMaxScaler`` a constant column scales to 0
    (not 0.5) and columns are scaled in place, so it composes with other
    stages and saves inside a ``PipelineModel``.
    """

    @keyword_only
    def __init__(self, inputCols=None, eps=0.0):
        super().__init__()
        self._setDefault(eps=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset):
        cols = self.getOrDefault(self.inputCols)
        stats = minmax_stats(dataset, cols)
        model = ColumnScalerModel(inputCols=cols, eps=self.getOrDefault(self.eps),
                                  mins=[stats[c][0] if stats[c][0] is not None else float("nan") for c in cols],
                                  maxs=[stats[c][1] if stats[c][1] is not None else float("nan") for c in cols])
        return model


class ColumnScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted min-max statistics; ``transform`` scales new rows without clipping."""

    mins = Param(Params._dummy(), "mins", "training minima", TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "training maxima", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, eps=0.0, mins=None, maxs=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def stats(self) -> dict:
        cols = self.getOrDefault(self.inputCols)
        lo, hi = self.getOrDefault(self.mins), self.getOrDefault(self.maxs)
        return {c: (None if math.isnan(a) else a, None if math.isnan(b) else b) for c, a, b in zip(cols, lo, hi)}

    def _transform(self, dataset):
        return apply_minmax(dataset, self.stats(), self.getOrDefault(self.eps))


# --- encoders -----------------------------------------------------------------------

def sorted_levels(df: DataFrame, col: str, limit: int = 10000) -> list:
    """Distinct non-null values in sorted order (bounded: raises above ``limit``)."""
    vals = [r[0] for r in df.select(F.col(q(col))).distinct().filter(F.col(q(col)).isNotNull())
            .limit(limit + 1).collect()]
    if len(vals) > limit:
        raise ValueError(f"{col} has more than {limit} levels")
    return sorted(vals, key=lambda v: str(v).encode("utf-8") if isinstance(v, str) else v)


def label_encode(df: DataFrame, col: str, levels: list, name: str | None = None) -> DataFrame:
    """Index of the value in the fitted sorted ``levels`` (0-based, long); null if unseen."""
    arr = F.array(*[F.lit(v) for v in levels])
    pos = F.array_position(arr, F.col(q(col)))
    return df.withColumn(name or col, F.when(pos > 0, (pos - 1).cast("long")))


def one_hot(df: DataFrame, col: str, levels: list, fmt: str = "{col}_{level}", drop: bool = True) -> DataFrame:
    """One 0/1 column per fitted level; none dropped."""
    out = df.withColumns({fmt.format(col=col, level=lv): (F.col(q(col)) == F.lit(lv)).cast("int") for lv in levels})
    return out.drop(col) if drop else out


def trend_season_features(df: DataFrame, position: str, period: int = 52, prefix: str = "season") -> DataFrame:
    """Linear, log and squared trend of a 0-based position, plus position-in-period indicators."""
    p = F.col(position).cast("double")
    out = df.withColumns({"trend": p, "log_trend": F.log1p(p), "trend_sq": p * p})
    m = F.pmod(F.col(position), F.lit(period))
    return out.withColumns({f"{prefix}_{i}": (m == i).cast("double") for i in range(period)})


def drop_correlated(corr_rows: list, cols: list, threshold: float = 0.95) -> list:
    """Columns to drop: walking pairs (a before b), b goes when |r| >= threshold and a is kept."""
    r = {(row["col_a"], row["col_b"]): row["r"] for row in corr_rows}
    dropped = []
    for i, a in enumerate(cols):
        if a in dropped:
            continue
        for b in cols[i + 1:]:
            v = r.get((a, b))
            if v is not None and abs(v) >= threshold and b not in dropped:
                dropped.append(b)
    return dropped


# --- splits ---------------------------------------------------------------------------

def seeded_key(id_col: str, seed: int):
    """A 64-bit hash of ``(seed, id)``: a shuffled but reproducible order."""
    return F.xxhash64(F.lit(seed), F.col(q(id_col)))


def global_rank(df: DataFrame, order: list, name: str = "position", partitions: int | None = None) -> DataFrame:
    """0-based global position of every row under a total ``order`` (exact, distributed).

    Rows are range-partitioned on ``order`` and stored with their partition id
    in the shared checkpoint folder so both passes see the same partitions;
    partition sizes (one number per partition) give the offsets for the
    in-partition ranks.
    """
    from fleetlens.session import materialize

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partition id is stored with each row, so counts and ranks agree.
    r = materialize(df.repartitionByRange(n, *order).withColumn("__pid", F.spark_partition_id()))
    counts = sorted((row[0], row[1]) for row in r.groupBy("__pid").count().collect())
    offsets, acc = [], 0
    for pid, c in counts:
        offsets += [F.lit(pid), F.lit(acc)]
        acc += c
    off = F.create_map(*offsets) if offsets else F.create_map()
    w = Window.partitionBy("__pid").orderBy(*order)
    return r.withColumn(name, (F.row_number().over(w) - 1 + F.element_at(off, F.col("__pid"))).cast("long")).drop("__pid")


def split_random(df: DataFrame, id_col: str, fractions: list, names: list, seed: int = 42,
                 name: str = "split") -> DataFrame:
    """Disjoint seeded shuffled splits of exact sizes ``floor(f * n)`` (the last takes the rest)."""
    ranked = global_rank(df.withColumn("__h", seeded_key(id_col, seed)), ["__h", id_col], "__pos")
    n = ranked.count()
    bounds, acc = [], 0
    for f in fractions[:-1]:
        acc += int(math.floor(f * n + 1e-9))
        bounds.append(acc)
    expr = None
    for b, nm in zip(bounds, names[:-1]):
        expr = F.when(F.col("__pos") < b, F.lit(nm)) if expr is None else expr.when(F.col("__pos") < b, F.lit(nm))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return ranked.withColumn(name, expr).drop("__h", "__pos")


def sample_exact(df: DataFrame, id_col: str, fraction: float, seed: int = 42) -> DataFrame:
    """Seeded sample without replacement of exactly ``round(fraction * n)`` rows (half to even)."""
    ranked = global_rank(df.withColumn("__h", seeded_key(id_col, seed)), ["__h", id_col], "__pos")
    n = ranked.count()
    k = int(round(fraction * n))
    return ranked.filter(F.col("__pos") < k).drop("__h", "__pos")


def split_ordered(df: DataFrame, keys: list, order, fractions: tuple = (0.6, 0.8),
                  names: tuple = ("train", "validation", "test"), position: str = "position") -> DataFrame:
    """Per series: position < floor(n f1) -> names[0], < floor(n f2) -> names[1], else names[2]."""
    order = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys).orderBy(*order)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    out = df.withColumn(position, (F.row_number().over(w) - 1).cast("long")).withColumn("__n", n)
    expr = None
    for f, nm in zip(fractions, names[:-1]):
        cut = F.floor(F.col("__n") * F.lit(f))
        expr = F.when(F.col(position) < cut, F.lit(nm)) if expr is None else expr.when(F.col(position) < cut, F.lit(nm))
    return out.withColumn("split", expr.otherwise(F.lit(names[-1]))).drop("__n")


def assign_batches(df: DataFrame, order: list, size: int, name: str = "batch") -> DataFrame:
    """Fixed-size batches by global position under ``order``."""
    ranked = global_rank(df, order, "position")
    return ranked.withColumn(name, F.floor(F.col("position") / F.lit(size)).cast("long"))


def backtest_folds(df: DataFrame, ts: str, cutoffs: list, gap_hours: int = 24) -> DataFrame:
    """Expanding time folds: each row gets ``(fold, role)`` for every fold it belongs to.

    Fold k trains on ``ts < cutoff_k - gap`` and tests on ``ts >= cutoff_k``.
    The fold table is a literal array evaluated per row (no join), and rows in
    a gap simply get no role for that fold.
    """
    import datetime as _dt

    entries = []
    for k, cut in enumerate(cutoffs, start=1):
        start = cut - _dt.timedelta(hours=gap_hours)
        entries.append(F.when(F.col(ts) < ntz_lit(start), F.struct(F.lit(k).alias("fold"), F.lit("train").alias("role"))))
        entries.append(F.when(F.col(ts) >= ntz_lit(cut), F.struct(F.lit(k).alias("fold"), F.lit("test").alias("role"))))
    roles = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.withColumn("__r", F.explode(roles)).withColumn("fold", F.col("__r.fold")).withColumn(
        "role", F.col("__r.role")).drop("__r")
