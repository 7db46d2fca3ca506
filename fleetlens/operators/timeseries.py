"""Window and time-series operators over keyed panels.

Every operator takes explicit ``keys`` (the entity) and ``order`` columns and
uses ``Window.partitionBy(keys)``: series never mix and Spark shuffles once by
the keys.  Operators that need a time grid work on whole seconds since the
epoch so they are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import epoch_seconds, from_epoch_seconds


def _w(keys, order):
    order = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order)


def add_lags(df: DataFrame, keys: list, order, cols: list, lags: list, fmt: str = "{col}_lag{n}") -> DataFrame:
    """Values ``n`` rows earlier in the same series."""
    w = _w(keys, order)
    return df.withColumns({fmt.format(col=c, n=n): F.lag(F.col(c), n).over(w) for c in cols for n in lags})


def add_leads(df: DataFrame, keys: list, order, cols: list, leads: list, fmt: str = "{col}_{n}") -> DataFrame:
    """Values ``n`` rows later in the same series."""
    w = _w(keys, order)
    return df.withColumns({fmt.format(col=c, n=n): F.lead(F.col(c), n).over(w) for c in cols for n in leads})


def smooth(df: DataFrame, keys: list, order, cols: list, n: int = 10) -> DataFrame:
    """Trailing mean of non-null values over the last ``n`` rows, partial windows allowed."""
    w = _w(keys, order).rowsBetween(-(n - 1), Window.currentRow)
    return df.withColumns({c: F.avg(F.col(c)).over(w) for c in cols})


def rolling_stats(df: DataFrame, keys: list, order, cols: list, n: int = 24,
                  stats: tuple = ("mean", "std", "sum"), fmt: str = "{col}_{stat}_{n}") -> DataFrame:
    """Trailing mean, sample std and sum over ``n`` rows; null until ``n`` values exist."""
    w = _w(keys, order).rowsBetween(-(n - 1), Window.currentRow)
    fns = {"mean": F.avg, "std": F.stddev_samp, "sum": F.sum}
    out = {}
    for c in cols:
        full = F.count(F.col(c)).over(w) == n
        for s in stats:
            out[fmt.format(col=c, stat=s, n=n)] = F.when(full, fns[s](F.col(c)).over(w))
    return df.withColumns(out)


def resample(df: DataFrame, keys: list, ts: str, cols: list, every_seconds: int = 3 * 3600,
             label: str = "right", out_ts: str = "bucket_time") -> DataFrame:
    """Mean and sample std per left-closed bucket, labelled by its end (or start)."""
    secs = epoch_seconds(ts)
    start = F.floor(secs / F.lit(every_seconds)) * F.lit(every_seconds)
    lab = start + F.lit(every_seconds) if label == "right" else start
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return df.groupBy(*keys, from_epoch_seconds(lab).alias(out_ts)).agg(*aggs)


def downsample_first(df: DataFrame, keys: list, ts: str, cols: list, every_seconds: int,
                     out_ts: str = "bucket_time") -> DataFrame:
    """First non-null value of each column per bucket (ordered by ``ts``)."""
    secs = epoch_seconds(ts)
    start = from_epoch_seconds(F.floor(secs / F.lit(every_seconds)) * F.lit(every_seconds))
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(ts))).alias(c) for c in cols]
    return df.groupBy(*keys, start.alias(out_ts)).agg(*aggs)


def forward_fill(df: DataFrame, keys: list, order, cols: list) -> DataFrame:
    """Carry the last non-null value forward within each series."""
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({c: F.last(F.col(c), ignorenulls=True).over(w) for c in cols})


def backward_fill(df: DataFrame, keys: list, order, cols: list, limit: int = 7) -> DataFrame:
    """Pull the next non-null value back at most ``limit`` rows."""
    w = _w(keys, order).rowsBetween(Window.currentRow, limit)
    return df.withColumns({c: F.first(F.col(c), ignorenulls=True).over(w) for c in cols})


def regularize(df: DataFrame, keys: list, ts: str, cols: list, every_seconds: int = 3600,
               out_ts: str = "bucket_time", count_name: str = "n_readings", fill: bool = True) -> DataFrame:
    """Average readings onto a gap-free grid from each key's first to last bucket.

    Buckets are aggregated first (partial aggregation before the shuffle), the
    grid is generated per key from its bounds with ``sequence``, and empty
    buckets are filled forward per column within the key.
    """
    secs = epoch_seconds(ts)
    b = (F.floor(secs / F.lit(every_seconds)) * F.lit(every_seconds)).cast("long")
    agg = df.groupBy(*keys, b.alias("__b")).agg(
        *[F.avg(c).alias(c) for c in cols], F.count(F.lit(1)).alias(count_name))
    bounds = agg.groupBy(*keys).agg(F.min("__b").alias("__lo"), F.max("__b").alias("__hi"))
    grid = bounds.select(*keys, F.explode(F.sequence("__lo", "__hi", F.lit(every_seconds).cast("long"))).alias("__b"))
    out = grid.join(agg, on=[*keys, "__b"], how="left").withColumn(
        count_name, F.coalesce(F.col(count_name), F.lit(0).cast("long")))
    if fill:
        out = forward_fill(out, keys, "__b", cols)
    return out.withColumn(out_ts, from_epoch_seconds(F.col("__b"))).select(*keys, out_ts, *cols, count_name)


def row_index(df: DataFrame, keys: list, order, start: int = 0, name: str = "row_index") -> DataFrame:
    """Ordinal position within each series, from ``start``."""
    return df.withColumn(name, (F.row_number().over(_w(keys, order)) - 1 + start).cast("long"))


def lookback_sequences(df: DataFrame, keys: list, order, cols: list, n: int = 10,
                       name: str = "window") -> DataFrame:
    """``n x len(cols)`` history ending at each row (oldest first); only complete windows."""
    w = _w(keys, order).rowsBetween(-(n - 1), Window.currentRow)
    row = F.array(*[F.col(c).cast("double") for c in cols])
    return df.withColumn(name, F.collect_list(row).over(w)).filter(F.size(name) == n)


def lookahead_sequences(df: DataFrame, keys: list, order, cols: list, n: int = 5,
                        name: str = "window") -> DataFrame:
    """Window of ``n`` rows starting at each row; only complete windows."""
    w = _w(keys, order).rowsBetween(Window.currentRow, n - 1)
    row = F.array(*[F.col(c).cast("double") for c in cols])
    return df.withColumn(name, F.collect_list(row).over(w)).filter(F.size(name) == n)


def to_supervised(df: DataFrame, keys: list, order, cols: list, target: str, n_in: int = 1,
                  fmt: str = "var{i}_t{n}") -> DataFrame:
    """Every variable at ``t-n_in..t-1`` against the target at ``t``; incomplete rows dropped."""
    w = _w(keys, order)
    lagged = {}
    for n in range(n_in, 0, -1):
        for i, c in enumerate(cols, start=1):
            lagged[fmt.format(i=i, n=n)] = F.lag(F.col(c).cast("double"), n).over(w)
    out = df.withColumns(lagged).withColumn("target", F.col(target).cast("double"))
    have = F.lit(True)
    for n in range(1, n_in + 1):
        have &= F.lag(F.lit(1), n).over(w).isNotNull()
    return out.withColumn("__have", have).filter("__have").drop("__have")
