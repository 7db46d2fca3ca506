"""Predictive-maintenance operators: clean readings, sensor window features,
error counts, component ages, failure labels, failure intervals, countdowns
and remaining-life targets.

Design for skew: raw readings are only ever grouped by ``(machine, hour)`` or
hashed on whole rows, never windowed by machine alone, so a machine that sends
a large share of all readings does not land in one task.  Windows by machine
run over hourly or label-time rows, whose count per machine is bounded by the
calendar (8,760 hours a year), not by the reading rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    elapsed,
    epoch_seconds,
    epoch_seconds_exact,
    from_epoch_seconds,
    hour_index,
    round_time,
)

HOUR = 3600
DAY = 86400


# --- clean readings -------------------------------------------------------

def latest_reading(df: DataFrame, keys: list, received: str, values: list,
                   count_name: str = "n_copies", valid=None, keep_empty: bool = False) -> DataFrame:
    """One row per key: the latest ``received`` wins, then the smallest values (nulls last).

    A single aggregation with ``max`` over an ordering struct, so partial
    aggregation collapses repeats before the shuffle and the result does not
    depend on input order.  With ``valid``, only valid rows can win but every
    row counts in ``count_name``; keys without a valid row are dropped unless
    ``keep_empty`` (their values are then null).
    """
    order = [F.col(received).alias("__r")]
    for i, v in enumerate(values):
        order += [F.col(v).isNotNull().alias(f"__nn{i}"), (-F.col(v)).alias(f"__neg{i}")]
    payload = [F.col(v).alias(v) for v in values] + [F.col(received).alias(received)]
    candidate = F.struct(*order, *payload)
    best = F.max(candidate if valid is None else F.when(valid, candidate)).alias("__best")
    out = df.groupBy(*keys).agg(best, F.count(F.lit(1)).alias(count_name))
    if not keep_empty:
        out = out.filter(F.col("__best").isNotNull())
    return out.select(*keys, *[F.col(f"__best.{v}").alias(v) for v in values],
                      F.col(f"__best.{received}").alias(received), count_name)


def any_value(values: list):
    """True when at least one of the columns is not null."""
    out = F.lit(False)
    for v in values:
        out |= F.col(v).isNotNull()
    return out


def split_all_null(df: DataFrame, values: list, reason: str = "all sensors null"):
    """Split rows whose ``values`` are all null into a quarantine frame with a reason."""
    all_null = F.lit(True)
    for v in values:
        all_null &= F.col(v).isNull()
    good = df.filter(~all_null)
    bad = df.filter(all_null).withColumn("reason", F.lit(reason))
    return good, bad


# --- 3-hourly feature table ----------------------------------------------

def hourly_means(readings: DataFrame, keys: list, ts: str, sensors: list) -> DataFrame:
    """Mean of each sensor's non-null readings per hour ``[h, h+1h)``; ``hidx`` = hours since epoch."""
    return readings.groupBy(*keys, hour_index(ts).alias("hidx")).agg(
        *[F.avg(s).alias(s) for s in sensors], F.count(F.lit(1)).alias("n_readings"))


def telemetry_features(hourly: DataFrame, keys: list, sensors: list, every: int = 3,
                       short: int = 3, long_n: int = 24, long_gap: int = 3) -> DataFrame:
    """Short and long mean and sample std of each sensor for label times on a ``every``-hour grid.

    For label time T: the short window is the hours ``T-short .. T-1`` and the
    long window the ``long_n`` hours ending at ``T-long_gap``; a value is null
    unless every hour of its window has one.  Computed with two hour-range
    frames on the hourly rows (anchored at ``T-1``), then the rows at ``T-1``
    with ``T`` on the grid are kept.  Rows with any null feature are dropped.
    """
    w = Window.partitionBy(*keys).orderBy("hidx")
    ws = w.rangeBetween(-(short - 1), 0)
    lo = -(long_gap - 1 + long_n - 1)
    wl = w.rangeBetween(lo, -(long_gap - 1))
    feats = {}
    complete = None
    for s in sensors:
        cs, cl = F.count(s).over(ws), F.count(s).over(wl)
        ok = (cs == short) & (cl == long_n)
        complete = ok if complete is None else complete & ok
        feats[f"{s}_mean_3h"] = F.avg(s).over(ws)
        feats[f"{s}_sd_3h"] = F.stddev_samp(s).over(ws)
        feats[f"{s}_mean_24h"] = F.avg(s).over(wl)
        feats[f"{s}_std_24h"] = F.stddev_samp(s).over(wl)
    names = ([f"{s}_mean_3h" for s in sensors] + [f"{s}_sd_3h" for s in sensors]
             + [f"{s}_mean_24h" for s in sensors] + [f"{s}_std_24h" for s in sensors])
    # The windows run over all hourly rows; only then are the label rows kept.  One
    # completeness flag (every hour of both windows has a value for every sensor)
    # replaces per-column null tests, which keeps the optimizer's constraint set small.
    out = hourly.withColumns(feats).withColumn("__complete", complete)
    out = out.filter(F.col("__complete") & (((F.col("hidx") + 1) % every) == 0))
    out = out.withColumn("tidx", F.col("hidx") + 1)
    return out.select(*keys, "tidx", from_epoch_seconds(F.col("tidx") * HOUR).alias("label_time"), *names)


def error_counts(errors: DataFrame, keys: list, ts: str, code: str, levels: list,
                 every: int = 3, near: int = 3, far: int = 26) -> DataFrame:
    """Per key and label time T (hours since epoch in ``tidx``), the count of each error code
    whose time, rounded to the nearest hour, lies in ``T-far .. T-near``.

    Each error is expanded to the few label times it counts for, then summed:
    an equi-join key instead of a range join.
    """
    h = hour_index(round_time(ts, HOUR))
    e = errors.select(*keys, F.col(code).alias("__code"), h.alias("__h"))
    first = (F.ceil((F.col("__h") + near) / F.lit(every)) * every).cast("long")
    last = (F.floor((F.col("__h") + far) / F.lit(every)) * every).cast("long")
    ex = e.select(*keys, "__code", F.explode(F.sequence(first, last, F.lit(every).cast("long"))).alias("tidx"))
    return ex.groupBy(*keys, "tidx").agg(*[
        F.count_if(F.col("__code") == F.lit(lv)).alias(f"{lv}_count") for lv in levels])


def failure_labels(failures: DataFrame, keys: list, ts: str, comp: str, every: int = 3,
                   horizon: int = 24, name: str = "failure") -> DataFrame:
    """Per key and label time T, the component of the earliest failure with
    ``0 <= failure_time - T < horizon`` hours (smallest name on ties)."""
    secs = epoch_seconds_exact(ts)
    top = (F.floor(secs / F.lit(every * HOUR)) * every).cast("long")
    steps = F.sequence(F.lit(0), F.lit(horizon // every))
    ex = failures.select(*keys, F.col(ts).alias("__ft"), F.col(comp).alias("__c"), secs.alias("__s"),
                         F.explode(steps).alias("__k"), top.alias("__top"))
    ex = ex.withColumn("tidx", F.col("__top") - F.col("__k") * every).filter(
        F.col("tidx") * HOUR > F.col("__s") - F.lit(horizon * HOUR))
    return ex.groupBy(*keys, "tidx").agg(F.min(F.struct("__ft", "__c")).alias("__m")).select(
        *keys, "tidx", F.col("__m.__c").alias(name))


def component_ages(rows: DataFrame, maint: DataFrame, keys: list, row_ts: str, maint_ts: str,
                   comp: str, components: list, fmt: str = "{c}_age") -> DataFrame:
    """Fractional days since the latest replacement of each component at or before ``row_ts``.

    A backward as-of lookup done as a union and one running window per key;
    a replacement at the row's own time counts (age 0).  Null before the first.
    """
    m = maint.select(*keys, F.col(maint_ts).alias("__t"), F.lit(0).alias("__side"),
                     *[F.when(F.col(comp) == F.lit(c), F.col(maint_ts)).alias(f"__m{i}")
                       for i, c in enumerate(components)])
    r = rows.withColumns({"__t": F.col(row_ts), "__side": F.lit(1)})
    u = r.unionByName(m, allowMissingColumns=True)
    w = (Window.partitionBy(*keys).orderBy("__t", "__side")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumns({f"__m{i}": F.last(f"__m{i}", ignorenulls=True).over(w) for i in range(len(components))})
    u = u.filter(F.col("__side") == 1)
    ages = {fmt.format(c=c): elapsed(F.col(f"__m{i}"), F.col("__t"), "days") for i, c in enumerate(components)}
    return u.withColumns(ages).drop("__t", "__side", *[f"__m{i}" for i in range(len(components))])


# --- intervals between failures and countdowns -----------------------------

def failure_intervals(bounds: DataFrame, failures: DataFrame, keys: list, start: str, end: str,
                      failure_ts: str) -> DataFrame:
    """Intervals between observation start, distinct failure times strictly inside, and observation end.

    ``bounds`` holds one ``(keys, start, end)`` row per entity.  Output:
    keys, interval_start, interval_end, hours (truncated), censored.
    """
    f = failures.select(*keys, F.col(failure_ts).alias("__b")).distinct().join(bounds, keys).filter(
        (F.col("__b") > F.col(start)) & (F.col("__b") < F.col(end)))
    b = (bounds.select(*keys, F.col(start).alias("__b"), F.col(end).alias("__end"))
         .unionByName(bounds.select(*keys, F.col(end).alias("__b"), F.col(end).alias("__end")))
         .unionByName(f.select(*keys, "__b", F.col(end).alias("__end"))).distinct())
    w = Window.partitionBy(*keys).orderBy("__b")
    iv = b.withColumn("interval_end", F.lead("__b").over(w)).filter(
        F.col("interval_end").isNotNull() & (F.col("interval_end") > F.col("__b")))
    return iv.select(*keys, F.col("__b").alias("interval_start"), "interval_end",
                     elapsed("__b", "interval_end", "hours", truncate=True).alias("hours"),
                     (F.col("interval_end") == F.col("__end")).alias("censored"))


def time_to_next_boundary(readings: DataFrame, intervals: DataFrame, keys: list, ts: str,
                          name: str = "hours_to_failure") -> DataFrame:
    """Whole hours from each reading to the first interval boundary strictly after it.

    Each reading falls in exactly one ``[interval_start, interval_end)``.  The
    intervals are expanded to the days they cover and joined on
    ``(key, day)`` plus the range test: an equi-join whose keys spread a busy
    machine over its days (and AQE splits any remaining hot day).  Readings at
    or after the observation end match nothing and are dropped.
    """
    d0 = F.floor(epoch_seconds("interval_start") / F.lit(DAY)).cast("long")
    d1 = F.floor(epoch_seconds("interval_end") / F.lit(DAY)).cast("long")
    iv = intervals.select(*keys, "interval_start", "interval_end", "censored",
                          F.explode(F.sequence(d0, d1)).alias("__day"))
    r = readings.withColumn("__day", F.floor(epoch_seconds(ts) / F.lit(DAY)).cast("long"))
    j = r.join(iv, [*keys, "__day"]).filter(
        (F.col(ts) >= F.col("interval_start")) & (F.col(ts) < F.col("interval_end")))
    return j.withColumn(name, elapsed(ts, "interval_end", "hours", truncate=True)).drop(
        "__day", "interval_start", "interval_end")


# --- run-to-failure series --------------------------------------------------

def remaining_life(df: DataFrame, key: str, cycle: str, name: str = "rul") -> DataFrame:
    """``max(cycle) - cycle`` per unit (0 on the last cycle)."""
    return df.withColumn(name, F.max(cycle).over(Window.partitionBy(key)) - F.col(cycle))


def remaining_life_censored(df: DataFrame, truth: DataFrame, key: str, cycle: str, more: str = "more",
                            name: str = "rul") -> DataFrame:
    """``max(cycle) + more - cycle`` for runs cut before failure; truth joined by key."""
    out = df.join(truth.select(key, more), key, "left")
    return out.withColumn(name, F.max(cycle).over(Window.partitionBy(key)) + F.col(more) - F.col(cycle)).drop(more)


def label_horizon(df: DataFrame, rul: str = "rul", horizon: int = 30, name: str = "label_30") -> DataFrame:
    """1 when the remaining life is at most ``horizon``, else 0 (null stays null)."""
    return df.withColumn(name, F.when(F.col(rul).isNotNull(), (F.col(rul) <= horizon).cast("int")))
