"""Aggregations and profiling: describe, quantiles, counts, crosstabs,
histograms, correlations, box plots, pair densities and kernel densities.

Wide inputs are turned into a long ``(column, value)`` form with ``unpivot`` so
that one aggregation handles every column and the final aggregation spreads
over one group per column.  Only aggregate statistics (a handful of numbers per
column) ever reach the driver, where they become literals for the next pass.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.operators.relational import q
from fleetlens.session import materialize


def to_long(df: DataFrame, cols: list, ids: list | None = None, name: str = "column",
            value: str = "value", cast: str = "double") -> DataFrame:
    """Wide to long: one ``(column, value)`` row per input row and column."""
    ids = ids or []
    src = df.select(*ids, *[F.col(q(c)).cast(cast).alias(c) for c in cols])
    return src.unpivot(ids or [], cols, name, value) if ids else src.unpivot([], cols, name, value)


def _value_ranks(long_df: DataFrame, group: str, value: str) -> DataFrame:
    """Distinct non-null values with the rows ``__n`` that have them, the rows ``__end`` up to them and the group's ``__total``.

    Equal values are counted first, so a column that is mostly zeros holds one
    row for them.  The distinct values are range-partitioned and stored with
    their partition id; the sizes of earlier partitions plus a running count
    within each partition give every value its ranks.
    """
    counts = long_df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("__n"))
    parts = materialize(counts.repartitionByRange(group, value).withColumn("__part", F.spark_partition_id()))
    sizes = parts.groupBy(group, "__part").agg(F.sum("__n").alias("__size"))
    offsets = sizes.select(
        group, "__part", F.sum("__size").over(Window.partitionBy(group)).alias("__total"),
        (F.sum("__size").over(Window.partitionBy(group).orderBy("__part")) - F.col("__size")).alias("__before"))
    running = F.sum("__n").over(Window.partitionBy(group, "__part").orderBy(value))
    return parts.join(offsets, [group, "__part"]).withColumn("__end", F.col("__before") + running)


def smallest_reaching(long_df: DataFrame, group: str, value: str, parts: int = 10) -> DataFrame:
    """``(group, cuts)``: for k = 1 to parts - 1 the smallest value with at least k / parts of the non-null values at or below it."""
    ranked = _value_ranks(long_df, group, value)
    steps = F.filter(F.lit(list(range(1, parts))), lambda k: (F.col("__end") * parts >= k * F.col("__total")) & (
        (F.col("__end") - F.col("__n")) * parts < k * F.col("__total")))
    found = ranked.select(group, value, F.explode(steps).alias("k"))
    return found.groupBy(group).agg(F.sort_array(F.collect_list(F.struct("k", value))).alias("cuts")).select(
        group, F.col(f"cuts.{value}").alias("cuts"))


def exact_quantiles(long_df: DataFrame, group: str, value: str, qs: list) -> DataFrame:
    """Exact quantiles ``(group, q, quantile)`` with linear interpolation at position ``q * (n - 1)``."""
    ranked = _value_ranks(long_df, group, value)

    def holds(rank):
        return (rank >= F.col("__end") - F.col("__n")) & (rank < F.col("__end"))

    position = [F.lit(float(x)) * (F.col("__total") - 1) for x in qs]
    targets = F.array(*[F.struct(F.lit(float(x)).alias("q"), F.floor(at).alias("lo"), F.ceil(at).alias("hi"),
                                 (at - F.floor(at)).alias("frac")) for x, at in zip(qs, position)])
    found = ranked.withColumn("__t", F.explode(F.filter(targets, lambda t: holds(t["lo"]) | holds(t["hi"]))))
    ends = found.groupBy(group, F.col("__t.q").alias("q"), F.col("__t.frac").alias("frac")).agg(
        F.max(F.when(holds(F.col("__t.lo")), F.col(value))).alias("lo"),
        F.max(F.when(holds(F.col("__t.hi")), F.col(value))).alias("hi"))
    between = F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("frac")
    return ends.select(group, "q", F.when(F.col("lo") == F.col("hi"), F.col("lo")).otherwise(between).alias("quantile"))


def describe(df: DataFrame, cols: list, name: str = "column") -> DataFrame:
    """Count, mean, sample std (null below 2), min, interpolated quartiles, max and nulls."""
    long = to_long(df, cols, name=name)
    stats = long.groupBy(name).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.count_if(F.col("value").isNull()).alias("nulls"))
    qt = exact_quantiles(long, name, "value", [0.25, 0.5, 0.75])
    wide = qt.groupBy(name).agg(*[
        F.max(F.when(F.col("q") == F.lit(x), F.col("quantile"))).alias(a)
        for x, a in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    return stats.join(wide, name, "left").select(
        name, "count", "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max", "nulls")


def value_counts(df: DataFrame, col: str, rank_name: str | None = None) -> DataFrame:
    """Category counts, descending, with an optional 1-based rank (ties by value)."""
    out = df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    if rank_name:
        out = out.withColumn(rank_name, F.row_number().over(
            Window.orderBy(F.col("count").desc(), F.col(col).asc())).cast("int"))
    return out


def frequency_table(df: DataFrame, cols: list) -> DataFrame:
    """Share of each level (null is a level) of every column, as text."""
    long = df.select(*[F.col(q(c)).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column", "level")
    counts = long.groupBy("column", "level").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy("column"))
    return counts.withColumn("share", F.col("count") / total)


def crosstab(df: DataFrame, cols: list, by: str, max_classes: int = 1000) -> DataFrame:
    """Counts and within-class shares per (column, level, class), zero-filled.

    The class values are collected first (their number is checked against
    ``max_classes``); each (column, level) then counts every class with a
    conditional aggregate, so zero cells appear without a grid join.
    """
    by_text = F.col(q(by)).cast("string")
    classes = [r[0] for r in df.select(by_text.alias("c")).distinct().limit(max_classes + 1).collect()]
    if len(classes) > max_classes:
        raise ValueError(f"{by} has more than {max_classes} classes")
    long = df.select(by_text.alias("__by"),
                     *[F.col(q(c)).cast("string").alias(c) for c in cols]).unpivot(
        ["__by"], cols, "column", "level")
    counts = long.groupBy("column", "level").agg(*[
        F.count_if(F.col("__by").eqNullSafe(F.lit(k))).alias(f"__n{i}") for i, k in enumerate(classes)])
    cells = counts.select("column", "level", F.explode(F.array(*[
        F.struct(F.lit(k).cast("string").alias("cls"), F.col(f"__n{i}").alias("count"))
        for i, k in enumerate(classes)])).alias("__c")).select("column", "level", "__c.*")
    total = F.sum("count").over(Window.partitionBy("column", "cls"))
    return cells.select("column", "level", F.col("cls").alias(by), "count",
                        (F.col("count") / total).alias("share"))


def histogram(df: DataFrame, cols: list, bins: int = 30, by: str | None = None,
              groups: list | None = None, all_label: str = "all") -> DataFrame:
    """Equal-width histograms over each column's min..max (last bin closed).

    With ``by``, adds one histogram per class using the shared edges.  Output:
    column, grp, bin, lower, upper, count, density (count / (n * width)).
    """
    spark = df.sparkSession
    stats = df.select(*[F.struct(F.min(q(c)).cast("double"), F.max(q(c)).cast("double")).alias(c)
                        for c in cols]).first()
    lims = {c: (stats[c][0], stats[c][1]) for c in cols}
    grp_expr = [F.lit(all_label)]
    if by:
        grp_expr.append(F.col(q(by)).cast("string"))
    names, bins_exprs = [], []
    for c in cols:
        lo, hi = lims[c]
        if lo is None:
            continue
        x = F.col(q(c)).cast("double")
        if hi == lo:
            b = F.when(x.isNotNull(), F.lit(0))
        else:
            # least() skips nulls, so guard null inputs explicitly.
            b = F.when(x.isNotNull(), F.least(F.floor(F.lit(bins) * (x - F.lit(lo)) / F.lit(hi - lo)), F.lit(bins - 1)))
        names.append(c)
        bins_exprs.append(b.cast("int"))
    name_arr = F.array(*[F.lit(c) for c in names])
    long = (df.select(F.explode(F.array(*grp_expr)).alias("grp"), F.array(*bins_exprs).alias("__b"))
            .select("grp", F.posexplode("__b").alias("__i", "bin"))
            .filter(F.col("bin").isNotNull())
            .select("grp", F.element_at(name_arr, F.col("__i") + 1).alias("column"), "bin"))
    counts = long.groupBy("column", "grp", "bin").agg(F.count(F.lit(1)).alias("count"))
    grp_list = [all_label] + (groups if groups is not None else [])
    if by and groups is None:
        grp_list += [r[0] for r in df.select(F.col(q(by)).cast("string")).distinct().collect()]
    grid_rows = []
    for c in cols:
        lo, hi = lims[c]
        if lo is None:
            continue
        width = (hi - lo) / bins
        for g in grp_list:
            for i in range(bins):
                grid_rows.append((c, g, i, lo + i * width, lo + (i + 1) * width, width))
    grid = spark.createDataFrame(grid_rows, "column string, grp string, bin int, lower double, upper double, width double")
    out = grid.join(counts, ["column", "grp", "bin"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0).cast("long")))
    n = F.sum("count").over(Window.partitionBy("column", "grp"))
    dens = F.when(F.col("width") > 0, F.try_divide(F.col("count").cast("double"), n * F.col("width")))
    return out.select("column", "grp", "bin", "lower", "upper", "count", dens.alias("density"))


def co_moments(df: DataFrame, cols: list) -> DataFrame:
    """``a, b, n, mean_a, mean_b, c_aa, c_bb, c_ab`` for every unordered pair of columns, from the rows that have both.

    ``c_`` are sums of products of deviations from the means.  Each partition works out its own from
    Arrow batches, one matrix product each, and hands on a row per pair.  Deviations are taken from
    means, never as differences of large sums, so values that are large and vary little keep
    their digits.  ``a`` and ``b`` are positions in ``cols``; NaN and infinite values count as missing.
    """
    k = len(cols)
    ia, ib = np.triu_indices(k)

    def run(batches):
        n, mean, co = np.zeros((k, k)), np.zeros((k, k)), np.zeros((3, k, k))
        for batch in batches:
            x = np.column_stack([batch.column(i).to_numpy(zero_copy_only=False).astype(float) for i in range(k)])
            known = np.isfinite(x)
            if not known.any():
                continue
            m = known.astype(float)
            # Deviations from a value near all means; mean[i, j] is the mean of column i over the rows that have i and j.
            near = np.where(known, x, 0).sum(0) / np.maximum(m.sum(0), 1)
            d = np.where(known, x - near, 0)
            rows = m.T @ m
            some = np.maximum(rows, 1)
            off = (d.T @ m) / some
            squares = (d * d).T @ m - rows * off * off
            fresh = np.stack([squares, squares.T, d.T @ d - rows * off * off.T])
            shift = near[:, None] + off - mean
            total = np.maximum(n + rows, 1)
            co += fresh + np.stack([shift * shift, shift.T * shift.T, shift * shift.T]) * (n * rows / total)
            mean += shift * rows / total
            n += rows
        yield pa.RecordBatch.from_arrays([pa.array(v) for v in (
            ia, ib, n[ia, ib].astype(np.int64), mean[ia, ib], mean.T[ia, ib], *(c[ia, ib] for c in co))], names)

    names = ["a", "b", "n", "mean_a", "mean_b", "c_aa", "c_bb", "c_ab"]
    parts = df.select(*[F.col(q(c)).cast("double").alias(f"c{i}") for i, c in enumerate(cols)]).mapInArrow(
        run, "a long, b long, n long, mean_a double, mean_b double, c_aa double, c_bb double, c_ab double")
    # Merged around the first partition's means, then moved to the common ones.
    pair = Window.partitionBy("a", "b")
    base = F.max_by(F.struct("mean_a", "mean_b"), "n").over(pair)
    moved = materialize(parts).withColumn("base", base).withColumns({
        "da": F.col("mean_a") - F.col("base.mean_a"), "db": F.col("mean_b") - F.col("base.mean_b")})
    merged = moved.groupBy("a", "b").agg(
        F.sum("n").alias("n"), F.first("base").alias("base"), F.sum(F.col("n") * F.col("da")).alias("sa"), F.sum(F.col("n") * F.col("db")).alias("sb"),
        *[F.sum(F.col(c) + F.col("n") * F.col(x) * F.col(y)).alias(c) for c, x, y in (("c_aa", "da", "da"), ("c_bb", "db", "db"), ("c_ab", "da", "db"))])
    some = F.greatest("n", F.lit(1))
    return merged.select(
        "a", "b", "n", (F.col("base.mean_a") + F.col("sa") / some).alias("mean_a"), (F.col("base.mean_b") + F.col("sb") / some).alias("mean_b"),
        *[(F.col(c) - F.col(x) * F.col(y) / some).alias(c) for c, x, y in (("c_aa", "sa", "sa"), ("c_bb", "sb", "sb"), ("c_ab", "sa", "sb"))])


def correlation_matrix(df: DataFrame, cols: list) -> DataFrame:
    """Pairwise-complete Pearson correlation for every ordered pair, with its row count.

    ``r(a, b) == r(b, a)`` and ``r(a, a) == 1`` exactly; it is null with fewer than two rows or
    where a column does not vary.
    """
    names = F.array(*[F.lit(c) for c in cols])
    varies = (F.col("n") >= 2) & (F.col("c_aa") > 0) & (F.col("c_bb") > 0)
    r = F.when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("c_ab") / (F.sqrt("c_aa") * F.sqrt("c_bb")))))
    one = co_moments(df, cols).select("a", "b", F.get(names, F.col("a").cast("int")).alias("col_a"), F.get(names, F.col("b").cast("int")).alias("col_b"),
                                      "n", F.when(varies, r).alias("r"))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("col_a", "col_b"))).otherwise(
        F.array(F.struct("col_a", "col_b"), F.struct(F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"))))
    return one.select(F.inline(both), "n", "r")


def box_stats(df: DataFrame, cols: list) -> DataFrame:
    """Quartiles, 1.5 x IQR whiskers (nearest data values inside) and outlier counts."""
    long = to_long(df, cols).filter(F.col("value").isNotNull())
    qt = exact_quantiles(long, "column", "value", [0.25, 0.5, 0.75])
    stats = qt.groupBy("column").agg(*[
        F.max(F.when(F.col("q") == F.lit(x), F.col("quantile"))).alias(a)
        for x, a in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))]).withColumn(
        "iqr", F.col("q3") - F.col("q1"))
    # One row per column: a bounded broadcast.
    j = long.join(F.broadcast(stats), "column")
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    # Values outside the whiskers are exactly the values outside the fences (each whisker is
    # the most extreme value inside its fence), so one aggregation gives both.
    agg = j.groupBy("column", "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("value") >= lo_f, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= hi_f, F.col("value"))).alias("upper_whisker"),
        F.count_if((F.col("value") < lo_f) | (F.col("value") > hi_f)).alias("n_outliers"),
    )
    return agg.select("column", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "n_outliers")


def pair_density(df: DataFrame, cols: list, bins: int = 10) -> DataFrame:
    """Joint counts of binned values for each column pair (a before b); non-zero cells only."""
    stats = df.select(*[F.struct(F.min(q(c)).cast("double"), F.max(q(c)).cast("double")).alias(c)
                        for c in cols]).first()
    bexpr = {}
    for c in cols:
        lo, hi = stats[c][0], stats[c][1]
        x = F.col(q(c)).cast("double")
        if lo is None:
            bexpr[c] = F.lit(None).cast("int")
        elif hi == lo:
            bexpr[c] = F.when(x.isNotNull(), F.lit(0))
        else:
            bexpr[c] = F.when(x.isNotNull(), F.least(F.floor(F.lit(bins) * (x - F.lit(lo)) / F.lit(hi - lo)),
                                                     F.lit(bins - 1))).cast("int")
    pairs = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                      bexpr[a].alias("bin_a"), bexpr[b].alias("bin_b"))
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.*").filter(
        F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("count"))


def kernel_density(df: DataFrame, col: str, points: int = 1000) -> DataFrame:
    """Gaussian kernel density on a fixed grid (Scott-style bandwidth s * n^(-1/5)).

    Each distinct value (weighted by its count) contributes to every grid point
    inside the native plan (generate plus partial aggregation), so the work
    spreads over all tasks and only one partial sum per grid point and task is
    shuffled.
    """
    vals = df.select(F.col(q(col)).cast("double").alias("v")).filter(F.col("v").isNotNull())
    st = vals.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                  F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, s, lo, hi = st["n"], st["s"], st["lo"], st["hi"]
    spark = df.sparkSession
    if not n:
        return spark.createDataFrame([], "i int, x double, density double")
    rng = hi - lo
    start, stop = lo - rng / 2.0, hi + rng / 2.0
    step = (stop - start) / (points - 1) if points > 1 else 0.0
    h = (s or 0.0) * n ** (-0.2)
    xs = F.lit(start) + F.col("i").cast("double") * F.lit(step)
    if not h or h <= 0:
        grid = spark.range(points).select(F.col("id").cast("int").alias("i")).withColumn("x", xs)
        return grid.withColumn("density", F.lit(None).cast("double"))
    c = 1.0 / (math.sqrt(2 * math.pi) * h * n)
    # Repeated values are collapsed first (exact: each carries its count), so the
    # kernel work grows with distinct values rather than rows.
    distinct = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    exploded = distinct.select("v", "w", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    z = (xs - F.col("v")) / F.lit(h)
    dens = exploded.groupBy("i").agg((F.sum(F.col("w") * F.exp(-0.5 * z * z)) * F.lit(c)).alias("density"))
    return dens.select(F.col("i").cast("int").alias("i"), xs.alias("x"), "density")


def pivot_wide(df: DataFrame, index: list, column: str, value: str, levels: list) -> DataFrame:
    """Long to wide over a bounded list of levels; duplicates are averaged."""
    return df.groupBy(*index).pivot(column, levels).avg(value)


def unpivot_long(df: DataFrame, ids: list, cols: list, name: str = "variable", value: str = "value") -> DataFrame:
    return df.unpivot(ids, cols, name, value)


def event_indicators(events: DataFrame, keys: list, category: str, levels: list,
                     fmt: str = "{level}_count") -> DataFrame:
    """One count column per category level for each key (zero, not null, when absent)."""
    return events.groupBy(*keys).agg(*[
        F.count_if(F.col(category) == F.lit(lv)).alias(fmt.format(level=lv)) for lv in levels])
