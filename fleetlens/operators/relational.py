"""Projections, cleaning, joins, as-of joins, sorts and set operations."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> str:
    """Backtick-quote a user-supplied column name (dots, spaces, punctuation)."""
    return "`" + name.replace("`", "``") + "`"


def project(df: DataFrame, keep: list | None = None, drop: list | None = None) -> DataFrame:
    """Select and reorder columns by name or 0-based position, then drop some."""
    cols = df.columns
    if keep is not None:
        names = [cols[k] if isinstance(k, int) else k for k in keep]
        df = df.select(*[F.col(q(n)) for n in names])
    if drop:
        names = [cols[k] if isinstance(k, int) else k for k in drop]
        df = df.drop(*names)
    return df


def rename(df: DataFrame, mapping: dict | None = None, suffix: str | None = None,
           lower: bool = False, names: list | None = None) -> DataFrame:
    """Rename by map, replace all names positionally, add a suffix or lower-case."""
    if names is not None:
        return df.toDF(*names)
    if mapping:
        df = df.withColumnsRenamed(mapping)
    if suffix:
        df = df.toDF(*[c + suffix for c in df.columns])
    if lower:
        df = df.toDF(*[c.lower() for c in df.columns])
    return df


def select_columns(df: DataFrame, dtype: type | tuple | None = None, regex: str | None = None,
                   exclude: list | None = None) -> list[str]:
    """Column names picked by Spark type, name pattern and set difference, in order."""
    out = []
    for f in df.schema.fields:
        if dtype is not None and not isinstance(f.dataType, dtype):
            continue
        if regex is not None and not re.search(regex, f.name):
            continue
        if exclude and f.name in exclude:
            continue
        out.append(f.name)
    return out


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)


def cast_columns(df: DataFrame, types: dict, safe: bool = False) -> DataFrame:
    """Cast columns; ``safe`` turns failures into null instead of raising."""
    fn = (lambda c, t: F.col(q(c)).try_cast(t)) if safe else (lambda c, t: F.col(q(c)).cast(t))
    return df.withColumns({c: fn(c, t) for c, t in types.items()})


def filter_rows(df: DataFrame, predicate) -> DataFrame:
    """Filter by a Column or a SQL expression string."""
    return df.filter(F.expr(predicate) if isinstance(predicate, str) else predicate)


def time_slice(df: DataFrame, ts: str, start=None, end=None, closed: str = "neither") -> DataFrame:
    """Keep ``start < ts < end``; ``closed`` of left/right/both makes a bound inclusive."""
    cond = F.lit(True)
    if start is not None:
        from fleetlens.functions.columns import ntz_lit

        s = ntz_lit(start)
        cond &= (F.col(ts) >= s) if closed in ("left", "both") else (F.col(ts) > s)
    if end is not None:
        from fleetlens.functions.columns import ntz_lit

        e = ntz_lit(end)
        cond &= (F.col(ts) <= e) if closed in ("right", "both") else (F.col(ts) < e)
    return df.filter(cond)


def drop_missing(df: DataFrame, subset: list | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (default: every column); names are quoted."""
    return df.na.drop(how="any", subset=[q(c) for c in (subset or df.columns)])


def fill_missing(df: DataFrame, values) -> DataFrame:
    """Fill nulls with a constant, or per column from ``{name: value}`` (names are quoted)."""
    if isinstance(values, dict):
        return df.na.fill({q(c): v for c, v in values.items()})
    return df.na.fill(values)


def set_where(df: DataFrame, col: str, predicate, value) -> DataFrame:
    pred = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.withColumn(col, F.when(pred, F.lit(value)).otherwise(F.col(q(col))))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Exact duplicate rows once (a hash shuffle on all columns: never skewed by one key)."""
    return df.dropDuplicates()


def join_features(left: DataFrame, right: DataFrame, keys: list) -> DataFrame:
    """Left equi-join; duplicate right keys multiply rows."""
    return left.join(right, on=keys, how="left")


def enrich(df: DataFrame, dim: DataFrame, key) -> DataFrame:
    """Left join to a dimension.

    No broadcast hint: Spark broadcasts the dimension only when its measured size
    is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles.
    """
    return df.join(dim, on=key, how="left")


def merge_timelines(a: DataFrame, b: DataFrame, keys: list, fill=0) -> DataFrame:
    """Full outer join on keys with a fill for the missing side."""
    out = a.join(b, on=keys, how="full")
    value_cols = [c for c in out.columns if c not in keys]
    return out.na.fill(fill, subset=value_cols) if fill is not None else out


def align_columns(frames: list, keys: list) -> DataFrame:
    """The columns of any number of frames side by side where their keys are equal.

    The rows are those of a chain of full joins: a key that a frame lacks gives nulls there, repeated
    keys multiply, and null keys match nothing.  All frames are dealt by key once, whatever their
    number.  Rows of one key meet in one task.  Columns other than the keys must have different names.
    """
    parts = [f.select(*[F.col(q(k)) for k in keys], F.struct(*[F.col(q(c)) for c in f.columns if c not in keys]).alias(f"__{i}"))
             for i, f in enumerate(frames)]
    rows = append_rows(parts)
    unmatched = reduce(lambda a, b: a | b, [F.col(q(k)).isNull() for k in keys])
    rows = rows.withColumn("__alone", F.when(unmatched, F.monotonically_increasing_id()))
    out = rows.groupBy(*[F.col(q(k)) for k in keys], "__alone").agg(*[F.collect_list(f"__{i}").alias(f"__{i}") for i in range(len(frames))])
    for i in range(len(frames)):
        out = out.withColumn(f"__{i}", F.explode_outer(f"__{i}"))
    return out.select(*[F.col(q(k)) for k in keys], *[F.col(f"__{i}").getField(c).alias(c) for i, f in enumerate(frames) for c in f.columns if c not in keys])


def attach_group_stat(df: DataFrame, keys: list, col: str, agg: str = "max", name: str | None = None) -> DataFrame:
    """Aggregate per group and attach the value to every row (no join)."""
    fn = getattr(F, agg)
    return df.withColumn(name or f"{agg}_{col}", fn(F.col(q(col))).over(Window.partitionBy(*keys)))


def forecast_vs_actual(forecast: DataFrame, actual: DataFrame, keys: list, matched_only: bool = False) -> DataFrame:
    return forecast.join(actual, on=keys, how="inner" if matched_only else "left")


def match_terms(text_col, terms: list) -> Column:
    """First term (in list order) that ``text_col`` contains, case-sensitive; null if none."""
    cands = [F.when(F.col(text_col).contains(t), F.lit(t)) for t in terms]
    return F.coalesce(*cands) if cands else F.lit(None).cast("string")


def sort_rows(df: DataFrame, order: list) -> DataFrame:
    """Sort by ``[(col, ascending), ...]`` or names; nulls last."""
    exprs = []
    for o in order:
        if isinstance(o, str):
            exprs.append(F.col(q(o)).asc_nulls_last())
        else:
            c, asc = o
            exprs.append(F.col(q(c)).asc_nulls_last() if asc else F.col(q(c)).desc_nulls_last())
    return df.orderBy(*exprs)


def first_n(df: DataFrame, order: list, n: int) -> DataFrame:
    return sort_rows(df, order).limit(n)


def last_n(df: DataFrame, keys: list, order: str, n: int) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= n).drop("__rn")


def slice_rows(df: DataFrame, keys: list, order: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """Rows at positions ``start <= pos < stop`` per key; negative ``stop`` counts from the end."""
    w = Window.partitionBy(*keys).orderBy(order)
    out = df.withColumn("__pos", F.row_number().over(w) - 1)
    if stop is not None and stop < 0:
        out = out.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        out = out.filter((F.col("__pos") >= start) & (F.col("__pos") < F.col("__n") + stop)).drop("__n")
    else:
        cond = F.col("__pos") >= start
        if stop is not None:
            cond &= F.col("__pos") < stop
        out = out.filter(cond)
    return out.drop("__pos")


def top_class(df: DataFrame, scores: str, names: dict | None = None, prefix: str = "top") -> DataFrame:
    """Best class index (first on ties), its score and optionally its name."""
    idx = (F.array_position(F.col(scores), F.array_max(F.col(scores))) - 1).cast("int")
    out = df.withColumn(f"{prefix}_class", idx).withColumn(
        f"{prefix}_score", F.element_at(F.col(scores), idx + 1))
    if names:
        from fleetlens.functions.columns import recode
        out = out.withColumn(f"{prefix}_name", recode(F.col(f"{prefix}_class"), names))
    return out


def append_rows(frames: list) -> DataFrame:
    """Union all by name; missing columns become null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def group_agg(df: DataFrame, keys: list, aggs: dict) -> DataFrame:
    """Grouped aggregates from ``{output: (function, column)}``, e.g. ``{"n": ("count", "*")}``."""
    exprs = []
    for out, (fn, col) in aggs.items():
        c = F.lit(1) if col == "*" else F.col(q(col))
        exprs.append(getattr(F, fn)(c).alias(out))
    return df.groupBy(*keys).agg(*exprs)


def distinct_keys(df: DataFrame, keys: list) -> DataFrame:
    return df.select(*keys).distinct()
