"""As-of joins: for each row, the nearest row of another table before or after it in time.

Both are unions with running windows over limited stretches of time, so rows are never paired up
and a key that holds most of the data spreads over many tasks.  Times are ``timestamp_ntz`` or
numbers (then all widths are in the same unit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import epoch_seconds_exact
from fleetlens.operators.relational import q
from fleetlens.session import materialize

DAY = 86_400


def _stretch(df: DataFrame, ts: str, width: float) -> Column:
    """Number of the stretch of ``width`` seconds that a time falls into."""
    seconds = F.col(q(ts)) if isinstance(df.schema[ts].dataType, T.NumericType) else epoch_seconds_exact(q(ts))
    return F.floor(seconds / F.lit(width)).cast("long")


def _candidates(right: DataFrame, keys: list, right_ts: str, values: list, right_order: list, width: float) -> DataFrame:
    """Rows that can be matched: key, stretch, time, and order and values in one column."""
    known = right.dropna(subset=[q(c) for c in [*keys, right_ts]])
    return known.select(*[F.col(q(k)) for k in keys], _stretch(right, right_ts, width).alias("__stretch"), F.col(q(right_ts)).alias("__t"), F.struct(
        F.struct(F.col(q(right_ts)).alias("t"), *[F.col(q(c)).alias(f"o{i}") for i, c in enumerate(right_order)]).alias("order"),
        F.struct(*[F.col(q(v)).alias(f"v{i}") for i, v in enumerate(values)]).alias("values")).alias("__right"))


def _asking(left: DataFrame, keys: list, left_ts: str, width: float) -> DataFrame:
    return left.select(*[F.col(q(k)) for k in keys], _stretch(left, left_ts, width).alias("__stretch"), F.col(q(left_ts)).alias("__t"),
                       F.struct(*[F.col(q(c)) for c in left.columns]).alias("__left"))


def _answers(rows: DataFrame, left: DataFrame, match: Column, values: list, right_ts: str, prefix: str) -> DataFrame:
    found = rows.withColumn("__match", match).filter("__left is not null")
    return found.select(*[F.col("__left").getField(c).alias(c) for c in left.columns],
                        *[F.col(f"__match.values.v{i}").alias(prefix + v) for i, v in enumerate(values)],
                        F.col("__match.order.t").alias(prefix + right_ts))


def asof_backward(left: DataFrame, right: DataFrame, keys: list, left_ts: str, right_ts: str, values: list,
                  inclusive: bool = True, right_order: list | None = None, prefix: str = "", stretch: float = DAY) -> DataFrame:
    """For each left row, the latest right row with ``right_ts <= left_ts`` (``<`` unless inclusive).

    Among right rows at one time the last in ``right_order`` wins.  Adds ``values`` and ``right_ts``
    (prefixed) to the left rows; they are null when nothing precedes or a key or time is null.

    Time is cut into stretches.  Each begins with the last right row of the stretches before it,
    which takes one row per key and stretch, and is then worked through on its own.
    """
    rows = materialize(_asking(left, keys, left_ts, stretch).unionByName(
        _candidates(right, keys, right_ts, values, right_order or [], stretch), allowMissingColumns=True))
    names = [F.col(q(k)) for k in keys]
    ahead = W.partitionBy(*names).orderBy("__stretch").rowsBetween(W.unboundedPreceding, -1)
    carried = (rows.groupBy(*names, "__stretch").agg(F.max_by("__right", "__right.order").alias("__right"))
               .withColumn("__right", F.last("__right", ignorenulls=True).over(ahead)).filter("__right is not null"))
    asks = F.col("__left").isNotNull()
    # A carried row has no time and comes first.
    order = W.partitionBy(*names, "__stretch").orderBy(
        F.col("__t").asc_nulls_first(), asks if inclusive else ~asks, F.col("__right.order").asc_nulls_first())
    latest = F.last("__right", ignorenulls=True).over(order.rowsBetween(W.unboundedPreceding, W.currentRow))
    return _answers(rows.unionByName(carried, allowMissingColumns=True), left, F.when(F.col("__t").isNotNull(), latest), values, right_ts, prefix)


def asof_forward(left: DataFrame, right: DataFrame, keys: list, left_ts: str, right_ts: str, values: list, tolerance: float,
                 inclusive: bool = True, right_order: list | None = None, prefix: str = "") -> DataFrame:
    """For each left row, the next right row with ``left_ts <= right_ts <= left_ts + tolerance`` (the first ``<`` unless inclusive).

    Among right rows at one time the first in ``right_order`` wins.  Adds ``values`` and ``right_ts``
    (prefixed) to the left rows; they are null when nothing follows in time or a key or time is null.

    Time is cut into stretches as long as the tolerance, so a match lies in the row's own stretch
    or the next one; right rows stand in both.
    """
    there = _candidates(right, keys, right_ts, values, right_order or [], tolerance)
    there = there.withColumn("__stretch", F.explode(F.array(F.col("__stretch"), F.col("__stretch") - 1)))
    rows = _asking(left, keys, left_ts, tolerance).unionByName(there, allowMissingColumns=True)
    asks = F.col("__left").isNotNull()
    order = W.partitionBy(*[F.col(q(k)) for k in keys], "__stretch").orderBy(
        F.col("__t").desc_nulls_last(), asks if inclusive else ~asks, F.col("__right.order").desc_nulls_last())
    following = F.last("__right", ignorenulls=True).over(order.rowsBetween(W.unboundedPreceding, W.currentRow))
    if isinstance(left.schema[left_ts].dataType, T.NumericType):
        limit = F.col("__t") + F.lit(tolerance)
    else:
        limit = F.col("__t") + F.make_dt_interval(secs=F.lit(tolerance))
    rows = rows.withColumn("__following", following)
    return _answers(rows, left, F.when(F.col("__following.order.t") <= limit, F.col("__following")), values, right_ts, prefix)
