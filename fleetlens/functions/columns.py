"""Scalar column functions.

All of these build native Catalyst expressions, so they stay inside whole-stage
code generation.  Timestamps are ``timestamp_ntz``; arithmetic on them is done
through intervals from a fixed epoch so results never depend on the session
time zone.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = _dt.datetime(1970, 1, 1)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_lit(value) -> Column:
    """A literal; datetimes become ``timestamp_ntz`` built from text, so no time zone
    (of the Python process or of the session) can shift them."""
    if isinstance(value, _dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def epoch_lit() -> Column:
    return ntz_lit(EPOCH)


def epoch_seconds(col) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz`` (zone-free)."""
    return (_c(col) - epoch_lit()).cast("long")


def epoch_seconds_exact(col) -> Column:
    """Seconds since the epoch with microsecond fraction, as a double."""
    return (_c(col) - epoch_lit()).cast("decimal(20,6)").cast("double")


def epoch_micros(col) -> Column:
    """Whole microseconds since the epoch of a ``timestamp_ntz``."""
    return ((_c(col) - epoch_lit()).cast("decimal(20,6)") * 1_000_000).cast("long")


def from_epoch_seconds(secs) -> Column:
    """``timestamp_ntz`` at a whole number of seconds after the epoch."""
    return F.timestamp_add("SECOND", _c(secs).cast("long"), epoch_lit())


def floor_time(col, every_seconds: int) -> Column:
    """Floor a timestamp to a grid of ``every_seconds`` aligned to the epoch."""
    s = epoch_seconds(col)
    return from_epoch_seconds(F.floor(s / F.lit(every_seconds)) * F.lit(every_seconds))


def round_time(col, every_seconds: int = 3600) -> Column:
    """Round to the nearest grid point, halves up (add half a step, then floor)."""
    s = epoch_seconds_exact(col) + F.lit(every_seconds / 2.0)
    return from_epoch_seconds(F.floor(s / F.lit(every_seconds)) * F.lit(every_seconds))


def hour_index(col) -> Column:
    """Whole hours since the epoch (floor)."""
    return F.floor(epoch_seconds(col) / F.lit(3600)).cast("long")


def add_hours(col, hours) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours) if isinstance(hours, int) else _c(hours), _c(col))


def elapsed(start, end, unit: str = "hours", truncate: bool = False) -> Column:
    """Time from ``start`` to ``end`` in ``seconds``, ``hours`` or ``days``.

    ``truncate`` drops the fraction (toward zero) and returns a long.
    """
    per = {"seconds": 1.0, "minutes": 60.0, "hours": 3600.0, "days": 86400.0}[unit]
    secs = (_c(end) - _c(start)).cast("decimal(20,6)").cast("double")
    value = secs / F.lit(per)
    if truncate:
        return F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).cast("long")
    return value


def parse_timestamp(col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.to_timestamp_ntz(_c(col), F.lit(fmt))


def format_timestamp(col, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.date_format(_c(col), fmt)


def timestamp_from_parts(year, month, day, hour) -> Column:
    """One ``timestamp_ntz`` from four integer columns."""
    return F.make_timestamp_ntz(_c(year), _c(month), _c(day), _c(hour), F.lit(0), F.lit(0))


def iso_utc_to_ntz(col) -> Column:
    """Parse ISO-8601 text in UTC (``...Z`` or ``+00:00``) to ``timestamp_ntz``."""
    text = F.regexp_replace(F.regexp_replace(_c(col), "Z$", ""), r"[+-]00:?00$", "")
    return F.to_timestamp_ntz(F.regexp_replace(text, "T", " "))


def normal_pdf(x, mu=0.0, sigma=1.0) -> Column:
    """Gaussian density; null when ``sigma`` is not positive."""
    xc = _c(x) if not isinstance(x, (int, float)) else F.lit(x)
    mc = _c(mu) if not isinstance(mu, (int, float)) else F.lit(mu)
    sc = _c(sigma) if not isinstance(sigma, (int, float)) else F.lit(sigma)
    z = (xc - mc) / sc
    return F.when(sc > 0, F.exp(-0.5 * z * z) / (sc * F.lit(math.sqrt(2 * math.pi))))


def softmax(scores) -> Column:
    """Softmax of an array column: subtract the maximum, exponentiate, normalise."""
    a = _c(scores)
    m = F.array_max(a)
    ex = F.transform(a, lambda v: F.exp(v - m))
    total = F.aggregate(ex, F.lit(0.0), lambda acc, v: acc + v)
    return F.transform(ex, lambda v: v / total)


def argmax(scores) -> Column:
    """0-based index of the largest element; the first wins ties."""
    a = _c(scores)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def log_sum_exp(scores) -> Column:
    a = _c(scores)
    m = F.array_max(a)
    return m + F.log(F.aggregate(a, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))


def minmax(col, lo, hi, eps: float = 0.0) -> Column:
    """``(x - lo + eps) / (hi - lo + eps)``; 0 when the range is 0 and ``eps`` is 0; null stays null."""
    x, lo_c, hi_c = _c(col), _c(lo), _c(hi)
    span = hi_c - lo_c + F.lit(eps)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(span == 0, F.lit(0.0)).otherwise((x - lo_c + F.lit(eps)) / span)


def inverse_minmax(col, lo, hi) -> Column:
    return _c(col) * (_c(hi) - _c(lo)) + _c(lo)


def binarize(col, cutoff: float = 0.5) -> Column:
    """1 when ``col > cutoff`` else 0."""
    return (_c(col) > F.lit(cutoff)).cast("int")


def bankers_round(col, scale: int = 0) -> Column:
    """Half-to-even rounding (``numpy.round``)."""
    return F.bround(_c(col), scale)


def recode(col, mapping: dict) -> Column:
    """Map values through a literal dictionary; unknown values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _c(col))


def nearest_centre(features: list, centres: dict) -> Column:
    """Struct ``(distance, name)`` of the nearest fixed centre; earliest name on ties.

    ``centres`` maps a name to a coordinate list of the same length as ``features``.
    """
    cands = []
    for name in sorted(centres):
        coords = centres[name]
        sq = None
        for f, c in zip(features, coords):
            term = (_c(f) - F.lit(float(c))) * (_c(f) - F.lit(float(c)))
            sq = term if sq is None else sq + term
        cands.append(F.struct(F.sqrt(sq).alias("distance"), F.lit(name).alias("name")))
    return F.array_min(F.array(*cands))


def reshape_tensor(col, rows: int, cols: int, scale: float = 1.0) -> Column:
    """Flat array -> ``rows x cols`` nested array, each value multiplied by ``scale``."""
    a = F.transform(_c(col), lambda v: v.cast("double") * F.lit(scale))
    return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), lambda r: F.slice(a, r * cols + 1, cols))


def flatten_tensor(col) -> Column:
    return F.flatten(_c(col))


def json_field(col, path: str) -> Column:
    """One field of JSON text by a ``$.a.b`` path, as text (null when absent or invalid)."""
    return F.get_json_object(_c(col), path)


def to_json_text(*cols) -> Column:
    return F.to_json(F.struct(*[_c(c) for c in cols]))


def starts_with_pattern(col, pattern: str) -> Column:
    """Regular-expression prefix test."""
    return _c(col).rlike("^(" + pattern + ")")
