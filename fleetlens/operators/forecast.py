"""Forecasting operators: seasonal naive, one-step and recursive linear
forecasts, and an additive trend-plus-seasonality model.

Forecast inputs are per-series and bounded by the calendar (weeks or days of
one series), so the sequential parts run per series in ``applyInPandas``
while Spark spreads the series over tasks.  The additive model follows
Taylor and Letham, *Forecasting at Scale* (2018): a piecewise-linear trend
with yearly (order 10) and weekly (order 3) Fourier terms, fitted to
``log(y)`` by ridge regression, with a band from the residual spread.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seasonal_naive(df: DataFrame, keys: list, position: str, y: str, period: int = 52) -> DataFrame:
    """``y[n - period]^2 / y[n - 2 period]`` by position; null when missing or divided by 0."""
    w = Window.partitionBy(*keys).orderBy(position)
    out = df.withColumns({"lag52": F.lag(y, period).over(w), "lag104": F.lag(y, 2 * period).over(w)})
    return out.withColumn("forecast", F.when(F.col("lag104") != 0, F.col("lag52") * F.col("lag52") / F.col("lag104")))


def linear_features(df: DataFrame, keys: list, position: str, y: str, lags: int = 4, period: int = 52,
                    fill_lags: bool = False) -> tuple:
    """Lags 1..lags, trend, log(1 + trend), trend^2 and ``period`` season indicators.

    Returns (frame with ``features`` array column, feature names).
    """
    w = Window.partitionBy(*keys).orderBy(position)
    p = F.col(position).cast("double")
    cols = [F.lag(F.col(y), i).over(w) for i in range(1, lags + 1)]
    names = [f"lag{i}" for i in range(1, lags + 1)] + ["trend", "log_trend", "trend_sq"] + [
        f"season_{i}" for i in range(period)]
    m = F.pmod(F.col(position), F.lit(period))
    feats = cols + [p, F.log1p(p), p * p] + [(m == i).cast("double") for i in range(period)]
    return df.withColumn("features_arr", F.array(*feats)), names


def recursive_linear(keys: list, position: str, y: str, start_col: str, coef: list, intercept: float,
                     lags: int = 4, period: int = 52):
    """Per-series function for ``applyInPandas``: predictions fed back as later lags.

    Rows before ``start_col`` (the first forecast position) supply true lags.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(position)
        start = int(pdf[start_col].iloc[0])
        values = dict(zip(pdf[position].astype(int), pdf[y].astype(float)))
        preds = {}
        out_pos, out_pred = [], []
        for pos in pdf[position].astype(int):
            if pos < start:
                continue
            x = []
            for i in range(1, lags + 1):
                src = pos - i
                x.append(preds[src] if src >= start else values.get(src, np.nan))
            pf = float(pos)
            x += [pf, math.log1p(pf), pf * pf]
            season = [0.0] * period
            season[pos % period] = 1.0
            x += season
            val = float(np.dot(coef, x) + intercept)
            preds[pos] = val
            out_pos.append(pos)
            out_pred.append(val)
        res = pd.DataFrame({position: out_pos, "recursive": out_pred})
        for k in keys:
            res[k] = pdf[k].iloc[0]
        return res[keys + [position, "recursive"]]

    return run


def additive_forecast(keys: list, ds: str, y: str, periods: int = 60, n_changepoints: int = 25,
                      yearly: int = 10, weekly: int = 3, ridge: float = 1.0, z: float = 1.2816):
    """Per-series function for ``applyInPandas``: fit log(y), forecast ``periods`` days ahead.

    Output columns: keys, ds, actual (null for future days), yhat, yhat_lower, yhat_upper.
    """

    def design(days: np.ndarray, t0: float, span: float, cps: np.ndarray) -> np.ndarray:
        t = (days - t0) / span
        cols = [np.ones_like(t), t]
        cols += [np.maximum(0.0, t - c) for c in cps]
        for order, per in ((yearly, 365.25), (weekly, 7.0)):
            for k in range(1, order + 1):
                ang = 2.0 * np.pi * k * days / per
                cols += [np.sin(ang), np.cos(ang)]
        return np.column_stack(cols)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ds)
        dates = pd.to_datetime(pdf[ds]).values.astype("datetime64[D]")
        days = dates.astype(np.int64).astype(float)
        yv = pdf[y].astype(float).values
        ly = np.log(yv)
        t0 = days[0]
        span = max(days[-1] - days[0], 1.0)
        hist_t = (days - t0) / span
        n_cp = min(n_changepoints, max(len(days) - 2, 0))
        cps = np.quantile(hist_t[: max(int(len(hist_t) * 0.8), 1)], np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp else np.array([])
        X = design(days, t0, span, cps)
        pen = np.full(X.shape[1], ridge)
        pen[:2] = 1e-6
        beta = np.linalg.solve(X.T @ X + np.diag(pen), X.T @ ly)
        resid = ly - X @ beta
        sigma = float(np.std(resid, ddof=1)) if len(resid) > 1 else 0.0
        future = days[-1] + np.arange(1, periods + 1, dtype=float)
        all_days = np.concatenate([days, future])
        fit = design(all_days, t0, span, cps) @ beta
        out = pd.DataFrame({
            ds: (all_days.astype(np.int64)).astype("datetime64[D]"),
            "actual": np.concatenate([yv, np.full(periods, np.nan)]),
            "yhat": np.exp(fit),
            "yhat_lower": np.exp(fit - z * sigma),
            "yhat_upper": np.exp(fit + z * sigma),
        })
        out[ds] = pd.to_datetime(out[ds]).dt.date
        for k in keys:
            out[k] = pdf[k].iloc[0]
        return out[keys + [ds, "actual", "yhat", "yhat_lower", "yhat_upper"]]

    return run


def future_frame(df: DataFrame, keys: list, ds: str, periods: int = 60) -> DataFrame:
    """History dates plus ``periods`` following days per series (``is_future`` marks the new rows)."""
    last = df.groupBy(*keys).agg(F.max(ds).alias("__last"))
    fut = last.select(*keys, F.explode(F.sequence(F.date_add("__last", 1), F.date_add("__last", periods))).alias(ds))
    return df.select(*keys, ds).withColumn("is_future", F.lit(False)).unionByName(
        fut.withColumn("is_future", F.lit(True)))
