"""Air-quality jobs: cleaned hourly series, supervised frames and splits,
weekly seasonal-naive and linear forecasts, daily additive forecasts,
profiling (box plots, pair densities, kernel density) and boosted next-hour
forecasters."""

from __future__ import annotations

from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.columns import inverse_minmax, timestamp_from_parts
from fleetlens.operators import evaluate, forecast, prepare, profile, timeseries
from fleetlens.operators.models import fit_least_absolute
from fleetlens.session import materialize, new_output_path, ship_package, write_report
from fleetlens.sources.tables import read_table

KEY = "station_id"
CLEAN_VARS = ["pollution", "dew", "temp", "press", "wind_dir", "wind_spd", "snow", "rain"]
CLEAN_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()), T.StructField("time", T.TimestampNTZType()),
    T.StructField("pollution", T.DoubleType()), T.StructField("dew", T.DoubleType()),
    T.StructField("temp", T.DoubleType()), T.StructField("press", T.DoubleType()),
    T.StructField("wind_dir", T.LongType()), T.StructField("wind_spd", T.DoubleType()),
    T.StructField("snow", T.DoubleType()), T.StructField("rain", T.DoubleType())])
PROFILE_COLS = ["pm25", "dewp", "temp", "pres", "iws", "snow_hours", "rain_hours"]


def air(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "air_quality")


def clean_series(raw: DataFrame, vocabulary: list) -> DataFrame:
    """Timestamps from parts, one row per (station, time) (smallest row_no wins), each
    station's first 24 times dropped, pollution nulls as 0, wind direction encoded."""
    df = raw.dropDuplicates().withColumn("time", timestamp_from_parts("year", "month", "day", "hour"))
    best = df.groupBy(KEY, "time").agg(F.min(F.struct("row_no", "pm25", "dewp", "temp", "pres", "cbwd", "iws",
                                                       "snow_hours", "rain_hours")).alias("r"))
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy("time"))
    best = best.withColumn("__rank", rank).filter(F.col("__rank") > 24)
    arr = F.array(*[F.lit(v) for v in vocabulary])
    return best.select(
        KEY, "time", F.coalesce(F.col("r.pm25"), F.lit(0.0)).alias("pollution"), F.col("r.dewp").alias("dew"),
        F.col("r.temp").alias("temp"), F.col("r.pres").alias("press"),
        (F.array_position(arr, F.col("r.cbwd")) - 1).cast("long").alias("wind_dir"),
        F.col("r.iws").alias("wind_spd"), F.col("r.snow_hours").alias("snow"), F.col("r.rain_hours").alias("rain"))


def wind_vocabulary(raw: DataFrame) -> list:
    """Sorted distinct wind directions by byte order (bounded by the compass)."""
    return prepare.sorted_levels(raw, "cbwd", limit=1000)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = air(spark, data_dir)
    return clean_series(raw, wind_vocabulary(raw))


def air_quality_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hourly series written as headered CSV, with the wind-direction vocabulary beside it."""
    raw = air(spark, data_dir)
    vocab = wind_vocabulary(raw)
    path = new_output_path(spark, "air_quality_clean")
    clean_series(raw, vocab).write.mode("error").option("header", True).csv(path + "/data")
    spark.createDataFrame([(i, v) for i, v in enumerate(vocab)], "wind_dir long, cbwd string").coalesce(1).write.mode(
        "error").json(path + "/wind_vocabulary")
    return spark.read.schema(CLEAN_SCHEMA).option("header", True).csv(path + "/data")


def supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.to_supervised(cleaned(spark, data_dir), [KEY], "time", CLEAN_VARS, "pollution", n_in=1)


def pm25_supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every variable at the previous hour against the pollution at the current hour."""
    cols = [f"var{i}_t1" for i in range(1, 9)]
    return supervised(spark, data_dir).select(KEY, "time", *cols, "target")


def ordered_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's series split by position into 60/20/20 train, validation and test."""
    return prepare.split_ordered(cleaned(spark, data_dir), [KEY], "time").select(KEY, "time", "position", "split")


# --- weekly series ------------------------------------------------------------------------

def weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly (Monday) mean of non-null pm25 per station; the first 4 weeks, at positions -4 to -1, serve as lags only."""
    df = air(spark, data_dir).dropDuplicates().withColumn("t", timestamp_from_parts("year", "month", "day", "hour"))
    d = F.to_date("t")
    monday = F.date_sub(d, F.pmod(F.dayofweek(d) + 5, F.lit(7)))
    w = df.filter(F.col("pm25").isNotNull()).groupBy(KEY, monday.cast("timestamp_ntz").alias("week_start")).agg(
        F.avg("pm25").alias("actual"))
    pos = F.row_number().over(Window.partitionBy(KEY).orderBy("week_start")) - 1
    return w.withColumn("position", (pos - 4).cast("long"))


def weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly means from position 0."""
    return weekly_means(spark, data_dir).filter(F.col("position") >= 0)


def weekly_pm25_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal naive forecast of weekly mean pollution (52 weeks back squared over 104 back)."""
    out = forecast.seasonal_naive(weekly_series(spark, data_dir), [KEY], "position", "actual", 52)
    return out.select(KEY, "week_start", "position", "actual", "lag52", "lag104", "forecast")


def naive_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, RMSE, MAE and MdAPE of the weekly seasonal naive forecast per station."""
    f = weekly_pm25_seasonal_naive(spark, data_dir).filter(F.col("forecast").isNotNull())
    e = F.col("actual") - F.col("forecast")
    ape = F.when(F.col("actual") != 0, F.abs(e) / F.col("actual"))
    g = f.groupBy(KEY).agg(F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                           F.median(ape).alias("mdape"))
    return g.select(KEY, "n", "mse", F.sqrt("mse").alias("rmse"), "mae", "mdape")


def weekly_pm25_linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best of 32 absolute-loss linear forecasters on lags, trend and season;
    one-step and recursive forecasts of the test weeks."""
    ship_package(spark)
    series = weekly_means(spark, data_dir)
    feats, _names = forecast.linear_features(series, [KEY], "position", "actual")
    split = prepare.split_ordered(feats.filter(F.col("position") >= 0), [KEY], "position", position="__pos")
    data = split.filter(F.size(F.filter("features_arr", lambda x: x.isNull())) == 0).withColumn(
        "features", array_to_vector("features_arr"))
    data = materialize(data.select(KEY, "week_start", "position", "actual", "split", "features"))
    # Weekly series are small (stations x weeks): about one partition per million rows
    # keeps each solver step a cheap job.
    data = data.coalesce(max(1, data.count() // 1_000_000))
    train, valid = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "validation")
    if train.isEmpty() or valid.isEmpty():
        return spark.createDataFrame([], f"{KEY} long, week_start timestamp_ntz, actual double, one_step double, "
                                         "recursive double")
    grid = [(reg, floor) for reg in (1e-3, 1e-2, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0) for floor in (0.001, 0.01, 0.1, 1.0)]

    def fit_one(setting):
        model = fit_least_absolute(train, "actual", *setting)
        mae = model.transform(valid).select(F.avg(F.abs(F.col("actual") - F.col("prediction")))).first()[0]
        return (float("inf") if mae is None else mae), model

    # The 32 fits are independent small jobs: submit them concurrently, as MLlib's tuners do.
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(fit_one, grid))
    best = min(enumerate(results), key=lambda t: (t[1][0], t[0]))[1]
    model = best[1]
    test = data.filter(F.col("split") == "test")
    one = model.transform(test).select(KEY, "week_start", "position", "actual", F.col("prediction").alias("one_step"))
    first = split.filter(F.col("split") == "test").groupBy(KEY).agg(F.min("position").alias("__start"))
    hist = series.join(first, KEY).filter(F.col("position") >= F.col("__start") - 4).select(
        KEY, "position", "actual", "__start")
    rec = hist.groupBy(KEY).applyInPandas(
        forecast.recursive_linear([KEY], "position", "actual", "__start", model.coefficients.toArray().tolist(),
                                  float(model.intercept)),
        f"{KEY} long, position long, recursive double")
    out = materialize(one.join(rec, [KEY, "position"], "left").select(
        KEY, "week_start", "actual", "one_step", "recursive"))
    naive = weekly_pm25_seasonal_naive(spark, data_dir).join(out.select(KEY, "week_start"), [KEY, "week_start"])
    ape = lambda f: F.when(F.col("actual") != 0, F.abs(F.col("actual") - F.col(f)) / F.col("actual"))
    report = (out.agg(F.lit("mdape_one_step").alias("metric"), F.median(ape("one_step")).alias("value"))
              .unionByName(out.agg(F.lit("mdape_recursive").alias("metric"), F.median(ape("recursive")).alias("value")))
              .unionByName(naive.agg(F.lit("mdape_seasonal_naive").alias("metric"),
                                     F.median(ape("forecast")).alias("value"))))
    write_report(report, "weekly_linear_forecast_metrics")
    return out


def daily_pm25_additive_forecast(spark: SparkSession, data_dir: str, periods: int = 60) -> DataFrame:
    """Additive trend and seasonality forecast of daily mean pollution, 60 days ahead, with a band."""
    ship_package(spark)
    df = air(spark, data_dir).dropDuplicates().withColumn("ds", F.make_date("year", "month", "day"))
    daily = df.filter(F.col("pm25").isNotNull()).groupBy(KEY, "ds").agg(F.avg("pm25").alias("y")).filter(F.col("y") > 0)
    out = daily.groupBy(KEY).applyInPandas(
        forecast.additive_forecast([KEY], "ds", "y", periods=periods),
        f"{KEY} long, ds date, actual double, yhat double, yhat_lower double, yhat_upper double")
    return out


# --- profiling ----------------------------------------------------------------------------------

def air_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of each numeric air-quality column."""
    return profile.box_stats(air(spark, data_dir), PROFILE_COLS)


def air_pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint 10 x 10 binned counts for each pair of air-quality columns."""
    return profile.pair_density(air(spark, data_dir), ["pm25", "dewp", "temp", "pres", "iws"], bins=10)


def pm25_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of pollution values on a 1000-point grid."""
    return profile.kernel_density(air(spark, data_dir), "pm25", points=1000)


# --- boosted next-hour forecasters -------------------------------------------------------------

def chronological_split(df: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Per station, the earliest ``train_fraction`` of rows by time train, the rest test."""
    return prepare.split_ordered(df, [KEY], "time", fractions=(train_fraction,), names=("train", "test"),
                                 position="__pos")


def scaled_supervised(spark: SparkSession, data_dir: str):
    frame = chronological_split(supervised(spark, data_dir))
    inputs = [f"var{i}_t1" for i in range(1, 9)]
    stats = prepare.minmax_stats(frame.filter(F.col("split") == "train"), inputs + ["target"])
    scaled = prepare.apply_minmax(frame.withColumn("target_raw", F.col("target")), stats)
    scaled = scaled.withColumn("features", array_to_vector(F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in inputs])))
    data = materialize(scaled.select(KEY, "time", "split", "features", "target", "target_raw", "var1_t1"))
    return data, stats


def pm25_sequence_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour pollution from the previous hour's scaled variables; errors in original units.

    The model predicts the change from the previous hour with a robust (Huber)
    linear regression on the eight scaled variables, so it starts from
    persistence and corrects it; predictions return to original units with the
    training statistics.
    """
    data, stats = scaled_supervised(spark, data_dir)
    lo, hi = stats["target"]
    lo, span = (lo or 0.0), ((hi or 0.0) - (lo or 0.0)) or 1.0
    previous = inverse_minmax("var1_t1", *stats["var1_t1"])
    data = data.withColumn("__prev", (previous - F.lit(lo)) / F.lit(span)).withColumn(
        "__delta", F.col("target") - F.col("__prev"))
    model = LinearRegression(featuresCol="features", labelCol="__delta", loss="huber", maxIter=100).fit(
        data.filter(F.col("split") == "train"))
    pred = model.transform(data.filter(F.col("split") == "test"))
    pred = pred.withColumn("predicted", (F.col("__prev") + F.col("prediction")) * F.lit(span) + F.lit(lo))
    out = materialize(pred.select(KEY, "time", F.col("target_raw").alias("actual"), "predicted",
                                  (F.col("target_raw") - F.col("predicted")).alias("residual")))
    write_report(evaluate.regression_metrics(out, "actual", "predicted"), "pm25_forecaster_metrics")
    return out


def pm25_best_iteration(spark: SparkSession, data_dir: str, iterations: int = 25) -> DataFrame:
    """Validation mean absolute error of a 25-iteration boosted regressor at each iteration."""
    data, stats = scaled_supervised(spark, data_dir)
    lo, hi = stats["target"]
    model = GBTRegressor(featuresCol="features", labelCol="target", maxIter=iterations, maxDepth=5,
                         seed=5).fit(data.filter(F.col("split") == "train"))
    errs = model.evaluateEachIteration(data.filter(F.col("split") == "test"), "absolute")
    scale = (hi or 0) - (lo or 0)
    rows = [(i + 1, float(e) * scale) for i, e in enumerate(errs)]
    best = min(range(len(rows)), key=lambda i: (rows[i][1], i))
    return spark.createDataFrame([(i, v, idx == best) for idx, (i, v) in enumerate(rows)],
                                 "iteration int, validation_mae double, best boolean")
