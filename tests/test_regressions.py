"""Cases that once gave wrong results; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.functions.columns import minmax
from fleetlens.plans import air, devices
from fleetlens.sources import files


def test_minmax_of_a_constant_column_keeps_nulls(spark):
    rows = spark.createDataFrame([(5.0,), (None,)], "x double").select(minmax("x", F.lit(5.0), F.lit(5.0)).alias("y"))
    assert [r.y for r in rows.collect()] == [0.0, None]


def test_text_after_a_json_object_is_not_an_object(spark):
    texts = ['{"a":1} x', '{"a":1}', ' {"a":[1,{"b":2}]} ', '{"a":1},"z":2', '{"a":1}]', "[1]", '{"a":', "{}", None]
    rows = spark.createDataFrame([(t,) for t in texts], "payload string").select(devices.is_json_object().alias("ok"))
    assert [bool(r.ok) for r in rows.collect()] == [False, True, True, False, False, False, False, True, False]


def test_csv_keeps_microseconds(spark, tmp_path):
    time = dt.datetime(2022, 3, 4, 5, 6, 7, 123456)
    df = spark.createDataFrame([(time,)], "t timestamp_ntz")
    files.write_csv(df, str(tmp_path / "csv"))
    assert spark.read.text(str(tmp_path / "csv")).where("value like '%.123456'").count() == 1


def test_first_weeks_serve_as_lags(spark, sf001):
    weeks = air.weekly_means(spark, sf001)
    series = air.weekly_series(spark, sf001)
    assert weeks.count() == series.count() + 4 * weeks.select("station_id").distinct().count()
    assert series.agg(F.min("position")).first()[0] == 0
