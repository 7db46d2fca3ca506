"""Streaming jobs on small files landed by the test, with a stop and restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators.anomaly import PewmaState
from fleetlens.session import new_output_path, settings
from fleetlens.sources.tables import SCHEMAS
from fleetlens.streaming import devices as sdev
from fleetlens.streaming import telemetry as stel


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)


def test_triage_stream_restart_and_repeats(spark):
    base = new_output_path(spark, "stream-triage")
    t = dt.datetime(2022, 1, 1)
    # Made-up device messages for this test.
    first = [(1, 10, "shadow/update/delta", t, '{"version": 1, "state": {"light": "R"}}'),
             (2, 10, "shadow/update/accepted", t + dt.timedelta(minutes=1),
              '{"version": 2, "state": {"desired": {"light": "G"}, "reported": {"light": "R"}}}')]
    second = [(2, 10, "shadow/update/accepted", t + dt.timedelta(minutes=1),
               '{"version": 2, "state": {"desired": {"light": "G"}, "reported": {"light": "R"}}}'),
              (3, 11, "shadow/update/rejected", t + dt.timedelta(minutes=2), '{"code": 400, "message": "x"}'),
              (4, 11, "shadow/update/delta", t + dt.timedelta(minutes=3), '{"version": 5, "state": {')]
    schema = SCHEMAS["device_messages"]
    _land(spark, first, schema, base + "/source/a")
    sdev.run_triage(spark, base + "/source", base + "/out", base + "/ckpt")
    _land(spark, second, schema, base + "/source/b")
    sdev.run_triage(spark, base + "/source", base + "/out", base + "/ckpt")
    got = {r["msg_id"]: (r["status"], r["version"], r["code"], r["light"]) for r in sdev.read_triage(spark, base + "/out").collect()}
    assert got == {1: ("delta", 1, None, "R"), 2: ("accepted", 2, None, "G"), 3: ("rejected", None, 400, None),
                   4: ("malformed", None, None, None)}
    assert spark.read.parquet(base + "/out/quarantine").count() == 1


def test_very_late_messages_stay(spark):
    base = new_output_path(spark, "stream-late")
    t = dt.datetime(2022, 1, 5)
    schema = SCHEMAS["device_messages"]
    # Made-up device messages for this test; the last ones are up to four days late.
    for i, late in enumerate((0, 0, 7, 96)):
        row = (i, 10, "shadow/update/delta", t - dt.timedelta(hours=late), '{"version": 1, "state": {"light": "R"}}')
        _land(spark, [row], schema, f"{base}/source/{i}")
        sdev.run_triage(spark, base + "/source", base + "/out", base + "/ckpt")
    assert sorted(r["msg_id"] for r in sdev.read_triage(spark, base + "/out").collect()) == [0, 1, 2, 3]


def test_window_stats_stream_closes_windows(spark):
    base = new_output_path(spark, "stream-windows")
    t = dt.datetime(2022, 1, 1)
    rows = [(t + dt.timedelta(minutes=30 * i), 1, float(i), 1.0, 1.0, 1.0, t + dt.timedelta(minutes=30 * i + 1))
            for i in range(12)]
    far = dt.datetime(2030, 1, 1)
    schema = SCHEMAS["telemetry"]
    _land(spark, rows[:6], schema, base + "/source/a")
    stel.run_window_stats(spark, base + "/source", base + "/out", base + "/ckpt")
    _land(spark, rows[6:] + [(far, 2, 0.0, 0.0, 0.0, 0.0, far)], schema, base + "/source/b")
    stel.run_window_stats(spark, base + "/source", base + "/out", base + "/ckpt")
    out = stel.read_window_stats(spark, base + "/out").filter("machine_id = 1")
    tumbling = sorted((r["window_start"], r["n"], r["volt_mean"]) for r in out.filter("width_hours = 3").collect())
    assert tumbling == [(t, 6, 2.5), (t + dt.timedelta(hours=3), 6, 8.5)]
    assert out.filter("width_hours = 24").agg(F.max("n")).first()[0] == 12


def _readings(base, hours, machine=1, received=None):
    """Made-up readings on the hour; volt and the others are constant, vibration jumps at the end."""
    return [(base + dt.timedelta(hours=h), machine, 1.0, 1.0, 1.0, 40.0 + h % 3 + (100 if h == 199 else 0), received or base + dt.timedelta(hours=h))
            for h in hours]


def test_pewma_stream_releases_in_order_and_counts_late_rows(spark):
    base = new_output_path(spark, "stream-pewma")
    t = dt.datetime(2022, 1, 1)
    far = dt.datetime(2030, 1, 1)
    schema = SCHEMAS["telemetry"]
    resent = [(t + dt.timedelta(hours=50), 1, 1.0, 1.0, 1.0, 77.0, far)]
    slices = [_readings(t, range(60, 73)), _readings(t, range(0, 60)) + _readings(t, range(0, 5)) + _readings(t, range(73, 100)), resent + _readings(t, range(100, 200)),
              _readings(t, [3, 4, 5]), [(far, 2, 0.0, 0.0, 0.0, 0.0, far)], _readings(t, [7]), [(far, 2, None, None, None, None, far)]]
    for i, rows in enumerate(slices):  # a stop and a restart after every slice
        _land(spark, rows, schema, f"{base}/source/{i}")
        stel.run_pewma(spark, base + "/source", base + "/out", base + "/ckpt")
    found = stel.read_pewma(spark, base + "/out").orderBy("reading_time").collect()
    state, expected = PewmaState(), []
    for h in range(200):
        x = 77.0 if h == 50 else 40.0 + h % 3 + (100 if h == 199 else 0)
        state.update(x, 20, 0.99, 0.5)
        expected.append((t + dt.timedelta(hours=h), x, state.mean))
    assert [(r.reading_time, r.value, r["mean"]) for r in found] == expected
    assert found[-1].flag and not found[-2].flag
    assert stel.dropped_late(spark, base + "/out") == 4


def test_windows_begin_on_whole_hours_in_any_session_zone(spark):
    base = new_output_path(spark, "stream-zone")
    t = dt.datetime(2022, 3, 27)
    rows = _readings(t, range(6)) + [(dt.datetime(2030, 1, 1), 2, 0.0, 0.0, 0.0, 0.0, t)]
    _land(spark, rows, SCHEMAS["telemetry"], base + "/source/a")
    _land(spark, rows[-1:], SCHEMAS["telemetry"], base + "/source/b")
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        stel.run_window_stats(spark, base + "/source", base + "/out", base + "/ckpt")
        out = stel.read_window_stats(spark, base + "/out").filter("machine_id = 1 and width_hours = 3").orderBy("window_start").collect()
    assert [(r.window_start, r.window_end, r.n) for r in out] == [(t, t + dt.timedelta(hours=3), 3), (t + dt.timedelta(hours=3), t + dt.timedelta(hours=6), 3)]


def test_ingest_survives_a_replayed_batch(spark):
    base = new_output_path(spark, "stream-ingest")
    t = dt.datetime(2022, 1, 31, 23)
    first = spark.createDataFrame(_readings(t, [0, 1]) + [(t, 1, None, None, None, None, t)], SCHEMAS["telemetry"])
    second = spark.createDataFrame(_readings(t, [0], received=dt.datetime(2023, 1, 1)), SCHEMAS["telemetry"])
    for batch_id, batch in ((0, first), (1, second), (1, second), (0, first)):
        stel.append_batch(batch, batch_id, base)
    found = {r.reading_time: (r.received_at, r.n_copies) for r in stel.read_clean(spark, base).collect()}
    assert found == {t: (dt.datetime(2023, 1, 1), 3), t + dt.timedelta(hours=1): (t + dt.timedelta(hours=1), 1)}
    assert spark.read.parquet(base + "/quarantine").count() == 1


def test_files_landed_together_are_one_batch(spark):
    base = new_output_path(spark, "stream-files")
    t = dt.datetime(2022, 1, 1)
    far = dt.datetime(2030, 1, 1)
    for name, rows in (("a", _readings(t, range(300, 303))), ("b", _readings(t, range(3))), ("c", [(far, 2, 0.0, 0.0, 0.0, 0.0, far)])):
        _land(spark, rows, SCHEMAS["telemetry"], f"{base}/source/{name}")
        if name != "a":  # the older readings of the second file land with the first
            stel.run_window_stats(spark, base + "/source", base + "/out", base + "/ckpt")
    out = stel.read_window_stats(spark, base + "/out").filter("machine_id = 1 and width_hours = 3").orderBy("window_start").collect()
    assert [(r.window_start, r.n) for r in out] == [(t, 3), (t + dt.timedelta(hours=300), 3)]


def test_pewma_drops_nothing_of_files_landed_together(spark):
    base = new_output_path(spark, "stream-pewma-files")
    t = dt.datetime(2022, 1, 1)
    _land(spark, _readings(t, range(300, 303)), SCHEMAS["telemetry"], base + "/source/a")
    _land(spark, _readings(t, range(3)), SCHEMAS["telemetry"], base + "/source/b")
    stel.run_pewma(spark, base + "/source", base + "/out", base + "/ckpt")
    assert stel.dropped_late(spark, base + "/out") == 0
    assert [r.value for r in stel.read_pewma(spark, base + "/out").orderBy("reading_time").collect()] == [40.0, 41.0, 42.0]
