"""The remaining generic operators on rows built in the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions import columns as C
from fleetlens.operators import prepare, profile, relational as R, timeseries as TS

H = dt.datetime(2022, 1, 1)


def hours(n):
    return [H + dt.timedelta(hours=i) for i in range(n)]


def test_resample_and_downsample(spark):
    df = spark.createDataFrame([(1, t, float(i) if i != 1 else None) for i, t in enumerate(hours(6))],
                               "k long, ts timestamp_ntz, v double")
    r = {x["bucket_time"]: (x["v_mean"], x["v_std"]) for x in TS.resample(df, ["k"], "ts", ["v"], 3 * 3600).collect()}
    assert r[H + dt.timedelta(hours=3)] == pytest.approx((1.0, 2 ** 0.5))
    d = {x["bucket_time"]: x["v"] for x in TS.downsample_first(df, ["k"], "ts", ["v"], 3 * 3600).collect()}
    assert d == {H: 0.0, H + dt.timedelta(hours=3): 3.0}


def test_rolling_leads_backfill_slices(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(6)] + [(2, 0, None), (2, 1, 5.0)], "k long, t long, v double")
    rs = {(x["k"], x["t"]): x["v_mean_3"] for x in TS.rolling_stats(df, ["k"], "t", ["v"], n=3, stats=("mean",)).collect()}
    assert rs[(1, 1)] is None and rs[(1, 2)] == pytest.approx(1.0) and rs[(2, 1)] is None
    ld = {(x["k"], x["t"]): x["v_1"] for x in TS.add_leads(df, ["k"], "t", ["v"], [1]).collect()}
    assert ld[(1, 0)] == 1.0 and ld[(1, 5)] is None
    bf = {(x["k"], x["t"]): x["v"] for x in TS.backward_fill(df, ["k"], "t", ["v"], limit=1).collect()}
    assert bf[(2, 0)] == 5.0
    assert sorted(x["t"] for x in R.slice_rows(df.filter("k = 1"), ["k"], "t", 1, -1).collect()) == [1, 2, 3, 4]
    assert sorted(x["t"] for x in R.last_n(df, ["k"], "t", 2).filter("k = 1").collect()) == [4, 5]
    la = TS.lookahead_sequences(df.filter("k = 1"), ["k"], "t", ["v"], n=2).orderBy("t").first()
    assert la["window"] == [[0.0], [1.0]]
    sup = TS.to_supervised(df.filter("k = 1"), ["k"], "t", ["v"], "v", n_in=2).orderBy("t").first()
    assert (sup["t"], sup["var1_t2"], sup["var1_t1"], sup["target"]) == (2, 0.0, 1.0, 2.0)


def test_relational_helpers(spark):
    df = spark.createDataFrame([(1, "a b", 2.0), (2, None, None)], "id long, `col.x` string, v double")
    assert R.project(df, keep=[0, "v"]).columns == ["id", "v"]
    assert R.rename(df, lower=True, suffix="_s").columns == ["id_s", "col.x_s", "v_s"]
    assert R.select_columns(df, dtype=R.NUMERIC_TYPES) == ["id", "v"]
    assert R.cast_columns(df, {"v": "int"}).schema["v"].dataType == T.IntegerType()
    assert R.fill_missing(df, {"v": 0.0}).filter("id = 2").first()["v"] == 0.0
    assert R.drop_missing(df).count() == 1
    assert R.set_where(df, "v", "id = 1", 9.0).filter("id = 1").first()["v"] == 9.0
    assert R.group_agg(df, [], {"n": ("count", "*"), "s": ("sum", "v")}).first()[1] == 2.0
    assert R.filter_rows(df, "id > 1").count() == 1
    m = R.merge_timelines(df.select("id", "v"), spark.createDataFrame([(3, 1.0)], "id long, w double"), ["id"])
    assert m.filter("id = 3").first()["v"] == 0.0
    g = R.attach_group_stat(df, [], "v", "max")
    assert g.first()["max_v"] == 2.0
    a = R.append_rows([df.select("id"), spark.createDataFrame([(5, 1.0)], "id long, z double")])
    assert a.count() == 3 and "z" in a.columns
    t = spark.createDataFrame([([0.1, 0.7, 0.7],)], "s array<double>")
    top = R.top_class(t, "s", {0: "x", 1: "y", 2: "z"}).first()
    assert (top["top_class"], top["top_name"]) == (1, "y")
    ts = spark.createDataFrame([(h,) for h in hours(5)], "t timestamp_ntz")
    assert R.time_slice(ts, "t", H, H + dt.timedelta(hours=3), closed="left").count() == 3


def test_profile_helpers(spark):
    df = spark.createDataFrame([(1, "e1", 1.0), (1, "e2", 2.0), (2, "e1", 3.0), (2, "e1", 5.0)], "k long, c string, v double")
    vc = {x["c"]: (x["count"], x["rank"]) for x in profile.value_counts(df, "c", "rank").collect()}
    assert vc == {"e1": (3, 1), "e2": (1, 2)}
    piv = {x["k"]: x["e1"] for x in profile.pivot_wide(df, ["k"], "c", "v", ["e1", "e2"]).collect()}
    assert piv == {1: 1.0, 2: 4.0}
    ind = {x["k"]: (x["e1_count"], x["e2_count"]) for x in profile.event_indicators(df, ["k"], "c", ["e1", "e2"]).collect()}
    assert ind == {1: (1, 1), 2: (2, 0)}
    assert profile.unpivot_long(df, ["k"], ["v"]).count() == 4


def test_prepare_helpers(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "x string")
    lv = prepare.sorted_levels(df, "x")
    assert lv == ["a", "b", "c"]
    enc = {r["x0"]: r["x"] for r in prepare.label_encode(df.withColumn("x0", F.col("x")), "x", lv).collect()}
    assert enc == {"a": 0, "b": 1, "c": 2, None: None}
    oh = prepare.one_hot(df, "x", lv).first()
    assert (oh["x_a"], oh["x_b"], oh["x_c"]) == (0, 1, 0)
    ts = prepare.trend_season_features(spark.range(5).withColumnRenamed("id", "p"), "p", period=4).orderBy("p").collect()
    assert ts[4]["season_0"] == 1.0 and ts[4]["trend_sq"] == 16.0
    b = prepare.assign_batches(spark.range(7).withColumnRenamed("id", "k"), ["k"], 3)
    assert sorted((r["k"], r["batch"]) for r in b.collect())[-1] == (6, 2)
    s = prepare.sample_exact(spark.range(50).withColumnRenamed("id", "k"), "k", 0.1, seed=3)
    assert s.count() == 5


def test_column_functions(spark):
    df = spark.createDataFrame([("2022-01-01 10:40:00", 2022, 1, 2, 3, 2.5, 0.5)],
                               "s string, y int, m int, d int, h int, x double, p double")
    r = df.select(C.parse_timestamp("s").alias("t"), C.timestamp_from_parts("y", "m", "d", "h").alias("u"),
                  C.bankers_round("x").alias("r"), C.binarize("p").alias("b"), C.normal_pdf(F.lit(0.0)).alias("n"),
                  C.softmax(F.array(F.lit(0.0), F.lit(0.0))).alias("sm")).first()
    assert r["t"] == dt.datetime(2022, 1, 1, 10, 40) and r["u"] == dt.datetime(2022, 1, 2, 3)
    assert r["r"] == 2.0 and r["b"] == 0 and r["n"] == pytest.approx(0.3989422804)
    assert r["sm"] == pytest.approx([0.5, 0.5])
    q = df.select(C.parse_timestamp("s").alias("t")).select(
        C.round_time("t").alias("rt"), C.floor_time("t", 3600).alias("ft"),
        C.elapsed(F.lit(dt.datetime(2022, 1, 1)).cast("timestamp_ntz"), "t", "hours", truncate=True).alias("e")).first()
    assert q["rt"] == dt.datetime(2022, 1, 1, 11) and q["ft"] == dt.datetime(2022, 1, 1, 10) and q["e"] == 10


def test_quantiles_equal_percentile(spark):
    import random

    rnd = random.Random(4)
    rows = [(("a" if i % 3 else "b"), rnd.choice([None, rnd.gauss(0, 5), float(rnd.randint(0, 9))])) for i in range(3000)]
    rows += [("mostly zero", float(i % 20 == 0) * i) for i in range(2000)] + [("one", 3.0), ("none", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.1, 0.25, 0.5, 0.9, 0.96, 1.0]
    got = {(r["g"], r["q"]): r["quantile"] for r in profile.exact_quantiles(df, "g", "v", qs).collect()}
    wanted = df.dropna().groupBy("g").agg(F.percentile("v", F.lit(qs)).alias("p")).collect()
    assert got == {(r["g"], x): pytest.approx(p, rel=1e-12, abs=1e-12) for r in wanted for x, p in zip(qs, r["p"])}


def test_clusters_settle_and_ties_go_to_the_lower_name(spark):
    from fleetlens.operators import segments

    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 10, 11, 12)], "x double")
    assert segments.lloyd(df, ["x"], [[0.0], [1.0]]) == [[1.0], [11.0]]
    tie = segments.assign(spark.createDataFrame([(5.0,)], "x double"), ["x"], [[0.0], [10.0]], ["B", "A"])
    assert tie.first()["segment"] == "A"


def test_concordance_matches_pair_count(spark):
    from fleetlens.operators.evaluate import concordance

    rows = [(1.0, 2.0, True), (2.0, 1.0, True), (3.0, 3.5, False), (4.0, 3.5, True), (5.0, 6.0, True)]
    df = spark.createDataFrame(rows, "t double, p double, o boolean")
    conc = comp = 0.0
    for ti, pi, oi in rows:
        for tj, pj, _ in rows:
            if oi and ti < tj:
                comp += 1
                conc += 1.0 if pi < pj else (0.5 if pi == pj else 0.0)
    assert concordance(df, "t", "p", "o") == pytest.approx(conc / comp)
