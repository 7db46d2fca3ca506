"""As-of joins against pairs formed in plain Python: ties, gaps, null keys and times, and one key with most rows."""

import datetime as dt
import random

import pytest

from fleetlens.operators.asof import asof_backward, asof_forward

START = dt.datetime(2022, 3, 1)


def rows(n, seed):
    r = random.Random(seed)
    out = []
    for i in range(n):
        key = r.choice([1, 1, 1, 2, 3, None])
        at = None if r.random() < 0.05 else START + dt.timedelta(seconds=r.randint(0, 400) * 900 + r.choice([0, 0.25]))
        out.append((key, at, i))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    left, right = rows(400, 1), rows(300, 2)
    right = [(k, t, i % 7, i) for k, t, i in right]
    return (left, right, spark.createDataFrame(left, "key long, at timestamp_ntz, `row id` long"),
            spark.createDataFrame(right, "key long, seen timestamp_ntz, prio long, value long"))


def expected(left, right, fits, pick, best):
    out = {}
    for key, at, i in left:
        near = [(t, prio, v) for k, t, prio, v in right if k is not None and k == key and None not in (t, at) and fits(at, t)]
        near = [(t, prio, v) for t, prio, v in near if t == pick(x[0] for x in near)]
        out[i] = (near[0][0], {v for _, prio, v in near if prio == best(x[1] for x in near)}) if near else (None, {None})
    return out


def check(found, wanted):
    found = {r["row id"]: (r.seen, r.value) for r in found.collect()}
    assert found.keys() == wanted.keys()
    for i, (at, values) in wanted.items():
        assert found[i][0] == at and found[i][1] in values


@pytest.mark.parametrize("inclusive", [True, False])
def test_latest_before(tables, inclusive):
    left, right, a, b = tables
    wanted = expected(left, right, (lambda at, t: t <= at) if inclusive else (lambda at, t: t < at), max, max)
    for stretch in (3600, 86_400, 10**9):
        check(asof_backward(a, b, ["key"], "at", "seen", ["value"], inclusive, ["prio"], stretch=stretch), wanted)


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("hours", [0.5, 6])
def test_next_within_tolerance(tables, inclusive, hours):
    left, right, a, b = tables
    limit = dt.timedelta(hours=hours)
    wanted = expected(left, right, lambda at, t: (t >= at if inclusive else t > at) and t - at <= limit, min, min)
    check(asof_forward(a, b, ["key"], "at", "seen", ["value"], hours * 3600, inclusive, ["prio"]), wanted)
    assert any(at for at, _ in wanted.values()) and not all(at for at, _ in wanted.values())


def test_numbers_as_times_and_empty_tables(spark):
    left = spark.createDataFrame([(1, 5), (1, 9)], "k long, t long")
    right = spark.createDataFrame([(1, 7, "a"), (1, 12, "b")], "k long, t2 long, v string")
    assert [r.v for r in asof_forward(left, right, ["k"], "t", "t2", ["v"], 2).orderBy("t").collect()] == ["a", None]
    assert [r.v for r in asof_backward(left, right, ["k"], "t", "t2", ["v"], stretch=4).orderBy("t").collect()] == [None, "a"]
    assert asof_backward(left.limit(0), right, ["k"], "t", "t2", ["v"]).count() == 0
    assert [r.v for r in asof_forward(left, right.limit(0), ["k"], "t", "t2", ["v"], 2).collect()] == [None, None]


def test_a_hot_key_spreads_over_tasks(spark):
    left = spark.range(2000).selectExpr("1 as k", "id * 60 as t")
    right = spark.range(0, 2000, 50).selectExpr("1 as k", "id * 60 as t2", "id as v")
    from pyspark.sql import functions as F

    found = asof_backward(left, right, ["k"], "t", "t2", ["v"], stretch=3600)
    assert found.filter("v = (t div 3000) * 50").count() == 2000
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(per_task) > 2 and max(per_task) < 1500
