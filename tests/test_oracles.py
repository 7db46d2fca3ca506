"""Each job against its expected-result SQL (DuckDB over the same Parquet files)."""

from __future__ import annotations

import pytest

from fleetlens.plans import  fleet
from fleetlens.plans.sql import load_sql

import oracle


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        for job, sql in [(fleet.time_split_folds, "time_split_folds"), (fleet.hours_to_failure, "hours_to_failure")]:
            ok, msg = oracle.compare(job(spark, sf001), load_sql(sql), sf001)
            assert ok, msg
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
