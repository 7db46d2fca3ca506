"""Places of rows in an order, without sorting a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.llm.storage import store


def number_rows(rows: DataFrame, group: str, order: Sequence[str | Column]) -> tuple[DataFrame, int]:
    """Add ``position`` within the group, from 0 by ``order``, and the group's ``size``; also return the largest size.

    ``group`` must not be null.  Rows are dealt by range, and counts per range and group say where
    each range starts.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = store(rows.repartitionByRange(ranges, group, *order).withColumn("range", F.spark_partition_id()))
    ahead = W.partitionBy(group).orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = dealt.groupBy(group, "range").agg(F.count("*").alias("n")).select(
        group, "range", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("start"),
        F.sum("n").over(W.partitionBy(group)).alias("size"))
    place = F.row_number().over(W.partitionBy(group, "range").orderBy(*order)) - 1
    numbered = dealt.withColumn("place", place).join(starts, [group, "range"]).withColumn(
        "position", F.col("start") + F.col("place")).drop("range", "place", "start")
    return numbered, starts.agg(F.max("size")).first()[0] or 0
