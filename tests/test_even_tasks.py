"""Rows of one large class or feature stay spread over tasks."""

from pyspark.sql import functions as F

from fleetlens.operators import drift
from fleetlens.session import settings

#: Makes Spark plan as for tables of any size: nothing is small enough to be sent to all tasks unasked.
LARGE = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


def largest_share(df):
    sizes = [r["count"] for r in df.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    return max(sizes) / sum(sizes)


def test_values_of_one_feature_stay_spread(spark):
    rows = spark.range(0, 4000, 1, 8).select(F.lit("x").alias("feature"), F.col("id").cast("double").alias("value"))
    known = spark.createDataFrame([("x", 10.0, 3000.0, [100.0, 2000.0])], "feature string, min double, max double, cuts array<double>")
    with settings(spark, LARGE):
        grouped = drift._grouped(rows, known, ["feature"])
        assert largest_share(grouped) < 0.2
        assert {(r.group, r.beyond): r["count"] for r in grouped.groupBy("group", "beyond").count().collect()} == {
            (0, True): 10, (0, False): 91, (1, False): 1900, (2, False): 1000, (2, True): 999}
