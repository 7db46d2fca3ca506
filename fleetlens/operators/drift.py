"""Whether new data still looks like what a model was trained on.

A profile keeps, for each feature, its range, nine cut points between its tenths and the share of
rows in each group that the cut points part; new rows are held against it without the old ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.profile import smallest_reaching, to_long

#: Stands for a share of 0, whose logarithm has no limit.
LEAST_SHARE = 0.0001


def _group(value: Column, cuts: Column) -> Column:
    """-1 for null, else how many distinct cut points lie below the value."""
    return F.when(value.isNull(), -1).otherwise(F.size(F.filter(F.array_distinct(cuts), lambda c: c < value)))


def _grouped(long: DataFrame, known: DataFrame, by: list) -> DataFrame:
    """Each value with its group and whether it lies beyond the feature's range.

    ``known`` has one row per feature and goes to the values: dealt by feature, each feature's values would meet in one task.
    """
    return long.join(F.broadcast(known.select("feature", "min", "max", "cuts")), "feature").select(
        *by, "value", _group(F.col("value"), F.col("cuts")).alias("group"),
        ((F.col("value") < F.col("min")) | (F.col("value") > F.col("max"))).alias("beyond"))


def _shares(long: DataFrame, by: list) -> DataFrame:
    """Share of rows per group as a map, and the counts that range checks need."""
    counted = long.groupBy(*by, "group").agg(F.count(F.lit(1)).alias("n"), F.count("value").alias("known"), F.count_if("beyond").alias("beyond"))
    return counted.groupBy(*by).agg(F.map_from_entries(F.collect_list(F.struct("group", "n"))).alias("counts"), F.sum("n").alias("rows"),
                                    F.sum("known").alias("known"), F.sum("beyond").alias("beyond"))


def profile_features(df: DataFrame, features: list) -> DataFrame:
    """One row per feature: ``feature, min, max, cuts, counts, rows``; null values are a group of their own."""
    long = to_long(df, features, name="feature")
    cuts = smallest_reaching(long, "feature", "value")
    ranges = long.groupBy("feature").agg(F.min("value").alias("min"), F.max("value").alias("max")).join(cuts, "feature", "left").withColumn(
        "cuts", F.coalesce("cuts", F.array().cast("array<double>")))
    return ranges.join(_shares(_grouped(long, ranges, ["feature"]), ["feature"]).select("feature", "counts", "rows"), "feature")


def compare_with_profile(df: DataFrame, profile: DataFrame, features: list, period: str) -> DataFrame:
    """``feature, <period>, outside, psi`` for each feature and each period with rows.

    ``outside`` is the share of known values beyond the profile's range, and ``psi`` the population
    stability index over the profile's groups: 0 for equal shares, above about 0.25 for a clear shift.
    """
    known = profile.select("feature", "min", "max", "cuts", F.col("counts").alias("trained"), F.col("rows").alias("trained_rows"))
    long = to_long(df, features, ids=[period], name="feature")
    both = _shares(_grouped(long, known, ["feature", period]), ["feature", period]).join(known, "feature")

    def share(counts: str, rows: str, group: Column) -> Column:
        found = F.coalesce(F.try_element_at(counts, group), F.lit(0)) / F.col(rows)
        return F.when(found > 0, found).otherwise(LEAST_SHARE)

    def term(total: Column, group: Column) -> Column:
        p, q = share("trained", "trained_rows", group), share("counts", "rows", group)
        return total + (q - p) * F.log(q / p)

    psi = F.aggregate(F.sequence(F.lit(-1), F.size(F.array_distinct("cuts"))), F.lit(0.0), term)
    outside = F.when((F.col("known") > 0) & F.col("min").isNotNull(), F.col("beyond") / F.col("known"))
    return both.select("feature", period, outside.alias("outside"), psi.alias("psi"))
