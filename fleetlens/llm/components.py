"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import StoredTable


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, root)`` for every node that has a link; ``root`` is the smallest node reachable.

    Alternates two contractions until nothing changes: every node hands its larger neighbours
    to its smallest neighbour, then its smaller ones.  Both keep the components as they are and
    turn each into a star around its smallest node within a number of rounds logarithmic in the
    component's size.  Minima are aggregated before the shuffle and joined back, so a node with
    very many links is no single task's work.  Links with a null end are ignored; repeated links
    and links of a node to itself do no harm; no links give no rows.
    """
    links = links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull())
    current, before = StoredTable(links.where("hi > lo").distinct()), None
    while True:
        e = current.df
        now = e.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return e.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionByName(
                e.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
        before = now
        both = e.unionByName(e.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.min("lo").alias("m")).select("hi", F.least("hi", "m").alias("m"))
        large = StoredTable(both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                            .distinct())
        least = large.df.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.df.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionByName(least.select("hi", F.col("m").alias("lo"))))
        following = StoredTable(small.distinct())
        current.discard()
        large.discard()
        current = following
