"""Near-duplicate vectors through an index of nearest reference points.

A vector is described by the few reference points (pivots) nearest to it, in order.  Vectors at a
small angle share most of them, so an inverted index over combinations of pivots brings likely
pairs together; the exact cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import store
from fleetlens.session import ship_package

#: Reference points, and how many vectors at most they are chosen from.
PIVOTS = 256
SAMPLE = 20_000
#: Largest cosine of two pivots: within a group of near copies the order of several would be chance.
APART = 0.6
#: Pivots that describe a vector, and how many of them two vectors must share.
NEAREST = 7
SHARED = 4
#: Vectors of a posting list that are compared in one piece of work.
BLOCK = 1024


def choose_pivots(vectors: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` vectors far from each other: each next one has the smallest largest cosine to those before."""
    chosen, nearest = [0], vectors @ vectors[0]
    while len(chosen) < count and nearest.min() < APART:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


def _unit(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)).astype(np.float64)


def _index(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``(node, near, key)``: the nearest pivots of each vector, nearest first, and each set of them two may share."""
    size = min(NEAREST, len(pivots))
    sets = np.array(list(combinations(range(size), min(SHARED, size))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = np.argsort(-(_unit(batch.column(1)) @ pivots.T), axis=1, kind="stable")[:, :size]
                keys = np.zeros((len(near), len(sets)), np.int64)
                for column in np.moveaxis(np.sort(near, axis=1)[:, sets], 2, 0):
                    keys = keys * len(pivots) + column
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(near.astype(np.int32))), pa.array(list(keys))],
                                                 ["node", "near", "keys"])

    return vectors.select("node", "unit").mapInArrow(run, "node long, near array<int>, keys array<long>")


def _first_shared(a: np.ndarray, b: np.ndarray, pivots: int) -> np.ndarray:
    """The least key that two rows of nearest pivots share; every linked pair is counted under that one only."""
    common = np.sort(np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, pivots), axis=1)
    key = np.zeros(len(a), np.int64)
    for column in common[:, :min(SHARED, a.shape[1])].T:
        key = key * pivots + column
    return key


def _compare(groups: DataFrame, threshold: float, pivots: int) -> DataFrame:
    """``(a, b, n)`` from rows sorted by piece of work: links to the root of a component, and numbers of links.

    ``a, b`` connect the same vectors as all links of the piece do, and ``n`` adds up to the copies
    of the vectors linked to ``a``, so the output grows with the vectors and not with their pairs.
    """

    def piece(rows: list[tuple]) -> Iterator[tuple]:
        key, left, right = rows[0][:3]
        node = np.array([r[4] for r in rows])
        side, copies = np.array([r[3] for r in rows]), np.array([r[5] for r in rows])
        near, unit = np.array([r[6] for r in rows]), np.array([r[7] for r in rows])
        a = np.flatnonzero(side == left)
        b = a if left == right else np.flatnonzero(side == right)
        i, j = np.nonzero(unit[a] @ unit[b].T >= threshold)
        i, j = a[i], b[j]
        ahead = i < j if left == right else np.full(len(i), True)
        i, j = i[ahead], j[ahead]
        if not len(i):
            return
        first = np.concatenate([_first_shared(near[i[k:k + BLOCK * 64]], near[j[k:k + BLOCK * 64]], pivots) == key
                                for k in range(0, len(i), BLOCK * 64)])
        links = np.bincount(i[first], copies[j[first]], len(rows)) + np.bincount(j[first], copies[i[first]], len(rows))
        root = np.arange(len(rows))
        while True:
            least = root.copy()
            np.minimum.at(least, i, root[j])
            np.minimum.at(least, j, root[i])
            least = least[least]
            if (least == root).all():
                break
            root = least
        for k in np.flatnonzero((links > 0) | (root != np.arange(len(rows)))):
            yield int(node[k]), int(node[root[k]]), int(links[k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def out(found: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*found)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "b", "n"])

        for batch in batches:
            found: list[tuple] = []
            units = _unit(batch.column(7)) if batch.num_rows else ()
            for row in zip(*(batch.column(c).to_pylist() for c in range(7)), units):
                if waiting and waiting[0][:3] != row[:3]:
                    found += piece(waiting)
                    waiting = []
                waiting.append(row)
            yield out(found)
        if waiting:
            yield out(list(piece(waiting)))

    return groups.mapInArrow(run, "a long, b long, n long")


def similar_vectors(vectors: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n_links, component_id`` for every row.

    ``n_links`` counts the other vectors found at a cosine of at least ``threshold``, computed in
    double precision, and ``component_id`` is the smallest id reachable by links.  Null and zero
    vectors and those with null or non-finite components link with nothing; neither do vectors of
    different lengths.  Equal vectors are compared once.  A long posting list is cut into blocks
    and every pair of blocks is a piece of work of its own, so no list is left out and none is one
    task's burden.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    given = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    sound = ~F.exists(given, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.sqrt(F.aggregate(given, F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.when(sound & (length > 0), F.transform(given, lambda x: x / length)).alias("unit"))
    rows = store(rows.withColumn("node", F.when(F.col("unit").isNotNull(), F.xxhash64("unit"))))
    distinct = store(rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("unit").alias("unit")))

    links = None
    for (size,) in distinct.select(F.size("unit")).distinct().collect():
        same = distinct.where(F.size("unit") == size)
        sample = same.orderBy(F.xxhash64("node")).limit(SAMPLE).select("unit").toArrow().column(0).combine_chunks()
        pivots = choose_pivots(_unit(sample))
        index = store(_index(same, pivots))
        entries = index.select("node", F.explode("keys").alias("key"))
        lists = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select(
            "key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
        blocked = entries.join(lists, "key").withColumn("side", F.pmod(F.xxhash64("node", "key"), "blocks").cast("int"))
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        pieces = (blocked.select("*", other).select("key", F.least("side", "other").alias("left"), F.greatest("side", "other").alias("right"),
                                                    "side", "node")
                  .join(same.select("node", "copies", "unit"), "node").join(index.select("node", "near"), "node")
                  .select("key", "left", "right", "side", "node", "copies", "near", "unit"))
        found = _compare(pieces.repartition("key", "left", "right").sortWithinPartitions("key", "left", "right"), threshold, len(pivots))
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    links = store(links)
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("linked"))
    roots = connected_components(links)
    nodes = (distinct.drop("unit").join(counts, "node", "left").join(roots, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    first = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = nodes.join(first, "root").select("node", "component_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "node").join(nodes, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
