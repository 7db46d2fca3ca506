"""Merkle manifest of a dataset: one digest for the whole, and for each row a proof that it is part of it.

Rows with the same value of a group column form one tree, and the roots of these trees form the
top one.  The nodes of a tree are held in aligned blocks.  A block keeps each of its levels as one
string of hex digests, so that fixed-width pieces of a level are what its parents digest and what
flanks a node in its piece are that node's siblings.  The roots of the blocks are the leaves of a
tree of the same kind, until one block is left.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ranking import number_rows
from fleetlens.llm.storage import store

#: Hex digits of a digest.
WIDTH = 64
#: Consecutive nodes that share a parent.
ARITY = 2
#: Levels of a block, which has ARITY ** LEVELS nodes at most.
LEVELS = 8

MADE = ["leaf", "subroot", "root", "path"]


def row_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parents(level: Column, arity: int) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (WIDTH * arity)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * (WIDTH * arity) + 1, F.lit(WIDTH * arity)), 256)), "")


def _siblings(level: Column, at: Column, arity: int) -> Column:
    """What stands left and right of node ``at`` in its run of a level."""
    first = at - at % arity
    return F.struct(
        F.substring(level, first * WIDTH + 1, (at - first) * WIDTH).alias("left"),
        F.substring(level, (at + 1) * WIDTH + 1, (first + arity - 1 - at) * WIDTH).alias("right"))


def _grow(nodes: DataFrame, largest: int, arity: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """Trees over ``(tree, size, position, digest, row)``.

    Returns ``(tree, root, row, digest, path)`` for every node and ``(tree, root)`` for every tree.
    """
    full = arity ** levels
    powers = F.lit([arity ** k for k in range(levels)])
    height = F.size(F.filter(powers, lambda p: p < F.col("size")))
    blocks = store(
        nodes.groupBy("tree", "size", F.expr(f"position div {full}").alias("block"))
        .agg(F.sort_array(F.collect_list(F.struct("position", "digest", "row"))).alias("nodes"))
        .withColumn("levels", F.aggregate(
            F.slice(powers, F.lit(1), height), F.array(F.array_join("nodes.digest", "")),
            lambda done, _: F.concat(done, F.array(_parents(F.element_at(done, -1), arity))))))
    top = F.element_at("levels", -1)
    below = F.slice("levels", F.lit(1), F.size("levels") - 1)
    members = F.inline(F.transform("nodes", lambda n, i: F.struct(
        n["row"].alias("row"), n["digest"].alias("digest"),
        F.transform(below, lambda level, k: _siblings(level, F.floor(i / F.element_at(powers, k + 1)).cast("int"), arity)).alias("path"))))
    if largest <= full:
        return blocks.select("tree", top.alias("root"), members), blocks.select("tree", top.alias("root"))
    above, roots = _grow(blocks.select(
        "tree", F.expr(f"(size + {full - 1}) div {full}").alias("size"), F.col("block").alias("position"),
        top.alias("digest"), F.col("block").alias("row")), -(-largest // full), arity, levels)
    above = above.select("tree", "root", F.col("row").alias("block"), F.col("path").alias("upper"))
    return (blocks.join(above, ["tree", "block"]).select("tree", "root", "upper", members)
            .select("tree", "root", "row", "digest", F.concat("path", "upper").alias("path")), roots)


def _trees(nodes: DataFrame, order: Sequence[str], arity: int, levels: int) -> tuple[DataFrame, DataFrame]:
    numbered, largest = number_rows(nodes, "tree", order)
    return _grow(numbered, largest, arity, levels)


def build_manifest(docs: DataFrame, fields: Sequence[str], group_col: str, order_col: str, keep: Sequence[str] = (),
                   arity: int = ARITY, levels: int = LEVELS) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, then ``leaf, subroot, root, path``.

    ``leaf`` digests the ``fields``, ``subroot`` is the root of the row's group and ``root`` that of
    the dataset.  ``path`` lists the siblings on the way from the leaf to the root, those to the
    left and those to the right of each node, as hex text.

    While a level has more than one node, each run of ``arity`` consecutive nodes has the digest of
    their joined hex text as parent, even if the last run is a single node.  Leaves are ordered by
    ``order_col``, groups by their text in bytes; nulls come first and null is a group of its own.
    Repeated rows are leaves of their own with the same digest, side by side.  An empty table has an
    empty manifest.  A column to keep that has the name of a made one is left out.
    """
    keep = [c for c in keep if c.lower() not in MADE]
    group = F.col(group_col).cast("string")
    leaves = store(docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"), F.col(order_col).alias("order"),
        row_digest(fields).alias("digest"), F.struct(F.lit(0).alias("_"), *keep).alias("row")))
    rows, roots = _trees(leaves, ["order", "digest"], arity, levels)
    tops, _ = _trees(roots.select(F.lit("").alias("tree"), F.col("root").alias("digest"), F.col("tree").alias("row")),
                     ["row"], arity, levels)
    tops = tops.select(F.col("row").alias("tree"), F.col("root").alias("whole"), F.col("path").alias("upper"))
    return rows.join(tops, "tree").select(
        *[F.col("row").getField(c).alias(c) for c in keep], F.col("digest").alias("leaf"), F.col("root").alias("subroot"),
        F.col("whole").alias("root"), F.concat("path", "upper").alias("path"))


def fold(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf leads to along a manifest's path."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, start, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(path: str | Column = "path") -> Column:
    """SHA-256 of all siblings of a path in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def verify(docs: DataFrame, manifest: DataFrame, fields: Sequence[str], id_col: str) -> DataFrame:
    """Hold ``docs`` against a manifest that kept ``id_col``: ``id_col, verified`` for every id on either side.

    A row is verified if it leads to the manifest's root; changed, added and missing rows are not.
    Ids are taken to be unique.
    """
    found = docs.select(F.col(id_col).alias("found"), row_digest(fields).alias("found_leaf"))
    joined = manifest.select(id_col, "root", "path").join(found, F.col("found").eqNullSafe(F.col(id_col)), "full")
    return joined.select(F.coalesce(id_col, "found").alias(id_col),
                         F.coalesce(fold("found_leaf") == F.col("root"), F.lit(False)).alias("verified"))
