"""The manifest against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import merkle

SCHEMA = "doc_id long, text string, lang string, leaf string, tree string, digest int"
FIELDS = ["doc_id", "lang", "text"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def grow(nodes, arity):
    """The root, and per node the siblings on its way there."""
    above, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            first = i - i % arity
            above[k] += [nodes[j] for j in range(first, min(first + arity, len(nodes))) if j != i]
            at[k] = i // arity
        nodes = [digest(*nodes[i:i + arity]) for i in range(0, len(nodes), arity)]
    return nodes[0], above


@pytest.mark.parametrize("arity, levels, n", [(2, 2, 75), (3, 1, 40), (2, 8, 9), (2, 8, 1)])
def test_manifest_equals_plain_trees(spark, arity, levels, n):
    r = random.Random(n)
    langs = [None, "", "en", "en", "en", "é", "z"]
    rows = [(i * 3, r.choice([None, "", "äöü", "text " * i]), r.choice(langs)) for i in range(n)]
    table = spark.createDataFrame([(*x, "x", "y", 1) for x in r.sample(rows, n)], SCHEMA)
    groups = {}
    for i, text, lang in rows:
        groups.setdefault(lang, []).append((i, leaf(i, lang, text)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: grow([d for _, d in groups[g]], arity) for g in order}
    root, upper = grow([trees[g][0] for g in order], arity)
    expected = {i: (d, trees[g][0], root, digest(*siblings, *up)) for g, up in zip(order, upper)
                for (i, d), siblings in zip(groups[g], trees[g][1])}
    found = merkle.build_manifest(table, FIELDS, "lang", "doc_id", ["doc_id", "tree", "digest", "leaf"], arity, levels)
    assert found.columns == ["doc_id", "tree", "digest", "leaf", "subroot", "root", "path"]
    found = found.withColumns({"proof": merkle.proof_digest(), "back": merkle.fold("leaf")}).collect()
    assert {x.doc_id: (x.leaf, x.subroot, x.root, x.proof) for x in found} == expected
    assert all(x.back == root and x.tree == "y" for x in found)


def test_changed_added_and_missing_rows_are_found(spark):
    rows = [(i, f"text {i}", "en" if i % 3 else None, "", "", 0) for i in range(30)]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", "doc_id", ["doc_id"])
    rows[4] = (4, "another text", *rows[4][2:])
    rows[5] = (5, rows[5][1], None, *rows[5][3:])
    later = spark.createDataFrame(rows[:29] + [(99, "new", "en", "", "", 0)], SCHEMA)
    found = {x.doc_id: x.verified for x in merkle.verify(later, manifest, FIELDS, "doc_id").collect()}
    assert {i for i, ok in found.items() if not ok} == {4, 5, 29, 99}
    assert len(found) == 31


def test_repeated_null_and_no_rows(spark):
    rows = [(7, "same", "en", "", "", 0)] * 3 + [(None, None, None, None, None, None)] * 2
    found = merkle.build_manifest(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", "doc_id", ["doc_id"])
    found = found.withColumn("ok", merkle.fold("leaf") == F.col("root")).collect()
    assert len(found) == 5 and all(x.ok for x in found)
    assert merkle.build_manifest(spark.createDataFrame([], SCHEMA), FIELDS, "lang", "doc_id", ["doc_id"]).count() == 0
