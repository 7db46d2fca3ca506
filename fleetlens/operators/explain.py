"""Per-feature contributions of tree-ensemble predictions.

Exact Shapley values with the path-dependent TreeSHAP algorithm of Lundberg,
Erion and Lee, *Consistent Individualized Feature Attribution for Tree
Ensembles* (2018).  The fitted trees (split feature, threshold, children,
leaf value and training cover of every node) are read once on the driver,
shipped with the task closure, and evaluated per Arrow batch in
``mapInPandas``.  For every row ``bias + sum(contributions)`` equals the
ensemble's prediction; ``bias`` is the cover-weighted mean prediction.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


class Tree:
    """Flat arrays for one regression tree; ``left[i] == -1`` marks a leaf."""

    def __init__(self):
        self.left, self.right, self.feature, self.threshold, self.value, self.cover = [], [], [], [], [], []

    def add(self, feature, threshold, value, cover) -> int:
        self.left.append(-1)
        self.right.append(-1)
        self.feature.append(feature)
        self.threshold.append(threshold)
        self.value.append(value)
        self.cover.append(cover)
        return len(self.left) - 1

    def expected(self) -> float:
        total = self.cover[0]
        return sum(self.value[i] * self.cover[i] / total for i in range(len(self.left)) if self.left[i] == -1)

    def predict(self, x) -> float:
        i = 0
        while self.left[i] != -1:
            i = self.left[i] if x[self.feature[i]] <= self.threshold[i] else self.right[i]
        return self.value[i]


def trees_from_spark(model) -> tuple:
    """(trees, weights) of a fitted ``GBTRegressionModel`` or single regression tree."""
    java = model._java_obj
    if hasattr(model, "treeWeights"):
        jtrees = java.trees()
        weights = list(model.treeWeights)
        jlist = [jtrees[i] for i in range(len(weights))]
    else:
        jlist, weights = [java], [1.0]
    out = []
    for jt in jlist:
        tree = Tree()
        stack = [(jt.rootNode(), None, None)]
        while stack:
            node, parent, side = stack.pop()
            cover = float(node.impurityStats().count())
            if node.getClass().getSimpleName() == "InternalNode":
                split = node.split()
                idx = tree.add(int(split.featureIndex()), float(split.threshold()), float(node.prediction()), cover)
                stack.append((node.rightChild(), idx, "right"))
                stack.append((node.leftChild(), idx, "left"))
            else:
                idx = tree.add(-1, 0.0, float(node.prediction()), cover)
            if parent is not None:
                (tree.left if side == "left" else tree.right)[parent] = idx
        out.append(tree)
    return out, weights


# --- path-dependent TreeSHAP ----------------------------------------------------------
# A path element is [feature, zero_fraction, one_fraction, weight].

def _extend(path, pz, po, pi):
    path = [list(e) for e in path]
    depth = len(path)
    path.append([pi, pz, po, 1.0 if depth == 0 else 0.0])
    for i in range(depth - 1, -1, -1):
        path[i + 1][3] += po * path[i][3] * (i + 1) / (depth + 1)
        path[i][3] = pz * path[i][3] * (depth - i) / (depth + 1)
    return path


def _unwind(path, idx):
    depth = len(path) - 1
    pz, po = path[idx][1], path[idx][2]
    nxt = path[depth][3]
    path = [list(e) for e in path]
    for i in range(depth - 1, -1, -1):
        if po != 0:
            tmp = path[i][3]
            path[i][3] = nxt * (depth + 1) / ((i + 1) * po)
            nxt = tmp - path[i][3] * pz * (depth - i) / (depth + 1)
        else:
            path[i][3] = path[i][3] * (depth + 1) / (pz * (depth - i))
    for i in range(idx, depth):
        path[i][0], path[i][1], path[i][2] = path[i + 1][0], path[i + 1][1], path[i + 1][2]
    return path[:depth]


def _unwound_sum(path, idx):
    depth = len(path) - 1
    pz, po = path[idx][1], path[idx][2]
    nxt = path[depth][3]
    total = 0.0
    for i in range(depth - 1, -1, -1):
        if po != 0:
            tmp = nxt * (depth + 1) / ((i + 1) * po)
            total += tmp
            nxt = path[i][3] - tmp * pz * (depth - i) / (depth + 1)
        else:
            total += (path[i][3] / pz) / ((depth - i) / (depth + 1))
    return total


def _recurse(tree: Tree, x, phi, node, path, pz, po, pi):
    path = _extend(path, pz, po, pi)
    if tree.left[node] == -1:
        for i in range(1, len(path)):
            w = _unwound_sum(path, i)
            phi[path[i][0]] += w * (path[i][2] - path[i][1]) * tree.value[node]
        return
    f = tree.feature[node]
    left, right = tree.left[node], tree.right[node]
    hot, cold = (left, right) if x[f] <= tree.threshold[node] else (right, left)
    iz = io = 1.0
    for k in range(1, len(path)):
        if path[k][0] == f:
            iz, io = path[k][1], path[k][2]
            path = _unwind(path, k)
            break
    cover = tree.cover
    _recurse(tree, x, phi, hot, path, iz * cover[hot] / cover[node], io, f)
    _recurse(tree, x, phi, cold, path, iz * cover[cold] / cover[node], 0.0, f)


def tree_shap(trees: list, weights: list, x, n_features: int):
    """(contributions, bias) of one row for a weighted sum of trees."""
    phi = np.zeros(n_features)
    bias = 0.0
    for tree, w in zip(trees, weights):
        part = np.zeros(n_features)
        _recurse(tree, x, part, 0, [], 1.0, 1.0, -1)
        phi += w * part
        bias += w * tree.expected()
    return phi, bias


def contributions(df: DataFrame, model, features_col: str, keep: list, n_features: int) -> DataFrame:
    """Add ``bias`` and ``contributions`` (one double per feature) to each row of ``df``."""
    from fleetlens.session import ship_package

    ship_package(df.sparkSession)
    trees, weights = trees_from_spark(model)
    schema = T.StructType([f for f in df.schema.fields if f.name in keep] + [
        T.StructField("bias", T.DoubleType()), T.StructField("contributions", T.ArrayType(T.DoubleType()))])
    names = [f.name for f in schema.fields[:-2]]

    def run(batches):
        for pdf in batches:
            biases, contribs = [], []
            for x in pdf[features_col]:
                phi, b = tree_shap(trees, weights, np.asarray(x, dtype=float), n_features)
                biases.append(b)
                contribs.append(phi.tolist())
            out = pdf[names].copy()
            out["bias"] = biases
            out["contributions"] = contribs
            yield out

    return df.select(*keep, features_col).mapInPandas(run, schema)
