"""Segmentation: k-means refined to an exact fixed point, within-cluster sums
of squares, size-based segment names, nearest fixed centre, PCA projection.

Spark's ``KMeans`` (k-means||) gives the starting centres; Lloyd steps then
run as distributed jobs (assign with a native nearest-centre expression, mean
per cluster) until the assignment no longer changes, so every reported
clustering is a fixed point.  Only the k centres travel to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.profile import co_moments
from fleetlens.operators.relational import q


def _sqdist(cols: list, centre: list):
    expr = None
    for c, v in zip(cols, centre):
        d = F.col(q(c)).cast("double") - F.lit(float(v))
        expr = d * d if expr is None else expr + d * d
    return expr


def nearest(cols: list, centres: list, name: str = "cluster"):
    """Struct (sqdist, index) of the nearest centre; the lowest index wins ties."""
    cands = [F.struct(_sqdist(cols, c).alias("d"), F.lit(i).alias("i")) for i, c in enumerate(centres)]
    return F.array_min(F.array(*cands)).alias(name)


def lloyd(df: DataFrame, cols: list, centres: list) -> list:
    """Lloyd iterations from ``centres`` until no row changes its centre; returns the final centres."""
    before, centres = None, [list(map(float, c)) for c in centres]
    while True:
        a = df.select(*cols, nearest(cols, centres, "__n"), nearest(cols, before or centres, "__b"))
        rows = a.groupBy(F.col("__n.i").alias("i")).agg(
            F.count_if(F.col("__n.i") != F.col("__b.i")).alias("__moved"), *[F.avg(q(c)).alias(c) for c in cols]).collect()
        if before and not any(r["__moved"] for r in rows):
            return centres
        before, centres = centres, [list(c) for c in centres]
        for r in rows:
            centres[r["i"]] = [float(r[c]) for c in cols]


def kmeans_fixed_point(df: DataFrame, cols: list, k: int, seed: int = 1) -> list:
    """Centres of a k-means clustering that is a fixed point of Lloyd's algorithm."""
    vec = df.select(array_to_vector(F.array(*[F.col(q(c)).cast("double") for c in cols])).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=20, featuresCol="features").fit(vec)
    init = [list(map(float, c)) for c in model.clusterCenters()]
    return lloyd(df, cols, init)


def wcss(df: DataFrame, cols: list, centres: list) -> float:
    """Sum of squared distances of every row to its nearest centre."""
    return float(df.select(nearest(cols, centres, "__n")).agg(F.sum("__n.d")).first()[0] or 0.0)


def assign(df: DataFrame, cols: list, centres: list, names: list | None = None, name: str = "segment") -> DataFrame:
    """Nearest centre per row, as a name (the lower one on ties) or, without names, an index (the lowest on ties)."""
    if names is not None:
        names, centres = zip(*sorted(zip(names, centres)))
    out = df.withColumn("__n", nearest(cols, centres, "__n"))
    if names is None:
        return out.withColumn(name, F.col("__n.i")).drop("__n")
    arr = F.array(*[F.lit(n) for n in names])
    return out.withColumn(name, F.element_at(arr, F.col("__n.i") + 1)).drop("__n")


def names_by_size(df: DataFrame, cols: list, centres: list, prefix: str = "Cluster") -> list:
    """Names per centre index: ``Cluster0`` is the largest, ties by the centre's first feature."""
    counts = {r[0]: r[1] for r in df.select(nearest(cols, centres, "__n")).groupBy("__n.i").count().collect()}
    order = sorted(range(len(centres)), key=lambda i: (-counts.get(i, 0), centres[i][0], i))
    names = [None] * len(centres)
    for rank, i in enumerate(order):
        names[i] = f"{prefix}{rank}"
    return names


def pca_axes(df: DataFrame, cols: list, k: int = 2):
    """(means, axes): top-k unit eigenvectors of the covariance matrix, each signed so its
    largest-magnitude loading is positive.  Only the d x d co-moments reach the driver."""
    mean, cov = np.zeros(len(cols)), np.zeros((len(cols), len(cols)))
    for r in co_moments(df, cols).collect():
        mean[r.a], mean[r.b] = r.mean_a, r.mean_b
        cov[r.a, r.b] = cov[r.b, r.a] = r.c_ab / max(r.n - 1, 1)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    axes = []
    for idx in order:
        v = vecs[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        axes.append(v.tolist())
    return mean.tolist(), axes


def project(df: DataFrame, cols: list, mean: list, axes: list, names: list) -> DataFrame:
    """Centred rows dotted with each axis."""
    out = {}
    for nm, ax in zip(names, axes):
        expr = None
        for c, m, w in zip(cols, mean, ax):
            t = (F.col(q(c)).cast("double") - F.lit(m)) * F.lit(float(w))
            expr = t if expr is None else expr + t
        out[nm] = expr
    return df.withColumns(out)
