"""Model fitting on DataFrames with MLlib estimators.

Each function takes the training frame and column names, assembles a feature
vector (keys are never features), fits, and returns a fitted model or
pipeline that saves with ``.save`` and reloads with ``PipelineModel.load``.
Inputs are materialized first so iterative solvers read stored rows.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    OneVsRest,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler
from pyspark.ml.regression import AFTSurvivalRegression, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import materialize


def _assembled(df: DataFrame, features: list, label: str | None, extra: list | None = None) -> DataFrame:
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]
    keep = ([F.col(label).cast("double").alias(label)] if label else []) + [F.col(c) for c in (extra or [])]
    return materialize(df.select(*cols, *keep))


def _pipeline(features: list, estimator) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"),
                            estimator])


def fit_logistic(df: DataFrame, features: list, label: str, c: float = 1e5) -> PipelineModel:
    """Nearly unregularised logistic regression: inverse strength ``c`` as ``regParam = 1 / (c n)``."""
    data = _assembled(df, features, label)
    n = max(data.count(), 1)
    lr = LogisticRegression(labelCol=label, regParam=1.0 / (c * n), standardization=False, maxIter=200)
    return _pipeline(features, lr).fit(data)


def fit_boosted_multiclass(df: DataFrame, features: list, label: str, step: float = 0.1,
                           iterations: int = 50) -> PipelineModel:
    """One-vs-rest boosted trees for several classes (labels 0..K-1)."""
    data = _assembled(df, features, label)
    gbt = GBTClassifier(stepSize=step, maxIter=iterations, maxDepth=5)
    return _pipeline(features, OneVsRest(classifier=gbt, labelCol=label, parallelism=4)).fit(data)


def fit_boosted_binary(df: DataFrame, features: list, label: str, depth: int = 5, step: float = 0.2,
                       subsample: float = 0.8, rounds: int = 100, seed: int = 42) -> PipelineModel:
    data = _assembled(df, features, label)
    gbt = GBTClassifier(labelCol=label, maxDepth=depth, stepSize=step, subsamplingRate=subsample, maxIter=rounds,
                        seed=seed)
    return _pipeline(features, gbt).fit(data)


def fit_boosted_regressor(df: DataFrame, features: list, label: str, depth: int = 5, rounds: int = 50,
                          step: float = 0.1, seed: int = 7, validation: str | None = None) -> PipelineModel:
    """Squared-error boosted regression; ``validation`` names a boolean column for early stopping."""
    data = _assembled(df, features, label, [validation] if validation else None)
    gbt = GBTRegressor(labelCol=label, maxDepth=depth, maxIter=rounds, stepSize=step, seed=seed)
    if validation:
        gbt = gbt.setValidationIndicatorCol(validation)
    return _pipeline(features, gbt).fit(data)


def fit_survival(df: DataFrame, features: list, time: str, observed: str) -> PipelineModel:
    """Accelerated failure time model; ``time`` must be positive, ``observed`` 1 for events."""
    data = _assembled(df, features, time, [observed]).withColumn("__censor", F.col(observed).cast("double"))
    aft = AFTSurvivalRegression(labelCol=time, censorCol="__censor", maxIter=100)
    return _pipeline(features, aft).fit(data)


def fit_mlp(df: DataFrame, features: list, label: str, hidden: list, classes: int, seed: int = 42) -> PipelineModel:
    """Dense softmax classifier with sigmoid hidden layers ``hidden``."""
    data = _assembled(df, features, label)
    mlp = MultilayerPerceptronClassifier(labelCol=label, layers=[len(features), *hidden, classes], maxIter=300,
                                         seed=seed)
    return _pipeline(features, mlp).fit(data)


def fit_segment_classifier(df: DataFrame, features: list, label: str) -> PipelineModel:
    """Linear support vector machines, one against the rest, on segment labels."""
    data = _assembled(df, features, label)
    return _pipeline(features, OneVsRest(classifier=LinearSVC(maxIter=100), labelCol=label, parallelism=4)).fit(data)


def select_best_iteration(model: PipelineModel, validation: DataFrame, label: str, loss: str = "squared") -> list:
    """Validation loss after each boosting iteration and the (first) best one: ``[(iteration, loss, best)]``."""
    gbt = model.stages[-1]
    feats = model.stages[0].transform(validation.withColumn(label, F.col(label).cast("double")))
    errs = gbt.evaluateEachIteration(feats, loss)
    best = min(range(len(errs)), key=lambda i: (errs[i], i))
    return [(i + 1, float(e), i == best) for i, e in enumerate(errs)]


def feature_importance(model: PipelineModel, names: list) -> list:
    """Importances of a tree model (averaged over one-vs-rest models), normalised, descending."""
    last = model.stages[-1]
    if hasattr(last, "models"):
        vecs = [m.featureImportances.toArray() for m in last.models]
        imp = [sum(v[i] for v in vecs) / len(vecs) for i in range(len(names))]
    else:
        imp = list(last.featureImportances.toArray())
    total = sum(imp) or 1.0
    return sorted(((n, v / total) for n, v in zip(names, imp)), key=lambda t: (-t[1], t[0]))


def kmeans_elbow(df: DataFrame, features: list, ks=range(2, 11), seed: int = 1) -> list:
    """``[(k, within-cluster sum of squares)]`` of k-means fixed points for each k."""
    from fleetlens.operators import segments

    data = materialize(df.select(*features))
    return [(k, segments.wcss(data, features, segments.kmeans_fixed_point(data, features, k, seed))) for k in ks]


def kmeans(df: DataFrame, features: list, k: int = 3, seed: int = 1):
    """MLlib k-means pipeline (for scoring new rows with ``transform``)."""
    return _pipeline(features, KMeans(k=k, seed=seed)).fit(_assembled(df, features, None))


def fit_least_absolute(df: DataFrame, label: str, reg: float = 0.0, floor: float = 1e-2, steps: int = 15, features: str = "features"):
    """A linear model with the least mean absolute error plus ``reg`` times half its squared standardized weights.

    It is found by repeated weighted least squares.  Each step is one pass over the rows in which a
    row weighs the inverse of its last error, so its squared error counts as an absolute one; errors
    below ``floor`` weigh no more than that.
    """
    error = F.abs(F.col(label) - F.col("prediction"))
    rows, scale, last, model = df.withColumn("__weight", F.lit(1.0)), 1.0, math.inf, None
    for _ in range(steps):
        model = LinearRegression(featuresCol=features, labelCol=label, weightCol="__weight", regParam=reg / scale, solver="normal").fit(rows)
        rows = model.transform(df).withColumn("__weight", 1 / F.greatest(error, F.lit(floor)))
        mean, scale = rows.agg(F.avg(error), F.avg("__weight")).first()
        if abs(last - mean) <= 1e-5 * mean:
            break
        last, rows = mean, rows.drop("prediction")
    return model


def fit_boosted_cells(df: DataFrame, features: list, label: str, rounds: int = 40, depth: int = 5, bins: int = 32,
                      seed: int = 42) -> PipelineModel:
    """Boosted squared-error trees whose cost of fitting doesn't grow with the rows.

    Trees only ask in which of ``bins`` ranges a value lies, so rows that agree in all ranges always share
    a leaf.  Each such cell is one row of the fit, with its mean label and its number of rows as weight,
    which gives the trees that all rows would.  There are at most ``bins ** len(features)`` cells, so this
    is for few features.
    """
    ranges = [f"__bin_{c}" for c in features]
    binning = Pipeline(stages=[
        QuantileDiscretizer(numBucketsArray=[bins] * len(features), inputCols=features, outputCols=ranges),
        VectorAssembler(inputCols=ranges, outputCol="features")]).fit(df)
    discretizer, assembler = binning.stages
    cells = discretizer.transform(df).groupBy(*ranges).agg(F.avg(label).alias(label), F.count("*").cast("double").alias("__rows"))
    gbt = GBTRegressor(labelCol=label, weightCol="__rows", maxIter=rounds, maxDepth=depth, maxBins=bins, seed=seed)
    return PipelineModel([discretizer, assembler, gbt.fit(assembler.transform(materialize(cells)))])
