"""Evaluation: confusion matrices, class reports with kappa and naive
baselines, binary metrics, cost curves, regression metrics, MdAPE and
concordance.

Every metric is computed from a count table (K x K cells, or 100 score bins x
2 labels), so the scored rows are scanned once by a distributed aggregation
and only the bounded count table is combined afterwards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, actual: str, predicted: str, labels: list) -> DataFrame:
    """Counts per (actual, predicted) for every label pair, zero cells included."""
    counts = df.groupBy(F.col(actual).cast("string").alias("a")).agg(*[
        F.count_if(F.col(predicted).cast("string") == F.lit(str(p))).alias(f"__p{i}")
        for i, p in enumerate(labels)])
    cells = counts.select("a", F.explode(F.array(*[
        F.struct(F.lit(str(p)).alias("predicted"), F.col(f"__p{i}").alias("count"))
        for i, p in enumerate(labels)])).alias("c")).select(F.col("a").alias("actual"), "c.*")
    grid = df.sparkSession.createDataFrame([(str(a), str(p)) for a in labels for p in labels],
                                           "actual string, predicted string")
    return grid.join(cells, ["actual", "predicted"], "left").withColumn(
        "count", F.coalesce("count", F.lit(0).cast("long")))


def _div(a: float, b: float) -> float:
    return a / b if b else 0.0


def report_from_counts(cm: dict, labels: list) -> list:
    """Metric rows ``(metric, class, value)`` from a confusion count dictionary.

    ``cm[(actual, predicted)]`` holds counts.  Undefined precision or recall is
    0; F1 is 0 when both are 0.
    """
    k = len(labels)
    total = float(sum(cm.values()))
    rows = []
    actual_n = {c: sum(cm.get((c, p), 0) for p in labels) for c in labels}
    pred_n = {c: sum(cm.get((a, c), 0) for a in labels) for c in labels}
    correct = sum(cm.get((c, c), 0) for c in labels)
    acc = _div(correct, total)
    precs, recs, f1s = [], [], []
    for c in labels:
        tp = cm.get((c, c), 0)
        p = _div(tp, pred_n[c])
        r = _div(tp, actual_n[c])
        f = _div(2 * p * r, p + r)
        precs.append(p)
        recs.append(r)
        f1s.append(f)
        rows += [("precision", c, p), ("recall", c, r), ("f1", c, f), ("support", c, float(actual_n[c]))]
    share_a = {c: _div(actual_n[c], total) for c in labels}
    share_p = {c: _div(pred_n[c], total) for c in labels}
    expected = sum(share_a[c] * share_p[c] for c in labels)
    kappa = _div(acc - expected, 1.0 - expected)
    rows += [
        ("accuracy", "all", acc),
        ("macro_precision", "all", sum(precs) / k), ("macro_recall", "all", sum(recs) / k),
        ("macro_f1", "all", sum(f1s) / k),
        ("micro_precision", "all", acc), ("micro_recall", "all", acc), ("micro_f1", "all", acc),
        ("average_accuracy", "all", 1.0 - 2.0 * (1.0 - acc) / k),
        ("expected_accuracy", "all", expected), ("kappa", "all", kappa),
    ]
    majority = max(labels, key=lambda c: (actual_n[c], -labels.index(c)))
    weighted_acc = sum(share_a[c] ** 2 for c in labels)
    for c in labels:
        r = share_a[c]
        is_major = c == majority
        rows += [
            ("majority_accuracy", c, r if is_major else 0.0),
            ("majority_precision", c, r if is_major else 0.0),
            ("majority_recall", c, 1.0 if is_major else 0.0),
            ("majority_f1", c, 2 * r / (r + 1) if is_major else 0.0),
            ("uniform_accuracy", c, 1.0 / k), ("uniform_recall", c, 1.0 / k),
            ("uniform_precision", c, r), ("uniform_f1", c, _div(2 * r, k * r + 1)),
            ("weighted_accuracy", c, weighted_acc), ("weighted_precision", c, r),
            ("weighted_recall", c, r), ("weighted_f1", c, r),
        ]
    return rows


def class_report(df: DataFrame, actual: str, predicted: str, labels: list) -> DataFrame:
    """Per-class, macro, micro, kappa and baseline metrics in long form (metric, class, value)."""
    cm_rows = confusion_matrix(df, actual, predicted, labels).collect()
    cm = {(r["actual"], r["predicted"]): r["count"] for r in cm_rows}
    rows = report_from_counts(cm, [str(x) for x in labels])
    return df.sparkSession.createDataFrame(rows, "metric string, class string, value double")


def binary_counts(df: DataFrame, actual: str, predicted: str, by: list | None = None) -> DataFrame:
    """tp, fp, fn, tn, n, accuracy, precision and recall (0 when undefined), per group."""
    a, p = F.col(actual) == 1, F.col(predicted) == 1
    g = df.groupBy(*(by or [])).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"))
    return g.withColumns({
        "accuracy": F.coalesce(F.try_divide(F.col("tp") + F.col("tn"), F.col("n")), F.lit(0.0)),
        "precision": F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0)),
        "recall": F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0)),
    })


def cost_curve(df: DataFrame, label: str, score: str, fp_cost: int = 100, fn_cost: int = 500,
               tp_cost: int = 100, tn_cost: int = 0, steps: int = 100) -> DataFrame:
    """Counts and cost at cutoffs ``i/steps`` for i = 1..steps-1 (positive when score > cutoff).

    One pass bins every row by how many cutoffs lie strictly below its score;
    the per-cutoff counts are then suffix sums over at most ``steps`` bins.
    The cheapest cutoff (lowest on ties) is marked.
    """
    s = F.col(score).cast("double")
    k0 = F.least(F.lit(steps - 1), F.greatest(F.lit(0), F.ceil(s * steps) - 1))
    k = (F.when((k0 + 1 <= steps - 1) & ((k0 + 1) / F.lit(float(steps)) < s), k0 + 1)
         .when((k0 >= 1) & (k0 / F.lit(float(steps)) >= s), k0 - 1).otherwise(k0)).cast("int")
    bins = df.select(k.alias("k"), (F.col(label) == 1).alias("pos")).groupBy("k").agg(
        F.count_if("pos").alias("npos"), F.count_if(~F.col("pos")).alias("nneg"))
    grid = df.sparkSession.range(0, steps).select(F.col("id").cast("int").alias("k"))
    full = grid.join(bins, "k", "left").na.fill(0, ["npos", "nneg"])
    # The suffix sums run over one bounded table of `steps` rows.
    w_desc = Window.orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tot = Window.partitionBy(F.lit(1))
    c = full.select(
        "k", F.sum("npos").over(w_desc).alias("tp"), F.sum("nneg").over(w_desc).alias("fp"),
        F.sum("npos").over(tot).alias("P"), F.sum("nneg").over(tot).alias("N"))
    c = c.filter(F.col("k") >= 1).select(
        (F.col("k").cast("double") / F.lit(float(steps))).alias("cutoff"),
        F.col("tp").cast("long").alias("tp"), F.col("fp").cast("long").alias("fp"),
        (F.col("P") - F.col("tp")).cast("long").alias("fn"), (F.col("N") - F.col("fp")).cast("long").alias("tn"))
    c = c.withColumn("cost", (F.lit(tn_cost) * F.col("tn") + F.lit(fp_cost) * F.col("fp")
                              + F.lit(fn_cost) * F.col("fn") + F.lit(tp_cost) * F.col("tp")).cast("long"))
    best = Window.orderBy(F.col("cost").asc(), F.col("cutoff").asc())
    return c.withColumn("cheapest", F.row_number().over(best) == 1)


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: list | None = None) -> DataFrame:
    """n, MSE, RMSE and MAE (per group when ``by`` is given)."""
    e = F.col(actual).cast("double") - F.col(predicted).cast("double")
    g = df.groupBy(*(by or [])).agg(F.count(e).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"))
    return g.withColumn("rmse", F.sqrt("mse"))


def mdape_expr(actual: str, predicted: str):
    """Median of ``|actual - predicted| / actual`` over rows with a non-zero actual."""
    ape = F.when(F.col(actual) != 0, F.abs(F.col(actual) - F.col(predicted)) / F.col(actual))
    return F.median(F.abs(ape))


def concordance(df: DataFrame, time: str, predicted: str, observed: str | None = None,
                levels: int = 4096) -> float:
    """Harrell's concordance of predicted times with actual times.

    Comparable pairs are ``(i, j)`` with ``time_i < time_j`` and ``i`` observed;
    a pair is concordant when ``pred_i < pred_j`` and counts one half on ties.
    Predictions are placed on an equal-width grid of ``levels`` steps, times
    are kept as they are; Spark reduces the rows to a count table of
    (time, level) cells, whose size is bounded by distinct times x ``levels``
    whatever the row count, and the pairs are counted over the sorted cells
    with a Fenwick tree.  Pairs on one grid level count as ties.
    """
    d = df.select(F.col(time).cast("double").alias("t"), F.col(predicted).cast("double").alias("p"),
                  (F.col(observed).cast("boolean") if observed else F.lit(True)).alias("o")).dropna()
    st = d.agg(F.min("p").alias("lo"), F.max("p").alias("hi")).first()
    if st["lo"] is None:
        return float("nan")
    lo, hi = st["lo"], st["hi"]
    if hi > lo:
        lv = F.least(F.floor((F.col("p") - F.lit(lo)) / F.lit((hi - lo) / levels)), F.lit(levels - 1)) + 1
    else:
        lv = F.lit(1)
    cells = (d.groupBy("t", lv.cast("int").alias("pr"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if("o").alias("no"))
             .orderBy(F.col("t").desc()).collect())
    size = levels + 2
    tree = [0] * (size + 1)

    def add(i, v):
        while i <= size:
            tree[i] += v
            i += i & -i

    def prefix(i):
        s = 0
        while i > 0:
            s += tree[i]
            i -= i & -i
        return s

    conc = ties = comparable = 0.0
    total_later = 0
    i = 0
    while i < len(cells):
        t = cells[i]["t"]
        group = []
        while i < len(cells) and cells[i]["t"] == t:
            group.append(cells[i])
            i += 1
        for r in group:
            if r["no"]:
                upto = prefix(r["pr"])
                equal = upto - prefix(r["pr"] - 1)
                conc += r["no"] * (total_later - upto)
                ties += r["no"] * equal
                comparable += r["no"] * total_later
        for r in group:
            add(r["pr"], r["n"])
            total_later += r["n"]
    return (conc + 0.5 * ties) / comparable if comparable else float("nan")


def cross_entropy(df: DataFrame, label: str, logits: str) -> float:
    """Mean negative log probability of the true class from logit arrays (log-sum-exp form)."""
    lse = F.array_max(logits) + F.log(F.aggregate(
        F.col(logits), F.lit(0.0), lambda acc, v: acc + F.exp(v - F.array_max(logits))))
    nll = lse - F.element_at(F.col(logits), F.col(label) + 1)
    return float(df.agg(F.avg(nll)).first()[0])


def residual_report(df: DataFrame, keys: list, actual: str, predictions: list) -> DataFrame:
    """Truth, each prediction and ``actual - prediction`` per key."""
    return df.select(*keys, actual, *predictions,
                     *[(F.col(actual) - F.col(p)).alias(f"{p}_residual") for p in predictions])


def warning_lead_time(df: DataFrame, key: str, cycle: str, predicted: str, end: str) -> DataFrame:
    """Per unit: first cycle with an alarm and the cycles from it to ``end``."""
    g = df.groupBy(key).agg(F.min(F.when(F.col(predicted) == 1, F.col(cycle))).alias("first_alarm_cycle"),
                            F.max(end).alias("end_cycle"))
    return g.withColumn("lead", F.col("end_cycle") - F.col("first_alarm_cycle"))


def backtest(folded: DataFrame, fit, actual: str, labels: list, predicted: str = "predicted") -> DataFrame:
    """Fit on each fold's training rows, predict its test rows and report per fold.

    ``folded`` carries ``fold`` and ``role`` (see ``prepare.backtest_folds``);
    ``fit(train)`` returns a function ``DataFrame -> DataFrame`` adding
    ``predicted``.  Output: the class-report rows of every fold, in order; a fold without training
    or test rows has the report of no predictions.
    """
    reports = []
    for k in sorted(r[0] for r in folded.select("fold").distinct().collect()):
        train, test = (folded.filter((F.col("fold") == k) & (F.col("role") == role)) for role in ("train", "test"))
        if train.isEmpty() or test.isEmpty():
            pred = test.limit(0).withColumn(predicted, F.col(actual))
        else:
            pred = fit(train)(test)
        reports.append(class_report(pred, actual, predicted, labels).withColumn("fold", F.lit(k)))
    return reduce(DataFrame.unionByName, reports)
