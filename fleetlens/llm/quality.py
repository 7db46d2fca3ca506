"""Document quality by a factorisation machine.

Features are hashed words, statistics of the text's structure, and metadata.  The machine weighs
each feature and, through low-rank factors, each pair of features; pairs are summed in linear time
as half the difference between the square of the sum and the sum of the squares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import StoredTable

#: Most labelled rows that the machine is fitted on.
MAX_SAMPLE = 10_000
WORD_FEATURES = 256
FACTORS = 4


def _statistics(text: Column, words: Column) -> dict[str, Column]:
    """Shares between 0 and 1, and logarithms of sizes."""
    size, count = F.length(text) + 1.0, F.size(words) + 1.0

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / size

    return {
        "log_chars": F.log(size), "log_words": F.log(count), "word_length": F.log(size / count),
        "capitals": share(r"\p{Lu}+"), "letters": share(r"\p{L}+"), "digits": share(r"[0-9]+"),
        "stops": share(r"[.,;:?\n]+"), "symbols": share(r"[^\p{L}\p{N}\s.,;:?'\"()-]+"),
        "distinct": F.size(F.array_distinct(words)) / count,
    }


def features(docs: DataFrame, metadata: Sequence[str] = (), id_col: str = "doc_id", text_col: str = "text",
             extra: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, the words, the statistics and the metadata of every row, all free of nulls and infinities."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.filter(
        F.split(F.lower(text), r"[\s|]+", -1), lambda w: w != "").alias("words"), *extra, *[F.col(m).cast("double").alias(f"meta_{m}") for m in metadata])
    known = [F.coalesce(F.when(F.abs(f"meta_{m}") < float("inf"), F.col(f"meta_{m}")), F.lit(0.0)) for m in metadata]
    meta = [F.signum(m) * F.log1p(F.abs(m)) for m in known]
    # Words after their first occurrence are one common term, so a text that repeats itself shows as such.
    distinct = F.array_distinct("words")
    terms = F.concat(distinct, F.array_repeat(F.lit(""), F.size("words") - F.size(distinct)))
    return base.select("doc_id", terms.alias("words"), *extra, *[c.cast("double").alias(k) for k, c in _statistics(F.col("text"), F.col("words")).items()],
                       *[m.alias(f"meta_{k}") for m, k in zip(meta, metadata)])


def fit_quality(docs: DataFrame, label_col: str = "quality", metadata: Sequence[str] = (), max_sample: int = MAX_SAMPLE,
                text_col: str = "text", id_col: str = "doc_id", seed: int = 5) -> PipelineModel:
    """Fit the machine on labelled rows, about ``max_sample`` of them at most, chosen by a hash of their id."""
    rows = docs.where(F.col(label_col).isNotNull())
    part = min(1.0, max_sample / max(1, rows.count()))
    rows = rows.where(F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000)) < part * 1_000_000)
    sample = StoredTable(features(rows.withColumn("__label", F.col(label_col).cast("double")), metadata, id_col, text_col, ["__label"]))
    plain = [c for c in sample.df.columns if c not in ("doc_id", "words", "__label")]
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="word_counts", numFeatures=WORD_FEATURES),
        Normalizer(inputCol="word_counts", outputCol="word_shares", p=2.0),
        VectorAssembler(inputCols=plain, outputCol="raw_statistics"),
        StandardScaler(inputCol="raw_statistics", outputCol="statistics", withMean=True),
        VectorAssembler(inputCols=["statistics", "word_shares"], outputCol="features"),
        FMClassifier(labelCol="__label", factorSize=FACTORS, maxIter=50, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=seed),
    ]).fit(sample.df)
    sample.discard()
    return model


def score_quality(docs: DataFrame, model: PipelineModel, metadata: Sequence[str] = (), id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row from its whole text; higher is better.

    Null texts are scored as empty ones and missing metadata as 0.  Repeated rows stay.
    """
    scored = model.transform(features(docs, metadata, id_col, text_col))
    return scored.select("doc_id", vector_to_array("probability")[1].alias("score"))


def keep_good(docs: DataFrame, model: PipelineModel, min_score: float = 0.5, metadata: Sequence[str] = (),
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``min_score``, with all their columns; nothing is shuffled."""
    rows = features(docs.withColumn("__row", F.struct("*")), metadata, id_col, text_col, ["__row"])
    return model.transform(rows).where(vector_to_array("probability")[1] >= min_score).select("__row.*")
