"""Jobs over embedding vectors: softmax of stand-in class scores with the top
class and the true label's negative log probability, and a one-hidden-layer
digit classifier on 8 x 8 image vectors."""

from __future__ import annotations

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import argmax, softmax
from fleetlens.operators import prepare
from fleetlens.session import materialize, write_report
from fleetlens.sources.tables import read_table


def embedding_top_class(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Softmax of the first ten values, the top class (first on ties), its probability and
    -log p(true label); nulls when fewer than ten values or a null among them."""
    e = read_table(spark, data_dir, "embeddings")
    logits = F.transform(F.slice("embedding", 1, k), lambda v: v.cast("double"))
    ok = (F.size("embedding") >= k) & ~F.exists(F.slice("embedding", 1, k), lambda v: v.isNull())
    e = e.withColumn("__l", F.when(ok, logits)).withColumn("__p", softmax("__l"))
    top = argmax("__l")
    nll = F.when(F.col("label").between(0, k - 1), -F.log(F.element_at("__p", F.col("label") + 1)))
    return e.select("vec_id", "label", top.alias("top_class"),
                    F.element_at("__p", top + 1).alias("top_prob"), nll.alias("nll"))


def digit_image_classifier(spark: SparkSession, data_dir: str, hidden: int = 32) -> DataFrame:
    """Dense 64-hidden-10 classifier of 8 x 8 image vectors; held-out 20% predicted."""
    e = read_table(spark, data_dir, "embeddings").filter(F.col("label").isNotNull() & (F.size("embedding") >= 64))
    e = e.withColumn("features", array_to_vector(F.transform(F.slice("embedding", 1, 64),
                                                            lambda v: F.coalesce(v.cast("double"), F.lit(0.0)))))
    split = prepare.split_random(e, "vec_id", [0.8, 0.2], ["train", "test"], seed=7)
    split = materialize(split.select("vec_id", "label", "features", "split"))
    train = split.filter(F.col("split") == "train")
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc").fit(train)
    labels = [int(x) for x in indexer.labels]
    mlp = MultilayerPerceptronClassifier(layers=[64, hidden, len(labels)], labelCol="label_idx", featuresCol="features",
                                         maxIter=300, seed=7)
    model = mlp.fit(indexer.transform(train))
    pred = model.transform(split.filter(F.col("split") == "test"))
    probs = vector_to_array("probability")
    idx = F.col("prediction").cast("int")
    lab = F.element_at(F.array(*[F.lit(x) for x in labels]), idx + 1)
    out = materialize(pred.select("vec_id", "label", lab.cast("int").alias("predicted"),
                                  F.element_at(probs, idx + 1).alias("probability")))
    write_report(out.agg(F.count(F.lit(1)).alias("n"),
                         F.avg((F.col("label") == F.col("predicted")).cast("double")).alias("accuracy")),
                 "digit_classifier_metrics")
    return out
