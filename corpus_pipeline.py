"""From raw documents to a training mix.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one before kept.
``run`` writes every stage's result as Parquet in the shared checkpoint folder, so a lost executor
or a failed stage costs that stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontaminate, line_dedup, mixing, quality, simhash
from fleetlens.llm.labels import labelled_documents
from fleetlens.llm.storage import store
from fleetlens.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the given ids; rows without an id stay.  Few ids are broadcast, as their table's size is known."""
    return docs.join(store(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a quality model, learned from the labelled ones, does not reject."""
    labelled = labelled_documents(docs, read_table(spark, data_dir, "labels"), "quality")
    model = quality.fit_quality(labelled, metadata=["n_chars"])
    return quality.keep_good(docs, model, metadata=["n_chars"]).select(COLUMNS)


def leave_shared_lines_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that five or more of them share; the last document keeps those."""
    return line_dedup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near duplicates."""
    return _without(docs, simhash.simhash_groups(docs, shingle=4).where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontaminate.find_benchmark_items(docs, read_table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: copies of documents by output shard, in the order in which they are read."""
    return mixing.write_order(mixing.plan_mix(docs, whole=True))


STAGES = [
    ("quality", keep_good_documents),
    ("shared lines", leave_shared_lines_once),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, data_dir))
    return docs
