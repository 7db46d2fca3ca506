"""Each corpus operator applied to its whole table; every job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (chat, decontaminate, html_text, importance, language, line_dedup, merkle, mixing, quality, secrets,
                           simhash, toxicity, vector_dedup)
from fleetlens.llm.labels import labelled_documents
from fleetlens.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its similarity fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.simhash_groups(read_table(spark, data_dir, "documents"), shingle=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document after lines that five or more documents share are left to one of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs, min_docs=5, min_chars=40).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that gives sources the weights 1, 2, 3 in turn."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.plan_mix(docs, weights=(1, 2, 3), max_repeats=3, whole=True).select(
        "doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, where, and a digest of the labelled ones."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    named = F.filter("secrets", lambda s: s["kind"] != "opaque")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_list(named), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    texts = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def held_out(folds: int, fold: int):
    """Whether a document's id falls into the fold that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document by profiles learned from three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    profiles = language.learn_profiles(docs.where(~held_out(4, 2)))
    found = language.identify(docs, profiles)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def _labelled(spark: SparkSession, data_dir: str, label: str, folds: int, fold: int) -> DataFrame:
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "n_chars")
    return labelled_documents(docs, read_table(spark, data_dir, "labels").where(~held_out(folds, fold)), label)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that learns from three quarters of the labels."""
    model = toxicity.fit_toxicity(_labelled(spark, data_dir, "toxic", 4, 2))
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is good, by a model that learns from two thirds of the labels."""
    model = quality.fit_quality(_labelled(spark, data_dir, "quality", 3, 1), metadata=["n_chars"])
    scored = quality.score_quality(read_table(spark, data_dir, "documents"), model, metadata=["n_chars"])
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the smallest id of its group."""
    found = vector_dedup.similar_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return decontaminate.find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def verified_manifest(docs: DataFrame, received: dict) -> DataFrame:
    """Every document's place in the corpus manifest, and whether what was received of it leads to the same root.

    ``received`` names the columns whose received values stand in other columns of ``docs``.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = docs.withColumn("received_leaf", merkle.row_digest([received.get(f, f) for f in fields]))
    manifest = merkle.build_manifest(docs, fields, group_col="lang", order_col="doc_id", keep=["doc_id", "received_leaf"])
    return manifest.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest().alias("proof_sha256"),
                           merkle.fold("received_leaf").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the training windows of each conversation say when they are read back: sizes and digests.

    A digest needs a conversation's text in one piece, so conversations meet here as wholes.
    """
    windows = chat.format_chats(conversations).select(
        "conv_id", "block", "window", F.length("text").cast("long").alias("chars"), chat.read_targets().alias("learned"),
        F.slice(chat.read_turns(), F.col("repeated") + 1, F.size(chat.read_turns())).alias("turns"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    pieces = windows.select("conv_id", F.struct("block", "window", said.alias("said"), F.array_join("learned", "").alias("learned"),
                                                F.size("turns").alias("turns"), "chars").alias("piece"))
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"), F.sum("piece.turns").alias("n_turns"),
                                          F.sum("piece.chars").alias("formatted_chars"))
    learned = F.array_join("pieces.learned", "")
    return whole.select("conv_id", "n_turns", F.sha2(F.array_join("pieces.said", ""), 256).alias("turns_sha256"),
                        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the corpus, drawn towards the word distribution of the benchmark's texts."""
    drawn = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
