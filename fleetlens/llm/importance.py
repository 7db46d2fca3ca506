"""Documents resampled towards a target distribution.

Words and runs of words are hashed into buckets.  A bucket's gain says how much more common it is
in the target's texts than in the corpus, and a document's weight is the sum of its features'
gains.  Noise drawn from the document's id turns the highest scores into a draw without replacement
in which a document's chance grows with its weight.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.ranking import number_rows
from fleetlens.llm.storage import store
from fleetlens.session import ship_package

BUCKETS = 10_000
MIN_WORDS = 20
#: Bytes of a text that are split into words at a time, and features that share a table; they bound a worker's memory.
PIECE = 1 << 20
TABLE_FEATURES = 400_000

#: Lower-case ASCII letters, digits and all bytes of other characters make words; the rest parts them.
IN_WORDS = (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
WORD_BYTES = bytes(b if b in IN_WORDS else ord(" ") for b in bytes(range(256)).lower())


def word_pieces(text: str | None) -> Iterator[list[bytes]]:
    """The words of the whole text in order, some at a time."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + PIECE)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


class FeatureTable:
    """The distinct features of a batch in an open-addressed table.

    A feature's slot is found by its 64-bit hash and taken only if the bytes are equal, else the
    next slot is tried.  ``slots`` has the slot of each occurrence; ``bucket`` and ``count`` have a
    value for each slot.
    """

    def __init__(self, features: list[bytes], buckets: int):
        texts = np.empty(len(features), object)
        texts[:] = features
        keys = np.fromiter(map(xxhash.xxh64_intdigest, features), np.uint64, len(features))
        size = 1 << (2 * len(features)).bit_length()
        owner = np.full(size, -1)
        self.slots = (keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(features))
        while len(waiting):
            at = self.slots[waiting]
            free = owner[at] < 0
            owner[at[free]] = waiting[free]
            first = owner[at]
            same = keys[first] == keys[waiting]
            same[same] = texts[first[same]] == texts[waiting[same]]
            waiting = waiting[~same]
            self.slots[waiting] = (self.slots[waiting] + 1) % size
        used = np.flatnonzero(owner >= 0)
        self.bucket = np.zeros(size, np.int64)
        self.bucket[used] = [zlib.crc32(t) % buckets for t in texts[owner[used]]]
        self.count = np.bincount(self.slots, minlength=size)


def _tables(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[FeatureTable, list[tuple[int, int, int, int]]]]:
    """Tables over all features of the texts, each with ``(text, words, first, last)`` for the occurrences of a text in it."""
    features: list[bytes] = []
    spans = []
    for i, text in enumerate(texts):
        carried: list[bytes] = []
        for words in word_pieces(text.as_py()):
            start, known = len(features), len(carried)
            words = carried + words
            for n in range(1, longest + 1):
                runs = words[known:] if n == 1 else [b" ".join(words[k - n:k]) for k in range(max(known + 1, n), len(words) + 1)]
                features += runs
            spans.append((i, len(words) - known, start, len(features)))
            carried = words[len(words) - longest + 1:] if longest > 1 else []
            if len(features) >= TABLE_FEATURES:
                yield FeatureTable(features, buckets), spans
                features, spans = [], []
    if features:
        yield FeatureTable(features, buckets), spans


def bucket_counts(docs: DataFrame, longest: int = 1, buckets: int = BUCKETS, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; one number per bucket reaches the driver."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for table, _ in _tables(batch.column(0), longest, buckets):
                np.add.at(counts, table.bucket, table.count)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    rows = docs.select(F.col(text_col).cast("string").alias("text")).mapInArrow(run, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's share in the target to that in the corpus, with one feature added to every bucket."""
    t_all, c_all = (float(counts.sum() + len(counts)) for counts in (target, corpus))
    return np.array([math.floor(1000 * math.log((t + 1.0) * c_all / ((c + 1.0) * t_all)))
                     for t, c in zip(target.tolist(), corpus.tolist())], np.int64)


def importance_weights(docs: DataFrame, gains: np.ndarray, longest: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row, from its whole text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for table, spans in _tables(batch.column(1), longest, len(gains)):
                total = np.concatenate([[0], np.cumsum(gains[table.bucket][table.slots])])
                text, n, first, last = np.array(spans).T
                np.add.at(words, text, n)
                np.add.at(features, text, last - first)
                np.add.at(weight, text, total[last] - total[first])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (words, features, weight))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = BUCKETS,
             min_words: int = MIN_WORDS, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for every row of ``docs``.

    Features are runs of up to ``longest`` words.  Of the documents with at least ``min_words`` words,
    ``percent`` in a hundred, rounded down, are drawn; ``rank`` counts them from 1 and is null for all
    others.  Equal scores go to the smaller id.  Null texts have no words.  Repeated rows have equal
    scores and are drawn one by one.  A null id draws its noise as an empty one.  Without target
    texts, rare features weigh more than common ones.
    """
    gains = bucket_gains(bucket_counts(target, longest, buckets, text_col), bucket_counts(docs, longest, buckets, text_col))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(even)))
    scored = store(importance_weights(docs, gains, longest, id_col, text_col).withColumn("score", F.col("weight") + noise))
    enough = F.col("n_words") >= min_words
    ranked, total = number_rows(scored.where(enough).withColumn("all", F.lit(0)), "all", [F.desc("score"), "doc_id"])
    drawn = F.when(F.col("position") < percent * total // 100, F.col("position") + 1).cast("long")
    return ranked.select(*scored.columns, drawn.alias("rank")).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
