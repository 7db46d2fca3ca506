"""Language identification by rank-order profiles of character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fleetlens.session import ship_package

#: N-grams in a profile.
PROFILE = 400
#: Characters counted at a time, which bounds a worker's memory on very long texts.
CHUNK = 500_000
_OTHER = re.compile(r"[\W\d_]+")


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of the lower-cased letters, other characters being one blank, and their counts.

    An n-gram is a number with 21 bits for each character.  A text without a letter has none.
    """
    if not any(c.isalpha() for c in text):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    blank = _OTHER.sub(" ", f" {text.lower()} ").encode("utf-32-le", "surrogatepass")
    letters = np.frombuffer(blank, "<u4")
    grams, counts = np.empty(0, np.int64), np.empty(0, np.int64)
    for at in range(0, len(letters), CHUNK):
        c = letters[at:at + CHUNK + 2].astype(np.int64)
        two = c[:-1] << 21 | c[1:]
        found = np.concatenate([c[:CHUNK], two[:CHUNK], two[:-1] << 21 | c[2:]])
        new, n = np.unique(found, return_counts=True)
        if len(grams):
            new, where = np.unique(np.concatenate([grams, new]), return_inverse=True)
            n = np.bincount(where, np.concatenate([counts, n])).astype(np.int64)
        grams, counts = new, n
    keep = grams != ord(" ")
    return grams[keep], counts[keep]


def learn_profiles(docs: DataFrame, size: int = PROFILE, lang_col: str = "lang", text_col: str = "text") -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language over all given rows, most frequent first.

    Rows without text or language are left out.  The result is small: ``size`` numbers a language.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by: dict[str, list] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                by.setdefault(lang, []).append(gram_counts(text.as_py()))
            for lang, found in by.items():
                grams, where = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(where, np.concatenate([c for _, c in found]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                                                 ["lang", "gram", "n"])

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    totals = rows.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = totals.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "gram")))
    top = ranked.where(F.col("rank") <= size).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("g"))
    return {r["lang"]: [g["gram"] for g in r["g"]] for r in top.orderBy("lang").collect()}


class Profiles:
    """Language profiles as one table of ranks; a language without an n-gram ranks it last."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE):
        self.size, self.names = size, sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for k, name in enumerate(self.names):
            self.ranks[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language at the least out-of-place distance, and one less that distance's share of the greatest."""
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.names:
            return "und", 0.0
        order = np.lexsort((grams, -counts))[:self.size]
        top = grams[order]
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[at]
        out = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(out.argmin())
        return self.names[best], float(1 - out[best] / (self.size * len(top)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` for every row from its whole text.

    Null texts and texts without a letter are ``und`` with score 0; so is everything if there are
    no profiles.  Ties go to the language first in order.
    """
    ship_package(docs.sparkSession)
    table = Profiles(profiles, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [table.predict(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()),
                                              pa.array([s for _, s in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
