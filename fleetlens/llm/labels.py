"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model learns from, at most; an id and a label each, they are small enough to broadcast.
MAX_LABELS = 50_000


def labelled_documents(docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int = MAX_LABELS, id_col: str = "doc_id",
                       seed: int = 11) -> DataFrame:
    """``docs`` that have a label, with ``label_col``; texts are not shuffled.

    With more than ``max_labels`` labels, about that many are chosen by a hash of their id.
    """
    known = labels.select(id_col, label_col).dropna()
    part = min(1.0, max_labels / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1_000_000)) < part * 1_000_000)
    return docs.join(F.broadcast(chosen), id_col)
