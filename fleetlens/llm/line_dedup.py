"""Removal of lines that many documents share.

Only hashes of lines travel: they are range-partitioned and sorted by hash, document and
position, read as a stream, and what comes back to each document is a bitmap of its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.storage import store
from fleetlens.llm.text import BLANKS, ascii_lower

#: Lines in one word of a bitmap.
WORD_BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def dropped_line_bitmaps(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``(doc_id, dropped)`` for each document that loses lines.

    ``dropped`` is an array of 64-bit words, one bit per line, set where the line goes; it ends
    with the last word that has a bit set.  Lines are compared without ASCII white space at their
    ends and without regard to ASCII case.  A line of at least ``min_chars`` characters that at
    least ``min_docs`` documents hold stays in the document with the largest id only.  Rows that
    repeat an id are one document here; rows without an id lose nothing.

    The sort key goes on with document and position after the 128-bit hash, so the occurrences of
    a very common line spread over several ranges, and each range is reduced to one row per line
    and document before the counts meet.
    """
    keys = F.transform(_lines(ascii_lower(F.col(text_col))), lambda x: F.btrim(x, F.lit(BLANKS)))
    lines = docs.select(F.col(id_col).alias("doc_id"), F.posexplode(keys).alias("pos", "key")).where(
        F.length("key") >= min_chars)
    order = ["h1", "h2", "doc_id", "pos"]
    occurrences = store(
        lines.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"), "doc_id", "pos")
        .repartitionByRange(*order).sortWithinPartitions(*order))
    shared = (occurrences.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
              .where(F.col("docs") >= min_docs))
    bits = (occurrences.join(shared, ["h1", "h2"]).where("doc_id < keeper")
            .groupBy("doc_id", F.expr(f"cast(pos div {WORD_BITS} as int)").alias("word"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, pos % {WORD_BITS})")).alias("bits")))
    words = bits.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set"),
                                       F.max("word").alias("last"))
    return words.select("doc_id", F.transform(F.sequence(F.lit(0), "last"), lambda w: F.coalesce(
        F.element_at("set", w), F.lit(0).cast("long"))).alias("dropped"))


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that :func:`dropped_line_bitmaps` marks, plus ``n_lines`` and ``n_dropped``.

    All rows and columns stay; columns already called ``n_lines`` or ``n_dropped`` are replaced.
    A null text becomes empty, which is one empty line; remaining lines are unchanged.
    """
    bitmaps = dropped_line_bitmaps(docs, min_docs, min_chars, id_col, text_col).select(
        F.col("doc_id").alias("__line_doc"), F.col("dropped").alias("__dropped"))
    kept = F.filter(_lines(F.col(text_col)), lambda _, i: F.coalesce(F.getbit(
        F.get("__dropped", F.floor(i / WORD_BITS).cast("int")), i % WORD_BITS), F.lit(0)) == 0)
    text = F.when(F.col("__dropped").isNull(), F.coalesce(F.col(text_col), F.lit(""))).otherwise(F.array_join(kept, "\n"))
    n_dropped = F.aggregate(F.coalesce("__dropped", F.array().cast("array<long>")), F.lit(0).cast("long"),
                            lambda n, w: n + F.bit_count(w))
    return (docs.join(bitmaps, F.col(id_col) == F.col("__line_doc"), "left")
            .withColumns({text_col: text, "n_lines": F.size(_lines(F.col(text_col))).cast("long"), "n_dropped": n_dropped})
            .drop("__line_doc", "__dropped"))
