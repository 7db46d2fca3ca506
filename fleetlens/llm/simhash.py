"""Near-duplicate documents by 64-bit similarity fingerprints.

Documents whose fingerprints differ in few bits are linked.  Links are found through an
inverted index over the eight byte positions of a fingerprint: with at most four differing
bits at least four of the eight positional bytes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import connected_components
from fleetlens.llm.storage import store
from fleetlens.session import ship_package

BYTES = 8
MAX_BITS = 4
#: Fingerprints that share four positional bytes are compared pairwise up to this many; more are linked by midpoints.
SMALL_LIST = 32
#: Shingles hashed at a time, which bounds a worker's memory on very long texts.
CHUNK = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = words[at:min(at + CHUNK, total) + width - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in zip(*(part[i:] for i in range(width)))],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fp)`` for every row, ``fp`` being the fingerprint of the whole text as a long.

    ASCII letters are lower-cased, words are runs of characters other than ASCII white space, and
    shingles count as often as they occur.  A text shorter than one shingle is one shingle.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = [fingerprint(t.as_py(), shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(fps, pa.int64())], ["doc_id", "fp"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _read_lists(index: DataFrame) -> DataFrame:
    """Links ``(a, b)`` within short posting lists and the members ``(a, null)`` of long ones.

    ``index`` has its lists whole and in order.  They are read as a stream: at most ``SMALL_LIST``
    fingerprints of a list are held back, the rest of a longer one passes through.
    """

    def pairs(keys: np.ndarray, fps: np.ndarray) -> np.ndarray:
        lone = np.ones(len(keys) + 1, bool)
        lone[1:-1] = keys[1:] != keys[:-1]
        shared = ~(lone[:-1] & lone[1:])
        keys, fps = keys[shared], fps[shared]
        found = [np.empty((0, 2), np.int64)]
        for step in range(1, SMALL_LIST):
            at = np.flatnonzero(keys[step:] == keys[:-step])
            if not len(at):
                break
            a, b = fps[at], fps[at + step]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS
            found.append(np.stack([np.minimum(a, b)[near], np.maximum(a, b)[near]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def out(linked: np.ndarray, crowded: np.ndarray) -> pa.RecordBatch:
        members = np.unique(crowded)
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate([linked[:, 0], members])),
                                           pa.concat_arrays([pa.array(linked[:, 1]), pa.nulls(len(members), pa.int64())])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, fps, crowded_key = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            fps = np.concatenate([fps, batch.column(1).to_numpy()])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
            sizes = np.diff(starts, append=len(keys))
            long = sizes > SMALL_LIST
            if crowded_key is not None and keys[0] == crowded_key:
                long[0] = True
            crowded_key = keys[-1] if long[-1] else None
            crowded = np.repeat(long, sizes)
            last = np.zeros(len(keys), bool)
            last[starts[-1]:] = not long[-1]
            yield out(pairs(keys[~crowded & ~last], fps[~crowded & ~last]), fps[crowded])
            keys, fps = keys[last], fps[last]
        yield out(pairs(keys, fps), fps[:0])

    return index.mapInArrow(run, "a long, b long")


def similar_fingerprints(fps: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``fp`` at up to four differing bits.

    The index has one posting list for each choice of four byte positions and their values, so a
    pair is met only if it reaches the guaranteed number of equal positional bytes, and then its
    bits are compared.  Large groups of near copies make long lists.  Their members are linked
    through midpoints instead: two fingerprints differ in at most four bits exactly if some value
    differs from each in at most two.  At most 2,081 fingerprints surround a value, so no group is
    unbounded and nothing grows with the square of a group's size.  Of these, links from each to
    the smallest are returned, which connect the same documents.
    """
    ship_package(fps.sparkSession)
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(_signed(sum(0xFF << 8 * p for p in chosen)))))
            for i, chosen in enumerate(combinations(range(BYTES), BYTES - MAX_BITS))]
    index = fps.select(F.explode(F.array(*keys)).alias("key"), "fp").repartition("key").sortWithinPartitions("key")
    found = store(_read_lists(index))
    crowded = found.where("b is null").select(F.col("a").alias("fp")).distinct()
    flips = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i, j in combinations(range(64), 2))]
    around = (crowded.select("fp", F.explode(F.lit([_signed(x) for x in flips])).alias("flip"))
              .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"))
              .agg(F.collect_list("fp").alias("near")).where(F.size("near") > 1)
              .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a < b"))
    return found.where("b is not null").unionByName(around)


def simhash_groups(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fp, component_id``, the smallest document id reachable by links.

    Documents with equal fingerprints are one node of the graph, so exact copies cost one row each
    however many there are.  Null and empty texts have fingerprint 0 and are linked like any other.
    A repeated id keeps all its rows.  An empty table gives an empty result.
    """
    rows = store(fingerprints(docs, shingle, id_col, text_col))
    nodes = store(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(similar_fingerprints(nodes.select("fp"))).withColumnRenamed("node", "fp")
    rooted = nodes.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(first, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")
