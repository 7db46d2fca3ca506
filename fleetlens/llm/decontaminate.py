"""Benchmark items in training texts, by a BM25 index of the items.

Every passage of every text is a query.  Block-max WAND leaves out what can't reach the threshold:
frequent words alone can't, so only the posting lists of rarer words are opened, and only blocks of
items whose best possible score reaches it are scored.  What remains is verified word by word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import ship_package

#: Usual BM25 parameters.
K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach, and of its shingles that it must hold.
MIN_SCORE = 0.6
OVERLAP = 0.8
#: Share of the answer's words that the passage must hold.
ANSWER_OVERLAP = 0.5
SHINGLE = 5
#: Items in a block of the index, and in one index; further items get further indexes.
BLOCK = 16
MAX_ITEMS = 20_000
#: Words of text handled at a time.
BATCH = 400_000
_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+")


def question_and_answer(text: str) -> tuple[str, str]:
    """An item without a separate answer: its last sentence answers the ones before."""
    parts = _SENTENCE.split(text.strip())
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


class ItemIndex:
    """Inverted index of items with BM25 weights as shares of each item's own score, so that 1 is a full match."""

    def __init__(self, items: Sequence[tuple[object, str, str]], min_score: float = MIN_SCORE):
        self.min_score = min_score
        read = [(i, _WORD.findall(f"{q} {a}".lower()), set(_WORD.findall(a.lower()))) for i, q, a in items]
        read = sorted(((i, w, a) for i, w, a in read if w), key=lambda x: sorted(x[1]))  # alike items share blocks
        self.ids, self.words, self.answers = ([x[k] for x in read] for k in range(3))
        self.shingles = [self.shingled(w) for w in self.words]
        self.stride = max((len(w) for w in self.words), default=1)
        held = Counter(t for w in self.words for t in set(w))
        self.terms = {t: k for k, t in enumerate(sorted(held, key=lambda t: (held[t], t)))}  # rarest first
        mean = sum(map(len, self.words)) / max(1, len(self.words))
        postings = []
        for i, words in enumerate(self.words):
            weight = {t: math.log(1 + (len(self.ids) - held[t] + 0.5) / (held[t] + 0.5)) * n * (K1 + 1)
                      / (n + K1 * (1 - B + B * len(words) / mean)) for t, n in Counter(words).items()}
            own = sum(weight.values())
            postings += [(self.terms[t], i, x / own) for t, x in weight.items()]
        table = np.array(sorted(postings), dtype=[("term", "i8"), ("item", "i8"), ("score", "f8")])
        self.items, self.scores = table["item"], table["score"]
        self.starts = np.searchsorted(table["term"], np.arange(len(self.terms) + 1))
        # Frequent words open no list as long as all of them together can't reach a third of the threshold in any item.
        common = np.zeros(len(self.ids))
        self.opened = len(self.terms)
        while self.opened:
            a, b = self.starts[self.opened - 1:self.opened + 1]
            common[self.items[a:b]] += self.scores[a:b]
            if common.max() > min_score / 3:
                common[self.items[a:b]] -= self.scores[a:b]
                break
            self.opened -= 1
        blocks = np.arange(0, len(self.ids), BLOCK)
        self.common = np.maximum.reduceat(common, blocks) if len(blocks) else common
        key = table["term"] * (len(self.ids) // BLOCK + 1) + table["item"] // BLOCK
        first = np.flatnonzero(np.diff(key, prepend=-1)) if len(key) else np.empty(0, np.int64)
        self.block_items = (table["item"] // BLOCK)[first]
        self.block_scores = np.maximum.reduceat(table["score"], first) if len(first) else np.empty(0)
        self.block_starts = np.searchsorted(table["term"][first], np.arange(len(self.terms) + 1))

    @staticmethod
    def shingled(words: Sequence[str]) -> set[tuple[str, ...]]:
        width = min(SHINGLE, len(words))
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}

    @staticmethod
    def _open(query: np.ndarray, term: np.ndarray, starts: np.ndarray, targets: np.ndarray, scores: np.ndarray, width: int
              ) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the scores in the lists of each query's terms, as ``query * width + target``."""
        sizes = starts[term + 1] - starts[term]
        at = np.repeat(starts[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        found, where = np.unique(np.repeat(query, sizes) * width + targets[at], return_inverse=True)
        return found, np.bincount(where, scores[at], len(found))

    def search(self, texts: Sequence[Sequence[str]]) -> Iterator[tuple[int, int, float, float, float]]:
        """``(text, item, score, overlap, answer overlap)`` for each verified item of each text, given as words.

        A passage is two neighbouring stretches as long as the longest item, so every item that a
        text holds lies within one.
        """
        sizes = np.array([len(t) for t in texts])
        if not len(self.ids) or not sizes.sum():
            return
        get = self.terms.get
        term = np.array([get(w, -1) for t in texts for w in t], np.int64)
        stretches = -(-sizes // self.stride)
        first = np.cumsum(stretches) - stretches
        owner = np.repeat(np.arange(len(texts)), stretches)
        inside = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        stretch = np.repeat(first, sizes) + inside // self.stride
        known = term >= 0
        stretch, term = stretch[known], term[known]
        more = stretch[stretch > first[owner[stretch]]] - 1, term[stretch > first[owner[stretch]]]
        pairs = np.unique(np.concatenate([stretch, more[0]]) * len(self.terms) + np.concatenate([term, more[1]]))
        passage, term = np.divmod(pairs, len(self.terms))

        rare = term < self.opened
        width = len(self.common)
        found, bound = self._open(passage[rare], term[rare], self.block_starts, self.block_items, self.block_scores, width)
        reach = found[bound + self.common[found % width] >= self.min_score]
        if not len(reach):
            return
        live = np.isin(passage, reach // width)
        found, score = self._open(passage[live], term[live], self.starts, self.items, self.scores, len(self.ids))
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for k in np.flatnonzero(score >= self.min_score - 1e-9):
            where, item = divmod(int(found[k]), len(self.ids))
            text = int(owner[where])
            start = (where - int(first[text])) * self.stride
            words = texts[text][start:start + 2 * self.stride]
            wanted, answer = self.shingles[item], self.answers[item]
            size = len(next(iter(wanted)))
            held = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
            overlap = len(wanted & held) / len(wanted)
            answered = len(answer & set(words)) / len(answer) if answer else 1.0
            if overlap >= OVERLAP and answered >= ANSWER_OVERLAP:
                best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (float(score[k]), overlap, answered))
        for (text, item), values in best.items():
            yield text, item, *values


def find_benchmark_items(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id",
                         text_col: str = "text", item_col: str = "item_id", question_col: str = "text",
                         answer_col: str | None = None) -> DataFrame:
    """``doc_id, item_id, score, overlap, answer_overlap`` for every document and the items that it contains.

    ``overlap`` is the share of the item's five-word shingles (case and punctuation aside) that one
    passage holds, at least 0.8, and ``answer_overlap`` the share of its answer's words, at least a
    half.  Items without words and null texts match nothing; repeated rows are repeated.

    Test sets are small, but no size is assumed: an index holds up to 20,000 items and is sent to
    the executors, and more items make more indexes, each of which reads all texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    given = items.select(F.col(item_col).alias("item_id"), F.col(question_col).alias("question"),
                         (F.col(answer_col) if answer_col else F.lit(None)).cast("string").alias("answer")).where("question is not null")
    kind, item_kind = (d.dataType.simpleString() for d in (rows.schema["doc_id"], given.schema["item_id"]))
    schema = f"doc_id {kind}, item_id {item_kind}, score double, overlap double, answer_overlap double"
    parts = max(1, -(-given.count() // MAX_ITEMS))

    def searched(part: int) -> DataFrame:
        chosen = given.where(F.pmod(F.xxhash64("question"), F.lit(parts)) == part).collect()
        index = spark.sparkContext.broadcast(ItemIndex(
            [(r["item_id"], r["question"], r["answer"]) if answer_col else (r["item_id"], *question_and_answer(r["question"]))
             for r in chosen], min_score))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, texts, size, found = batch.column(0), [], 0, []
                for i, text in enumerate(batch.column(1)):
                    texts.append(_WORD.findall((text.as_py() or "").lower()))
                    size += len(texts[-1])
                    if size > BATCH or i == batch.num_rows - 1:
                        found += [(i + 1 - len(texts) + t, index.value.ids[k], *v) for t, k, *v in index.value.search(texts)]
                        texts, size = [], 0
                columns = list(zip(*found)) or [()] * 5
                fields = [ids.take(pa.array(columns[0], pa.int64())), pa.array(columns[1], item_type), *(pa.array(c, pa.float64()) for c in columns[2:])]
                yield pa.RecordBatch.from_arrays(fields, ["doc_id", "item_id", "score", "overlap", "answer_overlap"])

        return rows.mapInArrow(run, schema)

    item_type = pa.int64() if item_kind == "bigint" else pa.int32() if item_kind == "int" else pa.string()
    result = searched(0)
    for part in range(1, parts):
        result = result.unionByName(searched(part))
    return result
