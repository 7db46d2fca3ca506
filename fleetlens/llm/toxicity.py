"""Toxic passages as maximum-scoring segments of a text.

Words and word stems carry log-odds between toxic and other documents, smoothed by a Dirichlet prior.  One scan
over a text finds every passage whose words add up to more than any shorter or longer passage
around it; how surprising the best of them are in a text of that length follows from extreme-value
statistics and is calibrated against the labels.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import ship_package

#: Standard deviations of log-odds from which a word counts.
SIGNIFICANT = 4.0
#: Least log-odds of a word that counts; in a large corpus common words differ significantly, but hardly at all.
LEAST_ODDS = 1.0
#: Weight of the prior, in texts, beside half a text for each word.
PRIOR = 10.0
#: Letters of the stems that stand for the rarer words that begin with them, longest first.
STEMS = (6, 5, 4)
#: Largest number of words with a weight, by significance; bounds what is sent to the executors.
MAX_WORDS = 50_000
#: Distinct words counted by a worker before it hands them on.
FLUSH = 200_000
BINS = 60
_WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case without change of length."""
    return text.replace("\u0130", "i").lower()


def terms(word: str) -> list[str]:
    """A word and its stems, which end in ``*``, from the most to the least specific."""
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of words and stems in nats, the cost of any other word, and P(toxic) by evidence."""

    weights: dict[str, float]
    other: float = -0.05
    evidence: list[float] = field(default_factory=lambda: [0.0])
    probability: list[float] = field(default_factory=lambda: [0.0])

    def __post_init__(self) -> None:
        self.heads = {t[:min(STEMS)].rstrip("*") for t in self.weights}

    def hits(self, words: list[str]) -> list[tuple[int, float]]:
        """Positions of the words that have a weight, each with the weight of its most specific term."""
        least, heads, weights = min(STEMS), self.heads, self.weights
        near = [(i, w) for i, w in enumerate(words) if w[:least] in heads]
        return [(i, weights[t]) for i, w in near if (t := next((t for t in terms(w) if t in weights), None))]


def segments(hits: list[tuple[int, float]], other: float) -> list[tuple[float, int, int]]:
    """All maximal scoring segments ``(score, first word, last word)`` of a text in linear time.

    ``hits`` are positions and weights of the words that have one; the words between cost
    ``other`` each.  A segment is maximal if no segment within or around it scores higher and its
    own ends are positive.
    """
    found: list[list] = []  # sum before, sum after, first, last, index of the nearest one with a smaller sum before
    total, at = 0.0, 0
    for i, weight in hits:
        total += other * (i - at)
        at = i + 1
        left, total = total, total + weight
        if weight <= 0:
            continue
        new = [left, total, i, i, -1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= new[0]:
                j = found[j][4]
            if j < 0 or found[j][1] >= new[1]:
                new[4] = j
                found.append(new)
                break
            new = [found[j][0], new[1], found[j][2], new[3], -1]
            del found[j:]
    return [(b - a, first, last) for a, b, first, last, _ in found]


def read(text: str | None, model: ToxicityModel) -> tuple[float, list[tuple[int, int]]]:
    """The evidence for toxicity in nats and the significant passages as code point ranges.

    With log-odds as weights, the best score of ``n`` ordinary words exceeds ``s`` about
    ``n * exp(-s)`` times; for the best ``r`` passages together the sum less ``r * log(n)`` plus
    ``log(r!)`` takes that place.  The evidence is the largest such value, at least 0.
    """
    text = fold(text or "")
    words = _WORD.findall(text)
    hits = model.hits(words)
    if not hits:
        return 0.0, []
    found = sorted(segments(hits, model.other), reverse=True)
    size, best, chosen, total = math.log(len(words) + 1), 0.0, 0, 0.0
    for r, (score, _, _) in enumerate(found, 1):
        total += score
        value = total - r * size + math.lgamma(r + 1)
        if value > best:
            best, chosen = value, r
    if not chosen:
        return max(0.0, found[0][0] / 100), []
    places = [m.span() for m in _WORD.finditer(text)]
    return 1 + best, sorted((places[a][0], places[b][1]) for _, a, b in found[:chosen])


def _word_counts(rows: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """``(word, toxic, other)``: in how many texts of each kind a word or stem occurs, of the wanted ones if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())

        def out() -> pa.RecordBatch:
            words = list(counts[0].keys() | counts[1].keys())
            columns = [pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in reversed(counts))]
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "toxic", "other"])

        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found = {t for w in set(_WORD.findall(fold(text.as_py()))) for t in terms(w)}
                counts[toxic].update(found if wanted is None else found & wanted)
                if len(counts[0]) + len(counts[1]) > FLUSH:
                    yield out()
        yield out()

    found = rows.mapInArrow(run, "word string, toxic long, other long")
    return found.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _contexts(rows: DataFrame, words: set[str]) -> DataFrame:
    """``(word, toxic, other)``: between about how many different neighbours each term stands in each kind of text.

    Tasks send one small sketch a term, whatever the number of texts; small numbers are all but exact.
    """
    least = min(STEMS)
    heads = {t[:least].rstrip("*") for t in words}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
                found = ["", *_WORD.findall(fold(text.as_py())), ""]
                seen.update((t, f"{found[i - 1]} {found[i + 1]}", toxic) for i, w in enumerate(found) if w[:least] in heads
                            for t in terms(w) if t in words)
            columns = list(zip(*seen)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                              pa.array(columns[2], pa.int32())], ["word", "context", "toxic"])

    found = rows.mapInArrow(run, "word string, context string, toxic int")
    return found.groupBy("word").agg(*[F.approx_count_distinct(F.when(F.col("toxic") == kind, F.col("context"))).alias(name)
                                       for kind, name in ((1, "toxic"), (0, "other"))])


def _log_odds(toxic: Column, other: Column, n_toxic: float, n_other: float) -> tuple[Column, Column]:
    """Log-odds with a Dirichlet prior in proportion to the word's share of all texts, and their z-score."""
    prior = (toxic + other) * PRIOR / (n_toxic + n_other) + 0.5
    a, b = toxic + prior, other + prior
    odds = F.log(a / (n_toxic + PRIOR)) - F.log(b / (n_other + PRIOR))
    return odds, odds / F.sqrt(1 / a + 1 / b)


def fit_toxicity(docs: DataFrame, label_col: str = "toxic", text_col: str = "text") -> ToxicityModel:
    """Learn from all labelled rows; rows without text or label are left out.

    Words are first counted once a text.  For those that stand out, different surroundings are
    counted instead, so that many copies of one toxic text don't make its other words toxic.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(label_col).cast("int").alias("toxic")).dropna()
    n = rows.agg(F.sum("toxic"), F.count("*")).first()
    n_toxic, n_other = float(n[0] or 0), float(n[1] - (n[0] or 0))
    if not n_toxic or not n_other:
        return ToxicityModel({})
    odds, z = _log_odds(F.col("toxic"), F.col("other"), n_toxic, n_other)
    # Most words are in no toxic text; they need no count.
    wanted = frozenset(r["word"] for r in _word_counts(rows.where("toxic = 1")).where("toxic > 2").select("word").collect())
    candidates = _word_counts(rows, wanted).where((F.col("toxic") > 2) & (odds > LEAST_ODDS)).withColumn("z", z).where(F.col("z") > SIGNIFICANT)
    words = {r["word"] for r in candidates.orderBy(F.desc("z"), "word").limit(MAX_WORDS).collect()}
    odds, z = _log_odds(F.col("toxic"), F.col("other"), n_toxic, n_other)
    weights = {r["word"]: r["odds"] for r in _contexts(rows, words).select("word", odds.alias("odds"), z.alias("z"))
               .where((F.col("z") > SIGNIFICANT) & (F.col("odds") > LEAST_ODDS) & (F.col("toxic") > 2)).collect()}
    model = ToxicityModel(weights)
    _calibrate(rows, model)
    return model


def _calibrate(rows: DataFrame, model: ToxicityModel) -> None:
    """P(toxic) by evidence: shares per bin, pooled until they rise; a pool counts from its first bin to its last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([read(t.as_py(), model)[0] for t in batch.column(0)], pa.float64()),
                                              batch.column(1)], ["evidence", "toxic"])

    scored = rows.mapInArrow(run, "evidence double, toxic int")
    bins = scored.groupBy(F.least(F.ceil(F.col("evidence") * 2), F.lit(BINS)).alias("bin")).agg(
        F.avg("evidence").alias("evidence"), F.sum("toxic").alias("toxic"), F.count("*").alias("n")).orderBy("bin").collect()
    pooled: list[tuple[float, float, int, int]] = []  # evidence of the first and the last bin, toxic texts, all texts
    for b in bins:
        pooled.append((b["evidence"], b["evidence"], b["toxic"], b["n"]))
        while len(pooled) > 1 and pooled[-2][2] * pooled[-1][3] >= pooled[-1][2] * pooled[-2][3]:
            _, last, toxic, n = pooled.pop()
            first, _, toxic_before, n_before = pooled.pop()
            pooled.append((first, last, toxic_before + toxic, n_before + n))
    model.evidence = [e for first, last, _, _ in pooled for e in (first, last)]
    model.probability = list(accumulate((p for _, _, toxic, n in pooled for p in [(toxic + 0.1) / (n + 1)] * 2), max))


def probability(evidence: float, model: ToxicityModel) -> float:
    """P(toxic), linear between the calibrated points; a hundredth of it rises with the evidence throughout."""
    x, y = model.evidence, model.probability
    i = bisect_right(x, evidence)
    if i in (0, len(x)):
        calibrated = y[min(i, len(x) - 1)]
    else:
        calibrated = y[i - 1] + (y[i] - y[i - 1]) * (evidence - x[i - 1]) / (x[i] - x[i - 1])
    return 0.99 * calibrated + 0.01 * (1 - math.exp(-evidence / 100))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, passages`` for every row; ``passages`` are the toxic stretches as ``start, end``.

    Null and empty texts have the score of a text without evidence.  Repeated rows stay.
    """
    ship_package(docs.sparkSession)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [read(t.as_py(), model) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([probability(e, model) for e, _ in found], pa.float64()),
                pa.array([[{"start": a, "end": b} for a, b in p] for _, p in found], pa.list_(span))], ["doc_id", "score", "passages"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, "
                                "passages array<struct<start:int,end:int>>")
