"""Resampling towards a target against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from fleetlens.llm import importance

SCHEMA = "doc_id long, text string, score string, rank int, position string, weight int"


def plain_features(text, longest):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_resample(docs, target, percent, longest, buckets, min_words):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    s, t = (Counter(bucket(f) for text in texts for f in plain_features(text, longest)[1]) for texts in ([x for _, x in docs], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    rows, able = {}, []
    for i, text in docs:
        words, features = plain_features(text, longest)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in features)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(words), len(features), weight, score, None]
        if len(words) >= min_words:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[:percent * len(able) // 100]):
        rows[i][-1] = rank + 1
    return rows


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 50)])
def test_draw_equals_plain_python(spark, longest, buckets):
    r = random.Random(1)
    words = ["Straße", "über", "A1b2", "don't", "the", "THE", "x_y", "日本 語", "é", "\x85", " ", "a-b", "[]", "\n", "0"]
    docs = [(i, " ".join(r.choice(words) for _ in range(r.choice([0, 3, 30, 31, 200])))) for i in range(200)]
    docs += [(900, None), (901, ""), (902, "the " * 5000), (903, docs[7][1]), (904, docs[7][1])]
    target = ["the the über " * 9, None, "über A1b2"]
    table = spark.createDataFrame([(*x, "s", 1, "p", 2) for x in docs], SCHEMA)
    found = importance.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest, buckets)
    rows = {x.doc_id: [x.n_words, x.n_features, x.weight, x.score, x["rank"]] for x in found.collect()}
    assert rows == plain_resample(docs, target, 30, longest, buckets, 20)


def test_long_texts_and_batches_are_read_in_parts(monkeypatch):
    monkeypatch.setattr(importance, "PIECE", 40)
    monkeypatch.setattr(importance, "TABLE_FEATURES", 300)
    r = random.Random(2)
    texts = [" ".join(r.choice(["ab", "c", "über", "d" * 60]) for _ in range(n)) for n in (0, 1, 2, 150, 700, 3)] + [None]
    found = Counter()
    for table, spans in importance._tables(pa.array(texts, pa.string()), 3, 10**6):
        for i, _, first, last in spans:
            found.update((i, int(table.bucket[s])) for s in table.slots[first:last])
    assert found == Counter((i, zlib.crc32(f.encode()) % 10**6) for i, text in enumerate(texts) for f in plain_features(text, 3)[1])


def test_equal_hashes_of_different_features_keep_apart(monkeypatch):
    monkeypatch.setattr(importance.xxhash, "xxh64_intdigest", lambda feature: len(feature))
    features = [b"aa", b"bb", b"aa", b"c", b"cc", b"aa", b"bb"]
    table = importance.FeatureTable(features, 10_000)
    assert [int(table.count[s]) for s in table.slots] == [3, 2, 3, 1, 1, 3, 2]
    assert [int(table.bucket[s]) for s in table.slots] == [zlib.crc32(f) % 10_000 for f in features]


def test_no_rows_repeated_rows_and_no_target(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert importance.resample(nothing, nothing).count() == 0
    rows = [(None, "word " * 25, None, None, None, None)] * 3 + [(5, "other " * 25, "", 0, "", 0)] * 17
    found = importance.resample(spark.createDataFrame(rows, SCHEMA), nothing, percent=10).collect()
    assert len(found) == 20 and sorted(x["rank"] for x in found if x["rank"]) == [1, 2]
