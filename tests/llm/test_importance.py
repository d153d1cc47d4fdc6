"""Importance resampling against a plain count of every feature, on made-up texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from vantage.llm import importance

LINE = "Shared line of words, repeated often: É9 x"
DOCS = [(3, "The cat sat\non the Mat. " * 5, "a"), (1, None, "b"), (2, "", "c"), (None, "one two three", "d"), (4, "\n\n", "e")]
DOCS += [(10 + i, f"{LINE}\nnumber {i} {'alpha beta ' * (i % 7)}\n{LINE}" + "\ngamma" * i, "f") for i in range(30)]
DOCS += [(10, "the same id again", "g"), (99, "word" * 5000 + " x" * 3000, "h")]
TARGET = ["alpha beta\ngamma", None, "", "The mat É9"]


def grams(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, longest, buckets, min_words, percent):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t, _ in docs for f in grams(t, longest)[1])
    t = Counter(bucket(f) for x in target for f in grams(x, longest)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows = []
    for doc_id, text, _ in docs:
        words, found = grams(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words) >= min_words])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(map(repr, (tuple(r[:5]) for r in rows)))


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_equal_a_plain_count(spark, longest):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, score string").repartition(3)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = importance.resample(docs, target, percent=40, longest=longest, buckets=50, min_words=5).select("doc_id", "n_features", "weight", "score", "rank")
    assert sorted(repr(tuple(r)) for r in got.collect()) == expected(DOCS, TARGET, longest, 50, 5, 40)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert importance.resample(some, none, min_words=1, percent=100).first().rank == 1
