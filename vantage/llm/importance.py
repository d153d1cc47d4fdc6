"""Draw documents that resemble a target text collection, by importance resampling.

Documents and target texts are described by hashed runs of words.  A document's weight is
the mean log ratio of how common its features are in the target and in the corpus; with
Gumbel noise added, the highest scores are a weighted sample without replacement.

Corpora repeat many lines.  Texts are therefore cut at newlines, each distinct line's
features are counted once and multiplied by its occurrences, and the runs that cross a
line end are added separately.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.staging import staged
from vantage.operators.ranking import rank_within

# Bytes that part words: all of ASCII but digits and lower-case letters (texts are lower-cased first).
SEPARATORS = bytes(c if chr(c) in "0123456789abcdefghijklmnopqrstuvwxyz" or c > 127 else 32 for c in range(256))
# What a task remembers at most: features with their buckets, characters of lines with their totals.
MEMO_ENTRIES = 500_000
MEMO_CHARS = 50_000_000


class Buckets(dict):
    """The bucket of each feature seen, computed once; emptied when it grows too large."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.count
        return bucket


def line_words(line: str) -> list[bytes]:
    """The words of a line: runs of ASCII letters (lower-cased), digits and all characters beyond ASCII."""
    return line.encode().lower().translate(SEPARATORS).split()


def runs_inside(words: list[bytes], longest: int) -> Iterator[bytes]:
    """All runs of 1 to ``longest`` consecutive words, joined by one space."""
    yield from words
    for size in range(2, longest + 1):
        yield from map(b" ".join, zip(*(words[i:] for i in range(size))))


def runs_across(lines: list[list[bytes]], longest: int) -> Iterator[bytes]:
    """The runs of at most ``longest`` words that start in one line and end in a later one."""
    ahead: list[bytes] = []
    for words in reversed(lines):
        tail = words[-(longest - 1):]
        joined = tail + ahead
        for start in range(len(tail)):
            for end in range(len(tail) + 1, min(start + longest, len(joined)) + 1):
                yield b" ".join(joined[start:end])
        ahead = (words[:longest - 1] + ahead)[:longest - 1]


def _totals(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("bucket").agg(F.sum("n").alias("n"))


def feature_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How often each bucket's features occur in column ``text``; one number a bucket reaches the driver."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))

    def tally(batches: Iterator[pa.RecordBatch], features) -> Iterator[pa.RecordBatch]:
        bucket_of, counts = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for found, times in features(batch):
                counts += times * np.bincount(np.fromiter((bucket_of[f] for f in found), np.int64), minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    def of_lines(batch: pa.RecordBatch) -> Iterable:
        times = batch["times"].to_numpy()
        # Lines that occur equally often are counted together.
        for t in np.unique(times):
            words = [line_words(line) for line in batch["line"].filter(pa.array(times == t)).to_pylist()]
            yield (run for w in words for run in runs_inside(w, longest)), int(t)

    def of_line_ends(batch: pa.RecordBatch) -> Iterable:
        for text in batch["text"].to_pylist():
            yield runs_across([line_words(line) for line in text.split("\n")], longest), 1

    parts = [_totals(lines.mapInArrow(lambda batches: tally(batches, of_lines), "bucket long, n long"))]
    if longest > 1:
        crossing = texts.select("text").where(F.col("text").contains("\n"))
        parts.append(crossing.mapInArrow(lambda batches: tally(batches, of_line_ends), "bucket long, n long"))
    counts = np.zeros(buckets, np.int64)
    for row in _totals(reduce(DataFrame.unionByName, parts)).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log ratio of its smoothed shares in target and corpus, rounded down."""
    size = len(corpus)
    all_corpus, all_target = float(corpus.sum() + size), float(target.sum() + size)
    ratio = lambda s, t: (t + 1.0) * all_corpus / ((s + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(ratio(float(s), float(t)))) for s, t in zip(corpus, target)], np.int64)


def with_weights(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` per row of ``docs``; a line repeated within a task is computed once."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = Buckets(len(gains))
        gain_of = gains.tolist()
        total = lambda features: sum(gain_of[bucket_of[f]] for f in features)
        known: dict[str, tuple[int, int, int]] = {}
        held = 0
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                lines = text.split("\n")
                parts = []
                for line in lines:
                    if line not in known:
                        found = line_words(line)
                        runs = list(runs_inside(found, longest)) if longest > 1 else found
                        if held > MEMO_CHARS:
                            known.clear()
                            held = 0
                        held += len(line) + 100
                        known[line] = len(found), len(runs), total(runs)
                    parts.append(known[line])
                n_words, n_features, gain = map(sum, zip(*parts))
                if longest > 1 and len(lines) > 1:
                    across = list(runs_across([line_words(line) for line in lines], longest))
                    n_features, gain = n_features + len(across), gain + total(across)
                rows.append((n_words, n_features, gain // n_features if n_features else 0))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", "n_words", "n_features", "weight"])

    return docs.mapInArrow(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, min_words: int = 20, seed: str = "2024") -> DataFrame:
    """Score every document by its likeness to ``target`` and rank the drawn ones.

    ``docs`` has doc_id and text, ``target`` text.  Returns per row of ``docs`` doc_id,
    n_features, weight, score and rank: 1, 2, … for the ``percent`` of the documents with at
    least ``min_words`` words whose scores are highest (ties to the smaller doc_id), null for
    the others.  The noise depends on ``seed`` and doc_id alone, so a draw can be repeated.
    Null texts have no words and weight 0; a null doc_id counts as the empty text in the
    noise and comes first in ties.  Without target texts, all that counts is how rare a
    document's features are.  Further columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    gains = bucket_gains(*(feature_counts(t.select("text").where("text is not null"), longest, buckets) for t in (texts, target)))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = staged(with_weights(texts, gains, longest).withColumn("score", F.col("weight") + noise), "importance")
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    ranked = rank_within(scored.where(enough).withColumn("all", F.lit(0)), "all", [F.desc("score"), F.asc("doc_id")]).drop("all")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank").cast("long")))
    rest = scored.where(~enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(*rest.columns).unionByName(rest).drop("n_words")
