"""Remove long byte strings that occur more than once in a corpus.

The candidate texts of one group of anchors are indexed as a run-length compressed
Burrows-Wheeler transform, with suffix positions kept at the ends of runs only.  Within a
run, the match of a position with its neighbour in suffix order is one shorter than that of
the position before it, so the run ends give the longest match of every position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.repeats import Block, Scheme, mark_repeats
from vantage.session import fresh_dir

SYMBOL_BITS = 21


class RunIndex:
    """Run ends of the Burrows-Wheeler transform of some texts, for match lengths up to ``depth``."""

    def __init__(self, texts: list[bytes], depth: int) -> None:
        self.depth = depth
        self.starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
        codes = np.empty(self.starts[-1], np.uint64)
        ends = np.zeros(len(codes), bool)
        ends[self.starts[1:] - 1] = True
        codes[~ends] = np.frombuffer(b"".join(texts), np.uint8)
        codes[ends] = 256 + np.arange(len(texts))  # every text ends in a symbol of its own
        self.codes = np.concatenate([codes, np.zeros(2, np.uint64)])
        bits = np.uint64(SYMBOL_BITS)
        self.triples = (self.codes[:-2] << (bits + bits)) | (self.codes[1:-1] << bits) | self.codes[2:]
        order = self._suffix_order()
        before = codes[order - 1]
        change = np.nonzero(before[1:] != before[:-1])[0]
        upper, lower = order[change], order[change + 1]  # neighbours on both sides of a run's end
        self.length = self._common(upper, lower)
        self.upper, self.lower = upper, lower

    def _suffix_order(self) -> np.ndarray:
        """Positions in suffix order, by doubling the length that is compared."""
        n, width = len(self.triples), 3
        order, rank = np.empty(n, np.int64), np.zeros(n + 1, np.uint64)
        slots, at, key = np.arange(n), np.arange(n), self.triples
        while len(slots):
            by_key = np.argsort(key)
            at, key = at[by_key], key[by_key]
            new = np.append(True, key[1:] != key[:-1])
            order[slots] = at
            rank[at] = np.maximum.accumulate(np.where(new, slots, 0)) + 1
            tied = ~(new & np.append(new[1:], True))  # only these need a longer comparison
            slots, at = slots[tied], at[tied]
            key = rank[at] * np.uint64(n + 1) + rank[np.minimum(at + width, n)]
            width *= 2
        return order

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common start of the suffixes at a and b, up to ``depth``."""
        length = np.zeros(len(a), np.int64)
        live = np.arange(len(a))
        while len(live):
            live = live[self.triples[a[live] + length[live]] == self.triples[b[live] + length[live]]]
            length[live] += 3
            live = live[length[live] < self.depth]
        for _ in range(2):
            more = np.nonzero(length < self.depth)[0]
            length[more] += self.codes[a[more] + length[more]] == self.codes[b[more] + length[more]]
        return length

    def matches(self) -> np.ndarray:
        """For every position of the joined texts, the longest match that starts elsewhere, up to ``depth``."""
        reach = np.zeros(len(self.triples), np.int64)
        for at in (self.upper, self.lower):
            np.maximum.at(reach, at, at + self.length)
        # A match that reaches up to some place does so from every later start, too.
        return np.maximum.accumulate(reach) - np.arange(len(reach))


def _repeated_windows(window: int):
    def index(texts: list[bytes], ranks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        built = RunIndex(texts, 2 * window)
        repeated = built.matches() >= window
        for i, (a, b) in enumerate(zip(built.starts[:-1], built.starts[1:])):
            yield i, np.nonzero(repeated[a:b])[0]

    return index


def removal_digests(docs: DataFrame, window: int = 400) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (removed runs), SHA-256 of the kept bytes.

    A byte of the UTF-8 text goes if it lies in a string of ``window`` bytes that starts
    anywhere else, too, be it in the same document.  A null text is empty; repeated rows
    are documents of their own, so long ones remove each other.
    """

    def finish(block: Block, marks: list[np.ndarray]) -> pa.Table:
        spans = [int(np.count_nonzero(m[1:] & ~m[:-1]) + m[:1].sum()) for m in marks]
        digests = [hashlib.sha256(raw[~m].tobytes()).hexdigest() for raw, m in zip(block.raw, marks)]
        counts = [pa.array(c, pa.int64()) for c in (map(len, marks), (int(m.sum()) for m in marks), spans)]
        return pa.table([block.table["doc_id"], *counts, pa.array(digests, pa.string())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    scheme = Scheme(words=False, window=window, run=max(1, window // 12), earlier_documents=False)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return mark_repeats(docs, fresh_dir(docs.sparkSession, "text-blocks"), scheme, _repeated_windows(window), finish, schema)
