"""Remove word sequences that an earlier document already has.

The candidate texts of one group of anchors form a reference shard.  A suffix automaton of
the shard knows, for every word sequence in it, the smallest doc_id that has it.  Texts are
streamed through the automaton; where the match has reached the window length and an
earlier document has it, the window is repeated.  Overlapping windows join to spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vantage.llm.repeats import Block, Scheme, mark_repeats
from vantage.session import fresh_dir


class SuffixAutomaton:
    """All substrings of a set of word sequences, each with the smallest rank that has it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.rank = [-1], [0], [np.iinfo(np.int64).max]

    def add(self, words: list[bytes], rank: int) -> None:
        """Add one sequence."""
        nexts, links, lengths, ranks = self.next, self.link, self.length, self.rank
        last = 0
        for w in words:
            known = nexts[last].get(w)
            if known is not None and lengths[known] == lengths[last] + 1:
                last = known
            else:
                if known is None:
                    state = len(nexts)
                    nexts.append({})
                    lengths.append(lengths[last] + 1)
                    ranks.append(rank)
                    links.append(0)
                else:
                    state = -1
                p = last
                while p >= 0 and w not in nexts[p]:
                    nexts[p][w] = state
                    p = links[p]
                if p >= 0:
                    q = nexts[p][w]
                    if lengths[q] != lengths[p] + 1:
                        copy = len(nexts)
                        nexts.append(dict(nexts[q]))
                        lengths.append(lengths[p] + 1)
                        links.append(links[q])
                        ranks.append(ranks[q])
                        links[q] = copy
                        while p >= 0 and nexts[p].get(w) == q:
                            nexts[p][w] = copy
                            p = links[p]
                        q = copy
                    if state >= 0:
                        links[state] = q
                    else:
                        state = q
                last = state
            if rank < ranks[last]:
                ranks[last] = rank

    def settle(self) -> None:
        """Pass every state's rank on to its suffixes; call once, after the last ``add``."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            up = self.link[state]
            if self.rank[state] < self.rank[up]:
                self.rank[up] = self.rank[state]

    def earlier(self, words: list[bytes], rank: int, window: int) -> list[int]:
        """Starts of the windows of ``words`` that a smaller rank also has."""
        nexts, links, lengths, ranks = self.next, self.link, self.length, self.rank
        state = matched = 0
        found = []
        for i, w in enumerate(words):
            while state and w not in nexts[state]:
                state = links[state]
                matched = lengths[state]
            if w in nexts[state]:
                state = nexts[state][w]
                matched += 1
            while state and lengths[links[state]] >= window:
                state = links[state]
            if matched >= window:
                matched = window
                if ranks[state] < rank:
                    found.append(i + 1 - window)
        return found


def _earlier_windows(window: int):
    def index(texts: list[bytes], ranks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        automaton = SuffixAutomaton()
        words = [t.split() for t in texts]
        for w, rank in zip(words, ranks.tolist()):
            automaton.add(w, rank)
        automaton.settle()
        for i, (w, rank) in enumerate(zip(words, ranks.tolist())):
            yield i, np.array(automaton.earlier(w, rank, window), np.int64)

    return index


def kept_words(block: Block, marks: list[np.ndarray]) -> Iterator[list[bytes]]:
    """Each document's words outside the marked ones."""
    for raw, mark in zip(block.raw, marks):
        yield [w for w, gone in zip(raw.tobytes().split(), mark.tolist()) if not gone]


def removal_digests(docs: DataFrame, window: int = 13) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and the SHA-256 of the kept words joined by spaces.

    A word goes if it lies in ``window`` consecutive words that also start in a document
    with a smaller doc_id.  Words are parted by ASCII white space; a null text has none.
    Rows with equal ids are not earlier than each other; a null id is later than all.
    """

    def finish(block: Block, marks: list[np.ndarray]) -> pa.Table:
        digests = [hashlib.sha256(b" ".join(w)).hexdigest() for w in kept_words(block, marks)]
        return pa.table({"doc_id": block.table["doc_id"], "n_words": pa.array(map(len, marks), pa.int64()), "n_removed": pa.array([int(m.sum()) for m in marks], pa.int64()), "kept_sha256": pa.array(digests, pa.string())})

    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return _run(docs.selectExpr("cast(doc_id as long) doc_id", "text"), window, finish, schema)


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` with the repeated words taken out of ``text``.

    A text that loses nothing stays as it is; of others the kept words remain, joined by
    spaces.  Documents of which nothing remains are left out.
    """
    names = docs.columns

    def finish(block: Block, marks: list[np.ndarray]) -> pa.Table:
        old = block.table["text"].to_pylist()
        new = [b" ".join(w).decode() if m.any() else t for t, w, m in zip(old, kept_words(block, marks), marks)]
        table = block.table.set_column(names.index("text"), "text", pa.array(new, pa.string()))
        return table.filter(pa.array([bool(t) or not m.any() for t, m in zip(new, marks)], pa.bool_()))

    return _run(docs, window, finish, docs.schema)


def _run(docs: DataFrame, window: int, finish, schema) -> DataFrame:
    scheme = Scheme(words=True, window=window, run=max(1, window // 2), earlier_documents=True)
    return mark_repeats(docs, fresh_dir(docs.sparkSession, "text-blocks"), scheme, _earlier_windows(window), finish, schema)
