"""Find text windows that occur again elsewhere in a corpus, without comparing documents in pairs.

Documents are written as blocks of a few megabytes to the shared folder.  Then:

1. every block lists the anchors of its windows (see ``anchors``), each with a hash of the
   stretch of text that its windows cover; equal entries of a block are one;
2. for each anchor, all blocks' entries meet.  A stretch that is found again as a whole is
   settled.  Where different stretches of an anchor agree on one side of it far enough to
   share a window, one text of each is called for;
3. an index of those texts tells which of their windows occur in another one.  An anchor
   with more texts than one index should hold has its windows' hashes dealt out instead,
   so a passage that many documents quote in different surroundings is many tasks' work;
4. every block collects the answers and marks its documents' windows.

What is exchanged are hashes and the texts of stretches that differ; documents stay in
their blocks.  Any task can be repeated: blocks are only read once they are written.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vantage.llm.anchors import BASE, find_anchors, mixed, span_hashes, word_hashes, word_spans
from vantage.llm.staging import open_store, staged

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 1 << 20
ENTRY = np.dtype([("anchor", "<u8"), ("stretch", "<u8"), ("low", "<i8"), ("left", "<u4"), ("right", "<u4"), ("size", "<u4")])
ANSWER = np.dtype([("entry", "<u4"), ("call", "u1"), ("low", "<i8")])
WINDOW = np.dtype([("hash", "<u8"), ("low", "<i8")])
SEND_TEXT, SEND_WINDOWS = 1, 2  # what an answer's ``call`` asks for
LAST = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Scheme:
    """What a window is, and which other occurrences count.

    ``earlier_documents``: a window is repeated if a document with a smaller doc_id has it;
    otherwise, if it starts anywhere else.
    """

    words: bool
    window: int
    run: int
    earlier_documents: bool


@dataclass
class Block:
    """A block's documents, one after the other, and the anchors of all their windows."""

    table: pa.Table
    data: np.ndarray
    raw: list[np.ndarray]  # per document, its part of ``data``
    spans: tuple[np.ndarray, np.ndarray] | None  # first and end offsets of all words in ``data``
    ends: np.ndarray  # per document, where its units (words or bytes) end
    first: np.ndarray  # per anchor occurrence, its first window
    windows: np.ndarray
    rank: np.ndarray
    entry: np.ndarray  # its place in ``entries``
    entries: np.ndarray
    bucket: np.ndarray  # per entry
    runs: np.ndarray  # hashes of the runs of units


def read_block(path: str, name: str, number: int, scheme: Scheme, buckets: int) -> Block:
    """Read a block and find its anchors; the same block always gives the same entries."""
    store, folder = open_store(path)
    table = pq.read_table(f"{folder}/{name}", filesystem=store)
    texts = pa.concat_arrays(table["text"].fill_null("").cast(pa.large_string()).chunks)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[: bounds[-1]]
    raw = [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    if scheme.words:
        each = [word_spans(r) for r in raw]
        ends = np.cumsum([len(s) for s, _ in each])
        values = np.concatenate([word_hashes(r, *s) for r, s in zip(raw, each)])
        shift = np.repeat(bounds[:-1], [len(s) for s, _ in each])
        spans = tuple(np.concatenate([s[i] for s in each]) + shift for i in (0, 1))
    else:
        spans, values, ends = None, data, bounds[1:]
    found = find_anchors(values, ends, scheme.window, scheme.run)
    anchor, stretch = found.hash, found.stretch
    if scheme.earlier_documents:
        rank = table["doc_id"].fill_null(LAST).to_numpy().astype(np.int64)[found.text]
    else:
        rank = np.arange(len(anchor)) + (number << 32)
    last = found.first + found.windows + scheme.window - 2
    size = spans[1][last] - spans[0][found.first] if scheme.words else last + 1 - found.first
    order = np.lexsort((rank, stretch, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (stretch[order][1:] != stretch[order][:-1])
    entry = np.empty(len(order), np.int64)
    entry[order] = np.cumsum(new) - 1
    entries = np.empty(int(new.sum()), ENTRY)
    for field, values in (("anchor", anchor), ("stretch", stretch), ("low", rank), ("left", found.left), ("right", found.right), ("size", size)):
        entries[field] = values[order[new]]
    if not scheme.earlier_documents:  # a stretch twice in a block is settled: no rank is below none
        entries["low"][np.bincount(entry, minlength=len(entries)) > 1] = -1
    return Block(table, data, raw, spans, ends, found.first, found.windows, rank, entry, entries, (entries["anchor"] >> np.uint64(20)) % np.uint64(buckets), found.runs)


def write_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write ``docs`` as blocks; returns the number and file name of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        parts, size, names = [], 0, []

        def close() -> None:
            names.append(f"block-{uuid.uuid4().hex}.parquet")
            pq.write_table(pa.Table.from_batches(parts), f"{path}/{names[-1]}", filesystem=store, compression="zstd", use_dictionary=False, store_schema=False)

        for batch in batches:
            for at in range(0, batch.num_rows, 50):
                part = batch.slice(at, 50)
                parts.append(part)
                size += sum(len(t or "") for t in part["text"].to_pylist())
                if size >= BLOCK_BYTES:
                    close()
                    parts, size = [], 0
        if parts:
            close()
        first = TaskContext.get().partitionId() << 12
        yield pa.record_batch([pa.array([first + i for i in range(len(names))], pa.int64()), pa.array(names, pa.string())], ["block", "name"])

    return staged(docs.mapInArrow(run, "block long, name string"), "blocks")


def _rows(by_bucket: np.ndarray, buckets: int, values: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each bucket with values: the bucket, the values' places and the values."""
    order = np.argsort(by_bucket, kind="stable")
    ends = np.searchsorted(by_bucket[order], np.arange(buckets + 1))
    for b in np.nonzero(ends[1:] > ends[:-1])[0].tolist():
        at = order[ends[b] : ends[b + 1]]
        yield b, at, values[at]


def _shared(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Whether another entry has the same anchor and the same text on one side of it."""
    _, kind, count = np.unique(mixed(anchor * np.uint64(BASE) + side), return_inverse=True, return_counts=True)
    return (count[kind] > 1) & (side > 0)


def _settle(earlier_documents: bool) -> Callable[[pa.Table], pa.Table]:
    """Step 2 for one bucket of anchors: what each block is told about its entries."""

    def run(group: pa.Table) -> pa.Table:
        blocks = group["block"].to_numpy()
        parts = [np.frombuffer(x.as_py(), ENTRY) for x in group["data"]]
        places = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in group["places"]])
        sizes = [len(p) for p in parts]
        all_ = np.concatenate(parts)
        owner = np.repeat(np.arange(len(blocks)), sizes)
        order = np.lexsort((all_["low"], all_["stretch"], all_["anchor"]))
        sorted_ = all_[order]
        anchor, stretch = sorted_["anchor"], sorted_["stretch"]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (stretch[1:] != stretch[:-1]))
        group_of = np.cumsum(new) - 1
        copies = np.bincount(group_of)[group_of]
        low = sorted_["low"][new][group_of]
        if not earlier_documents:
            low = np.where(copies > 1, -1, low)
        # The first holder of a stretch that may share windows with another one sends its text;
        # so do further holders that are no later documents.
        call = (_shared(anchor[new], sorted_["left"][new]) | _shared(anchor[new], sorted_["right"][new]))[group_of]
        call &= new | (earlier_documents & (sorted_["low"] == low))
        of_anchor = np.cumsum(np.append(False, anchor[1:] != anchor[:-1]))
        large = np.bincount(of_anchor, sorted_["size"] * call)[of_anchor] > SHARD_BYTES
        answer = np.empty(len(all_), ANSWER)
        answer["entry"], answer["call"], answer["low"] = places[order], np.where(large, SEND_WINDOWS, SEND_TEXT) * call, low
        tell = call | (copies > 1)  # a block knows its own entries
        by_block = list(_rows(owner[order][tell], len(blocks), answer[tell]))
        return pa.table({"block": pa.array([int(blocks[b]) for b, _, _ in by_block], pa.int64()), "kind": pa.array([1] * len(by_block), pa.int32()), "name": pa.array([None] * len(by_block), pa.string()), "data": pa.array([v.tobytes() for _, _, v in by_block], pa.binary())})

    return run


def _lowest(windows: np.ndarray, earlier_documents: bool) -> tuple[np.ndarray, np.ndarray]:
    """Each hash once, with the lowest rank that has it, and every window's place among them.

    Where documents' order doesn't count, a hash that occurs twice gets a rank below all.
    """
    hashes, place, copies = np.unique(windows["hash"], return_inverse=True, return_counts=True)
    out = np.empty(len(hashes), WINDOW)
    out["hash"], out["low"] = hashes, LAST
    np.minimum.at(out["low"], place, windows["low"])
    if not earlier_documents:
        out["low"][copies > 1] = -1
    return out, place


def _settle_windows(group: pa.Table, earlier_documents: bool) -> pa.Table:
    """Step 3 for one bucket of window hashes: tell each block which of its windows have a lower rank elsewhere."""
    parts = [np.frombuffer(x.as_py(), WINDOW) for x in group["text"]]
    lowest, place = _lowest(np.concatenate(parts), earlier_documents)
    told = []
    for part, at in zip(parts, np.split(place, np.cumsum([len(p) for p in parts])[:-1])):
        told.append(lowest[at][lowest["low"][at] < part["low"]].tobytes())
    blocks = [(b, d) for b, d in zip(group["block"].to_pylist(), told) if d]
    return pa.table({"block": pa.array([b for b, _ in blocks], pa.int64()), "kind": pa.array([3] * len(blocks), pa.int32()), "name": pa.array([None] * len(blocks), pa.string()), "data": pa.array([d for _, d in blocks], pa.binary())})


ANSWERS = "block long, kind int, name string, data binary"


def mark_repeats(
    docs: DataFrame,
    folder: str,
    scheme: Scheme,
    index: Callable[[list[bytes], np.ndarray], Iterator[tuple[int, np.ndarray]]],
    finish: Callable[[Block, list[np.ndarray]], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Hand every block's documents and their repeated units to ``finish`` and return its rows.

    ``docs`` has ``doc_id`` and ``text``; its other columns are kept in the blocks.
    ``index(texts, ranks)`` yields, for a text's place in the list, the offsets of its
    repeated windows.  ``finish(block, marks)`` gets a boolean array per document that is
    true for each unit of a repeated window.
    """
    manifest = write_blocks(docs, folder)
    count = manifest.count()
    buckets = max(8, count // 4)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            block = read_block(folder, row["name"], row["block"], scheme, buckets)
            parts = list(_rows(block.bucket, buckets, block.entries))
            yield pa.record_batch([pa.array([b for b, _, _ in parts], pa.int64()), pa.array([row["block"]] * len(parts), pa.int64()), pa.array([a.astype("<u4").tobytes() for _, a, _ in parts], pa.binary()), pa.array([v.tobytes() for _, _, v in parts], pa.binary())], ["bucket", "block", "places", "data"])

    spread = manifest.repartition(max(1, count))
    entries = spread.mapInArrow(list_entries, "bucket long, block long, places binary, data binary")
    answers = staged(entries.groupBy("bucket").applyInArrow(_settle(scheme.earlier_documents), ANSWERS), "answers")
    names = manifest.select("block", F.lit(0).alias("kind"), "name", F.lit(None).cast("binary").alias("data"))

    def send_texts(group: pa.Table) -> pa.Table:
        number, block, answer = _opened(group, folder, scheme, buckets)
        called = answer["entry"][answer["call"] == SEND_TEXT]
        holder = _holders(block)
        texts = [_stretch(block, int(holder[e]), scheme) for e in called.tolist()]
        sent = pa.table({"bucket": pa.array(block.bucket[called].astype(np.int64)), "block": pa.array([number] * len(called), pa.int64()), "entry": pa.array(called.astype(np.int64)), "anchor": pa.array(block.entries["anchor"][called].astype(np.int64)), "rank": pa.array(block.entries["low"][called]), "text": pa.array(texts, pa.binary())})
        windows, _ = _lowest(_windows(block, answer, scheme)[2], scheme.earlier_documents)
        parts = list(_rows((windows["hash"] >> np.uint64(20)) % np.uint64(buckets), buckets, windows))
        none = pa.nulls(len(parts), pa.int64())
        # Buckets of window hashes are numbered after those of anchors.
        return pa.concat_tables([sent, pa.table({"bucket": pa.array([buckets + b for b, _, _ in parts], pa.int64()), "block": pa.array([number] * len(parts), pa.int64()), "entry": none, "anchor": none, "rank": none, "text": pa.array([v.tobytes() for _, _, v in parts], pa.binary())})])

    def match(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() >= buckets:
            return _settle_windows(group, scheme.earlier_documents)
        blocks, entry, ranks = (group[c].to_numpy() for c in ("block", "entry", "rank"))
        found = []
        for shard in _shards(group["anchor"].to_numpy(), pc.binary_length(group["text"]).to_numpy()):
            repeated = index(group["text"].take(shard).to_pylist(), ranks[shard])
            found += [(int(blocks[shard[i]]), np.column_stack([np.full(len(w), entry[shard[i]]), w]).astype("<u4").tobytes()) for i, w in repeated if len(w)]
        joined: dict[int, list[bytes]] = {}
        for b, data in found:
            joined.setdefault(b, []).append(data)
        return pa.table({"block": pa.array(joined.keys(), pa.int64()), "kind": pa.array([2] * len(joined), pa.int32()), "name": pa.array([None] * len(joined), pa.string()), "data": pa.array(map(b"".join, joined.values()), pa.binary())})

    def conclude(group: pa.Table) -> pa.Table:
        _, block, answer = _opened(group, folder, scheme, buckets)
        low = block.entries["low"].copy()
        low[answer["entry"]] = answer["low"]
        whole = block.rank > low[block.entry]
        single = np.concatenate([np.frombuffer(d, "<u4").reshape(-1, 2) for k, d in zip(group["kind"].to_pylist(), group["data"].to_pylist()) if k == 2] or [np.zeros((0, 2), np.uint32)]).astype(np.int64)
        told = np.concatenate([np.zeros(0, WINDOW), *(np.frombuffer(d, WINDOW) for k, d in zip(group["kind"].to_pylist(), group["data"].to_pylist()) if k == 3)])
        single = np.concatenate([single, _repeated(*_windows(block, answer, scheme), told, scheme.earlier_documents)])
        single = single[np.argsort(single[:, 0], kind="stable")]
        begin, end = (np.searchsorted(single[:, 0], block.entry, side) for side in ("left", "right"))
        number = np.where(whole, 0, end - begin)  # repeated windows of the anchors that aren't repeated as a whole
        place = np.arange(number.sum()) + np.repeat(begin - np.cumsum(number) + number, number)
        at = np.repeat(block.first, number) + single[place, 1]
        units = int(block.ends[-1])
        change = np.bincount(np.concatenate([block.first[whole], at]), minlength=units + 1)
        change -= np.bincount(np.concatenate([block.first[whole] + block.windows[whole] - 1, at]) + scheme.window, minlength=units + 1)
        marks = np.split(np.cumsum(change[:-1]) > 0, block.ends[:-1])
        return finish(block, marks)

    sent = answers.unionByName(names).groupBy("block").applyInArrow(send_texts, "bucket long, block long, entry long, anchor long, rank long, text binary")
    matched = staged(sent.groupBy("bucket").applyInArrow(match, ANSWERS), "matches")
    return answers.unionByName(names).unionByName(matched).groupBy("block").applyInArrow(conclude, schema)


def _opened(group: pa.Table, folder: str, scheme: Scheme, buckets: int) -> tuple[int, Block, np.ndarray]:
    """A block's number, content and the answers of step 2 from all its rows."""
    rows = group.to_pylist()
    name = next(r["name"] for r in rows if r["kind"] == 0)
    answer = np.concatenate([np.zeros(0, ANSWER), *(np.frombuffer(r["data"], ANSWER) for r in rows if r["kind"] == 1)])
    return rows[0]["block"], read_block(folder, name, rows[0]["block"], scheme, buckets), answer


def _holders(block: Block) -> np.ndarray:
    """For each entry, its occurrence of lowest rank."""
    holder = np.full(len(block.entries), -1)
    by_rank = np.argsort(-block.rank, kind="stable")
    holder[block.entry[by_rank]] = by_rank  # the occurrence of lowest rank is written last
    return holder


def _windows(block: Block, answer: np.ndarray, scheme: Scheme) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the entries whose windows are called for: entry, place in its stretch, hash and rank."""
    called = answer["entry"][answer["call"] == SEND_WINDOWS].astype(np.int64)
    holder = _holders(block)[called]
    number = block.windows[holder]
    place = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    windows = np.empty(len(place), WINDOW)
    windows["hash"] = span_hashes(block.runs, scheme.run, np.repeat(block.first[holder], number) + place, scheme.window)
    windows["low"] = np.repeat(block.entries["low"][called], number)
    return np.repeat(called, number), place, windows


def _repeated(entry: np.ndarray, place: np.ndarray, windows: np.ndarray, told: np.ndarray, earlier_documents: bool) -> np.ndarray:
    """Entry and place of the windows that a lower rank has, in this block or, as ``told``, in others."""
    lowest, at = _lowest(windows, earlier_documents)
    known = np.searchsorted(lowest["hash"], told["hash"])
    lowest["low"][known] = told["low"]
    repeated = lowest["low"][at] < windows["low"]
    return np.column_stack([entry[repeated], place[repeated]])


def _stretch(block: Block, occurrence: int, scheme: Scheme) -> bytes:
    """The text of all windows of an anchor."""
    first = block.first[occurrence]
    last = first + block.windows[occurrence] - 1 + scheme.window
    if block.spans:
        first, last = block.spans[0][first], block.spans[1][last - 1]
    return block.data[first:last].tobytes()


def _shards(anchor: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Places of texts in shards of about ``SHARD_BYTES``; those of one anchor stay together."""
    order = np.argsort(anchor, kind="stable")
    new = np.append(True, anchor[order][1:] != anchor[order][:-1])
    begin = np.maximum.accumulate(np.where(new, np.cumsum(size[order]) - size[order], 0))
    return np.split(order, np.nonzero(np.diff(begin // SHARD_BYTES))[0] + 1)
