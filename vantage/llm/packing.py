"""Pack documents into as few fixed-length training sequences as possible.

Every partition packs its pieces by best-fit decreasing.  A lower bound on the number
of sequences, from dual feasible functions, says how much of a partition's unused room
could be saved.  Sequences that still have room give their pieces back; the partitions
exchange them and pack again, in ever fewer partitions, until one is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.staging import free_name, schema_with, staged
from vantage.llm.tokenizing import encoder_for

GROUP_ROWS = 40_000
"""Pieces packed together by one task."""


def cut_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of a document's pieces: whole sequences, after a shorter first piece if needed."""
    rest = total % capacity
    return [rest] * (rest > 0) + [capacity] * (total // capacity)


def narrowed(ids: bytes, id_bytes: int) -> bytes:
    """32-bit ids in ``id_bytes`` bytes each."""
    if id_bytes == 4:
        return ids
    values = np.frombuffer(ids, "<u4")
    if values.max(initial=0) >> (8 * id_bytes):
        raise ValueError(f"id {values.max()} does not fit into {id_bytes} bytes")
    return values.astype(f"<u{id_bytes}").tobytes()


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int, id_bytes: int = 4) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids (little-endian, unsigned, ``id_bytes`` each).

    Two bytes do for vocabularies of up to 65,536 pieces; an id that does not fit is an error.
    ``docs`` has ``doc_id`` and ``text``; a null or empty text gives just the end id.
    Repeated rows and ids are packed as separate documents, a null id stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(tokenizer_json), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: list[tuple] = []
                for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()])):
                    ids = narrowed(ids + end, id_bytes)
                    start = 0
                    for piece, length in enumerate(cut_lengths(len(ids) // id_bytes, capacity)):
                        rows.append((doc, piece, start, length, ids[id_bytes * start : id_bytes * (start + length)]))
                        start += length
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def lower_bound(lengths: np.ndarray, capacity: int) -> float:
    """Sequences that any packing needs, not rounded up.

    For each threshold t up to half the capacity, pieces longer than ``capacity - t`` count
    as full, those shorter than t as nothing, the others as they are.  No sequence can hold
    more than one capacity of such lengths, so each sum is a bound; the largest is returned.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    number, size = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    full = number[capacity] - number[capacity - t]
    return max(size[capacity], (full * capacity + size[capacity - t] - size[t - 1]).max(initial=0)) / capacity


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it for each length, longest first into the fullest that fits."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has room for exactly r
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_id = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_id = capacity, used
            used += 1
        sequence[i], offset[i] = bin_id, capacity - room
        if left := room - length:
            with_room[left].append(bin_id)
            rooms |= 1 << left
    return sequence, offset


def _packer(names: list[str], part: str, open_: str, round_: int, last: bool, capacity: int) -> Callable[[pa.Table], pa.Table]:
    """Packs one partition's pieces and marks those in sequences worth packing again."""

    def run(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy().astype(np.int64)
        sequence, offset = best_fit_decreasing(lengths, capacity)
        room = capacity - np.bincount(sequence, lengths).astype(np.int64)
        gap = len(room) - lower_bound(lengths, capacity)
        give = (room >= max(1, capacity // 64)) & (gap * capacity >= 1) & (not last)
        base = (round_ << 56) + (group[part][0].as_py() << 32)
        added = pa.array(base + sequence), pa.array(offset), pa.array(give[sequence])
        return pa.table([*(group[c] for c in names), *added], [*names, "sequence_id", "offset", open_])

    return run


def pack(pieces: DataFrame, capacity: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added.

    ``pieces`` has a ``length`` column of 1 to ``capacity``; its other columns stay (columns
    named sequence_id or offset are replaced).  Sequence ids are unique, not consecutive.
    """
    left = staged(pieces.drop("sequence_id", "offset"), "pieces")
    part, open_ = free_name(left, "_part"), free_name(left, "_open")
    names = left.columns
    schema = schema_with(left, **{"sequence_id": "long", "offset": "long", open_: "boolean"})
    done, round_, rows = [], 0, left.count()
    while True:
        parts = max(1, -(-rows // group_rows))
        last = parts == 1

        dealt = left.withColumn(part, F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(round_)), F.lit(parts)))
        packed = staged(dealt.groupBy(part).applyInArrow(_packer(names, part, open_, round_, last, capacity), schema), "packed")
        done.append(packed.where(~F.col(open_)).drop(open_))
        if last:
            break
        left = packed.where(open_).select(names)
        before, rows, round_ = rows, left.count(), round_ + 1
        if rows == 0:
            break
        if rows > before // 2:  # pieces that no exchange helps stay where they are
            done.append(packed.where(open_).drop(open_))
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result


def packed_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """One row per training sequence: sequence_id, length, ``ids`` and the ``pieces`` in it.

    ``pieces`` has the columns of :func:`tokenized_pieces`.  ``ids`` are the sequence's ids,
    as wide as those given; each entry of the new ``pieces`` holds offset, doc_id, piece,
    start and length, in the order of the offsets.  Pieces that fill a sequence stay where
    they are.  Of the others, only lengths go through the rounds of packing; the ids join
    their places afterwards.
    """
    kept = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "token-pieces")
    place = F.struct("offset", "doc_id", "piece", "start", "length")
    full = kept.where(F.col("length") == capacity).withColumn("offset", F.lit(0).cast("long"))
    full = full.select((-1 - F.col("row")).alias("sequence_id"), "length", "ids", F.array(place).alias("pieces"))

    parts = kept.where(F.col("length") < capacity)
    placed = pack(parts.select("row", "length"), capacity).drop("length")
    members = F.array_sort(F.collect_list(F.struct(place.alias("place"), "ids")))
    mixed = parts.join(placed, "row").groupBy("sequence_id").agg(F.sum("length").alias("length"), members.alias("members"))
    ids = F.unhex(F.array_join(F.transform("members.ids", F.hex), ""))
    return mixed.select("sequence_id", "length", ids.alias("ids"), F.col("members.place").alias("pieces")).unionByName(full)
