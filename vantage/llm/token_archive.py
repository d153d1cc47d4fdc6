"""Token ids in seekable files: one compressed frame per document, found without reading others.

A file holds, in this order:

* one independent zstandard frame per document: its ids, little-endian unsigned 32-bit;
* a skippable frame (magic 0x184D2A50) with the document count, the documents' ids as
  signed 64-bit numbers and a byte each that is 1 where the id is null;
* the seek table of the zstandard seekable format: per frame its compressed size, its size
  and the low half of its content's XXH64, then the frame count, 0x80 and 0x8F92EAB1.

Any zstandard tool decompresses such a file as a whole.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vantage.llm.staging import open_store
from vantage.llm.tokenizing import encoder_for

INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
READ_BYTES = 4 << 20


class ArchiveWriter:
    """Writes one file, document by document."""

    def __init__(self, out) -> None:
        self.out, self.packer = out, zstandard.ZstdCompressor(level=3)
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.packer.compress(ids)
        self.out.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.ids.append(doc_id)

    def finish(self) -> None:
        index = struct.pack("<Q", len(self.ids)) + np.array([i or 0 for i in self.ids], "<i8").tobytes() + bytes(i is None for i in self.ids)
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = np.array([*self.entries, (len(index) + 8, 0, 0)], ENTRY)
        body = table.tobytes() + struct.pack("<IBI", len(table), 0x80, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(body)) + body)


def read_documents(file, wanted: Collection[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
    """``(doc_id, start, ids)`` of the wanted (default: all) documents of an open file.

    ``start`` counts the ids of the file's earlier documents.  Only the wanted documents'
    frames are decompressed, and each is held against its checksum.
    """
    size = file.size()
    count, flags, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
    if magic != FOOTER_MAGIC or flags != 0x80:
        raise ValueError("not a token archive, or cut short")
    table = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), ENTRY)
    begins = np.concatenate([[0], np.cumsum(table["packed"], dtype=np.int64)])
    starts = np.concatenate([[0], np.cumsum(table["size"], dtype=np.int64)]) // 4
    index = file.read_at(int(table["packed"][-1]), int(begins[-2]))
    docs = count - 1
    ids, none = np.frombuffer(index, "<i8", docs, 16), np.frombuffer(index, np.uint8, docs, 16 + 8 * docs)
    chosen = np.arange(docs) if wanted is None else np.nonzero(np.isin(ids, list(wanted)) & (none == 0))[0]
    unpacker = zstandard.ZstdDecompressor()
    held, held_from = b"", 0
    for i in chosen.tolist():
        begin, length = int(begins[i]), int(table["packed"][i])
        if not held_from <= begin <= begin + length <= held_from + len(held):
            held, held_from = file.read_at(max(length, READ_BYTES if wanted is None else length), begin), begin
        data = unpacker.decompress(held[begin - held_from : begin - held_from + length])
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table["check"][i]:
            raise ValueError(f"document {ids[i]} is damaged")
        yield (None if none[i] else int(ids[i])), int(starts[i]), data


def write_archive(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int) -> DataFrame:
    """Write the ids of every ``text``, each followed by ``end_id``, in ascending ``doc_id`` order.

    Null texts have no ids but the end id; null doc_ids come first; repeated rows stay.
    Returns the manifest, also written to ``folder``/manifest: one row per file with its
    place in the order (``shard``), name, documents and tokens.  Files that a lost or
    repeated task left behind are not in it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        encoder, end = encoder_for(tokenizer_json), struct.pack("<I", end_id)
        shard = TaskContext.get().partitionId()
        name = f"tokens-{shard:06d}-{uuid.uuid4().hex[:12]}.zst"
        store.create_dir(path)
        tokens = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            writer = ArchiveWriter(out)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()])):
                        writer.add(doc, ids + end)
                        tokens += len(ids) // 4 + 1
            writer.finish()
        yield pa.record_batch([pa.array([x]) for x in (shard, name, len(writer.ids), tokens)], ["shard", "name", "documents", "tokens"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "shard long, name string, documents long, tokens long").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of an archive: doc_id, ``start`` (ids of all documents before it), ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for name, base in ((r["name"], r["base"]) for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{path}/{name}") as file:
                rows, held = [], 0
                for doc, start, ids in read_documents(file):
                    rows.append((doc, base + start, ids))
                    held += len(ids)
                    if held > READ_BYTES:
                        yield _documents(rows)
                        rows, held = [], 0
                yield _documents(rows)

    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("name", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))
    return placed.repartition(max(1, manifest.count())).mapInArrow(run, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])
