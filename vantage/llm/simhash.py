"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are cut into so few segments that, within the allowed distance, one
segment differs by at most one bit.  Each fingerprint is indexed under every segment
with every single bit left out, so two near fingerprints always share an entry.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.components import connected_components
from vantage.llm.staging import free_name, schema_with, staged

BITS = 64


def shingle_hashes(text: str, words_each: int, seed: int) -> list[int]:
    """XXH64 of every run of ``words_each`` lower-cased (A-Z) words; of the whole text if it has fewer."""
    words = text.encode().lower().split()
    if not words:
        return []
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    one = xxhash.xxh64_intdigest
    return [one(line[a:b], seed) for a, b in zip(starts, ends[words_each - 1 :].tolist() or [len(line)])]


def simhash(text: str, words_each: int, seed: int = 42) -> int:
    """The fingerprint: bit i is set if it is set in over half of the shingle hashes; no words: 0."""
    hashes = np.array(shingle_hashes(text, words_each, seed), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, words_each: int, name: str) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` (null: no words) as a signed long column ``name``."""
    schema = schema_with(docs, **{name: "long"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py() or "", words_each) for t in batch["text"]], np.uint64)
            yield pa.record_batch([*batch.columns, pa.array(prints.view(np.int64))], [f.name for f in schema])

    return docs.mapInArrow(run, schema)


def spanning_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Pairs at most ``max_bits`` apart that connect all fingerprints which such pairs connect at all.

    At most one pair per fingerprint, however alike they are.
    """
    links, rest = [], prints
    while len(rest) > 1:
        todo, rest = [rest[0]], rest[1:]
        while todo and len(rest):
            one = todo.pop()
            near = np.bitwise_count(rest ^ one) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(one), x) for x in found.tolist()]
                todo += list(found)
                rest = rest[~near]
    return links


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of column ``p``, enough to connect each group."""
    segments = max_bits // 2 + 1  # the least number that leaves one segment with at most one differing bit
    bounds = [BITS * i // segments for i in range(segments + 1)]
    keys = []
    for s, (low, high) in enumerate(zip(bounds, bounds[1:])):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
            keys.append(F.xxhash64(F.lit(s), F.lit(bit), F.col("p").bitwiseAND(F.lit(signed))))
    indexed = prints.select("p", F.explode(F.array(*keys)).alias("key"))
    shared = indexed.groupBy("key").agg(F.collect_list("p").alias("members")).where(F.size("members") > 1).select("members")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["members"]
            values, ends = column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy())
            starts = np.concatenate([[0], ends[:-1]])
            near = (ends - starts > 2) | (np.bitwise_count(values[starts] ^ values[starts + 1]) <= max_bits)
            links = {x for a, b in zip(starts[near].tolist(), ends[near].tolist()) for x in spanning_links(values[a:b], max_bits)}
            pairs = np.array([*links], np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return shared.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: doc_id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable over links.  Texts without words
    share fingerprint zero.  Repeated rows stay; null ids get a component but never name it.
    """
    table, _, _ = _grouped(docs.select("doc_id", "text"), words_each, max_bits, drop_text=True)
    return table.select("doc_id", F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), F.col("_first.id").alias("component_id"))


def keep_one_each(docs: DataFrame, words_each: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs``, all columns, without near duplicates: of each component, the smallest doc_id stays."""
    table, row, first = _grouped(docs, words_each, max_bits)
    return table.where(F.col(row) == F.col(f"{first}.row")).select(*docs.columns)


def _grouped(docs: DataFrame, words_each: int, max_bits: int, drop_text: bool = False) -> tuple[DataFrame, str, str]:
    """The documents with their fingerprint, row number and component's first document (id and row).

    Returns the names of the last two columns as well; the fingerprint's is ``_print`` if that is free.
    """
    row, print_, first = (free_name(docs, n) for n in ("_row", "_print", "_first"))
    table = with_fingerprints(docs, words_each, print_).withColumn(row, F.monotonically_increasing_id())
    table = staged(table.drop("text") if drop_text else table, "fingerprints")  # row numbers are written: splits may change when executors do
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    firsts = staged(table.groupBy(F.col(print_).alias("p")).agg(F.min(order).alias("first")), "prints")
    members = staged(connected_components(near_links(firsts.select("p"), max_bits)), "components")
    rooted = firsts.join(members.withColumnRenamed("node", "p"), "p", "left").withColumn("root", F.coalesce("root", "p"))
    best = staged(rooted.groupBy("root").agg(F.min("first").alias(first)), "firsts")  # a written table lets Spark split the join of a large component
    firsts = rooted.select("root", F.col("p").alias(print_)).join(best, "root").drop("root")
    return table.join(firsts, print_), row, first
