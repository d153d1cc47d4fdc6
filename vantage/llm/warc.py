"""Write web pages as WARC archives that come out the same on every run, and read them back.

Pages are sorted by id and dealt to shards of about equal size by id ranges, which depend
only on the data.  Each shard fills files up to a compressed size.  Files are written under
temporary names; a manifest names those that count, which then get their final names.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.llm.staging import open_store

PAGE_URN = "urn:x-page:"
CRLF = b"\r\n"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, date: str, original: int | None = None) -> bytes:
    """One gzip member: a response, or a revisit of page ``original`` without the payload.

    A revisit keeps the HTTP headers, so the length of what it leaves out stays known.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original is not None else http + payload
    head = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~-._")
    if original is not None:
        head["WARC-Refers-To"] = f"<{PAGE_URN}{original}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head |= {"WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block), "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode()
    return gzip.compress(b"WARC/1.1\r\n" + lines + CRLF + block + CRLF + CRLF, 6, mtime=0)


def parse_record(record: bytes) -> tuple[int | None, str | None, str, int | None, int, str, bytes | None]:
    """page_id, url, type, refers_to, payload length, payload SHA-1 (hex), payload (None: revisit)."""
    head, _, block = record.partition(CRLF + CRLF)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(CRLF + CRLF)
    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = lambda key: int(x) if (x := fields.get(key, "").removeprefix(f"<{PAGE_URN}").removesuffix(">")) else None
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha1(payload).hexdigest() != stated):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"), length, stated, payload if fields["WARC-Type"] == "response" else None


def shard_limits(pages: DataFrame, shard_bytes: int | None = None) -> list[int]:
    """First page ids of the shards after the first, so that each holds about ``shard_bytes`` of html.

    By default that is a 64th of all, but 32 MB at least and 1 GB at most.  The ids are cut at
    percentiles, four a shard, whose sizes are then counted: ids far from the others change
    nothing.  A few numbers per shard reach the driver.
    """
    sized = pages.where("page_id is not null").select("page_id", (F.coalesce(F.octet_length("html"), F.lit(0)) + 500).alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    shard_bytes = shard_bytes or min(max(total // 64, 32 << 20), 1 << 30)
    ranges = 4 * -(-total // shard_bytes)
    if ranges <= 4:
        return []
    cuts = sorted(set(sized.agg(F.percentile_approx("page_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0]))
    limits, held = [], 0
    for r, n in sorted(sized.groupBy(place_among(cuts, "page_id").alias("r")).agg(F.sum("size")).collect()):
        if held and held + n > shard_bytes:
            limits.append(cuts[r - 1])
            held = 0
        held += n
    return limits


def place_among(limits: list[int], column: str) -> Column:
    """How many of the ascending limits a value reaches; null reaches none."""
    held = np.array(limits, np.int64)

    @F.pandas_udf("long")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(held, values.to_numpy(), side="right"))

    return place(F.coalesce(column, F.lit(-(1 << 63))))


def write_warc(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 1000, shard_bytes: int | None = None, file_bytes: int = 256 << 20) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the manifest.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the largest page_id is
    stored and the others refer to it.  Null html is an empty payload; rows with a null or
    repeated page_id each get a record.  ``date`` stands in every record.  A shard is written by
    one task, in files of about ``file_bytes`` each, compressed (see :func:`shard_limits`).
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = pages.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1("html").alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    revisits = digests.join(stored, "digest").where(~F.col("page_id").eqNullSafe(F.col("original"))).select("page_id", "digest", "original").distinct()
    none = F.lit(None)
    rows = pages.select("page_id", F.lit(1).alias("is_page"), "url", "html", none.cast("string").alias("digest"), none.cast("long").alias("original")).union(revisits.select("page_id", F.lit(0), none, none, "digest", "original"))
    limits = shard_limits(pages, shard_bytes)
    # One shard a task: hashed, several would meet in one task and leave others idle.
    dealt = rows.withColumn("shard", place_among(limits, "page_id")).repartitionById(len(limits) + 1, F.col("shard").cast("int")).sortWithinPartitions("shard", "page_id", "is_page", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path)
        done, out, shard, size, originals, at = [], None, None, 0, {}, None
        for batch in batches:
            for page_id, is_page, url, html, digest, original, own in zip(*(c.to_pylist() for c in batch.columns)):
                if page_id != at:
                    originals, at = {}, page_id
                if not is_page:
                    originals[digest] = original
                    continue
                if own != shard or size >= file_bytes:
                    number = done[-1][1] + 1 if done and own == shard else 0
                    if out:
                        out.close()
                    shard, size, temporary = own, 0, f"_writing-{own:06d}-{number:04d}-{uuid.uuid4().hex}"
                    done.append([own, number, temporary, f"pages-{own:06d}-{number:04d}.warc.gz", 0])
                    out = store.open_output_stream(f"{path}/{temporary}", compression=None)
                payload = html.encode()
                record = warc_record(page_id, url, payload, date, originals.get(hashlib.sha1(payload).hexdigest()) if originals else None)
                out.write(record)
                size += len(record)
                done[-1][4] += 1
        if out:
            out.close()
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done)], ["shard", "number", "temporary", "name", "records"])

    dealt.mapInArrow(run, "shard long, number long, temporary string, name string, records long").write.parquet(f"{folder}/manifest")
    manifest = dealt.sparkSession.read.parquet(f"{folder}/manifest")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for batch in batches:
            for temporary, name in zip(batch["temporary"].to_pylist(), batch["name"].to_pylist()):
                # A repeated task finds some files renamed already.
                if store.get_file_info(f"{path}/{temporary}").type != fs.FileType.NotFound:
                    store.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    manifest.select("temporary", "name").mapInArrow(rename, "temporary string, name string").write.format("noop").mode("overwrite").save()
    return manifest


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the manifest's files: page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        for name in (n for b in batches for n in b["name"].to_pylist()):
            with store.open_input_stream(f"{path}/{name}", compression=None) as file:
                rows, held = [], 0
                for record in gzip_members(file):
                    rows.append(parse_record(record))
                    held += len(record)
                    if held > 4 << 20:
                        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), layout)], schema=layout)
                        rows, held = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), layout)], schema=layout)

    layout = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    return manifest.select("name").repartition(max(1, manifest.count())).mapInArrow(run, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary")


def gzip_members(file) -> Iterator[bytes]:
    """The content of each gzip member of an open stream, in order."""
    member, parts, data = zlib.decompressobj(31), [], b""
    while data or (data := file.read(1 << 20)):
        parts.append(member.decompress(data))
        data = member.unused_data
        if member.eof:
            yield b"".join(parts)
            member, parts = zlib.decompressobj(31), []
