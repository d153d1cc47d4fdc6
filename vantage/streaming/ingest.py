"""Streaming ingestion of trending data into clean tables, with quarantines.

Sources are folders where deliveries land as Parquet files: either rows shaped
like ``trending_videos``, or export lines (``file_name, line_no, line``), one
file per export file.  Each ingest runs two streaming queries over the same
source — accepted rows and rejected rows — each writing to a Parquet file sink.
The file sink records committed files in its own log and the source records
processed files in the checkpoint, so a query stopped at any point and started
again with the same checkpoint neither loses nor repeats a file.

Exact re-deliveries are dropped with streaming deduplication on all columns of
the clean row.  It keeps no watermark: re-deliveries may come arbitrarily late,
so the state keeps every distinct row key.  Use a RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) when that state is large.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage.session import shuffle_partitions
from vantage.sources import trending as src


@dataclass
class IngestPaths:
    """Where an ingest writes: accepted rows, quarantined rows and its checkpoints."""

    table: str
    quarantine: str
    checkpoint: str


def _sink(df: DataFrame, path: str, checkpoint: str, available_now: bool, max_files: int | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _source(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _run(queries: list[StreamingQuery], wait: bool) -> list[StreamingQuery]:
    if wait:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError(f"stream {q.name or q.id} failed") from q.exception()
    return queries


def ingest_trending_rows(
    spark: SparkSession, source_dir: str, schema: StructType, paths: IngestPaths,
    available_now: bool = True, max_files: int | None = None, wait: bool = True, state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Ingest ``trending_videos``-shaped deliveries: clean, deduplicated rows and quarantined rejects.

    ``state_partitions`` fixes the deduplication state's partition count when the stream first starts.
    """
    rows = _source(spark, source_dir, schema, max_files)
    clean = src.clean_trending(rows).dropDuplicates(src.CLEAN_COLUMNS)
    rejects = src.trending_rejects(rows)
    with shuffle_partitions(spark, state_partitions):
        queries = [
            _sink(clean, paths.table, f"{paths.checkpoint}/clean", available_now, max_files),
            _sink(rejects, paths.quarantine, f"{paths.checkpoint}/rejects", available_now, max_files),
        ]
    return _run(queries, wait)


def ingest_export_files(
    spark: SparkSession, source_dir: str, schema: StructType, paths: IngestPaths,
    available_now: bool = True, max_files: int | None = None, wait: bool = True,
) -> list[StreamingQuery]:
    """Ingest export-line files: typed records to the table, unparseable lines (with reason) to quarantine."""
    lines = _source(spark, source_dir, schema, max_files)
    return _run([
        _sink(src.parse_trending_lines(lines), paths.table, f"{paths.checkpoint}/records", available_now, max_files),
        _sink(src.trending_line_rejects(lines), paths.quarantine, f"{paths.checkpoint}/rejects", available_now, max_files),
    ], wait)
