"""Keyed tables that grow by deliveries: small sorted runs of changes, merged on reading.

A delivery adds a run that holds only its own rows, so it writes in proportion to its own
size however large the table is.  Rows of one key in several runs are merged when the
table is read.  Whenever ``FAN_IN`` runs of one level have gathered, they are merged into
one run of the next, so a row is rewritten about once per level and a table never has more
than ``FAN_IN`` runs a level.  Runs are sorted by key over all their files, which lets
Parquet skip the files that a filter on the key rules out.

A commit names the runs of every table of the store at once.  Readers take the newest
commit: a delivery that failed half-way is invisible and can be merged again, and tables
that depend on each other never disagree.  Runs that a merge replaced stay on disk, as
older commits name them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

FAN_IN = 8


@dataclass(frozen=True)
class KeyedTable:
    """How a table is sorted, and how rows of equal keys merge (in any grouping and order)."""

    key: list[str]
    merge: Callable[[DataFrame], DataFrame]


class RunStore:
    """Keyed tables under one folder, changed one delivery at a time by a single writer."""

    def __init__(self, spark: SparkSession, path: str, tables: dict[str, KeyedTable]):
        self.spark, self.path, self.tables = spark, path.rstrip("/"), tables
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self._files = self._path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        newest = max(self._commits(), default=None)
        if newest is None:
            self.commit_number, self.last_delivery, self.runs = 0, -1, {name: [] for name in tables}
        else:
            stream = self._files.open(self._path(f"{self.path}/_commits/{newest}"))
            try:
                held = json.loads(self._text.toString(stream, "UTF-8"))
            finally:
                stream.close()
            self.commit_number, self.last_delivery, self.runs = newest, held["delivery"], held["runs"]

    def _commits(self) -> list[int]:
        folder = self._path(f"{self.path}/_commits")
        if not self._files.exists(folder):
            return []
        names = (f.getPath().getName() for f in self._files.listStatus(folder))
        return [int(n) for n in names if n.isdigit()]

    def read(self, table: str) -> DataFrame | None:
        """The table with one row per key, or None before its first run."""
        return self.tables[table].merge(self._rows(self.runs[table])) if self.runs[table] else None

    def _rows(self, runs: list[dict]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{r['folder']}" for r in runs))

    def add(self, table: str, rows: DataFrame, level: int = 0) -> DataFrame:
        """Write rows as a new run, which counts from the next commit, and return them as read from it."""
        run = {"folder": f"{table}/{uuid.uuid4().hex}", "level": level}
        key = self.tables[table].key
        # Without a given number of partitions, small runs get few files.
        rows.repartitionByRange(*key).sortWithinPartitions(*key).write.parquet(f"{self.path}/{run['folder']}")
        self.runs[table] = [*self.runs[table], run]
        return self._rows([run])

    def commit(self, delivery: int) -> None:
        """Make all runs added since the last commit visible, merging runs where too many have gathered."""
        for table, keyed in self.tables.items():
            level = 0
            while any(r["level"] >= level for r in self.runs[table]):
                full = [r for r in self.runs[table] if r["level"] == level]
                if len(full) >= FAN_IN:
                    self.runs[table] = [r for r in self.runs[table] if r["level"] != level]
                    self.add(table, keyed.merge(self._rows(full)), level + 1)
                level += 1
        self.commit_number, self.last_delivery = self.commit_number + 1, delivery
        draft = self._path(f"{self.path}/_commits/draft-{uuid.uuid4().hex}")
        out = self._files.create(draft)
        out.write(bytearray(json.dumps({"delivery": delivery, "runs": self.runs}).encode()))
        out.close()
        if not self._files.rename(draft, self._path(f"{self.path}/_commits/{self.commit_number}")):
            raise RuntimeError(f"commit {self.commit_number} under {self.path} exists: another writer is at work")


def merge_stream(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str, prepare: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, int], None], available_now: bool = True, max_files: int | None = None, wait: bool = True,
) -> StreamingQuery:
    """Call ``merge`` with the prepared rows and the number of every delivery that lands in ``source_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    writer = prepare(reader.parquet(source_dir)).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    q = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError("merging the deliveries failed") from q.exception()
    return q
