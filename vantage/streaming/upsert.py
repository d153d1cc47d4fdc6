"""A keyed table of each video's latest trending state, merged delivery by delivery.

The table holds one row per (country, video_id).  Every field merges by an
idempotent rule — earliest and latest date by min and max, the distinct dates
by set union (bounded by the calendar), the latest state by the maximum of
(trending_date, collected_at, views) — so the result does not depend on how
rows are split into deliveries, and merging the same one twice changes nothing.

Each delivery writes only its own keys (see :mod:`vantage.streaming.runs`).
Driven by a stream, the stream checkpoint records which deliveries were merged,
and a restart resumes after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage.sources import trending as src
from vantage.streaming.runs import KeyedTable, RunStore, merge_stream

KEY = ["country", "video_id"]


def _partial(obs: DataFrame) -> DataFrame:
    """Aggregate clean observations to one mergeable state row per key."""
    return obs.groupBy(*KEY).agg(
        F.min("trending_date").alias("first_date"),
        F.max("trending_date").alias("last_date"),
        F.array_sort(F.collect_set("trending_date")).alias("dates"),
        F.max(F.struct("trending_date", "collected_at", "views")).alias("latest"),
    )


def _merge(states: DataFrame) -> DataFrame:
    return states.groupBy(*KEY).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("dates"),
        F.max("latest").alias("latest"),
    )


def _store(spark: SparkSession, target: str) -> RunStore:
    return RunStore(spark, target, {"states": KeyedTable(KEY, _merge)})


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, delivery: int) -> None:
    """Merge one delivery of clean observations into the table at ``target``, unless it has been merged already."""
    store = _store(spark, target)
    if delivery > store.last_delivery:
        store.add("states", _partial(batch))
        store.commit(delivery)


def latest_state(spark: SparkSession, target: str) -> DataFrame:
    """The keyed table: ``country, video_id, first_date, last_date, days, views, collected_at``."""
    state = _store(spark, target).read("states")
    if state is None:
        raise ValueError(f"no merged delivery under {target}")
    return state.select(
        *KEY, "first_date", "last_date", F.size("dates").cast("bigint").alias("days"),
        F.col("latest.views").alias("views"), F.col("latest.collected_at").alias("collected_at"),
    )


def upsert_stream(spark: SparkSession, source_dir: str, schema: StructType, target: str, checkpoint: str, **options) -> StreamingQuery:
    """Merge every delivery landing in ``source_dir`` (``trending_videos``-shaped rows) into ``target``.

    ``options`` are those of :func:`vantage.streaming.runs.merge_stream`.
    """
    merge = lambda batch, number: merge_batch(batch.sparkSession, batch, target, number)
    return merge_stream(spark, source_dir, schema, checkpoint, src.clean_trending, merge, **options)
