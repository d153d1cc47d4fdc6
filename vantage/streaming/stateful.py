"""Streams that keep the trending reports current as rows arrive.

Both streams write one folder per micro-batch, named after the batch id
(``batch_id=N``), and replace that folder if the batch is run again after a
restart.  That makes the sink idempotent, so with the stream checkpoint the
result survives a stop at any point without loss or duplicates.

* View jump: each batch leaves at most its two earliest entries per (country,
  video_id).  The two earliest of all batches are among them, so late rows count
  whatever their delay, and the stream itself keeps no state.
* Category overlap: per (category, video_id) two membership flags, kept by
  Spark's own streaming aggregation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage.functions.arrays import share_percent
from vantage.operators import series
from vantage.session import shuffle_partitions
from vantage.sources import trending as src


def _batch_folder_writer(path: str, reduce: Callable[[DataFrame], DataFrame] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        (reduce(batch) if reduce else batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _start(
    df: DataFrame, path: str, checkpoint: str, available_now: bool, wait: bool, partitions: int | None,
    reduce: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(_batch_folder_writer(path, reduce))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with shuffle_partitions(df.sparkSession, partitions):
        q = writer.start()
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError("stream failed") from q.exception()
    return q


def track_first_two(
    spark: SparkSession, source_dir: str, schema: StructType, state_path: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None, wait: bool = True, batch_partitions: int | None = None,
) -> StreamingQuery:
    """Keep, per micro-batch and (country, video_id) of the clean rows, the two earliest entries in series order.

    ``batch_partitions`` sets the shuffle partitions of a batch; by default the session's.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    obs = src.clean_trending(reader.parquet(source_dir)).select("country", "video_id", "trending_date", "views")
    return _start(obs, state_path, checkpoint, available_now, wait, batch_partitions, series.earliest_two)


def view_jump_from_state(spark: SparkSession, state_path: str, min_fold: float = 10.0) -> DataFrame:
    """The view jump ranking from the entries kept by :func:`track_first_two`."""
    return series.view_jump(spark.read.parquet(state_path), min_fold)


def track_pair_flags(
    spark: SparkSession, source_dir: str, schema: StructType, state_path: str, checkpoint: str,
    first: str = "GB", second: str = "US", available_now: bool = True, max_files: int | None = None, wait: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep, per (category, video_id), whether it trends in ``first`` and in ``second`` (fields as stored)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(source_dir)
    flags = (
        rows.where(F.col("category").isNotNull() & F.col("country").isin(first, second))
        .groupBy("category", "video_id")
        .agg(
            F.max((F.col("country") == first).cast("int")).alias("in_first"),
            F.max((F.col("country") == second).cast("int")).alias("in_second"),
        )
    )
    return _start(flags, state_path, checkpoint, available_now, wait, state_partitions)


def overlap_from_state(spark: SparkSession, state_path: str) -> DataFrame:
    """Category overlap from the flags of :func:`track_pair_flags` (flags only ever turn on)."""
    flags = spark.read.parquet(state_path).groupBy("category", "video_id").agg(
        F.max("in_first").alias("in_first"), F.max("in_second").alias("in_second")
    )
    per_category = flags.where(F.col("in_first") == 1).groupBy("category").agg(
        F.count(F.lit(1)).alias("total"), F.sum("in_second").alias("shared")
    )
    return per_category.where(F.col("shared") > 0).select("category", "total", share_percent("shared", "total").alias("percentage"))
