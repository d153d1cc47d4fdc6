"""Score images arriving as a stream with a model fitted beforehand on a table.

The model is fitted once, on the cluster, from the training table; the stream
then applies it row by row (a ``pyspark.ml`` transform is a per-row JVM
expression, so it needs no state).  Images with a missing pixel go to a
quarantine sink.  Both sinks are Parquet file sinks with their own commit log,
so a restart from the checkpoint neither loses nor repeats an image.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage.operators.models import LabeledModel
from vantage.sources import digits as src


def score_image_stream(
    spark: SparkSession, fitted: LabeledModel | None, source_dir: str, schema: StructType,
    table: str, quarantine: str, checkpoint: str,
    available_now: bool = True, max_files: int | None = None, wait: bool = True,
) -> list[StreamingQuery]:
    """Append ``image_id, label, prediction`` for complete images and quarantine the rest.

    With no model (nothing could be fitted), complete images cannot be scored:
    only the quarantine runs.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    rows = reader.parquet(source_dir)
    scored = None if fitted is None else fitted.predict(src.image_features(rows)).select(
        "image_id", "label", F.col("prediction").cast("int").alias("prediction")
    )
    rejected = src.image_rejects(rows, "stream")
    queries = []
    sinks = [(scored, table, "scored")] if fitted is not None else []
    for df, path, name in sinks + [(rejected, quarantine, "rejected")]:
        writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start())
    if wait:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise RuntimeError("scoring stream failed") from q.exception()
    return queries
