"""Videos and views per list date, country and category, kept current as deliveries arrive.

A video counts once per list date and country, with its latest capture.  When a later
capture arrives, perhaps weeks after the first, the earlier one's share must leave its
totals again, which may lie under another category.  So two tables are kept: the latest
captures by key, and the totals.  A delivery adds each of its captures to the totals, looks
up the stored captures of the same keys, and takes back the loser of each pair.  The cost
follows the delivery and the list dates that it touches, not the history.

Both tables change in one commit (see :mod:`vantage.streaming.runs`), so a delivery counts
once even if its merge is interrupted and repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from vantage.operators.series import SERIES_KEY, capture_order, latest_capture_per_day
from vantage.sources import trending as src
from vantage.streaming.runs import KeyedTable, RunStore, merge_stream

CAPTURE_KEY = ["trending_date", *SERIES_KEY]
GROUP = ["trending_date", "country", "category"]
VIEWS = "decimal(38,0)"


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUP).agg(F.sum("videos").alias("videos"), F.sum("views").cast(VIEWS).alias("views"))


def _store(spark: SparkSession, target: str) -> RunStore:
    return RunStore(spark, target, {"captures": KeyedTable(CAPTURE_KEY, latest_capture_per_day), "totals": KeyedTable(GROUP, _summed)})


def _counted(captures: DataFrame, sign: int) -> DataFrame:
    return captures.select(*GROUP, F.lit(sign).cast("bigint").alias("videos"), (sign * F.col("views")).cast(VIEWS).alias("views"))


def _replaced(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Of every capture that is in both tables, the one that no longer counts."""
    # One value per list date reaches the driver; Parquet then skips the files of other dates.
    dates = [r[0] for r in new.select("trending_date").distinct().collect()]
    fields = ("views", "category", "collected_at")
    side = lambda df, name: df.select(*CAPTURE_KEY, F.struct(*fields, capture_order().alias("order")).alias(name))
    same: Column = F.lit(True)
    old, late = side(stored.where(F.col("trending_date").isin(dates)), "old").alias("o"), side(new, "new").alias("n")
    for c in CAPTURE_KEY:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    loser = F.when(F.col("new.order") < F.col("old.order"), F.col("old")).otherwise(F.col("new"))
    # Both sides grow with the deliveries.  By their small files, Spark would collect one of them on the driver each time.
    pairs = old.join(late.hint("merge"), same).select(*(F.col(f"o.{c}").alias(c) for c in CAPTURE_KEY), loser.alias("loser"))
    return pairs.select(*CAPTURE_KEY, "loser.*")


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, delivery: int) -> None:
    """Bring the totals at ``target`` up to date with one delivery of clean observations, unless it has been merged."""
    store = _store(spark, target)
    if delivery <= store.last_delivery:
        return
    stored = store.read("captures")
    new = store.add("captures", latest_capture_per_day(batch))
    changes = _counted(new, 1)
    if stored is not None:
        changes = changes.unionByName(_counted(_replaced(stored, new), -1))
    store.add("totals", _summed(changes).where("videos != 0 or views != 0"))
    store.commit(delivery)


def daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """The stored totals: ``trending_date, country, category, videos, views``; groups without videos are gone."""
    totals = _store(spark, target).read("totals")
    if totals is None:
        raise ValueError(f"no merged delivery under {target}")
    return totals.where("videos > 0")


def refresh_stream(spark: SparkSession, source_dir: str, schema: StructType, target: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep the totals at ``target`` current with every delivery of ``trending_videos``-shaped rows in ``source_dir``.

    ``options`` are those of :func:`vantage.streaming.runs.merge_stream`.
    """
    merge = lambda batch, number: merge_batch(batch.sparkSession, batch, target, number)
    return merge_stream(spark, source_dir, schema, checkpoint, src.clean_trending, merge, **options)
