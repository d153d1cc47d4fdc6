"""Dense 1-based ranks within groups, without putting a whole group into one task.

A window ``partitionBy(group).orderBy(...)`` sorts each group in a single task,
so one group holding a third of the rows would be ranked by one core.  Here the
rows are range-partitioned on (group, order) instead — Spark samples the keys,
so a large group is spread over many partitions — and sorted within each
partition.  Each row gets its position in its partition; a small table of
per-(partition, group) counts, at most partitions + groups rows since every
partition holds a contiguous key range, gives each partition's offset within
the group.  The sorted rows are checkpointed to the shared checkpoint folder
first, so the counting pass and the numbering pass see the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.session import reliable_checkpoint

# Offsets that are sent to every executor (a few MB); more are joined by a shuffle.
MAX_BROADCAST_OFFSETS = 50_000


def rank_within(df: DataFrame, group_col: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1, 2, … within each ``group_col`` value in the given order (ties broken by the order only)."""
    ordered = df.repartitionByRange(F.col(group_col), *order).sortWithinPartitions(F.col(group_col), *order)
    tagged = reliable_checkpoint(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    )
    firsts = tagged.groupBy("_pid", group_col).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select("_pid", group_col, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # At most (partitions + groups) rows, as each partition holds one contiguous key range.  The side to send is named:
    # Spark takes an array column for a few bytes, and would collect rows with long arrays as the smaller side.
    offsets = reliable_checkpoint(offsets)
    small = offsets.count() <= MAX_BROADCAST_OFFSETS
    t, o = tagged.alias("t"), offsets.alias("o").hint("broadcast" if small else "merge")
    joined = t.join(o, (F.col("t._pid") == F.col("o._pid")) & F.col(f"t.{group_col}").eqNullSafe(F.col(f"o.{group_col}")))
    rank = (F.col("_off") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return joined.select(*(F.col(f"t.{c}") for c in df.columns), rank.alias(rank_col))


def median_within(df: DataFrame, group_col: str, value_col: str, tie_cols: list[str]) -> DataFrame:
    """The exact median of a number per group: ``group_col, median``; the mean of the two middle values if even.

    Quantile sketches first bound the middle of every group from both sides.  Values below
    are only counted, and the few between the bounds are ranked by :func:`rank_within`, so a
    group of any size is spread over many tasks.  ``tie_cols`` part equal values for that
    ranking.  Nulls and groups of nulls only are left out.
    """
    rows = df.where(F.col(value_col).isNotNull()).select(F.col(group_col).alias("_g"), F.col(value_col).cast("double").alias("_v"), *tie_cols)
    # The sketch errs by a thousandth of the rows at most, the bounds lie a hundredth off the middle.
    sketched = rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), F.percentile_approx("_v", [0.49, 0.51], 1000).alias("_near"))
    # One row per group; adaptive execution broadcasts it while that is small.
    bounded = rows.alias("r").join(sketched.alias("s"), F.col("r._g").eqNullSafe(F.col("s._g"))).select("r.*", "_n", "_near")
    below = bounded.where(F.col("_v") < F.col("_near")[0]).groupBy("_g").agg(F.count(F.lit(1)).alias("_below"))
    middle = bounded.where(F.col("_v").between(F.col("_near")[0], F.col("_near")[1])).drop("_near")
    ranked = rank_within(middle, "_g", [F.asc("_v"), *map(F.asc, tie_cols)], "_rank").alias("m")
    placed = ranked.join(below.alias("b"), F.col("m._g").eqNullSafe(F.col("b._g")), "left").select(
        "m._g", "_v", "_n", (F.col("_rank") + F.coalesce("_below", F.lit(0))).alias("_at"))
    picked = placed.where(F.col("_at").between(F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1))
    return picked.groupBy("_g").agg(F.avg("_v").alias("median")).withColumnRenamed("_g", group_col)
