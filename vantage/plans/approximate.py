"""Sketch-based estimates for trending tables too large for exact distinct counting.

Each group keeps a fixed-size sketch (Apache DataSketches, built into Spark)
instead of the set of its ids, so partial aggregation merges small binary
states whatever the data volume or skew:

* HLL sketches estimate distinct videos per (country, category).  Below a few
  thousand distinct values the sketch is still in its exact list/set mode.
* Theta sketches estimate each category's distinct GB pairs and, by sketch
  intersection, how many of them are also US pairs.  Categories whose sketches
  share too few samples for that are counted exactly.

Ids are sketched by their 64-bit hash, since the sketches skip empty strings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vantage.operators.overlap import category_overlap
from vantage.session import read_table

# log2 of the HLL register count: relative standard error about 1.04 / sqrt(2**14) = 0.8 %.
HLL_LG_K = 14
# log2 of the theta sketch's nominal entries: exact up to 65,536 values, 0.4 % error beyond.
THETA_LG_K = 16
# First-country ids that both sketches must cover: a share's standard error is then at most 0.36 points.
MIN_COVERED = 20_000


def approx_distinct_videos(df: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``video_id`` per (country, category), rows with a category only."""
    return (
        df.where(F.col("category").isNotNull())
        .groupBy("country", "category")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("video_id"), lg_k)).alias("approx_videos"))
    )


def approx_overlap(df: DataFrame, first: str = "GB", second: str = "US", lg_k: int = THETA_LG_K) -> DataFrame:
    """Estimated category overlap: ``category, total, percentage`` for categories with shared videos.

    A small set sampled against a much larger one leaves few common samples, and a small
    overlap may leave none.  Such categories are counted exactly, so none is lost.
    """
    rows = df.where(F.col("category").isNotNull() & F.col("country").isin(first, second))
    video = F.xxhash64("video_id")
    sketches = rows.groupBy("category").agg(
        F.theta_sketch_agg(F.when(F.col("country") == first, video), lg_k).alias("a"),
        F.theta_sketch_agg(F.when(F.col("country") == second, video), lg_k).alias("b"),
    )
    estimates = sketches.select(
        "category",
        F.theta_sketch_estimate("a").alias("total"),
        F.greatest(F.theta_sketch_estimate("a"), F.theta_sketch_estimate("b")).alias("larger"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("shared"),
    )
    entries = 1 << lg_k
    covered = F.col("total") * entries / F.col("larger")
    settled = (F.col("larger") < entries) | ((covered >= MIN_COVERED) & (F.col("shared") > 0))
    estimated = estimates.where(settled & (F.col("shared") > 0)).select(
        "category",
        F.col("total").cast("bigint").alias("total"),
        F.least(F.lit(100.0), F.col("shared").cast("double") / F.col("total").cast("double") * 100).alias("percentage"),
    )
    unsettled = rows.join(estimates.where(~settled).select("category"), "category", "left_semi")
    return estimated.unionByName(category_overlap(unsettled, first, second))


def approx_distinct_trending_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trending videos per (country, category), fields as stored."""
    return approx_distinct_videos(read_table(spark, tables_dir, "trending_videos"))


def approx_category_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated GB-against-US category overlap, fields as stored."""
    return approx_overlap(read_table(spark, tables_dir, "trending_videos"))
