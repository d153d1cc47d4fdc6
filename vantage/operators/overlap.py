"""Cross-market overlap of trending videos, per category.

A *pair* is a distinct (category, video_id) among one country's rows.  The
overlap of a first country against a second is, per category, how many of the
first country's pairs there are and what share of them is also a pair of the
second country.  Ids, categories and country codes are compared exactly as
given: callers decide what to trim.

Plans: one scan filtered to the countries involved, one aggregation per
(category, video_id) that turns membership into flags or a country bit mask,
then a second, much smaller aggregation per category.  Both aggregations are
partial (map-side), so a video that trends every day in every country, however
hot, collapses to one row per map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.functions.arrays import share_percent
from vantage.functions.text import parse_list_date

# The ten country codes of the trending lists, in the order used for bit masks.
LIST_COUNTRIES = ["US", "GB", "CA", "DE", "FR", "IN", "JP", "KR", "MX", "RU"]


def pair_flags(df: DataFrame, first: str, second: str) -> DataFrame:
    """One row per (category, video_id) seen in either country, with membership flags."""
    return (
        df.where(F.col("category").isNotNull() & F.col("country").isin(first, second))
        .groupBy("category", "video_id")
        .agg(
            F.bool_or(F.col("country") == F.lit(first)).alias("in_first"),
            F.bool_or(F.col("country") == F.lit(second)).alias("in_second"),
        )
    )


def shared_pairs(df: DataFrame, first: str = "GB", second: str = "US") -> DataFrame:
    """Distinct (category, video_id) pairs that trend in both countries."""
    return pair_flags(df, first, second).where("in_first AND in_second").select("category", "video_id")


def category_overlap(
    df: DataFrame, first: str = "GB", second: str = "US", keep_zero: bool = False
) -> DataFrame:
    """Per category: ``total`` first-country pairs and the ``percentage`` also in the second.

    Categories with no shared pair are left out unless ``keep_zero`` is set, in
    which case they appear with 0.0.  The comparison is directional.
    """
    per_category = (
        pair_flags(df, first, second)
        .where("in_first")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("total"), F.count_if("in_second").alias("shared"))
    )
    if not keep_zero:
        per_category = per_category.where(F.col("shared") > 0)
    return per_category.select("category", "total", share_percent("shared", "total").alias("percentage"))


def category_overlap_trend(raw: DataFrame, first: str = "GB", second: str = "US") -> DataFrame:
    """Category overlap by the week (from Monday) in which the first country first listed the video.

    ``raw`` holds list dates as text; pairs without a readable first-country date are left
    out.  A pair is shared if the second country ever lists it.  Returns ``week_start,
    category, total, shared, percentage``.
    """
    in_first = F.col("country") == F.lit(first)
    pairs = raw.where(F.col("category").isNotNull() & F.col("country").isin(first, second)).groupBy("category", "video_id").agg(
        F.min(F.when(in_first, parse_list_date("trending_date"))).alias("first_date"), F.bool_or(~in_first).alias("in_second"))
    week = F.trunc("first_date", "week").alias("week_start")
    weekly = pairs.where(F.col("first_date").isNotNull()).groupBy(week, "category").agg(
        F.count(F.lit(1)).alias("total"), F.count_if("in_second").alias("shared"))
    return weekly.withColumn("percentage", share_percent("shared", "total"))


def category_overlap_matrix(df: DataFrame, countries: Sequence[str] = LIST_COUNTRIES) -> DataFrame:
    """Category overlap for every ordered pair of distinct countries.

    Each (category, video_id) gets a bit mask of the countries it trends in; the
    masks are counted per category, and only those few (category, mask) counts
    are expanded into the country pairs.
    """
    codes = list(countries)
    if len(codes) > 62:
        raise ValueError("at most 62 countries fit in a bit mask")
    index = F.array_position(F.array(*[F.lit(c) for c in codes]), F.col("country")) - 1
    masks = (
        df.where(F.col("category").isNotNull() & F.col("country").isin(*codes))
        .select("category", "video_id", index.cast("int").alias("_i"))
        .select("category", "video_id", F.expr("shiftleft(CAST(1 AS BIGINT), _i)").alias("bit"))
        .groupBy("category", "video_id")
        .agg(F.bit_or("bit").alias("mask"))
        .groupBy("category", "mask")
        .agg(F.count(F.lit(1)).alias("videos"))
    )
    ordered = F.array(*[
        F.struct(F.lit(i).alias("a"), F.lit(j).alias("b"), F.lit(x).alias("first_country"), F.lit(y).alias("second_country"))
        for i, x in enumerate(codes) for j, y in enumerate(codes) if i != j
    ])

    def has(bit_field: str):
        return F.expr(f"shiftright(mask, p.{bit_field}) & 1") == 1

    expanded = masks.select("category", "mask", "videos", F.explode(ordered).alias("p")).where(has("a"))
    return (
        expanded.groupBy(F.col("p.first_country").alias("first_country"), F.col("p.second_country").alias("second_country"), "category")
        .agg(
            F.sum("videos").alias("total"),
            F.sum(F.when(has("b"), F.col("videos")).otherwise(F.lit(0))).alias("shared"),
        )
        .select(
            "first_country", "second_country", "category",
            F.col("total").cast("bigint").alias("total"),
            F.col("shared").cast("bigint").alias("shared"),
            share_percent("shared", "total").alias("percentage"),
        )
    )


def category_conflicts(df: DataFrame) -> DataFrame:
    """Videos filed under two or more distinct categories.

    ``video_id`` should already be normalised by the caller; categories are
    compared as given.  ``categories`` is sorted by code point and ``countries``
    counts the distinct country codes among the video's rows.
    """
    return (
        df.where(F.col("category").isNotNull())
        .groupBy("video_id")
        .agg(
            F.array_sort(F.collect_set("category")).alias("categories"),
            F.size(F.collect_set("country")).cast("bigint").alias("countries"),
        )
        .where(F.size("categories") >= 2)
    )


def distinct_videos_by_category(df: DataFrame) -> DataFrame:
    """Distinct videos per (country, category), compared exactly as given."""
    return (
        df.where(F.col("category").isNotNull())
        .select("country", "category", "video_id")
        .distinct()
        .groupBy("country", "category")
        .agg(F.count(F.lit(1)).alias("videos"))
    )
