"""How long videos stay on a trending list, counting those still listed when the data ends.

A video still listed on the last day has an unknown length: leaving it out, or taking
its length so far as final, would make stays look shorter than they are.  The product-limit
estimate counts it among those at risk up to the length it is known to have reached.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def duration_curve(obs: DataFrame) -> DataFrame:
    """Per country and length of stay at which a series ended: ``country, days, at_risk, ended, longer``.

    A series runs from a video's first to its last list date in a country.  It is still
    listed if it reaches the country's last date; series that start on the country's first
    date are left out, since they may have begun earlier.  ``longer`` estimates the share of
    videos listed for more than ``days`` days.

    Series are counted by first and last date before anything is ordered, so the windows see
    pairs of calendar days, however many videos a country has.
    """
    series = obs.groupBy("country", "video_id").agg(F.min("trending_date").alias("start"), F.max("trending_date").alias("end"))
    spans = series.groupBy("country", "start", "end").agg(F.count(F.lit(1)).alias("n"))
    country = Window.partitionBy("country")
    known = spans.select("*", F.min("start").over(country).alias("first"), F.max("end").over(country).alias("last"))
    lengths = known.where(F.col("start") > F.col("first")).groupBy(
        "country", (F.datediff("end", "start") + 1).cast("int").alias("days")
    ).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("end") < F.col("last"), F.col("n")).otherwise(0)).alias("ended"))
    at_risk = F.sum("n").over(country.orderBy(F.desc("days")))
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(country.orderBy("days"))
    ends = lengths.withColumn("at_risk", at_risk).where(F.col("ended") > 0)
    return ends.select("country", "days", "at_risk", "ended", left.alias("longer"))
