"""Forecast a video's views a week after its first listing from its first two days.

Views multiply from day to day, and a video that grows fast at first keeps growing fast.
The forecast therefore learns a curve: for each growth over the first day, the usual growth
over the days after it, both as logarithms.  Medians make the curve robust against single
videos that take off or stall.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.session import reliable_checkpoint

HORIZON = 7  # days after the first listing
GROWTH_GROUPS = 30  # points of the curve
ACCURACY = 10_000  # of the quantile sketches


def first_week(snapshot: DataFrame) -> DataFrame:
    """Series with views above zero on days 0, 1 and 7: ``country, video_id, first_date, day0, day1, day7``.

    ``snapshot`` has one row per country, video and list date; day 0 is a series' first date.
    """
    key = ["country", "video_id"]
    day = F.datediff("trending_date", "first_date")
    dated = snapshot.select(*key, "trending_date", "views", F.min("trending_date").over(Window.partitionBy(*key)).alias("first_date"))
    views = {f"day{n}": F.max(F.when(day == n, F.col("views"))) for n in (0, 1, HORIZON)}
    week = dated.where(day.isin(0, 1, HORIZON)).groupBy(*key, "first_date").agg(*(v.alias(c) for c, v in views.items()))
    return week.where(" and ".join(f"{c} > 0" for c in views))


def growth_curve(learning: DataFrame) -> list[tuple[float, float]]:
    """Points (log growth over day 0 to 1, usual log growth over day 1 to 7), by the first.

    The learning series are cut into groups of about equal size by their first day's growth; each gives one
    point, its medians.  Quantile sketches keep this a partial aggregation, and only the
    points come back.
    """
    growth = learning.select(F.log(F.col("day1") / F.col("day0")).alias("early"), F.log(F.col(f"day{HORIZON}") / F.col("day1")).alias("late"))
    limits = growth.agg(F.percentile_approx("early", [i / GROWTH_GROUPS for i in range(1, GROWTH_GROUPS)], ACCURACY)).first()[0]
    if limits is None:
        return []
    group = sum((F.col("early") > x).cast("int") for x in limits)
    medians = [F.percentile_approx(c, 0.5, ACCURACY).alias(c) for c in ("early", "late")]
    return sorted((r["early"], r["late"]) for r in growth.groupBy(group.alias("g")).agg(*medians).collect())


def on_curve(points: list[tuple[float, float]], x: Column) -> Column:
    """The curve's height at ``x``: straight between points, level beyond the ends."""
    height = F.lit(points[0][1])
    for (x0, y0), (x1, y1) in zip(points, points[1:]):
        if x1 > x0:
            height = height + F.least(F.greatest(x - x0, F.lit(0.0)), F.lit(x1 - x0)) * ((y1 - y0) / (x1 - x0))
    return height


def forecast_views(snapshot: DataFrame, cutoff: dt.date) -> DataFrame:
    """Forecasts for series first listed on or after ``cutoff``, learnt from those whose day 7 lies before it.

    Returns ``country, video_id, first_date, actual_views, forecast_views``; no rows if there
    is nothing to learn from.
    """
    series = reliable_checkpoint(first_week(snapshot))
    points = growth_curve(series.where(F.date_add("first_date", HORIZON) < F.lit(cutoff)))
    later = series.where(F.col("first_date") >= F.lit(cutoff) if points else F.lit(False))
    growth = on_curve(points or [(0.0, 0.0)], F.log(F.col("day1") / F.col("day0")))
    return later.select("country", "video_id", "first_date", F.col(f"day{HORIZON}").alias("actual_views"), (F.col("day1") * F.exp(growth)).alias("forecast_views"))
