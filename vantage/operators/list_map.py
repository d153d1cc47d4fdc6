"""Place the countries' weekly trending lists on principal components of the videos they hold.

A list is a country's videos of one calendar week, seen as a vector with a 1 for each video
on it.  There are far more videos than lists, so the components are found from the number of
videos that each two lists share: that matrix has the same eigenvalues as the covariance of
the videos, apart from the scale, and gives every list's position without a vector per video.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.operators.pca import moments
from vantage.session import reliable_checkpoint

MAP_SCHEMA = "country string, week_start date, component int, variance double, position double"


def shared_videos(obs: DataFrame, countries: Sequence[str]) -> tuple[list[tuple], np.ndarray, int]:
    """The lists as (country, week_start), the number of videos each two share, and the number of videos.

    Videos on exactly the same lists are counted together first.  What reaches the driver
    is lists × lists, bounded by the calendar; ``vantage.operators.pca.MAX_FEATURES`` is its limit.
    """
    week = F.date_trunc("week", "trending_date").cast("date").alias("week_start")
    listed = obs.where(F.col("country").isin(*countries)).select("video_id", F.struct("country", week).alias("list"))
    videos = listed.groupBy("video_id").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    alike = reliable_checkpoint(videos.groupBy("lists").agg(F.count(F.lit(1)).alias("n")))
    lists = sorted((r["country"], r["week_start"]) for r in alike.select(F.explode("lists").alias("l")).select("l.*").distinct().collect())
    if not lists:
        return [], np.zeros((0, 0)), 0
    every = F.array(*(F.struct(F.lit(c).alias("country"), F.lit(w).alias("week_start")) for c, w in lists))
    # A weight of sqrt(n) in both factors counts the group n times; rounding restores the whole number.
    weights = F.transform(every, lambda one: F.when(F.array_contains("lists", one), F.sqrt("n")).otherwise(0.0))
    gram = np.rint(moments(alike.select(weights.alias("features")))[0].gram)
    return lists, gram, alike.agg(F.sum("n")).first()[0]


def positions(shared: np.ndarray, videos: int, d: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``d`` leading eigenvalues (all, if there are fewer videos) and every list's position on their components.

    With X the lists × videos matrix and C the centring, an eigenvector u of ``C X Xᵀ C`` with
    eigenvalue m belongs to the component ``Xᵀ C u / √m``, on which the lists lie at
    ``X Xᵀ C u / √m``.  Components without variance hold all lists at one place: the first of
    them takes what the others leave of the mean list, any further ones nothing.
    """
    n, d = len(shared), min(d, videos)
    centre = np.eye(n) - 1 / n
    values, vectors = np.linalg.eigh(centre @ shared @ centre)
    order = np.argsort(-values)[:d]
    order = order[values[order] > np.trace(shared) * n * np.finfo(float).eps]
    found = shared @ centre @ vectors[:, order] / np.sqrt(values[order])
    variance, places = np.zeros(d), np.zeros((n, d))
    variance[: len(order)], places[:, : len(order)] = values[order] / (n - 1), found
    if len(order) < d:
        rest = shared.mean() - (found.mean(axis=0) ** 2).sum()
        places[:, len(order)] = np.sqrt(max(rest, 0.0))
    return variance, places


def country_week_map(obs: DataFrame, countries: Sequence[str], d: int = 10) -> DataFrame:
    """Every weekly list's position on the ``d`` leading components: ``country, week_start, component, variance, position``.

    Positions are dot products with the component, without subtracting the mean.  Fewer than
    two lists give no rows.
    """
    lists, shared, videos = shared_videos(obs, countries)
    rows = []
    if len(lists) > 1:
        variance, places = positions(shared, videos, d)
        rows = [(*lists[i], c + 1, float(variance[c]), float(places[i, c])) for i in range(len(lists)) for c in range(len(variance))]
    return obs.sparkSession.createDataFrame(rows, MAP_SCHEMA)
