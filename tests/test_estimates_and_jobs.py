"""Approximate queries stay within their error bounds; raw-line jobs agree with a plain-Python reading."""

from __future__ import annotations

import collections
import csv
import datetime as dt
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from vantage.plans import approximate, digits, trending


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {(r.country, r.category): r.videos for r in trending.distinct_videos_by_category(spark, tables).collect()}
    approx = {(r.country, r.category): r.approx_videos for r in approximate.approx_distinct_trending_videos(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert approx[key] == n if n <= 100 else abs(approx[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_overlap_within_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    exact = {r.category: (r.total, r.percentage) for r in trending.category_overlap(spark, tables).collect()}
    approx = {r.category: (r.total, r.percentage) for r in approximate.approx_category_overlap(spark, tables).collect()}
    assert set(approx) == set(exact)
    for cat, (total, pct) in exact.items():
        assert abs(approx[cat][0] - total) <= (0 if total <= 100 else 0.05 * total)
        assert abs(approx[cat][1] - pct) <= 2.0


def test_approx_overlap_beyond_the_sketch_size(spark):
    """Small sets against much larger ones, and overlaps of a few videos in many, keep their categories."""
    cases = [("tiny share", 150_000, 149_990, 100_000), ("one side larger", 20_000, 10_000, 1_500_000), ("settled", 100_000, 30_000, 100_000)]
    frames = []
    for name, ours, start, theirs in cases:
        for country, low, n in (("GB", 0, ours), ("US", start, theirs)):
            frames.append(spark.range(low, low + n).selectExpr(f"'{name}' category", f"'{country}' country", "cast(id as string) video_id"))
    frames.append(spark.createDataFrame([("empty id", "GB", ""), ("empty id", "US", "")], "category string, country string, video_id string"))
    rows = reduce(DataFrame.unionByName, frames)
    got = {r.category: (r.total, r.percentage) for r in approximate.approx_overlap(rows).collect()}
    assert set(got) == {"empty id", *(c[0] for c in cases)}
    assert got["empty id"] == (1, 100.0)
    for name, ours, start, _ in cases:
        assert abs(got[name][0] - ours) <= 0.05 * ours
        assert abs(got[name][1] - 100 * (ours - start) / ours) <= 2.0


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    clean = trending.clean_trending(spark, sf001).toPandas()
    got = {r.country: r for r in trending.approx_view_quantiles(spark, sf001).collect()}
    for country, views in clean.groupby("country")["views"]:
        v = np.sort(views.to_numpy())
        n = len(v)
        for q, value in ((0.5, got[country].p50), (0.9, got[country].p90), (0.99, got[country].p99)):
            lo, hi = np.searchsorted(v, value, "left"), np.searchsorted(v, value, "right")
            assert value in set(v.tolist())
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def _python_records(path):
    rows = pq.read_table(path).to_pylist()
    out = []
    for r in rows:
        line = r["line"]
        if line == "":
            continue
        fields = next(csv.reader([line]))
        if fields[0] == "video_id" or len(fields) < 18:
            continue
        out.append(fields)
    return out


def test_split_knn_matches_numpy(spark, sf001):
    pairs = digits.split_image_pairs(spark, sf001).toPandas()
    train = pairs[pairs.batch.str.startswith("train-")].sort_values(["batch", "position"])
    test = pairs[pairs.batch.str.startswith("test-")]
    T = np.stack(train.features.to_numpy())
    want = {}
    for _, row in test.iterrows():
        d = np.sqrt(((T - np.asarray(row.features)) ** 2).sum(axis=1))
        order = np.lexsort((np.arange(len(T)), d))[:5]
        labels = train.label.to_numpy()[order].tolist()
        counts = collections.Counter(labels)
        top = max(counts.values())
        want[(row.batch, row.position)] = next(l for l in labels if counts[l] == top)
    got = {(r.batch, r.position): r.prediction for r in digits.split_knn_predictions(spark, sf001).collect()}
    assert got == want
