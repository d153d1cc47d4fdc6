"""Property tests: random small tables against plain-Python brute force, at any partitioning."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vantage.operators import overlap, series
from vantage.operators.neighbors import nearest_neighbors
from vantage.sources import trending as src

SCHEMA = "video_id string, trending_date string, category string, views string, country string, collected_at timestamp"

# Made-up values, including dirty variants: padded ids, lower-case codes, null categories, zero views.
VIDEOS = st.sampled_from(["a", "b", "c", " a", "d\t"])
CATEGORIES = st.sampled_from(["Music", "News", "Music ", None])
COUNTRIES = st.sampled_from(["GB", "US", "gb", "US ", "FR"])
DATES = st.sampled_from(["19.01.11", "19.02.11", "19.03.11", "19.31.11"])
VIEWS = st.sampled_from(["0", "9", "100", "1000", "90", " 50 ", "n/a"])
ROWS = st.lists(st.tuples(VIDEOS, DATES, CATEGORIES, VIEWS, COUNTRIES), min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows, parts):
    stamp = dt.datetime(2019, 11, 5)
    return spark.createDataFrame([r + (stamp,) for r in rows], SCHEMA).repartition(parts)


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_overlap_matches_sets(spark, rows, parts):
    gb = {(c, v) for v, _, c, _, k in rows if c is not None and k == "GB"}
    us = {(c, v) for v, _, c, _, k in rows if c is not None and k == "US"}
    want = {}
    for c in {c for c, _ in gb}:
        total = sum(1 for cc, _ in gb if cc == c)
        shared = sum(1 for cc, v in gb if cc == c and (c, v) in us)
        if shared:
            want[c] = (total, shared / total * 100)
    got = {r.category: (r.total, r.percentage) for r in overlap.category_overlap(_frame(spark, rows, parts)).collect()}
    assert got == want


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_view_jump_matches_brute_force(spark, rows, parts):
    entries = defaultdict(list)
    for v, d, _, views, k in rows:
        day = d.split(".")
        try:
            date = dt.date(2000 + int(day[0]), int(day[2]), int(day[1]))
        except ValueError:
            continue
        if not views.strip().isdigit():
            continue
        entries[(k.strip(), v.strip())].append((date, str(int(views.strip())), int(views.strip())))
    kept = []
    for (k, v), es in entries.items():
        es.sort(key=lambda e: (e[0], e[1]))
        if len(es) >= 2 and es[0][2] > 0 and es[1][2] / es[0][2] >= 10:
            kept.append((k, v, es[1][2] / es[0][2]))
    want = set()
    for k in {k for k, _, _ in kept}:
        ranked = sorted((x for x in kept if x[0] == k), key=lambda x: (x[2], x[1]), reverse=True)
        want |= {(k, v, f, i + 1) for i, (_, v, f) in enumerate(ranked)}
    got = {tuple(r) for r in series.view_jump(src.clean_trending(_frame(spark, rows, parts))).collect()}
    assert got == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    train=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3), st.integers(0, 2)), min_size=1, max_size=25),
    k=st.integers(1, 6),
)
def test_both_search_strategies_agree(spark, train, k):
    tr = spark.createDataFrame([(i, [float(a), float(b)], c) for i, (a, b, c) in enumerate(train)], "id long, features array<double>, label int")
    te = spark.createDataFrame([(100 + i, [float(i % 4), float(i // 4)], None) for i in range(8)], "id long, features array<double>, label int")
    a = nearest_neighbors(tr, te, k, strategy="broadcast").select("test_id", "rank", "train_id", "distance").collect()
    b = nearest_neighbors(tr, te, k, strategy="blocked", block_bytes=64).select("test_id", "rank", "train_id", "distance").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(a) == 8 * min(k, len(train))
