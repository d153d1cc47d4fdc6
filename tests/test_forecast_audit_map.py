"""View forecasts, label audits, length of stay and the map of weekly lists, on made-up rows worked out by NumPy or by hand."""

from __future__ import annotations

import datetime as dt
from statistics import median

import numpy as np
import pytest

from vantage.operators.durations import duration_curve
from vantage.operators.forecast import forecast_views, on_curve
from vantage.operators.list_map import country_week_map

START = dt.date(2020, 1, 1)
CUTOFF = dt.date(2020, 4, 1)


def day(n):
    return START + dt.timedelta(days=n)


def listings(spark, rows):
    return spark.createDataFrame([(c, v, day(n)) for c, v, n in rows], "country string, video_id string, trending_date date")


def test_videos_still_listed_count_until_the_last_day(spark):
    rows = [("GB", "early", 0), ("GB", "early", 5), ("GB", "a", 1), ("GB", "b", 2), ("GB", "b", 4), ("GB", "b", 4), ("GB", "c", 8), ("GB", "c", 9),
            ("GB", "d", 3), ("GB", "d", 6), ("gb", "a", 1)]
    got = {tuple(r) for r in duration_curve(listings(spark, rows)).collect()}
    # a 1 day, b 3 days, d 4 days; c still listed after 2 days
    assert got == {("GB", 1, 4, 1, 0.75), ("GB", 3, 2, 1, 0.375), ("GB", 4, 1, 1, 0.0)}


def snapshot(spark, series):
    rows = [(c, v, first + dt.timedelta(days=n), views) for c, v, first, counts in series for n, views in counts.items()]
    return spark.createDataFrame(rows, "country string, video_id string, trending_date date, views long")


def growing(rng, n, first):
    out = []
    for i in range(n):
        rate, start = rng.uniform(0.05, 0.6), int(rng.integers(1_000, 100_000))
        out.append(("GB", f"{first}-{i}", first, {d: int(start * np.exp(rate * d)) for d in range(9)}))
    return out


def test_forecasts_beat_the_usual_ratio_and_ignore_later_days(spark):
    rng = np.random.default_rng(3)
    learning, later = growing(rng, 300, day(10)), growing(rng, 100, CUTOFF)
    got = {r["video_id"]: r for r in forecast_views(snapshot(spark, learning + later), CUTOFF).collect()}
    assert set(got) == {v for _, v, _, _ in later}
    ratio = median(c[7] / c[1] for *_, c in learning)
    plain = median(abs(np.log(c[1] * ratio / c[7])) for *_, c in later)
    assert median(abs(np.log(r["forecast_views"] / r["actual_views"])) for r in got.values()) < plain / 5
    changed = [(c, v, f, {d: x if d < 2 else 7 for d, x in counts.items()}) for c, v, f, counts in later]
    again = forecast_views(snapshot(spark, learning + changed), CUTOFF).collect()
    assert {r["video_id"]: r["forecast_views"] for r in again} == pytest.approx({v: r["forecast_views"] for v, r in got.items()})


def test_series_that_end_on_the_cutoff_are_not_learnt_from(spark):
    week_before = CUTOFF - dt.timedelta(days=7)
    later = ("GB", "later", CUTOFF, {0: 10, 1: 20, 7: 50})
    unfinished = ("GB", "x", week_before, {0: 10, 1: 20, 7: 40})
    gaps = [("GB", "no-day-1", day(1), {0: 10, 7: 40}), ("GB", "zero", day(1), {0: 0, 1: 5, 7: 40})]
    assert forecast_views(snapshot(spark, [later, unfinished, *gaps]), CUTOFF).collect() == []
    done = ("GB", "y", week_before - dt.timedelta(days=1), {0: 10, 1: 20, 7: 60})
    (row,) = forecast_views(snapshot(spark, [later, unfinished, done, *gaps]), CUTOFF).collect()
    assert (row["first_date"], row["actual_views"]) == (CUTOFF, 50) and row["forecast_views"] == pytest.approx(60.0)


def test_curve_equals_interpolation(spark):
    points = [(0.0, 1.0), (0.5, 3.0), (0.5, 4.0), (2.0, -1.0)]
    xs = [-1.0, 0.0, 0.2, 0.7, 1.9, 2.0, 5.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    flat = [(0.0, 1.0), (0.5, 3.0), (2.0, -1.0)]
    got = [r[0] for r in df.select(on_curve(flat, df.x)).collect()]
    assert got == pytest.approx(np.interp(xs, *zip(*flat)).tolist())
    assert all(np.isfinite(r[0]) for r in df.select(on_curve(points, df.x)).collect())


def suspects(ids, labels, pixels, k):
    out = set()
    for i, own, p in zip(ids, labels, pixels):
        near = sorted((np.linalg.norm(q - p), j, l) for j, l, q in zip(ids, labels, pixels) if j != i)[:k]
        if len(near) == k and len({l for *_, l in near}) == 1 and near[0][2] != own:
            out.add((i, own, near[0][2], near[0][1]))
    return out


@pytest.mark.parametrize("videos, weeks", [(60, 4), (60, 1), (3, 4), (1, 2)])
def test_map_equals_components_of_the_whole_matrix(spark, videos, weeks):
    rng = np.random.default_rng(videos + weeks)
    lists = [(c, w) for c in ("GB", "US", "DE") for w in range(weeks)]
    on = rng.random((len(lists), videos)) < 0.4
    on[:, 0] = True
    monday = dt.date(2020, 1, 6)
    rows = [(c, f"v{v}", monday + dt.timedelta(days=7 * w + int(rng.integers(0, 7))))
            for (c, w), row in zip(lists, on) for v in np.flatnonzero(row) for _ in range(2)]
    obs = spark.createDataFrame(rows + [("gb", "other", monday)], "country string, video_id string, trending_date date")
    got = country_week_map(obs, ["GB", "US", "DE"]).collect()
    x = on[:, on.any(axis=0)].astype(float)
    d = min(10, x.shape[1])
    values, vectors = np.linalg.eigh(np.atleast_2d(np.cov(x.T)))
    order = np.argsort(-values)[:d]
    places = {(r["country"], (r["week_start"] - monday).days // 7, r["component"]): r["position"] for r in got}
    variance = {r["component"]: r["variance"] for r in got}
    assert len(got) == len(lists) * d and [variance[c + 1] for c in range(d)] == pytest.approx(np.maximum(values[order], 0).tolist(), abs=1e-9)
    mine = np.array([[places[(c, w, i + 1)] for i in range(d)] for c, w in lists])
    theirs = x @ vectors[:, order]
    for i in range(d):
        if values[order[i]] > 1e-9 and np.sum(np.abs(values - values[order[i]]) < 1e-6) == 1:
            assert np.abs(mine[:, i]) == pytest.approx(np.abs(theirs[:, i]), abs=1e-7)
            assert np.abs(mine[:, i] @ theirs[:, i]) == pytest.approx(theirs[:, i] @ theirs[:, i], abs=1e-6)
    if d == x.shape[1]:  # all components together keep every distance and length
        assert mine @ mine.T == pytest.approx(x @ x.T, abs=1e-7)


def test_one_list_gives_no_map(spark):
    assert country_week_map(listings(spark, [("GB", "a", 0), ("GB", "b", 1)]), ["GB"]).collect() == []
    assert country_week_map(listings(spark, [("FR", "a", 0)]), ["GB"]).collect() == []
