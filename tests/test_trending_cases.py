"""Hand-worked trending cases: direction of overlap, tie orders, thresholds and rejects."""

from __future__ import annotations

import datetime as dt

import pytest

from vantage.operators import overlap, series
from vantage.sources import trending as src

# Made-up observations: (video_id, trending_date yy.dd.mm, category, views, country).
HAND_ROWS = [
    ("v1", "17.14.11", "Music", "100", "GB"),
    ("v1", "17.15.11", "Music", "1000", "GB"),
    ("v1", "17.16.11", "Music", "900000", "GB"),
    ("v2", "17.01.12", "Music", "5000", "GB"),
    ("v2", "17.30.11", "Music", "200", "GB"),
    ("v3", "17.14.11", "Music", "0", "GB"),
    ("v3", "17.15.11", "Music", "500", "GB"),
    ("v4", "17.14.11", "Sports", "100", "GB"),
    ("v4", "17.15.11", "Sports", "999", "GB"),
    ("v5", "17.14.11", "Comedy", "40", "GB"),
    ("v5", "17.20.11", "Comedy", "1000", "GB"),
    ("v6", "17.14.11", "Music", "70", "GB"),
    ("v1", "17.14.11", "Music", "50", "US"),
    ("v4", "17.14.11", "Comedy", "10", "US"),
    ("v5", "17.14.11", "Comedy", "9", "US"),
    ("v5", "17.14.11", "Comedy", "100", "US"),
]
# Made-up unreadable rows: impossible date, non-numeric views, padded but valid views.
ODD_ROWS = [
    ("v7", "17.31.11", "Music", "100", "GB"),
    ("v8", "17.14.11", "Music", "n/a", "GB"),
    (" v9\t", "17.14.11", "Music", " 42 ", "GB"),
]
SCHEMA = "video_id string, trending_date string, category string, views string, country string, collected_at timestamp"


@pytest.fixture(scope="module")
def raw(spark):
    stamp = dt.datetime(2017, 12, 1, 12, 0, 0)
    return spark.createDataFrame([r + (stamp,) for r in HAND_ROWS + ODD_ROWS], SCHEMA)


def _set(df):
    return {tuple(r) for r in df.collect()}


def test_overlap_is_directional_and_matches_category(raw):
    assert _set(overlap.category_overlap(raw.where("video_id NOT IN ('v7', 'v8', ' v9\t')"), "GB", "US")) == {
        ("Comedy", 1, 100.0), ("Music", 4, 25.0)
    }
    assert _set(overlap.category_overlap(raw, "US", "GB")) == {("Comedy", 2, 50.0), ("Music", 1, 100.0)}


def test_overlap_keep_zero_lists_categories_without_shared_videos(raw):
    hand = raw.where("video_id NOT IN ('v7', 'v8', ' v9\t')")
    got = _set(overlap.category_overlap(hand, "GB", "US", keep_zero=True))
    assert got == {("Comedy", 1, 100.0), ("Music", 4, 25.0), ("Sports", 1, 0.0)}


def test_repeated_rows_do_not_change_overlap(raw):
    doubled = raw.unionByName(raw)
    assert _set(overlap.category_overlap(doubled)) == _set(overlap.category_overlap(raw))


def test_view_jump_ties_thresholds_and_day_month_order(raw):
    clean = src.clean_trending(raw)
    got = sorted(tuple(r) for r in series.view_jump(clean).collect())
    assert got == [("GB", "v1", 10.0, 3), ("GB", "v2", 25.0, 2), ("GB", "v5", 25.0, 1)]


def test_view_jump_numeric_tie_break_keeps_us_series(raw):
    clean = src.clean_trending(raw)
    got = {(r.country, r.video_id): r.fold for r in series.view_jump(clean, tie_break="numeric").collect()}
    assert got[("US", "v5")] == pytest.approx(100 / 9)
    assert ("US", "v5") not in {(r.country, r.video_id) for r in series.view_jump(clean).collect()}


def test_rejects_account_for_every_row(raw):
    clean, rejects = src.clean_trending(raw), src.trending_rejects(raw)
    assert clean.count() + rejects.count() == raw.count()
    assert {(r.video_id, r.reason) for r in rejects.collect()} == {("v7", "bad_date"), ("v8", "bad_views")}
    padded = clean.where("video_id = 'v9'").collect()
    assert len(padded) == 1 and padded[0].views == 42


def test_bad_date_wins_over_bad_views(spark):
    both = spark.createDataFrame([("x", "19.31.11", "M", "n/a", "GB", None)], SCHEMA)
    assert [r.reason for r in src.trending_rejects(both).collect()] == ["bad_date"]


def test_dates_read_year_day_month(spark):
    df = spark.createDataFrame([("x", "19.02.11", "M", "1", "GB", None), ("y", "2019-11-14", "M", "1", "GB", None)], SCHEMA)
    got = {r.video_id: r.trending_date for r in src.clean_trending(df).collect()}
    assert got == {"x": dt.date(2019, 11, 2)}


def test_streaks_deltas_and_spread(spark):
    stamp = dt.datetime(2020, 1, 10)
    rows = [("a", "20.01.01", "M", "10", "GB"), ("a", "20.02.01", "M", "30", "GB"), ("a", "20.02.01", "M", "20", "GB"),
            ("a", "20.05.01", "M", "5", "GB"), ("a", "20.03.01", "M", "7", "US")]
    clean = src.clean_trending(spark.createDataFrame([r + (stamp,) for r in rows], SCHEMA))
    streaks = sorted((r.country, r.start_date.day, r.end_date.day, r.days) for r in series.trending_streaks(clean).collect())
    assert streaks == [("GB", 1, 2, 2), ("GB", 5, 5, 1), ("US", 3, 3, 1)]
    deltas = sorted((r.trending_date.day, r.views, r.delta) for r in series.daily_view_deltas(clean).where("country = 'GB'").collect())
    assert deltas == [(1, 10, None), (2, 30, 20), (5, 5, -25)]
    lags = {r.country: r.lag_days for r in series.trend_spread_lag(clean).collect()}
    assert lags == {"GB": 0, "US": 2}


def test_latest_capture_per_day_prefers_later_capture_then_more_views(spark):
    rows = [
        ("a", "20.01.01", "M", "10", "GB", dt.datetime(2020, 1, 1, 8)),
        ("a", "20.01.01", "N", "50", "GB", dt.datetime(2020, 1, 1, 9)),
        ("a", "20.01.01", "A", "50", "GB", dt.datetime(2020, 1, 1, 9)),
        ("a", "20.01.01", None, "50", "GB", dt.datetime(2020, 1, 1, 9)),
    ]
    clean = src.clean_trending(spark.createDataFrame(rows, SCHEMA))
    (row,) = series.latest_capture_per_day(clean).collect()
    assert (row.views, row.category) == (50, "A")


def test_rank_within_spreads_a_hot_group_and_counts_in_order(spark):
    from pyspark.sql import functions as F

    from vantage.operators.ranking import rank_within

    # Made-up scores: one group holds most rows, ties on score are broken by id.
    rows = [("hot", i, float(i % 97)) for i in range(3000)] + [("cold", i, float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, id long, score double")
    got = rank_within(df, "g", [F.col("score").desc(), F.col("id").desc()]).collect()
    for g in ("hot", "cold"):
        mine = sorted((r for r in got if r.g == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert [(r.score, r.id) for r in mine] == sorted(((r.score, r.id) for r in mine), reverse=True)
