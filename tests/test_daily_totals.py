"""Totals kept current by deliveries equal those of the whole input, however it is cut, repeated or interrupted."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.conftest import assert_same_rows, duck
from vantage.plans.trending import TRENDING_DAILY_TOTALS_SQL
from vantage.sources import trending as src
from vantage.streaming import daily_totals, runs

SCHEMA = "video_id string, trending_date string, category string, views string, country string, collected_at timestamp"

# Made-up captures: few videos and dates, so that later ones correct counts and move videos between categories.
RNG = random.Random(11)
CAPTURES = [
    (f"v{RNG.randint(0, 4)}", f"20.0{RNG.randint(1, 3)}.01", RNG.choice(["Music", "Music ", "News", None]), str(RNG.randint(0, 9)),
     RNG.choice(["GB", "US"]), dt.datetime(2020, 1, RNG.randint(1, 6)))
    for _ in range(120)
]


@pytest.fixture(scope="module")
def clean(spark):
    return src.clean_trending(spark.createDataFrame(CAPTURES, SCHEMA)).cache()


def expected():
    latest = {}
    for video, date, category, views, country, at in CAPTURES:
        order = (-at.timestamp(), -int(views), category is None, category or "")
        key = (country, video, date)
        latest[key] = min(latest.get(key, (order, category, int(views))), (order, category, int(views)), key=lambda c: c[0])
    totals = {}
    for (country, _, date), (_, category, views) in latest.items():
        group = (dt.date(2020, int(date[6:]), int(date[3:5])), country, category)
        videos, all_views = totals.get(group, (0, 0))
        totals[group] = videos + 1, all_views + views
    return totals


def held(spark, target):
    return {(r.trending_date, r.country, r.category): (r.videos, int(r.views)) for r in daily_totals.daily_totals(spark, target).collect()}


def deliveries(spark, count, seed):
    rng = random.Random(seed)
    parts = [[] for _ in range(count)]
    for row in CAPTURES:
        parts[rng.randrange(count)].append(row)
    return [src.clean_trending(spark.createDataFrame(p, SCHEMA)) for p in parts]


@pytest.mark.parametrize("count", [1, 5])
def test_any_cut_gives_the_same_totals(spark, tmp_path, monkeypatch, count):
    monkeypatch.setattr(runs, "FAN_IN", 2)  # merges runs at once
    target = str(tmp_path / "t")
    parts = deliveries(spark, count, seed=count)
    for i, part in enumerate([*parts, parts[0]]):  # the first comes again at the end
        daily_totals.merge_batch(spark, part, target, i)
    assert held(spark, target) == expected()
    assert all(len(r) <= 4 for r in daily_totals._store(spark, target).runs.values())


def test_an_interrupted_delivery_is_merged_again(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "t")
    first, second = deliveries(spark, 2, seed=0)
    daily_totals.merge_batch(spark, first, target, 0)
    before = held(spark, target)
    with monkeypatch.context() as m:
        def stop(*_):
            raise RuntimeError("stopped before the commit")
        m.setattr(runs.RunStore, "commit", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            daily_totals.merge_batch(spark, second, target, 1)
    assert held(spark, target) == before
    for _ in range(2):  # after a restart, a stream may hand over the last delivery once more
        daily_totals.merge_batch(spark, second, target, 1)
    assert held(spark, target) == expected()


def test_a_delivery_writes_its_own_rows_only(spark, tmp_path, clean):
    target = str(tmp_path / "t")
    daily_totals.merge_batch(spark, clean, target, 0)
    daily_totals.merge_batch(spark, clean.where("video_id = 'v1' and country = 'GB'").limit(1), target, 1)
    newest = daily_totals._store(spark, target).runs["captures"][-1]
    assert spark.read.parquet(f"{target}/{newest['folder']}").count() == 1


def test_stored_table_matches_the_statement(spark, tmp_path, sf001):
    raw = spark.read.parquet(f"{sf001}/trending_videos.parquet")
    late = "unix_micros(collected_at) % 3 = 0"
    for i, part in enumerate((raw.where(f"not ({late})"), raw.where(late))):
        daily_totals.merge_batch(spark, src.clean_trending(part), str(tmp_path / "t"), i)
    assert_same_rows(daily_totals.daily_totals(spark, str(tmp_path / "t")), duck(sf001).sql(TRENDING_DAILY_TOTALS_SQL).df())


def test_neither_side_of_corrected_captures_is_collected(spark, clean, tmp_path):
    for name in ("stored", "new"):
        daily_totals.latest_capture_per_day(clean).write.parquet(f"{tmp_path}/{name}")
    replaced = daily_totals._replaced(*(spark.read.parquet(f"{tmp_path}/{name}") for name in ("stored", "new")))
    assert "Broadcast" not in replaced._jdf.queryExecution().executedPlan().toString()
    assert replaced.count() == daily_totals.latest_capture_per_day(clean).count()
