"""Streams over made-up deliveries: restarts lose nothing and repeat nothing."""

from __future__ import annotations

import datetime as dt

import pytest

from vantage.operators import overlap, series
from vantage.sources import trending as src
from vantage.streaming import ingest, stateful, upsert

SCHEMA = "video_id string, trending_date string, category string, views string, country string, collected_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _t(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


# Made-up deliveries: the second repeats a row of the first exactly, adds a late row
# for v1 (list date before its first capture) and an unreadable row.
FIRST = [
    ("v1", "20.03.01", "Music", "100", "GB", _t(3)),
    ("v1", "20.04.01", "Music", "5000", "GB", _t(4)),
    ("v2", "20.03.01", "Music", "10", "US", _t(3)),
    ("v2", "20.03.01", "Music", "10", "GB", _t(3)),
]
SECOND = [
    ("v1", "20.04.01", "Music", "5000", "GB", _t(4)),   # exact re-delivery
    ("v1", "20.02.01", "Music", "20", "GB", _t(5)),     # late: becomes v1's first entry
    ("v2", "20.05.01", "Music", "900", "GB", _t(5)),
    ("v3", "n/a", "Music", "1", "GB", _t(5)),
]


def _deliver(spark, rows, folder, i):
    _rows(spark, rows).write.parquet(f"{folder}/delivery-{i}")


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


def _schema(spark):
    return _rows(spark, FIRST).schema


def test_ingest_survives_restart_and_drops_redeliveries(spark, tmp_path, landing):
    paths = ingest.IngestPaths(str(tmp_path / "t"), str(tmp_path / "q"), str(tmp_path / "c"))
    _deliver(spark, FIRST, landing, 0)
    ingest.ingest_trending_rows(spark, f"{landing}/*", _schema(spark), paths)
    _deliver(spark, SECOND, landing, 1)
    ingest.ingest_trending_rows(spark, f"{landing}/*", _schema(spark), paths)
    ingest.ingest_trending_rows(spark, f"{landing}/*", _schema(spark), paths)  # nothing new
    got = sorted(tuple(r) for r in spark.read.parquet(paths.table).collect())
    want = sorted(tuple(r) for r in src.clean_trending(_rows(spark, FIRST + SECOND)).distinct().collect())
    assert got == want
    assert [r.reason for r in spark.read.parquet(paths.quarantine).collect()] == ["bad_date"]


def test_view_jump_state_takes_late_rows(spark, tmp_path, landing):
    state, ckpt = str(tmp_path / "s"), str(tmp_path / "c")
    _deliver(spark, FIRST, landing, 0)
    stateful.track_first_two(spark, f"{landing}/*", _schema(spark), state, ckpt)
    early = {(r.country, r.video_id): r.fold for r in stateful.view_jump_from_state(spark, state).collect()}
    assert early == {("GB", "v1"): 50.0}
    _deliver(spark, SECOND, landing, 1)
    stateful.track_first_two(spark, f"{landing}/*", _schema(spark), state, ckpt)
    got = sorted(tuple(r) for r in stateful.view_jump_from_state(spark, state).collect())
    want = sorted(tuple(r) for r in series.view_jump(src.clean_trending(_rows(spark, FIRST + SECOND))).collect())
    assert got == want and ("GB", "v2", 90.0, 1) in got and all(v != "v1" for _, v, _, _ in got)


def test_overlap_stream_equals_batch(spark, tmp_path, landing):
    state, ckpt = str(tmp_path / "s"), str(tmp_path / "c")
    _deliver(spark, FIRST, landing, 0)
    stateful.track_pair_flags(spark, f"{landing}/*", _schema(spark), state, ckpt)
    _deliver(spark, SECOND, landing, 1)
    stateful.track_pair_flags(spark, f"{landing}/*", _schema(spark), state, ckpt)
    got = sorted(tuple(r) for r in stateful.overlap_from_state(spark, state).collect())
    assert got == sorted(tuple(r) for r in overlap.category_overlap(_rows(spark, FIRST + SECOND)).collect())


def test_upsert_is_idempotent_and_split_independent(spark, tmp_path):
    clean_first = src.clean_trending(_rows(spark, FIRST))
    clean_second = src.clean_trending(_rows(spark, SECOND))
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    upsert.merge_batch(spark, clean_first, a, 0)
    upsert.merge_batch(spark, clean_second, a, 1)
    upsert.merge_batch(spark, clean_second, a, 2)    # the same delivery again
    upsert.merge_batch(spark, clean_first.unionByName(clean_second), b, 0)
    got_a = sorted(tuple(r) for r in upsert.latest_state(spark, a).collect())
    got_b = sorted(tuple(r) for r in upsert.latest_state(spark, b).collect())
    assert got_a == got_b
    v1 = [r for r in got_a if r[1] == "v1"][0]
    assert (v1[2], v1[3], v1[4], v1[5]) == (dt.date(2020, 1, 2), dt.date(2020, 1, 4), 3, 5000)


def test_upsert_version_can_be_merged_again_after_a_restart(spark, tmp_path):
    clean_first = src.clean_trending(_rows(spark, FIRST))
    clean_second = src.clean_trending(_rows(spark, SECOND))
    target = str(tmp_path / "t")
    upsert.merge_batch(spark, clean_first, target, 0)
    upsert.merge_batch(spark, clean_second, target, 1)
    once = sorted(tuple(r) for r in upsert.latest_state(spark, target).collect())
    upsert.merge_batch(spark, clean_second, target, 1)   # the same batch id again, as after a restart
    assert sorted(tuple(r) for r in upsert.latest_state(spark, target).collect()) == once
