"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from vantage.plans import approximate, trending


def plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def tree(text: str) -> list[str]:
    """The operator tree of a formatted plan (the part before the node details)."""
    return text.split("\n\n")[0].splitlines()


def exchanges(text: str) -> int:
    return sum("Exchange" in line for line in tree(text))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

TRENDING = [
    "clean_trending", "trending_rejects", "category_overlap", "category_overlap_matrix", "shared_trending_pairs",
    "category_conflicts", "distinct_videos_by_category", "view_series", "first_two_views", "view_jump",
    "trending_streaks", "daily_view_deltas", "trend_spread_lag", "capture_delay_histogram",
    "approx_view_quantiles", "parse_trending_lines", "trending_line_rejects",
]


@pytest.mark.parametrize("name", TRENDING)
def test_trending_plans_stay_in_the_jvm(spark, sf001, name):
    text = plan(getattr(trending, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_overlap_pushes_filters_and_prunes_columns(spark, sf001):
    text = plan(trending.category_overlap(spark, sf001))
    assert "In(country, [GB,US])" in text and "IsNotNull(category)" in text
    assert "ReadSchema: struct<video_id:string,category:string,country:string>" in text
    assert exchanges(text) == 2


def test_first_two_limits_rows_before_the_shuffle(spark, sf001):
    text = plan(trending.first_two_views(spark, sf001))
    lines = tree(text)
    first_exchange = next(i for i, l in enumerate(lines) if "Exchange" in l)
    assert any("WindowGroupLimit" in l for l in lines[:first_exchange])
    assert any("WindowGroupLimit" in l for l in lines[first_exchange + 1:])
    assert exchanges(text) == 1


def test_sketches_aggregate_partially(spark, sf001):
    text = plan(approximate.approx_distinct_trending_videos(spark, sf001))
    assert exchanges(text) == 1 and "partial_hll_sketch_agg" in text


def test_blocked_search_merges_tiles_with_a_window_limit(spark):
    from vantage.operators.neighbors import nearest_neighbors

    tr = spark.createDataFrame([(i, [float(i), 0.0], i % 2) for i in range(50)], "id long, features array<double>, label int")
    te = spark.createDataFrame([(1000 + i, [float(i), 1.0], 0) for i in range(10)], "id long, features array<double>, label int")
    text = plan(nearest_neighbors(tr, te, 3, strategy="blocked", block_bytes=200))
    assert "WindowGroupLimit" in text and "FlatMapCoGroupsInArrow" in text and "CartesianProduct" not in text
