"""Every query that has a DuckDB statement beside it returns the same rows as that statement."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, duck
from vantage.plans import digits, trending

TRENDING = [
    "clean_trending", "trending_rejects", "category_overlap", "category_overlap_with_zero",
    "category_overlap_matrix", "shared_trending_pairs", "category_conflicts", "distinct_videos_by_category",
    "view_series", "first_two_views", "view_jump", "view_jump_numeric_ties", "trending_streaks", "daily_view_deltas",
    "trend_spread_lag", "capture_delay_histogram", "category_overlap_trend", "view_jump_by_category", "trending_view_impact",
    "trending_duration_curve",
]
DIGITS = [
    "image_classes", "labeled_images", "image_rejects", "duplicate_images", "knn_neighbors", "knn_predictions",
    "knn_tied_votes", "knn_correct_predictions", "knn_confusion_matrix", "knn_confusion_counts",
    "knn_class_metrics", "knn_weighted_metrics", "naive_bayes_model", "knn_k_sweep",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", TRENDING)
def test_trending_query_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    expected = duck(tables).execute(getattr(trending, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(trending, name)(spark, tables), expected)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", DIGITS)
def test_digit_query_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    expected = duck(tables).execute(getattr(digits, name.upper() + "_SQL")).df()
    assert_same_rows(getattr(digits, name)(spark, tables), expected)
