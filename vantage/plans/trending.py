"""Trending-video queries over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)``, reads ``trending_videos`` or
``trending_lines`` from that folder and returns a DataFrame; nothing is
collected.  The ``*_SQL`` constants state the same results in DuckDB SQL over
views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vantage.functions.text import strip_ws
from vantage.operators import list_map, overlap, series
from vantage.operators.durations import duration_curve
from vantage.session import read_table
from vantage.sources import trending as src


def _videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trending_videos")


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.clean_trending(_videos(spark, tables_dir))


# DuckDB: valid observations of trending_videos (shared by the oracles below).
_WS = "chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)"
CLEAN_TRENDING_CTE = f"""
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(trending_date, {_WS}), '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{2}}')
         THEN CAST(try_strptime('20' || trim(trending_date, {_WS}), '%Y.%d.%m') AS DATE) END AS _date,
    CASE WHEN regexp_full_match(trim(views, {_WS}), '[0-9]+')
         THEN TRY_CAST(trim(views, {_WS}) AS BIGINT) END AS _views
  FROM trending_videos
),
clean AS (
  SELECT trim(video_id, {_WS}) AS video_id, _date AS trending_date, category, _views AS views,
         trim(country, {_WS}) AS country, collected_at
  FROM typed WHERE _date IS NOT NULL AND _views IS NOT NULL
)"""

CLEAN_TRENDING_SQL = f"WITH {CLEAN_TRENDING_CTE} SELECT * FROM clean"

TRENDING_STREAM_INGEST_SQL = f"WITH {CLEAN_TRENDING_CTE} SELECT DISTINCT * FROM clean"

TRENDING_REJECTS_SQL = f"""WITH {CLEAN_TRENDING_CTE}
SELECT video_id, country, collected_at, trending_date, views,
       CASE WHEN _date IS NULL THEN 'bad_date' ELSE 'bad_views' END AS reason
FROM typed WHERE _date IS NULL OR _views IS NULL"""


def clean_trending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, trimmed observations; rows with an unreadable date or view count excluded."""
    return _clean(spark, tables_dir)


def trending_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows excluded by :func:`clean_trending`, as stored, with ``bad_date`` or ``bad_views``."""
    return src.trending_rejects(_videos(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Overlap family (fields as stored)
# --------------------------------------------------------------------------------------

_PAIRS_CTE = """
flags AS (
  SELECT category, video_id, bool_or(country = 'GB') AS in_gb, bool_or(country = 'US') AS in_us
  FROM trending_videos WHERE category IS NOT NULL AND country IN ('GB', 'US')
  GROUP BY category, video_id
),
per_cat AS (
  SELECT category, count(*) AS total, count(*) FILTER (WHERE in_us) AS shared
  FROM flags WHERE in_gb GROUP BY category
)"""

CATEGORY_OVERLAP_SQL = f"""WITH {_PAIRS_CTE}
SELECT category, CAST(total AS BIGINT) AS total, CAST(shared AS DOUBLE) / total * 100 AS percentage
FROM per_cat WHERE shared > 0"""

CATEGORY_OVERLAP_WITH_ZERO_SQL = f"""WITH {_PAIRS_CTE}
SELECT category, CAST(total AS BIGINT) AS total, CAST(shared AS DOUBLE) / total * 100 AS percentage
FROM per_cat"""

SHARED_TRENDING_PAIRS_SQL = f"""WITH {_PAIRS_CTE}
SELECT category, video_id FROM flags WHERE in_gb AND in_us"""

CATEGORY_OVERLAP_MATRIX_SQL = """
WITH pairs AS (
  SELECT DISTINCT category, video_id, country FROM trending_videos
  WHERE category IS NOT NULL AND country IN ('US','GB','CA','DE','FR','IN','JP','KR','MX','RU')
)
SELECT a.country AS first_country, b.country AS second_country, a.category,
       CAST(count(DISTINCT a.video_id) AS BIGINT) AS total,
       CAST(count(DISTINCT a.video_id) FILTER (WHERE s.video_id IS NOT NULL) AS BIGINT) AS shared,
       CAST(count(DISTINCT a.video_id) FILTER (WHERE s.video_id IS NOT NULL) AS DOUBLE)
         / count(DISTINCT a.video_id) * 100 AS percentage
FROM pairs a
JOIN (SELECT DISTINCT country FROM pairs) b ON a.country <> b.country
LEFT JOIN pairs s ON s.country = b.country AND s.category = a.category AND s.video_id = a.video_id
GROUP BY 1, 2, 3"""

CATEGORY_OVERLAP_TREND_SQL = f"""
WITH gb AS (
  SELECT category, video_id, min(CASE WHEN regexp_full_match(trim(trending_date, {_WS}), '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{2}}')
         THEN CAST(try_strptime('20' || trim(trending_date, {_WS}), '%Y.%d.%m') AS DATE) END) AS first_date
  FROM trending_videos WHERE category IS NOT NULL AND country = 'GB' GROUP BY ALL
),
us AS (SELECT DISTINCT category, video_id, true AS shared FROM trending_videos WHERE category IS NOT NULL AND country = 'US')
SELECT CAST(date_trunc('week', first_date) AS DATE) AS week_start, category, CAST(count(*) AS BIGINT) AS total,
       CAST(count(shared) AS BIGINT) AS shared, CAST(count(shared) AS DOUBLE) / count(*) * 100 AS percentage
FROM gb LEFT JOIN us USING (category, video_id) WHERE first_date IS NOT NULL GROUP BY ALL"""

CATEGORY_CONFLICTS_SQL = f"""
SELECT trim(video_id, {_WS}) AS video_id, list_sort(list_distinct(list(category))) AS categories,
       CAST(count(DISTINCT country) AS BIGINT) AS countries
FROM trending_videos WHERE category IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT category) >= 2"""

DISTINCT_VIDEOS_BY_CATEGORY_SQL = """
SELECT country, category, CAST(count(DISTINCT video_id) AS BIGINT) AS videos
FROM trending_videos WHERE category IS NOT NULL GROUP BY 1, 2"""


def category_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GB against US: per category, distinct GB videos and the share also trending in US."""
    return overlap.category_overlap(_videos(spark, tables_dir), "GB", "US")


def category_overlap_with_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`category_overlap`, also listing categories without shared videos at 0 %."""
    return overlap.category_overlap(_videos(spark, tables_dir), "GB", "US", keep_zero=True)


def category_overlap_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category overlap for every ordered pair of the ten list countries."""
    return overlap.category_overlap_matrix(_videos(spark, tables_dir))


def category_overlap_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category overlap of GB against US by the calendar week in which GB first listed the video."""
    return overlap.category_overlap_trend(_videos(spark, tables_dir), "GB", "US")


def shared_trending_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (category, video) pairs trending in both GB and US."""
    return overlap.shared_pairs(_videos(spark, tables_dir), "GB", "US")


def category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos (trimmed id) filed under more than one category."""
    df = _videos(spark, tables_dir).select(strip_ws("video_id").alias("video_id"), "category", "country")
    return overlap.category_conflicts(df)


def distinct_videos_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct videos per (country, category), fields as stored."""
    return overlap.distinct_videos_by_category(_videos(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Series family (valid, trimmed rows)
# --------------------------------------------------------------------------------------

def _first_two_sql(order: str) -> str:
    return f"""WITH {CLEAN_TRENDING_CTE},
ordered AS (
  SELECT country, video_id, trending_date, views,
         row_number() OVER (PARTITION BY country, video_id ORDER BY trending_date, {order}) AS pos
  FROM clean
),
firsts AS (
  SELECT country, video_id,
         max(trending_date) FILTER (WHERE pos = 1) AS first_date, max(views) FILTER (WHERE pos = 1) AS first_views,
         max(trending_date) FILTER (WHERE pos = 2) AS second_date, max(views) FILTER (WHERE pos = 2) AS second_views
  FROM ordered WHERE pos <= 2 GROUP BY 1, 2 HAVING count(*) = 2
)"""


FIRST_TWO_VIEWS_SQL = _first_two_sql("CAST(views AS VARCHAR)") + " SELECT * FROM firsts"


def _view_jump_sql(order: str) -> str:
    return _first_two_sql(order) + """
SELECT country, video_id, CAST(second_views AS DOUBLE) / first_views AS fold,
       CAST(row_number() OVER (PARTITION BY country
            ORDER BY CAST(second_views AS DOUBLE) / first_views DESC, video_id DESC) AS INTEGER) AS rank
FROM firsts WHERE first_views > 0 AND CAST(second_views AS DOUBLE) / first_views >= 10"""


VIEW_JUMP_SQL = _view_jump_sql("CAST(views AS VARCHAR)")
VIEW_JUMP_NUMERIC_TIES_SQL = _view_jump_sql("views")

VIEW_SERIES_SQL = f"""WITH {CLEAN_TRENDING_CTE}
SELECT country, video_id,
       list({{'trending_date': trending_date, 'views': views}} ORDER BY trending_date, CAST(views AS VARCHAR)) AS series,
       CAST(count(*) AS BIGINT) AS n
FROM clean GROUP BY country, video_id"""

TRENDING_STREAKS_SQL = f"""WITH {CLEAN_TRENDING_CTE},
days AS (SELECT DISTINCT country, video_id, trending_date FROM clean),
isl AS (
  SELECT *, trending_date - CAST(row_number() OVER (PARTITION BY country, video_id ORDER BY trending_date) AS INTEGER) AS g
  FROM days
)
SELECT country, video_id, min(trending_date) AS start_date, max(trending_date) AS end_date,
       CAST(max(trending_date) - min(trending_date) + 1 AS INTEGER) AS days
FROM isl GROUP BY country, video_id, g"""

DAILY_VIEW_DELTAS_SQL = f"""WITH {CLEAN_TRENDING_CTE},
daily AS (SELECT country, video_id, trending_date, max(views) AS views FROM clean GROUP BY 1, 2, 3)
SELECT country, video_id, trending_date, views,
       lag(trending_date) OVER w AS prev_date, views - lag(views) OVER w AS delta
FROM daily WINDOW w AS (PARTITION BY country, video_id ORDER BY trending_date)"""

TREND_SPREAD_LAG_SQL = f"""WITH {CLEAN_TRENDING_CTE},
firsts AS (SELECT video_id, country, min(trending_date) AS first_date FROM clean GROUP BY 1, 2),
spread AS (
  SELECT *, min(first_date) OVER (PARTITION BY video_id) AS earliest, count(*) OVER (PARTITION BY video_id) AS n
  FROM firsts
)
SELECT video_id, country, first_date, CAST(first_date - earliest AS INTEGER) AS lag_days FROM spread WHERE n >= 2"""

CAPTURE_DELAY_HISTOGRAM_SQL = f"""WITH {CLEAN_TRENDING_CTE}
SELECT country, CAST(CAST(timezone('UTC', collected_at) AS DATE) - trending_date AS INTEGER) AS delay_days,
       CAST(count(*) AS BIGINT) AS rows
FROM clean GROUP BY 1, 2"""

TRENDING_SNAPSHOT_DEDUP_SQL = f"""WITH {CLEAN_TRENDING_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country, video_id, trending_date
            ORDER BY collected_at DESC, views DESC, category ASC NULLS LAST) AS r
  FROM clean
)
SELECT country, video_id, trending_date, views, category, collected_at FROM ranked WHERE r = 1"""

TRENDING_VIEW_IMPACT_SQL = _first_two_sql("CAST(views AS VARCHAR)") + """,
folds AS (SELECT country, CAST(second_views AS DOUBLE) / first_views AS fold FROM firsts WHERE first_views > 0)
SELECT country, CAST(count(*) AS BIGINT) AS series, CAST(count(*) FILTER (WHERE fold > 1) AS BIGINT) AS grew,
       CAST(count(*) FILTER (WHERE fold >= 10) AS BIGINT) AS jumped, median(fold) AS median_fold
FROM folds GROUP BY country"""

VIEW_JUMP_BY_CATEGORY_SQL = f"""WITH {CLEAN_TRENDING_CTE},
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY country, video_id
            ORDER BY trending_date, CAST(views AS VARCHAR), category ASC NULLS LAST) AS pos
  FROM clean
),
jumps AS (
  SELECT b.country, b.category, b.video_id, CAST(b.views AS DOUBLE) / a.views AS fold
  FROM ordered a JOIN ordered b ON a.country = b.country AND a.video_id = b.video_id AND a.pos = 1 AND b.pos = 2
  WHERE a.views > 0 AND CAST(b.views AS DOUBLE) / a.views >= 10
)
SELECT *, CAST(row_number() OVER (PARTITION BY country, category ORDER BY fold DESC, video_id DESC) AS INTEGER) AS rank
FROM jumps"""

TRENDING_DURATION_CURVE_SQL = f"""WITH {CLEAN_TRENDING_CTE},
series AS (SELECT country, video_id, min(trending_date) AS s, max(trending_date) AS e FROM clean GROUP BY ALL),
bounds AS (SELECT country, min(trending_date) AS first, max(trending_date) AS last FROM clean GROUP BY ALL),
known AS (
  SELECT country, CAST(e - s + 1 AS INTEGER) AS days, e < last AS has_ended FROM series JOIN bounds USING (country) WHERE s > first
),
steps AS (
  SELECT a.country, a.days, (SELECT count(*) FROM known b WHERE b.country = a.country AND b.days >= a.days) AS at_risk, count(*) AS ended
  FROM known a WHERE has_ended GROUP BY a.country, a.days
)
SELECT country, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY country ORDER BY days) AS longer FROM steps"""

# What the incrementally kept totals of vantage.streaming.daily_totals hold after all deliveries.
TRENDING_DAILY_TOTALS_SQL = f"""SELECT trending_date, country, category, CAST(count(*) AS BIGINT) AS videos,
       CAST(sum(views) AS DECIMAL(38, 0)) AS views
FROM ({TRENDING_SNAPSHOT_DEDUP_SQL}) GROUP BY ALL"""


def view_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (country, video) series as a date-ordered array of (trending_date, views)."""
    return series.view_series(_clean(spark, tables_dir))


def first_two_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First two observations of every series with at least two."""
    return series.first_two_observations(_clean(spark, tables_dir))


def view_jump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, videos whose second observation has ≥ 10× the first one's views, ranked."""
    return series.view_jump(_clean(spark, tables_dir))


def view_jump_numeric_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`view_jump`, with same-day observations ordered by numeric view count."""
    return series.view_jump(_clean(spark, tables_dir), tie_break="numeric")


def trending_view_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, series whose views grew or jumped after their first listing, and the median change."""
    return series.view_impact(_clean(spark, tables_dir))


def view_jump_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`view_jump`, ranked within country and category."""
    return series.view_jump_by_category(_clean(spark, tables_dir))


def trending_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive trending days per (country, video)."""
    return series.trending_streaks(_clean(spark, tables_dir))


def daily_view_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-over-day change of the daily maximum view count per series."""
    return series.daily_view_deltas(_clean(spark, tables_dir))


def trend_spread_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days each country listed a multi-country video after the first country did."""
    return series.trend_spread_lag(_clean(spark, tables_dir))


def capture_delay_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captures per country by days between list date and (UTC) capture date."""
    return series.capture_delay_histogram(_clean(spark, tables_dir))


def trending_duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the share of videos that stay listed for more than so many days."""
    return duration_curve(_clean(spark, tables_dir))


def country_week_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's weekly list placed on the ten leading components of the videos listed."""
    return list_map.country_week_map(_clean(spark, tables_dir), overlap.LIST_COUNTRIES)


def approx_view_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of views per country."""
    return series.approx_view_quantiles(_clean(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Export lines
# --------------------------------------------------------------------------------------

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trending_lines")


def parse_trending_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the raw export lines; headers, empty and bad lines left out."""
    return src.parse_trending_lines(_lines(spark, tables_dir))


def trending_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines that cannot be parsed, with the first failing check."""
    return src.trending_line_rejects(_lines(spark, tables_dir))

