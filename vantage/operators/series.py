"""Per-video time series of trending observations.

Inputs are clean observations: ``country``, ``video_id``, ``trending_date``
(date), ``views`` (long) and optionally ``collected_at``.

Entries of a (country, video_id) series are ordered by date, then by the view
count; by default the count is compared as decimal *text* ('100' before '9'),
the established order of these reports.  ``tie_break='numeric'`` compares it
as a number instead.

Windows here are always partitioned by the series key (or a coarser key over
data already reduced to a bounded size per key, such as one row per calendar
day), never by nothing, so no stage funnels the whole table into one task.
Top-2 selections are written as ``row_number() <= 2`` so that Spark plans a
partial ``WindowGroupLimit`` before the shuffle: a video that trends all day in
every country sends two rows per map task, not its whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.functions.arrays import fold_change
from vantage.functions.text import count_text, utc_date
from vantage.operators.ranking import median_within, rank_within
from vantage.session import reliable_checkpoint

SERIES_KEY = ["country", "video_id"]


def _tie_column(df: DataFrame, tie_break: str, text_col: str | None) -> Column:
    if tie_break == "numeric":
        return F.col("views")
    if tie_break == "text":
        if text_col is not None and text_col in df.columns:
            return F.col(text_col)
        return count_text("views")
    raise ValueError(f"tie_break must be 'text' or 'numeric', not {tie_break!r}")


def view_series(obs: DataFrame, tie_break: str = "text") -> DataFrame:
    """One row per (country, video_id) with all its (trending_date, views) entries in order.

    The whole series of a key is one array value, so one key's entries meet in
    one task; this is what the result shape asks for.
    """
    entries = obs.select(*SERIES_KEY, F.struct(
        F.col("trending_date"), _tie_column(obs, tie_break, None).alias("tie"), F.col("views")
    ).alias("e"))
    return (
        entries.groupBy(*SERIES_KEY)
        .agg(F.array_sort(F.collect_list("e")).alias("sorted"))
        .select(
            *SERIES_KEY,
            F.transform("sorted", lambda e: F.struct(e["trending_date"].alias("trending_date"), e["views"].alias("views"))).alias("series"),
            F.size("sorted").cast("bigint").alias("n"),
        )
    )


def earliest_two(obs: DataFrame, tie_break: str = "text", text_col: str | None = None) -> DataFrame:
    """The first two entries of every series, as ``trending_date`` and ``views`` with their place in ``_pos``."""
    w = Window.partitionBy(*SERIES_KEY).orderBy(F.col("trending_date"), _tie_column(obs, tie_break, text_col))
    return obs.select(*SERIES_KEY, "trending_date", "views", F.row_number().over(w).alias("_pos")).where(F.col("_pos") <= 2)


def first_two_observations(obs: DataFrame, tie_break: str = "text", text_col: str | None = None) -> DataFrame:
    """First and second entry of every series with at least two entries.

    ``text_col`` names a column holding the view count as text to order ties
    by (for raw exports, the trimmed field); by default the long is rendered.
    """
    top = earliest_two(obs, tie_break, text_col)

    def at(pos: int, c: str) -> Column:
        return F.max(F.when(F.col("_pos") == pos, F.col(c)))

    return (
        top.groupBy(*SERIES_KEY)
        .agg(
            at(1, "trending_date").alias("first_date"), at(1, "views").alias("first_views"),
            at(2, "trending_date").alias("second_date"), at(2, "views").alias("second_views"),
        )
        .where(F.col("second_date").isNotNull())
    )


def filter_fold(pairs: DataFrame, min_fold: float = 10.0) -> DataFrame:
    """Series whose second count is at least ``min_fold`` times a non-zero first count."""
    fold = fold_change("first_views", "second_views")
    return pairs.where((F.col("first_views") > 0) & (fold >= F.lit(float(min_fold)))).withColumn("fold", fold)


def rank_within_country(df: DataFrame) -> DataFrame:
    """1-based rank per country by fold descending, then video_id descending.

    Ranked by a range-partitioned sort with per-partition offsets, so a country
    holding most of the rows is still ranked by many tasks.
    """
    return rank_within(df, "country", [F.col("fold").desc(), F.col("video_id").desc()])


def view_jump(obs: DataFrame, min_fold: float = 10.0, tie_break: str = "text", text_col: str | None = None) -> DataFrame:
    """Videos whose second observation has at least ``min_fold`` times the first one's views, ranked per country."""
    firsts = first_two_observations(obs, tie_break, text_col)
    return rank_within_country(filter_fold(firsts, min_fold)).select("country", "video_id", "fold", "rank")


def view_impact(obs: DataFrame, min_fold: float = 10.0) -> DataFrame:
    """Per country, how views change between a video's first two observations.

    Of the series with two observations and a first count above zero, ``series`` is the
    number, ``grew`` and ``jumped`` count those whose second count is above the first and
    at least ``min_fold`` times it, and ``median_fold`` is the exact middle of second over first.
    """
    first_two = first_two_observations(obs).where(F.col("first_views") > 0)
    folds = reliable_checkpoint(first_two.select(*SERIES_KEY, fold_change("first_views", "second_views").alias("fold")))
    counts = folds.groupBy("country").agg(
        F.count(F.lit(1)).alias("series"), F.count_if(F.col("fold") > 1).alias("grew"), F.count_if(F.col("fold") >= min_fold).alias("jumped"))
    medians = median_within(folds, "country", "fold", ["video_id"]).withColumnRenamed("median", "median_fold")
    # Stacked rather than joined: both have one row per country, null included.
    both = counts.unionByName(medians, allowMissingColumns=True)
    return both.groupBy("country").agg(*(F.max(c).alias(c) for c in ("series", "grew", "jumped", "median_fold")))


def view_jump_by_category(obs: DataFrame, min_fold: float = 10.0) -> DataFrame:
    """As :func:`view_jump`, ranked within country and category, which is that of the second observation.

    Observations of one day with equal counts are ordered by category, null last.
    """
    w = Window.partitionBy(*SERIES_KEY).orderBy("trending_date", count_text("views"), F.asc_nulls_last("category"))
    top = obs.select(*SERIES_KEY, "views", "category", F.row_number().over(w).alias("_pos")).where(F.col("_pos") <= 2)
    first, second = F.col("_pos") == 1, F.col("_pos") == 2
    pairs = top.groupBy(*SERIES_KEY).agg(
        F.max(F.when(first, F.col("views"))).alias("first_views"), F.max(F.when(second, F.col("views"))).alias("second_views"),
        F.max(F.when(second, F.col("category"))).alias("category"))
    jumped = filter_fold(pairs, min_fold).withColumn("_list", F.struct("country", "category"))
    return rank_within(jumped, "_list", [F.desc("fold"), F.desc("video_id")]).select("country", "category", "video_id", "fold", "rank")


def trending_streaks(obs: DataFrame) -> DataFrame:
    """Runs of consecutive calendar days per (country, video_id)."""
    days = obs.select(*SERIES_KEY, "trending_date").distinct()
    w = Window.partitionBy(*SERIES_KEY).orderBy("trending_date")
    islands = days.withColumn("_island", F.date_sub("trending_date", F.row_number().over(w)))
    return (
        islands.groupBy(*SERIES_KEY, "_island")
        .agg(F.min("trending_date").alias("start_date"), F.max("trending_date").alias("end_date"))
        .select(*SERIES_KEY, "start_date", "end_date", (F.datediff("end_date", "start_date") + 1).cast("int").alias("days"))
    )


def daily_view_deltas(obs: DataFrame) -> DataFrame:
    """Largest view count per series and day, with the change since the previous listed day."""
    daily = obs.groupBy(*SERIES_KEY, "trending_date").agg(F.max("views").alias("views"))
    w = Window.partitionBy(*SERIES_KEY).orderBy("trending_date")
    return daily.select(
        *SERIES_KEY, "trending_date", "views",
        F.lag("trending_date").over(w).alias("prev_date"),
        (F.col("views") - F.lag("views").over(w)).alias("delta"),
    )


def trend_spread_lag(obs: DataFrame) -> DataFrame:
    """For videos listed in two or more countries, each country's first date and its lag behind the earliest."""
    firsts = obs.groupBy("video_id", "country").agg(F.min("trending_date").alias("first_date"))
    w = Window.partitionBy("video_id")
    spread = firsts.select(
        "video_id", "country", "first_date",
        F.min("first_date").over(w).alias("_earliest"),
        F.count(F.lit(1)).over(w).alias("_countries"),
    )
    return spread.where(F.col("_countries") >= 2).select(
        "video_id", "country", "first_date", F.datediff("first_date", "_earliest").cast("int").alias("lag_days")
    )


def capture_delay_histogram(obs: DataFrame) -> DataFrame:
    """Captures per country by days between the list date and the UTC capture date."""
    delay = F.datediff(utc_date("collected_at"), F.col("trending_date")).cast("int")
    return obs.groupBy("country", delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("rows"))


def capture_order() -> Column:
    """Sorts the captures of one video, country and list date, the one that counts first.

    That is the latest; ties go to the larger view count, then to the category that sorts
    first (null last).
    """
    return F.struct(
        (-F.unix_micros("collected_at")).alias("t"), (-F.col("views")).alias("v"),
        F.col("category").isNull().alias("n"), F.col("category").alias("c"),
    )


def latest_capture_per_day(obs: DataFrame) -> DataFrame:
    """One row per (country, video_id, trending_date): the latest capture, by :func:`capture_order`.

    ``min_by`` keeps this a partial aggregation.
    """
    picked = obs.groupBy(*SERIES_KEY, "trending_date").agg(
        F.min_by(F.struct("views", "category", "collected_at"), capture_order()).alias("r")
    )
    return picked.select(*SERIES_KEY, "trending_date", "r.views", "r.category", "r.collected_at")


def approx_view_quantiles(obs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of views per country.

    ``percentile_approx`` keeps a bounded sketch per country and partial
    aggregation merges sketches, so a hot country costs no more than a cold one;
    the rank error is at most ``1 / accuracy`` of the country's rows.
    """
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    return obs.groupBy("country").agg(q.alias("q")).select(
        "country", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )
