"""Medians within groups against Python's, with ties, nulls and groups of every size; ranks of wide rows."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from vantage.operators.ranking import median_within, rank_within
from vantage.sources.digits import image_features


def test_medians_of_odd_and_even_groups(spark):
    rng = random.Random(2)
    groups = {f"g{n}": [rng.choice([rng.random(), 1.0, -3.0]) for _ in range(n)] for n in (1, 2, 3, 4, 99, 100, 3001)}
    groups |= {None: [5.0, None, 7.0], "equal": [2.0] * 500, "none": [None]}
    rows = [(g, v, i) for g, values in groups.items() for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, v double, i int").repartition(5)
    got = {r.g: r.median for r in median_within(df, "g", "v", ["i"]).collect()}
    expected = {g: [v for v in values if v is not None] for g, values in groups.items()}
    assert got == {g: statistics.median(v) for g, v in expected.items() if v}
    assert median_within(df.limit(0), "g", "v", ["i"]).count() == 0


def test_rows_with_long_arrays_are_not_collected_to_be_ranked(spark, sf001):
    images = image_features(spark.read.parquet(f"{sf001}/digit_train.parquet"), as_double=False).withColumn("g", F.lit(0))
    ranked = rank_within(images, "g", [F.asc("image_id")])
    plan = ranked.select("rank", "features")._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan
    rows = ranked.orderBy("image_id").select("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
