"""File readers: export CSV files, headerless labelled CSV, and split CSV pairs aligned by row."""

from __future__ import annotations

import csv
import datetime as dt

import pytest

from vantage.sources import digits as digit_src
from vantage.sources import trending as src


def test_read_trending_csv_honours_quotes(spark, tmp_path):
    # Made-up export file: quoted commas and doubled quotes in unused columns, two header lines.
    path = tmp_path / "allvideos.csv"
    with open(path, "w", newline="") as f:
        w = csv.writer(f, quoting=csv.QUOTE_MINIMAL)
        w.writerow(src.EXPORT_COLUMNS)
        for vid, date, cat, views, country in [("v1", "17.14.11", "Music", "100", "GB"), ("v2", "17.02.12", "News", "7", "US")]:
            w.writerow([vid, date, 'A "quoted", title', "chan, inc", "10", cat, "t", '"a"|"b"', views,
                        "1", "2", "3", "http://x", "False", "False", "False", "line one, line two", country])
    with open(path, "a") as f:  # a record of over 18 fields: the country is its last one
        f.write("v3,17.14.11,t,c,10,Music,t,x,5,1,2,3,l,False,False,False,d,more,CA\nshort,17.14.11\n")
    raw = src.read_trending_csv(spark, str(path))
    assert {r.video_id: r.country for r in raw.collect()} == {"v1": "GB", "v2": "US", "v3": "CA"}
    got = sorted((r.video_id, r.trending_date, r.category, r.views) for r in src.clean_trending(raw).collect())
    assert got == [("v1", dt.date(2017, 11, 14), "Music", 100), ("v2", dt.date(2017, 12, 2), "News", 7), ("v3", dt.date(2017, 11, 14), "Music", 5)]


def test_read_labeled_csv(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text("3,0,255,7\n7,1,2,3\n")
    got = sorted((r.label, list(r.features)) for r in digit_src.read_labeled_csv(spark, str(path)).collect())
    assert got == [(3.0, [0.0, 255.0, 7.0]), (7.0, [1.0, 2.0, 3.0])]


def _write_pair(tmp_path, n, drop_label=False):
    feats, labels = tmp_path / "features", tmp_path / "labels"
    feats.mkdir()
    labels.mkdir()
    with open(feats / "part-0.csv", "w") as f:
        for i in range(n):
            f.write(",".join([str(i)] + [str((i * 7 + j) % 256) for j in range(1, 40)]) + "\n")
    with open(labels / "part-0.csv", "w") as f:
        for i in range(n - (1 if drop_label else 0)):
            f.write(f"{i % 10}\n")
    return str(feats), str(labels)


def test_split_csv_rows_align_across_uneven_splits(spark, tmp_path):
    feats, labels = _write_pair(tmp_path, 5000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = digit_src.read_split_csv(spark, feats, labels).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5000
    assert all(int(r.features[0]) == r.id and r.label == r.id % 10 for r in rows)


def test_split_csv_with_a_missing_label_fails(spark, tmp_path):
    feats, labels = _write_pair(tmp_path, 300, drop_label=True)
    with pytest.raises(ValueError, match="row counts differ"):
        digit_src.read_split_csv(spark, feats, labels)


def _write_batches(folder, lengths, width):
    """Made-up files, one a batch, whose values name the batch and the line."""
    folder.mkdir()
    for batch, n in lengths.items():
        (folder / f"{batch}.csv").write_text("".join(",".join([f"{batch}{i:03d}"] * width) + "\n" for i in range(n)))
    return str(folder)


def test_lines_pair_within_their_batch(spark, tmp_path):
    feats, labels = (_write_batches(tmp_path / n, {1: 700, 2: 90, 3: 0}, w) for n, w in (("f", 9), ("l", 1)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        rows = digit_src.read_split_csv(spark, feats, f"file://{labels}").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.id for r in rows) == list(range(790))
    assert all(r.features == [r.label] * 9 for r in rows)


def test_differences_that_cancel_out_still_fail(spark, tmp_path):
    feats = _write_batches(tmp_path / "f", {1: 20, 2: 30}, 3)
    labels = _write_batches(tmp_path / "l", {1: 30, 2: 20}, 1)
    with pytest.raises(ValueError, match="row counts differ"):
        digit_src.read_split_csv(spark, feats, labels)


def test_lines_with_an_empty_field_keep_their_place(spark, tmp_path):
    (tmp_path / "a.csv").write_text('1,2,3\n\n4,,5\n"",6,7\n8,9,"10"\n')
    rows = digit_src.complete_images(digit_src.read_labeled_csv(spark, str(tmp_path / "a.csv"))).collect()
    assert sorted((r.image_id, r.label, r.features) for r in rows) == [(0, 1, [2.0, 3.0]), (4, 8, [9.0, 10.0])]


def test_limit_rows_takes_the_first_by_id(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(50)], "id long, v double").repartition(5)
    assert [r.id for r in digit_src.limit_rows(df, 7).collect()] == list(range(7))
