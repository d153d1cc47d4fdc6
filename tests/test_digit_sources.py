"""Image tables: positional pairing of split deliveries, rejects and duplicates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vantage.sources import digits as src


def _write_split(folder, n_train, n_test, drop_label=False):
    """Made-up split delivery: pixel 0 holds the row number, the label is row number mod 10."""
    batches = ["train-000"] * n_train + ["test-000"] * n_test
    pos = list(range(n_train)) + list(range(n_test))
    px = {"batch": batches}
    for j in range(784):
        px[f"px{j:03d}"] = pa.array([p if j == 0 else (p * 7 + j) % 256 for p in pos], pa.int16())
    pq.write_table(pa.table(px), f"{folder}/pixels.parquet", row_group_size=97)
    labels = {"batch": batches, "label": [p % 10 for p in pos]}
    if drop_label:
        labels = {k: v[:-1] for k, v in labels.items()}
    pq.write_table(pa.table(labels), f"{folder}/labels.parquet", row_group_size=1000)


def _pairs(spark, folder):
    return src.pair_by_position(
        src.read_with_position(spark, f"{folder}/pixels.parquet"), src.read_with_position(spark, f"{folder}/labels.parquet")
    )


def test_positions_align_whatever_the_read_split(spark, tmp_path):
    _write_split(tmp_path, 4000, 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = _pairs(spark, tmp_path).select("batch", "position", "label", "features").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 5000
    assert all(int(r.features[0]) == r.position and r.label == r.position % 10 for r in got)


def test_unequal_batch_counts_fail(spark, tmp_path):
    _write_split(tmp_path, 300, 50, drop_label=True)
    with pytest.raises(Exception, match="row counts differ"):
        _pairs(spark, tmp_path).count()


def test_small_position_blocks_give_the_same_numbering(spark, tmp_path):
    _write_split(tmp_path, 500, 100)
    df = src.read_with_position(spark, f"{tmp_path}/labels.parquet")
    small = {(r.batch, r._row): r.position for r in src.add_position(df, "batch", block_rows=7).collect()}
    large = {(r.batch, r._row): r.position for r in src.add_position(df, "batch").collect()}
    assert small == large and sorted(v for (b, _), v in small.items() if b == "test-000") == list(range(100))


def test_rejects_and_duplicates(spark):
    rows = []
    base = np.arange(784) % 256
    rows.append((1, 3, base.tolist()))
    rows.append((2, 4, base.tolist()))       # same image, other label
    rows.append((3, 3, (base[::-1]).tolist()))
    gap = base.astype(object).tolist()
    gap[5] = None
    gap[9] = None
    rows.append((4, 1, gap))
    cols = ", ".join(f"px{j:03d} smallint" for j in range(784))
    df = spark.createDataFrame([(i, l, *p) for i, l, p in rows], f"image_id long, label int, {cols}")
    (rej,) = src.image_rejects(df, "t").collect()
    assert (rej.image_id, rej.first_null, rej.nulls) == (4, 5, 2)
    (dup,) = src.duplicate_images(src.image_features(df)).collect()
    assert (dup.first_id, list(dup.image_ids), list(dup.labels), dup.conflicting) == (1, [1, 2], [3, 4], True)


def test_interleaved_groups_are_numbered_in_stored_order(spark, tmp_path):
    # Made-up labels whose batches alternate row by row, so no block is contiguous.
    batches = ["a" if i % 3 else "b" for i in range(400)]
    pq.write_table(pa.table({"batch": batches, "label": list(range(400))}), f"{tmp_path}/labels.parquet")
    df = src.read_with_position(spark, f"{tmp_path}/labels.parquet")
    got = {(r.batch, r.position): r.label for r in src.add_position(df, "batch", block_rows=64).collect()}
    for b in ("a", "b"):
        stored = [i for i, x in enumerate(batches) if x == b]
        assert [got[(b, p)] for p in range(len(stored))] == stored
