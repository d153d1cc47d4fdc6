"""Labelled image tables: wide pixel rows, and pixels and labels delivered apart.

A wide table has an id, a label and one column per pixel (``px000`` …).  The
jobs work on ``id, label, features`` with ``features`` an ``array<double>`` of
the pixels in index order.  Rows with a missing pixel are set aside with the
position of the first gap, never imputed.

Split deliveries come as two tables without ids, where the i-th stored row of
one labels the i-th stored row of the other within each batch.  Positions come
from the Parquet row index of each file, which does not depend on how files
are split into tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from vantage.functions.arrays import first_null_index, null_count
from vantage.session import reliable_checkpoint

PIXEL_PREFIX = "px"
# Rows per positional block: positions are numbered inside blocks of this many stored rows,
# and blocks are offset by the counts of the blocks before them.
POSITION_BLOCK_ROWS = 1 << 20
# File splits whose line counts are sent to every executor (about 10 MB); more are joined by a shuffle.
MAX_BROADCAST_SPLITS = 50_000


def pixel_columns(df: DataFrame, prefix: str = PIXEL_PREFIX) -> list[str]:
    """Pixel column names in index order."""
    cols = [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]
    return sorted(cols, key=lambda c: int(c[len(prefix):]))


def pixel_array(cols: list[str]) -> Column:
    """The pixel columns as one array, in index order, built from a single SQL expression."""
    return F.expr("array(" + ", ".join(f"`{c}`" for c in cols) + ")")


def _whole_pixels(df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` and ``_px`` of the rows without a missing pixel."""
    cols = pixel_columns(df)
    if cols and all(isinstance(df.schema[c].dataType, IntegralType) for c in cols):
        # Looks at the columns as they are read; of other types, it would drop NaN, too.
        return df.dropna(subset=cols).select(*keep, pixel_array(cols).alias("_px"))
    return _with_pixels(df, keep).where(_complete())


def _with_pixels(df: DataFrame, keep: list[str]) -> DataFrame:
    cols = pixel_columns(df)
    return df.select(*keep, pixel_array(cols).alias("_px"), F.lit(len(cols)).alias("_width"))


def _complete() -> Column:
    """True when no pixel of ``_px`` is null (one array test, not one term per column)."""
    return F.size(F.array_compact("_px")) == F.col("_width")


def labeled_images(df: DataFrame, id_col: str = "image_id", label_col: str = "label") -> DataFrame:
    """Complete rows as ``image_id, label (double), features (array<double>)``."""
    return _whole_pixels(df, [id_col, label_col]).select(
        F.col(id_col).alias("image_id"), F.col(label_col).cast("double").alias("label"),
        F.col("_px").cast("array<double>").alias("features"),
    )


def image_features(df: DataFrame, id_col: str = "image_id", label_col: str = "label", as_double: bool = True) -> DataFrame:
    """Complete rows as ``image_id, label`` (type kept) and ``features``.

    ``as_double=False`` keeps the stored pixel type (for consumers that convert
    in bulk themselves, such as the neighbour search): a quarter of the bytes
    to move for 16-bit pixels.
    """
    px = _whole_pixels(df, [id_col, label_col])
    feats = F.col("_px").cast("array<double>") if as_double else F.col("_px")
    return px.select(F.col(id_col).alias("image_id"), F.col(label_col).alias("label"), feats.alias("features"))


def complete_rows(df: DataFrame) -> DataFrame:
    """The rows without a missing pixel, with all their columns."""
    cols = pixel_columns(df)
    return df.where(F.size(F.array_compact(pixel_array(cols))) == len(cols))


def image_rejects(df: DataFrame, source: str, id_col: str = "image_id") -> DataFrame:
    """Rows with a null pixel: ``source, image_id, first_null, nulls``."""
    px = _with_pixels(df, [id_col])
    return px.where(~_complete()).select(
        F.lit(source).alias("source"), F.col(id_col).alias("image_id"),
        first_null_index("_px").alias("first_null"), null_count("_px").cast("int").alias("nulls"),
    )


def duplicate_images(images: DataFrame) -> DataFrame:
    """Groups of two or more identical feature vectors.

    Rows are first grouped by a 64-bit hash of the vector, which shuffles only
    (hash, id) pairs; only rows whose hash repeats are then grouped by the full
    vector, so hash collisions never merge different images.
    Returns ``first_id, image_ids, labels, conflicting``.
    """
    hashed = images.select("image_id", "label", "features", F.xxhash64("features").alias("_h"))
    repeated = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    candidates = hashed.join(repeated, "_h", "left_semi")
    return (
        candidates.groupBy("_h", "features")
        .agg(
            F.min("image_id").alias("first_id"),
            F.array_sort(F.collect_list("image_id")).alias("image_ids"),
            F.array_sort(F.collect_set("label")).alias("labels"),
        )
        .where(F.size("image_ids") >= 2)
        .select("first_id", "image_ids", "labels", (F.size("labels") > 1).alias("conflicting"))
    )


# --------------------------------------------------------------------------------------
# Stored position
# --------------------------------------------------------------------------------------

def read_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with its stored position: adds ``_file`` and ``_row`` (row index in the file)."""
    return spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    )


def add_position(df: DataFrame, group_col: str, file_col: str = "_file", row_col: str = "_row",
                 block_rows: int = POSITION_BLOCK_ROWS) -> DataFrame:
    """Number rows 0, 1, … within each group in stored order (file, then row index).

    Stored rows are cut into blocks of ``block_rows`` row indexes.  A small table
    with one row per (group, file, block) — its row count, first and last row
    index — gives each block's offset within its group.  Where a group's rows
    fill a block contiguously (the usual layout: groups stored one after
    another), a row's position is plain arithmetic on its row index, so the
    wide rows are never shuffled for numbering.  Only blocks where groups
    interleave are numbered by a sort, and no such sort spans more than one block.
    """
    blocked = df.withColumn("_blk", F.floor(F.col(row_col) / F.lit(block_rows)))
    keys = [group_col, file_col, "_blk"]
    stats = blocked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min(row_col).alias("_lo"), F.max(row_col).alias("_hi")
    )
    before = Window.partitionBy(group_col).orderBy(file_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        *keys, "_lo", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        (F.col("_cnt") == F.col("_hi") - F.col("_lo") + 1).alias("_contiguous"),
    )
    offsets = reliable_checkpoint(offsets)
    interleaved = offsets.where(~F.col("_contiguous")).limit(1).count() > 0
    # One row per (group, file, block): about one per million stored rows, plus one per group; adaptive
    # execution broadcasts it while that is small and shuffles beyond that.
    joined = blocked.join(offsets, keys, "inner")
    fast = joined.where(F.col("_contiguous")).withColumn(
        "position", (F.col("_off") + F.col(row_col) - F.col("_lo")).cast("bigint")
    )
    if interleaved:
        within = Window.partitionBy(*keys).orderBy(row_col)
        slow = joined.where(~F.col("_contiguous")).withColumn(
            "position", (F.col("_off") + F.row_number().over(within) - 1).cast("bigint")
        )
        fast = fast.unionByName(slow)
    return fast.drop("_blk", "_off", "_lo", "_contiguous")


def pair_by_position(pixels: DataFrame, labels: DataFrame, group_col: str = "batch", label_col: str = "label") -> DataFrame:
    """Pair the i-th stored pixel row with the i-th stored label row of each group.

    Both inputs come from :func:`read_with_position`.  Returns ``batch, position,
    label, features``.  Fails at once if a group has more rows in one table than in the
    other: its labels could belong to other images.
    """
    check_even(pixels, labels, group_col)
    cols = pixel_columns(pixels)
    px = add_position(pixels, group_col).select(group_col, "position", pixel_array(cols).alias("features"))
    lb = add_position(labels, group_col).select(group_col, "position", F.col(label_col).alias("label"))
    paired = px.join(lb, [group_col, "position"])
    return paired.select(group_col, "position", "label", F.col("features").cast("array<double>").alias("features"))


def read_numbered_csv(spark: SparkSession, path: str) -> DataFrame:
    """Lines of headerless numeric CSV files with their place: ``batch, position, id, values``.

    A batch is the files of one subfolder of ``path``, or one file that lies in ``path``
    itself and is named like a batch (not ``part-…``, the parts that Spark writes a table
    in); where ``path`` is one file, or the parts of one table, the batch is ''.
    ``position`` counts a batch's lines from 0, in order of file names, and ``id`` all
    lines.  An empty or unreadable field is null in ``values``.

    The lines are read once and kept with the file split they came from.  A split's lines
    are numbered as they are read, so with the line counts of the splits before it, every
    line's place is plain arithmetic: no shuffle, whatever the sizes of the splits.
    """
    root = re.sub("^[a-z0-9]+:/+(?=[^/])", "/", path.rstrip("/")) if path.startswith("file:") else path.rstrip("/")
    lines = spark.read.text(path).select(
        F.split(F.replace("value", F.lit('"'), F.lit("")), ",").alias("fields"),
        F.regexp_replace(F.col("_metadata.file_path"), "^file:/+", "/").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_seq"),
    )
    inside = F.when(F.col("_file").endswith(root), F.lit("")).otherwise(F.substring_index("_file", f"{root}/", -1))
    folder, name = F.regexp_replace(inside, "/?[^/]*$", ""), F.regexp_extract(inside, r"([^/]*?)(\.[^/.]*)*$", 1)
    batch = F.when(folder != "", folder).when(name.startswith("part-"), F.lit("")).otherwise(name)
    kept = reliable_checkpoint(lines.select(
        batch.alias("batch"), "_file", "_start", "_seq", F.transform("fields", lambda v: v.try_cast("double")).alias("values")))
    splits = kept.groupBy("batch", "_file", "_start").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    # One row per file split: the windows order the split list, not the lines.
    order = Window.orderBy("batch", "_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda w: F.coalesce(F.sum("_lines").over(w), F.lit(0))
    placed = reliable_checkpoint(splits.select("_file", "_start", "_first", before(order).alias("_all"), before(order.partitionBy("batch")).alias("_own")))
    small = placed.count() <= MAX_BROADCAST_SPLITS
    at = F.col("_seq") - F.col("_first")
    return kept.join(F.broadcast(placed) if small else placed, ["_file", "_start"]).select(
        "batch", (F.col("_own") + at).alias("position"), (F.col("_all") + at).alias("id"), "values")


def check_even(left: DataFrame, right: DataFrame, group_col: str) -> None:
    """Fail if a group has more rows in one table than in the other: its labels could belong to other images."""
    sizes = [t.groupBy(group_col).agg(F.count(F.lit(1)).alias(n)) for t, n in ((left, "_pixels"), (right, "_labels"))]
    uneven = sizes[0].join(sizes[1], group_col, "full_outer").where(~F.col("_pixels").eqNullSafe(F.col("_labels"))).first()
    if uneven:
        raise ValueError(f"pixel and label row counts differ in {group_col} {uneven[group_col]!r}: {uneven._pixels} and {uneven._labels}")


def read_split_csv(spark: SparkSession, features_path: str, labels_path: str) -> DataFrame:
    """Pair line i of every batch's feature file with line i of its label file: ``id, label, features``.

    See :func:`read_numbered_csv` for what a batch is.  Fails at once if the two hold
    different numbers of lines in any batch.
    """
    feats, labels = (read_numbered_csv(spark, p) for p in (features_path, labels_path))
    check_even(feats, labels, "batch")
    return feats.join(labels.select("batch", "position", F.get("values", F.lit(0)).alias("label")), ["batch", "position"]).select(
        "id", "label", F.col("values").alias("features"))


def limit_rows(df: DataFrame, n: int, order_by: str = "id") -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a cap that is part of an experiment, never applied by default)."""
    return df.orderBy(order_by).limit(n)


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless numeric CSV files, label first and then the features: ``id, label, features``, ``id`` being the line."""
    return read_numbered_csv(spark, path).select(
        "id", F.get("values", F.lit(0)).alias("label"), F.slice("values", F.lit(2), F.size("values")).alias("features"))


def complete_images(rows: DataFrame) -> DataFrame:
    """Rows of :func:`read_labeled_csv` or :func:`read_split_csv` as images, without those that lack a pixel or the label."""
    whole = rows.where((F.size(F.array_compact("features")) == F.size("features")) & F.col("label").isNotNull())
    return whole.select(F.col("id").alias("image_id"), F.col("label").cast("int").alias("label"), "features")


def read_images(spark: SparkSession, path: str, file_format: str = "parquet", as_double: bool = True) -> DataFrame:
    """Complete labelled images, ``image_id, label, features``, from a wide Parquet table or a label-first CSV."""
    if file_format == "csv":
        return complete_images(read_labeled_csv(spark, path))
    return image_features(spark.read.parquet(path), as_double=as_double)
