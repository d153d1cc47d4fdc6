"""Exact (and shortlist-approximate) k-nearest-neighbour search and voting.

Inputs are DataFrames with a long id, a numeric label and an ``array<double>``
feature column of one fixed length.  Neighbours of a query are the ``k``
training rows with the smallest Euclidean distance, equal distances going to
the lower training id; with fewer than ``k`` training rows, all of them.

Three physical strategies give the same rows:

``cells`` (the default for large tables)
    Training rows and queries are dealt to cells of similar rows, and a query is
    compared with the rows of those cells only that can hold a neighbour
    (:mod:`vantage.operators.cells`).  As a table grows, neighbours lie nearer and the
    share of its rows that a query meets shrinks.

``blocked`` (the default for others)
    Every query meets every training row.  Training rows are hashed into blocks of
    bounded size and queries into chunks of bounded size; each (block, chunk)
    tile meets in one ``cogroup`` task, which keeps only its local top ``k``
    per query.  A final ``row_number() <= k`` per query (planned as a partial
    ``WindowGroupLimit``) merges the tiles.  Memory per task is one block plus
    one chunk, whatever the table sizes, and no pair rows are ever emitted.

``broadcast``
    For small training sets, on request.  The training matrix is counted, and
    refused above a byte limit; then it is shipped once to every executor and
    the queries stream past it in Arrow batches (``mapInArrow``).

All run the same NumPy kernel (:mod:`vantage.operators.screening`): short
projections of a tile's rows rule out most pairs by one matrix product, and every
pair that may matter is computed by direct differences — so near ties are decided
on exact arithmetic, exactly as a brute-force scan would.  Integer rows (raw
pixels) are shipped in their stored type.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vantage.operators.cells import search_near_cells
from vantage.operators.tiles import (
    NEIGHBOR_COLUMNS, NEIGHBOR_SCHEMA, as_f64, knn_kernel, native_matrix, prepared, row_bytes, row_matrix, search_matrices, search_tile,
)
from vantage.session import reliable_checkpoint, spread
from vantage.shipping import ship_by_value

# Default upper bound on the training matrix shipped to every executor.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
# Pairs of a query and a training row from which it pays to find out first which of them can matter.
CELLS_FROM_PAIRS = 2_000_000_000


# --------------------------------------------------------------------------------------
# Strategies
# --------------------------------------------------------------------------------------

def _broadcast_search(train: DataFrame, test: DataFrame, k: int, dim: int, sdim: int | None, shortlist: int | None) -> DataFrame:
    table = train.toArrow()
    X = native_matrix(table.column("_x"), dim)
    model = {
        "ids": table.column("_id").to_numpy().astype(np.int64),
        "labels": as_f64(table.column("_label")),
        "X": X,
        "S": row_matrix(table.column("_s"), sdim) if sdim else None,
    }
    shared = test.sparkSession.sparkContext.broadcast(model)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for b in batches:
            if b.num_rows == 0:
                continue
            ids, labels = b.column(0).to_numpy(zero_copy_only=False).astype(np.int64), as_f64(b.column(1))
            qs = row_matrix(b.column(b.schema.get_field_index("_s")), sdim) if sdim else None
            yield search_matrices(ids, labels, row_matrix(b.column(2), dim), m["ids"], m["labels"], m["X"], k, qs, m["S"], shortlist)

    return spread(test).mapInArrow(search, NEIGHBOR_SCHEMA)


def _blocked_search(
    train: DataFrame, test: DataFrame, k: int, dim: int, sdim: int | None, shortlist: int | None,
    n_train: int, n_test: int, block_bytes: int,
) -> DataFrame:
    rows_per_block = max(1, block_bytes // row_bytes(train, dim, sdim))
    blocks = max(1, math.ceil(n_train / rows_per_block))
    chunks = max(1, math.ceil(n_test / rows_per_block))
    # The search is compute-bound: cut query chunks finer until the tiles can keep every core busy.
    # That replicates each training block once more per extra chunk, never more than the cores need.
    parallelism = train.sparkSession.sparkContext.defaultParallelism
    chunks = max(chunks, min(max(1, n_test), math.ceil(parallelism / blocks)))
    # Both sides must key tiles with the same types, or equal keys would hash apart.
    tr = train.select(
        "*",
        F.pmod(F.xxhash64("_id"), F.lit(blocks)).cast("int").alias("_b"),
        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("_c"),
    )
    te = test.select(
        "*",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_b"),
        F.pmod(F.xxhash64("_id"), F.lit(chunks)).cast("int").alias("_c"),
    )

    def tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        return search_tile(queries, block, k, dim, sdim, shortlist)

    # Tiles hold few bytes for their work: by size alone, many would be merged into one task.
    te, tr = (side.repartition(2 * blocks * chunks, "_b", "_c") for side in (te, tr))
    local = te.groupBy("_b", "_c").cogroup(tr.groupBy("_b", "_c")).applyInArrow(tile, NEIGHBOR_SCHEMA)
    w = Window.partitionBy("test_id").orderBy("distance", "train_id")
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(*NEIGHBOR_COLUMNS)


def nearest_neighbors(
    train: DataFrame,
    test: DataFrame,
    k: int = 5,
    *,
    train_id: str = "id",
    test_id: str = "id",
    label_col: str = "label",
    test_label_col: str | None = "label",
    features_col: str = "features",
    strategy: str | None = None,
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    block_bytes: int = 64 * 1024 * 1024,
    screen_col: str | None = None,
    shortlist: int | None = None,
    dims: tuple[int, int | None] | None = None,
) -> DataFrame:
    """The ``k`` nearest training rows of every test row.

    Returns ``test_id, rank, train_id, label, distance, test_label``: ``rank``
    runs 1..min(k, training rows) in order of distance, then training id;
    ``label`` is the training row's label and ``test_label`` the query's (both
    doubles).  ``strategy`` is ``'cells'`` or ``'blocked'``, chosen by the number of
    pairs if not given, or ``'broadcast'`` for a training matrix of at most
    ``max_broadcast_bytes``.

    With ``screen_col`` and ``shortlist``, candidates are the ``shortlist``
    nearest by the (cheaper, e.g. PCA-reduced) ``screen_col`` vectors and are
    then ranked exactly on ``features_col`` — an approximate search.
    ``dims`` gives the feature (and screen) lengths when the caller knows them,
    which saves a probe of the first training row.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if (screen_col is None) != (shortlist is None):
        raise ValueError("screen_col and shortlist go together")
    if shortlist and strategy == "cells":
        raise ValueError("a search by cells takes no shortlist")
    if strategy not in (None, "cells", "blocked", "broadcast"):
        raise ValueError(f"unknown strategy {strategy!r}")
    # Counted, then read again by the search: derived features (projections) are computed once.
    tr = reliable_checkpoint(prepared(train, train_id, label_col, features_col, screen_col))
    te = reliable_checkpoint(prepared(test, test_id, test_label_col, features_col, screen_col))
    if dims is None:
        first = tr.select(F.size("_x").alias("d"), F.size("_s").alias("s") if screen_col else F.lit(None).alias("s")).first()
        if first is None:
            return te.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA)
        dims = (int(first["d"]), int(first["s"]) if screen_col else None)
    dim, sdim = dims
    n_train = tr.count()
    if strategy == "broadcast":
        if n_train * row_bytes(tr, dim, sdim) > max_broadcast_bytes:
            raise ValueError(f"training matrix exceeds the broadcast limit of {max_broadcast_bytes} bytes")
        return _broadcast_search(tr, te, k, dim, sdim, shortlist)
    n_test = te.count()
    if strategy is None:
        strategy = "cells" if not shortlist and n_train * n_test > CELLS_FROM_PAIRS else "blocked"
    if strategy == "cells":
        return search_near_cells(tr, te, k, block_bytes=block_bytes)[0]
    return _blocked_search(tr, te, k, dim, sdim, shortlist, n_train, n_test, block_bytes)


# --------------------------------------------------------------------------------------
# Voting
# --------------------------------------------------------------------------------------

def _vote_parts(labels_in_rank_order: Column) -> tuple[Column, Column, Column]:
    """(candidates in first-seen order, their vote counts, the top count)."""
    seen = F.array_distinct(labels_in_rank_order)
    counts = F.transform(seen, lambda l: F.size(F.filter(labels_in_rank_order, lambda x: x == l)))
    return seen, counts, F.array_max(counts)


def neighbor_votes(neighbors: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Majority vote per query over its neighbours (optionally only ranks ``<= max_rank``).

    Unweighted; when labels tie for the most votes the tied label whose nearest
    member ranks best wins, so a 2–2–1 vote goes to the pair holding the nearest
    neighbour rather than to the lower label.  Returns ``test_id, test_label,
    prediction, tied_labels`` (ascending; more than one element only on a tie).
    Each query has at most ``k`` neighbours, so the per-query list is bounded.
    """
    nb = neighbors if max_rank is None else neighbors.where(F.col("rank") <= max_rank)
    grouped = nb.groupBy("test_id").agg(
        F.first("test_label").alias("test_label"),
        F.array_sort(F.collect_list(F.struct("rank", "label"))).alias("_nb"),
    )
    labels = F.transform("_nb", lambda e: e["label"])
    seen, counts, top = _vote_parts(labels)
    winners = F.filter(seen, lambda l, i: counts[i] == top)
    return grouped.select(
        "test_id", "test_label",
        F.element_at(winners, 1).alias("prediction"),
        F.array_sort(winners).alias("tied_labels"),
    )


def vote_accuracy(neighbors: DataFrame, ks: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """How often the vote of the ``k`` nearest is right, for every k at once: ``by…, k, hits, queries``.

    ``neighbors`` holds the nearest max(ks) of each query, per value of the ``by`` columns.
    """
    grouped = neighbors.groupBy(*by, "test_id").agg(
        F.first("test_label").alias("test_label"), F.array_sort(F.collect_list(F.struct("rank", "label"))).alias("_nb"))
    each = grouped.select(*by, "test_label", F.transform("_nb", lambda e: e["label"]).alias("_labels"), F.explode(F.array(*map(F.lit, ks))).alias("k"))
    each = each.withColumn("_labels", F.slice("_labels", F.lit(1), F.col("k")))
    seen, counts, top = _vote_parts(F.col("_labels"))
    winner = F.element_at(F.filter(seen, lambda l, i: counts[i] == top), 1)
    return each.groupBy(*by, "k").agg(F.count_if(winner == F.col("test_label")).alias("hits"), F.count(F.lit(1)).alias("queries"))


def knn_predict(
    train: DataFrame, test: DataFrame, k: int = 5, **kwargs
) -> DataFrame:
    """Majority-vote predictions: ``test_id, label (the query's), prediction``."""
    votes = neighbor_votes(nearest_neighbors(train, test, k, **kwargs))
    return votes.select("test_id", F.col("test_label").alias("label"), "prediction")


ship_by_value(__name__)
