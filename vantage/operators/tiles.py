"""The neighbour search within one task: some queries against some training rows, as NumPy matrices.

Queries and training rows come as Arrow tables of ``_id, _label, _x`` (and ``_s``, vectors to
screen by), see :func:`prepared`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vantage.operators.screening import MORE_DIMS, nearest_rows, places, rows_within
from vantage.shipping import ship_by_value

NEIGHBOR_COLUMNS = ["test_id", "rank", "train_id", "label", "distance", "test_label"]
NEIGHBOR_SCHEMA = "test_id long, rank int, train_id long, label double, distance double, test_label double"

# Matrix elements per distance tile inside the kernel (bounds its temporary memory).
_TILE_ELEMENTS = 4_000_000


def row_matrix(col: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    if len(arr) == 0:
        return np.zeros((0, dim), dtype=np.float64)
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(len(arr), dim)


def native_matrix(col: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    """Rows as a matrix in their stored numeric type when that is an integer type, else float64."""
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    if len(arr) == 0:
        return np.zeros((0, dim), dtype=np.float64)
    flat = arr.flatten().to_numpy(zero_copy_only=False)
    if not np.issubdtype(flat.dtype, np.integer):
        flat = flat.astype(np.float64, copy=False)
    return flat.reshape(len(arr), dim)


def _short_matrix(col: pa.ChunkedArray) -> np.ndarray:
    return col.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(col), -1)


def as_f64(col) -> np.ndarray:
    return np.asarray(col.to_numpy(zero_copy_only=False), dtype=np.float64)


def _row_norms(m: np.ndarray) -> np.ndarray:
    """Squared row norms accumulated in float64 (exact for integer-valued rows), in bounded chunks."""
    step = max(1, _TILE_ELEMENTS // max(m.shape[1], 1))
    out = np.empty(m.shape[0])
    for i in range(0, m.shape[0], step):
        c = m[i:i + step].astype(np.float64, copy=False)
        out[i:i + step] = np.einsum("ij,ij->i", c, c)
    return out


def knn_kernel(
    q_ids: np.ndarray, q_labels: np.ndarray, Q: np.ndarray,
    t_ids: np.ndarray, t_labels: np.ndarray, T: np.ndarray, k: int,
    Qs: np.ndarray | None = None, Ts: np.ndarray | None = None, shortlist: int | None = None,
    screen_tol: float = 1e-7,
) -> dict[str, np.ndarray]:
    """Top ``k`` training rows per query, ordered by (distance, training id).

    The result is exact, unless ``Qs``/``Ts`` are given.  Candidates are then screened
    with one matrix product over these.  Without ``shortlist``, every training row whose
    screened squared distance lies within ``screen_tol`` (relative to the squared norms) of
    the k-th is recomputed from ``Q`` and ``T`` in float64, which is exact as long as
    ``screen_tol`` covers the screening error (float32 screens of integer data need about
    1e-4).  With ``shortlist``, ``Qs``/``Ts`` are reduced vectors and the ``shortlist``
    nearest by them are ranked exactly instead.  ``Q`` and ``T`` may hold integers; rows
    are converted only when recomputed.
    """
    n = T.shape[0]
    kk = min(k, n)
    out = {c: [] for c in ("test_id", "rank", "train_id", "label", "distance", "test_label")}
    if kk == 0 or len(Q) == 0:
        return _empty_result()
    if Qs is None and shortlist is None:
        rows, distances = nearest_rows(Q, T, t_ids, kk)
        return {
            "test_id": np.repeat(q_ids.astype(np.int64), kk), "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), len(Q)),
            "train_id": t_ids[rows.ravel()], "label": t_labels[rows.ravel()],
            "distance": distances.ravel(), "test_label": np.repeat(q_labels.astype(np.float64), kk),
        }
    screen_q = Q if Qs is None else Qs
    screen_t = T if Ts is None else Ts
    keep = min(n, shortlist) if shortlist is not None else kk
    t_sq = _row_norms(screen_t)
    t_sq_max = float(t_sq.max()) if n else 0.0
    tile = max(1, _TILE_ELEMENTS // max(n, 1))
    ranks = np.arange(1, kk + 1, dtype=np.int32)
    for start in range(0, len(Q), tile):
        qb = screen_q[start:start + tile]
        q_sq = _row_norms(qb)
        d2 = q_sq[:, None] + t_sq[None, :] - 2.0 * (qb @ screen_t.T)
        bound = np.partition(d2, keep - 1, axis=1)[:, keep - 1]
        tol = screen_tol * (q_sq + t_sq_max) + 1e-9
        for i in range(len(qb)):
            row = start + i
            if shortlist is not None:
                cand = np.argpartition(d2[i], keep - 1)[:keep]
            else:
                cand = np.flatnonzero(d2[i] <= bound[i] + tol[i])
            diff = T[cand].astype(np.float64, copy=False) - Q[row]
            dist = np.sqrt(np.einsum("ij,ij->i", diff, diff))
            order = np.lexsort((t_ids[cand], dist))[:kk]
            chosen = cand[order]
            out["test_id"].append(np.full(kk, q_ids[row], dtype=np.int64))
            out["rank"].append(ranks)
            out["train_id"].append(t_ids[chosen])
            out["label"].append(t_labels[chosen])
            out["distance"].append(dist[order])
            out["test_label"].append(np.full(kk, q_labels[row], dtype=np.float64))
    return {c: np.concatenate(v) for c, v in out.items()}


def _empty_result() -> dict[str, np.ndarray]:
    return {
        "test_id": np.zeros(0, np.int64), "rank": np.zeros(0, np.int32), "train_id": np.zeros(0, np.int64),
        "label": np.zeros(0), "distance": np.zeros(0), "test_label": np.zeros(0),
    }


def _result_batch(res: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(res["test_id"], pa.int64()), pa.array(res["rank"], pa.int32()),
            pa.array(res["train_id"], pa.int64()), pa.array(res["label"], pa.float64()),
            pa.array(res["distance"], pa.float64()), pa.array(res["test_label"], pa.float64()),
        ],
        names=NEIGHBOR_COLUMNS,
    )


def _numeric_array(df: DataFrame, col: str) -> Column:
    """The column as a numeric array; integer element types are kept (the kernel converts in bulk)."""
    element = df.schema[col].dataType.elementType.typeName()
    ok = {"byte", "short", "integer", "long", "float", "double"}
    return F.col(col) if element in ok else F.col(col).cast("array<double>")


def prepared(df: DataFrame, id_col: str, label_col: str | None, features_col: str, screen_col: str | None) -> DataFrame:
    cols = [
        F.col(id_col).cast("long").alias("_id"),
        (F.col(label_col).cast("double") if label_col else F.lit(None).cast("double")).alias("_label"),
        _numeric_array(df, features_col).alias("_x"),
    ]
    if screen_col:
        cols.append(_numeric_array(df, screen_col).alias("_s"))
    return df.select(*cols)


def row_bytes(df: DataFrame, dim: int, sdim: int | None, whole: bool = False) -> int:
    """Bytes a task needs per row: the stored values, as received and in one piece, and what they are screened by."""
    element = df.schema["_x"].dataType.elementType.typeName()
    return 2 * {"byte": 1, "short": 2, "integer": 4, "float": 4}.get(element, 8) * dim + 8 * (dim if whole else min(dim, MORE_DIMS)) + 16 * ((sdim or 0) + 1)


def search_matrices(
    q_ids: np.ndarray, q_labels: np.ndarray, Q: np.ndarray, t_ids: np.ndarray, t_labels: np.ndarray, T: np.ndarray,
    k: int, Qs: np.ndarray | None = None, Ts: np.ndarray | None = None, shortlist: int | None = None,
) -> pa.RecordBatch:
    """The kernel's result as a batch."""
    return _result_batch(knn_kernel(q_ids, q_labels, Q, t_ids, t_labels, T, k, Qs, Ts, shortlist))


def search_near_tile(queries: pa.Table, block: pa.Table, k: int, dim: int, scale: float | None = None) -> pa.Table:
    """The nearest rows of one cell, or a part of it, for each of some queries.

    Where queries have a ``_reach``, rows farther than that are left out; both sides then have
    outlines of this ``scale`` in ``_short``.  Without one, the cell is one of the nearest, and
    its rows resemble the queries.
    """
    if queries.num_rows == 0 or block.num_rows == 0:
        return pa.Table.from_batches([_result_batch(_empty_result())])
    known = "_reach" in queries.column_names
    ids = block.column("_id").to_numpy().astype(np.int64)
    q, t, distances = rows_within(
        native_matrix(queries.column("_x"), dim), native_matrix(block.column("_x"), dim), ids, min(k, len(ids)),
        as_f64(queries.column("_reach")) if known else None, alike=not known,
        outlines=(*(_short_matrix(side.column("_short")) for side in (queries, block)), scale) if known else None)
    return pa.Table.from_batches([_result_batch({
        "test_id": queries.column("_id").to_numpy().astype(np.int64)[q], "rank": places(q) + 1, "train_id": ids[t],
        "label": as_f64(block.column("_label"))[t], "distance": distances, "test_label": as_f64(queries.column("_label"))[q],
    })])


def search_tile(queries: pa.Table, block: pa.Table, k: int, dim: int, sdim: int | None = None, shortlist: int | None = None) -> pa.Table:
    """The nearest rows of one block of training rows for each of some queries."""
    if queries.num_rows == 0 or block.num_rows == 0:
        return pa.Table.from_batches([_result_batch(_empty_result())])
    found = search_matrices(
        queries.column("_id").to_numpy().astype(np.int64), as_f64(queries.column("_label")), native_matrix(queries.column("_x"), dim),
        block.column("_id").to_numpy().astype(np.int64), as_f64(block.column("_label")), native_matrix(block.column("_x"), dim),
        k,
        row_matrix(queries.column("_s"), sdim) if sdim else None,
        row_matrix(block.column("_s"), sdim) if sdim else None,
        shortlist,
    )
    return pa.Table.from_batches([found])


ship_by_value(__name__)
