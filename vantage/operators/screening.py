"""The nearest rows of a block for each query: cheap lower bounds first, exact distances where they can matter.

Projecting rows onto a few orthonormal directions never lengthens a difference, so the
distance of two projections is a lower bound of the distance of the rows.  A query's k-th
nearest row found so far is an upper bound.  One float32 matrix product over the short
projections therefore rules out nearly all pairs, and only the others are computed in full,
in float64.  The result is that of comparing every pair; the directions only decide how
many pairs are left to compute.

Rows that resemble the queries differ in all directions about equally, and short projections
rule out few of them.  There the product is taken over the whole rows.
"""

from __future__ import annotations

import numpy as np

from vantage.shipping import ship_by_value

# Directions of the matrix product, and all directions, which the pairs that it leaves are screened by.
SCREEN_DIMS, MORE_DIMS = 48, 144
# How many rows the directions are fitted on.
_FIT_ROWS = 512
# Queries and training rows in one matrix product, so that its result stays in the processor's cache.
_QUERIES, _ROWS = 256, 2048
# Matrix products between two updates of how near a row must be.
_PRODUCTS = 8
# Matrix elements held at once while rows are converted or compared in full.
_ELEMENTS = 200_000


def _directions(rows: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """The orthonormal directions in which some of the rows vary most."""
    x = rows[:: max(1, len(rows) // _FIT_ROWS)][:_FIT_ROWS].astype(np.float64) - centre
    _, vectors = np.linalg.eigh(x @ x.T)
    return np.linalg.qr(x.T @ vectors[:, :-MORE_DIMS - 1:-1])[0]


def _short(rows: np.ndarray, centre: np.ndarray, directions: np.ndarray | None, scale: float) -> np.ndarray:
    """Rows less the centre, projected onto the directions and divided by ``scale``, in float32."""
    out = np.empty((len(rows), rows.shape[1] if directions is None else directions.shape[1]), np.float32)
    step = max(1, _ELEMENTS // rows.shape[1])
    for i in range(0, len(rows), step):
        x = (rows[i:i + step] - centre) / scale
        out[i:i + step] = x if directions is None else x @ directions
    return out


class Outline:
    """Short vectors for all rows of a table: what they are in its main directions, and how long the rest of them is.

    Like a projection, the rest's length never makes a difference longer, so the distance of two
    outlines is a lower bound, too.  Computed once a row, they serve every block that it meets.
    """

    def __init__(self, rows: np.ndarray):
        """``rows`` are some of the table's; others may lie anywhere."""
        self.centre = rows.mean(axis=0, dtype=np.float64)
        self.directions = None if rows.shape[1] <= SCREEN_DIMS * 3 // 2 else _directions(rows, self.centre)
        self.scale = float(np.abs(rows - self.centre).max()) or 1.0

    def of(self, rows: np.ndarray) -> np.ndarray:
        if self.directions is None:
            return _short(rows, self.centre, None, self.scale)
        out = np.empty((len(rows), self.directions.shape[1] + 1), np.float32)
        step = max(1, _ELEMENTS // rows.shape[1])
        for i in range(0, len(rows), step):
            x = (rows[i:i + step] - self.centre) / self.scale
            along = x @ self.directions
            rest = np.einsum("ij,ij->i", x, x) - np.einsum("ij,ij->i", along, along)
            out[i:i + step, :-1], out[i:i + step, -1] = along, np.sqrt(np.maximum(rest, 0.0))
        return out


def _led(short: np.ndarray) -> np.ndarray:
    """The first directions of short vectors, and how long the rest of each is."""
    if short.shape[1] <= SCREEN_DIMS * 3 // 2:
        return short
    rest = short[:, SCREEN_DIMS:]
    return np.column_stack([short[:, :SCREEN_DIMS], np.sqrt(np.einsum("ij,ij->i", rest, rest))])


def _squares(A: np.ndarray, B: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the pairs (``A[a]``, ``B[b]``) by direct differences, in the precision of ``A``."""
    out = np.empty(len(a), A.dtype)
    step = max(1, _ELEMENTS // max(1, A.shape[1]))
    for i in range(0, len(a), step):
        diff = B[b[i:i + step]].astype(A.dtype, copy=False) - A[a[i:i + step]]
        out[i:i + step] = np.einsum("ij,ij->i", diff, diff)
    return out


def places(q: np.ndarray) -> np.ndarray:
    """0, 1, … within each run of equal numbers."""
    return np.arange(len(q)) - np.searchsorted(q, q)


def _nearest(k: int, t_ids: np.ndarray, q: np.ndarray, t: np.ndarray, d: np.ndarray) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each query's pairs, by distance, then id; ordered by query."""
    order = np.lexsort((t_ids[t], d, q))
    q, t, d = q[order], t[order], d[order]
    kept = places(q) < k
    return q[kept], t[kept], d[kept]


def nearest_rows(Q: np.ndarray, T: np.ndarray, t_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of ``T`` nearest to each row of ``Q``, as two matrices: row numbers and distances.

    ``k`` is at most the number of rows.  Equal distances go to the lower id.  Both may hold integers.
    """
    _, rows, distances = rows_within(Q, T, t_ids, k)
    return rows.reshape(-1, k), distances.reshape(-1, k)


def _own_outlines(Q: np.ndarray, T: np.ndarray, alike: bool) -> tuple[np.ndarray, np.ndarray, float]:
    centre = T[:: max(1, len(T) // _FIT_ROWS)].mean(axis=0, dtype=np.float64)
    directions = None if alike or T.shape[1] <= SCREEN_DIMS * 3 // 2 else _directions(T, centre)
    # Scaled to lengths that float32 can square.
    scale = max(float(x.max()) - float(x.min()) for x in (Q, T)) + float(np.abs(centre).max()) or 1.0
    return *(_short(x, centre, directions, scale) for x in (Q, T)), scale


def rows_within(
    Q: np.ndarray, T: np.ndarray, t_ids: np.ndarray, k: int, reach: np.ndarray | None = None, alike: bool = False,
    outlines: tuple[np.ndarray, np.ndarray, float] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` rows of ``T`` nearest to each row of ``Q``, as pairs: query numbers, row numbers and distances.

    With ``reach``, one distance a query, only rows within it are sure to be found, which may
    be fewer than ``k``: the less it is, the fewer pairs are compared.  ``alike`` tells that
    the rows resemble the queries, so that short projections would rule out few pairs.
    ``outlines`` are those of ``Q`` and ``T``, and their scale, where they are known.
    """
    if outlines:
        a, b, scale = outlines
    else:
        a, b, scale = _own_outlines(Q, T, alike)
    a_led, b_led = (x if alike else _led(x) for x in (a, b))
    a_sq, b_sq = (np.einsum("ij,ij->i", x, x, dtype=np.float64) for x in (a_led, b_led))
    # |a - b|² - limit as one product: (-2a, 1, |a|² - limit) · (b, |b|², 1).
    right = np.column_stack([b_led, b_sq, np.ones(len(b))]).astype(np.float32)
    longest = b_sq.max()
    rounding = 4 * (b.shape[1] + 5) * 2.0**-24
    some = right[:max(8 * k, len(right) // 4 if alike else _PRODUCTS // 2 * _ROWS)] if k <= _ROWS else right
    width = max(1, len(some) // (8 * k))
    some = some[:len(some) // width * width]
    known, results = reach, []
    for start in range(0, len(Q), _QUERIES):
        own = slice(start, start + _QUERIES)
        queries, short, square = Q[own].astype(np.float64), a[own], a_sq[own]
        left = np.column_stack([-2 * a_led[own], np.ones(len(queries)), square]).astype(np.float32)

        def limits(reach: np.ndarray) -> np.ndarray:
            """What a squared distance of scaled projections may be, with the rounding of float32, for rows within reach."""
            far = (reach / scale) ** 2
            return far + rounding * (longest + square + far)

        if known is None:
            # Any k rows bound the distance of the k-th nearest; the nearest by projection, one of each stretch, bound it well.
            product = (left @ some.T).reshape(len(queries), -1, width)
            at = product.argmin(axis=2)
            lowest = np.take_along_axis(product, at[:, :, None], axis=2)[:, :, 0]
            chosen = np.argpartition(lowest, k - 1, axis=1)[:, :k]
            picked = np.take_along_axis(at, chosen, axis=1) + chosen * width
            reach = np.sqrt(_squares(queries, T, np.repeat(np.arange(len(queries)), k), picked.ravel())).reshape(-1, k).max(axis=1)
        else:
            reach = known[own].copy()

        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for group in range(0, len(T), _PRODUCTS * _ROWS):
            limit = limits(reach)
            left[:, -1] = square - limit
            found = []
            for i in range(group, min(group + _PRODUCTS * _ROWS, len(T)), _ROWS):
                part = right[i:i + _ROWS]
                q, t = np.divmod(np.flatnonzero(~(left @ part.T > 0)), len(part))
                found.append((q, t + i))
            q, t = (np.concatenate(x) for x in zip(*found))
            bound = _squares(short, b, q, t)
            # The most likely rows are compared first, as they rule out others.
            order = np.lexsort((bound, q))
            q, t, bound = q[order], t[order], bound[order]
            likely = places(q) < k
            for turn in (likely, ~likely):
                near = turn & ~(bound > limit[q])
                pairs = q[near], t[near]
                d = np.sqrt(_squares(queries, T, *pairs))
                best = _nearest(k, t_ids, *(np.concatenate(both) for both in zip(best, (*pairs, d))))
                full = places(best[0]) == k - 1
                reach[best[0][full]] = np.minimum(reach[best[0][full]], best[2][full])
                limit = limits(reach)
        results.append((best[0] + start, *best[1:]))
    return tuple(np.concatenate(parts) for parts in zip(*results))


ship_by_value(__name__)
