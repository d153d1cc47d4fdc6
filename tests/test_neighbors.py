"""Nearest neighbours: hand-worked votes, brute-force agreement, strategy equivalence, approximate recall."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import LongType

from vantage.operators import cells, neighbors, screening, tiles
from vantage.operators.cells import approximate_neighbors, pruned_neighbors, search_near_cells
from vantage.operators.neighbors import knn_kernel, nearest_neighbors, neighbor_votes
from vantage.plans import digits

# Hand-made training rows: (id, features, label).
TRAIN = [(0, [1.0, 0.0], 2), (1, [2.0, 0.0], 1), (2, [3.0, 0.0], 1), (3, [4.0, 0.0], 2), (4, [3.0, 4.0], 0), (5, [6.0, 0.0], 1)]


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, "id long, features array<double>, label int")


@pytest.mark.parametrize("query,k,expected", [
    ([0.0, 0.0], 1, 2),
    ([0.0, 0.0], 3, 1),
    ([0.0, 0.0], 5, 2),   # a 2-2 vote goes to the class of the nearest member, not the lowest label
    ([0.0, 0.0], 10, 1),  # k beyond the training set uses every row
    ([1.5, 0.0], 1, 2),   # equal distances go to the lower id
])
@pytest.mark.parametrize("strategy", ["broadcast", "blocked"])
def test_hand_votes(spark, train, query, k, expected, strategy):
    test = spark.createDataFrame([(100, query, None)], "id long, features array<double>, label int")
    nb = nearest_neighbors(train, test, k, strategy=strategy, block_bytes=40)
    assert nb.count() == min(k, len(TRAIN))
    (vote,) = neighbor_votes(nb).collect()
    assert vote.prediction == expected


def _brute(Q, T, t_ids, k):
    out = []
    for q in Q:
        d = np.sqrt(((T - q) ** 2).sum(axis=1))
        order = np.lexsort((t_ids, d))[:k]
        out.append([(int(t_ids[i]), float(d[i])) for i in order])
    return out


def test_kernel_matches_brute_force_with_ties():
    rng = np.random.default_rng(7)
    T = rng.integers(0, 3, size=(300, 6)).astype(float)   # many exact ties
    Q = rng.integers(0, 3, size=(40, 6)).astype(float)
    ids = rng.permutation(10_000)[:300].astype(np.int64)
    res = knn_kernel(np.arange(40), np.zeros(40), Q, ids, np.zeros(300), T, 7)
    got = [list(zip(res["train_id"][i * 7:(i + 1) * 7].tolist(), res["distance"][i * 7:(i + 1) * 7].tolist())) for i in range(40)]
    assert got == _brute(Q, T, ids, 7)


def test_kernel_on_non_integer_features_matches_brute_force():
    rng = np.random.default_rng(3)
    T = rng.normal(size=(500, 20)) * 1e3
    Q = rng.normal(size=(30, 20)) * 1e3
    ids = np.arange(500, dtype=np.int64)
    res = knn_kernel(np.arange(30), np.zeros(30), Q, ids, np.zeros(500), T, 5)
    assert res["train_id"].reshape(30, 5).tolist() == [[i for i, _ in row] for row in _brute(Q, T, ids, 5)]


def test_strategies_agree_on_images(spark, sf001):
    train, test = digits._train(spark, sf001), digits._test(spark, sf001)
    a = digits.neighbors(train, test, 5, strategy="broadcast").select("test_id", "rank", "train_id", "distance")
    b = digits.neighbors(train, test, 5, strategy="blocked", block_bytes=200_000).select("test_id", "rank", "train_id", "distance")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_broadcast_refuses_oversized_training_set(spark, train):
    test = spark.createDataFrame([(1, [0.0, 0.0], None)], "id long, features array<double>, label int")
    with pytest.raises(ValueError, match="broadcast limit"):
        nearest_neighbors(train, test, 1, strategy="broadcast", max_broadcast_bytes=10)


def test_approximate_neighbours_keep_recall(spark, sf001):
    exact = digits.knn_neighbors(spark, sf001)
    approx = digits.approx_knn_neighbors(spark, sf001)
    fifth = {r.test_id: r.distance for r in exact.where("rank = 5").collect()}
    members = {(r.test_id, r.train_id) for r in exact.collect()}
    rows = approx.collect()
    hits = [((r.test_id, r.train_id) in members) or r.distance <= fifth[r.test_id] for r in rows]
    assert sum(hits) / len(hits) >= 0.9
    per_test = {}
    for r in rows:
        per_test.setdefault(r.test_id, []).append((r.rank, r.distance, r.train_id))
    for entries in per_test.values():
        entries.sort()
        assert [e[0] for e in entries] == [1, 2, 3, 4, 5]
        assert all(a[1] <= b[1] for a, b in zip(entries, entries[1:]))
        assert len({e[2] for e in entries}) == 5


def test_cells_of_any_size_give_every_query_its_neighbours(spark):
    # Made-up rows: half of them equal, the others apart; blocks of a few rows cut the hot cell.
    rng = np.random.default_rng(3)
    rows = [(i, [5.0, 5.0] if i % 2 else rng.normal(0, 50, 2).tolist(), i % 3) for i in range(300)]
    train = spark.createDataFrame(rows, "id long, features array<double>, label int")
    test = spark.createDataFrame([(1, [5.0, 5.0], None), (2, [400.0, 0.0], None)], train.schema)
    got = approximate_neighbors(train, test, 4, block_bytes=1000).collect()
    assert sorted(r.rank for r in got) == [1, 1, 2, 2, 3, 3, 4, 4]
    assert sorted(r.train_id for r in got if r.test_id == 1) == [1, 3, 5, 7]
    few = approximate_neighbors(train.where("id < 3"), test, 4).collect()
    assert len(few) == 6 and approximate_neighbors(train.where("id < 0"), test, 4).count() == 0


def test_float32_screen_of_integer_rows_stays_exact():
    rng = np.random.default_rng(11)
    base = rng.integers(0, 256, size=(40, 784))
    # Made-up near-duplicate images: copies of a few bases with one or two pixels nudged by 1.
    T = np.repeat(base, 10, axis=0)
    T[np.arange(len(T)), rng.integers(0, 784, len(T))] += 1
    T[np.arange(len(T)), rng.integers(0, 784, len(T))] -= 1
    T = np.clip(T, 0, 255).astype(np.int16)
    Q = np.clip(base[:15] + rng.integers(-1, 2, size=(15, 784)), 0, 255).astype(np.float64)
    ids = rng.permutation(100_000)[: len(T)].astype(np.int64)
    res = knn_kernel(np.arange(15), np.zeros(15), Q, ids, np.zeros(len(T)), T, 8,
                     Qs=Q.astype(np.float32), Ts=T.astype(np.float32), screen_tol=2e-4)
    got = [list(zip(res["train_id"][i * 8:(i + 1) * 8].tolist(), res["distance"][i * 8:(i + 1) * 8].tolist())) for i in range(15)]
    assert got == _brute(Q, T.astype(np.float64), ids, 8)


@pytest.mark.parametrize("spread", [0.3, 30.0])
def test_pruned_search_equals_the_full_one(spark, spread):
    """Made-up points around a few centres: far apart, most cells are skipped; mixed, none may be wrongly."""
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 10, (8, 5))
    points = centres[rng.integers(0, 8, 700)] + rng.normal(0, spread, (700, 5))
    points[300:320] = points[280:300]  # equal distances go to the lower id
    frames = [spark.createDataFrame([(i, float(i % 3), points[i].tolist()) for i in ids], "id long, label double, features array<double>") for ids in (range(600), range(600, 700))]
    got, skipped = pruned_neighbors(*frames, k=4, block_bytes=48 * 30)
    expected = nearest_neighbors(*frames, k=4)
    key = lambda df: sorted((r.test_id, r.rank, r.train_id, round(r.distance, 9)) for r in df.collect())
    assert key(got) == key(expected)
    assert skipped > 0.4 if spread < 1 else skipped >= 0


@pytest.mark.parametrize("width", [20, 300])
def test_most_pairs_are_ruled_out_without_losing_a_neighbour(monkeypatch, width):
    """Made-up integer rows around some centres, every third row given twice; few pairs are compared in full."""
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 200, (40, width))
    rows = (centres[rng.integers(0, 40, 6200)] + rng.integers(-9, 10, (6200, width))).astype(np.int16)
    T, Q = rows[:6000], rows[6000:]
    T[2::3] = T[::3]
    ids = rng.permutation(10**6)[:6000].astype(np.int64)
    compared, squares = [], screening._squares

    def counted(A, *rest):
        compared.append(len(rest[1]) if A.dtype == np.float64 else 0)
        return squares(A, *rest)

    monkeypatch.setattr(screening, "_squares", counted)
    found, distances = screening.nearest_rows(Q, T, ids, 6)
    assert [list(zip(ids[f].tolist(), d.tolist())) for f, d in zip(found, distances)] == _brute(Q.astype(float), T.astype(float), ids, 6)
    assert sum(compared) < 0.03 * len(Q) * len(T)


def test_rows_like_the_queries_are_told_apart_by_one_product(monkeypatch):
    """Made-up rows of one cell that differ in all directions alike: hardly a pair is compared in full but the neighbours."""
    rng = np.random.default_rng(12)
    rows = (100 + rng.normal(0, 20, (2100, 400))).astype(np.int16)
    rows[50:60] = rows[40:50]  # equal distances go to the lower id
    ids = rng.permutation(10**6)[:2000].astype(np.int64)
    as_table = lambda x, i: pa.table({"_id": i, "_label": np.zeros(len(x)), "_x": pa.FixedSizeListArray.from_arrays(x.ravel(), 400).cast(pa.list_(pa.int16()))})
    compared, squares = [], screening._squares
    monkeypatch.setattr(screening, "_squares", lambda A, B, a, b: compared.append(len(a) if A.dtype == np.float64 else 0) or squares(A, B, a, b))
    found = tiles.search_near_tile(as_table(rows[2000:], np.arange(100)), as_table(rows[:2000], ids), 5, 400)
    got = list(zip(found["train_id"].to_pylist(), found["distance"].to_pylist()))
    assert [got[i:i + 5] for i in range(0, 500, 5)] == _brute(rows[2000:].astype(float), rows[:2000].astype(float), ids, 5)
    assert sum(compared) < 0.01 * 100 * 2000


@pytest.mark.parametrize("far_off", [0.0, 1e25])
def test_rows_keep_their_outlines_from_cell_to_cell(monkeypatch, far_off):
    """Made-up rows around some centres, one perhaps too far off for float32: nothing within reach is lost, and no tile fits directions again."""
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 200, (30, 300))[rng.integers(0, 30, 2100)] + rng.normal(0, 9, (2100, 300))
    outline = screening.Outline(rows[:500])
    rows[700] += far_off
    T, Q, ids = rows[:2000], rows[2000:], rng.permutation(10**6)[:2000].astype(np.int64)
    expected = _brute(Q, T, ids, 5)
    reach = np.array([found[2][1] for found in expected])  # the third nearest is the last within reach
    as_list = lambda x: pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1])
    as_table = lambda x, i: pa.table({"_id": i, "_label": np.zeros(len(x)), "_x": as_list(x), "_short": as_list(outline.of(x))})
    compared, squares = [], screening._squares
    monkeypatch.setattr(screening, "_squares", lambda A, B, a, b: compared.append(len(a) if A.dtype == np.float64 else 0) or squares(A, B, a, b))
    monkeypatch.setattr(screening, "_directions", None)
    found = tiles.search_near_tile(as_table(Q, np.arange(100)).append_column("_reach", pa.array(reach)), as_table(T, ids), 5, 300, outline.scale).to_pylist()
    for q, nearest in enumerate(expected):
        own = [(r["train_id"], r["distance"]) for r in found if r["test_id"] == q]
        assert own[:3] == [(i, pytest.approx(d)) for i, d in nearest[:3]]
    assert far_off or sum(compared) < 0.05 * 100 * 2000


def test_features_are_packed_and_computed_with_in_bounded_pieces(spark):
    """Made-up rows: the numbers survive, and no step holds more than a thousand rows as float64."""
    df = spark.range(0, 5000, 1, 1).selectExpr("id _id", "array(cast(id as short), cast(-id as short)) _x")
    kind = cells._kept_as(df)
    count = lambda x, _: pa.array(np.full(len(x), len(x)))
    once = cells._with_column(df, "_held", LongType(), 2, kind, count)
    rows = cells._with_column(once, "_again", LongType(), 2, kind, count).toArrow()
    assert max(rows["_held"].to_pylist() + rows["_again"].to_pylist()) <= 1000
    part = rows.slice(1200, 2000)
    assert cells._unpacked(part["_x"], kind).to_pylist() == [[i, -i] for i in part["_id"].to_pylist()]


def test_cells_beyond_reach_are_skipped_where_rows_form_no_clusters(spark, monkeypatch):
    """Made-up points spread evenly over a square within five dimensions, some of them twice."""
    rng = np.random.default_rng(8)
    points = np.pad(rng.integers(0, 2000, (2600, 2)), ((0, 0), (0, 3))) + rng.integers(0, 60, (2600, 5))
    points[100:200] = points[:100]
    frames = [spark.createDataFrame([(i, i % 3, points[i].tolist()) for i in ids], "id long, label int, features array<int>") for ids in (range(2400), range(2400, 2600))]
    expected = sorted(map(tuple, nearest_neighbors(*frames, k=6, strategy="blocked").collect()))
    found, skipped = pruned_neighbors(*frames, k=6)
    assert sorted(map(tuple, found.collect())) == expected
    assert skipped > 0.84
    # Large tables are searched so without being asked to.
    monkeypatch.setattr(neighbors, "CELLS_FROM_PAIRS", 1000)
    searched = []
    monkeypatch.setattr(neighbors, "search_near_cells", lambda *a, **kw: searched.append(1) or search_near_cells(*a, **kw))
    assert sorted(map(tuple, nearest_neighbors(*frames, k=6).collect())) == expected and searched
