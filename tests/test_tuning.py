"""Cross-validated choice of components and neighbours against NumPy, on made-up images of overlapping classes."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from vantage.plans.digits import tune_knn

DS, KS = (1, 3), (1, 4)


def images(rng, n, first_id):
    labels = rng.integers(0, 3, n)
    pixels = np.round(rng.normal(labels[:, None] * 2.0, 3.0, (n, 6)) * 10)
    return rng.permutation(np.arange(first_id, first_id + 3 * n, 3)), labels, pixels


def frame(spark, ids, labels, pixels):
    rows = [(int(i), int(l), p.tolist()) for i, l, p in zip(ids, labels, pixels)]
    return spark.createDataFrame(rows, "image_id long, label int, features array<double>").repartition(3)


def hits(train, test, d, k):
    (_, labels, pixels), (_, truth, queries) = train, test
    values, vectors = np.linalg.eigh(np.cov(pixels.T))
    axes = vectors[:, np.argsort(-values)[:d]]
    right = 0
    for q, t in zip(queries @ axes, truth):
        near = np.argsort(((pixels @ axes - q) ** 2).sum(axis=1), kind="stable")[:k]
        votes = Counter(labels[near].tolist())
        right += next(l for l in labels[near] if votes[l] == max(votes.values())) == t
    return right


def test_few_training_images_and_no_test_images(spark):
    rng = np.random.default_rng(5)
    none = frame(spark, *images(rng, 1, 0)).limit(0)
    assert tune_knn(frame(spark, *images(rng, 9, 0)), none, DS, KS).count() == 0
    rows = tune_knn(frame(spark, *images(rng, 10, 0)), none, DS, KS).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1 and all(r.test_accuracy is None for r in rows)
