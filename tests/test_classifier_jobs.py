"""Classifier reports from CSV files, and their values against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from vantage.plans import digits


@pytest.fixture(scope="module")
def image_files(tmp_path_factory):
    """Made-up images of two well separated classes: six pixels, the first three bright or the last three."""
    folder, rng = tmp_path_factory.mktemp("images"), np.random.default_rng(3)
    for name, n in (("train", 60), ("test", 21)):
        labels = np.arange(n) % 2
        pixels = rng.integers(0, 40, (n, 6)) + 200 * (np.arange(6) // 3 == labels[:, None])
        np.savetxt(folder / f"{name}.csv", np.column_stack([labels, pixels]), "%d", ",")
        np.savetxt(folder / f"{name}_pixels.csv", pixels, "%d", ",")
        np.savetxt(folder / f"{name}_labels.csv", labels, "%d")
    return folder


def test_pca_naive_bayes_accuracy_equals_numpy(spark, image_files):
    train, test = (np.loadtxt(image_files / f"{n}.csv", delimiter=",") for n in ("train", "test"))
    frames = [spark.createDataFrame([(i, int(r[0]), r[1:].tolist()) for i, r in enumerate(t)], "image_id long, label int, features array<double>") for t in (train, test)]
    row = digits.pca_naive_bayes_accuracy(*frames).first()
    assert row.test_rows == 21
    # The components' signs are arbitrary, and clipping depends on them: use those of the library's own fit.
    from vantage.operators.pca import fit_pca

    fit = fit_pca(frames[0], 6)
    values, _ = np.linalg.eigh(np.cov(train[:, 1:].T))
    assert np.allclose(fit.eigenvalues, values[::-1])
    a, b = (np.clip(t[:, 1:] @ fit.components, 0, None) for t in (train, test))
    sums = np.array([a[train[:, 0] == c].sum(0) + 1 for c in (0, 1)])
    scores = b @ np.log(sums / sums.sum(1, keepdims=True)).T + np.log([0.5, 0.5])
    assert row.accuracy == np.mean(scores.argmax(1) == test[:, 0])
