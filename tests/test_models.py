"""PCA, naive Bayes and logistic regression against closed forms and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from vantage.functions.arrays import clip_negative
from vantage.operators import pca
from vantage.plans import digits


def _images(path):
    t = pq.read_table(path).to_pandas()
    px = [c for c in t.columns if c.startswith("px")]
    t = t.dropna(subset=px)
    return t["image_id"].to_numpy(), t["label"].to_numpy(), t[px].to_numpy(dtype=float)


def test_pca_on_a_line(spark):
    df = spark.createDataFrame([([1.0, 1.0],), ([2.0, 2.0],), ([3.0, 3.0],)], "features array<double>")
    fit = pca.fit_pca(df, 1)
    assert fit.explained_ratio[0] == pytest.approx(1.0)
    proj = [r.features[0] for r in pca.pca_transform(fit, df).collect()]
    assert np.allclose(np.abs(proj), [2 ** 0.5, 8 ** 0.5, 18 ** 0.5])  # uncentred: no row projects to 0


def test_explained_variance_and_projection_match_numpy(spark, sf001):
    _, _, X = _images(f"{sf001}/digit_train.parquet")
    evals, evecs = np.linalg.eigh(np.cov(X, rowvar=False))
    order = np.argsort(evals)[::-1]
    evals, evecs = evals[order], evecs[:, order]
    ev = digits.pca_explained_variance(spark, sf001).orderBy("component").toPandas()
    assert np.allclose(ev["variance"], evals[:50], rtol=1e-6)
    assert np.allclose(ev["ratio"], evals[:50] / evals.sum(), rtol=1e-6)
    ids, _, Xt = _images(f"{sf001}/digit_test.parquet")
    got = digits.pca_projection(spark, sf001).toPandas().set_index("image_id").loc[ids]
    P = np.stack(got["features"].to_numpy())
    want = Xt @ evecs[:, :50]
    signs = np.sign((P * want).sum(axis=0))
    assert np.allclose(P, want * signs, atol=1e-6 * np.abs(want).max())


def test_naive_bayes_predictions_match_numpy(spark, sf001):
    _, y, X = _images(f"{sf001}/digit_train.parquet")
    ids, _, Xt = _images(f"{sf001}/digit_test.parquet")
    labels = np.unique(y)
    log_prior = np.log(np.array([(y == c).sum() + 1 for c in labels]) / (len(y) + len(labels)))
    sums = np.stack([X[y == c].sum(axis=0) for c in labels])
    log_theta = np.log((sums + 1) / (sums.sum(axis=1, keepdims=True) + X.shape[1]))
    want = dict(zip(ids.tolist(), labels[np.argmax(log_prior + Xt @ log_theta.T, axis=1)].tolist()))
    got = {r.image_id: r.prediction for r in digits.naive_bayes_predictions(spark, sf001).collect()}
    assert got == want


def test_logistic_regression_predicts_training_labels_and_learns(spark, sf001):
    pred = digits.logreg_predictions(spark, sf001).toPandas()
    _, y, _ = _images(f"{sf001}/digit_train.parquet")
    assert set(pred["prediction"]) <= set(y.tolist())
    assert (pred["label"] == pred["prediction"]).mean() > 0.7
    coef = digits.logreg_model(spark, sf001)
    assert coef.count() == len(np.unique(y)) * 784


def test_pca_knn_matches_knn_on_numpy_projection(spark, sf001):
    _, y, X = _images(f"{sf001}/digit_train.parquet")
    ids, yt, Xt = _images(f"{sf001}/digit_test.parquet")
    acc = digits.knn_sweep(spark, sf001).toPandas()
    assert len(acc) == 12 and acc["accuracy"].between(0, 1).all()
    # full-rank projection keeps distances, so d = 784 reproduces raw-pixel neighbours
    train, test = digits._train(spark, sf001), digits._test(spark, sf001)
    full = digits.pca_knn_predict(train, test, d=784)
    raw = digits.knn_predict(train, test)
    diff = full.join(raw.withColumnRenamed("prediction", "raw"), ["test_id", "label"]).where("prediction <> raw").count()
    assert diff <= 1


def test_clip_negative_zeroes_negatives_and_nan(spark):
    df = spark.createDataFrame([([1.5, -2.0, float("nan"), 0.0, -0.0],)], "v array<double>")
    (row,) = df.select(clip_negative("v").alias("c")).collect()
    assert list(row.c) == [1.5, 0.0, 0.0, 0.0, 0.0]


def test_wide_components_equal_the_full_fit(spark, monkeypatch):
    """Made-up rows with a few strong directions off the origin: both ways find the same components."""
    rng = np.random.default_rng(12)
    rows = 50 + rng.normal(size=(200, 40)) * np.concatenate([[30, 20, 12, 7], np.ones(36)]) @ np.linalg.qr(rng.normal(size=(40, 40)))[0]
    df = spark.createDataFrame([(r.tolist(),) for r in rows], "features array<double>").repartition(3)
    full = pca.fit_pca(df, 3)
    monkeypatch.setattr(pca, "MAX_FEATURES", 39)
    wide = pca.fit_pca(df, 3)
    assert wide.rows == 200 and np.allclose(wide.eigenvalues, full.eigenvalues[:3])
    assert np.allclose(wide.explained_ratio, full.explained_ratio)
    assert np.allclose(np.abs((wide.components * full.components).sum(axis=0)), 1)
