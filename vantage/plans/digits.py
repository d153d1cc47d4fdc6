"""Labelled-image queries over a folder of Parquet tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame.  Training
rows come from ``digit_train`` and test rows from ``digit_test`` (or, for the
split delivery, from ``digit_pixels`` and ``digit_labels``); rows with a missing
pixel are set aside before any model sees them.

Shared building blocks are the functions without a leading ``tables_dir``:
they take DataFrames and parameters, so the same pipeline runs on any pair of
training and test sets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vantage.functions.arrays import clip_negative
from vantage.operators import metrics, models, pca
from vantage.operators.cells import approximate_neighbors, pruned_neighbors
from vantage.operators.errors import EmptyInput
from vantage.operators.neighbors import nearest_neighbors, neighbor_votes, vote_accuracy
from vantage.operators.ranking import rank_within
from vantage.operators.tuning import cross_validate
from vantage.session import read_table, reliable_checkpoint
from vantage.sources import digits as src

KNN_K = 5
PCA_D = 50
LOGREG_PCA_D = 128
SWEEP_DS = (10, 50, 100)
SWEEP_KS = (1, 3, 5, 10)


# --------------------------------------------------------------------------------------
# DuckDB statements of the exact queries, over views named after the tables
# --------------------------------------------------------------------------------------

# The pixel columns px000 … px783 of the image tables, in index order.
_PIXELS = ", ".join(f"px{i:03d}" for i in range(784))


def _images_cte(table: str, name: str) -> str:
    return f"""{name}_all AS (SELECT image_id, label, [{_PIXELS}]::DOUBLE[] AS f FROM {table}),
{name} AS MATERIALIZED (SELECT * FROM {name}_all WHERE list_count(f) = 784)"""


_KNN_CTE = f"""WITH {_images_cte('digit_train', 'tr')}, {_images_cte('digit_test', 'te')},
pairs AS (
  SELECT te.image_id AS test_id, te.label AS test_label, tr.image_id AS train_id, tr.label,
         list_distance(te.f, tr.f) AS distance
  FROM te CROSS JOIN tr
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY distance, train_id) AS rank FROM pairs),
nb AS (SELECT * FROM ranked WHERE rank <= 5),
votes AS (
  SELECT test_id, any_value(test_label) AS test_label, label, count(*) AS c, min(rank) AS best
  FROM nb GROUP BY test_id, label
),
scored AS (
  SELECT *, max(c) OVER (PARTITION BY test_id) AS top,
         row_number() OVER (PARTITION BY test_id ORDER BY c DESC, best) AS pick
  FROM votes
),
pred AS (SELECT test_id, test_label AS label, label AS prediction FROM scored WHERE pick = 1),
cm AS (SELECT label, prediction, count(*) AS n FROM pred GROUP BY 1, 2),
classes AS (SELECT label AS c FROM pred UNION SELECT prediction FROM pred),
counts AS (
  SELECT c AS label,
         sum(n) FILTER (WHERE label = c AND prediction = c) AS tp,
         sum(n) FILTER (WHERE prediction = c AND label <> c) AS fp,
         sum(n) FILTER (WHERE label = c AND prediction <> c) AS fn,
         sum(n) FILTER (WHERE label <> c AND prediction <> c) AS tn,
         sum(n) FILTER (WHERE label = c) AS support, sum(n) AS total
  FROM classes CROSS JOIN cm GROUP BY c
),
per_class AS (
  SELECT label, coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn,
         coalesce(support, 0) AS support, total,
         CASE WHEN coalesce(tp, 0) + coalesce(fp, 0) > 0 THEN coalesce(tp, 0) / (coalesce(tp, 0) + coalesce(fp, 0)) ELSE 0.0 END AS p,
         CASE WHEN coalesce(tp, 0) + coalesce(fn, 0) > 0 THEN coalesce(tp, 0) / (coalesce(tp, 0) + coalesce(fn, 0)) ELSE 0.0 END AS r
  FROM counts
)"""

KNN_NEIGHBORS_SQL = _KNN_CTE + """
SELECT test_id, CAST(rank AS INTEGER) AS rank, train_id, label, distance FROM nb"""

KNN_PREDICTIONS_SQL = _KNN_CTE + " SELECT test_id, label, prediction FROM pred"

KNN_TIED_VOTES_SQL = _KNN_CTE + """
SELECT test_id, list_sort(list(label) FILTER (WHERE c = top)) AS tied_labels,
       any_value(label) FILTER (WHERE pick = 1) AS prediction
FROM scored GROUP BY test_id HAVING count(*) FILTER (WHERE c = top) >= 2"""

KNN_CORRECT_PREDICTIONS_SQL = _KNN_CTE + " SELECT test_id, label FROM pred WHERE label = prediction"

KNN_CONFUSION_MATRIX_SQL = _KNN_CTE + " SELECT label, prediction, CAST(n AS BIGINT) AS n FROM cm"

KNN_CONFUSION_COUNTS_SQL = _KNN_CTE + """
SELECT label, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn
FROM per_class"""

KNN_CLASS_METRICS_SQL = _KNN_CTE + """
SELECT label, p AS precision, r AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM per_class"""

KNN_WEIGHTED_METRICS_SQL = _KNN_CTE + """
SELECT sum(tp) / any_value(total) AS accuracy,
       sum(p * support) / any_value(total) AS precision,
       sum(r * support) / any_value(total) AS recall,
       sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END * support) / any_value(total) AS f1,
       sum(CASE WHEN p + r > 0 THEN 1.25 * p * r / (0.25 * p + r) ELSE 0.0 END * support) / any_value(total) AS f05,
       sum(CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END * support) / any_value(total) AS fpr
FROM per_class"""

KNN_K_SWEEP_SQL = f"""WITH {_images_cte('digit_train', 'tr')}, {_images_cte('digit_test', 'te')},
pairs AS (
  SELECT te.image_id AS test_id, te.label AS test_label, tr.image_id AS train_id, tr.label,
         list_distance(te.f, tr.f) AS distance
  FROM te CROSS JOIN tr
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY test_id ORDER BY distance, train_id) AS rank FROM pairs),
ks AS (SELECT unnest([1, 3, 5, 10]) AS k),
votes AS (
  SELECT k, test_id, any_value(test_label) AS test_label, label, count(*) AS c, min(rank) AS best
  FROM ranked JOIN ks ON rank <= k GROUP BY k, test_id, label
),
picked AS (
  SELECT *, row_number() OVER (PARTITION BY k, test_id ORDER BY c DESC, best) AS pick FROM votes
)
SELECT CAST(k AS INTEGER) AS k, avg(CASE WHEN label = test_label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM picked WHERE pick = 1 GROUP BY k"""

IMAGE_CLASSES_SQL = "SELECT label, CAST(count(*) AS BIGINT) AS images FROM digit_train GROUP BY label"

LABELED_IMAGES_SQL = f"WITH {_images_cte('digit_train', 'tr')} SELECT image_id, CAST(label AS DOUBLE) AS label, f AS features FROM tr"

IMAGE_REJECTS_SQL = f"""WITH {_images_cte('digit_train', 'tr')}, {_images_cte('digit_test', 'te')},
bad AS (
  SELECT 'digit_train' AS source, image_id, f FROM tr_all WHERE list_count(f) < 784
  UNION ALL SELECT 'digit_test', image_id, f FROM te_all WHERE list_count(f) < 784
)
SELECT source, image_id,
       CAST(list_position(list_transform(f, lambda x: x IS NULL), true) - 1 AS INTEGER) AS first_null,
       CAST(784 - list_count(f) AS INTEGER) AS nulls
FROM bad"""

DUPLICATE_IMAGES_SQL = f"""WITH {_images_cte('digit_train', 'tr')}
SELECT min(image_id) AS first_id, list_sort(list(image_id)) AS image_ids,
       list_sort(list_distinct(list(label))) AS labels, count(DISTINCT label) > 1 AS conflicting
FROM tr GROUP BY f HAVING count(*) >= 2"""

NAIVE_BAYES_MODEL_SQL = f"""WITH {_images_cte('digit_train', 'tr')},
px AS (SELECT label, unnest(range(784)) AS pixel, unnest(f) AS v FROM tr),
s AS (SELECT label, pixel, sum(v) AS s_cj FROM px GROUP BY 1, 2),
c AS (SELECT label, count(*) AS n_c FROM tr GROUP BY 1),
sc AS (SELECT label, sum(s_cj) AS s_c FROM s GROUP BY 1)
SELECT s.label, CAST(s.pixel AS INTEGER) AS pixel,
       ln((c.n_c + 1.0) / ((SELECT count(*) FROM tr) + (SELECT count(*) FROM c))) AS log_prior,
       ln((s.s_cj + 1.0) / (sc.s_c + 784)) AS log_theta
FROM s JOIN c USING (label) JOIN sc USING (label)"""


def _train(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.image_features(read_table(spark, tables_dir, "digit_train"))


def _test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.image_features(read_table(spark, tables_dir, "digit_test"))


# --------------------------------------------------------------------------------------
# Building blocks on DataFrames of (image_id, label, features)
# --------------------------------------------------------------------------------------

def neighbors(train: DataFrame, test: DataFrame, k: int = KNN_K, **kwargs) -> DataFrame:
    """k nearest training images per test image: ``test_id, rank, train_id, label, distance, test_label``."""
    return nearest_neighbors(train, test, k, train_id="image_id", test_id="image_id", **kwargs)


def knn_votes(train: DataFrame, test: DataFrame, k: int = KNN_K, **kwargs) -> DataFrame:
    """Majority votes: ``test_id, label, prediction, tied_labels`` with int labels."""
    votes = neighbor_votes(neighbors(train, test, k, **kwargs))
    return votes.select(
        "test_id", F.col("test_label").cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"),
        F.col("tied_labels").cast("array<int>").alias("tied_labels"),
    )


def knn_predict(train: DataFrame, test: DataFrame, k: int = KNN_K, **kwargs) -> DataFrame:
    """``test_id, label, prediction`` by majority vote of the k nearest training images."""
    return knn_votes(train, test, k, **kwargs).select("test_id", "label", "prediction")


def pca_pair(train: DataFrame, test: DataFrame, d: int) -> tuple[DataFrame, DataFrame]:
    """Fit d components on the training set only and project both sets (uncentred)."""
    try:
        fit = pca.fit_pca(train, d)
    except EmptyInput:
        return train.limit(0), test.limit(0)  # no complete training rows: nothing to project
    return pca.pca_transform(fit, train), pca.pca_transform(fit, test)


def pca_knn_predict(train: DataFrame, test: DataFrame, d: int = PCA_D, k: int = KNN_K) -> DataFrame:
    """KNN predictions in the space of the d leading principal components."""
    ptrain, ptest = pca_pair(train, test, d)
    return knn_predict(ptrain, ptest, k, dims=(d, None))


def naive_bayes_predict(train: DataFrame, test: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """``image_id, label, prediction`` from multinomial naive Bayes fitted on ``train``."""
    try:
        fitted = models.fit_naive_bayes(train, smoothing)
    except EmptyInput:
        return _no_predictions(test)
    return fitted.predict(test).select("image_id", "label", F.col("prediction").cast("int").alias("prediction"))


def logreg_predict(train: DataFrame, test: DataFrame, max_iter: int = 100) -> DataFrame:
    """``image_id, label, prediction`` from unregularised multinomial logistic regression without intercept."""
    try:
        fitted = models.fit_logistic_regression(train, max_iter=max_iter)
    except EmptyInput:
        return _no_predictions(test)
    return fitted.predict(test).select("image_id", "label", F.col("prediction").cast("int").alias("prediction"))


def _no_predictions(test: DataFrame) -> DataFrame:
    """The prediction shape with no rows, for when no model can be fitted."""
    return test.limit(0).select("image_id", "label", F.lit(None).cast("int").alias("prediction"))


def report_metrics(pred: DataFrame) -> DataFrame:
    """Per class ``label, tp, fp, fn, precision, recall, f1``."""
    return metrics.class_metrics(pred).select("label", "tp", "fp", "fn", "precision", "recall", "f1")


def knn_sweep_accuracy(train: DataFrame, test: DataFrame, ds=SWEEP_DS, ks=SWEEP_KS) -> DataFrame:
    """Accuracy per (d, k): PCA fitted once at the largest d and sliced, one search per d at the largest k."""
    top_d, top_k = max(ds), max(ks)
    ptrain, ptest = pca_pair(train, test, top_d)
    ptrain, ptest = reliable_checkpoint(ptrain), reliable_checkpoint(ptest)
    found = [
        neighbors(*(p.withColumn("features", F.slice("features", 1, d)) for p in (ptrain, ptest)), top_k, dims=(d, None)).withColumn("d", F.lit(d))
        for d in ds
    ]
    counts = vote_accuracy(reduce(DataFrame.unionByName, found), ks, ["d"])
    return counts.select("d", "k", (F.col("hits") / F.col("queries")).alias("accuracy"))


def tune_knn(train: DataFrame, test: DataFrame, ds=SWEEP_DS, ks=SWEEP_KS, folds: int = 5) -> DataFrame:
    """Choose (d, k) by cross-validation on the training images, then measure the choice once on the test images.

    The i-th training image by id is held out in fold ``i mod folds``.  Returns ``d, k,
    cv_accuracy, chosen, test_accuracy``; the most accurate pair is chosen, ties going to the
    lower d, then the lower k, and only its row has a test accuracy.  With fewer than two
    images a fold, or none to test on, there are no rows or no test accuracy.
    """
    ordered = rank_within(train.withColumn("_all", F.lit(0)), "_all", [F.asc("image_id")], "_i")
    images = reliable_checkpoint(ordered.select((F.col("_i") - 1).cast("long").alias("id"), ((F.col("_i") - 1) % folds).alias("fold"), F.col("label").cast("double").alias("label"), "features"))
    spark = train.sparkSession
    schema = "d int, k int, cv_accuracy double, chosen boolean, test_accuracy double"
    if images.limit(2 * folds).count() < 2 * folds:
        return spark.createDataFrame([], schema)
    parts = pca.moments(images, fold=F.col("fold"), folds=folds)
    # One row per setting reaches the driver, which has to pick one.
    tried = {(r.d, r.k): r.hits / r.queries for r in cross_validate(images, parts, ds, ks).collect()}
    d, k = min(tried, key=lambda pair: (-tried[pair], pair))
    fit = pca.components(sum(parts[1:], parts[0]), d)
    votes = neighbor_votes(nearest_neighbors(pca.pca_transform(fit, images), pca.pca_transform(fit, test), k, test_id="image_id", dims=(d, None)))
    measured = votes.agg(F.avg((F.col("test_label") == F.col("prediction")).cast("double"))).first()[0]
    return spark.createDataFrame([(*pair, a, pair == (d, k), measured if pair == (d, k) else None) for pair, a in sorted(tried.items())], schema)


# --------------------------------------------------------------------------------------
# Image tables
# --------------------------------------------------------------------------------------

def labeled_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete training images as ``image_id, label (double), features``."""
    return src.labeled_images(read_table(spark, tables_dir, "digit_train"))


def image_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and test images with missing pixels, with the first gap and the gap count."""
    return src.image_rejects(read_table(spark, tables_dir, "digit_train"), "digit_train").unionByName(
        src.image_rejects(read_table(spark, tables_dir, "digit_test"), "digit_test")
    )


def _split_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pixels = src.read_with_position(spark, f"{tables_dir.rstrip('/')}/digit_pixels.parquet")
    labels = src.read_with_position(spark, f"{tables_dir.rstrip('/')}/digit_labels.parquet")
    return src.pair_by_position(pixels, labels)


def split_image_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixels and labels delivered apart, paired by stored position within each batch."""
    return _split_pairs(spark, tables_dir)


def duplicate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical complete training images and whether their labels disagree."""
    return src.duplicate_images(_train(spark, tables_dir))


def image_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training images per label, incomplete rows included."""
    return metrics.class_sizes(read_table(spark, tables_dir, "digit_train").select("label"))


# --------------------------------------------------------------------------------------
# Nearest neighbours on raw pixels
# --------------------------------------------------------------------------------------

def _pixels(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Complete images with pixels in their stored integer type, for the neighbour search."""
    return src.image_features(read_table(spark, tables_dir, table), as_double=False)


def _pixel_count(spark: SparkSession, tables_dir: str) -> int:
    return len(src.pixel_columns(read_table(spark, tables_dir, "digit_train")))


def _raw_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return knn_votes(
        _pixels(spark, tables_dir, "digit_train"), _pixels(spark, tables_dir, "digit_test"),
        dims=(_pixel_count(spark, tables_dir), None),
    )


def _raw_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_votes(spark, tables_dir).select("test_id", "label", "prediction")


def knn_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest training images of every test image on raw pixels."""
    nb = neighbors(
        _pixels(spark, tables_dir, "digit_train"), _pixels(spark, tables_dir, "digit_test"),
        dims=(_pixel_count(spark, tables_dir), None),
    )
    return nb.select("test_id", "rank", "train_id", F.col("label").cast("int").alias("label"), "distance")


def knn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority vote of the 5 nearest training images, ties to the nearest tied label."""
    return _raw_predictions(spark, tables_dir)


def knn_tied_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test images whose 5-neighbour vote tied, with the tied labels and the winner."""
    votes = _raw_votes(spark, tables_dir)
    return votes.where(F.size("tied_labels") > 1).select("test_id", "tied_labels", "prediction")


def knn_correct_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test images the 5-neighbour classifier labels correctly."""
    return metrics.correct_predictions(_raw_predictions(spark, tables_dir), "test_id")


def knn_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test images per (label, prediction) for the 5-neighbour classifier."""
    return metrics.confusion_matrix(_raw_predictions(spark, tables_dir))


def knn_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-versus-rest tp, fp, tn, fn per class for the 5-neighbour classifier."""
    return metrics.confusion_counts(_raw_predictions(spark, tables_dir))


def knn_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per class for the 5-neighbour classifier."""
    return metrics.class_metrics(_raw_predictions(spark, tables_dir)).select("label", "precision", "recall", "f1")


def knn_weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and support-weighted precision, recall, F1, F0.5 and false-positive rate."""
    return metrics.weighted_metrics(_raw_predictions(spark, tables_dir))


def approx_knn_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 5 nearest training images, searched among the images of similar cells only."""
    nb = approximate_neighbors(_pixels(spark, tables_dir, "digit_train"), _pixels(spark, tables_dir, "digit_test"), KNN_K, id_col="image_id")
    return nb.select("test_id", "rank", "train_id", F.col("label").cast("int").alias("label"), "distance")


def pruned_knn_neighbors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of :func:`knn_neighbors`, skipping groups of training images that cannot hold a neighbour."""
    nb, _ = pruned_neighbors(_pixels(spark, tables_dir, "digit_train"), _pixels(spark, tables_dir, "digit_test"), KNN_K, id_col="image_id")
    return nb.select("test_id", "rank", "train_id", F.col("label").cast("int").alias("label"), "distance")


def split_knn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-neighbour predictions for the test batches of the split delivery, trained on its training batches."""
    pairs = _split_pairs(spark, tables_dir)
    return split_knn_predict(pairs)


def split_knn_predict(pairs: DataFrame, k: int = KNN_K, d: int | None = None) -> DataFrame:
    """KNN over paired split rows: ``train-…`` batches train, ``test-…`` batches are scored.

    (batch, position) is mapped to one order-preserving long id per side, so
    equal distances still go to the lower (batch, position).
    """
    ranked = _complete_split_images(pairs)
    train = ranked.where(F.col("batch").startswith("train-")).select("image_id", "label", "features")
    test = ranked.where(F.col("batch").startswith("test-"))
    if d is not None:
        train, test = pca_pair(train, test, d)
    pred = knn_predict(train, test.select("image_id", "label", "features"), k)
    return pred.join(test.select(F.col("image_id").alias("test_id"), "batch", "position"), "test_id").select(
        "batch", "position", "label", "prediction"
    )


def _complete_split_images(pairs: DataFrame) -> DataFrame:
    """Paired split rows without a missing pixel, and an ``image_id`` in order of batch and position."""
    complete = pairs.where(F.size(F.array_compact("features")) == F.size("features"))
    # The paired rows feed the training side, the test side and later joins: write them once.
    return reliable_checkpoint(_ordered_ids(complete).withColumnRenamed("_oid", "image_id").select("image_id", "label", "features", "batch", "position"))


def _ordered_ids(pairs: DataFrame) -> DataFrame:
    """Add ``_oid``: a long that orders rows by (batch, position), from per-batch offsets."""
    sizes = pairs.groupBy("batch").agg(F.max("position").alias("_last"))
    w = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    # One row per batch: the window orders the batch list, not the images.
    offsets = sizes.select("batch", F.coalesce(F.sum(F.col("_last") + 1).over(w), F.lit(0)).alias("_off"))
    # One row per batch; adaptive execution broadcasts it while it is small and shuffles beyond that.
    return pairs.join(offsets, "batch").withColumn("_oid", (F.col("_off") + F.col("position")).cast("long"))


# --------------------------------------------------------------------------------------
# PCA
# --------------------------------------------------------------------------------------

def pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eigenvalue and share of total variance of the 50 leading components of the training images."""
    try:
        fit = pca.fit_pca(_train(spark, tables_dir), PCA_D)
    except EmptyInput:
        return spark.createDataFrame([], "component int, variance double, ratio double")
    return pca.explained_variance(fit, spark)


def pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test images projected (uncentred) onto the 50 leading training components."""
    train, test = _train(spark, tables_dir), _test(spark, tables_dir)
    return pca_pair(train, test, PCA_D)[1].select("image_id", "label", "features")


def pca_knn_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-neighbour predictions after projecting both sets onto 50 components."""
    return pca_knn_predict(_train(spark, tables_dir), _test(spark, tables_dir))


def knn_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PCA + KNN test accuracy for d in {10, 50, 100} and k in {1, 3, 5, 10}."""
    return knn_sweep_accuracy(_train(spark, tables_dir), _test(spark, tables_dir))


def knn_sweep_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`knn_sweep`, on the split delivery paired by stored position."""
    rows = _complete_split_images(_split_pairs(spark, tables_dir))
    return knn_sweep_accuracy(*(rows.where(F.col("batch").startswith(f"{side}-")) for side in ("train", "test")))


def knn_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-pixel KNN test accuracy for k in {1, 3, 5, 10}, from one search at the largest k."""
    nb = reliable_checkpoint(neighbors(
        _pixels(spark, tables_dir, "digit_train"), _pixels(spark, tables_dir, "digit_test"), max(SWEEP_KS),
        dims=(_pixel_count(spark, tables_dir), None),
    ))
    parts = [
        neighbor_votes(nb, max_rank=k).select(
            F.lit(k).alias("k"), (F.col("test_label") == F.col("prediction")).cast("double").alias("hit")
        )
        for k in SWEEP_KS
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("k").agg(F.avg("hit").alias("accuracy"))


# --------------------------------------------------------------------------------------
# Naive Bayes and logistic regression
# --------------------------------------------------------------------------------------

def naive_bayes_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1.0) on raw training pixels, as (label, pixel) rows."""
    return models.naive_bayes_parameters(_train(spark, tables_dir))


def naive_bayes_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes predictions for the complete test images."""
    return naive_bayes_predict(_train(spark, tables_dir), _test(spark, tables_dir))


def naive_bayes_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1 of naive Bayes, with overall accuracy on every row."""
    pred = naive_bayes_predict(_train(spark, tables_dir), _test(spark, tables_dir))
    per_class = metrics.class_metrics(pred)
    w = Window.partitionBy()  # spans the per-class table: one row per class
    acc = F.sum("tp").over(w) / (F.sum(F.col("tp") + F.col("fn")).over(w))
    return per_class.select("label", "precision", "recall", "f1", acc.cast("double").alias("accuracy"))


def logreg_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of multinomial logistic regression (no intercept, no penalty, 100 iterations)."""
    try:
        fitted = models.fit_logistic_regression(_train(spark, tables_dir))
    except EmptyInput:
        return spark.createDataFrame([], "label int, pixel int, coefficient double")
    return models.logistic_coefficients(fitted, spark).withColumnRenamed("feature", "pixel")


def logreg_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-regression predictions on raw pixels."""
    return logreg_predict(_train(spark, tables_dir), _test(spark, tables_dir))


def pca_logreg_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-regression predictions on 128 principal components."""
    ptrain, ptest = pca_pair(_train(spark, tables_dir), _test(spark, tables_dir), LOGREG_PCA_D)
    return logreg_predict(ptrain, ptest)


def model_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``model, image_id, label, prediction`` of KNN, logistic regression and naive Bayes on the same raw-pixel split."""
    train, test = (reliable_checkpoint(_pixels(spark, tables_dir, t)) for t in ("digit_train", "digit_test"))
    wide = [df.withColumn("features", F.col("features").cast("array<double>")) for df in (train, test)]
    runs = {
        "knn": knn_predict(train, test).withColumnRenamed("test_id", "image_id"),
        "logistic_regression": logreg_predict(*wide),
        "naive_bayes": naive_bayes_predict(*wide),
    }
    return reduce(DataFrame.unionByName, [p.withColumn("model", F.lit(name)) for name, p in runs.items()])


def compare_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of KNN, logistic regression and naive Bayes on the same raw-pixel split."""
    return model_predictions(spark, tables_dir).groupBy("model").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def classifier_accuracy_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of the three classifiers, the difference of their accuracies and how far chance may move it."""
    return metrics.accuracy_gaps(model_predictions(spark, tables_dir))


# --------------------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------------------

def pca_knn_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class tp, fp, fn, precision, recall and F1 of PCA(50) + 5-neighbour classification."""
    return report_metrics(pca_knn_predict(_train(spark, tables_dir), _test(spark, tables_dir)))


def pca_knn_split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As :func:`pca_knn_report`, on the split delivery paired by stored position."""
    return report_metrics(split_knn_predict(_split_pairs(spark, tables_dir), KNN_K, d=PCA_D))


def pca_logreg_accuracy(train: DataFrame, test: DataFrame, d: int = LOGREG_PCA_D) -> DataFrame:
    """Test accuracy of logistic regression on the ``d`` leading components."""
    return metrics.accuracy(logreg_predict(*pca_pair(train, test, d)))


def logreg_precision(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per training class: precision of logistic regression, with overall accuracy."""
    pred = logreg_predict(train, test)
    classes = train.select("label").distinct()
    per_pred = pred.groupBy(F.col("prediction").alias("label")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("label") == F.col("prediction")).alias("_hit")
    )
    # per_pred has one row per predicted class, so the window below spans a table of class size.
    w = Window.partitionBy()
    return classes.join(per_pred, "label", "full_outer").select(
        "label",
        F.when(F.col("_n") > 0, F.col("_hit") / F.col("_n")).otherwise(F.lit(0.0)).alias("precision"),
        (F.sum("_hit").over(w) / F.sum("_n").over(w)).alias("accuracy"),
    ).join(classes, "label", "left_semi").orderBy("label")


def naive_bayes_report(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per-class metrics of naive Bayes on raw pixels."""
    return report_metrics(naive_bayes_predict(train, test))


def pca_naive_bayes_accuracy(train: DataFrame, test: DataFrame) -> DataFrame:
    """Accuracy of naive Bayes on full-rank PCA projections with negative values clipped to zero."""
    first = train.select(F.size("features")).first()
    projected = pca_pair(train, test, first[0] if first else 1)
    pred = naive_bayes_predict(*(p.withColumn("features", clip_negative("features")) for p in projected))
    return pred.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("test_rows"),
    )


def pca_logreg_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of logistic regression on 128 principal components."""
    return pca_logreg_accuracy(_train(spark, tables_dir), _test(spark, tables_dir))


def logreg_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training class: precision of raw-pixel logistic regression, with overall accuracy."""
    return logreg_precision(_train(spark, tables_dir), _test(spark, tables_dir))


def pca_naive_bayes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of naive Bayes on full-rank PCA projections with negative values clipped to zero."""
    return pca_naive_bayes_accuracy(_train(spark, tables_dir), _test(spark, tables_dir))
