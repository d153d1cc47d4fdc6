"""Principal components of an ``array<double>`` feature column, fitted on the cluster.

Fitting needs the sample covariance, that is the Gram matrix ``XᵀX``, the
column sums and the row count.  Each task computes its share of ``XᵀX`` with
NumPy matrix products (native BLAS) and emits it as one row per matrix row;
Spark sums those rows by row index with its vector ``Summarizer``, so the
driver only ever receives the final d × d matrix — the size of the model,
independent of the row count.  Input splits are first merged down to the
cluster's core count, so the partial matrices shuffled number at most the
cores, not the input files.  The eigen-decomposition
of that matrix runs on the driver, and projecting rows is one matrix product
per Arrow batch against the broadcast component matrix.

As in ``pyspark.ml``, components are eigenvectors of the covariance (divisor
n − 1) in decreasing eigenvalue order, and rows are projected *without*
subtracting the mean.  Component signs are arbitrary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from vantage.operators.errors import EmptyInput
from vantage.operators.wide_pca import leading_components
from vantage.shipping import ship_by_value

# Largest feature count whose d × d covariance is assembled on the driver (about 800 MB at the limit).
MAX_FEATURES = 10_000
# Rows converted and multiplied at once; Arrow batches hold up to ten times as many.
PIECE_ROWS = 1_000
# Groups of tasks whose Gram matrices are summed apart before the total.
GRAM_GROUPS = 16


@dataclass
class PcaFit:
    """Fitted components: ``components`` is features × d, ``eigenvalues`` holds those known, descending; they sum to
    ``variance`` over all."""

    components: np.ndarray
    eigenvalues: np.ndarray
    rows: int
    variance: float

    @property
    def explained_ratio(self) -> np.ndarray:
        return self.eigenvalues[: self.components.shape[1]] / self.variance


def _flat(col, dim: int) -> np.ndarray:
    arr = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    if len(arr) == 0:
        return np.zeros((0, dim))
    return arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(arr), dim)


def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, at most ``PIECE_ROWS`` at a time, which bounds the memory of what is computed from them."""
    for b in batches:
        for start in range(0, b.num_rows, PIECE_ROWS):
            yield b.slice(start, PIECE_ROWS)


@dataclass
class Moments:
    """What the covariance of some rows is computed from; rows can be taken out again by subtraction."""

    gram: np.ndarray
    sums: np.ndarray
    rows: int

    def __sub__(self, other: Moments) -> Moments:
        return Moments(self.gram - other.gram, self.sums - other.sums, self.rows - other.rows)

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.gram + other.gram, self.sums + other.sums, self.rows + other.rows)

    def covariance(self) -> np.ndarray:
        """The sample covariance (divisor n − 1)."""
        if self.rows < 2:
            raise EmptyInput("at least two rows are needed for a covariance")
        cov = (self.gram - np.outer(self.sums, self.sums) / self.rows) / (self.rows - 1)
        return (cov + cov.T) / 2


def _gram_partials(dim: int, folds: int):
    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Moments] = {}
        for b in pieces(batches):
            x, fold = _flat(b.column(0), dim), b.column(1).to_numpy()
            for f in range(folds):
                part = x if folds == 1 else x[fold == f]
                if len(part):
                    new = Moments(part.T @ part, part.sum(axis=0), len(part))
                    held[f] = held[f] + new if f in held else new
        offsets = pa.array(np.arange(0, dim * dim + 1, dim, dtype=np.int32))
        for f, m in held.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(dim, f, dtype=np.int32)),
                    pa.array(np.arange(dim, dtype=np.int32)),
                    pa.ListArray.from_arrays(offsets, pa.array(m.gram.ravel())),
                    pa.array(m.sums),
                    pa.array(np.full(dim, m.rows, dtype=np.int64)),
                ],
                names=["f", "i", "g", "s", "n"],
            )
    return partials


def moments(df: DataFrame, features_col: str = "features", fold: Column | None = None, folds: int = 1) -> list[Moments]:
    """The moments of the feature arrays in each of ``folds`` parts (``fold`` is 0, 1, …), from one pass over the rows."""
    feats = df.select(F.col(features_col).alias("x"), (F.lit(0) if fold is None else fold).cast("int").alias("fold"))
    first = feats.select(F.size("x")).first()
    if first is None:
        raise EmptyInput("no rows to fit components on")
    dim = int(first[0])
    if dim > MAX_FEATURES:
        raise ValueError(f"{dim} features exceed the covariance limit of {MAX_FEATURES}")
    # One partial Gram matrix (dim × dim) a fold leaves each task.  They are summed in two stages, so
    # that no task adds up one matrix row of every input split.
    parts = feats.mapInArrow(_gram_partials(dim, folds), "f int, i int, g array<double>, s double, n long")
    summed = parts.withColumn("task_group", F.spark_partition_id() % GRAM_GROUPS)
    for keys in (["f", "i", "task_group"], ["f", "i"]):
        summed = summed.groupBy(*keys).agg(
            vector_to_array(Summarizer.sum(array_to_vector("g"))).alias("g"), F.sum("s").alias("s"), F.sum("n").alias("n")
        )
    out = [Moments(np.zeros((dim, dim)), np.zeros(dim), 0) for _ in range(folds)]
    for r in summed.collect():
        m = out[r["f"]]
        m.gram[r["i"]], m.sums[r["i"]], m.rows = r["g"], r["s"], int(r["n"])
    return out


def components(m: Moments, d: int) -> PcaFit:
    """The ``d`` leading principal components of the rows with these moments."""
    cov = m.covariance()
    if not 0 < d <= cov.shape[0]:
        raise ValueError(f"d must be between 1 and {cov.shape[0]}")
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    return PcaFit(components=np.ascontiguousarray(vectors[:, order[:d]]), eigenvalues=values, rows=m.rows, variance=float(values.sum()))


def fit_pca(train: DataFrame, d: int, features_col: str = "features") -> PcaFit:
    """The ``d`` leading principal components of the training features.

    Above ``MAX_FEATURES`` features they are found by repeated passes, without the whole covariance.
    """
    first = train.select(F.size(features_col)).first()
    if first and first[0] > MAX_FEATURES:
        vectors, values, variance, rows = leading_components(train, d, features_col)
        return PcaFit(vectors, values, rows, variance)
    return components(moments(train, features_col)[0], d)


def pca_transform(fit: PcaFit, df: DataFrame, features_col: str = "features", out_col: str = "features") -> DataFrame:
    """Project each row's features onto the components (no centring); other columns pass through."""
    shared = df.sparkSession.sparkContext.broadcast(fit.components)
    dim, d = fit.components.shape
    keep = [f for f in df.schema.fields if f.name not in (features_col, out_col)]
    out_schema = StructType(keep + [StructField(out_col, ArrayType(DoubleType(), False), True)])
    names = [f.name for f in keep]
    src = df.select(*names, F.col(features_col).alias("__x"))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        for b in pieces(batches):
            p = _flat(b.column(b.num_columns - 1), dim) @ w
            offsets = pa.array(np.arange(0, p.size + 1, d, dtype=np.int32))
            cols = [b.column(i) for i in range(b.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(cols + [pa.ListArray.from_arrays(offsets, pa.array(p.ravel()))], names=names + [out_col])

    return src.mapInArrow(project, out_schema)


def explained_variance(fit: PcaFit, spark) -> DataFrame:
    """Per component: eigenvalue (``variance``) and share of the total variance (``ratio``)."""
    d = fit.components.shape[1]
    rows = [(i + 1, float(v), float(v) / fit.variance) for i, v in enumerate(fit.eigenvalues[:d])]
    return spark.createDataFrame(rows, "component int, variance double, ratio double")


ship_by_value(__name__)
