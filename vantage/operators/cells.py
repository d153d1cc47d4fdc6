"""Nearest neighbours by cells: each query is compared with the training rows near it only.

Training rows are assigned to the nearest of some hundred centres, and a query looks into
the cells of its nearest centres.  The approximate search visits about the square root of all
cells, the exact one goes on to all cells that could hold a nearer row.  Either way the
compared share shrinks as the table grows.  Cells of any size are searched by several tasks
of bounded memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, DoubleType, IntegerType, StructField, StructType

from vantage.operators.pca import pieces
from vantage.operators.screening import Outline
from vantage.operators.tiles import NEIGHBOR_COLUMNS, NEIGHBOR_SCHEMA, native_matrix, prepared, row_bytes, row_matrix, search_near_tile
from vantage.session import reliable_checkpoint, spread
from vantage.shipping import ship_by_value

# How many cells are searched before the others are judged.  On images, the nearest alone bounds how far the
# neighbours can be within three hundredths of what three cells would.
FIRST_CELLS = 1
# Tasks that the tiles of a search are dealt to.
MOST_TASKS = 4096


def fit_centres(rows: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``cells`` clusters of the rows (Lloyd's iteration from random rows)."""
    centres = rows[np.random.default_rng(0).choice(len(rows), cells, replace=False)]
    for _ in range(rounds):
        member = _offsets(rows, centres).argmin(axis=1)
        for c in np.unique(member):
            centres[c] = rows[member == c].mean(axis=0)
    return centres


def _offsets(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances to all centres, less the row's own squared length."""
    return np.einsum("ij,ij->i", centres, centres) - 2.0 * (rows @ centres.T)


def _packed(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values, which Spark moves in one piece instead of number by number."""
    width = rows.shape[1] * rows.itemsize
    ends = np.arange(0, len(rows) * width + 1, width, dtype=np.int32)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows))])


def _unpacked(col: pa.Array | pa.ChunkedArray, kind: np.dtype) -> pa.Array:
    """The numbers of :func:`_packed` rows as lists of equal length."""
    rows = col.combine_chunks() if isinstance(col, pa.ChunkedArray) else col
    if len(rows) == 0:
        return pa.array([], pa.list_(pa.from_numpy_dtype(kind)))
    _, ends, data = rows.buffers()
    ends = np.frombuffer(ends, np.int64 if pa.types.is_large_binary(rows.type) else np.int32)[rows.offset:rows.offset + len(rows) + 1]
    numbers = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]].view(kind)
    return pa.FixedSizeListArray.from_arrays(pa.array(numbers), len(numbers) // len(rows))


def _with_column(df: DataFrame, name: str, kind: DataType, dim: int, numbers: np.dtype, choose: Callable[[np.ndarray, pa.RecordBatch], pa.Array]) -> DataFrame:
    """Add the column that ``choose`` computes from the feature matrix of a batch, and the batch; pack the features."""
    packed = isinstance(df.schema["_x"].dataType, BinaryType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches):
            at = b.schema.get_field_index("_x")
            x = _unpacked(b.column(at), numbers) if packed else b.column(at)
            columns = [*b.columns, choose(row_matrix(x, dim), b)]
            if not packed:
                columns[at] = _packed(native_matrix(x, dim).astype(numbers, copy=False))
            yield pa.RecordBatch.from_arrays(columns, names=[*b.schema.names, name])

    fields = [StructField("_x", BinaryType()) if f.name == "_x" else f for f in df.schema.fields]
    return reliable_checkpoint(spread(df).mapInArrow(run, StructType(fields).add(name, kind)))


def _kept_as(df: DataFrame) -> np.dtype:
    """The type that features are packed in: integers as they are stored, others as float64."""
    element = df.schema["_x"].dataType.elementType.typeName()
    return np.dtype({"byte": "i1", "short": "i2", "integer": "i4", "long": "i8"}.get(element, "f8"))


def _lists(rows: pa.Table, numbers: np.dtype) -> pa.Table:
    """Rows with their packed features and outlines as lists again."""
    for name, kind in (("_x", numbers), ("_short", np.dtype("f4"))):
        if name in rows.column_names:
            rows = rows.set_column(rows.column_names.index(name), name, _unpacked(rows.column(name), kind))
    return rows


def _counts(df: DataFrame, cell: Column, cells: int) -> np.ndarray:
    """Rows per cell; one number for each cell reaches the driver."""
    out = np.zeros(cells, np.int64)
    for r in df.select(cell.alias("c")).groupBy("c").count().collect():
        out[r["c"]] = r["count"]
    return out


class CellIndex:
    """Training rows dealt to cells of similar rows, to be searched cell by cell."""

    def __init__(self, train: DataFrame, sample_rows: int, block_bytes: int, cells: Callable[[int], int], outlined: bool = False):
        """``train`` is prepared and has rows; the centres are fitted on about ``sample_rows`` of them, picked by a hash.

        ``cells`` tells how many cells a number of rows is dealt to.  ``outlined`` rows keep their
        outlines, which the search within a ``_reach`` needs.
        """
        n = train.count()
        share = math.ceil(n / sample_rows)
        sample = train.where(F.pmod(F.xxhash64("_id"), F.lit(share)) == 0).select("_x").toArrow()["_x"]
        if len(sample) == 0:  # equal ids can all miss the sample
            sample = train.select("_x").limit(1).toArrow()["_x"]
        self.rows, self.dim = n, len(sample[0])
        self.cells = min(len(sample), cells(n))
        some = row_matrix(sample, self.dim)
        self.numbers = _kept_as(train)
        self.centres = centres = fit_centres(some, self.cells)
        self.outline = outline = Outline(some) if outlined else None

        def cell(x: np.ndarray, _: pa.RecordBatch) -> pa.Array:
            away = _offsets(x, centres)
            own = away.argmin(axis=1)
            far = np.sqrt(np.maximum(np.einsum("ij,ij->i", x, x) + away[np.arange(len(x)), own], 0.0))
            short = _packed(outline.of(x)) if outline else pa.nulls(len(x), pa.binary())
            return pa.StructArray.from_arrays([pa.array(own, pa.int32()), pa.array(far), short], ["cell", "far", "short"])

        at = StructType().add("cell", IntegerType()).add("far", DoubleType()).add("short", BinaryType())
        dealt = _with_column(train, "_at", at, self.dim, self.numbers, cell)
        # Rows of each cell, and how far they reach from its centre; empty cells have nothing to search.
        self.held, self.radius, self.visits = np.zeros(self.cells, np.int64), np.full(self.cells, -np.inf), 0
        for r in dealt.groupBy("_at.cell").agg(F.count(F.lit(1)).alias("rows"), F.max("_at.far").alias("far")).collect():
            self.held[r["cell"]], self.radius[r["cell"]] = r["rows"], r["far"]
        self.train = dealt.select("*", F.col("_at.cell").alias("_cell"), F.col("_at.short").alias("_short")).drop("_at")
        # Cells near a query are screened by whole rows, which take more memory than short projections.
        self.near_rows, self.far_rows = (max(1, block_bytes // row_bytes(train, self.dim, None, whole)) for whole in (True, False))

    def nearest_cells(self, test: DataFrame, k: int, probes: int) -> DataFrame:
        """Queries with ``_cells``: the nearest ``probes`` cells, or as many as it takes to hold ``k`` rows."""
        centres, held, least = self.centres, self.held, min(k, self.rows)

        def near(x: np.ndarray, _: pa.RecordBatch) -> pa.Array:
            order = _offsets(x, centres).argsort(axis=1)
            enough = (np.cumsum(held[order], axis=1) < least).sum(axis=1) + 1
            return pa.array([o[:m] for o, m in zip(order, np.maximum(enough, probes))], pa.list_(pa.int32()))

        return _with_column(test, "_cells", ArrayType(IntegerType()), self.dim, _kept_as(test), near)

    def search(self, test: DataFrame, k: int, numbers: np.dtype) -> DataFrame:
        """The ``k`` nearest rows in each of ``_cells``, for every query; cells of any size are cut into parts.

        ``numbers`` is the type that the queries' features are packed in.
        Where queries have a ``_reach`` and a ``_short`` outline, rows farther than that are left out.
        """
        asked, dim, within = _counts(test, F.explode("_cells"), self.cells), self.dim, "_reach" in test.columns
        part_rows, train = (self.far_rows, self.train) if within else (self.near_rows, self.train.drop("_short"))
        scale, own = self.outline.scale if within else None, self.numbers
        self.visits += int(asked.sum())

        def cut(count: np.ndarray) -> np.ndarray:
            return np.maximum(1, -(-count // part_rows))

        def parts(count: np.ndarray) -> Column:
            """Into how many parts the rows of ``_cell`` are cut."""
            return F.element_at(F.lit(cut(count).tolist()), F.col("_cell") + 1)

        def part_of(count: np.ndarray) -> Column:
            return F.pmod(F.xxhash64("_id"), parts(count)).cast("int")

        def every_part(count: np.ndarray) -> Column:
            return F.explode(F.sequence(F.lit(0), (parts(count) - 1).cast("int")))

        tiles = ["_cell", "_b", "_c"]
        tr = train.withColumn("_b", part_of(self.held)).withColumn("_c", every_part(asked))
        te = test.withColumn("_cell", F.explode("_cells")).drop("_cells").withColumn("_c", part_of(asked)).withColumn("_b", every_part(self.held))
        # Tiles hold few bytes for their work: by size alone, many would be merged into one task.
        tasks = min(MOST_TASKS, int((cut(self.held) * cut(asked)).sum()))
        te, tr = (side.repartition(tasks, *tiles) for side in (te, tr))

        def tile(queries: pa.Table, block: pa.Table) -> pa.Table:
            return search_near_tile(_lists(queries, numbers), _lists(block, own), k, dim, scale)

        return te.groupBy(*tiles).cogroup(tr.groupBy(*tiles)).applyInArrow(tile, NEIGHBOR_SCHEMA)


def _best(found: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("test_id").orderBy("distance", "train_id")
    return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(*NEIGHBOR_COLUMNS)


def approximate_neighbors(
    train: DataFrame, test: DataFrame, k: int = 5, *, id_col: str = "id", label_col: str = "label",
    features_col: str = "features", sample_rows: int = 10_000, block_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """About the ``k`` nearest training rows of every test row, with exact distances.

    Columns are those of ``nearest_neighbors``.  Every query gets min(k, training rows)
    neighbours.  The centres are fitted on about ``sample_rows`` training rows, chosen by a
    hash of their ids; all rows are assigned to cells and searched.
    """
    tr, te = (prepared(df, id_col, label_col, features_col, None) for df in (train, test))
    tr = reliable_checkpoint(tr)
    if tr.isEmpty():
        return tr.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA)
    index = CellIndex(tr, sample_rows, block_bytes, lambda n: math.ceil(math.sqrt(n) / 2))
    return _best(index.search(index.nearest_cells(te, k, math.ceil(math.sqrt(index.cells))), k, _kept_as(te)), k)


def pruned_neighbors(
    train: DataFrame, test: DataFrame, k: int = 5, *, id_col: str = "id", label_col: str = "label",
    features_col: str = "features", sample_rows: int = 10_000, block_bytes: int = 64 * 1024 * 1024,
) -> tuple[DataFrame, float]:
    """Exactly the ``k`` nearest training rows of every test row, without comparing them with all.

    Returns the rows of ``nearest_neighbors``, and which share of all pairs of a query and a
    cell was skipped.  Rows that form no clusters leave little to skip.
    """
    tr, te = (reliable_checkpoint(prepared(df, id_col, label_col, features_col, None)) for df in (train, test))
    return search_near_cells(tr, te, k, sample_rows, block_bytes)


def search_near_cells(
    train: DataFrame, test: DataFrame, k: int, sample_rows: int = 10_000, block_bytes: int = 64 * 1024 * 1024,
) -> tuple[DataFrame, float]:
    """As :func:`pruned_neighbors`, for prepared tables that are cheap to read again.

    The nearest cell is searched first (more, if it holds too few rows), which bounds how far a
    query's neighbours can be.
    A row of another cell lies beyond the plane halfway between that cell's centre and the
    query's own, and within the cell's radius.  Where both leave it farther than the bound,
    the cell is skipped.
    """
    if train.isEmpty() or test.isEmpty():
        return train.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA), 0.0
    index = CellIndex(train, sample_rows, block_bytes, lambda n: math.ceil(n**0.4), outlined=True)
    centres, radius, outline = index.centres, index.radius, index.outline
    lengths = np.einsum("ij,ij->i", centres, centres)
    apart = np.sqrt(np.maximum(lengths[:, None] + _offsets(centres, centres), 0.0))
    longest = (np.sqrt(lengths) + np.maximum(radius, 0.0)).max()

    numbers = _kept_as(test)
    near = index.nearest_cells(test, k, FIRST_CELLS)
    first = reliable_checkpoint(_best(index.search(near, k, numbers), k))
    reach = first.groupBy(F.col("test_id").alias("_id")).agg(F.max("distance").alias("_reach"))

    def left(x: np.ndarray, b: pa.RecordBatch) -> pa.Array:
        square = np.einsum("ij,ij->i", x, x)
        far = np.maximum(square[:, None] + _offsets(x, centres), 0.0)
        own = far.argmin(axis=1)
        # Distances of rows far from the origin lose some digits: both bounds give way by as much.
        lost = 1e-11 * (np.sqrt(square) + longest)[:, None] ** 2
        with np.errstate(divide="ignore", invalid="ignore"):
            beyond = (far - far[np.arange(len(x)), own][:, None] - lost) / (2 * apart[own])
        least = np.fmax(np.where(apart[own] > 0, beyond, 0.0), np.sqrt(far) - np.sqrt(lost) - radius)
        open_ = least <= b["_reach"].to_numpy()[:, None] * (1 + 1e-9)
        for row, seen in enumerate(b["_cells"].to_pylist()):
            open_[row, seen] = False
        cells = pa.array([np.flatnonzero(o) for o in open_], pa.list_(pa.int32()))
        return pa.StructArray.from_arrays([cells, _packed(outline.of(x))], ["cells", "short"])

    left_over = StructType().add("cells", ArrayType(IntegerType())).add("short", BinaryType())
    more = _with_column(near.join(reach, "_id"), "_more", left_over, index.dim, numbers, left)
    rest = index.search(more.select("_id", "_label", "_x", "_reach", F.col("_more.cells").alias("_cells"), F.col("_more.short").alias("_short")), k, numbers)
    return _best(first.unionByName(rest), k), 1.0 - index.visits / (more.count() * index.cells)


ship_by_value(__name__)
