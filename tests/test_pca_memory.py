"""Components are fitted and applied in pieces of bounded size, whatever the Arrow batches hold."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from vantage.operators import pca


def test_large_batches_are_cut_without_losing_rows():
    sizes = (0, 1, pca.PIECE_ROWS, 2 * pca.PIECE_ROWS + 7)
    batches = [pa.record_batch({"x": pa.array([[float(i), n] for i in range(n)], pa.list_(pa.float64()))}) for n in sizes]
    cut = list(pca.pieces(iter(batches)))
    assert max(b.num_rows for b in cut) == pca.PIECE_ROWS
    rows = np.concatenate([pca._flat(b["x"], 2) for b in cut])
    assert rows.tolist() == [[i, n] for n in sizes for i in range(n)]


def test_what_tasks_run_needs_no_library_on_the_executor(tmp_path):
    function = cloudpickle.dumps(pca._gram_partials(3, 1))
    load = "import pickle, sys; pickle.load(sys.stdin.buffer)"
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", load], input=function, cwd=tmp_path, env=env, capture_output=True)
    assert done.returncode == 0, done.stderr.decode()[-500:]
