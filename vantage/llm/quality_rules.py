"""Quality rules: per-document text statistics judged by an isolation forest.

The forest is grown on labelled good documents: random splits of their statistics.
A document that few splits isolate looks like them; one isolated early is an anomaly.
How early is too early comes from all labelled good documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.staging import free_name, schema_with, staged

SYMBOLS = "#*$%&|<>"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclaimed")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def text_statistics(text: str) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one text; words are parted by ASCII white space."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, reach = Counter(windows), 0
        for at, window in enumerate(windows):
            if seen[window] > 1:
                repeated += at + 3 - max(at, reach)
                reach = at + 3
    return (
        len(words),
        len(text) - sum(map(text.count, " \t\n\v\f\r")),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        raw.count(b"!"),
    )


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with one long column per statistic of ``text`` (null text: all zero)."""
    schema = schema_with(docs, **dict.fromkeys(STATISTICS, "long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_statistics(t.as_py() or "") for t in batch["text"]]
            columns = [pa.array(c, pa.int64()) for c in zip(*values)] if values else [pa.array([], pa.int64())] * len(STATISTICS)
            yield pa.record_batch([*batch.columns, *columns], [f.name for f in schema])

    return docs.mapInArrow(run, schema)


def features(values: np.ndarray) -> np.ndarray:
    """Rates that do not depend on a text's length, from rows of ``STATISTICS``."""
    n_words, chars, symbols, dup_lines, repeats, lines, exclaimed = values.astype(float).T
    words = np.maximum(n_words, 1)
    return np.column_stack([chars / words, symbols / words, dup_lines / np.maximum(lines, 1), repeats / words, exclaimed / words])


@dataclass
class IsolationForest:
    """Random split trees stored as arrays, one row per tree; node 2i+1 and 2i+2 follow node i."""

    feature: np.ndarray
    cut: np.ndarray
    depth: np.ndarray
    norm: float

    @staticmethod
    def grow(x: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 7) -> IsolationForest:
        """Grow trees of random cuts, each on ``sample`` rows of ``x``."""
        rng = np.random.default_rng(seed)
        sample = min(sample, len(x))
        levels = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (levels + 1) - 1
        feature, cut, depth = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for t in range(trees):
            todo = [(0, 0, x[rng.choice(len(x), sample, replace=False)])]
            while todo:
                node, level, rows = todo.pop()
                if level == levels or len(rows) <= 1:
                    depth[t, node] = level + _mean_path(len(rows))
                    continue
                feature[t, node] = f = rng.integers(x.shape[1])
                low, high = rows[:, f].min(), rows[:, f].max()
                # The cut may lie a little above all rows: a rate beyond any seen is an anomaly at once.
                cut[t, node] = high + 0.01 - rng.uniform(0, high + 0.01 - low)
                left = rows[:, f] < cut[t, node]
                todo += [(2 * node + 1, level + 1, rows[left]), (2 * node + 2, level + 1, rows[~left])]
        return IsolationForest(feature, cut, depth, _mean_path(sample) or 1.0)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly of each row from 0 (ordinary) to 1: ``2 ** -(mean path / expected path)``."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, cut, depth in zip(self.feature, self.cut, self.depth):
            node = np.zeros(len(x), int)
            while (inner := feature[node] >= 0).any():
                node = np.where(inner, 2 * node + 1 + (x[rows, feature[node]] >= cut[node]), node)
            total += depth[node]
        return 2.0 ** (-total / len(self.depth) / self.norm)


def _mean_path(n: int) -> float:
    """Mean depth at which a random binary search tree of ``n`` rows isolates one."""
    return 0.0 if n < 2 else 1.0 if n == 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def judge(
    docs: DataFrame,
    labels: DataFrame,
    fit_rows: int = 20_000,
    good_loss: float = 0.003,
) -> DataFrame:
    """``docs`` with the statistics, ``anomaly``, ``base_failed`` and ``kept`` added.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated three-word
    windows; such documents are never kept.  Others are kept up to the anomaly that at
    most ``good_loss`` of the labelled good documents (``labels``: doc_id, quality 0/1)
    exceed.  The forest grows on about ``fit_rows`` good documents at most, picked by a hash
    of their id.  Without labelled good documents, only the base rules decide.
    A null text has no words.  Columns of ``docs`` with the same names are replaced.
    """
    added = [*STATISTICS, "anomaly", "base_failed", "kept"]
    table = staged(with_statistics(docs.drop(*added)), "statistics")
    quality = free_name(table, "_quality")
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias(quality))
    passed = ~((F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    labelled = table.where(passed).select("doc_id", *STATISTICS).join(known, "doc_id")
    good = labelled.where(F.col(quality) == 1)
    # Chosen by a hash before anything moves, so that no task sends more than its share.
    share = max(1, -(-good.count() // fit_rows))
    sample = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(share)) == 0).select("doc_id", *STATISTICS).toPandas().sort_values(["doc_id", *STATISTICS])[list(STATISTICS)]
    if len(sample) < 2:
        return table.withColumn("anomaly", F.lit(0.0)).withColumn("base_failed", ~passed).withColumn("kept", passed)
    forest = IsolationForest.grow(features(sample.to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([batch[s].to_numpy() for s in STATISTICS])
            yield batch.append_column("anomaly", pa.array(forest.score(features(values))))

    def scored(df: DataFrame) -> DataFrame:
        return df.mapInArrow(run, schema_with(df, anomaly="double"))

    limit = scored(good).select(F.percentile_approx("anomaly", 1 - good_loss, 100_000)).first()[0]
    return scored(table).withColumn("base_failed", ~passed).withColumn("kept", passed & (F.col("anomaly") <= limit))


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, all columns unchanged, whatever their names."""
    names = [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]
    return judge(docs.toDF(*names), labels).where("kept").select(*names).toDF(*docs.columns)
