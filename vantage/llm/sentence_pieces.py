"""SentencePiece encoding and decoding with NumPy, many words at a time.

For byte-pair piece models: the adjacent pair that forms the best-scored piece is merged
first, the leftmost of equals.  Words of equal length advance together: a substring's hash
is looked up among the sorted hashes of all pieces, and one maximum per word and step
picks its next merge.  Characters without a piece become byte pieces.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vantage.llm.staging import schema_with
from vantage.llm.tokenizing import PieceMemory, kept_in_worker

ROWS_AT_ONCE = 500
"""Documents encoded or decoded together, which bounds a worker's memory."""
REMEMBERED = 300_000
"""Words whose ids a worker keeps, in each of two generations."""
SYMBOLS_AT_ONCE = 200_000
"""Characters merged side by side; each takes some 120 bytes while it lasts."""

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
CHUNKS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NONE = -np.inf


@dataclass
class PieceModel:
    """The pieces of a model by id, with their scores; byte pieces by byte; control pieces are empty."""

    pieces: list[str]
    scores: list[float]
    bytes_: dict[int, int]

    @staticmethod
    def load(path: str) -> PieceModel:
        """Read a model file with byte fallback and no text normalisation."""
        from sentencepiece import SentencePieceProcessor

        p = SentencePieceProcessor(model_file=path)
        ids = range(p.vocab_size())
        special = [p.is_control(i) or p.is_unknown(i) or p.is_byte(i) for i in ids]
        pieces = ["" if special[i] else p.id_to_piece(i) for i in ids]
        return PieceModel(pieces, [p.get_score(i) for i in ids], {int(p.id_to_piece(i)[3:5], 16): i for i in ids if p.is_byte(i)})


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of every row's prefixes, from the empty one on."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


class PieceCodec:
    """Encodes texts to ids and back for one model."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        named = [i for i, p in enumerate(model.pieces) if p]
        hashes = np.array([prefix_hashes(_codes([model.pieces[i]]))[0, -1] for i in named])
        order = np.argsort(hashes)
        self.keys, self.ids, self.scores = hashes[order], np.array(named)[order], np.array(model.scores)[named][order]
        self.powers = np.cumprod(np.array([1] + [int(BASE)] * max(map(len, model.pieces)), np.uint64))
        self.words = PieceMemory(lambda words: self.encode_chunks([w if w[:1] in (SPACE, "\n") else SPACE + w for w in words]), REMEMBERED)
        self.breaks = not any("\n" in p for p in model.pieces)
        back = {i: bytes([b]) for b, i in model.bytes_.items()}
        self.texts = [back.get(i, p.replace(SPACE, " ").encode()) for i, p in enumerate(model.pieces)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, little-endian unsigned 32-bit; an empty text has none."""
        return self.words.ids([self._split(t) if t else [] for t in texts])

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; U+2581 in the original comes back as a space."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")[1:]

    def _split(self, text: str) -> list[str]:
        """Chunks that no piece reaches across; a single leading space mark is left out."""
        if "  " in text or text[0] == " " or SPACE in text:
            return [c if c[1:2] in (SPACE, "\n") else c[1:] for c in CHUNKS.findall(SPACE + text.replace(" ", SPACE))]
        return (text.replace("\n", " \n") if self.breaks else text).split(" ")

    def _probe(self, hashes: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of the pieces that equal the given substrings; -inf and -1 where there is none."""
        length = np.minimum(end - start, len(self.powers) - 1)
        wanted = hashes[rows, end] - hashes[rows, start] * self.powers[length]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        known = (self.keys[at] == wanted) & (length == end - start)
        return np.where(known, self.scores[at], NONE), np.where(known, self.ids[at], -1)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk, merging all chunks of one length side by side."""
        out: list[bytes] = [b""] * len(chunks)
        by_length: dict[int, list[int]] = {}
        for i, c in enumerate(chunks):
            by_length.setdefault(len(c), []).append(i)
        for length, members in by_length.items():
            step = max(1, SYMBOLS_AT_ONCE // length)
            for at in range(0, len(members), step):
                part = members[at : at + step]
                for i, ids in zip(part, self._merge([chunks[i] for i in part])):
                    out[i] = ids
        return out

    def _merge(self, words: list[str]) -> Iterator[bytes]:
        codes = _codes(words)
        n, length = codes.shape
        hashes = prefix_hashes(codes)
        rows, cols = np.repeat(np.arange(n), length), np.tile(np.arange(length), n)
        symbol = self._probe(hashes, rows, cols, cols + 1)[1].reshape(n, length)
        end, before = np.tile(np.arange(1, length + 1), (n, 1)), np.tile(np.arange(-1, length - 1), (n, 1))
        starts = np.ones((n, length), bool)
        # pair[r, i]: score of merging the symbol that starts at i with the next one
        pair = np.full((n, length), NONE)
        pair[:, :-1] = self._probe(hashes, rows, cols, np.minimum(cols + 2, length))[0].reshape(n, length)[:, :-1]
        live = np.arange(n)
        while len(live):
            i = pair[live].argmax(1)
            more = pair[live, i] > NONE
            live, i = live[more], i[more]
            j = end[live, i]
            k = end[live, j]
            symbol[live, i] = self._probe(hashes, live, i, k)[1]
            end[live, i], starts[live, j], pair[live, j], pair[live, i] = k, False, NONE, NONE
            r = k < length
            before[live[r], k[r]] = i[r]
            pair[live[r], i[r]] = self._probe(hashes, live[r], i[r], end[live[r], k[r]])[0]
            p = before[live, i]
            r = p >= 0
            pair[live[r], p[r]] = self._probe(hashes, live[r], p[r], k[r])[0]
        flat = symbol[starts].astype("<u4").tobytes()
        ends = 4 * np.cumsum(starts.sum(1))
        fallback = (starts & (symbol < 0)).any(1)
        for r, (a, b) in enumerate(zip([0, *ends.tolist()], ends.tolist())):
            yield self._with_bytes(words[r], starts[r], symbol[r]) if fallback[r] else flat[a:b]

    def _with_bytes(self, word: str, starts: np.ndarray, symbol: np.ndarray) -> bytes:
        ids: list[int] = []
        for i in np.nonzero(starts)[0].tolist():
            ids += [int(symbol[i])] if symbol[i] >= 0 else [self.model.bytes_[b] for b in word[i].encode()]
        return np.array(ids, "<u4").tobytes()


def _codes(words: list[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)


def _codec(model: PieceModel) -> PieceCodec:
    return kept_in_worker(f"pieces_{zlib.crc32(repr(model.pieces).encode())}", lambda: PieceCodec(model))


def encode_column(docs: DataFrame, model: PieceModel, name: str = "ids") -> DataFrame:
    """``docs`` with the ids of ``text`` (null: none) in a new binary column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                ids = codec.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.record_batch([*part.columns, pa.array(ids, pa.binary())], [*part.schema.names, name])

    return docs.mapInArrow(run, schema_with(docs, **{name: "binary"}))


def decode_column(encoded: DataFrame, model: PieceModel, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its ids column (null: empty) in a new string column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                texts = [codec.decode(x or b"") for x in part[ids].to_pylist()]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, name])

    return encoded.mapInArrow(run, schema_with(encoded, **{name: "string"}))
