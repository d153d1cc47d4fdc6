"""Encode whole texts with a byte-pair tokenizer at corpus speed.

A text is cut before every single space or line break that stands between two visible
characters.  Byte-pair tokenizers that split text into words first never join
characters across such a point, so the ids of a text are the ids of its pieces in
order.  Pieces repeat, so each is encoded once and then looked up.
"""

from __future__ import annotations

import json
import os
import re
import sys
import types
import zlib
from array import array
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np

# A word of Latin letters and up to three punctuation marks behind it.  Tokenizers part the two, and split neither further.
# U+0130 is left out: in lower case it is more than a letter.
WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u02AF]+)([.,;:!?]{0,3})")
BYTE_SPACE = "\u0120"  # a space in the vocabularies of byte-level tokenizers
JOINED = 5000  # words encoded in one call
CUT = re.compile(r"(?<=\S) (?=\S)")
LOOSE_SPACE = re.compile(r"\s\s")


def split_pieces(text: str) -> list[str]:
    """The pieces of ``text``; those after the first have lost a leading space, but keep a line break."""
    if LOOSE_SPACE.search(text) or text[:1].isspace() or text[-1:].isspace():
        return CUT.split(text)
    return text.replace("\n", " \n").split(" ")


class PieceMemory:
    """Looks up the ids of text pieces, encoding each new one once with ``encode``.

    ``memory`` bounds the pieces remembered in each of two generations; older ones are
    encoded again when they come back.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], memory: int = 600_000) -> None:
        self.encode, self.memory = encode, memory
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, texts: Sequence[list[str]]) -> list[bytes]:
        """The joined ids of each list of pieces."""
        recent = self.recent
        missing = set().union(*texts).difference(recent)
        if missing:
            unknown = []
            for w in missing:
                if (known := self.older.get(w)) is None:
                    unknown.append(w)
                else:
                    recent[w] = known
            recent.update(zip(unknown, self.encode(unknown)))
        found = [b"".join(map(recent.__getitem__, pieces)) for pieces in texts]
        if len(recent) > self.memory:
            self.older, self.recent = recent, {}
        return found


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids without special tokens."""

    def __init__(self, tokenizer_json: str, memory: int = 600_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        # Where a word ends among the ids: at tokens with the model's word end, else before tokens with a space.
        self.word_end = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.limits = np.zeros(max(vocabulary.values()) + 1, bool)
        self.limits[[i for t, i in vocabulary.items() if (t.endswith(self.word_end) if self.word_end else t[0] == BYTE_SPACE)]] = True
        self.inner = PieceMemory(self._piece_ids, memory)
        self.tails: dict[str, bytes] = {"": b""}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        split = [split_pieces(t) for t in texts]
        heads = self._ids([p[0] for p in split])
        return [head + rest for head, rest in zip(heads, self.inner.ids([p[1:] for p in split]))]

    def _piece_ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of pieces from within texts.

        Words are encoded without the punctuation behind them, many a call, as a call costs
        more than a word; they are remembered too.
        """
        known = self.inner.recent
        words = {w: m.groups() for w in pieces if (m := WORD.fullmatch(w))}
        new = list({stem for stem, _ in words.values()}.difference(known))
        for at in range(0, len(new), JOINED):
            part = new[at : at + JOINED]
            known.update(zip(part, self._word_ids(part)))
        others = [w for w in pieces if w not in words]
        rest = dict(zip(others, self._ids([w if w[0] == "\n" else f" {w}" for w in others])))
        for tail in {tail for _, tail in words.values()}.difference(self.tails):
            self.tails[tail] = self._ids([tail])[0]
        return [known[words[w][0]] + self.tails[words[w][1]] if w in words else rest[w] for w in pieces]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters, each after a space, from one text."""
        ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        limits = np.flatnonzero(self.limits[ids])
        if len(limits) != len(words):  # the tokenizer sees other words than these
            return self._ids([f" {w}" for w in words])
        ends = (4 * (limits + 1)).tolist() if self.word_end else [*(4 * limits[1:]).tolist(), 4 * len(ids)]
        data = ids.tobytes()
        return [data[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def _ids(self, pieces: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in encoded]


def encoder_for(tokenizer_json: str) -> PieceEncoder:
    """This worker process's encoder for a tokenizer, kept between tasks."""
    return kept_in_worker(f"tokenizer_{zlib.crc32(tokenizer_json.encode())}", lambda: PieceEncoder(tokenizer_json))


def kept_in_worker(key: str, make: Callable[[], Any]) -> Any:
    """The object ``make`` gave when this worker process first asked for ``key``.

    Task code is shipped by value and starts with fresh globals each time, so such
    objects are kept in a module object of their own.
    """
    kept = sys.modules.setdefault("_vantage_encoders", types.ModuleType("_vantage_encoders")).__dict__
    if key not in kept:
        kept[key] = make()
    return kept[key]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, sent along with the tasks that use it."""
    with open(path, encoding="utf-8") as f:
        return f.read()
