"""Content-defined anchors: meeting points for equal stretches of text.

Every window of a fixed number of units (words or bytes) has one anchor, the smallest-hashed
short run of units in it.  Equal windows have equal anchors wherever they stand, so only
stretches whose anchor occurs more than once can hold a repeated window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLOCK = 1 << 20
PART = 1 << 15
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
_RANDOM = np.random.default_rng(20_011).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_PLACE = (1 << 26) - 1


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.array([1] + [base] * (n - 1), np.uint64))


_UP, _DOWN = _powers(BASE, BLOCK + 1), _powers(INVERSE, BLOCK + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that their order is as good as random."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end offsets of the words in UTF-8 bytes parted by ASCII white space."""
    edges = np.diff(np.concatenate([[True], SPACES[raw], [True]]).view(np.int8))
    return np.nonzero(edges == -1)[0], np.nonzero(edges == 1)[0]


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        stop = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        if ends[at] - low > BLOCK:  # a word longer than a block
            parts = raw[low : ends[at]]
            out[at] = hash(parts.tobytes()) & (2**64 - 1)
        else:
            part = _RANDOM[raw[low : ends[stop - 1]]]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * _UP[: len(part)], dtype=np.uint64)])
            a, b = starts[at:stop] - low, ends[at:stop] - low
            out[at:stop] = (sums[b] - sums[a]) * _DOWN[a]
        at = stop
    return mixed(out)


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of every run of ``length`` values, its bits scattered."""
    n, done, out = len(values) - length + 1, 1, values
    while 2 * done <= length:
        out = out[: len(out) - done] * _UP[done] + out[done:]
        done *= 2
    rest = length - done
    return mixed(out[:n] * _UP[rest] + out[rest:][:n] if rest else out)


def span_hashes(hashes: np.ndarray, run: int, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` units from each place in ``at``, from those of the runs that cover them."""
    out = np.zeros(len(at), np.uint64)
    for offset in [*range(0, length - run, run), length - run]:
        out = mixed(out * np.uint64(BASE) + hashes[at + offset])
    return out


def sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    done, out = 1, x
    while 2 * done <= width:
        out = np.minimum(out[: len(out) - done], out[done:])
        done *= 2
    n = len(x) - width + 1
    return np.minimum(out[:n], out[width - done :][:n])


class Anchors(NamedTuple):
    """The anchors of all windows, in text order.

    ``stretch`` is a hash of all units of an anchor's windows, which start at ``first``.
    A window reaches at least half of what the anchor leaves it to the left or to the
    right; ``left`` and ``right`` are hashes of the anchor with that much on one side, or 0
    if no window reaches so far.  Stretches with a window in common share one of them.
    ``runs`` has a hash for the run at every place.
    """

    text: np.ndarray
    hash: np.ndarray
    stretch: np.ndarray
    left: np.ndarray
    right: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    runs: np.ndarray


def find_anchors(values: np.ndarray, ends: np.ndarray, window: int, run: int) -> Anchors:
    """The anchors of all windows of ``window`` units, from runs of ``run`` units.

    ``values`` holds the units of several texts one after the other, as bytes or as 64-bit
    hashes; ``ends`` tells where each text ends.  No window crosses an end.
    """
    n, place = max(0, len(values) - window + 1), np.uint64(_PLACE)
    hashes, least = np.zeros(n + window - run, np.uint64), np.empty(n, np.uint64)
    for a in range(0, n, PART):  # parts that fit the processor's cache
        b = min(a + PART, n)
        units = values[a : b + window - 1]
        part = run_hashes(_RANDOM[units] if units.dtype == np.uint8 else units, run)
        hashes[a : a + len(part)] = part
        # Of equal runs in a window the first counts: its place breaks the tie.
        places = np.arange(a, a + len(part), dtype=np.uint64) & place
        least[a:b] = sliding_minimum((part & ~place) | places, window - run + 1)
    starts = np.append(0, ends)[:-1]
    long = ends - starts >= window
    change = np.zeros(n + 1, np.int8)
    change[starts[long]] += 1
    change[ends[long] - window + 1] -= 1
    inside = np.cumsum(change[:n], dtype=np.int8) > 0
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (least[1:] != least[:-1])
    new[starts[long]] = True
    first = np.nonzero(new)[0]
    text = np.searchsorted(starts, first, "right") - 1
    last = np.minimum(np.append(first[1:], n)[: len(first)], ends[text] - window + 1) - 1
    at = first + (((least[first] & place).astype(np.int64) - first) & _PLACE)
    number = last - first + 1
    # The windows of an anchor overlap, so the first and the last together hold all their units.
    stretch = mixed(span_hashes(hashes, run, first, window) * np.uint64(BASE) + span_hashes(hashes, run, last, window)) + number.astype(np.uint64)
    half = (window - run + 1) // 2
    left, right = np.zeros((2, len(first)), np.uint32)
    far = at - half >= first
    left[far] = span_hashes(hashes, run, at[far] - half, half + run) >> np.uint64(32) | np.uint64(1)
    far = at + run + half <= last + window
    right[far] = span_hashes(hashes, run, at[far], half + run) >> np.uint64(32) | np.uint64(1)
    return Anchors(text, hashes[at], stretch, left, right, first, number, hashes)
