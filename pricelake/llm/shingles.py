"""Words and word shingles of whole texts as 64-bit hashes.

Works on a whole Arrow batch at once: every word gets a polynomial hash read
off one running sum over the batch's bytes, so no Python object is made per
word. Unless told otherwise, words are runs of bytes other than space and tab
to carriage return, after lower-casing A to Z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Byte classes: a token is a run of bytes of one class, and class 0 separates tokens.
SPACED = np.ones(256, dtype=np.uint8)
SPACED[[9, 10, 11, 12, 13, 32]] = 0
#: Letters and digits apart from punctuation.
SPLIT = SPACED.copy()
SPLIT[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2
#: Letters and digits only.
ALPHANUMERIC = np.where(SPLIT == 1, SPLIT, 0).astype(np.uint8)
_POWERS: dict[str, np.ndarray] = {}


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scatter 64-bit values over the whole range (one finaliser step)."""
    z = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, 1 << 16)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string array's bytes and the len + 1 offsets of its texts; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


class Tokens:
    """Where the tokens of a batch of texts are, and hashes of them or their beginnings."""

    def __init__(self, texts: pa.Array, classes: np.ndarray = SPACED, lower: bool = True):
        self.data, self.offsets = text_bytes(texts)
        kind = classes[self.data]
        change = np.ones(len(kind) + 1, dtype=bool)
        change[1:-1] = kind[1:] != kind[:-1]
        change[self.offsets] = True  # a token never runs on into the next text
        self.first = np.flatnonzero(change[:-1] & (kind > 0))
        self.last = np.flatnonzero(change[1:] & (kind > 0))
        self.counts = np.diff(np.searchsorted(self.first, self.offsets))
        up, self._down = _powers(len(self.data))
        values = _LOWER[self.data] if lower else self.data
        self._sums = np.r_[np.uint64(0), np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up)]

    def hashes(self, longest: int | None = None) -> np.ndarray:
        """A hash of each token, or of its first ``longest`` bytes."""
        last = self.last if longest is None else np.minimum(self.last, self.first + longest - 1)
        return mix((self._sums[last + 1] - self._sums[self.first]) * self._down[self.first])


def shingle_hashes(hashes: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``words`` words in order, and the text of each; a shorter text is one run."""
    ends = np.cumsum(counts)
    width = np.minimum(np.maximum(counts, 1), words)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes))
    full = place + width[text] <= ends[text]
    place, text = place[full], text[full]
    shingles = np.zeros(len(place), np.uint64)
    for k in range(words):
        has = k < width[text]
        step = np.where(has, hashes[np.minimum(place + k, len(hashes) - 1)], np.uint64(0))
        shingles = np.where(has, mix(shingles ^ step, k), shingles)
    return shingles, text


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and their numbers.

    A text of fewer than ``words`` words has its whole sequence as its only
    shingle; a text without words has none.
    """
    tokens = Tokens(texts)
    counts = tokens.counts
    if len(tokens.first) == 0:
        return np.zeros(0, np.uint64), counts
    shingles, text = shingle_hashes(tokens.hashes(), counts, words)
    cuts = np.searchsorted(text, np.arange(len(counts) + 1))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        shingles[a:b].sort()
    keep = np.ones(len(shingles), dtype=bool)
    keep[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[keep], np.bincount(text[keep], minlength=len(counts))
