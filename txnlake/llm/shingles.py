"""Word shingles of whole texts as 64-bit hashes, computed with numpy."""

from __future__ import annotations

import hashlib

import numpy as np

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLANKS = b" \t\n\x0b\x0c\r"

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
IS_BLANK = np.isin(np.arange(256), list(BLANKS))


class _Powers:
    """Powers of BASE and of its inverse, grown to the longest text seen."""

    up = powers(BASE, 1 << 12)
    down = powers(BASE_INVERSE, 1 << 12)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            cls.up, cls.down = powers(BASE, 2 * n), powers(BASE_INVERSE, 2 * n)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run values[start:end], the same wherever the run stands."""
    _Powers.reach(len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _Powers.up[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _Powers.down[starts])


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word, in order; A-Z count as a-z, words end at ASCII blanks."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(LOWER), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = np.concatenate([[False], ~IS_BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return run_hashes(BYTE_VALUES[data], starts, ends)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words, sorted by hash.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = mixed(runs * np.uint64(BASE) + words[k : len(words) - size + 1 + k])
    return np.unique(runs)


def set_key(shingles: np.ndarray) -> int:
    """A 64-bit key that equal sets share."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)
