"""Hashed sets of word shingles of whole texts, computed with numpy.

Words are runs of anything but ASCII white space, with A-Z in lower case. A
text's set holds the hashes of all runs of ``size`` words; a text with fewer
words has its whole sequence as the only one, and one without words an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes hashed at once; longer texts are hashed in parts cut between words.
WINDOW = 1 << 20
RATIO = 0x9E3779B97F4A7C15 | 1
U64 = np.uint64


@lru_cache(1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of RATIO and of its inverse modulo 2^64."""
    steps = np.full((2, count), [[RATIO], [pow(RATIO, -1, 1 << 64)]], dtype=U64)
    steps[:, 0] = 1
    return tuple(np.cumprod(steps, axis=1, dtype=U64))


@lru_cache(1)
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random number per byte (equal for A-Z and a-z), and which bytes are white space."""
    values = np.random.default_rng(7).integers(0, 1 << 63, 256, dtype=np.int64).astype(U64) * U64(2) + U64(1)
    values[65:91] = values[97:123]
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    return values, space


def _mixed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> U64(shift))) * U64(factor)
    return x ^ (x >> U64(31))


def _words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word."""
    values, space = _byte_values()
    raw = np.frombuffer(data, np.uint8)
    gap = np.concatenate([[True], space[raw], [True]])
    starts, ends = np.flatnonzero(gap[:-1] & ~gap[1:]), np.flatnonzero(~gap[:-1] & gap[1:])
    up, down = _powers(WINDOW if len(raw) <= WINDOW else 1 << len(raw).bit_length())
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(values[raw] * up[:len(raw)], dtype=U64)])
    return starts, _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def _long_words(data: bytes) -> np.ndarray:
    """Word hashes of a long text, window by window."""
    found, start = [], 0
    _, space = _byte_values()
    while start < len(data):
        end = min(start + WINDOW, len(data))
        if end < len(data):
            while not (at := np.flatnonzero(space[np.frombuffer(data[start:end], np.uint8)])).size and end < len(data):
                end = min(end + WINDOW, len(data))
            end = start + int(at[-1]) + 1 if at.size else end
        found.append(_words(data[start:end])[1])
        start = end
    return np.concatenate(found) if found else np.zeros(0, U64)


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, or of the only, shorter one."""
    size = min(size, len(words)) or 1
    count = max(0, len(words) - size + 1)
    x = np.full(count, size, dtype=U64)
    for k in range(size):
        x = _mixed((x ^ words[k:k + count]) * U64(RATIO) + U64(k))
    return x


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    data = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    at = 0
    while at < len(data):
        if len(data[at]) > WINDOW:
            yield np.unique(_shingles(_long_words(data[at]), size))
            at += 1
            continue
        upto, held = at, 0
        while upto < len(data) and held + len(data[upto]) <= WINDOW:
            held += len(data[upto]) + 1
            upto += 1
        upto = max(upto, at + 1)
        starts, words = _words(b" ".join(data[at:upto]))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(d) + 1 for d in data[at:upto])]))
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(_shingles(words[a:b], size))
        at = upto
