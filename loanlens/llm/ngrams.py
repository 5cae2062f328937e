"""Hashed character n-grams of whole texts, counted and weighted with numpy.

Texts are lower-cased and everything but letters becomes a space. Texts of any
length are worked through in pieces of bounded size; n-grams that start in one
piece and end in the next are counted like all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: Characters held as numpy arrays at once.
PIECE = 1 << 20


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _pieces(texts: list[str | None], overlap: int) -> Iterator[tuple[list[int], list[str]]]:
    """Runs of texts, or parts of long ones, of about PIECE characters together,
    with the positions of the texts they come from. Parts of a text overlap."""
    at, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text or ""), PIECE):
            part = text[start:start + PIECE + overlap]
            at.append(i)
            parts.append(part)
            size += len(part)
            if size >= PIECE:
                yield at, parts
                at, parts, size = [], [], 0
    if parts:
        yield at, parts


def hashed_ngrams(texts: list[str | None], orders: tuple[int, ...],
                  buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text numbers, starts, bucket of every n-gram)`` per piece and order;
    ``starts`` are where each text's n-grams begin. N-grams without a letter,
    or reaching beyond their text, fall into the extra bucket ``buckets``."""
    gap = max(orders) - 1
    for at, parts in _pieces(texts, gap):
        lowered = [p.lower() for p in parts]
        codes = np.frombuffer(("\0" * gap).join(lowered).encode("utf-32-le", "surrogatepass") + b"\0" * 4 * gap,
                              dtype=np.uint32)
        lengths = np.fromiter(map(len, lowered), dtype=np.int64, count=len(lowered))
        starts = np.concatenate([[0], np.cumsum(lengths + gap)[:-1]])
        letter = _letters()[codes]
        symbols = np.where(letter, codes, np.uint32(32))
        ends = starts + lengths
        outside = np.zeros(len(codes) + 1, dtype=np.int8)
        outside[ends] = 1
        outside[np.minimum(ends + gap, len(codes))] -= 1
        outside = np.cumsum(outside[:-1]).astype(bool)
        for n in orders:
            count = len(codes) - gap
            mixed = np.full(count, n, dtype=np.uint32)
            useful, reaches = np.zeros(count, dtype=bool), outside[:count].copy()
            for k in range(n):
                mixed = (mixed ^ symbols[k:k + count]) * np.uint32(0x9E3779B1)
                mixed ^= mixed >> np.uint32(15)
                useful |= letter[k:k + count]
                reaches |= outside[k:k + count]
            bucket = (mixed % np.uint32(buckets)).astype(np.int64)
            bucket[~useful | reaches] = buckets
            if (long := lengths - PIECE).max() > 0:  # counted with the next part
                for i in np.flatnonzero(long > 0):
                    bucket[starts[i] + PIECE:starts[i] + lengths[i]] = buckets
            yield np.asarray(at), starts, bucket


def summed_weights(texts: list[str | None], weights: np.ndarray, orders: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the sum of each class's weights over its n-grams (the product of
    the texts' sparse n-gram counts with ``weights``, classes x buckets), and the
    number of n-grams counted."""
    classes, buckets = weights.shape
    padded = np.concatenate([weights, np.zeros((classes, 1))], axis=1)
    total, used = np.zeros((len(texts), classes)), np.zeros(len(texts), dtype=np.int64)
    for at, starts, bucket in hashed_ngrams(texts, orders, buckets):
        starts = np.minimum(starts, len(bucket) - 1)
        for c in range(classes):
            np.add.at(total[:, c], at, np.add.reduceat(padded[c][bucket], starts))
        np.add.at(used, at, np.add.reduceat((bucket < buckets).astype(np.int64), starts))
    return total, used


def letter_trigrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of all letter trigrams, one space standing for everything between
    words, and numbers of the two characters that each begins with."""
    for _, parts in _pieces(texts, 0):
        codes = np.frombuffer(f"  {'  '.join(parts).lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = np.where(_letters()[codes], codes, np.uint32(32)).astype(np.int64)
        symbols = symbols[np.concatenate([[True, True], (symbols[2:] != 32) | (symbols[1:-1] != 32)])]
        context = symbols[:-2] * 961 + symbols[1:-1]
        yield context * 31 + symbols[2:], context
