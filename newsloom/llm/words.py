"""Hashing the words of a text with numpy.

A word is a run of bytes other than space and 0x09 to 0x0D; UTF-8 never uses
those within a character, so whole texts are cut as bytes.  A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PIECE = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of MurmurHash3)."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def _hash_words(data: np.ndarray) -> np.ndarray:
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    powers = np.multiply.accumulate(np.full(int(sizes.max()), _BASE))
    values = _LOWER[data[inside]]
    first = np.cumsum(sizes) - sizes
    values *= powers[np.arange(len(values)) - np.repeat(first, sizes)]
    return mix(np.add.reduceat(values, first))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word, in order; long texts are cut between words."""
    if len(text) <= _PIECE:
        return _hash_words(np.frombuffer(text, np.uint8))
    data, parts, start = np.frombuffer(text, np.uint8), [], 0
    while start < len(data):
        end = start + _PIECE
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        parts.append(_hash_words(data[start:end]))
        start = end
    return np.concatenate(parts)


def shingles(text: str | bytes | None, size: int) -> np.ndarray:
    """The distinct runs of ``size`` words as sorted 64-bit hashes.

    A shorter text with words gives its whole sequence as one; a null text or
    one without words gives none.
    """
    words = word_hashes(text.encode() if isinstance(text, str) else text or b"")
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        runs = runs * _BASE + words[i:len(words) - size + 1 + i]
    return np.unique(mix(runs))
