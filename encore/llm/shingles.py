"""Hashes of words and word shingles of whole texts, by array arithmetic on their bytes."""

from __future__ import annotations

import numpy as np

#: An odd 64-bit number, and the multipliers of the SplitMix64 finalizer.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


#: A word's hash is a polynomial of its bytes' codes; bytes of A-Z have the codes of a-z.
_BYTES = np.arange(256)
_CODE = mix(np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) * _STEP + _STEP)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_BASE = 0x9E3779B97F4A7C1B
_PIECE = 1 << 18


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_UP, _DOWN = _powers(_BASE, _PIECE), _powers(pow(_BASE, -1, 1 << 64), _PIECE)


def word_hashes(text: str | None) -> np.ndarray:
    """A hash of each word in order; white space is ASCII's, and A-Z count as a-z."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    space = np.ones(len(data) + 2, dtype=bool)
    np.take(_SPACE, data, out=space[1:-1])
    edges = np.flatnonzero(space[1:] != space[:-1])
    begin, until = edges[::2], edges[1::2]
    out, first = np.empty(len(begin), dtype=np.uint64), 0
    while first < len(begin):  # by pieces of the text, which end with a word
        low = begin[first]
        last = max(first + 1, int(np.searchsorted(until, low + _PIECE, side="right")))
        b, u = begin[first:last] - low, until[first:last] - low
        up, down = (_UP, _DOWN) if u[-1] <= _PIECE else (_powers(_BASE, u[-1]), _DOWN)
        sums = np.zeros(u[-1] + 1, dtype=np.uint64)
        np.cumsum(_CODE[data[low : low + u[-1]]] * up[: u[-1]], out=sums[1:])
        out[first:last] = (sums[u] - sums[b]) * down[b] + (u - b).astype(np.uint64)
        first = last
    return out


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of every run of `words` words; a shorter text is one shingle."""
    h = mix(word_hashes(text))
    if not len(h):
        return h
    words = min(words, len(h))
    n = len(h) - words + 1
    total = np.full(n, words, dtype=np.uint64)
    for i in range(words):
        total = total * _STEP + h[i : i + n]
        total ^= total >> np.uint64(29)
    total = np.sort(mix(total))
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
