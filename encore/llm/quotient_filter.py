"""Counting quotient filters: exact counts of whole numbers in little space.

A number of `bits` bits is scrambled by a permutation that can be undone, so its high bits,
the quotient, spread evenly even where the numbers don't. Everything with one quotient is
stored together, sorted, as the low bits alone. Nothing is hashed away: quotient and
remainder give the number back. Two filters merge like sorted lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FACTORS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9)  # odd, so multiplication can be undone


def _mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def scramble(x: np.ndarray, bits: int) -> np.ndarray:
    """A permutation of the numbers below 2 ** bits; each step can be undone."""
    half = np.uint64((bits + 1) // 2)
    for factor in _FACTORS:
        x = (x * np.uint64(factor)) & _mask(bits)
        x = x ^ (x >> half)  # undoes itself, as the shift is at least half the width
    return x


def unscramble(x: np.ndarray, bits: int) -> np.ndarray:
    half = np.uint64((bits + 1) // 2)
    for factor in reversed(_FACTORS):
        x = x ^ (x >> half)
        x = (x * np.uint64(pow(factor, -1, 1 << 64))) & _mask(bits)
    return x


def _remainder_type(bits: int, quotient_bits: int) -> str:
    return "<u4" if bits - quotient_bits <= 32 else "<u8"


def build(numbers: np.ndarray, bits: int, quotient_bits: int) -> Iterator[tuple[int, bytes, bytes]]:
    """The filter of `numbers`: quotient, sorted remainders and their counts for each run."""
    if not len(numbers):
        return
    distinct, counts = np.unique(scramble(numbers, bits), return_counts=True)
    low = np.uint64(bits - quotient_bits)
    quotients = (distinct >> low).astype(np.int64)
    remainders = (distinct & _mask(int(low))).astype(_remainder_type(bits, quotient_bits))
    begins = np.flatnonzero(np.concatenate(([True], quotients[1:] != quotients[:-1])))
    for a, b in zip(begins, [*begins[1:], len(distinct)]):
        yield int(quotients[a]), remainders[a:b].tobytes(), counts[a:b].astype("<u4").tobytes()


def merge(
    quotient: int, remainders: list[bytes], counts: list[bytes], bits: int, quotient_bits: int, least: int
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers counted at least `least` times in all runs of one quotient together, and their counts."""
    rest = np.frombuffer(b"".join(remainders), dtype=_remainder_type(bits, quotient_bits))
    n = np.frombuffer(b"".join(counts), dtype="<u4").astype(np.int64)
    order = np.argsort(rest, kind="stable")  # runs are sorted already, so this merges them
    rest = rest[order]
    begins = np.flatnonzero(np.concatenate(([True], rest[1:] != rest[:-1])))
    sums = np.add.reduceat(n[order], begins)
    kept = sums >= least
    scrambled = rest[begins][kept].astype(np.uint64) | np.uint64(quotient << (bits - quotient_bits))
    return unscramble(scrambled, bits), sums[kept]
