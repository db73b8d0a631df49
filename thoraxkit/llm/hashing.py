"""64-bit hashes of many ranges of a sequence at once, with NumPy."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=16)
def random_integers(seed: int, size: int, bits: int = 64) -> np.ndarray:
    """Fixed random numbers, the same in every process."""
    return np.random.default_rng(seed).integers(0, 1 << bits, size, dtype=np.uint64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def range_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that hashes ``values[start:end]`` for each range.

    Equal ranges have equal hashes wherever they stand, in this sequence or another.
    The values should be random numbers: only then are the high bits random too.
    """
    size = max(1 << 21, 1 << len(values).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, size)[: len(values)], out=sums[1:])
    # Dividing by the power at its start makes a range independent of its place.
    inverse = _powers(_INVERSE, size)
    return lambda starts, ends: (sums[ends] - sums[starts]) * inverse[starts]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of ``values[start:end]`` for each range, with well mixed bits."""
    return mix(range_hasher(values)(starts, ends))


def minima(values: np.ndarray, count: int) -> np.ndarray:
    """The least value of ``count`` universal hash functions over a set of hashes, in one byte each.

    Two sets agree in a byte about as often as in a share of their union.
    """
    values = (values >> np.uint64(32)).astype(np.uint32)
    factors = (random_integers(3, count, 32) | np.uint64(1)).astype(np.uint32)[:, None]
    shifts = random_integers(4, count, 32).astype(np.uint32)[:, None]
    least = np.full(count, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(values), 1024):
        np.minimum(least, (values[None, at : at + 1024] * factors + shifts).min(axis=1), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
