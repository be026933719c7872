"""Array helpers for work on many short spans of a long text at once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

#: An odd multiplier for polynomial hashes modulo 2**64, and its inverse.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
LONG = 64


@lru_cache(2)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of an integer array; equal spans have equal hashes.

    Polynomials modulo 2**64 are equal for some patterns of 1,024 numbers and
    more, whatever the base. Spans of more than LONG numbers, which are few,
    are therefore hashed one by one.
    """
    size = 1 << max(20, int(len(codes)).bit_length())
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _powers(BASE, size)[: len(codes)], out=sums[1:])
    found = mixed((sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts] + (ends - starts).astype(np.uint64))
    for i in np.flatnonzero(ends - starts > LONG).tolist():
        found[i] = int.from_bytes(hashlib.blake2b(codes[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return found


def numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the number of its value, and for each number the first place it stands at."""
    numbers, values = pd.factorize(keys)
    first = np.empty(len(values), np.int64)
    first[numbers[::-1]] = np.arange(len(keys))[::-1]
    return numbers, first


def spans(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``first[i] .. first[i] + lengths[i] - 1``, one span after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(first - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def in_chunks(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Consecutive rows of about ``most`` in total size; a larger row is alone."""
    at, total = 0, 0
    for i, size in enumerate(sizes):
        if i > at and total + size > most:
            yield slice(at, i)
            at, total = i, 0
        total += size
    if at < len(sizes):
        yield slice(at, len(sizes))
