"""Polynomial hashes over bytes: one pass of prefix hashes gives the hash of any stretch."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
# A random 64-bit number for each byte value.
BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64; the longest table made so far is kept."""
    if len(POWERS.get(base, ())) >= n:
        return POWERS[base]
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done:done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    POWERS[base] = out
    return out


def scramble(hashes: np.ndarray) -> np.ndarray:
    """Spread the hashes evenly over 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return hashes ^ (hashes >> np.uint64(29))


class PrefixHashes:
    """Hashes of stretches of ``data``; equal stretches have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray) -> None:
        size = 1 << max(16, len(data).bit_length())
        self.up = powers(BASE, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(pow(BASE, -1, 2**64), size)[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.up[start]
