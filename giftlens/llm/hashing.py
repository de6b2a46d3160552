"""64-bit hashes of any stretch of a token sequence, in numpy."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values from any 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# A value for each byte.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Prefix:
    """Hashes of any stretch of tokens (64-bit values), from one running sum."""

    _up = _down = np.empty(0, np.uint64)

    def __init__(self, tokens: np.ndarray):
        if Prefix._up.size <= tokens.size:
            size = max(tokens.size + 1, 1 << 16)
            Prefix._up, Prefix._down = powers(BASE, size), powers(pow(BASE, -1, 2**64), size)
        self.sums = np.zeros(tokens.size + 1, np.uint64)
        np.cumsum(tokens * Prefix._up[: tokens.size], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * Prefix._down[start])
