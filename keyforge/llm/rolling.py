"""64-bit rolling hashes of byte ranges, computed in numpy for a whole buffer at once."""

from __future__ import annotations

import numpy as np

_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
STEP = np.uint64(0xD6E8FEB86659FD93)


# Powers computed so far, by base.
_known_powers: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n``, modulo 2**64."""
    known = _known_powers.get(base)
    if known is None or len(known) <= n:
        known = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n + (n >> 2), base, np.uint64))])
        _known_powers[base] = known
    return known[: n + 1]


class RollingHash:
    """Hashes of any byte ranges of one buffer, in constant time each."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[raw] * _powers(BASE, len(raw))[:-1], out=self.sums[1:])
        self.shift = _powers(pow(BASE, -1, 1 << 64), len(raw))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        codes = (self.sums[ends] - self.sums[starts]) * self.shift[starts]
        return (codes ^ (codes >> np.uint64(29))) * STEP


def repeated(codes: np.ndarray) -> np.ndarray:
    """Which elements occur more than once."""
    ordered = np.sort(codes)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(codes), bool)
    return twice[np.minimum(np.searchsorted(twice, codes), len(twice) - 1)] == codes
