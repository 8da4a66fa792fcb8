"""Hashes of many pieces of a byte string at once."""

from __future__ import annotations

import numpy as np

_POWER = 0x100000001B3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class PieceHasher:
    """Polynomial hashes modulo 2**64 from running sums; keeps the powers they need."""

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, size: int) -> None:
        step = np.full(size, _POWER, np.uint64)
        back = np.full(size, pow(_POWER, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        self._powers, self._inverse = np.cumprod(step), np.cumprod(back)

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums of a byte string, to be passed to :meth:`pieces`."""
        if len(data) >= len(self._powers):
            self._grow(2 * len(data))
        return np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * self._powers[: len(data)])])

    def pieces(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of the pieces from ``starts`` to ``ends``; equal pieces have equal hashes wherever they are."""
        return mix((sums[ends] - sums[starts]) * self._inverse[starts] + _MIX)
