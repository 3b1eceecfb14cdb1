"""Karp-Rabin hashes of arbitrary array slices, computed from a single prefix sum."""

import numpy as np

BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer that diffuses input differences across all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX_MULTIPLIER
    return values ^ (values >> np.uint64(29))


class RollingHash:
    """Polynomial hashes modulo 2^64. Caches the powers of the base between calls."""

    def __init__(self) -> None:
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def spans(
        self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the hash of ``values[start:end]`` for each start and end."""
        prefix_sums = self._sums(values)
        return mix64(
            (prefix_sums[ends] - prefix_sums[starts]) * self._inverse_powers[starts]
        )

    def windows(self, values: np.ndarray, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length`` values."""
        prefix_sums = self._sums(values)
        count = max(len(values) - length + 1, 0)
        return mix64(
            (prefix_sums[length:] - prefix_sums[:count]) * self._inverse_powers[:count]
        )

    def _sums(self, values: np.ndarray) -> np.ndarray:
        if len(values) > len(self._powers):
            self._powers, self._inverse_powers = (
                np.full(len(values), base, np.uint64).cumprod()
                for base in (BASE, pow(BASE, -1, 2**64))
            )
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        return prefix_sums
