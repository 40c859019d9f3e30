"""Elias-Fano coding of sorted numbers, searched in place.

n numbers below u take about 2 + log2(u / n) bits each: the low bits are
stored as they are, the high bits as a unary run of counts.  The arrays may be
memory-mapped; a search touches only the parts it needs.
"""

from __future__ import annotations

import tempfile
from dataclasses import dataclass

import numpy as np

#: Low bits must fit a 64-bit read at any bit offset.
MAX_LOW_BITS = 56


def mapped(data: bytes) -> np.ndarray:
    """Bytes as a memory-mapped file, which disappears with the array."""
    if not data:
        return np.zeros(0, np.uint8)
    with tempfile.TemporaryFile() as file:
        file.write(data)
        file.flush()
        return np.memmap(file, np.uint8, "r")


@dataclass(frozen=True)
class Sorted:
    """A non-decreasing sequence of non-negative numbers below 2 ** 63."""

    n: int
    low_bits: int
    low: np.ndarray
    #: Numbers with smaller high bits, per value of the high bits.
    before: np.ndarray

    @staticmethod
    def encode(values: np.ndarray, bound: int) -> tuple[int, bytes, bytes]:
        """Number of low bits, packed low bits and unary high bits of sorted ``values`` below ``bound``."""
        n = len(values)
        width = min(MAX_LOW_BITS, max(0, (bound // max(n, 1)).bit_length() - 1))
        low = []
        for start in range(0, n, 1 << 19):
            part = values[start : start + (1 << 19)].astype("<u8").view(np.uint8).reshape(-1, 8)
            low.append(np.packbits(np.unpackbits(part, axis=1, bitorder="little")[:, :width], bitorder="little"))
        high = (values >> width).astype(np.int64)
        unary = np.zeros(n + (bound >> width) + 1, np.uint8)
        unary[high + np.arange(n)] = 1
        return width, b"".join(p.tobytes() for p in low) + bytes(8), np.packbits(unary).tobytes()

    @staticmethod
    def load(n: int, low_bits: int, low: np.ndarray, high: np.ndarray) -> Sorted:
        """Open an encoded sequence; ``low`` and ``high`` are byte arrays."""
        ends = np.flatnonzero(np.unpackbits(high) == 0)
        counts = np.append(0, ends - np.arange(len(ends)))
        return Sorted(int(n), int(low_bits), low, np.minimum(counts, n))

    def _low(self, at: np.ndarray) -> np.ndarray:
        """Low bits of the numbers at the given places."""
        bit = at * self.low_bits
        windows = np.lib.stride_tricks.as_strided(self.low[:8].view("<u8"), (len(self.low) - 7,), (1,))
        read = windows[bit >> 3] >> (bit & 7).astype(np.uint64)
        return (read & np.uint64((1 << self.low_bits) - 1)).astype(np.int64)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of the first number at or above each target, and whether it equals the target."""
        high = targets >> self.low_bits
        wanted = targets & ((1 << self.low_bits) - 1)
        top = len(self.before) - 2
        at = self.before[np.minimum(high, top)].copy()
        end = self.before[np.minimum(high, top) + 1]
        stop = end.copy()
        active = np.flatnonzero(at < stop)
        while len(active):
            middle = (at[active] + stop[active]) >> 1
            below = self._low(middle) < wanted[active]
            at[active[below]] = middle[below] + 1
            stop[active[~below]] = middle[~below]
            active = active[at[active] < stop[active]]
        equal = at < end
        equal[equal] = self._low(at[equal]) == wanted[equal]
        return at, equal
