"""Sorted integers in little more than the fewest possible bits (Elias-Fano).

The low bits of each value lie side by side; the high bits are a bit vector with
one bit for each value and each step.  All queries work on arrays of positions
or values, straight from memory-mapped files."""

from __future__ import annotations

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
#: Place of the k-th set bit of each byte
_PLACES = np.array([[*np.flatnonzero(b), *[0] * 8][:8] for b in _BITS], np.int64)


class EliasFano:
    """n sorted values; `arrays` holds all its data, for storing."""

    def __init__(self, n: int, low_bits: int, arrays: list[np.ndarray]):
        self.n, self.low_bits = n, low_bits
        self.low, self.high, self.ones = arrays  # ones: set bits before each 64-bit word
        self.arrays = arrays
        # Unaligned 64-bit reads at any byte.
        self.low_words = np.ndarray(len(self.low) - 7, "<u8", self.low, strides=(1,))
        self.high_bytes = self.high.view(np.uint8).reshape(-1, 8)
        self.zeros = None

    @classmethod
    def build(cls, values: np.ndarray, largest: int) -> EliasFano:
        """From sorted unsigned values up to `largest` (below 2**63)."""
        n = len(values)
        low_bits = min(max((largest // max(n, 1)).bit_length() - 1, 0), 56)
        values = values.astype(np.uint64)
        low = np.zeros((n * low_bits + 7) // 8 + 8, np.uint8)
        for at in range(0, n, 1 << 16):  # whole bytes, as 2**16 is a multiple of 8
            part = values[at : at + (1 << 16), None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)
            packed = np.packbits(part.astype(np.uint8).ravel(), bitorder="little")
            low[at * low_bits // 8 : at * low_bits // 8 + len(packed)] = packed
        steps = (values >> np.uint64(low_bits)).astype(np.int64)
        size = ((largest >> low_bits) + n + 2 + 63) // 64 * 64
        bits = np.zeros(size, np.uint8)
        bits[steps + np.arange(n)] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        counts = bits.reshape(-1, 64).sum(axis=1, dtype=np.int64)
        return cls(n, low_bits, [low, high, np.concatenate([[0], np.cumsum(counts)])])

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        return (self.low_words[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def _select(self, k: np.ndarray, zero: bool) -> np.ndarray:
        """Position of the k-th one or zero of the high bits."""
        before = self.ones
        if zero:
            if self.zeros is None:
                self.zeros = np.arange(len(self.ones)) * 64 - self.ones
            before = self.zeros
        word = np.searchsorted(before, k, "right") - 1
        data = self.high_bytes[word]
        data = ~data if zero else data
        ends = np.cumsum(np.bitwise_count(data), axis=1, dtype=np.uint8)
        k = k - before[word]
        byte = (ends <= k[:, None]).sum(axis=1)
        row = np.arange(len(k))
        k = k - np.where(byte > 0, ends[row, byte - 1], 0).astype(np.int64)
        return word * 64 + byte * 8 + _PLACES[data[row, byte], k]

    def get(self, at: np.ndarray) -> np.ndarray:
        """The values at these places."""
        return (self._select(at, False) - at).astype(np.uint64) << np.uint64(self.low_bits) | self._low(at)

    def get_pairs(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at these places and at the next ones."""
        place = self._select(at, False)
        # The next set bit is mostly in the same 64-bit word.
        rest = self.high[place >> 6] >> (place & 63).astype(np.uint64) >> np.uint64(1)
        after = place + 1 + np.bitwise_count((rest & (~rest + np.uint64(1))) - np.uint64(1))
        far = np.flatnonzero(rest == 0)
        after[far] = self._select(at[far] + 1, False)
        first, second = ((p - k).astype(np.uint64) << np.uint64(self.low_bits) | self._low(k) for p, k in ((place, at), (after, at + 1)))
        return first, second

    def find(self, values: np.ndarray) -> np.ndarray:
        """Place of each value, or -1."""
        if not self.n or not len(values):
            return np.full(len(values), -1)
        step = (values >> np.uint64(self.low_bits)).astype(np.int64)
        low = values & np.uint64((1 << self.low_bits) - 1)
        after = self._select(step, True) - step
        first = np.where(step > 0, self._select(np.maximum(step - 1, 0), True) - step + 1, 0)
        return search(lambda at: self._low(at), low, first, after)


def search(read, wanted: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Place of each wanted value in its own sorted range [first, stop), or -1.

    `read` gives the values at an array of places."""
    first, high = first.copy(), stop.copy()
    going = np.flatnonzero(first < high)
    while len(going):
        middle = (first[going] + high[going]) >> 1
        less = read(middle) < wanted[going]
        first[going[less]] = middle[less] + 1
        high[going[~less]] = middle[~less]
        going = going[first[going] < high[going]]
    found = np.full(len(wanted), -1)
    inside = np.flatnonzero(first < stop)
    same = read(first[inside]) == wanted[inside]
    found[inside[same]] = first[inside[same]]
    return found
