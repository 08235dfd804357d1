"""Word splitting and hashing of Arrow text columns, a few megabytes at a time.

Everything is NumPy over the UTF-8 bytes: no Python object is made per word.
Word separators are ASCII, so bytes of longer characters never split a word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

#: ASCII letters in lower case, all other bytes as they are
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes of words between white space: [^\x20\x09-\x0D]
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

#: Bytes of words of digits, letters and non-ASCII characters: [^\x00-\x2F\x3A-\x60\x7B-\x7F], after lower-casing
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[ord("0") : ord("9") + 1] = True
ALPHANUMERIC[ord("a") : ord("z") + 1] = True
ALPHANUMERIC[0x80:] = True


def mix64(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def random_keys(n: int, seed: int) -> np.ndarray:
    """n fixed pseudo-random odd 64-bit multipliers."""
    steps = np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix64(steps + np.uint64(seed * 0xD1342543DE82EF95 % 2**64)) | np.uint64(1)


_BYTE_KEYS = random_keys(1 << 12, 1)


def _byte_keys(n: int) -> np.ndarray:
    global _BYTE_KEYS
    if len(_BYTE_KEYS) < n:
        _BYTE_KEYS = random_keys(max(n, 2 * len(_BYTE_KEYS)), 1)
    return _BYTE_KEYS


@dataclass
class Texts:
    """Words of consecutive rows: row r of the slice holds words bounds[r]..bounds[r+1]."""

    first_row: int
    n_rows: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> np.ndarray:
        """Row of each word, counted from the slice's first."""
        return np.repeat(np.arange(self.n_rows), self.counts)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        lengths = self.ends - self.starts
        before = np.cumsum(lengths) - lengths
        inside = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
        at = inside + np.repeat(self.starts, lengths)
        terms = (self.data[at].astype(np.uint64) + np.uint64(1)) * _byte_keys(int(lengths.max()))[inside]
        return mix64(np.add.reduceat(terms, before) + lengths.astype(np.uint64))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text column; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if offsets is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def row_slices(offsets: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of rows with at most max_bytes of text; a longer text is a run of its own."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, end
        row = end


def split_words(column: pa.Array, word_bytes: np.ndarray, lower: bool, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Words of each text of the column, slice by slice."""
    data, offsets = text_buffers(column)
    for first, last in row_slices(offsets, max_bytes):
        low, high = int(offsets[first]), int(offsets[last])
        part = data[low:high]
        if lower:
            part = LOWER[part]
        cuts = offsets[first : last + 1] - low
        inside = word_bytes[part]
        edges = cuts[(cuts > 0) & (cuts < len(part))]
        before = np.zeros(len(part), bool)
        before[1:] = inside[:-1]
        before[edges] = False
        after = np.zeros(len(part), bool)
        after[:-1] = inside[1:]
        after[edges - 1] = False
        starts = np.flatnonzero(inside & ~before)
        ends = np.flatnonzero(inside & ~after) + 1
        yield Texts(first, last - first, part, starts, ends, np.searchsorted(starts, cuts))


class RangeHashes:
    """Hashes of any runs of a sequence of word hashes; equal runs have equal
    hashes wherever they lie.  Each seed gives an independent hash."""

    _powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def __init__(self, words: np.ndarray, seed: int):
        base = int(random_keys(1, 100 + seed)[0])
        known = self._powers.get(seed, (np.zeros(0, np.uint64),) * 2)
        if len(known[0]) <= len(words):
            steps = [np.full(2 * len(words) + 1, b, np.uint64) for b in (base, pow(base, -1, 2**64))]
            for s in steps:
                s[0] = 1
                np.cumprod(s, out=s)
            known = self._powers[seed] = (steps[0], steps[1])
        self.back = known[1]
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * known[0][: len(words)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hash of words[p : p + size] for every p, also across texts; the caller
    drops windows that leave their text."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k, key in enumerate(random_keys(size, seed)):
        total += words[k : k + n] * key
    return mix64(total)
