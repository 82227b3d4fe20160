"""Whole Arrow text columns as arrays of word hashes.

Splitting, hashing and counting work on the UTF-8 bytes of many texts at once,
so their cost is a few nanoseconds a byte and no Python object is made for a
word. A word is a run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return (``[^\\x20\\x09-\\x0D]+``); UTF-8 never uses those
bytes inside a longer character.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes, which bounds the temporary arrays.
PIECE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(fold_case: bool = False, as_space: bytes = b"") -> np.ndarray:
    """The number each byte adds to a word's hash; 0 for bytes that separate words."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[IS_SPACE] = 0
    values[list(as_space)] = 0
    return values


PLAIN = byte_values()
FOLDED = byte_values(fold_case=True)


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0, 1, ... n - 1 modulo 2 ** 64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        factors = np.full(max(n, PIECE_BYTES + 4096), base, np.uint64)
        factors[0] = 1
        known = _powers[int(base)] = np.multiply.accumulate(factors)
    return known[:n]


@dataclass
class Texts:
    """Some texts: their bytes one after another, and where each begins (one more entry for the end)."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, text number and first byte of every run of bytes whose value isn't 0."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        terms = values[self.data]
        inside = terms != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        edges = self.offsets[:-1][self.offsets[:-1] < n]
        first[edges] = inside[edges]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64), starts
        terms *= _power(_BASE, n)
        hashes = mix(np.add.reduceat(terms, starts) * _power(_BASE_INVERSE, n)[starts])
        return hashes, np.searchsorted(self.offsets, starts, side="right") - 1, starts

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum over each text of a number (or a truth value) per byte."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def pieces(column: pa.Array | pa.ChunkedArray, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, Texts]]:
    """Consecutive runs of the column's texts, each with the row it begins at; null counts as empty."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if chunk.null_count:
            chunk = pc.fill_null(chunk, "")
        wide = pa.types.is_large_string(chunk.type) or pa.types.is_large_binary(chunk.type)
        _, where, data = chunk.buffers()
        if not len(chunk):
            continue
        offsets = np.frombuffer(where, np.int64 if wide else np.int32)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        begin = 0
        while begin < len(chunk):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + piece_bytes, side="right")) - 1)
            yield row + begin, Texts(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin])
            begin = end
        row += len(chunk)


def windows(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``width`` words that lies in one text, in order of its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + n]
    inside = rows[:n] == rows[width - 1 :]
    return mix(total[inside]), rows[:n][inside]


def per_text(values: np.ndarray, rows: np.ndarray, n: int) -> list[np.ndarray]:
    """Splits values, whose text numbers rise, into one array for each of n texts."""
    return np.split(values, np.searchsorted(rows, np.arange(1, n)))


def buckets(hashes: np.ndarray, n: int) -> np.ndarray:
    """Which of n equal ranges of 64-bit hashes each hash lies in."""
    return (((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)).astype(np.int64)


def to_planes(values: np.ndarray) -> bytes:
    """Bytes of an array, the lowest bytes of all values first: the shuffle's compression then removes the high bytes that are 0."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(raw: pa.Scalar, dtype: str) -> np.ndarray:
    planes = np.frombuffer(raw.as_py(), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).reshape(-1)


def all_planes(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *(from_planes(x, dtype) for x in column)])


def give_back() -> None:
    """Returns freed memory to the system: Spark keeps Python workers, and they would hold it beside later jobs."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in the GNU C library
    if trim is not None:
        trim(0)


def giving_back(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """The same work on a group, with its memory returned after it."""

    def run(rows: pa.Table) -> pa.Table:
        try:
            return work(rows)
        finally:
            give_back()

    return run
