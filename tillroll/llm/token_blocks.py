"""Integers packed in blocks: patched frame of reference.

A block holds up to 256 values. Their minimum is subtracted, and the rest is
packed at the narrowest width that holds most of the block; the few values that
need more bits keep their low bits in place and their high bits in an exception
list. An index of block starts leads, so any block can be read by itself.

Layout, little-endian: ``count`` and ``blocks`` (u32), ``blocks + 1`` starts (u32)
counted from the first block, then the blocks. A block is its minimum (u32), width
(u8), number of exceptions (u8), the packed bits, the exceptions' positions (u8)
and their high bits (u32). 256 positions of which at most a tenth are exceptions
fit a byte.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: Share of a block's values that its width must hold.
WITHIN = 0.9
_HEAD = 6


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs; exact below 2 ** 53."""
    return np.frexp(values.astype(np.float64))[1]


def pack(values: np.ndarray) -> bytes:
    """Packs values below 2 ** 32; no values give an empty index."""
    n = len(values)
    blocks = -(-n // BLOCK)
    if not n:
        return np.array([0, 0, 0], "<u4").tobytes()
    # The last block is filled up with its own last value, which costs no width.
    table = np.concatenate([values, np.full(blocks * BLOCK - n, values[-1], values.dtype)]).astype(np.uint32).reshape(blocks, BLOCK)
    low = table.min(axis=1)
    table = table - low[:, None]
    width = np.sort(_widths(table), axis=1)[:, int(np.ceil(WITHIN * BLOCK)) - 1]
    over = table >> np.minimum(width, 31)[:, None].astype(np.uint32)
    over[width == 32] = 0
    exceptions = np.count_nonzero(over, axis=1)
    sizes = _HEAD + width * (BLOCK // 8) + 5 * exceptions
    starts = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(starts[-1], np.uint8)
    head = np.zeros((blocks, _HEAD), np.uint8)
    head[:, :4] = low.astype("<u4").view(np.uint8).reshape(-1, 4)
    head[:, 4], head[:, 5] = width, exceptions
    out[starts[:-1, None] + np.arange(_HEAD)] = head
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = ((table[own][:, :, None] >> np.arange(w, dtype=np.uint32)) & 1).astype(np.uint8)
        packed = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
        out[(starts[own] + _HEAD)[:, None] + np.arange(packed.shape[1])] = packed
    block, place = np.nonzero(over)
    if len(block):
        begin = starts[block] + _HEAD + width[block] * (BLOCK // 8)
        k = np.arange(len(block)) - np.searchsorted(block, block)
        out[begin + k] = place
        high = over[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
        out[(begin + exceptions[block] + 4 * k)[:, None] + np.arange(4)] = high
    return np.concatenate([[n, blocks], starts]).astype("<u4").tobytes() + out.tobytes()


def unpack(packed: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The values of blocks ``first`` to ``last`` (excluded; all by default) as unsigned 32-bit integers."""
    n, blocks = np.frombuffer(packed, "<u4", 2).astype(int)
    starts = np.frombuffer(packed, "<u4", blocks + 1, 8).astype(np.int64)
    data = np.frombuffer(packed, np.uint8, offset=8 + 4 * (blocks + 1))
    last = blocks if last is None else min(last, blocks)
    if first >= last:
        return np.zeros(0, np.uint32)
    begin = starts[first:last]
    head = data[begin[:, None] + np.arange(_HEAD)]
    low = np.ascontiguousarray(head[:, :4]).view("<u4")[:, 0]
    width, exceptions = head[:, 4].astype(np.int64), head[:, 5].astype(np.int64)
    table = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(data[(begin[own] + _HEAD)[:, None] + np.arange(w * BLOCK // 8)], axis=1, bitorder="little").reshape(len(own), BLOCK, w)
        full = np.zeros((len(own), BLOCK, 8 * (-(-w // 8) if w <= 16 else 4)), np.uint8)
        full[:, :, :w] = bits
        whole = np.packbits(full, axis=2, bitorder="little")
        table[own] = whole.view({1: "u1", 2: "<u2", 4: "<u4"}[whole.shape[2]])[:, :, 0]
    block = np.repeat(np.arange(last - first), exceptions)
    if len(block):
        k = np.arange(len(block)) - np.searchsorted(block, block)
        at = begin[block] + _HEAD + width[block] * (BLOCK // 8)
        high = np.ascontiguousarray(data[(at + exceptions[block] + 4 * k)[:, None] + np.arange(4)]).view("<u4")[:, 0]
        table[block, data[at + k]] |= high << width[block].astype(np.uint32)
    return (table + low[:, None]).reshape(-1)[: n - first * BLOCK]
