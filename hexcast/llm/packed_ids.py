"""Patched frame-of-reference blocks for arrays of token ids.

Ids are cut into blocks of 256.  A block stores its minimum once and each id's distance from it at
the width that most distances need; the few wider ones keep their low bits there and their high bits
in an exception list.  An index of block starts lets a reader decode any block alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack(ids: np.ndarray, percentile: float = 95.0) -> bytes:
    """``ids`` (unsigned 32-bit) as bytes; ``percentile`` of a block's distances fit its width."""
    n = len(ids)
    count = -(-n // BLOCK)
    table = np.zeros(count * BLOCK, np.uint32)
    table[:n] = ids
    table[n:] = ids[-1] if n else 0
    table = table.reshape(count, BLOCK)
    lowest = table.min(axis=1) if count else np.zeros(0, np.uint32)
    distance = table - lowest[:, None]
    lengths = _bit_lengths(distance)
    at = min(BLOCK - 1, int(np.ceil(BLOCK * percentile / 100)) - 1)
    widths = np.partition(lengths, at, axis=1)[:, at] if count else np.zeros(0, np.uint8)
    rows, columns = np.nonzero(lengths > widths[:, None])
    high = distance[rows, columns] >> widths[rows]
    starts = np.zeros(count + 1, np.uint64)
    np.cumsum(widths.astype(np.uint64) * (BLOCK // 8), out=starts[1:])
    payload = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        bits = (distance[chosen][:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        packed = np.packbits(bits.astype(np.uint8).reshape(len(chosen), -1), axis=1)
        payload[starts[chosen][:, None].astype(np.int64) + np.arange(packed.shape[1])] = packed
    places = (rows * BLOCK + columns).astype("<u8")
    head = np.array([n, count, len(places)], "<u8")
    return b"".join(part.tobytes() for part in (
        head, lowest.astype("<u4"), widths, starts.astype("<u8"), places, high.astype("<u4"), payload))


def unpack(data: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    n, count, patches = np.frombuffer(data, "<u8", 3).astype(int)
    at = 24

    def take(kind: str, size: int) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(data, kind, size, at)
        at += values.nbytes
        return values

    lowest, widths, starts = take("<u4", count), take("u1", count), take("<u8", count + 1)
    places, high = take("<u8", patches), take("<u4", patches)
    payload = take("u1", len(data) - at)
    table = np.zeros((count, BLOCK), np.uint32)
    for width in np.unique(widths[widths > 0]):
        chosen = np.flatnonzero(widths == width)
        size = int(width) * (BLOCK // 8)
        packed = payload[starts[chosen][:, None].astype(np.int64) + np.arange(size)]
        bits = np.unpackbits(packed, axis=1).reshape(len(chosen), BLOCK, width)
        values = np.zeros((len(chosen), BLOCK), np.uint32)
        for bit in range(width):
            values |= bits[:, :, bit].astype(np.uint32) << np.uint32(bit)
        table[chosen] = values
    rows, columns = np.divmod(places.astype(np.int64), BLOCK)
    table[rows, columns] |= high << widths[rows]
    return (table + lowest[:, None]).reshape(-1)[:n]
