"""Packing token ids into fixed-length training sequences with little padding.

Texts longer than a sequence give full sequences and a rest.  The rests of a bounded pool are dealt
to windows by multiway differencing (Karmarkar and Karp): every rest starts as a partial partition
of its own, and the two most uneven ones merge with their imbalances opposed until one is left.
The windows end up nearly equal; where one exceeds the capacity, the pool gets one window more.  Once that
would leave much padding, overfull windows are cut at their capacity and the excess fills the others.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .encoding import encoder
from .words import batches_of, text_rows

#: Rests are pooled until they fill this many windows; a pool is packed at once.
POOL_WINDOWS = 96
#: One window in so many may be added to a pool before rests are cut.
SPARE = 32
_SCHEMA = pa.schema([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Deals item numbers to ``windows`` groups of nearly equal total size."""
    heap = []
    for item, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, item, sums, [[item], *([] for _ in range(windows - 1))]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, order, sums, groups = heapq.heappop(heap)
        _, _, others, more = heapq.heappop(heap)
        sums = sums + others[::-1]
        groups = [a + b for a, b in zip(groups, reversed(more), strict=True)]
        by_size = np.argsort(-sums, kind="stable")
        sums = sums[by_size]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), order, sums, [groups[i] for i in by_size]))
    return heap[0][3] if heap else []


def pack_pool(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of item numbers, none above ``capacity``; an item that was cut is in several groups."""
    return [[item for item, _, _ in group] for group in pack_pieces(sizes, capacity)]


def pack_pieces(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Groups of pieces (item number, start, end) that hold every item whole, none above ``capacity``."""
    windows = max(1, -(-sum(sizes) // capacity))
    most = windows + max(1, windows // SPARE)
    while True:
        groups = balance(sizes, windows)
        rooms = [capacity - sum(sizes[item] for item in group) for group in groups]
        if min(rooms, default=0) >= 0 or windows == most:
            break
        windows += 1
    packed = [[(item, 0, sizes[item]) for item in group] for group in groups]
    excess = []
    for number, group in enumerate(packed):
        while rooms[number] < 0:
            item, start, end = group.pop(max(range(len(group)), key=lambda i: group[i][2]))
            cut = max(start, end + rooms[number])
            excess.append((item, cut, end))
            rooms[number] += end - cut
            if cut > start:
                group.append((item, start, cut))
    # The windows hold all items together, so there is always room left for the next piece or a part of it.
    excess.sort(key=lambda piece: piece[1] - piece[2])
    for item, start, end in excess:
        while start < end:
            number = max(range(len(rooms)), key=rooms.__getitem__)
            cut = min(end, start + rooms[number])
            packed[number].append((item, start, cut))
            rooms[number] -= cut - start
            start = cut
    return [group for group in packed if group]


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """One row per piece of a document: doc_id, start (its document's ids before it), length,
    ids_crc32 (unsigned, of little-endian unsigned 32-bit ids), doc_tokens (with the end id),
    sequence_id and offset (the piece's place in its sequence, without gaps from 0).

    Every id lies in exactly one piece.  A null text is empty and gives the end id alone; repeated
    ids are packed row by row.  Each task packs what it reads, so nothing is shuffled.
    """
    def pack(batches):
        encode = encoder(tokenizer).encode
        end = int(end_id).to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 33
        pool: list[tuple] = []
        pooled = 0

        def rows(groups: list[list[tuple]]) -> dict:
            nonlocal sequence
            out: dict[str, list] = {field.name: [] for field in _SCHEMA}
            for group in groups:
                offset = 0
                for doc, start, part, total in group:
                    for name, value in zip(out, (doc, start, len(part) // 4, zlib.crc32(part), total, sequence, offset), strict=True):
                        out[name].append(value)
                    offset += len(part) // 4
                sequence += 1
            return out

        def packed() -> dict:
            groups = pack_pieces([len(part) // 4 for _, _, part, _ in pool], capacity)
            return rows([[(pool[i][0], pool[i][1] + start, pool[i][2][4 * start:4 * end], pool[i][3])
                          for i, start, end in group] for group in groups])

        for batch in batches:
            full = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), text_rows(batch), strict=True):
                ids = memoryview(encode(text.decode("utf-8")) + end)
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    part = ids[4 * start:4 * (start + capacity)]
                    if len(part) == 4 * capacity:
                        full.append([(doc, start, part, total)])
                        continue
                    # A copy, so that the pool doesn't hold the ids of whole texts.
                    pool.append((doc, start, bytes(part), total))
                    pooled += len(part) // 4
                    if pooled >= POOL_WINDOWS * capacity:
                        yield from batches_of(_SCHEMA, [packed()])
                        pool, pooled = [], 0
            yield from batches_of(_SCHEMA, [rows(full)])
        if pool:
            yield from batches_of(_SCHEMA, [packed()])

    return docs.select("doc_id", "text").mapInArrow(
        pack, ", ".join(f"{field.name} long" for field in _SCHEMA))
