"""A bitmap of fixed size that tells which keys can't be in a table, to spare them a shuffle.

It only ever lets too much pass: the join behind it stays, so results don't depend on it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sieve(keys: DataFrame, name: str, bits: int):
    """Broadcasts 2**``bits`` bits (2 MB for 24), of which those of the keys' low bits are set."""
    place = F.col(name).bitwiseAND(F.lit((1 << bits) - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("part")).collect()
    table = np.zeros(max(1 << bits, 1 << 15) // 8, np.uint8)
    for bucket, part in parts:
        at = (bucket - 1) * len(part)
        table[at:at + len(part)] = np.frombuffer(bytes(part), np.uint8)
    return keys.sparkSession.sparkContext.broadcast(table)


def may_pass(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.astype(np.int64) & (len(table) * 8 - 1)
    return (table[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
