"""Sets of hashes as bit fields of bounded size, small enough to send to every task.

A field never misses a member. It may hold others by chance, the more the
larger the set; users only save work by it and don't rely on it for results.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 27  # 16 MB at most, whatever the number of members
_LEAST = 1 << 13  # bytes


def bit_field(hashes: DataFrame, column: str) -> np.ndarray:
    """The field of a column of 64-bit hashes, with 16 to 32 bits for each member up to the largest size."""
    place = F.shiftrightunsigned(column, 64 - _BITS) + 1  # Spark's bitmaps begin at 1
    pieces = hashes.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    out = np.zeros(1 << (_BITS - 3), np.uint8)
    for row in pieces.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint8)
        start = (row["piece"] - 1) * len(bits)
        out[start:start + len(bits)] = bits
    members = int(np.bitwise_count(out).sum())
    while len(out) > max(_LEAST, 4 * members):
        out = out[:len(out) // 2] | out[len(out) // 2:]
    return out


def in_field(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes (unsigned) may be members."""
    place = hashes >> np.uint64(64 - _BITS) & np.uint64(8 * len(field) - 1)
    return (field[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
