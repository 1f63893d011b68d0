"""A bitmap of fixed size over 64-bit keys, built by Spark and tested inside tasks.

It tells which keys may belong to a set: never wrong about a member, now and then about
another key. Its size doesn't grow with the set, so it can be sent to every task. Callers
use it to leave out rows early and decide exactly afterwards; a set too large for the
bitmap lets more rows through and changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27
_BUCKET = 1 << 15


class KeyFilter:
    """Bit ``key mod 2**bits`` is set for every key of ``keys``; at most 16 MB with 27 bits."""

    def __init__(self, keys: DataFrame, key: Column, bits: int = BITS):
        place = key.bitwiseAND(F.lit((1 << bits) - 1))
        filled = (
            keys.select(place.alias("place"))
            .groupBy(F.bitmap_bucket_number("place").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
        )
        size = (1 << bits) // 8 + _BUCKET // 8
        data = bytearray(size)
        for bucket, bitmap in filled.toLocalIterator():
            # Place 0 has a bucket of its own, number 0; bucket b > 0 starts at place (b - 1) * 32768 + 1.
            at = bucket * _BUCKET // 8
            data[at : at + len(bitmap)] = bitmap
        self.bits = bits
        self._shared = keys.sparkSession.sparkContext.broadcast(bytes(data))

    def hits(self, keys: np.ndarray) -> np.ndarray:
        """Whether each of the unsigned 64-bit keys may be in the set."""
        place = (keys & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        bucket, bit = _bucket_and_bit(place)
        data = np.frombuffer(self._shared.value, dtype=np.uint8)
        return (data[bucket * (_BUCKET // 8) + (bit >> 3)] >> (bit & 7).astype(np.uint8)) & 1 == 1


def _bucket_and_bit(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spark's ``bitmap_bucket_number`` and ``bitmap_bit_position`` of places from 0."""
    return np.where(place > 0, 1 + (place - 1) // _BUCKET, 0), np.where(place > 0, (place - 1) % _BUCKET, 0)
