"""Membership of 64-bit hashes in a set too large to broadcast, by a bitmap of bounded size.

It has no false negatives.  Hashes that share a bit with one of the set pass as well, so it serves to
leave out work that an exact step would drop later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits for each hash of the set, and most bits in all: 32 MB.
BITS_EACH, MOST_BITS = 32, 2**28
BLOCK = 32768  # bits that Spark's bitmap functions keep together


class Bitmap:
    def __init__(self, keys: DataFrame, rows: int):
        """``keys`` has one column of ``rows`` hashes."""
        self.bits = min(MOST_BITS, max(BLOCK, 2 ** int(rows * BITS_EACH).bit_length()))
        slot = F.pmod(F.col(keys.columns[0]), F.lit(self.bits))
        blocks = keys.select((slot / BLOCK).cast("long").alias("block"), (slot % BLOCK).alias("at"))
        self.data = np.zeros(self.bits // 8, np.uint8)
        for block, bits in blocks.groupBy("block").agg(F.bitmap_construct_agg("at")).toLocalIterator():
            self.data[block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(bits, np.uint8)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slot = keys & (self.bits - 1)
        return (self.data[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
