"""A filter of fixed size for 64-bit hashes: it may let through too many, never too few."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The largest filter has 2 to this power bits (16 MB), however many hashes go in.
MOST_BITS_LOG2 = 27


class HashFilter:
    """Bits of the hashes in a long column, gathered on the executors and sent back as at most 16 MB."""

    def __init__(self, hashes: DataFrame, column: str):
        wanted = max(16, (hashes.count() * 32).bit_length())
        self.shift = 64 - min(wanted, MOST_BITS_LOG2)
        slot = F.shiftrightunsigned(F.col(column), self.shift)
        bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
        rows = (
            hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
            .toArrow()
        )
        self.bits = np.zeros(1 << (64 - self.shift - 6), np.uint64)
        self.bits[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        slots = hashes >> np.uint64(self.shift)
        return (self.bits[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
