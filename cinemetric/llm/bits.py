"""A fixed-size bitmap of hashes, to filter rows before a shuffle.

The bitmap has the same size for any number of hashes, so it can be broadcast
safely. It never misses a hash that was put in; rows that it passes by chance
are dropped by the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: log2 of the number of bits: 4 MB.
BITS = 25


def hash_bits(hashes: DataFrame, column: Column, bits: int = BITS) -> np.ndarray:
    """The bitmap of all values of a 64-bit hash column, as 64-bit numpy words."""
    slot = F.shiftrightunsigned(column, 64 - bits)
    words = (
        hashes.where(column.isNotNull())
        .groupBy(F.shiftright(slot, 6).alias("word"))
        .agg(F.bit_or(_one_bit(slot)).alias("set"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (bits - 6), dtype=np.uint64)
    bitmap[words["word"].to_numpy()] = words["set"].to_numpy().view(np.uint64)
    return bitmap


def _one_bit(slot: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))


def may_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes (unsigned 64-bit) the bitmap passes."""
    bits = int(len(bitmap) * 64).bit_length() - 1
    slot = hashes >> np.uint64(64 - bits)
    return (bitmap[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
