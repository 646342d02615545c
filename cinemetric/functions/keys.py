"""Reproducible pseudo-random ordering keys.

``rand(seed)`` depends on how rows are laid out in partitions, so a plan that
is re-run or re-partitioned would get a different order. An order by a
cryptographic hash of the seed and the row's key is the same on every run, for
any partitioning and in any engine with MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(seed: int, *columns: str) -> Column:
    """``md5('<seed>:<c1>:<c2>...')`` as a hex string; compare lexicographically."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *[F.col(c).cast("string") for c in columns]))


def hash_fraction(seed: int, *columns: str) -> Column:
    """The same hash as a number in ``[0, 1)``, from its first 12 hex digits.

    Monotone in ``hash_key``: if ``hash_key(r) < hash_key(s)`` then
    ``hash_fraction(r) <= hash_fraction(s)``, so it can cut an ordered
    sequence into contiguous sub-ranges.
    """
    head = F.conv(F.substring(hash_key(seed, *columns), 1, 12), 16, 10).cast("double")
    return head / F.lit(float(16**12))
