"""MinHash signatures and LSH band keys as Spark column expressions.

The hash family is ``h_i(x) = (a_i * x + b_i) mod P`` with ``P = 2^31 - 1``.
Coefficients are drawn from Python's seeded Mersenne Twister: for each of
the ``n`` functions in turn, ``a`` uniformly from ``[1, P-1]`` and then ``b``
from ``[0, P-1]``. With seed 2504 the first two pairs are
``(267314816, 1876071746)`` and ``(1892225822, 1853724250)``.

Movie ids are 64-bit, so ids are first reduced modulo P; then ``a * x`` is
below 2^62 and ``a * x + b`` fits a BIGINT, giving the exact value of the
unbounded-integer formula without overflow.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PRIME = 2**31 - 1
NUM_HASHES = 128
BANDS = 8
ROWS_PER_BAND = 16
SEED = 2504
#: Hash functions whose minima one aggregate computes.
GROUPED = 16


def hash_family(num_hashes: int = NUM_HASHES, seed: int = SEED) -> list[tuple[int, int]]:
    """The ``(a, b)`` coefficient pairs, drawn in order from ``random.Random(seed)``."""
    rng = random.Random(seed)
    family = []
    for _ in range(num_hashes):
        a = rng.randint(1, PRIME - 1)
        b = rng.randint(0, PRIME - 1)
        family.append((a, b))
    return family


def hash_family_frame(spark: SparkSession, num_hashes: int = NUM_HASHES,
                      seed: int = SEED) -> DataFrame:
    """The hash family as a table ``(hash_index, a, b)``, published beside signatures."""
    rows = [(i, a, b) for i, (a, b) in enumerate(hash_family(num_hashes, seed))]
    return spark.createDataFrame(rows, "hash_index int, a bigint, b bigint")


def hash_value(movie_id: Column, a: int, b: int) -> Column:
    """``(a * movie_id + b) mod P`` in exact 64-bit arithmetic."""
    reduced = F.pmod(movie_id, F.lit(PRIME))
    return F.pmod(reduced * F.lit(a) + F.lit(b), F.lit(PRIME))


def signature_aggregates(family: list[tuple[int, int]], movie_id: str = "movie_id") -> list[Column]:
    """One ``min`` aggregate per hash function.

    Used as ``groupBy(user).agg(*signature_aggregates(...))`` over one row per
    (user, movie): a plain hash aggregate with map-side partial minima, so a
    heavy user's rows are reduced in every task before the shuffle and no
    task ever holds one user's whole movie list.
    """
    x = F.col(movie_id)
    return [F.min(hash_value(x, a, b)).alias(f"h{i}") for i, (a, b) in enumerate(family)]


def signatures(rated: DataFrame, num_hashes: int = NUM_HASHES, seed: int = SEED) -> DataFrame:
    """``user_id, n_movies, signature`` from one row per user and movie.

    A hash aggregate of all functions at once is too wide for generated code. So
    each row is repeated once for every 16 functions, which have their coefficients in
    arrays, and the minima of one user's groups are put together at the end. Rows that lie
    by user are not shuffled.
    """
    family = hash_family(num_hashes, seed)
    groups = [family[i:i + GROUPED] for i in range(0, num_hashes, GROUPED)]
    groups[-1] = groups[-1] + [(0, 0)] * (GROUPED - len(groups[-1]))
    a, b = (F.array(*[F.array(*[F.lit(pair[side]).cast("bigint") for pair in group]) for group in groups]) for side in (0, 1))
    rows = rated.select(
        "user_id", F.pmod("movie_id", F.lit(PRIME)).alias("x"), F.explode(F.lit(list(range(len(groups))))).alias("part")
    ).select("user_id", "x", "part", F.get(a, "part").alias("a"), F.get(b, "part").alias("b"))
    minima = rows.groupBy("user_id", "part").agg(F.count(F.lit(1)).alias("n_movies"), *[
        F.min(F.pmod(F.col("x") * F.get("a", F.lit(i)) + F.get("b", F.lit(i)), F.lit(PRIME))).alias(f"h{i}") for i in range(GROUPED)])
    parts = F.array_sort(F.collect_list(F.struct("part", signature_array(GROUPED).alias("minima"))))
    return minima.groupBy("user_id").agg(F.max("n_movies").alias("n_movies"), parts.alias("parts")).select(
        "user_id", "n_movies", F.slice(F.flatten("parts.minima"), 1, num_hashes).alias("signature"))


def signature_array(num_hashes: int) -> Column:
    """Pack the per-function minima ``h0..h{n-1}`` into one array column."""
    return F.array(*[F.col(f"h{i}") for i in range(num_hashes)])


def band_keys(signature: Column, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> Column:
    """Array of ``bands`` bucket keys: the lowercase hex SHA-1 of each band's
    values in decimal, joined by ``_``. Band ``b`` holds components
    ``b*rows+1 .. b*rows+rows`` (1-based)."""
    return F.array(
        *[
            F.sha1(F.array_join(F.slice(signature, b * rows + 1, rows).cast("array<string>"), "_"))
            for b in range(bands)
        ]
    )
