"""Importance resampling: draw documents that resemble a target collection.

Every run of one to three words is a feature, hashed into a bucket by its CRC-32. How
much more often a bucket is used by the target than by the documents is its gain. A
document's weight is the sum of its gains, and random numbers on a Gumbel scale turn the
best weights into a weighted draw without replacement.

Words are hashed once per slice of texts: an Aho-Corasick dictionary holds every distinct
word of the slice between two delimiters, with its CRC and length. A scan emits these for
every word in turn, and the CRC of a longer run follows from those of its words alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.words import slices
from cinemetric.session import written_down

BUCKETS = 10_000
SEED = 42
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 5
_LONGEST_RUN = 3
#: Every byte that is no letter, digit or part of a non-ASCII character separates words.
_DELIMITED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
_CRC_POLYNOMIAL = 0xEDB88320


def _zero_bytes() -> list[np.ndarray]:
    """Tables that give the CRC after 1, 2, 4, 8 ... zero bytes, one table per byte of the CRC."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(_CRC_POLYNOMIAL), one >> 1).astype(np.uint32)
    tables = [np.stack([one, *(np.arange(256, dtype=np.uint32) << 8 * k for k in range(3))])]
    while len(tables) < 32:
        tables.append(_after(tables[-1], tables[-1]))
    return tables


def _after(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZEROS = _zero_bytes()


def joined_crc(left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of two strings one after another, from both CRCs and the second one's length in bytes."""
    left, power = left.copy(), 0
    while (length >> power).any():
        longer = np.flatnonzero(length >> power & 1)
        left[longer] = _after(_ZEROS[power], left[longer])
        power += 1
    return left ^ right


def word_crcs(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC and length of every word of these texts in turn, and how many words each text has."""
    plain = [(x or "").encode().translate(_DELIMITED).decode() for x in texts]
    words = ahocorasick.Automaton()
    for word in set(" ".join(plain).split(" ")) - {""}:
        data = word.encode()
        words.add_word(f" {word} ", zlib.crc32(data) << 32 | len(data))
    if not len(words):
        none = np.zeros(0, dtype=np.uint32)
        return none, none.astype(np.int64), np.zeros(len(texts), dtype=np.int64)
    words.make_automaton()
    found = [np.fromiter((value for _, value in words.iter(f" {text} ")), dtype=np.uint64) for text in plain]
    payload = np.concatenate(found)
    return ((payload >> np.uint64(32)).astype(np.uint32), (payload & np.uint64(0xFFFFFFFF)).astype(np.int64),
            np.array([len(x) for x in found], dtype=np.int64))


def feature_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text and the bucket of every feature, and the number of words of each text."""
    crc, length, n_words = word_crcs(texts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    space = np.full(len(crc), zlib.crc32(b" "), dtype=np.uint32)
    spaced = joined_crc(space, crc, length)
    run, owners, buckets = crc, [owner], [crc % BUCKETS]
    for more in range(1, _LONGEST_RUN):
        run = joined_crc(run[:-1], spaced[more:], length[more:] + 1)
        inside = owner[more:] == owner[:len(run)]
        owners.append(owner[more:][inside])
        buckets.append(run[inside] % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets), n_words


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; nulls have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for whole in batches:
            for batch in slices(whole):
                counts += np.bincount(feature_buckets(batch.column("text").to_pylist())[1], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down; counts are smoothed by one."""
    both = zip(source.tolist(), target.tolist())
    s_all, t_all = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in both], dtype=np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row; a text without words weighs 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                owner, bucket, n_words = feature_buckets(batch.column("text").to_pylist())
                order = np.argsort(owner, kind="stable")
                total = np.concatenate([[0], np.cumsum(gains[bucket[order]])])
                n = np.bincount(owner, minlength=batch.num_rows)
                upto = np.cumsum(n)
                yield pa.record_batch([batch.column("doc_id"), pa.array(n_words), pa.array(n), pa.array(total[upto] - total[upto - n])],
                                      names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def _luck(seed: int) -> Column:
    """A random number on the Gumbel scale in thousandths, which depends on the document's id alone."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    Drawn are ``percent`` of the rows with at least 20 words, rounded down; ``rank``
    numbers them from the highest score, and is null for all others. Of equal scores the
    smaller ``doc_id`` comes first, and a null one last. Words are lower-cased (A-Z) and
    end at any other ASCII character than letters and digits. Null and empty texts have
    no features and weigh 0. Repeated rows count, and each can be drawn. Without a target,
    or with an empty one, the documents' own rarer features gain. Only ``doc_id`` and
    ``text`` are read.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = written_down(weigh(docs, gains).withColumn("score", F.col("weight") + _luck(seed)))
    long_enough = F.col("n_words") >= LEAST_WORDS
    wanted = scored.where(long_enough).count() * percent // 100
    order = [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    parts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Numbers within a part are the low 33 bits; they hold because the ordered rows are written down.
    ordered = written_down(scored.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()))
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    before = accumulate((r.n for r in sizes), initial=0)
    # One row per part, so its size follows the number of partitions and not the data.
    starts = F.broadcast(scored.sparkSession.createDataFrame(
        [(r.part, n) for r, n in zip(sizes, before)], "part long, before long"))
    rank = F.col("before") + within + 1
    ordered = ordered.withColumn("part", part).join(starts, "part")
    return ordered.select("doc_id", "n_features", "weight", "score", F.when(rank <= wanted, rank).alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents, by how much they resemble the benchmark items."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
