"""Sums of large arrays of counts over all tasks.

A task packs its array into compressed blocks, and blocks with the same number are
added up block by block in a stream. The result has the same fixed size for any
amount of data, so it can be collected and broadcast.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 1 << 14
BLOCKS = "block int, counts binary"


def pack(counts: np.ndarray) -> pa.RecordBatch:
    """The blocks of a task's array that hold any count."""
    counts = counts.ravel().astype(np.int64)
    parts = {k: counts[k * _BLOCK:(k + 1) * _BLOCK] for k in range(-(-len(counts) // _BLOCK))}
    parts = {k: zlib.compress(part.tobytes(), 1) for k, part in parts.items() if part.any()}
    return pa.record_batch([pa.array(list(parts), pa.int32()), pa.array(list(parts.values()), pa.binary())],
                           names=["block", "counts"])


def add_up(blocks: DataFrame, size: int) -> np.ndarray:
    """The sum of all packed arrays of this size."""

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, packed in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                part = np.frombuffer(zlib.decompress(packed), dtype=np.int64)
                sums[block] = sums[block] + part if block in sums else part
        yield pa.record_batch([pa.array(list(sums), pa.int32()),
                               pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["block", "counts"])

    counts = np.zeros(size, dtype=np.int64)
    for row in blocks.repartition("block").mapInArrow(total, BLOCKS).toLocalIterator():
        part = np.frombuffer(row.counts, dtype=np.int64)
        counts[row.block * _BLOCK:row.block * _BLOCK + len(part)] = part
    return counts
