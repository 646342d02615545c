"""Finding benchmark items in training documents, also edited copies.

Pairs of neighbouring words are seeds. A copy that scores high enough keeps a known
share of its item's pairs within a short stretch, so documents are scanned once for
stretches that hold enough of them, and a Smith-Waterman alignment of the words
decides. To save time the pairs that most items share are not looked up; the number
required falls by as many, so this never loses a copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.words import slices, split_words, windows
from cinemetric.session import cut_lineage

SEED_WORDS = 2
#: Items of fewer words are found only where all their words follow each other.
SHORT_WORDS = 5
#: Alignment score that counts as a leak, in percent of a verbatim copy's. A copy
#: with four of five words in place reaches it.
MIN_SCORE = 70
#: Benchmark words searched for in one scan of the documents; a larger benchmark takes several.
SCAN_WORDS = 1 << 21
#: Bytes of text scanned at once.
_SLICE_BYTES = 1 << 18
_FILTER_BITS = 22
_MATCH, _ERROR = 2, 1


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score`` for each benchmark item found in a document.

    ``score`` is in percent of a verbatim copy's; case and punctuation do not count.
    Documents without a leak have no row, and several copies of an item in a
    document, or repeated documents, have one. Null texts hold nothing. An item of
    two to four words says too little to be known by a part and is found only verbatim. An
    item of one word is never found, and neither is a text that has no two neighbouring words
    of an item, which only scores up to 60 allow. Rows without ``doc_id`` or ``item_id`` are left out.
    """
    items = cut_lineage(benchmark.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
                        .distinct().mapInArrow(_items, "item_id long, words array<long>, seeds array<long>"))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    scans = -(-(items.agg(F.sum(F.size("words"))).first()[0] or 1) // SCAN_WORDS)
    found = []
    for scan in range(scans):
        part = items.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(scans)) == scan).toArrow()
        leaks = _scan(texts, Items.of(part, min_score), min_score)
        found.append(cut_lineage(leaks) if scans > 1 else leaks)
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _scan(texts: DataFrame, items: Items, min_score: int) -> DataFrame:
    return texts.mapInArrow(lambda batches: _leaks(batches, items, min_score), "doc_id long, item_id long, score int")


@dataclass
class Items:
    """Benchmark items to scan for: item i has the words ``first[i]:first[i + 1]``.

    ``seeds`` are sorted, and ``owner`` names the item of each. A copy has at least
    ``need[i]`` of its item's seeds within ``span[i]`` words.
    """

    ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    owner: np.ndarray
    need: np.ndarray
    span: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, min_score: int) -> Items:
        """With m equal words and e errors, 2m - e reaches the score s of n words only if 2m - e >= 2sn.

        The errors part the equal words at most e times, so at least m - 1 - e >= (2s - 1)n - 1
        neighbours stay together, within m + e <= (3 - 2s)n words.
        """
        words, seeds = (table.column(name).combine_chunks() for name in ("words", "seeds"))
        size = words.value_lengths().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(size)), seeds.value_lengths().to_numpy())
        keys = seeds.flatten().to_numpy().view(np.uint64)
        kept = np.maximum(-(-((2 * min_score - 100) * size - 100) // 100), 1)
        need = (kept + 1) // 2
        _, which, uses = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.lexsort((-uses[which], owner))
        rank = np.arange(len(order)) - np.searchsorted(owner, owner[order])
        rare = order[rank >= (kept - need)[owner[order]]]
        rare = rare[np.lexsort((owner[rare], keys[rare]))]
        new = np.ones(len(rare), dtype=bool)
        new[1:] = (keys[rare][1:] != keys[rare][:-1]) | (owner[rare][1:] != owner[rare][:-1])
        return cls(table.column("item_id").to_numpy(), words.flatten().to_numpy().view(np.uint64),
                   np.concatenate([[0], np.cumsum(size)]), keys[rare[new]], owner[rare[new]], need,
                   -(-(300 - 2 * min_score) * size // 100))


def _lists(owner: np.ndarray, values: np.ndarray, count: int) -> pa.ListArray:
    edges = np.searchsorted(owner, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(edges), pa.array(values.view(np.int64)))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = split_words(batch.column("text"), fold=True, letters=True)
        owner, seeds = windows(words, SEED_WORDS)
        yield pa.record_batch([batch.column("item_id"), _lists(words.owner, words.hashes, batch.num_rows),
                               _lists(owner, seeds, batch.num_rows)], names=["item_id", "words", "seeds"]
                              ).filter(pa.array(words.counts >= SEED_WORDS))


def _leaks(batches: Iterator[pa.RecordBatch], items: Items, min_score: int) -> Iterator[pa.RecordBatch]:
    known = np.zeros(1 << _FILTER_BITS, dtype=bool)
    shift = np.uint64(64 - _FILTER_BITS)
    known[items.seeds >> shift] = True
    for whole in batches:
        for batch in slices(whole, size=_SLICE_BYTES):
            words = split_words(batch.column("text"), fold=True, letters=True)
            owner, seeds = windows(words, SEED_WORDS)
            hits = np.flatnonzero(known[seeds >> shift])
            text, item, begin, end = _stretches(words.first, owner[hits], hits - np.searchsorted(owner, owner[hits]),
                                                seeds[hits], items)
            scores = np.array([
                align(items.words[items.first[i]:items.first[i + 1]], words.hashes[a:b])
                for i, a, b in zip(item, begin, end, strict=True)], dtype=np.int32)
            leak = scores >= np.where(np.diff(items.first)[item] < SHORT_WORDS, 100, min_score)
            yield pa.record_batch([batch.column("doc_id").take(pa.array(text[leak])), pa.array(items.ids[item[leak]]),
                                   pa.array(scores[leak])], names=["doc_id", "item_id", "score"])


def _stretches(first: np.ndarray, text: np.ndarray, place: np.ndarray, seeds: np.ndarray,
               items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, item, begin and end of the stretches of words that may hold a copy of an item."""
    low = np.searchsorted(items.seeds, seeds)
    count = np.searchsorted(items.seeds, seeds, side="right") - low
    pick = np.arange(count.sum()) + np.repeat(low - (np.cumsum(count) - count), count)
    total = int(first[-1]) + 1
    item, at = np.divmod(np.sort(items.owner[pick] * total + np.repeat(first[text] + place, count)), total)
    text = np.searchsorted(first, at, side="right") - 1
    last = np.arange(len(at)) + items.need[item] - 1
    inside = np.minimum(last, len(at) - 1)
    span = items.span[item]
    enough = np.flatnonzero((last == inside) & (item[inside] == item) & (text[inside] == text)
                            & (at[inside] - at <= span - SEED_WORDS))
    text, item, at, span = text[enough], item[enough], at[enough], span[enough]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (np.diff(at) > span[1:])
    head = np.flatnonzero(new)
    tail = np.append(head[1:], len(at))[:len(head)] - 1
    return (text[head], item[head], np.maximum(at[head] - span[head], first[text[head]]),
            np.minimum(at[tail] + span[tail], first[text[head] + 1]))


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """Best local alignment of an item within a passage, in percent of a verbatim copy's.

    An equal word scores 2; a changed, added or missing word costs 1.
    """
    if not len(item):
        return 0
    place = np.arange(len(passage) + 1) * _ERROR
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    best = 0
    for word in item:
        step = np.maximum(row - _ERROR, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, _MATCH, -_ERROR))
        row = np.maximum.accumulate(step + place) - place
        best = max(best, int(row.max()))
    return 100 * best // (_MATCH * len(item))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
