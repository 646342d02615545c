"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

The join is a sparse matrix product, document by shingle times shingle by
document, that never computes entries which cannot reach the threshold:

1. Documents with the same set of shingles form one class, so copies are never
   paired with each other.
2. Shingles are ordered from rare to common. Two sets that reach the threshold
   share a shingle among the first ``n - ceil(t * n) + 1`` of each, so only
   these columns of the matrix are shuffled.
3. Inside a column, a pair is kept only if the sizes of both sets and the
   positions of the shared shingle still allow the threshold.
4. The overlap of the remaining pairs is counted over their whole sets.

A column with many documents is not paired out. Its documents form a family,
which is compared block by block with dense matrix products; these return only
which documents links connect, a row per document and block, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.llm.bits import hash_bits, may_contain
from cinemetric.llm.tallies import add_up, pack
from cinemetric.llm.words import mix, shingles, slices, split_words
from cinemetric.operators.graph import connected_components
from cinemetric.session import cut_lineage

WIDTH = 5
PERCENT = 80
#: Columns with at most this many documents are paired out at once.
LISTED = 64
#: Sets and shingles in one block of a larger family.
BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000
#: log2 of the number of counters that order shingles by frequency.
COUNTERS = 20

_SUMMARY = "doc_id long, n_shingles long, class long, block int, counts binary"
_ENTRY = "shingle long, salt int, class long, doc_id long, position int, size int"


def near_duplicates(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Documents are linked when the Jaccard similarity of their sets of ``width``
    words reaches ``percent``; ``component_id`` is the smallest ``doc_id``
    reachable by links. A text shorter than ``width`` words is one shingle. A
    null or blank text has no shingles and no links. A row without ``doc_id``
    keeps its row, with a null component, and links nothing. Repeated rows are
    all returned. Only ``doc_id`` and ``text`` are read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    seen = cut_lineage(docs.mapInArrow(lambda batches: _summaries(batches, width), _SUMMARY))
    counts = add_up(seen.where("block is not null").select("block", "counts"), 1 << COUNTERS)
    rows = seen.where("block is null").select("doc_id", "n_shingles", "class")
    entries = docs.where("doc_id is not null").mapInArrow(
        lambda batches: _prefixes(batches, counts, percent, width), _ENTRY)
    edges = _edges(docs, _columns(entries), percent, width)
    labels = connected_components(edges).select(F.col("node").alias("class"), "component")
    smallest = (
        rows.where("doc_id is not null and n_shingles > 0")
        .groupBy("class").agg(F.min("doc_id").alias("smallest"))
        .join(labels, "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    named = smallest.join(
        smallest.groupBy("component").agg(F.min("smallest").alias("component_id")), "component"
    ).select("class", "component_id")
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return rows.join(named, "class", "left").select(
        "doc_id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _sets(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(owner, shingle) entries, set sizes and class keys of a batch."""
    owner, hashes = shingles(split_words(batch.column("text"), fold=True), width)
    size = np.bincount(owner, minlength=batch.num_rows)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
    upto = np.concatenate([[0], np.cumsum(size)])
    return owner, hashes, size, mix(total[upto[1:]] - total[upto[:-1]] + size.astype(np.uint64))


def _summaries(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row per document, and at the end of a task its shingle counts by block."""
    counts = np.zeros(1 << COUNTERS, dtype=np.int64)
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("class", pa.int64()),
                        ("block", pa.int32()), ("counts", pa.binary())])
    for whole in batches:
        for batch in slices(whole):
            _, hashes, size, key = _sets(batch, width)
            counts += np.bincount((hashes >> np.uint64(64 - COUNTERS)).astype(np.int64),
                                  minlength=len(counts))
            n = batch.num_rows
            yield pa.record_batch([batch.column("doc_id"), pa.array(size.astype(np.int64)),
                                   pa.array(key.view(np.int64)), pa.nulls(n, pa.int32()),
                                   pa.nulls(n, pa.binary())], schema=schema)
    blocks = pack(counts)
    none = pa.nulls(blocks.num_rows, pa.int64())
    yield pa.record_batch([none, none, none, *blocks.columns], schema=schema)


def _prefixes(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int,
              width: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each distinct set, as entries of the sparse matrix.

    Shingles that many documents seem to share get a salt, which spreads their
    entries over several tasks.
    """
    usual = 2 * int(np.median(counts)) + 1000
    seen: set[int] = set()
    for whole in batches:
        for batch in slices(whole):
            owner, hashes, size, key = _sets(batch, width)
            fresh = np.zeros(batch.num_rows, dtype=bool)
            for i, k in enumerate(key.tolist()):
                if size[i] and k not in seen:
                    seen.add(k)
                    fresh[i] = True
            kept = fresh[owner]
            owner, hashes = owner[kept], hashes[kept]
            common = counts[(hashes >> np.uint64(64 - COUNTERS)).astype(np.int64)]
            order = np.lexsort((hashes, common, owner))
            owner, hashes, common = owner[order], hashes[order], common[order]
            position = np.arange(len(owner)) - np.searchsorted(owner, owner)
            total = size[owner]
            kept = position <= total - -(-percent * total // 100)
            owner, hashes, common, position, total = (x[kept] for x in (owner, hashes, common, position, total))
            pieces = np.maximum(0, common - usual) // 1000 + 1
            own = key[owner]
            salt = np.where(pieces > 1, (own % pieces.astype(np.uint64)).astype(np.int64) + 1, 0)
            yield pa.record_batch({
                "shingle": pa.array(hashes.view(np.int64)), "salt": pa.array(salt.astype(np.int32)),
                "class": pa.array(own.view(np.int64)),
                "doc_id": batch.column("doc_id").take(pa.array(owner)),
                "position": pa.array(position.astype(np.int32)), "size": pa.array(total.astype(np.int32))})


def _columns(entries: DataFrame) -> DataFrame:
    """Entries of the shingles found in more than one distinct set."""
    shared = entries.withColumn("n", F.count("*").over(Window.partitionBy("shingle", "salt"))).where("n > 1 or salt > 0")
    distinct = shared.groupBy("shingle", "class", "position", "size").agg(F.min("doc_id").alias("doc_id"))
    return cut_lineage(distinct)


def _edges(docs: DataFrame, entries: DataFrame, percent: int, width: int) -> DataFrame:
    """Links between classes, enough to connect all classes that links connect."""
    entries = cut_lineage(entries.join(
        entries.groupBy("shingle").agg(F.count("*").alias("members")).where("members > 1"), "shingle"))
    small = entries.where(F.col("members") <= LISTED)
    large = entries.where(F.col("members") > LISTED)
    links = _verified(docs, _pairs(small, percent), percent, width)
    if large.isEmpty():
        return cut_lineage(links)
    return cut_lineage(links.unionByName(_family_links(docs, large, percent, width)))


def _pairs(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of a column that may reach the threshold, by size and position bounds."""
    columns = ["class", "doc_id", "position", "size"]
    a = entries.select("shingle", *[F.col(c).alias(f"a_{c}") for c in columns])
    b = entries.select("shingle", *[F.col(c).alias(f"b_{c}") for c in columns])
    small, big = F.least("a_size", "b_size"), F.greatest("a_size", "b_size")
    most = F.least(F.col("a_size") - F.col("a_position"), F.col("b_size") - F.col("b_position"))
    return a.join(b, "shingle").where(
        (F.col("a_class") < F.col("b_class"))
        & (small * 100 >= big * percent)
        & (most * (100 + percent) >= (F.col("a_size") + F.col("b_size")) * percent)
    ).select(F.col("a_class").alias("a"), F.col("b_class").alias("b"),
             F.col("a_doc_id").alias("a_doc"), F.col("b_doc_id").alias("b_doc")).dropDuplicates(["a", "b"])


def _whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``class, shingles`` for the wanted ``class, doc_id``, read again from the texts."""
    bitmap = hash_bits(wanted, F.xxhash64("doc_id"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            whole = whole.filter(pa.array(may_contain(bitmap, whole.column("key").to_numpy().view(np.uint64))))
            for batch in slices(whole):
                _, hashes, size, key = _sets(batch, width)
                edges = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
                yield pa.record_batch({
                    "class": pa.array(key.view(np.int64)), "doc_id": batch.column("doc_id"),
                    "shingles": pa.ListArray.from_arrays(edges, pa.array(hashes.view(np.int64)))})

    keyed = docs.where("doc_id is not null").withColumn("key", F.xxhash64("doc_id"))
    found = keyed.mapInArrow(sets, "class long, doc_id long, shingles array<long>")
    return found.join(wanted, ["class", "doc_id"], "left_semi").dropDuplicates(["class"]).drop("doc_id")


def _verified(docs: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold, as ``src, dst``."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("class"), F.col("a_doc").alias("doc_id")),
        F.struct(F.col("b").alias("class"), F.col("b_doc").alias("doc_id")))).alias("end")).select("end.*").distinct()
    whole = _whole_sets(docs, wanted, width)
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(whole.select(F.col("class").alias("a"), F.col("shingles").alias("x")), "a")
        .join(whole.select(F.col("class").alias("b"), F.col("shingles").alias("y")), "b")
        .select("a", "b", common.alias("common"), (F.size("x") + F.size("y")).alias("both"))
        .where(F.col("common") * (100 + percent) >= F.col("both") * percent)
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def _family_links(docs: DataFrame, entries: DataFrame, percent: int, width: int) -> DataFrame:
    """Links inside families: sets that common columns hold together.

    A family is cut into blocks of bounded size. Each pair of blocks is one
    product of two incidence matrices, which returns no pairs but, for each set,
    the first set that links connect it with.
    """
    hubs = entries.groupBy("shingle").agg(F.min("class").alias("dst"))
    family = connected_components(entries.join(hubs, "shingle").select(F.col("class").alias("src"), "dst"))
    members = entries.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size")).join(
        family.select(F.col("node").alias("class"), F.col("component").alias("family")), "class")
    members = cut_lineage(members)
    blocks = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = (
        members.join(blocks, "family")
        .withColumn("own", F.pmod(F.xxhash64("class"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "class")
        .join(_whole_sets(docs, members.select("class", "doc_id"), width), "class")
    )
    return placed.groupBy("family", "low", "high").applyInPandas(
        lambda key, rows: _block_links(key, rows, percent), "src long, dst long")


def _block_links(key: tuple, rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Overlaps of the sets of one block with those of another, by matrix product."""
    rows = rows.sort_values("class", ignore_index=True)
    left, right = np.flatnonzero(rows["own"] == key[1]), np.flatnonzero(rows["own"] == key[2])
    size = rows["shingles"].map(len).to_numpy()
    _, column, uses = np.unique(np.concatenate([[0], *rows["shingles"]])[1:], return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(rows)), size)
    shared = uses[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(left), len(right)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [start, start + 2048])
        incidence = np.zeros((len(rows), 2048), dtype=np.float32)
        incidence[owner[a:b], column[a:b] - start] = 1
        overlap += incidence[left] @ incidence[right].T
    linked = overlap * (100 + percent) >= (size[left][:, None] + size[right][None, :]) * percent
    first = np.arange(len(rows))
    while True:
        before = first.copy()
        nearest = np.where(linked, first[right][None, :], len(rows))
        first[left] = np.minimum(first[left], nearest.min(axis=1, initial=len(rows)))
        nearest = np.where(linked, first[left][:, None], len(rows))
        first[right] = np.minimum(first[right], nearest.min(axis=0, initial=len(rows)))
        if (first == before).all():
            break
    ids = rows["class"].to_numpy()
    moved = first != np.arange(len(rows))
    return pd.DataFrame({"src": ids[moved], "dst": ids[first[moved]]})


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents: five-word shingles, Jaccard 0.8."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
