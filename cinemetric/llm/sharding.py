"""Shards of nearly equal size whose documents resemble each other.

A k-d tree cuts the documents along their metadata: byte length, language and
source. At each level, every node is cut along its widest dimension where its
bytes divide as its number of shards does. The cut is a weighted quantile found by
refining histograms, so the driver only sees a fixed number of sums per node.

Documents with equal texts stay together. Only a group of copies that is large
against a shard is cut, where a border falls into it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinemetric.session import cut_lineage

SHARDS = 40
#: Bytes that a document takes besides its text.
ROW_BYTES = 16
DIMENSIONS = ("length", "language", "origin")
#: Largest piece of a group of copies, and error of a cut, as shares of a shard.
PIECE = 0.005
ERROR = 0.002
_CELLS = 1024
#: A coordinate is 24 bits of metadata, 27 bits of the text's hash and 12 bits for the piece.
_VALUE, _TEXT, _PIECES = 1 << 24, 1 << 27, 1 << 12


@dataclass
class _Node:
    """A node of the tree: a leaf with one shard, or a cut of ``shards`` shards."""

    first: int
    shards: int
    dimension: str = ""
    low: int = 0
    high: int = _VALUE * _TEXT * _PIECES
    below: float = 0.0
    parts: tuple[_Node, _Node] | None = None

    def find(self) -> Column:
        """The first shard (or node) that a row's coordinates lead to."""
        if self.parts is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) < self.low, self.parts[0].find()).otherwise(self.parts[1].find())


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row.

    ``size`` is the text's bytes plus 16. ``slot`` numbers the rows of a shard from
    0 without gaps. Null texts count as empty, null metadata as a value of its own.
    Repeated rows and rows without ``doc_id`` are placed like all others. An empty
    table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_key"), *[
            (F.crc32(F.coalesce(F.col(c).cast("string"), F.lit(""))) if c in docs.columns else F.lit(0).cast("long")).alias(c)
            for c in ("lang", "source")]))
    total = rows.agg(F.sum("size")).first()[0] or 0
    piece = max(1.0, PIECE * total / shards)
    groups = rows.groupBy("text_key").agg(
        F.sum("size").alias("bytes"), F.max("size").alias("length"), F.min("lang").alias("language"),
        F.min("source").alias("origin")
    ).select("text_key", "bytes", F.least(F.ceil(F.col("bytes") / piece), F.lit(_PIECES)).cast("int").alias("pieces"),
             *_coordinates())
    groups = cut_lineage(groups)
    spread = groups.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).select(
        (F.col("bytes") / F.col("pieces")).alias("bytes"), *[(F.col(d) + F.col("piece")).alias(d) for d in DIMENSIONS])
    tree = _grow(cut_lineage(spread), shards, ERROR * total / shards)
    placed = rows.join(groups.drop("bytes"), "text_key").withColumn("piece", F.pmod(F.xxhash64("doc_id"), "pieces"))
    placed = placed.select("doc_id", "size", "text_crc32", *[(F.col(d) + F.col("piece")).alias(d) for d in DIMENSIONS])
    return _numbered(placed.select("doc_id", "size", "text_crc32", tree.find().alias("shard")))


def _coordinates() -> list[Column]:
    """Metadata as ordered whole numbers; equal values are ordered by the text's hash."""
    values = {
        "length": F.least(F.floor(F.log2("length") * (1 << 18)), F.lit(_VALUE - 1)),
        "language": F.shiftright("language", 8), "origin": F.shiftright("origin", 8)}
    return [((values[d].cast("long") * _TEXT + F.pmod("text_key", F.lit(_TEXT))) * _PIECES).alias(d) for d in DIMENSIONS]


def _grow(groups: DataFrame, shards: int, error: float) -> _Node:
    """Cut all nodes of a level at once until each holds one shard."""
    root = _Node(0, shards)
    level = [root]
    while level := [n for n in level if n.shards > 1]:
        inside = groups.withColumn("node", root.find())
        ranges = {r.node: r for r in inside.groupBy("node").agg(
            F.sum("bytes").alias("bytes"), *[F.min(d).alias(f"low_{d}") for d in DIMENSIONS],
            *[F.max(d).alias(f"high_{d}") for d in DIMENSIONS]).collect()}
        for node in level:
            if found := ranges.get(node.first):
                width = {d: found[f"high_{d}"] // (_TEXT * _PIECES) - found[f"low_{d}"] // (_TEXT * _PIECES) for d in DIMENSIONS}
                node.dimension = max(DIMENSIONS, key=lambda d: width[d])
                node.low, node.high = found[f"low_{node.dimension}"], found[f"high_{node.dimension}"] + 1
            else:
                node.dimension = DIMENSIONS[0]
        goal = {n.first: ranges[n.first].bytes * (n.shards // 2) / n.shards for n in level if n.first in ranges}
        _find_cuts(inside, [n for n in level if n.first in ranges], goal, error)
        for node in level:
            half = node.shards // 2
            node.parts = _Node(node.first, half), _Node(node.first + half, node.shards - half)
        level = [part for node in level for part in node.parts]
    return root


def _find_cuts(inside: DataFrame, nodes: list[_Node], goal: dict[int, float], error: float) -> None:
    """Narrow each node's ``low`` to the coordinate below which its goal of bytes lies."""
    while nodes:
        cell = F.lit(None).cast("long")
        for node in nodes:
            step = -(-(node.high - node.low) // _CELLS)
            place = F.col(node.dimension)
            cell = F.when((F.col("node") == node.first) & (place >= node.low) & (place < node.high),
                          F.floor((place - node.low) / F.lit(step))).otherwise(cell)
        sums: dict[int, dict[int, float]] = {}
        for row in inside.select("node", cell.alias("cell"), "bytes").where("cell is not null").groupBy("node", "cell").agg(
                F.sum("bytes").alias("bytes")).collect():
            sums.setdefault(row.node, {})[row.cell] = row.bytes
        rest = []
        for node in nodes:
            step = -(-(node.high - node.low) // _CELLS)
            start = node.low
            for number, weight in sorted(sums.get(node.first, {}).items()):
                left = start + number * step
                if node.below + weight > goal[node.first]:
                    node.low, node.high = left, min(left + step, node.high)
                    break
                node.below += weight
            else:
                node.low, weight = node.high, 0
            if weight > error and step > 1:
                rest.append(node)
            elif goal[node.first] - node.below > weight / 2:
                node.low = node.high
        nodes = rest


def _numbered(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard, in parts small enough for one task."""
    parts = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(_CELLS)).alias("part")
    placed = cut_lineage(placed.select("*", parts))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("place", place).join(F.broadcast(offsets), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
