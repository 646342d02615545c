"""Training-data pipeline: from raw documents to token ids.

Documents of low quality go first, then lines that many documents share. Of each
group of near-duplicates one document stays. Documents that hold benchmark items
are removed, and what is left is encoded. Every stage works on all documents that
the stage before kept, and its result is written before the next one starts, so a
lost executor never repeats earlier stages.

A row is known by its ``doc_id`` and text together. So a null ``doc_id`` is a document
like any other, and of two texts under one id, a stage can drop one and keep the other.
A null or empty text fails the quality rules; the later stages keep it. An empty table
gives an empty result. Columns beside ``doc_id`` and ``text`` are passed on unread, but
for ``lang``, which the quality rules use, and ``n_chars``, which follows the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.bpe import encode, read_vocabulary
from cinemetric.llm.decontamination import find_leaks
from cinemetric.llm.line_dedup import drop_common_lines
from cinemetric.llm.ngram_join import near_duplicates
from cinemetric.llm.quality import keep_good
from cinemetric.session import scratch_path


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts under a key of their own in place of ``doc_id``."""
    return docs.select(_key().alias("doc_id"), "text")


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """``key`` and ``document`` of the rows whose key is not listed as a ``doc_id``.

    Inside ``document``, columns of any name are safe from those used here.
    """
    rows = docs.select(_key().alias("key"), F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return rows.join(keys.select(F.col("doc_id").alias("key")), "key", "left_anti")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    cleaned = drop_common_lines(docs.select("doc_id", "text", others.alias("others")))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[changed.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def near_duplicate_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, and one of each repeated row."""
    copies = near_duplicates(_keyed(docs)).where("component_id <> doc_id")
    return _without(docs, copies).dropDuplicates(["key"]).select("document.*")


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(_keyed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(docs, leaks).select("document.*")


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return encode(docs, read_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicate_join),
    ("benchmark decontamination", decontamination),
    ("BPE encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"pipeline-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
