"""Removal of lines that many documents share (menus, notices, signatures).

Only hashes of lines are shuffled to count documents per line. What comes back
to a document is the positions of its dropped lines, and the text between them
is put together again in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DOCUMENTS = 10
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave all other letters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with its lines of at least ``min_documents`` documents removed.

    Lines are compared without white space at both ends and without the case of
    A-Z; blank lines always stay. Every row counts as one document, also a
    repeated row or one without ``doc_id``. A null text is one blank line. The
    columns stay the same, except ``text`` and two new ones, ``n_lines`` (before)
    and ``n_dropped``; columns of these names in the input are replaced.
    """
    docs = docs.drop("n_lines", "n_dropped")
    row = {"_doc": F.col("doc_id"), "_row": F.xxhash64("text")}
    lines = docs.select(
        *[value.alias(name) for name, value in row.items()],
        F.posexplode(_lines(F.col("text"))).alias("_at", "_line"),
    ).withColumn("_line", F.btrim("_line", F.lit(" \t\n\x0b\f\r"))).where("_line <> ''")
    keyed = lines.select("_doc", "_row", "_at", F.xxhash64(fold_ascii(F.col("_line"))).alias("_key"))
    common = _documents_per_key(docs).where(F.col("_documents") >= min_documents).select("_key")
    dropped = keyed.join(common, "_key", "left_semi").groupBy("_doc", "_row").agg(F.collect_set("_at").alias("_gone"))
    # Inside a struct, the input's columns cannot clash with those used here.
    whole = docs.select(F.struct(*docs.columns).alias("_document"), row["_doc"].alias("_here"), row["_row"].alias("_text"))
    joined = whole.join(
        dropped, F.col("_here").eqNullSafe(F.col("_doc")) & (F.col("_text") == F.col("_row")), "left")
    text = F.col("_document")["text"]
    kept = F.when(F.col("_gone").isNull(), F.coalesce(text, F.lit(""))).otherwise(_without("_lines", "_gone"))
    return joined.withColumn("_lines", _lines(text)).select(
        *[(kept if name == "text" else F.col("_document")[name]).alias(name) for name in docs.columns],
        F.size("_lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _documents_per_key(docs: DataFrame) -> DataFrame:
    """How many documents hold each line, by hash; a document counts once."""
    keys = F.transform(_lines(F.col("text")), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")))
    keys = F.transform(F.filter(keys, lambda x: x != ""), lambda x: F.xxhash64(fold_ascii(x)))
    return docs.select(F.explode(F.array_distinct(keys)).alias("_key")).groupBy("_key").agg(
        F.count("*").alias("_documents"))


def _without(lines: str, gone: str) -> Column:
    """The lines between the dropped positions, joined again."""
    edges = F.concat(F.array(F.lit(-1)), F.array_sort(gone), F.array(F.size(lines)))
    gaps = F.arrays_zip(F.slice(edges, F.lit(1), F.size(edges) - 1).alias("a"), F.slice(edges, F.lit(2), F.size(edges)).alias("b"))
    kept = F.transform(gaps, lambda gap: F.slice(lines, gap["a"] + 2, gap["b"] - gap["a"] - 1))
    return F.array_join(F.flatten(kept), "\n")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document's text without lines that ten or more documents hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
