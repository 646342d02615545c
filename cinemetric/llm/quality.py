"""Quality rules for documents, with cutoffs that limit false rejections.

A rule rejects documents whose value of one measure lies above a cutoff. Cutoffs
are not guessed: among labelled documents, an exact binomial test decides for each
language, rule and candidate cutoff whether the share of good documents that it
rejects is below the permitted risk. The cutoffs of a rule are tested from the loosest
to the tightest up to the first failure, which needs no correction for their number;
that of rules and languages is corrected for (Bonferroni). So with the stated
confidence all chosen cutoffs keep the promise at once. The test needs independent
labels, so copies of a text count once. A language with too few labels to prove anything
gets no cutoff, and its documents are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.words import hash_ranges, slices, split_words, windows
from cinemetric.session import cut_lineage

MIN_WORDS = 50
#: Highest share of good documents that all rules together may reject, and the
#: probability that this is exceeded in any language.
RISK = 0.02
FAILURE = 0.05
#: A cutoff must reject this much more of the bad documents than of the good ones.
LEAST_GAIN = 0.05
#: Measures per word, in steps of the listed width; cutoffs lie between steps.
STEPS = {"symbols": 0.02, "line_copies": 0.005, "repeats": 0.02, "word_length": 0.25}
_CELLS = 50

_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, stratum, text_key`` and the word counts of each whole text.

    ``word_chars`` are characters in words, ``n_symbols`` any of ``#*$%&|<>``,
    ``n_dup_lines`` lines with a word that repeat an earlier line, and
    ``n_repeat_words`` words in runs of three that occur more than once. A null
    text has none of them. The stratum is the language; null is a stratum too. Equal
    texts have equal keys.
    """
    schema = "doc_id long, stratum string, text_key long, " + ", ".join(f"{name} long" for name in _MEASURES)
    return docs.select(F.col("doc_id").cast("long"), _stratum(docs).alias("stratum"), F.xxhash64("text").alias("text_key"),
                       "text").mapInArrow(_measured, schema)


def _stratum(docs: DataFrame) -> Column:
    return F.coalesce("lang", F.lit("")) if "lang" in docs.columns else F.lit("")


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            counts = [pa.array(x.astype(np.int64)) for x in _counts(batch.column("text"))]
            names = ["doc_id", "stratum", "text_key"]
            yield pa.record_batch([*(batch.column(name) for name in names), *counts], names=[*names, *_MEASURES])


def _counts(column: pa.Array) -> tuple[np.ndarray, ...]:
    words = split_words(column, fold=False)
    data, offset = words.data, words.offset

    def per_text(flags: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(flags)])
        return upto[offset[1:]] - upto[offset[:-1]]

    first_bytes = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = np.concatenate([[0], np.cumsum(first_bytes[words.end] - first_bytes[words.start])])
    word_chars = chars[words.first[1:]] - chars[words.first[:-1]]

    breaks = np.flatnonzero(data == 0x0A)
    starts = np.union1d(offset[:-1][np.diff(offset) > 0], breaks + 1)
    starts = starts[starts < len(data)]
    owner = np.searchsorted(offset, starts, side="right") - 1
    stops = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], offset[owner + 1])
    full = np.searchsorted(words.start, stops) > np.searchsorted(words.start, starts)
    starts, stops, owner = starts[full], stops[full], owner[full]
    copies = _later_copies(owner, hash_ranges(data, starts, stops))
    dup_lines = np.bincount(owner[copies], minlength=len(column))

    owner, runs = windows(words, 3)
    repeated = _repeated(owner, runs)
    start = words.first[owner[repeated]] + (np.flatnonzero(repeated) - np.searchsorted(owner, owner[repeated]))
    covered = np.zeros(len(words.hashes), dtype=bool)
    for k in range(3):
        covered[start + k] = True
    total = np.concatenate([[0], np.cumsum(covered)])
    repeats = total[words.first[1:]] - total[words.first[:-1]]
    return words.counts, word_chars, per_text(_SYMBOL[data]), dup_lines, repeats


def _sorted_equal(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A stable order by owner and hash, and which items equal the one before them."""
    order = np.lexsort((hashes, owner))
    same = np.zeros(len(order), dtype=bool)
    same[1:] = (owner[order][1:] == owner[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
    return order, same


def _later_copies(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order, same = _sorted_equal(owner, hashes)
    return order[same]


def _repeated(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order, same = _sorted_equal(owner, hashes)
    flags = np.zeros(len(order), dtype=bool)
    flags[order] = same | np.concatenate([same[1:], [False]])[:len(same)]
    return flags


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def _cells() -> dict[str, Column]:
    """Each rule's measure as a whole number of steps."""
    words = F.greatest("n_words", F.lit(1))
    values = {"symbols": F.col("n_symbols") / words, "line_copies": F.col("n_dup_lines") / words,
              "repeats": F.col("n_repeat_words") / words, "word_length": F.col("word_chars") / words}
    return {name: F.least(F.floor(value / STEPS[name]), F.lit(_CELLS)).cast("int") for name, value in values.items()}


def _surely_below(rejected: int, good: int, risk: float, level: float) -> bool:
    """Exact test: would so few rejections be rarer than ``level`` at a true share of ``risk``?"""
    if rejected >= good * risk:
        return False
    log_term = (math.lgamma(good + 1) - math.lgamma(rejected + 1) - math.lgamma(good - rejected + 1)
                + rejected * math.log(risk) + (good - rejected) * math.log1p(-risk))
    term = total = 1.0
    for k in range(rejected, 0, -1):
        term *= k * (1 - risk) / ((good - k + 1) * risk)
        total += term
        if term < total * 1e-17:
            break
    return log_term + math.log(total) <= math.log(level)


def fit_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK,
                failure: float = FAILURE) -> dict[tuple[str, str], int]:
    """The chosen cutoff of each (stratum, rule), in steps of that rule.

    ``labels`` has ``doc_id, quality``: 1 for a good document, 0 for a bad one.
    All labelled texts count, each once in its language, and as bad if any copy is. Of the safe cutoffs, the one that best tells bad
    from good is taken; a rule that rejects few bad documents gets none. Only a
    histogram reaches the driver: languages times rules times at most 51 cells.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cells = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), cell.alias("cell")) for name, cell in _cells().items()]))
    histogram: dict[tuple[str, str], np.ndarray] = {}
    texts = measured.where(~_base_failed()).join(known, "doc_id").groupBy("stratum", "text_key", *_MEASURES).agg(
        F.min("quality").alias("quality"))
    counted = texts.select("stratum", "quality", cells.alias("c"))
    for row in counted.groupBy("stratum", "quality", "c.rule", "c.cell").count().collect():
        counts = histogram.setdefault((row.stratum, row.rule), np.zeros((2, _CELLS + 1), dtype=np.int64))
        counts[row.quality, row.cell] += row["count"]
    level = failure / max(1, len(histogram))
    cutoffs = {}
    for key, counts in histogram.items():
        bad, good = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
        gain = bad / max(1, bad[0]) - good / max(1, good[0])
        safe = takewhile(lambda cut: _surely_below(int(good[cut]), int(good[0]), risk / len(STEPS), level), range(_CELLS, 0, -1))
        useful = [cut for cut in safe if gain[cut] >= LEAST_GAIN]
        if useful:
            cutoffs[key] = max(useful, key=lambda cut: (gain[cut], cut))
    return cutoffs


def _kept(cutoffs: dict[tuple[str, str], int]) -> Column:
    above = F.lit(False)
    for (stratum, rule), cut in sorted(cutoffs.items()):
        above = above | ((F.col("stratum") == stratum) & (_cells()[rule] >= cut))
    return ~_base_failed() & ~above


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of ``measure`` with ``base_failed`` and ``kept`` for every row.

    Texts under 50 words, or with more than half of their words in repeated runs,
    fail; all others are kept unless a cutoff of their language rejects them.
    Repeated rows are judged alike. Labels of unknown documents have no effect.
    """
    measured = cut_lineage(measure(docs))
    cutoffs = fit_cutoffs(measured, labels)
    return measured.drop("text_key").withColumn("base_failed", _base_failed()).withColumn("kept", _kept(cutoffs))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with all their columns."""
    cutoffs = fit_cutoffs(measure(docs), labels)
    schema = f"document {docs.schema.simpleString()}, stratum string, " + ", ".join(f"{name} long" for name in _MEASURES)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            text = pa.array(whole.column("document").field(at))
            for batch in slices(whole.append_column("text", text)):
                counts = [pa.array(x.astype(np.int64)) for x in _counts(batch.column("text"))]
                yield pa.record_batch([batch.column("document"), batch.column("stratum"), *counts],
                                      names=["document", "stratum", *_MEASURES])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), _stratum(docs).alias("stratum"))
    return rows.mapInArrow(run, schema).where(_kept(cutoffs)).select("document.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents, with cutoffs fitted to all labels."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
