"""A hashed maximum-entropy language model, trained and applied on Spark.

The model predicts each word from the two words before it. The most frequent words
are symbols of their own; all others are hashed by their last letters into a few
symbols. The softmax has three factors: first the class of the next symbol, then the
symbol within its class, then, for the hashed words, the word itself. Features of the
first are the last word, the word before it (a skip feature) and a hash of both; the
feature of the second is the last word.

Features of the third are a word's count and every pair of words that training texts
repeat. Their number grows with the texts, so these weights stay in a Spark table: the
most frequent ones go to all tasks, the others are joined to the texts that need them.
A bitmap of fixed size tells most pairs without a weight before the join. Pairs are hashed
to 31 bits for the first word and 32 for the second; words that share a hash share weights.

Each training pass turns all texts into counts of fixed size, so every gradient
step runs on Spark over the counts instead of the texts. Tasks share these by last word
and own the weights of their words; only the skip feature's few weights are added up
over all of them. A pair's weight depends on the counts of its own context alone, so
tasks train it where its row lies. Beside it, a smoothed unigram model of the whole vocabulary gives a
base score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.tallies import BLOCKS, add_up, pack
from cinemetric.llm.words import Words, mix, slices, split_words
from cinemetric.session import cut_lineage, scratch_path, shared_dir

#: Symbols are 960 frequent words and 64 groups of others, in 32 classes.
SYMBOLS, GROUPS, CLASSES = 1024, 64, 32
#: Buckets for the hash of the last word and the class of the one before.
PAIRS = 8192
STEPS = 12
#: Parts of the symbols, by last word, that tasks train side by side.
PARTS = 8
_PART = SYMBOLS // PARTS
#: Most words whose counts every task gets, and most pairs and contexts; the others are joined.
FREQUENT = 1 << 18
#: Bits of the bitmap of all pairs and contexts with a weight, as a power of two.
BITMAP = 26
#: Further words in each context, spread like all words: the prior of the pair weights.
PRIOR = 5.0
_TOP = SYMBOLS - GROUPS
#: The hash that stands for the end of a text, also as the context of the first word.
END = np.uint64(0x0123456789ABCDEF)


@dataclass
class Model:
    """Counts of frequent words, the symbols, the log10 probabilities of their factors, and frequent pairs' weights."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    vocabulary: int
    top: np.ndarray
    top_symbol: np.ndarray
    group_size: np.ndarray = field(default_factory=lambda: np.ones(GROUPS))
    classes: np.ndarray = field(default_factory=lambda: np.arange(SYMBOLS) % CLASSES)
    class_log: np.ndarray = field(default_factory=lambda: np.zeros((SYMBOLS, CLASSES, CLASSES)))
    symbol_log: np.ndarray = field(default_factory=lambda: np.zeros((SYMBOLS, SYMBOLS)))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    pair_log: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weighted: np.ndarray = field(default_factory=lambda: np.zeros(1 << BITMAP - 6, np.uint64))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every row: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    A text's words are lower-cased (A-Z) and followed by one end token; a null text
    is empty and has only that. The model learns from documents whose
    ``crc32(doc_id)`` leaves another remainder than 2 when divided by 7; the others
    are held out. Scores are log10 probabilities of the whole text. Repeated rows
    count and are scored each; a null ``doc_id`` counts as an empty one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", _held_out().alias("held_out"))
    train = docs.where("not held_out").select("text")
    counts = _stored(train.mapInArrow(
        lambda batches: _count(batches, ("word", "ending"), lambda words: _tokens(words)[:2]), "word long, ending long, n long",
    ).groupBy("word").agg(F.max("ending").alias("ending"), F.sum("n").alias("n")))
    model = _train(train, counts)
    weights = _stored(_pair_weights(train, counts, model))
    model.pairs, model.pair_log = _sorted(_most_frequent(weights).select("key", "weight"))
    bits = weights.groupBy(F.shiftright("bit", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, bit & 63))").alias("bits")).toArrow()
    model.weighted[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    scored = _stored(numbered.mapInArrow(
        lambda batches: _score(batches, model),
        "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, model double, rare array<long>"))
    none = F.lit(0.0)
    table = counts.select(F.col("word").alias("key"), F.log10(F.col("n") + 1).alias("part"), F.lit(True).alias("is_word")).union(
        weights.select("key", "weight", F.lit(False)))
    rare = scored.select("row", F.explode("rare").alias("key")).join(table, "key").groupBy("row").agg(
        F.count_if("is_word").alias("known"), F.sum(F.when(F.col("is_word"), F.col("part"))).alias("base_part"), F.sum("part").alias("part"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("base_part", none)).alias("base_score"),
        (F.col("model") + F.coalesce("part", none)).alias("score"))


def _stored(df: DataFrame) -> DataFrame:
    """Write rows once to the shared folder, if there is one, and read them from there."""
    spark = df.sparkSession
    if not shared_dir(spark):
        return df
    path = scratch_path(spark, "language-model")
    df.write.parquet(path)
    return spark.read.parquet(path)


def _held_out() -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, their endings, and where each text starts."""
    starts = words.first + np.arange(len(words.first))
    place = np.arange(len(words.hashes)) + words.owner
    hashes = np.full(starts[-1], END)
    hashes[place] = words.hashes
    endings = np.zeros(len(hashes), dtype=np.int64)
    last = words.data[words.end - 1].astype(np.int64)
    before = words.data[np.maximum(words.end - 2, words.start)].astype(np.int64)
    endings[place] = (last * 31 + before) % GROUPS
    return hashes, endings, starts


def _count(batches: Iterator[pa.RecordBatch], names: tuple[str, ...],
           keys: Callable[[Words], tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
    """Count equal keys, a few million at a time; what ``keys`` gives beside a key depends on it alone."""
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> pa.RecordBatch:
        first, *others = (np.concatenate(x) for x in zip(*held, strict=True))
        held.clear()
        if others:
            key, at, n = np.unique(first, return_index=True, return_counts=True)
            others = [x[at] for x in others]
        else:
            key, n = np.unique(first, return_counts=True)
        return pa.record_batch([pa.array(x.view(np.int64)) for x in (key, *others, n)], names=[*names, "n"])

    for whole in batches:
        for batch in slices(whole):
            held.append(keys(split_words(batch.column("text"), fold=True)))
            if sum(len(x[0]) for x in held) > 2_000_000:
                yield flush()
    if held:
        yield flush()


def _most_frequent(table: DataFrame) -> DataFrame:
    """The rows of the highest ``n``, at most ``FREQUENT`` of them."""
    scale = F.floor(F.log2("n") * 8).cast("int")
    scales = table.groupBy(scale.alias("scale")).count().orderBy("scale").collect()
    least, rows = 0, sum(row["count"] for row in scales)
    for row in scales:
        if rows <= FREQUENT:
            break
        least, rows = row.scale + 1, rows - row["count"]
    return table.where(scale >= least)


def _sorted(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes in order, and the value of each."""
    keys, values = (column.to_numpy() for column in table.toArrow().columns)
    order = np.argsort(keys.view(np.uint64))
    return keys.view(np.uint64)[order], values[order]


def _train(train: DataFrame, counts: DataFrame) -> Model:
    """Fit the model; only arrays of fixed size reach the driver."""
    totals = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words")).first()
    word, n = _sorted(_most_frequent(counts).select("word", "n"))
    top = word[np.lexsort((word, -n))[:_TOP]]
    top = np.union1d(top[:_TOP - 1] if END not in top else top, [END])
    model = Model(word, n, totals.tokens or 0, totals.words, top, np.arange(len(top)))
    ending = counts.where(~F.col("word").isin([int(x) for x in top.view(np.int64)])).groupBy("ending").agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    for row in ending:
        model.group_size[row.ending] = row.n + row.words + 1

    follows = _tally(train, model, lambda a, b, c: b * SYMBOLS + c, SYMBOLS * SYMBOLS).reshape(SYMBOLS, SYMBOLS)
    model.classes = _cluster(follows)
    classes = model.classes
    contexts = _tally(train, model, lambda a, b, c: (b * CLASSES + classes[a]) * CLASSES + classes[c],
                      SYMBOLS * CLASSES * CLASSES).reshape(SYMBOLS, CLASSES, CLASSES)
    model.class_log = _fit_classes(train.sparkSession, contexts)
    model.symbol_log = _fit_symbols(train.sparkSession, follows, classes)
    return model


def _symbols(model: Model, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(model.top, hashes), len(model.top) - 1)
    return np.where(model.top[at] == hashes, model.top_symbol[at], _TOP + endings)


def _contexts(symbols: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols one and two places before each token; before a text, ends."""
    one, two = np.roll(symbols, 1), np.roll(symbols, 2)
    first = starts[:-1]
    one[first] = end
    two[first] = end
    two[np.minimum(first + 1, len(two) - 1)] = end
    return one, two


def _end_symbol(model: Model) -> int:
    return int(np.searchsorted(model.top, END))


def _tally(train: DataFrame, model: Model, cell, size: int) -> np.ndarray:
    """Count all training tokens by ``cell(second last, last, next symbol)``."""
    top = Model(np.zeros(0), np.zeros(0), 0, 0, model.top, model.top_symbol)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, dtype=np.int64)
        for whole in batches:
            for batch in slices(whole):
                hashes, endings, starts = _tokens(split_words(batch.column("text"), fold=True))
                symbols = _symbols(top, hashes, endings)
                one, two = _contexts(symbols, starts, _end_symbol(top))
                np.add.at(counts, cell(two, one, symbols), 1)
        yield pack(counts)

    return add_up(train.mapInArrow(run, BLOCKS), size)


def _cluster(follows: np.ndarray) -> np.ndarray:
    """Classes of equal size, of symbols that follow similar words."""
    total = max(1, follows.sum())
    expected = np.outer(follows.sum(axis=1), follows.sum(axis=0)) / total
    surprise = np.log((follows + 1) / (expected + 1))
    _, _, axes = np.linalg.svd(surprise, full_matrices=False)
    classes = np.zeros(SYMBOLS, dtype=np.int64)
    for half in np.array_split(np.argsort(axes[0], kind="stable"), 4):
        for quarter in np.array_split(half[np.argsort(axes[1][half], kind="stable")], 4):
            parts = np.array_split(quarter[np.argsort(axes[2][quarter], kind="stable")], CLASSES // 16)
            for part in parts:
                classes[part] = classes.max() + 1
    return classes - 1


def _pair_buckets() -> np.ndarray:
    """The hashed feature of each (last symbol, class of the one before); each part has buckets of its own."""
    own = mix(np.arange(SYMBOLS * CLASSES, dtype=np.uint64)) % np.uint64(PAIRS // PARTS)
    return own.astype(np.int64).reshape(SYMBOLS, CLASSES) + np.arange(SYMBOLS)[:, None] // _PART * (PAIRS // PARTS)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=-1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=-1, keepdims=True))


def _in_parts(spark: SparkSession, counts: np.ndarray) -> DataFrame:
    """Counts by last symbol, a row per part."""
    rows = [(k, counts[k * _PART:(k + 1) * _PART].astype(np.int64).tobytes()) for k in range(PARTS)]
    return cut_lineage(spark.createDataFrame(rows, "part int, counts binary").repartition(PARTS, "part"))


def _moved(weight: np.ndarray, seen: np.ndarray, expected: np.ndarray, rate: float, calm: float) -> np.ndarray:
    """One gradient step: observed minus expected counts, scaled by each weight's curvature."""
    return weight + rate * (seen - expected) / (seen + expected + calm)


def _fit_classes(spark: SparkSession, contexts: np.ndarray) -> np.ndarray:
    """Gradient steps for the class factor."""
    pairs, buckets = _pair_buckets(), PAIRS // PARTS
    total = contexts.sum(axis=(0, 1)) + 1.0
    last, skip = np.zeros((SYMBOLS, CLASSES), np.float32), np.zeros((CLASSES, CLASSES))
    both, bias = np.zeros((PAIRS, CLASSES), np.float32), np.log(total / total.sum())

    def logits(part: slice) -> np.ndarray:
        return bias + last[part, None, :] + skip[None, :, :] + both[pairs[part]]

    data = _in_parts(spark, contexts)
    for _ in range(STEPS):
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                    part, own = slice(k * _PART, (k + 1) * _PART), slice(k * buckets, (k + 1) * buckets)
                    seen = np.frombuffer(counts, dtype=np.int64).reshape(-1, CLASSES, CLASSES)
                    expected = np.exp(_log_softmax(logits(part))) * seen.sum(axis=2, keepdims=True)
                    hashed = np.zeros((2, buckets, CLASSES))
                    np.add.at(hashed[0], pairs[part] - own.start, seen)
                    np.add.at(hashed[1], pairs[part] - own.start, expected)
                    results = [_moved(last[part], seen.sum(axis=1), expected.sum(axis=1), 2 / 3, 10).astype(np.float32),
                               _moved(both[own], *hashed, 2 / 3, 10).astype(np.float32), expected.sum(axis=0)]
                    yield pa.record_batch([pa.array([k], pa.int32()), *(pa.array([x.tobytes()]) for x in results)],
                                          names=["part", "last", "both", "skip"])

        rows = data.mapInArrow(step, "part int, last binary, both binary, skip binary").collect()
        rows.sort(key=lambda r: r.part)
        last, both = (np.frombuffer(b"".join(r[c] for r in rows), np.float32).reshape(-1, CLASSES) for c in ("last", "both"))
        skip = _moved(skip, contexts.sum(axis=0), sum(np.frombuffer(r["skip"]).reshape(CLASSES, CLASSES) for r in rows), 2 / 3, 10)
    return (_log_softmax(logits(slice(None))) / np.log(10)).astype(np.float32)


def _fit_symbols(spark: SparkSession, follows: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Gradient steps for the factor within a class; every weight belongs to one part.

    The prior is 20 further words in each class, spread like all words.
    """
    smooth = 20.0
    in_class = np.equal(classes[:, None], np.arange(CLASSES)).astype(float)
    share = follows.sum(axis=0) + 0.5
    share = share / (share @ in_class)[classes]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                seen = np.frombuffer(counts, dtype=np.int64).reshape(-1, SYMBOLS) + smooth * share
                total = (seen @ in_class)[:, classes]
                weight = np.log(share) + np.zeros_like(seen)
                for _ in range(2 * STEPS):
                    odds = np.exp(weight)
                    weight = _moved(weight, seen, total * odds / (odds @ in_class)[:, classes], 2, 0)
                log = (weight - np.log((np.exp(weight) @ in_class)[:, classes])) / np.log(10)
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([log.astype(np.float32).tobytes()])], names=["part", "log"])

    rows = sorted(_in_parts(spark, follows).mapInArrow(train, "part int, log binary").collect(), key=lambda r: r.part)
    return np.frombuffer(b"".join(r.log for r in rows), np.float32).reshape(SYMBOLS, SYMBOLS)


def _pair_keys(hashes: np.ndarray, endings: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the key of it and the word before, and that of its group and the word before."""
    before = np.roll(hashes, 1)
    before[starts[:-1]] = END
    before >>= np.uint64(33)
    group = endings.astype(np.uint64)
    return before << np.uint64(32) | hashes >> np.uint64(38) << np.uint64(6) | group, ~(before << np.uint64(6) | group)


def _pair_weights(train: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """``key, n, weight, bit`` of each repeated pair that ends in a hashed word, and of each repeated context of such words.

    A context is the word before and the group of the next one. Its weight is the share
    left to the prior, to which pairs seen once are given too; a pair's weight comes on top.
    """
    top = Model(np.zeros(0), np.zeros(0), 0, 0, model.top, model.top_symbol)

    def keys(words: Words) -> tuple[np.ndarray]:
        hashes, endings, starts = _tokens(words)
        hashed = _symbols(top, hashes, endings) >= _TOP
        return (np.concatenate([x[hashed] for x in _pair_keys(hashes, endings, starts)]),)

    repeated = _stored(train.mapInArrow(lambda batches: _count(batches, ("key",), keys), "key long, n long")
                           .groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    pairs = repeated.where("key >= 0")
    # Joined on expressions, pairs move without a column for each part of their key.
    word_of, context_of = F.expr("key & 4294967295"), F.expr("~(shiftleft(shiftright(key, 32), 6) | (key & 63))")
    left = F.col("total") - F.coalesce("in_pairs", F.lit(0)) + PRIOR
    contexts = repeated.where("key < 0").select(F.col("key").alias("context"), F.col("n").alias("total")).join(
        pairs.groupBy(context_of.alias("context")).agg(F.sum("n").alias("in_pairs")), "context", "left").select("context", "total", left.alias("left"))
    words = counts.groupBy(F.expr("shiftleft(shiftrightunsigned(word, 38), 6) | ending").alias("word")).agg(F.sum(F.col("n") + 1).alias("uses"))
    sizes = F.array(*[F.lit(float(x)) for x in model.group_size])
    prior = F.col("left") * F.col("uses") / F.element_at(sizes, F.expr("int(key & 63) + 1"))
    return pairs.join(words, word_of == F.col("word")).join(contexts, context_of == F.col("context")).select("key", "n", (F.col("n") + prior).alias("seen"), prior.alias("expected")).union(
        contexts.select("context", "total", "left", F.col("total") + PRIOR)).mapInArrow(_fit_pairs, "key long, n long, weight double, bit int")


def _fit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gradient steps for weights that no other weight of their context changes."""
    for batch in batches:
        seen, expected = (batch.column(name).to_numpy() for name in ("seen", "expected"))
        weight = np.zeros(len(seen))
        for _ in range(2 * STEPS):
            weight = _moved(weight, seen, expected * np.exp(weight), 2, 0)
        bit = _bit(batch.column("key").to_numpy().view(np.uint64)).astype(np.int32)
        yield pa.record_batch([batch.column("key"), batch.column("n"), pa.array(weight / np.log(10)), pa.array(bit)],
                              names=["key", "n", "weight", "bit"])


def _bit(keys: np.ndarray) -> np.ndarray:
    """The place of each key in the bitmap."""
    return mix(keys) >> np.uint64(64 - BITMAP)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes are among the sorted keys, and their values (others: 0)."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=bool), np.zeros(len(wanted))
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    known = keys[at] == wanted
    return known, np.where(known, values[at], 0.0)


def _score(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    """Sum both scores of each text; words, pairs and contexts that are not at hand are listed as rare."""
    whole_count = np.log10(model.tokens + model.vocabulary + 1)
    group_log = np.log10(model.group_size)
    count_log = np.log10(model.counts + 1)
    end = _end_symbol(model)
    for whole in batches:
        for batch in slices(whole):
            hashes, endings, starts = _tokens(split_words(batch.column("text"), fold=True))
            symbols = _symbols(model, hashes, endings)
            one, two = _contexts(symbols, starts, end)
            known, seen = _look_up(model.words, count_log, hashes)
            hashed = np.flatnonzero(symbols >= _TOP)
            place, key = [np.flatnonzero(~known)], [hashes[~known]]
            in_group = seen[hashed] - group_log[endings[hashed]]
            for keys in _pair_keys(hashes, endings, starts):
                at_hand, weight = _look_up(model.pairs, model.pair_log, keys[hashed])
                in_group += weight
                other = hashed[~at_hand]
                bit = _bit(keys[other])
                other = other[model.weighted[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) > 0]
                place.append(other)
                key.append(keys[other])
            score = model.class_log[one, model.classes[two], model.classes[symbols]].astype(np.float64)
            score += model.symbol_log[one, symbols]
            score[hashed] += in_group
            place, rare = np.concatenate(place), np.concatenate(key)
            order = np.argsort(place, kind="stable")
            edges = np.searchsorted(place[order], starts).astype(np.int32)
            yield pa.record_batch([
                batch.column("row"), batch.column("doc_id"), batch.column("held_out"),
                pa.array(np.diff(starts)), pa.array(np.add.reduceat(known, starts[:-1]).astype(np.int64)),
                pa.array(np.add.reduceat(seen - whole_count, starts[:-1])), pa.array(np.add.reduceat(score, starts[:-1])),
                pa.ListArray.from_arrays(pa.array(edges), pa.array(rare[order].view(np.int64)))],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model", "rare"])


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model learned from six sevenths of them."""
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
