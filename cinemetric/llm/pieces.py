"""SentencePiece encoding and decoding in numpy, many words at a time.

A text becomes one flat array of symbols, one per character. It falls into words where
two neighbouring characters never stand together in any piece, so no merge can cross
there. Every distinct word of a batch is encoded once. In each round, every word finds
the best rank among its pairs and merges the places that have it, from left to right;
then the arrays are compacted. It ends when no pair of any word is a piece.

The model is of kind BPE with byte fallback; its normaliser puts a space before a text
and writes spaces as U+2581, and changes nothing else.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from cinemetric.llm.words import mix, slices

MODEL = "piece_bpe_32k.model"
_SPACE = "▁"
#: Characters without a piece of their own are symbols from here on, by code point.
_CHARACTERS = 1 << 20
#: The rank of two neighbours that are no piece.
_NEVER = np.iinfo(np.int32).max


def _spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions of all ranges ``start[i]`` to ``start[i] + length[i]``, one after another."""
    upto = np.cumsum(length)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(start - (upto - length), length)


class PieceCoder:
    """Encodes and decodes texts with the pieces of one model file."""

    def __init__(self, model: bytes) -> None:
        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        numbers = range(reader.get_piece_size())
        self._begin, self._end = reader.bos_id(), reader.eos_id()
        names = {reader.id_to_piece(i): i for i in numbers
                 if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i))}
        scores = sorted({-reader.get_score(i) for i in names.values()})
        rank = {score: place for place, score in enumerate(scores)}

        letters = sorted(set("".join(names)))
        self._letter = np.zeros(0x110000, dtype=np.int32)
        self._letter[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        self._together = np.zeros((len(letters) + 1, len(letters) + 1), dtype=bool)
        for name in names:
            codes = self._letter[[ord(x) for x in name]]
            self._together[codes[:-1], codes[1:]] = True
        self._symbol = np.arange(0x110000, dtype=np.int64) + _CHARACTERS
        for name, number in names.items():
            if len(name) == 1:
                self._symbol[ord(name)] = number

        def symbol(part: str) -> int | None:
            return int(self._symbol[ord(part)]) if len(part) == 1 else names.get(part)

        pairs = {}
        for name, number in names.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank[-reader.get_score(number)], number
        self._known = pairs
        self._pairs = np.array(sorted(pairs), dtype=np.int64)
        self._rank, self._merged = np.array([pairs[x] for x in self._pairs.tolist()], dtype=np.int64).reshape(-1, 2).T
        # Pieces that can go on merging before other pairs of the rank that they came from.
        own = np.full(max(_CHARACTERS, len(numbers)), -1, dtype=np.int64)
        own[list(names.values())] = [rank[-reader.get_score(i)] for i in names.values()]
        self._hasty = np.zeros(len(own), dtype=bool)
        for side in (self._pairs >> 32, self._pairs & 0xFFFFFFFF):
            piece = side < _CHARACTERS
            self._hasty[side[piece][self._rank[piece] <= own[side[piece]]]] = True

        bytes_of = [name.replace(_SPACE, " ").encode() for name in map(reader.id_to_piece, numbers)]
        self._byte = np.zeros(256, dtype=np.int64)
        for i in numbers:
            if reader.is_byte(i):
                value = int(reader.id_to_piece(i)[3:5], 16)
                bytes_of[i], self._byte[value] = bytes([value]), i
            elif reader.is_control(i):
                bytes_of[i] = b""
        self._length = np.array([len(x) for x in bytes_of])
        self._offset = np.cumsum(self._length) - self._length
        self._text = np.frombuffer(b"".join(bytes_of), dtype=np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts there (and the last one ends)."""
        joined = "".join(_SPACE + x for x in texts if x).replace(" ", _SPACE)
        codes = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        length = np.array([len(x) + 1 if x else 0 for x in texts], dtype=np.int64)
        text_start = np.cumsum(length) - length
        ids, word_start, ids_of_word = self._words(codes, text_start[length > 0])
        first = np.searchsorted(word_start, np.append(text_start, len(codes)))
        upto = np.concatenate([[0], np.cumsum(ids_of_word)])[first]
        edges = upto + 2 * np.arange(len(texts) + 1)
        found = np.empty(edges[-1], dtype=np.int64)
        found[edges[:-1]], found[edges[1:] - 1] = self._begin, self._end
        found[np.arange(len(ids)) + np.repeat(2 * np.arange(len(texts)) + 1, np.diff(upto))] = ids
        return found, edges

    def decode(self, ids: np.ndarray, edges: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each range of ids that ``encode`` gave."""
        length = self._length[ids]
        data = self._text[_spread(self._offset[ids], length)].tobytes()
        upto = np.concatenate([[0], np.cumsum(length)])[edges].tolist()
        return [data[a:b].removeprefix(b" ") for a, b in zip(upto, upto[1:])]

    def _words(self, codes: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all characters, the start of every word, and the number of its ids."""
        if not len(codes):
            return codes, codes, codes
        letters = self._letter[codes]
        apart = np.ones(len(codes), dtype=bool)
        apart[1:] = ~self._together[letters[:-1], letters[1:]]
        apart[text_start] = True
        start = np.flatnonzero(apart)
        length = np.diff(np.append(start, len(codes)))
        place = np.arange(len(codes)) - np.repeat(start, length)
        key = np.add.reduceat(mix((codes + 1 | place << 32).astype(np.uint64)), start)
        _, example, word = np.unique(key, return_index=True, return_inverse=True)
        symbols = self._symbol[codes[_spread(start[example], length[example])]]
        ids, owner = self._with_bytes(*self._merge(symbols, np.repeat(np.arange(len(example)), length[example])))
        size = np.bincount(owner, minlength=len(example))
        return ids[_spread((np.cumsum(size) - size)[word], size[word])], start, size[word]

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank and the symbol that pairs of neighbours merge into."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pair, self._rank[at], _NEVER), self._merged[at]

    def _merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pairs of every word, round by round, until none is left."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = np.full(len(symbols), _NEVER), np.zeros(len(symbols), dtype=np.int64)
        rank[:-1], merged[:-1] = self._look_up(symbols[:-1], symbols[1:])
        rank[:-1][owner[:-1] != owner[1:]] = _NEVER
        for turn in count(1):
            if not len(symbols):
                break
            start = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, start), np.diff(np.append(start, len(owner))))
            open_words = best < _NEVER
            if not open_words.all():
                done.append((symbols[~open_words], owner[~open_words]))
                symbols, owner, rank, merged, best = (x[open_words] for x in (symbols, owner, rank, merged, best))
                if not len(symbols):
                    break
            if turn % 64 == 0 and ((rank == best) | (rank == _NEVER)).all():
                done += [self._from_left(symbols[owner == word], word) for word in np.unique(owner)]
                break
            at = self._next_merges(symbols, owner, np.flatnonzero(rank == best), rank, merged)
            symbols[at] = merged[at]
            kept = np.ones(len(symbols), dtype=bool)
            kept[at + 1] = False
            at -= np.arange(len(at))
            symbols, owner, rank, merged = (x[kept] for x in (symbols, owner, rank, merged))
            near = np.zeros(len(symbols), dtype=bool)
            near[at] = near[np.maximum(at - 1, 0)] = True
            changed = np.flatnonzero(near)
            rank[changed] = _NEVER
            changed = changed[changed < len(symbols) - 1]
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed], merged[changed] = self._look_up(symbols[changed], symbols[changed + 1])
        if not done:
            return symbols, owner
        symbols, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], owner[order]

    def _from_left(self, symbols: np.ndarray, word: int) -> tuple[np.ndarray, np.ndarray]:
        """Merge a long word whose pairs all have one rank, such as a run of spaces, in one pass."""
        none = _NEVER, 0
        rest, found = symbols.tolist()[::-1], []
        while rest:
            found.append(rest.pop())
            while True:
                left = self._known.get(found[-2] << 32 | found[-1], none) if len(found) > 1 else none
                right = self._known.get(found[-1] << 32 | rest[-1], none) if rest else none
                if left == right == none:
                    break
                if left[0] <= right[0]:
                    found[-2:] = [left[1]]
                else:
                    found[-1], _ = right[1], rest.pop()
        return np.array(found), np.full(len(found), word)

    def _next_merges(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray, rank: np.ndarray,
                     merged: np.ndarray) -> np.ndarray:
        """Which of a word's best pairs merge in this round: from the left, without overlaps.

        A merged symbol may form a new pair with a neighbour that comes before the remaining
        places. Then these wait for the next round.
        """
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        in_run = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
        at = at[in_run % 2 == 0]
        sooner = self._hasty[merged[at]]
        unsure = np.flatnonzero(sooner)
        spot, whole = at[unsure], merged[at[unsure]]
        left = symbols[spot - 1]
        touching = (unsure > 0) & (at[unsure - 1] == spot - 2)
        left[touching] = merged[spot[touching] - 2]
        after = np.minimum(spot + 2, len(symbols) - 1)
        sooner[unsure] = (spot > 0) & (owner[spot - 1] == owner[spot]) & (self._look_up(left, whole)[0] <= rank[spot])
        sooner[unsure] |= (spot + 2 < len(symbols)) & (owner[after] == owner[spot]) & (
            self._look_up(whole, symbols[after])[0] <= rank[spot])
        earlier = np.cumsum(sooner) - sooner
        first = np.searchsorted(owner[at], owner[at])
        return at[earlier == earlier[first]]

    def _with_bytes(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of symbols; a character without a piece becomes the ids of its UTF-8 bytes."""
        code = symbols - _CHARACTERS
        length = np.where(code < 0, 1, 1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))
        place = _spread(np.zeros(len(length), dtype=np.int64), length)
        symbols, code, owner, length = (np.repeat(x, length) for x in (symbols, code, owner, length))
        part = np.maximum(code, 0) >> 6 * (length - 1 - place)
        lead = np.array([0, 0, 0xC0, 0xE0, 0xF0])[length]
        return np.where(code < 0, symbols, self._byte[np.where(place > 0, 0x80 | part & 0x3F, lead | part & 0xFF)]), owner


_LOADED: dict[bytes, PieceCoder] = {}


def _coder(model: bytes) -> PieceCoder:
    """The coder of a model, built once in each Python worker."""
    if model not in _LOADED:
        _LOADED[model] = PieceCoder(model)
    return _LOADED[model]


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """The model file's content, from ``folder`` or else ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, ids`` for every row: the piece ids of its whole text, with begin and end.

    A null or empty text has only these two. Repeated rows and rows without ``doc_id``
    are encoded like all others; other columns are not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                ids, edges = _coder(model).encode(batch.column("text").fill_null("").to_pylist())
                yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(
                    pa.array(edges.astype(np.int32)), pa.array(ids.astype(np.int32)))], names=["doc_id", "ids"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """Digests of each text's piece ids and of what they decode to, for the same rows as ``encode``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                ids, edges = _coder(model).encode(batch.column("text").fill_null("").to_pylist())
                packed, decoded = memoryview(ids.astype("<u4")), _coder(model).decode(ids, edges)
                yield pa.record_batch([
                    batch.column("doc_id"), pa.array(np.diff(edges)),
                    pa.array([hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(edges, edges[1:])], pa.string()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string())],
                    names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into pieces and decode them again."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), read_model())
