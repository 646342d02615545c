"""Exact byte-pair encoding in linear time, and decoding by an offset table.

Merging pairs in order of rank takes many passes over a word. This encoder goes
once from left to right: it takes the longest vocabulary entry at each position
(all entries are found in one Aho-Corasick pass) and keeps it only if merging
would really leave it next to the entry before. That is looked up in the merge
table. If not, it tries shorter entries, and then takes back the one before.

The vocabulary file is a ``tokenizer.json`` of kind BPE with a byte-level
alphabet and an end-of-word suffix. White space separates words and is not kept.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from cinemetric.llm.words import slices

VOCABULARY = "word_bpe_49k.json"
#: Distinct words whose encoding a worker remembers before it starts anew.
REMEMBERED = 300_000
#: Stands for the end of a word inside the automaton; no byte-level letter is a line break.
_END = "\n"


class WordEncoder:
    """Encodes words with the vocabulary and merges of one tokenizer file."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        model, suffix = parts["model"], parts["model"]["end_of_word_suffix"]
        reader = Tokenizer.from_str(definition)
        self._normalize, self._split = reader.normalizer.normalize_str, reader.pre_tokenizer.pre_tokenize_str
        # In ASCII text without white space, normalising only lower-cases.
        self._ascii_pieces = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._special = {x["content"]: x["id"] for x in parts["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None

        def key(entry: str) -> str:
            return entry[:-len(suffix)] + _END if entry.endswith(suffix) and entry != suffix else entry

        ids = {key(entry): number for entry, number in model["vocab"].items()}
        self._length = {number: len(entry) for entry, number in ids.items()}
        self._merged: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._rank = dict.fromkeys(ids.values(), -1)
        for rank, (left, right) in enumerate(model["merges"]):
            pair = ids[key(left)], ids[key(right)]
            whole = ids[key(left + right)]
            self._merged[pair] = whole
            if whole not in self._halves:
                self._halves[whole], self._rank[whole] = pair, rank
        reachable = {entry: number for entry, number in ids.items()
                     if number in self._halves or len(entry.removesuffix(_END)) == 1}
        self._shorter = {
            number: next((reachable[entry[:n]] for n in range(len(entry) - 1, 0, -1) if entry[:n] in reachable), None)
            for entry, number in reachable.items()}
        self._entries = ahocorasick.Automaton()
        for entry, number in reachable.items():
            self._entries.add_word(entry, (len(entry), number))
        self._entries.make_automaton()
        self._known: dict[str, bytes] = {}
        self._pieces: dict[str, list[int]] = {}
        self._apart: dict[tuple[int, int], bool] = {}

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text, as little-endian unsigned 32-bit integers."""
        # str.split also cuts at 0x1C-0x1F, which are ordinary characters here.
        plain = not any(c in text for c in "\x1c\x1d\x1e\x1f")
        known, found = self._known, []
        for word in text.split() if plain else re.findall(r"[^ \t-\r]+", text):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = known[word] = self._encode_chunk(word)
            found.append(ids)
        return b"".join(found)

    def _encode_chunk(self, chunk: str) -> bytes:
        ids: list[int] = []
        for part in self._special_pattern.split(chunk) if self._special_pattern else [chunk]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                plain = part.isascii() and part.isprintable()
                for piece in self._ascii_pieces(part.lower()) if plain else [
                        x for x, _ in self._split(self._normalize(part))]:
                    found = self._pieces.get(piece)
                    if found is None:
                        if len(self._pieces) >= REMEMBERED:
                            self._pieces.clear()
                        found = self._pieces[piece] = self._merge(piece + _END)
                    ids += found
        return np.array(ids, dtype="<u4").tobytes()

    def _merge(self, word: str) -> list[int]:
        longest: list[int | None] = [None] * (len(word) + 1)
        size = [0] * len(word)
        for end, (length, number) in self._entries.iter(word):
            start = end - length + 1
            if length > size[start]:
                size[start], longest[start] = length, number
        open_ends = [True] * (len(word) + 1)
        open_ends[len(word) - 1] = False  # the end mark belongs to the last letter
        tokens: list[int] = []
        at, token = 0, longest[0]
        while at < len(word):
            while token is not None:
                end = at + self._length[token]
                if open_ends[end] and (not tokens or self._may_follow(tokens[-1], token)):
                    break
                token = self._shorter[token]
            if token is not None:
                tokens.append(token)
                at, token = end, longest[end]
            else:
                open_ends[at] = False
                token = tokens.pop()
                at -= self._length[token]
        return tokens

    def _may_follow(self, left: int, right: int) -> bool:
        """``_stay_apart``, remembered."""
        answer = self._apart.get((left, right))
        if answer is None:
            if len(self._apart) >= REMEMBERED:
                self._apart.clear()
            answer = self._apart[left, right] = self._stay_apart(left, right)
        return answer

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two neighbours as they are.

        Undo the merges next to their border from the last to the first. If two
        parts that met there would have merged before the one just undone, the
        border could not have lasted.
        """
        rank, halves, merged = self._rank, self._halves, self._merged
        limit: float = float("inf")
        after_left = True
        while True:
            whole = merged.get((left, right))
            if whole is not None and (rank[whole] < limit or rank[whole] == limit and after_left):
                return False
            if rank[left] < 0 and rank[right] < 0:
                return True
            # Of equal merges the one further left comes first, so the right one is undone first.
            if rank[left] > rank[right]:
                limit, left, after_left = rank[left], halves[left][1], False
            else:
                limit, right, after_left = rank[right], halves[right][0], True


class Decoder:
    """Writes tokens by copying from one long string of all vocabulary entries."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        names = parts["model"]["vocab"] | {x["content"]: x["id"] for x in parts["added_tokens"]}
        entries = [b""] * (max(names.values()) + 1)
        for name, number in names.items():
            entries[number] = name.encode() + b" "
        self._start = np.concatenate([[0], np.cumsum([len(x) for x in entries])])
        self._text = np.frombuffer(b"".join(entries), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        """UTF-8 text of the tokens, separated by blanks."""
        length = self._start[ids + 1] - self._start[ids]
        upto = np.cumsum(length)
        source = np.arange(upto[-1] if len(ids) else 0) + np.repeat(self._start[ids] - (upto - length), length)
        return self._text[source][:-1].tobytes()


_LOADED: dict[str, tuple[WordEncoder, Decoder]] = {}


def _coders(definition: str) -> tuple[WordEncoder, Decoder]:
    """The coders of a tokenizer file, built once in each Python worker."""
    if definition not in _LOADED:
        _LOADED[definition] = WordEncoder(definition), Decoder(definition)
    return _LOADED[definition]


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The tokenizer file's content, from ``folder`` or else ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _encoded(batches: Iterator[pa.RecordBatch], definition: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    encoder, _ = _coders(definition)
    for whole in batches:
        for batch in slices(whole):
            yield batch, [encoder.encode(text or "") for text in batch.column("text").to_pylist()]


def encode(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id, ids`` for every row: the token ids of its whole text.

    A null or blank text has no tokens. Repeated rows and rows without ``doc_id``
    are encoded like all others; other columns are not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, packed in _encoded(batches, definition):
            edges = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
            ids = np.frombuffer(b"".join(packed), dtype="<u4").astype(np.int32)
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges), pa.array(ids))],
                                  names=["doc_id", "ids"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Digests of each text's token ids and of what they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _coders(definition)[1]
        for batch, packed in _encoded(batches, definition):
            decoded = [decoder.decode(np.frombuffer(x, dtype="<u4").astype(np.int64)) for x in packed]
            yield pa.record_batch([
                batch.column("doc_id"), pa.array([len(x) // 4 for x in packed], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in packed], pa.string()),
                pa.array([hashlib.sha256(x).hexdigest() for x in decoded], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents and decode them again."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary())
