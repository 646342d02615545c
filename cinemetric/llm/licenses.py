"""Licence notices in documents, recognised sentence by sentence.

Known sentences of licence texts have identifiers. A document becomes the sequence
of identifiers of its known sentences, and ordered rules match that sequence: whole
licence texts first, then notices that name a licence. A sentence belongs to the
first rule that matches it, so a full text is not reported again as a mere notice.
Sentences are compared word by word, so line breaks, comment marks and what stands
around them do not matter. All of it runs inside the row, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from cinemetric.llm.license_texts import RULES, SENTENCES

#: Every sentence of the given tables has one of these, so a text without them needs no closer look.
_SIGNS = (r"(?i)licen[cs]e|permi(?:t|ssion)|redistribut|public\W+domain|under\W+(?:MIT|ISC)\b|"
          r"\b(?:[AL]?GPL|MPL|EPL|BSD|Apache|CC|WTFPL|Creative)")
#: Words that turn the notice after them into its opposite, also with a verb between ("not licensed under").
_DENIALS = {"not", "never"}
#: Words between the licences of a choice, and how many words may open a notice.
_LINKS = {"or", "and", "the", "a", "at", "your", "option"}
_OPENING_WORDS = 8


def find_licenses(docs: DataFrame, sentences: Mapping[str, str] = SENTENCES,
                  rules: Sequence[tuple[str, Sequence[str]]] = RULES) -> DataFrame:
    """``doc_id, licenses, sentences`` of each document with a known licence.

    ``licenses`` names each licence once, in the order of the rules; ``sentences``
    are the identifiers found, in the order of the text. Case, punctuation and line
    breaks do not count. Where several known sentences begin at a word, the longest
    counts. In a choice such as "under A or B", B counts as if it had the opening of A.
    Documents without a licence, and null texts, have no row. Repeated rows
    have one each.

    ``sentences`` gives known sentences by identifier, one wording a line, and
    ``rules`` the licences by the identifiers that must follow each other.
    """
    wordings = [wording for lines in sentences.values() for wording in lines.split("\n")]
    signs = F.col("text").rlike(_SIGNS) if all(re.search(_SIGNS, x) for x in wordings) else F.col("text").isNotNull()
    schema = (StructType().add("doc_id", docs.schema["doc_id"].dataType)
              .add("licenses", ArrayType(StringType())).add("sentences", ArrayType(StringType())))
    tree = _Tree.of(sentences)
    return docs.select("doc_id", "text").where(signs).mapInArrow(lambda batches: _licensed(batches, tree, rules), schema)


def _words(text: str) -> list[str]:
    """Words in lower case; a plus behind a version number and a colon behind "license" are words too."""
    return re.findall(r"[a-z0-9]+|(?<=[0-9])\+|(?<=license):", text.lower().replace("licence", "license"))


@dataclass
class _Tree:
    """Known sentences by their words: the node after a node and a word, and the identifiers of those that end at a node."""

    after: dict[tuple[int, str], int] = field(default_factory=dict)
    ends: dict[int, str] = field(default_factory=dict)

    @classmethod
    def of(cls, sentences: Mapping[str, str]) -> _Tree:
        tree = cls()
        for name, wordings in sentences.items():
            for wording in wordings.split("\n"):
                node = 0
                for word in _words(wording):
                    node = tree.after.setdefault((node, word), len(tree.after) + 1)
                tree.ends[node] = name
        return tree

    def longest(self, words: list[str], at: int, node: int | None = 0) -> tuple[int, str | None]:
        """The longest known sentence that goes on from a node with the words at ``at``: its end and identifier."""
        end, found = at, None
        while at < len(words) and (node := self.after.get((node, words[at]))) is not None:
            at += 1
            if node in self.ends:
                end, found = at, self.ends[node]
        return end, found

    def recognise(self, words: list[str]) -> list[str]:
        """Identifiers of the known sentences, in the order of the text."""
        names = []
        at = 0
        while at < len(words):
            end, found = self.longest(words, at)
            if found and _DENIALS.isdisjoint(words[max(0, at - 2):at]):
                names.append(found)
                opening = self.openings(words[at:end])
                while (other := self.alternative(words, end, opening))[1]:
                    end = other[0]
                    names.append(other[1])
            at = max(end, at + 1)
        return names

    def openings(self, sentence: list[str]) -> list[int]:
        """Nodes that the first words of a notice lead to, also without some of them."""
        nodes = []
        for start in range(min(len(sentence), _OPENING_WORDS)):
            node: int | None = 0
            for word in sentence[start:_OPENING_WORDS]:
                node = self.after.get((node, word))
                if node is None:
                    break
                nodes.append(node)
        return nodes

    def alternative(self, words: list[str], at: int, openings: list[int]) -> tuple[int, str | None]:
        """The sentence that follows another one and a link such as "or", with the same opening."""
        start = at
        while start < len(words) and words[start] in _LINKS:
            start += 1
        if start == at:
            return at, None
        return max((self.longest(words, start, node) for node in openings), key=lambda x: (x[1] is not None, x[0]),
                   default=(at, None))


def _licensed(batches: Iterator[pa.RecordBatch], tree: _Tree,
              rules: Sequence[tuple[str, Sequence[str]]]) -> Iterator[pa.RecordBatch]:
    patterns = [(name, "".join(f"<{part}>" for part in parts)) for name, parts in rules]
    for batch in batches:
        rows, licenses, found = [], [], []
        for row, text in enumerate(batch.column("text")):
            names = tree.recognise(_words(text.as_py() or ""))
            rest = "".join(f"<{name}>" for name in names)
            matched = []
            for name, parts in patterns if names else ():
                if parts in rest:
                    matched.append(name)
                    rest = rest.replace(parts, "|")
            if matched:
                rows.append(row)
                licenses.append(list(dict.fromkeys(matched)))
                found.append(names)
        texts = pa.list_(pa.string())
        yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(licenses, texts),
                               pa.array(found, texts)], names=["doc_id", "licenses", "sentences"])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
