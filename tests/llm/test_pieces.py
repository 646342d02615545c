"""Piece encoding against the library, on texts made up for the tests."""

import hashlib
import random

import sentencepiece

from cinemetric.llm import pieces


def made_up_texts() -> list[str | None]:
    rng = random.Random(7)
    letters = ["ab ", "aeinorst  ", "abcdefghijklmnopqrstuvwxyz ", "01 -=_", "éàß日本梦\n\t ", " ▁a"]
    mixed = ["".join(rng.choice(letters[k % 6]) for _ in range(rng.randint(0, 120))) for k in range(600)]
    odd = [None, "", " ", "  two  spaces ", "<s> </s> <0x0A>", "\x00\x01", "😀 é", " " * 5000 + "end", "x" * 3000, "word " * 300_000]
    return odd + mixed + mixed[:50]


def test_encoding_equals_the_library(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = [library.encode(t or "", add_bos=True, add_eos=True) for t in texts]
    found = pieces.encode(docs, model).collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in docs.collect()]
    assert [r.ids for r in found] == expected
    for r, ids in zip(pieces.round_trip(docs, model).collect(), expected):
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_vocabulary_entries_side_by_side():
    model = pieces.read_model()
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceCoder(model)
    rng = random.Random(8)
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, 32000)]
    texts = ["".join(rng.choices(names, k=rng.randint(1, 20))) for _ in range(5000)]
    ids, edges = coder.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(edges, edges[1:])] == library.encode(texts, add_bos=True, add_eos=True)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.encode(docs, pieces.read_model()).isEmpty() and pieces.round_trip(docs, pieces.read_model()).isEmpty()
