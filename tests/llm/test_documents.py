"""Text operators against brute-force versions, on small rows made up for the tests."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import textwrap
import zlib

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinemetric.llm import bpe, chat, decontamination, language_model, licenses, line_dedup, ngram_join, quality, sharding
from cinemetric.llm.url_filter import judge_urls
from cinemetric.llm.words import split_words

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, kept boolean, size long"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    names = ["".join(rng.choice("aeinorstÉß") for _ in range(rng.randint(1, 7))) for _ in range(300)]

    def prose(n):
        return "".join(rng.choice(names) + rng.choice([" ", " ", " ", "\n", ", "]) for _ in range(n))

    base = prose(120)
    copies = []
    for _ in range(90):
        words = base.split(" ")
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(names)
        copies.append(" ".join(words))
    menu = [prose(rng.randint(3, 80)) + "\n  Home | About \n" + prose(5) for _ in range(12)]
    odd = [None, "", " \n\t", "one", "a b c d", "A B c d", "\n\n", "x " * 3000, "tab\x0bbed\x1cword \x85 end"]
    return [prose(rng.randint(1, 150)) for _ in range(60)] + copies + [base] * 5 + menu + odd


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}", True, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text, fold=True):
    return re.findall(WORD, (text or "").translate(FOLD) if fold else text or "")


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()})
    smallest = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((smallest[a], smallest[b]))
            smallest = [low if x == high else x for x in smallest]
    want = {i: (len(sets[i]), smallest[i]) for i in range(len(texts))}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == want


def test_common_lines_go(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(FOLD)

    uses = collections.Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_common_lines(docs).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or uses[key(x)] < 10]
        assert got[i] == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_columns_with_clashing_names_are_kept(spark):
    names = ["_doc", "_row", "_at", "_line", "_lines", "_key", "_gone", "_here", "_text", "_document", "n_lines"]
    rows = [(i, f"menu\nown {i}", *range(len(names))) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    for r in line_dedup.drop_common_lines(docs).collect():
        assert (r.text, r.n_lines, r.n_dropped) == (f"own {r.doc_id}", 2, 1)
        assert [r[n] for n in names[:-1]] == list(range(len(names) - 1))


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality.measure(docs).collect()}
    for i, text in enumerate(texts):
        w, seen, copies, covered = words(text, False), set(), 0, set()
        for line in (text or "").split("\n"):
            if words(line):
                copies += line in seen
                seen.add(line)
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        for k in range(len(w) - 2):
            if runs[w[k], w[k + 1], w[k + 2]] > 1:
                covered |= {k, k + 1, k + 2}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(covered))


def test_cutoffs_keep_good_documents(spark):
    good, junk = " ".join(f"word{i}" for i in range(80)), " ".join(f"w{i}###" for i in range(80))
    rows = [(i, f"{good if i % 4 else junk} id{i}", "en") for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(6000)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.judge(docs, labels).where("kept").collect()}
    assert kept == {i for i in range(8000) if i % 4}
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == kept
    some = labels.where("doc_id < 1600")
    assert {r.doc_id for r in quality.judge(docs, some).where("kept").collect()} == kept
    few = labels.where("doc_id < 40")
    assert quality.judge(docs, few).where("kept").count() == 8000


def test_copies_prove_no_cutoff(spark):
    good, junk = " ".join(f"word{i}" for i in range(80)), " ".join(f"w{i}###" for i in range(80))
    texts = [f"{good if i % 4 else junk} id{i}" for i in range(1600)]

    def cutoffs(count, copies):
        rows = [(i + 10_000 * copy, texts[i], int(i % 4 > 0)) for i in range(count) for copy in range(copies)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
        return quality.fit_cutoffs(quality.measure(docs), docs.select("doc_id", "quality"))

    assert cutoffs(40, 30) == cutoffs(40, 1) == {}
    assert cutoffs(1600, 3) == cutoffs(1600, 1) != {}


def test_exact_bound_of_false_rejections():
    direct = sum(math.comb(500, k) * 0.02**k * 0.98 ** (500 - k) for k in range(3))
    assert quality._surely_below(2, 500, 0.02, direct * 1.001)
    assert not quality._surely_below(2, 500, 0.02, direct * 0.999)


def test_encoding_equals_the_library(docs, texts):
    definition = bpe.read_vocabulary()
    library = Tokenizer.from_str(definition)
    got = {r.doc_id: r.ids for r in bpe.encode(docs, definition).collect()}
    digests = {r.doc_id: r.decoded_sha256 for r in bpe.round_trip(docs, definition).collect()}
    encoder = bpe.WordEncoder(definition)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == ids
        assert digests[i] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    for text in ("aaaaaaaaaaaaaaaaaaaaa", "Don't<|endoftext|>STOP", "thethethethe123", "İstanbul ΑΣ é"):
        want = library.encode(text, add_special_tokens=False).ids
        assert memoryview(encoder.encode(text)).cast("I").tolist() == want


def test_language_model(docs, texts):
    got = {r.doc_id: r for r in language_model.score_texts(docs).collect()}
    tokens = [[*words(t), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    counts = collections.Counter(w for t, out in zip(tokens, held) if not out for w in t)
    total = sum(counts.values())
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(base)
    unseen = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = sharding.assign_shards(docs, 6).collect()
    size = collections.Counter()
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode()) + 16
        size[r.shard] += r.size
    # A document cannot be cut, so the shards may differ by the largest one.
    assert sorted(size) == list(range(6)) and max(size.values()) - min(size.values()) <= max(r.size for r in rows)
    for shard in size:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_leaks_are_found_in_edited_copies(spark):
    item = "The quick brown fox, having jumped over a very lazy dog, sleeps until the next cold morning comes."
    edited = item.upper().replace("LAZY", "tired").replace("COLD ", "")
    rows = [(1, f"intro words {item} and more"), (2, f"{'filler ' * 900}{edited}"), (3, "The quick brown fox, having a nap"),
            (4, None), (5, ""), (None, item)]
    benchmark = spark.createDataFrame([(7, item), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 7), (2, 7)}


def test_short_items_are_found_verbatim(spark):
    benchmark = spark.createDataFrame([(1, "Name four rivers!"), (2, "two words"), (3, "one"), (4, "a b a b")], "item_id long, text string")
    rows = [(1, "please name four rivers now"), (2, "name four big rivers"), (3, "Two, words"), (4, "one"), (5, "a b a"), (6, "x a b a b")]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id, r.score) for r in found.collect()} == {(1, 1, 100), (3, 2, 100), (6, 4, 100)}


def test_many_edited_copies_do_not_hide_each_other(spark):
    item = [f"word{i}" for i in range(30)]
    edited = " ".join("changed" if i in (4, 14, 24) else w for i, w in enumerate(item))
    rows = [(0, " ".join(item)), *((i, f"start{i} {edited} end{i}") for i in range(1, 13))]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r.doc_id: r.score for r in found.collect()} == {0: 100, **dict.fromkeys(range(1, 13), 85)}


def test_every_copy_that_scores_is_found(spark, monkeypatch):
    rng = random.Random(3)
    names = [f"name{i}" for i in range(40)]
    items = [[rng.choice(names) for _ in range(rng.randint(5, 25))] for _ in range(20)] + [[f"w{i}" for i in range(16)]]
    texts = [["new" if i in (4, 9, 14) else w for i, w in enumerate(items[-1])]]
    for _ in range(300):
        text = list(rng.choice(items))
        for _ in range(rng.randint(0, len(text) // 2)):
            at = rng.randrange(len(text))
            text[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], [rng.choice(names)]])
            text = text or ["new"]
        texts.append(rng.choices(names, k=9) + text + rng.choices(names, k=9))

    def hashes(rows):
        words = split_words(pa.array([" ".join(r) for r in rows]), fold=True)
        return [words.hashes[a:b] for a, b in itertools.pairwise(words.first)]

    scores = {(d, i): decontamination.align(item, text)
              for d, text in enumerate(hashes(texts)) for i, item in enumerate(hashes(items))}
    expected = {k: v for k, v in scores.items() if v >= decontamination.MIN_SCORE}
    assert expected[0, 20] == 71
    docs, benchmark = (spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string")
                       for rows, name in ((texts, "doc_id"), (items, "item_id")))
    for words in (decontamination.SCAN_WORDS, 150):
        monkeypatch.setattr(decontamination, "SCAN_WORDS", words)
        found = decontamination.find_leaks(docs, benchmark).collect()
        assert {(r.doc_id, r.item_id): r.score for r in found} == expected


def test_licences(spark):
    text = licenses.SENTENCES
    full = f"Code.\n\n{text['mit-grant']}\n\n{text['mit-notice']}\n".replace("free of charge, to", "free of charge,\nto")
    rows = [(1, full), (2, "No dot\nreleased under the MIT licence"), (3, "A licence to fish."), (4, None),
            (5, f"{text['gpl-name']} {text['cc-by']}")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {1: ["MIT"], 2: ["MIT"], 5: ["GPL-3.0-only", "CC-BY-4.0"]}


def test_commented_licence_header(spark):
    header = """# Copyright 2020 Foo
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
"""
    rows = [(1, header), (2, header.replace("#\n", "")), (3, header.replace("#", " *"))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = (["Apache-2.0"], ["apache-grant", "apache-use", "apache-copy"])
    assert {r.doc_id: (r.licenses, r.sentences) for r in found} == dict.fromkeys((1, 2, 3), expected)


def test_every_licence_sentence_is_found(spark):
    known = [(name, text) for name, texts in licenses.SENTENCES.items() for text in texts.split("\n")]
    end = licenses.SENTENCES["cc-by"]
    rows = [(i, form) for i, (_, text) in enumerate(known) for form in (
        "// " + "\n// ".join(textwrap.wrap(text, 30)) + f"\n\n{end}", f"Some words first: {text} And more, then. {end}")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert [(known[r.doc_id][0], r.sentences) for r in found if r.sentences != [known[r.doc_id][0], "cc-by"]] == []


def test_usual_and_given_licences(spark):
    lesser = """This library is free software; you can redistribute it and/or
        modify it under the terms of the GNU Lesser General Public
        License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version."""
    texts = {"This project is licensed under the MIT License - see LICENSE.": ["MIT"], lesser: ["LGPL-2.1-or-later"],
             "# SPDX-License-Identifier: AGPL-3.0-only": ["AGPL-3.0-only"], "Released under GPLv2+": ["GPL-2.0-or-later"],
             "It is not licensed under the ISC License.": None,
             "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.": ["MPL-2.0"],
             "This is free and unencumbered software released into the public domain.": ["Unlicense"],
             "SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
             "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["MIT", "Apache-2.0"],
             "Use it under the MIT License, or the ISC License, or GPLv3.": ["MIT", "ISC", "GPL-3.0-only"],
             "The MIT License (MIT)\n\nCopyright": ["MIT"], "License: MIT": ["MIT"], "A driver's license. MIT students": None,
             "Apache License\n  Version 2.0, January 2004": ["Apache-2.0"],
             "It comes under the GNU General Public License.": ["GPL-1.0-or-later"],
             "It comes under the GNU General Public License (GPL) version 3.": ["GPL-3.0-only"]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert [found.get(i) for i in range(len(texts))] == list(texts.values())
    own = licenses.find_licenses(docs, {"project": "this project"}, [("Own", ["project"])])
    assert [(r.doc_id, r.licenses) for r in own.collect()] == [(0, ["Own"])]


def test_chat_log_is_replayed(spark):
    # A made-up log: a streamed answer, a regenerated one, and an edit that removes what followed.
    log = [(1, 1, 0, "user", "delta", "Hi"), (1, 2, 1, "assistant", "delta", "He"), (1, 3, 1, "assistant", "delta", "llo"),
           (1, 4, 1, "assistant", "regenerate", "Good "), (1, 5, 1, "assistant", None, "day<|im_end|>\n"),
           (2, 1, 0, "user", "delta", "old"), (2, 2, 1, "assistant", "delta", "gone"), (2, 3, 0, "user", "edit", r"new <\|"),
           (2, 4, 1, "assistant", "delta", None)]
    events = spark.createDataFrame(log, "conv_id long, seq int, turn int, role string, event string, text string")
    rendered = chat.render(chat.fold_events(events))
    turns = {r.conv_id: [(t.role, t.text) for t in r.turns]
             for r in rendered.select("conv_id", chat.read_turns(rendered.formatted).alias("turns")).collect()}
    assert turns == {1: [("user", "Hi"), ("assistant", "Good day<|im_end|>\n")], 2: [("user", r"new <\|"), ("assistant", "")]}


def test_longest_url_rule_decides(spark):
    urls = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x", "http://b.org/x", "http://notorg/x", "http://a.com/de/",
            "http://cheap-pills.net/a", None, "no scheme", "http://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("example.org/en/1", "block"), 2: ("org/", "allow"), 3: (None, "allow"),
                   4: ("com/de/", "block"), 5: (None, "block"), 6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow")}


def test_empty_tables(spark, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (ngram_join.near_duplicates(no_docs), line_dedup.drop_common_lines(no_docs), quality.judge(no_docs, labels),
                   bpe.encode(no_docs, bpe.read_vocabulary()), language_model.score_texts(no_docs),
                   sharding.assign_shards(no_docs), decontamination.find_leaks(no_docs, benchmark),
                   licenses.find_licenses(no_docs)):
        assert result.isEmpty()


def test_pipeline_keeps_clean_documents(spark, sf001):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    result = corpus_pipeline.run(spark, sf001)
    assert 0 < result.count() < docs.count()
    assert result.join(docs, "doc_id", "left_anti").isEmpty()


def test_pipeline_stages_keep_other_columns(spark, tmp_path):
    import corpus_pipeline

    item = " ".join(f"item{i}" for i in range(60))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = [("a", 7, i, f"shared line\n{' '.join(f'{i}word{k}' for k in range(60))}", "b", "c", 5) for i in range(12)]
    docs = spark.createDataFrame(rows, "_document_key string, n_lines int, doc_id long, text string, key string, document string, n_dropped int")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns and kept.count() == 12
        assert kept.select("_document_key", "n_lines", "key", "document", "n_dropped").distinct().collect() == [("a", 7, "b", "c", 5)]
    texts = {r.doc_id: r.text for r in corpus_pipeline.line_dedup(spark, docs, str(tmp_path)).collect()}
    assert texts == {r[2]: r[3].removeprefix("shared line\n") for r in rows}


def test_pipeline_stages_tell_texts_of_one_id_apart(spark, tmp_path):
    import corpus_pipeline

    item, other, third = (" ".join(f"{w}{i}" for i in range(60)) for w in ("item", "other", "third"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, other), (1, item), (1, item), (2, f"{other} end"), (2, third), (None, f"{item} end"), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.decontamination(spark, docs, str(tmp_path)).collect()
    assert sorted(map(str, clean)) == sorted(str(r) for r in docs.collect() if "item" not in (r.text or ""))
    single = [r.text for r in corpus_pipeline.near_duplicate_join(spark, docs, str(tmp_path)).collect()]
    assert sorted(("none" if t is None else t).split(" ")[0] for t in single) == ["", "item0", "none", "other0", "third0"]
