"""Transcripts against a direct computation, on conversations made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from cinemetric.llm import chat


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_control_strings_come_back(spark):
    rng = random.Random(6)
    parts = ["<", "<<", "[", "\\", "/", "SYS>", "SYS>>", "INST]", "|", "s>", "|im_end|>\n", "im_start", " ", "é"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(3000)] + ["<<SYS>> be kind <</SYS>>"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", chat.escape(F.col("text")).alias("escaped")).withColumn("back", chat.unescape(F.col("escaped"))).collect()
    controls = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<SYS>", "</SYS>")
    assert all(r.back == r.text and not any(c in r.escaped for c in controls) for r in rows)


def test_digests_equal_a_direct_computation(spark):
    rows = [(1, 0, "system", "<<SYS>>"), (1, 1, "user", "a\nb"), (1, 2, "assistant", "</s>[INST] ok"), (1, 2, "assistant", "second"),
            (2, 5, "assistant", None), (2, None, None, "first"), (3, 1, "user", "x" * 2_000_000), (3, 2, "assistant", "<\\|")]
    log = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("seq", F.lit("other"))
    found = {r.conv_id: r for r in chat.transcript_digests(log).collect()}
    for conv in (1, 2, 3):
        turns = sorted(((-1 if t is None else t, r or "", x or "") for c, t, r, x in rows if c == conv))
        learned = "".join(x for _, r, x in turns if r == "assistant")
        r = found[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{role}\n{text}\n" for _, role, text in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
    assert chat.transcript_digests(log.where("false")).isEmpty()
