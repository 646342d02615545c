"""Chat transcripts for training, rebuilt from the event log of a chat service.

A log holds what happened, not the final conversation: replies arrive as
streamed pieces, users edit earlier messages, and replies are regenerated.
``fold_events`` replays the log with one window per conversation, and
``render`` writes the result in a template whose control strings cannot occur
inside a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
#: What may follow "<" or "[" in the control strings of common chat templates.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    r"""Break control strings with a backslash: ``<|`` becomes ``<\|``."""
    return F.regexp_replace(text, r"([<\[]\\*)" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``; any text comes back unchanged."""
    return F.regexp_replace(text, r"([<\[]\\*)\\" + _CONTROL, "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages ``conv_id, turn, role, text`` of an event log.

    Events have ``conv_id, seq, turn, role, event, text``. A ``delta`` adds its
    text to the message of its turn. An ``edit`` or ``regenerate`` starts that
    message anew with its own text and removes all later turns, since they
    answered the old message. Any other event, or a null one, is a ``delta``.
    A null text is empty; the role is that of the message's first event. Events
    with the same ``seq`` are taken in order of turn, then text.
    """
    resets = F.col("event").isin("edit", "regenerate")
    order = [F.col("seq"), F.col("turn"), F.col("text")]
    later = Window.partitionBy("conv_id").orderBy(*[c.desc() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1)
    live = (
        events.select("conv_id", "seq", "turn", "role", F.coalesce("event", F.lit("delta")).alias("event"),
                      F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("rewound", F.min(F.when(resets, F.col("turn"))).over(later))
        .where("rewound is null or turn < rewound or turn is null")
    )
    return live.groupBy("conv_id", "turn").agg(
        F.array_sort(F.collect_list(F.struct("seq", "text", "role"))).alias("parts")
    ).select("conv_id", "turn", F.col("parts")[0]["role"].alias("role"),
             F.array_join(F.col("parts")["text"], "").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """``conv_id, segments, formatted`` of each conversation, in order of turns.

    ``segments`` are pieces of text with a ``loss`` flag, true for exactly the
    texts of the assistant; ``formatted`` is all of them joined. A null role
    reads as an empty one.
    """
    role = F.coalesce("role", F.lit(""))
    turn = F.struct(
        "turn", F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"), (role == "assistant").alias("loss"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(t["head"], F.lit(False)), segment(t["body"], t["loss"]), segment(F.lit(TURN_END), F.lit(False)))))
    return turns.select("conv_id", segments.alias("segments")).withColumn(
        "formatted", F.array_join(F.col("segments")["text"], ""))


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn, read back from a formatted conversation."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)
    return F.transform(pieces, lambda piece: F.struct(
        F.url_decode(F.substring(F.substring_index(piece, "\n", 1), F.lit(len(TURN_START) + 1), F.char_length(piece))).alias("role"),
        unescape(F.substring(piece, F.char_length(F.substring_index(piece, "\n", 1)) + 2, F.char_length(piece))).alias("text")))


def message_log(conversations: DataFrame) -> DataFrame:
    """Finished conversations (``conv_id, turn, role, text``) as an event log.

    Every row is one message, in order of turn; rows of the same turn follow each
    other by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select(
        "conv_id", place.alias("seq"), place.alias("turn"), "role", F.lit("delta").alias("event"), "text")


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and read turns and loss text back from the output."""
    rendered = render(fold_events(message_log(conversations)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        rendered.withColumns({"turns": read_turns(F.col("formatted")), "learned": F.array_join(learned, "")})
        .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.char_length("formatted").cast("long").alias("formatted_chars"))
    )
