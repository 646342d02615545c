"""Repair of damaged conversations with as few edits as possible.

A sound conversation is an optional system turn and then pairs of a user and an assistant
turn. Its role initials are a string of the grammar ``(s?(ua)+)?``. The turns are aligned
with the grammar's strings of every feasible length by Wagner and Fischer's method: edit
costs fill a table of turns against letters still to come. Counted from their ends, all
alternating strings are equal, so one table serves all lengths. Ukkonen's band keeps it
small: a cost that some repair is known to have bounds how far turns and letters may
differ in number. Among the cheapest repairs, the one with the least audit string counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_SPACES = " \t\n\v\f\r"
_NAMES = {"u": "user", "a": "assistant"}
_FAR = 1 << 40

_REPAIRED = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
             "audit string, repaired array<struct<role: string, text: string>>")


@dataclass
class Turns:
    """Role initials of a conversation, and which turns must go or end too early."""

    initials: str
    must_go: list[bool]
    cut_short: list[bool]


def _table(turns: Turns, most: int) -> tuple[np.ndarray, int]:
    """Costs of the turns from i on against r letters: ``table[i, r - (n - i) + shift]``.

    Repairs that cost at most ``most`` lie inside this band.
    """
    n, shift, width = len(turns.initials), most // DELETE + 1, most // DELETE + most // INSERT + 3
    table = np.full((n + 1, width), _FAR, dtype=np.int64)
    steps = INSERT * np.arange(width)
    table[n, shift:] = steps[:width - shift]
    for i in range(n - 1, -1, -1):
        letters = np.arange(width) - shift + n - i
        after = table[i + 1]
        best = np.full(width, _FAR)
        best[:-1] = after[1:] + DELETE
        if not turns.must_go[i]:
            fits = letters % 2 == "ua".find(turns.initials[i])
            kept = after + np.where(fits, 0, RELABEL) + TRUNCATED * turns.cut_short[i]
            best = np.where(letters > 0, np.minimum(best, kept), best)
        best[letters < 0] = _FAR
        table[i] = np.minimum.accumulate(best - steps) + steps
    return table, shift


def _audit(turns: Turns, table: np.ndarray, shift: int, i: int, letters: int) -> str:
    """The least string of edits that has the table's cost, from turn i on."""
    n, edits = len(turns.initials), []
    while i < n or letters:
        at = letters - (n - i) + shift
        cost = table[i, at]
        if i < n and at + 1 < table.shape[1] and table[i + 1, at + 1] + DELETE == cost:
            edits.append("D")
            i += 1
            continue
        if letters and at and table[i, at - 1] + INSERT == cost:
            edits.append("I")
        else:
            edits.append("K" if turns.initials[i] == "ua"[letters % 2] else "R")
            i += 1
        letters -= 1
    return "".join(edits)


def cheapest_repair(turns: Turns) -> tuple[int, str]:
    """The cost of the cheapest repair, and the least audit string that has it."""
    n, most = len(turns.initials), DELETE * sum(turns.must_go) + 2 * INSERT
    while True:
        table, shift = _table(turns, most)
        found = [(int(cost), 0, letters) for letters, cost in enumerate(table[0], n - shift)
                 if letters >= 0 and letters % 2 == 0]
        for i, initial in enumerate(turns.initials[:most // DELETE + 1]):
            if initial == "s" and not turns.must_go[i]:
                # A system turn can only open the string, so all turns before it go.
                first = DELETE * i + TRUNCATED * turns.cut_short[i]
                found += [(first + int(cost), i + 1, letters) for letters, cost in enumerate(table[i + 1], n - i - 1 - shift)
                          if letters > 0 and letters % 2 == 0]
        cost = min(found)[0]
        if cost <= most:
            return cost, min(("D" * (i - 1) + "K" if i else "") + _audit(turns, table, shift, i, letters)
                             for total, i, letters in found if total == cost)
        most = max(2 * most, 8)


def apply_audit(roles: list[str], texts: list[str], audit: str) -> list[tuple[str, str]]:
    """The repaired ``(role, text)`` turns; inserted ones are empty."""
    rows, repaired, following = iter(zip(roles, texts)), [], "u"
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        repaired.append((role if edit == "K" else _NAMES[following], text))
        following = "a" if repaired[-1][0][:1] == "u" else "u"
    return repaired


def _repair(conv_id: object, rows: list[dict]) -> tuple:
    roles, texts = [r["role"] or "" for r in rows], [r["text"] or "" for r in rows]
    seen: set[tuple[str, str]] = set()
    blank, double, short = [], [], []
    for turn in zip(roles, texts):
        last = turn[1].rstrip(_SPACES)[-1:]
        blank.append(not last)
        double.append(bool(last) and turn in seen)
        short.append(bool(last) and turn not in seen and last not in ".!?")
        seen.add(turn)
    initials = "".join(r[:1] or " " for r in roles)
    illegal = sum(initials[k:k + 2] not in ("su", "ua", "au") for k in range(len(initials) - 1))
    cost, audit = cheapest_repair(Turns(initials, [a or b for a, b in zip(blank, double)], short))
    numbers = {r["turn"] for r in rows} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    repaired = [{"role": role, "text": text} for role, text in apply_audit(roles, texts, audit)]
    return conv_id, gaps, sum(blank), sum(double), sum(short), illegal, cost, audit, repaired


def repair_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired turns of every conversation.

    ``turns`` has ``conv_id, turn, role, text``; each ``conv_id`` of ``conversations``
    gets one row, also without any turn (zeros and empty results). Turns are taken in
    order of ``turn``, nulls first, then role and text. A turn's first fault counts: blank,
    a duplicate of an earlier role and text, or truncated (its last visible character ends
    no sentence). ``gaps`` counts missing turn numbers, ``illegal`` neighbours that the
    grammar forbids. ``audit`` has a letter for every edit in order: K keeps a turn, R makes
    it a user's or an assistant's (3), D deletes it (4; blank and duplicate turns must go),
    I inserts an empty turn (3). A truncated turn that stays costs 3 more. A null role or
    text is an empty one. A conversation is repaired as a whole in one task.
    """
    marks = conversations.select("conv_id").distinct().select(
        "conv_id", *[F.lit(None).cast(turns.schema[c].dataType).alias(c) for c in ("turn", "role", "text")], F.lit(False).alias("real"))
    row = F.when(F.col("real"), F.struct("turn", "role", "text"))
    grouped = turns.select("conv_id", "turn", "role", "text", F.lit(True).alias("real")).unionByName(marks).groupBy(
        "conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([_repair(i, list(rows)) for i, rows in zip(batch["conv_id"], batch["rows"])], columns=names)

    schema = _REPAIRED.format(id=turns.schema["conv_id"].dataType.simpleString())
    names = [part.split()[0] for part in schema.split(", ")[:9]]
    return grouped.mapInPandas(run, schema)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``repair_conversations`` with a hash of the repaired turns, written as ``role:text`` lines."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns, conversations).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
