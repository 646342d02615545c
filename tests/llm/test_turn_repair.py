"""Conversation repair against a search through all edits, on conversations made up for the tests."""

import random
from functools import cache

from cinemetric.llm import turn_repair
from cinemetric.llm.turn_repair import Turns, cheapest_repair


def search(turns: Turns) -> tuple[int, str]:
    """The cheapest and then least sequence of edits, tried one by one."""
    n = len(turns.initials)

    @cache
    def best(i: int, state: str, spare: int) -> tuple[int, str]:
        options = [(0, "")] if i == n and state in ("", "a") else []
        if spare:
            cost, audit = best(i, "a" if state == "u" else "u", spare - 1)
            options.append((cost + 3, "I" + audit))
        if i < n:
            cost, audit = best(i + 1, state, spare)
            options.append((cost + 4, "D" + audit))
            if not turns.must_go[i]:
                following = "a" if state == "u" else "u"
                for role, edit, price in ((following, "R", 3), (turns.initials[i], "K", 0)):
                    if role == following or role == "s" and state == "":
                        cost, audit = best(i + 1, role, spare)
                        options.append((cost + price + 3 * turns.cut_short[i], edit + audit))
        return min(options, default=(10**9, ""))

    return best(0, "", n + 2)


def test_cheapest_repair_equals_a_search():
    rng = random.Random(1)
    for _ in range(4000):
        n = rng.randint(0, 9)
        faults = [rng.choice(["", "", "", "go", "cut"]) for _ in range(n)]
        turns = Turns("".join(rng.choice("uauas x") for _ in range(n)), [f == "go" for f in faults], [f == "cut" for f in faults])
        assert cheapest_repair(turns) == search(turns), turns


def test_long_conversation():
    rng = random.Random(2)
    initials = "s" + "".join("ua"[k % 2] for k in range(300) if rng.random() > 0.05)
    faults = [rng.random() for _ in initials]
    turns = Turns(initials, [f < 0.05 for f in faults], [f > 0.95 for f in faults])
    assert cheapest_repair(turns) == search(turns)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."),
        (1, 5, "user", "And now"), (2, None, "user", " \n"), (3, 4, "tool", "Found it!"), (3, None, None, None),
        (None, 1, "user", "Who?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").selectExpr("*", "1 as rows", "2 as real")
    conversations = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, None)], "conv_id long")
    found = {r.conv_id: r for r in turn_repair.repair_conversations(turns, conversations).collect()}
    assert {k: tuple(r)[1:8] for k, r in found.items()} == {
        1: (2, 0, 1, 1, 1, 8, "KKKDD"), 2: (0, 1, 0, 0, 0, 4, "D"), 3: (0, 1, 0, 0, 1, 8, "DD"),
        4: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 3, "KI")}
    assert [tuple(t) for t in found[None].repaired] == [("user", "Who?"), ("assistant", "")]
    assert found[2].repaired == found[4].repaired == []
    assert [t.role for t in found[1].repaired] == ["system", "user", "assistant"]


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert turn_repair.repair_digests(turns, turns).isEmpty()
