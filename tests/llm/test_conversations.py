"""Transcript repair against an exhaustive search; all chat turns are made up for these tests."""

import itertools
import re

from keyedflow.llm.conversations import cheapest_repair, repair_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, audit int, place string, fault string"
SOUND = re.compile("(s?(ua)+)?")
COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def exhaustive(rows, inserts=3):
    """Cheapest (cost, audit) over every series of edits with up to ``inserts`` inserted turns."""
    best = None
    for edits in itertools.product("KRD", repeat=len(rows)):
        if any(fault in ("blank", "duplicate") and e != "D" for (_, fault), e in zip(rows, edits)):
            continue
        extra = sum(fault == "truncated" and e != "D" for (_, fault), e in zip(rows, edits))
        for n in range(inserts + 1):
            for spots in itertools.combinations_with_replacement(range(len(rows) + 1), n):
                audit, options = "", [""]
                for at in range(len(rows) + 1):
                    added = spots.count(at)
                    audit += "I" * added
                    options = [o + "".join(x) for o in options for x in itertools.product("ua", repeat=added)]
                    if at < len(rows):
                        audit += edits[at]
                        letters = {"K": rows[at][0], "R": "ua", "D": None}[edits[at]]
                        options = [o + x for o in options for x in letters] if letters else options
                if any(SOUND.fullmatch(o) for o in options):
                    found = (sum(COST[e] for e in audit) + extra, audit)
                    best = min(best or found, found)
    return best


def test_cheapest_repair_equals_exhaustive_search():
    kinds = [("s", ""), ("u", ""), ("a", ""), ("?", ""), ("u", "truncated"), ("a", "blank")]
    for n in range(4):
        for rows in itertools.product(kinds, repeat=n):
            assert cheapest_repair(rows) == exhaustive(rows), rows


def test_long_conversations_are_repaired_whole():
    rows = [("s", "")] + [("u", ""), ("a", "")] * 3000
    assert cheapest_repair(rows) == (0, "K" * 6001)
    assert cheapest_repair(rows[:2000] + rows[2001:]) == (2, "K" * 2000 + "I" + "K" * 4000)


def test_messages_and_report(spark):
    turns = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 4, "user", "Bye."),
        (2, None, "tool", "x."), (2, 3, "assistant", "y."), (2, 3, "assistant", "y."),
        (3, 0, None, None), (4, 0, None, "No role."), (None, 0, "user", "  "), (None, 1, "user", None)]
    rows = spark.createDataFrame([(*t, 7, "clash", "clash") for t in turns], SCHEMA)
    scripts, messages = repair_conversations(rows)
    report = {r.conv_id: tuple(r)[1:] for r in scripts.collect()}
    assert report == {
        1: (2, 0, 0, 0, 0, 2, "KKKI"), 2: (0, 0, 1, 0, 2, 5, "RKD"), 3: (0, 0, 0, 0, 0, 0, ""),
        4: (0, 0, 0, 0, 0, 3, "D"), None: (0, 2, 0, 0, 1, 6, "DD")}
    got = [tuple(r) for r in messages.select("conv_id", "place", "role", "text").collect()]
    assert sorted(got) == [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 2, "user", "Bye."), (1, 3, "assistant", ""),
        (2, 0, "user", "x."), (2, 1, "assistant", "y.")]


def test_no_rows(spark):
    scripts, messages = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert scripts.count() == messages.count() == 0
