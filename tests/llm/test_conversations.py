"""Conversation repair: the same edits as a search of all edits. All turns here are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tidemark.llm import conversations
from tidemark.llm.conversations import repair_conversations, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place int"
SENTENCE = re.compile(r"(s?(ua)+)?\Z")


def faults(turns):
    """Each turn's fault: b(lank), d(uplicate), t(runcated) or none."""
    seen, found = set(), []
    for role, text in turns:
        stripped = text.strip(" \t\n\v\f\r")
        found.append("b" if not stripped else "d" if (role, text) in seen else "" if stripped[-1] in ".!?" else "t")
        seen.add((role, text))
    return found


def brute_force(turns):
    """The least (cost, audit, lines) over all edits, with up to two insertions between turns."""
    marks = faults(turns)
    inserts = [list(p) for n in range(3) for p in itertools.product("ua", repeat=n)]
    names = {"u": "user", "a": "assistant"}
    best = (10**9,)

    def go(i, cost, audit, initials, lines):
        nonlocal best
        if cost > best[0] or not re.match(r"s?(ua)*u?\Z", initials):
            return
        for extra in inserts:
            own = (cost + 2 * len(extra), audit + "I" * len(extra), initials + "".join(extra), [*lines, *(f"{names[e]}:" for e in extra)])
            if i == len(turns):
                if SENTENCE.match(own[2]):
                    best = min(best, (own[0], own[1], own[3]))
                continue
            role, text = turns[i]
            go(i + 1, own[0] + 3, own[1] + "D", own[2], own[3])
            if marks[i] not in ("b", "d"):
                more = marks[i] == "t"
                go(i + 1, own[0] + more, own[1] + "K", own[2] + role[:1], [*own[3], f"{role}:{text}"])
                for e, name in names.items():
                    go(i + 1, own[0] + 2 + more, own[1] + "R", own[2] + e, [*own[3], f"{name}:{text}"])
    go(0, 0, "", "", [])
    return best


def random_conversations(n):
    random.seed(3)
    texts = ["Hello.", "Why?", "no end", "", " \n", "Yes!", "One. ", "cut off "]
    roles = ["user", "assistant", "system", "tool", " "]
    return [[(random.choices(roles, [5, 5, 2, 1, 1])[0], random.choice(texts)) for _ in range(random.randrange(1, 6))] for _ in range(n)]


def test_same_as_all_edits(spark):
    given = random_conversations(60)
    rows = [(i, n, role, text, "x", 0) for i, turns in enumerate(given) for n, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA)
    repairs = repair_conversations(df)
    got = {r.conv_id: r for r in repairs.collect()}
    lines = {}
    for r in repaired_turns(df, repairs).orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for i, turns in enumerate(given):
        cost, audit, want = brute_force(turns)
        row, marks = got[i], faults(turns)
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(want).encode()).hexdigest()
        assert lines.get(i, []) == want
        assert [row.blank, row.duplicate, row.truncated] == [marks.count(m) for m in "bdt"]
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_order_gaps_and_conversations_without_turns(spark):
    rows = [(1, 7, "assistant", "Last.", "", 0), (1, None, "user", "First.", "", 0), (1, 3, "assistant", "Second.", "", 0), (1, 3, "user", "Third.", "", 0),
            (2, None, None, None, "", 0), (None, 1, "user", "Hi.", "", 0)]
    got = {r.conv_id: r for r in repair_conversations(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(1,), (9,), (9,)], "conv_id int")).collect()}
    assert (got[1].gaps, got[1].audit, got[1].illegal) == (3, "KKKK", 0)
    assert (got[2].gaps, got[2].blank, got[2].audit) == (0, 1, "D")
    assert (got[None].cost, got[None].audit) == (2, "KI")
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[9]) == (9, 0, 0, 0, 0, 0, 0, "", empty) and len(got) == 4
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("role", ["user", "assistant"])
def test_long_conversation_is_settled_on_the_way(role):
    parser = conversations.RoleParser(conversations.ROLES)
    long = conversations.Repair(parser)
    for n in range(5001):
        long.turn(role if n % 7 == 0 else ("user", "assistant")[n % 2], f"{n}.", False, False)
    short = conversations.Repair(parser)
    short.settle_at = 10**9
    for n in range(5001):
        short.turn(role if n % 7 == 0 else ("user", "assistant")[n % 2], f"{n}.", False, False)
    assert long.best() == short.best() and long.settled and not short.settled
