"""Conversation repair compared with trying every edit.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from flowlens.llm.conversation_repair import Repair, Turn, repair_report, repair_turns

SOUND = re.compile(r"(s?(ua)+)?")


def tried_all(turns: list[Turn]) -> tuple[int, str, list[str]]:
    """Cost, edits and lines of the cheapest repair, found by trying all of them."""
    best = None
    choices = ["D" if t.fault in ("blank", "duplicate") else "DKR" for t in turns]
    for kinds in itertools.product(*choices):
        for inserts in itertools.product(range(3), repeat=len(turns) + 1):
            edits = "".join("I" * n + k for n, k in zip(inserts, (*kinds, "")))
            cost = sum({"D": 4, "I": 3, "K": 0, "R": 3}[k] for k in edits)
            cost += sum(3 for k, t in zip(kinds, turns) if k != "D" and t.fault == "truncated")
            if best and (cost, edits) >= best[:2]:
                continue
            open_roles = "".join(t.role[:1] if k == "K" else "?" for k, t in spread(edits, turns) if k != "D")
            for first in ("ua", "s"):  # new roles alternate, so the kept ones settle them
                roles = "".join(
                    c if c != "?" else "ua"[(i - (first == "s")) % 2] for i, c in enumerate(open_roles)
                )
                if SOUND.fullmatch(roles) and (first == "s") == roles.startswith("s"):
                    left = iter(roles)
                    lines = [
                        (t.role if k == "K" else {"u": "user", "a": "assistant"}[r]) + ":" + (t.text if t else "")
                        for k, t, r in ((k, t, next(left)) for k, t in spread(edits, turns) if k != "D")
                    ]
                    best = (cost, edits, lines)
    return best


def spread(edits: str, turns: list[Turn]) -> list[tuple[str, Turn | None]]:
    rest = iter(turns)
    return [(k, None if k == "I" else next(rest)) for k in edits]


def searched(turns: list[Turn]) -> tuple[int, str, list[str]]:
    repair = Repair()
    edits = [e for t in turns for e in repair.add(t)] + list(repair.end())
    cost = sum({"D": 4, "I": 3, "K": 0, "R": 3}[e.kind] for e in edits)
    cost += sum(3 for e in edits if e.kind != "D" and e.turn and e.turn.fault == "truncated")
    lines = [f"{e.role}:{e.turn.text if e.turn else ''}" for e in edits if e.kind != "D"]
    return cost, "".join(e.kind for e in edits), lines


def test_every_short_conversation_gets_the_cheapest_repair():
    kinds = [("system", None), ("user", None), ("assistant", None), ("user", "blank"), ("assistant", "truncated"), ("tool", None)]
    for n in range(4):
        for picked in itertools.product(kinds, repeat=n):
            turns = [Turn(i, role, f"t{i}", fault) for i, (role, fault) in enumerate(picked)]
            assert searched(turns) == tried_all(turns), picked


def test_longer_conversations_get_the_cheapest_repair():
    rng = random.Random(3)
    for _ in range(25):
        turns = [
            Turn(i, rng.choice(["user", "user", "assistant", "system"]), f"t{i}", rng.choice([None, None, "truncated", "duplicate"]))
            for i in range(5)
        ]
        assert searched(turns) == tried_all(turns)


def test_settled_edits_leave_memory():
    repair, settled = Repair(), 0
    for i in range(20_000):
        settled += len(list(repair.add(Turn(i, ("user", "assistant")[i % 2], "Hi.", None))))
        assert settled >= i - 8


TURNS = [
    (1, 0, "user", "How are you?"), (1, 1, "assistant", "Fine."),
    (2, 5, "user", "One?"), (2, 2, "system", "Be kind."), (2, 9, "assistant", "Cut off in the mid"),
    (3, None, "user", "No number."), (3, 1, None, "No role."), (3, 1, "assistant", None),
    (4, 1, "user", "Same."), (4, 1, "user", "Same."), (4, 2, "assistant", " \t\n"),
    (None, 1, "user", "No id."), (None, 2, "assistant", "Nor here!"),
    (5, 1, "assistant", "word " * 100_000 + "end."),
]
SCHEMA = "conv_id long, turn long, role string, text string, seen int, fault string, step int"


def test_odd_conversations(spark):
    turns = spark.createDataFrame([(*t, 1, "x", 2) for t in TURNS], SCHEMA)
    rows = {r.conv_id: r for r in repair_report(turns).collect()}
    assert len(rows) == 6
    assert (rows[1].audit, rows[1].cost, rows[1].gaps) == ("KK", 0, 0)
    assert rows[1].repaired_sha256 == hashlib.sha256(b"user:How are you?\nassistant:Fine.").hexdigest()
    assert (rows[2].audit, rows[2].cost, rows[2].gaps, rows[2].truncated) == ("KKK", 3, 5, 1)
    assert (rows[3].audit, rows[3].cost, rows[3].blank, rows[3].illegal) == ("KRD", 7, 1, 2)
    assert (rows[4].duplicate, rows[4].blank, rows[4].illegal) == (1, 1, 1)
    assert (rows[4].audit, rows[4].cost) == ("KDDI", 11)
    assert (rows[5].audit, rows[5].cost) == ("IK", 3)
    assert rows[None].audit == "KK"


def test_no_turns_no_repairs(spark):
    assert repair_turns(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_edits_rebuild_the_conversation(spark):
    turns = spark.createDataFrame([(*t, 1, "x", 2) for t in TURNS], SCHEMA)
    edits = [r for r in repair_turns(turns).collect() if r.conv_id == 2]
    assert [(r.step, r.edit, r.role) for r in edits] == [(1, "K", "system"), (2, "K", "user"), (3, "K", "assistant")]
