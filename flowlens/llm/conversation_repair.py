"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Damaged ones are mended by keeping, reroling,
deleting and inserting turns.  The cheapest edits come from a Viterbi search
over the role that the last kept turn has.  Its paths form a tree; as soon as all
that can still win go through the same edits, these are settled, leave memory and
are written out.  A task therefore holds the open part of one conversation, not
the conversation.  Equally cheap paths are told apart by their whole open parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.executor_code import ship_by_value

BLANKS = " \t\n\x0b\f\r"
#: What the edits cost: delete, insert, keep, rerole.  Keeping or reroling a truncated turn adds ``TRUNCATED``.
COSTS = {"D": 4, "I": 3, "K": 0, "R": 3}
TRUNCATED = 3
#: The role due after each state; states are the role of the last turn that stays, or ``start``.
DUE = {"start": "user", "system": "user", "user": "assistant", "assistant": "user"}
#: Any path can go on like any other for at most this much more, so those further behind the best are given up.
MARGIN = COSTS["D"] + COSTS["I"]
#: Edits are handed on in batches of about this many characters.
BATCH_CHARS = 4 << 20

EDITS_SCHEMA = (
    "conv_id long, step long, edit string, cost int, fault string, turn long, old_role string, role string, text string"
)
REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit:
    """A node in the tree of edits; ``held`` counts the live paths that end here."""

    __slots__ = ("kind", "role", "turn", "parent", "next", "held", "depth")

    def __init__(self, kind: str, role: str | None, turn: Turn | None, parent: Edit | None):
        self.kind, self.role, self.turn, self.parent = kind, role, turn, parent
        self.next: dict[str, Edit] = {}
        self.held = 0
        self.depth = parent.depth + 1 if parent else 0

    def release(self) -> None:
        """Let go of one path, and drop the edits that no other path shares."""
        self.held -= 1
        node = self
        while node.parent and not node.held and not node.next:
            del node.parent.next[node.kind]
            node = node.parent


def before(a: Edit, a_more: str, b: Edit, b_more: str) -> bool:
    """Whether the edits up to ``a`` and then ``a_more`` sort before those of ``b``."""
    left, right = [a_more], [b_more]
    while a is not b:
        if a.depth >= b.depth:
            left.append(a.kind)
            a = a.parent
        else:
            right.append(b.kind)
            b = b.parent
    return "".join(reversed(left)) < "".join(reversed(right))


def options(state: str, turn: Turn) -> Iterator[tuple[int, str, str]]:
    """Cost, edits and next state for every useful way to treat ``turn``."""
    extra = TRUNCATED if turn.fault == "truncated" else 0
    for inserted, at in (("", state), ("I", DUE[state])):
        cost = COSTS["I"] * len(inserted)
        yield cost + COSTS["D"], inserted + "D", at
        if turn.fault in ("blank", "duplicate"):
            continue
        if turn.role[:1] == DUE[at][0]:
            yield cost + COSTS["K"] + extra, inserted + "K", DUE[at]
        elif at == "start" and turn.role[:1] == "s":
            yield cost + COSTS["K"] + extra, inserted + "K", "system"
        else:
            yield cost + COSTS["R"] + extra, inserted + "R", DUE[at]


class Repair:
    """The search over one conversation, turn by turn."""

    def __init__(self) -> None:
        self.root = Edit("", None, None, None)
        self.root.held = 1
        self.paths: dict[str, tuple[int, Edit]] = {"start": (0, self.root)}

    def _best(self, found: Iterable[tuple[int, str, str, Edit]]) -> dict[str, tuple[int, str, Edit]]:
        best: dict[str, tuple[int, str, Edit]] = {}
        for cost, edits, state, origin in found:
            old = best.get(state)
            if not old or cost < old[0] or cost == old[0] and before(origin, edits, old[2], old[1]):
                best[state] = (cost, edits, origin)
        return best

    def _extend(self, node: Edit, state: str, edits: str, turn: Turn | None) -> Edit:
        for kind in edits:
            if kind != "D":
                state = "system" if kind == "K" and turn.role[:1] == "s" else DUE[state]
            if kind not in node.next:
                role = None if kind == "D" else turn.role if kind == "K" else state
                node.next[kind] = Edit(kind, role, None if kind == "I" else turn, node)
            node = node.next[kind]
        node.held += 1
        return node

    def _move(self, best: dict[str, tuple[int, str, Edit]], turn: Turn | None) -> Iterator[Edit]:
        state_at = {node: state for state, (_, node) in self.paths.items()}
        old = [node for _, node in self.paths.values()]
        limit = min(cost for cost, _, _ in best.values()) + MARGIN
        self.paths = {
            state: (cost, self._extend(origin, state_at[origin], edits, turn))
            for state, (cost, edits, origin) in best.items()
            if cost <= limit
        }
        for node in old:
            node.release()
        while not self.root.held and len(self.root.next) == 1:
            (self.root,) = self.root.next.values()
            self.root.parent = None
            yield self.root

    def add(self, turn: Turn) -> Iterator[Edit]:
        """Take in the next turn; yields the edits that it settles."""
        found = (
            (cost + more, edits, then, node)
            for state, (cost, node) in self.paths.items()
            for more, edits, then in options(state, turn)
        )
        yield from self._move(self._best(found), turn)

    def end(self) -> Iterator[Edit]:
        """Yield the remaining edits."""
        closing = {"start": "", "system": "II", "user": "I", "assistant": ""}
        found = (
            (cost + COSTS["I"] * len(closing[state]), closing[state], "end", node)
            for state, (cost, node) in self.paths.items()
        )
        yield from self._move(self._best(found), None)


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns come one after the other, in order."""
    schema = pa.schema(
        [("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("cost", pa.int32()),
         ("fault", pa.string()), ("turn", pa.int64()), ("old_role", pa.string()), ("role", pa.string()),
         ("text", pa.string())]
    )
    rows: list[tuple] = []
    chars = step = 0
    conv, repair = None, None

    def put(edits: Iterable[Edit]) -> None:
        nonlocal chars, step
        for edit in edits:
            step += 1
            turn = edit.turn or Turn(None, None, "", None)
            cost = COSTS[edit.kind] + (TRUNCATED if turn.fault == "truncated" and edit.kind != "D" else 0)
            rows.append((conv, step, edit.kind, cost, turn.fault, turn.turn, turn.role, edit.role, turn.text))
            chars += len(turn.text) + 64

    def batch() -> pa.RecordBatch:
        nonlocal chars
        out = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        rows.clear()
        chars = 0
        return out

    for received in batches:
        columns = [received[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]
        for conv_id, *turn in zip(*columns):
            if repair is None or conv_id != conv:
                if repair:
                    put(repair.end())
                conv, repair, step = conv_id, Repair(), 0
            put(repair.add(Turn(*turn)))
            if chars >= BATCH_CHARS:
                yield batch()
    if repair:
        put(repair.end())
    if rows:
        yield batch()


def fault(text: Column, repeated: Column) -> Column:
    """The first fault of a turn: ``blank``, ``duplicate``, ``truncated`` (no ``.``, ``!`` or ``?`` at its end) or null."""
    shown = F.rtrim(text, F.lit(BLANKS))
    return (
        F.when(shown == "", "blank")
        .when(repeated, "duplicate")
        .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), "truncated")
    )


def repair_turns(turns: DataFrame) -> DataFrame:
    """The edits that mend every conversation at the least cost, one row each, in order.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``edit`` is K (keep), R (rerole), D (delete) or I (insert), and
    the repaired conversation is the ``role`` and ``text`` of all rows but the
    deleted.  Of equally cheap repairs, the one whose edits sort first is taken.

    Turns are taken by number, those without one first; equal numbers by role
    and text.  Null roles and texts count as one space, which makes such a text
    blank.  Turns without a ``conv_id`` are one conversation.  A turn that
    repeats role and text of an earlier one is a duplicate.  No turns, no rows.

    A conversation is read by one task in a single pass; sorting spills to disk,
    and memory holds its undecided turns only.
    """
    ship_by_value()
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("seen", F.row_number().over(same) > 1)
    rows = rows.withColumn("fault", fault(F.col("text"), F.col("seen"))).drop("seen")
    return rows.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repaired, EDITS_SCHEMA)


class Report:
    """Counts and fingerprint of one conversation, summed edit by edit."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.cost = self.numbers = 0
        self.low = self.high = self.role = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.joint = b""

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, old_role: str, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "D":
            self.digest.update(self.joint + f"{role}:{text}".encode())
            self.joint = b"\n"
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = old_role
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high = turn
            self.numbers += 1

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _reported(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
    types = [pa.int64()] * 7 + [pa.string()] * 2
    wanted = ("conv_id", "edit", "cost", "fault", "turn", "old_role", "role", "text")

    def batch(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    report = None
    for received in batches:
        done = []
        for conv_id, *edit in zip(*(received[c].to_pylist() for c in wanted)):
            if report is None or conv_id != report.conv_id:
                if report:
                    done.append(report.row())
                report = Report(conv_id)
            report.add(*edit)
        if done:
            yield batch(done)
    if report:
        yield batch([report.row()])


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and kinds of the edits, and a hash of the repaired text.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other, ``audit`` lists the edits, and ``repaired_sha256``
    is taken of the ``role:text`` lines that stay.
    """
    return repair_turns(turns).mapInArrow(_reported, REPORT_SCHEMA)
