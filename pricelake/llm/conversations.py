"""Cheapest repair of conversations whose turns break the order of roles.

A sound conversation may open with a system turn and goes on with pairs of a
user and an assistant turn, or is empty. The parser keeps a graph-structured
stack: every way to edit the turns read so far that can still lead to a sound
conversation is a stack, and stacks with equal tops are merged into the
cheapest one. So the work grows with the turns, not with the ways to edit them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
#: Stack tops by what they follow, and the top after a further role initial. A read pair is reduced to "answered".
SHIFTS = {
    "nothing": {"s": "system", "u": "asked"},
    "system": {"u": "asked"},
    "asked": {"a": "answered"},
    "answered": {"u": "asked"},
}
SOUND = ("nothing", "answered")
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: No stack is worth more than this over the cheapest: inserting an answer and deleting a system turn evens it out.
SLACK = INSERT + DELETE
SETTLE_EDITS = 1024
BATCH_TURNS = 5_000
REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, turns array<struct<role: string, text: string>>")

Stacks = dict[str, tuple[int, str]]


@dataclass
class Turn:
    """A turn's role and text, and its first fault: blank, duplicate, truncated or none."""

    role: str
    text: str
    fault: str


def find_faults(turns: Iterable[tuple[str, str]]) -> list[Turn]:
    """Judge turns in their order; a turn is a duplicate if role and text occurred before."""
    seen: set[tuple[str, str]] = set()
    judged = []
    for role, text in turns:
        written = text.strip(SPACES)
        fault = "blank" if not written else "duplicate" if (role, text) in seen else "" if written[-1] in ".!?" else "truncated"
        seen.add((role, text))
        judged.append(Turn(role, text, fault))
    return judged


def merge(stacks: Stacks, top: str, cost: int, audit: str) -> None:
    """Keep the cheaper of two stacks with equal tops; of equally cheap ones, that with the smaller audit."""
    if top not in stacks or (cost, audit) < stacks[top]:
        stacks[top] = cost, audit


def with_inserts(stacks: Stacks) -> Stacks:
    """The stacks, and those that inserted turns lead to."""
    reached = dict(stacks)
    for _ in range(len(SHIFTS) - 1):  # a longer run of inserts comes back to a top it has passed
        for top, (cost, audit) in list(reached.items()):
            for initial in SHIFTS[top].keys() & ROLES.keys():
                merge(reached, SHIFTS[top][initial], cost + INSERT, audit + "I")
    return reached


def read_turn(stacks: Stacks, turn: Turn) -> Stacks:
    """The stacks after keeping, reroling or deleting one more turn."""
    after: Stacks = {}
    own, extra = turn.role[:1], TRUNCATED if turn.fault == "truncated" else 0
    for top, (cost, audit) in with_inserts(stacks).items():
        merge(after, top, cost + DELETE, audit + "D")
        if turn.fault in ("blank", "duplicate"):
            continue
        for initial, shifted in SHIFTS[top].items():
            if initial == own:
                merge(after, shifted, cost + extra, audit + "K")
            if initial in ROLES:
                merge(after, shifted, cost + extra + REROLE, audit + "R")
    least = min(cost for cost, _ in after.values())
    return {top: stack for top, stack in after.items() if stack[0] <= least + SLACK}


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost of a repair and its audit: an initial for each edit (Delete, Insert, Keep, Rerole) in order."""
    stacks: Stacks = {"nothing": (0, "")}
    settled = []
    for turn in turns:
        stacks = read_turn(stacks, turn)
        if max(len(audit) for _, audit in stacks.values()) > SETTLE_EDITS:
            shared = commonprefix([audit for _, audit in stacks.values()])
            settled.append(shared)
            stacks = {top: (cost, audit[len(shared):]) for top, (cost, audit) in stacks.items()}
    cost, audit = min(stack for top, stack in with_inserts(stacks).items() if top in SOUND)
    return cost, "".join(settled) + audit


def apply_edits(turns: list[Turn], audit: str) -> list[dict[str, str]]:
    """The repaired turns; reroled and inserted ones take the role that is due."""
    repaired, top, coming = [], "nothing", iter(turns)
    for edit in audit:
        turn = Turn("", "", "") if edit == "I" else next(coming)
        if edit == "D":
            continue
        initial = turn.role[:1] if edit == "K" else next(i for i in SHIFTS[top] if i in ROLES)
        repaired.append({"role": turn.role if edit == "K" else ROLES[initial], "text": turn.text})
        top = SHIFTS[top][initial]
    return repaired


def repair(rows: Iterable[tuple]) -> tuple:
    """Repair one conversation, given as (id, turn, role, text) in order; returns a row of REPAIRED."""
    rows = list(rows)
    turns = find_faults((role, text) for _, _, role, text in rows)
    numbers = {turn for _, turn, _, _ in rows if turn is not None}
    faults = [turn.fault for turn in turns]
    initials = [turn.role[:1] for turn in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials[:-1], initials[1:], strict=True))
    cost, audit = cheapest_edits(turns)
    return (rows[0][0], max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, apply_edits(turns, audit))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Repair every conversation at the least cost.

    ``conversations`` has ``conv_id`` (bigint), ``turn``, ``role`` and
    ``text``; other columns are ignored. Turns follow each other by ``turn``,
    nulls first, then by role and text. A null role or text counts as a space,
    and rows without an id form one conversation.

    Blank and duplicate turns have to go. Otherwise a turn may be kept,
    deleted (3) or given the role user or assistant (2), and empty turns of
    these roles may be inserted (2); a truncated turn that stays costs 1.
    Returns one row per conversation: its faults, ``gaps`` in its turn numbers,
    adjacent roles that may not follow each other (``illegal``), the ``cost``
    and ``audit`` of its repair, and the repaired ``turns``. One task repairs a
    conversation, since it is one row of the result.
    """
    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        kinds = pa.struct([("role", pa.string()), ("text", pa.string())])
        types = [pa.int64()] * 7 + [pa.string(), pa.list_(kinds)]
        names = [field.split()[0] for field in REPAIRED.split(", ")[:8]] + ["turns"]
        done, held = [], 0
        for _, conversation in groupby(rows, key=itemgetter(0)):
            done.append(repair(conversation))
            held += len(done[-1][-1]) + 1
            if held >= BATCH_TURNS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)
                done, held = [], 0
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names)

    turns = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        *(F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in ("role", "text")))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(repair_all, REPAIRED))
