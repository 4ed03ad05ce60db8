"""Repair of conversations whose turns are lost, blank, repeated, cut off or given the wrong role.

A sound conversation is a system turn, if any, and then pairs of a user's and an assistant's turn.
A parser reads the turns from left to right and follows all ways to mend them at once, as
generalised LR parsers do. Its stack is a graph: readings share their common past, and of those
that lead to the same stack top only the cheapest stays, with the first audit in ASCII order on
ties. The audit of a repair has a letter for each edit:

    K  keep a turn       costs 0
    R  give it the role that the grammar expects    3
    D  delete it         4, the only way with blank and repeated turns
    I  insert an empty user's or assistant's turn   3

A turn that is cut off costs 3 more unless it is deleted. What all readings have in common is
passed on as the parser goes, so a long conversation takes no more memory than a short one, but
for 16 bytes a turn that tell repeated turns. One task reads a conversation in its order.

Defined results: a NULL role or text counts as one space; turns are sorted by number (NULL first),
then by role and text; of repeated rows all but the first are repeated turns; NULL is a
conversation like any other; an empty table gives an empty table. Only the named columns are read.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: Stack tops: nothing read, and after a system's, a user's and an assistant's turn. Each maps the
#: first letter of a role that may follow to the next top.
FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
#: After so many turns the parser passes on what is settled.
SETTLE_TURNS = 128
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
TURNS = "conv_id long, position long, edit string, role string, text string"


class Turn(NamedTuple):
    number: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    letter: str
    cost: int
    role: str | None = None
    text: str | None = None


class Reading(NamedTuple):
    """A way to mend the turns so far: its cost, its audit and its last edit, which is linked to
    those before it."""

    cost: int
    audit: str
    edits: tuple | None

    def then(self, edit: Edit) -> Reading:
        return Reading(self.cost + edit.cost, self.audit + edit.letter, (self.edits, edit))


def with_faults(rows: Iterable[tuple]) -> Iterator[Turn]:
    """The turns of (number, role, text) rows, each with its first fault."""
    seen = set()
    for number, role, text in rows:
        role, text = " " if role is None else role, " " if text is None else text
        content = text.rstrip(BLANKS)
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = "blank" if not content else "duplicate" if digest in seen else None if content[-1] in ".!?" else "truncated"
        seen.add(digest)
        yield Turn(number, role, text, fault)


def merge(readings: Iterable[tuple[str, Reading]]) -> dict[str, Reading]:
    """The best reading for each stack top."""
    best: dict[str, Reading] = {}
    for top, reading in readings:
        if top not in best or reading[:2] < best[top][:2]:
            best[top] = reading
    return best


def with_inserts(tops: dict[str, Reading]) -> dict[str, Reading]:
    """All tops in reach when turns are inserted (after two, tops repeat at a higher cost)."""
    for _ in range(2):
        more = ((FOLLOWS[top][r], reading.then(Edit("I", INSERT, ROLES[r], ""))) for top, reading in tops.items() for r in ROLES if r in FOLLOWS[top])
        tops = merge([*tops.items(), *more])
    return tops


def read_turn(tops: dict[str, Reading], turn: Turn) -> dict[str, Reading]:
    """The tops after one more turn."""
    found = []
    for top, reading in with_inserts(tops).items():
        found.append((top, reading.then(Edit("D", DELETE))))
        if turn.fault in (None, "truncated"):
            extra = CUT_OFF if turn.fault else 0
            for initial, following in FOLLOWS[top].items():
                if turn.role[:1] == initial:
                    found.append((following, reading.then(Edit("K", extra, turn.role, turn.text))))
                elif initial in ROLES:
                    found.append((following, reading.then(Edit("R", REROLE + extra, ROLES[initial], turn.text))))
    return merge(found)


def settled(tops: dict[str, Reading]) -> tuple[list[Edit], dict[str, Reading]]:
    """The edits that all readings begin with, and the readings without them. Equal audits mean
    equal edits, as each top lets only one role be given or inserted."""
    shared = len(os.path.commonprefix([reading.audit for reading in tops.values()]))
    first, rest = [], {}
    for top, (cost, audit, linked) in tops.items():
        edits = []
        while linked:
            linked, edit = linked
            edits.append(edit)
        first, own = edits[::-1][:shared], None
        for edit in edits[::-1][shared:]:
            own = (own, edit)
        rest[top] = Reading(cost, audit[shared:], own)
    return first, rest


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The cheapest edits that make the turns a sound conversation."""
    tops = {"": Reading(0, "", None)}
    for count, turn in enumerate(turns, 1):
        tops = read_turn(tops, turn)
        if count % SETTLE_TURNS == 0:
            first, tops = settled(tops)
            yield from first
    best = min((reading for top, reading in with_inserts(tops).items() if top in COMPLETE), key=lambda reading: reading[:2])
    yield from settled({"": best})[0]


def by_conversation(turns: DataFrame, schema: str, result: Callable[[int | None, Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """The rows that ``result`` makes of each conversation's sorted (number, role, text) rows."""
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    order = ["conv_id", "turn", "role", "text"]
    names = [field.split()[0] for field in schema.split(", ")]
    kinds = [{"long": pa.int64(), "string": pa.string()}[field.split()[1]] for field in schema.split(", ")]

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def all_rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        made: list[tuple] = []
        for conversation, own in groupby(all_rows(), lambda row: row[0]):
            for row in result(conversation, (row[1:] for row in own)):
                made.append(row)
                if len(made) == 1000:
                    yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*made), kinds)], names)
                    made = []
        if made:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*made), kinds)], names)

    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(of_task, schema)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, position, edit, role, text): the turns of the repaired conversations, from rows of
    (conv_id, turn, role, text)."""

    def result(conversation: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        made = (edit for edit in repair(with_faults(rows)) if edit.letter != "D")
        return ((conversation, position, edit.letter, edit.role, edit.text) for position, edit in enumerate(made))

    return by_conversation(turns, TURNS, result)


def repair_reports(turns: DataFrame) -> DataFrame:
    """Per conversation the faults found, the cost and audit of its repair, and a digest of the
    repaired turns (``role:text``, joined by line breaks)."""

    def result(conversation: int | None, rows: Iterator[tuple]) -> Iterator[tuple]:
        faults: Counter = Counter()
        numbers: list[int] = []  # first, latest and how many

        def watched() -> Iterator[Turn]:
            before = None
            for turn in with_faults(rows):
                faults[turn.fault] += 1
                faults["illegal"] += before is not None and before + turn.role[:1] not in ("su", "ua", "au")
                before = turn.role[:1]
                if turn.number is not None:
                    numbers[:] = [numbers[0], turn.number, numbers[2] + (turn.number != numbers[1])] if numbers else [turn.number, turn.number, 1]
                yield turn

        cost, audit, digest, between = 0, [], hashlib.sha256(), ""
        for edit in repair(watched()):
            cost += edit.cost
            audit.append(edit.letter)
            if edit.letter != "D":
                digest.update(f"{between}{edit.role}:{edit.text}".encode())
                between = "\n"
        gaps = numbers[1] - numbers[0] + 1 - numbers[2] if numbers else 0
        yield conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], faults["illegal"], cost, "".join(audit), digest.hexdigest()

    return by_conversation(turns, REPORT, result)
