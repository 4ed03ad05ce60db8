"""Repairs against a search over whole edit sequences, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import re

import numpy as np
import pytest

from songlake.llm import conversation_repair as repair

SOUND = re.compile("(s?(ua)+)?")
EXPECTED = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: list[repair.Turn]) -> tuple[int, str, list[str]]:
    """Uniform-cost search by (cost, audit)."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, lines = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            assert SOUND.fullmatch("".join(line[0] for line in lines))
            return cost, audit, list(lines)
        if (at, last) in done:
            continue
        done.add((at, last))
        given = [(r[0], r) for r in ("user", "assistant") if r[0] in EXPECTED[last]]
        waiting_for = [(cost + 3, audit + "I", at, i, (*lines, f"{r}:")) for i, r in given]
        if at < len(turns):
            _, role, text, fault = turns[at]
            waiting_for.append((cost + 4, audit + "D", at + 1, last, lines))
            if fault in (None, "truncated"):
                extra = 3 if fault else 0
                waiting_for += [(cost + 3 + extra, audit + "R", at + 1, i, (*lines, f"{r}:{text}")) for i, r in given]
                if role and role[0] in EXPECTED[last]:
                    waiting_for.append((cost + extra, audit + "K", at + 1, role[0], (*lines, f"{role}:{text}")))
        for item in waiting_for:
            heapq.heappush(waiting, item)


@pytest.fixture(scope="module")
def conversations() -> dict[int | None, list[tuple]]:
    rng = np.random.default_rng(11)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", None], ["Yes.", "No!", "Why? ", "cut", "é.", "", " \n", None, *(f"{i}." for i in range(30))]
    made = {i: [(int(n), rng.choice(roles), rng.choice(texts)) for n in range(size) if rng.random() < 0.9] for i, size in enumerate(rng.integers(0, 14, 150))}
    made[200] = [(n, "assistant" if n % 2 else "user", f"{n}.") for n in range(5000) if n % 97]  # longer than the parser holds
    made[201] = [(None, "user", "a."), (None, "user", "b."), (7, "assistant", "c."), (7, "assistant", "c.")]
    made[None] = [(1, "user", "Hello."), (2, "assistant", "Hello.")]
    return {i: turns for i, turns in made.items() if turns}


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(i, n, None if role is None else str(role), None if text is None else str(text), 1) for i, own in conversations.items() for n, role, text in own]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(5)


def test_reports_equal_a_search(turns, conversations):
    found = {row.conv_id: row for row in repair.repair_reports(turns).collect()}
    assert found.keys() == conversations.keys()
    for conv_id, own in conversations.items():
        own = sorted(own, key=lambda t: (t[0] is not None, t[0] or 0, t[1] is not None, t[1] or "", t[2] is not None, (t[2] or "").encode()))
        marked = list(repair.with_faults(own))
        cost, audit, lines = cheapest(marked)
        row, numbers = found[conv_id], [n for n, _, _ in own if n is not None]
        assert (row.cost, row.audit, row.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        assert [row.blank, row.duplicate, row.truncated] == [sum(t.fault == fault for t in marked) for fault in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(a.role[:1] + b.role[:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))


def test_repaired_turns_are_a_sound_conversation(turns, conversations):
    roles: dict = {}
    for row in repair.repaired_conversations(turns).orderBy("conv_id", "position").collect():
        assert row.position == len(roles.setdefault(row.conv_id, []))
        roles[row.conv_id].append(row.role)
    assert all(SOUND.fullmatch("".join(role[0] for role in own)) for own in roles.values())
    assert roles[None] == ["user", "assistant"] and len(roles[200]) > 4000


def test_first_fault_of_each_turn():
    rows = [(1, "user", " "), (2, "user", " "), (3, "user", "So"), (4, "user", "So"), (5, "assistant", "So"), (6, "user", "So.\r\n")]
    assert [turn.fault for turn in repair.with_faults(rows)] == ["blank", "blank", "truncated", "duplicate", "truncated", None]


def test_no_turns_no_rows(turns):
    assert repair.repair_reports(turns.where("false")).count() == 0
