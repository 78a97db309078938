"""Conversation repair against a search over all sequences of edits."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from feedworks.llm.conversation_repair import Costs, Message, Repair, repair_report, repaired_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(messages: list[tuple], costs: Costs = Costs()) -> tuple[int, str, list[tuple]]:
    """(cost, initials, repaired messages) of the best repair, by trying them all.

    Only the beginnings of sound conversations are followed, with at most two insertions in a row.
    """
    best = None
    start = re.compile(r"(s?(ua)*u?)?")

    def search(at: int, cost: int, initials: str, left: list[tuple], inserted: int) -> None:
        nonlocal best
        roles = "".join(role[:1] or "-" for role, _ in left)
        if not start.fullmatch(roles) or best and cost > best[0]:
            return
        if inserted < 2:
            for role in ("user", "assistant"):
                search(at, cost + costs.insert, initials + "I", [*left, (role, "")], inserted + 1)
        if at == len(messages):
            if SOUND.fullmatch(roles):
                best = min(best or (cost, initials, left), (cost, initials, left))
            return
        role, text, fault = messages[at]
        search(at + 1, cost + costs.delete, initials + "D", left, 0)
        if fault not in ("blank", "duplicate"):
            cost += costs.truncated * (fault == "truncated")
            search(at + 1, cost, initials + "K", [*left, (role, text)], 0)
            for new in ("user", "assistant"):
                search(at + 1, cost + costs.rerole, initials + "R", [*left, (new, text)], 0)

    search(0, 0, "", [], 0)
    return best


@pytest.mark.parametrize("costs", [Costs(), Costs(3, 4, 1, 2), Costs(2, 2, 2, 1), Costs(1, 9, 3, 0)])
def test_search_finds_the_cheapest_repair(costs):
    """Made-up conversations with random roles and faults."""
    draw = random.Random(7)
    for _ in range(250):
        rows = [
            (draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), str(i),
             draw.choice([None, None, None, "blank", "duplicate", "truncated"]))
            for i in range(draw.randrange(6))
        ]
        repair = Repair(costs)
        edits = [e for role, text, fault in rows for e in repair.add(Message(0, role, text, fault))] + repair.finish()
        left = [(e.role, e.message.text if e.message else "") for e in edits if e.role is not None]
        assert (sum(e.cost for e in edits), "".join(e.kind[0].upper() for e in edits), left) == cheapest(rows, costs), rows


def test_decided_edits_leave_memory():
    """A made-up conversation of 20,000 messages is never held as a whole."""
    repair, draw, done, most = Repair(), random.Random(1), 0, 0
    for i in range(20_000):
        role = draw.choice(["user", "assistant"]) if draw.random() < 0.2 else ("user", "assistant")[i % 2]
        done += sum(e.kind != "insert" for e in repair.add(Message(i, role, "x", draw.choice([None, "blank", "truncated"]))))
        most = max(most, i + 1 - done)
    assert most < 500
    assert done + sum(e.kind != "insert" for e in repair.finish()) == 20_000


def report_of(rows: list[tuple]) -> tuple:
    """The report of one conversation's (turn, role, text) rows in order."""
    seen, faults, messages = set(), {"blank": 0, "duplicate": 0, "truncated": 0}, []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        messages.append((role, text, fault))
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, left = cheapest(messages)
    lines = "\n".join(f"{role}:{text}" for role, text in left)
    return gaps, *faults.values(), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest()


def test_report(spark):
    """Made-up conversations: missing and repeated turns, blanks, copies, cut texts, NULLs."""
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why? ", "cut off", "", " \n", "Fine.\n", "\x00 odd", "ends in dots…"]
    rows = [
        (conv, draw.choice([None, *range(7)]), draw.choice(["system", "user", "assistant", "tool", None]), draw.choice([*texts, None]))
        for conv in [None, *range(40)] for _ in range(draw.randrange(1, 7))
    ]
    rows += [(99, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(8)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id int, turn int, role string, text string, step int")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(repaired_conversations(table.repartition(5))).collect()}
    want: dict = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want.setdefault(conv, []).append((turn, role or "", text or ""))
    assert got == {conv: report_of(found) for conv, found in want.items()}
    assert got[99][5:7] == (0, "K" * 8)
    assert repair_report(repaired_conversations(table.limit(0))).collect() == []
