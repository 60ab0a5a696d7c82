"""Repair of conversations against trying every edit, on made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from quayside.llm import conversation_repair
from quayside.llm.conversation_repair import conversation_reports, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int, edits string"


def turns():
    """Made-up chats with blank, cut, repeated and misplaced turns, null values, and one chat of many turns."""
    rng = random.Random(5)
    rows = []
    for conv in [None, *range(60)]:
        for turn in range(rng.randint(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            rows.append((conv, rng.choice([turn, turn + 1]), role, rng.choice(["Yes.", "No", " ", None, "Why? ", "é!\n", f"Turn {turn}."])))
    rows.append((3, None, "user", "No turn."))
    return rows + [(99, turn, ("assistant", "user")[turn % 2], f"Line {turn}" + "." * (turn % 5 > 0)) for turn in range(300)]


def may_follow(last, role):
    return role == "u" if last in ("s", "a") else role == "a" if last == "u" else role in ("s", "u")


def by_trial(rows):
    """The report of one conversation, from the cheapest edits for every possible last role."""
    rows = sorted(((t, r or " " if r is None else r, " " if x is None else x) for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    best, seen, faults = {"": (0, "", ())}, set(), []

    def offer(table, last, found):
        if last not in table or found[:2] < table[last][:2]:
            table[last] = found

    def insert():
        for _ in range(3):
            for last, (cost, audit, lines) in list(best.items()):
                for role in ("user", "assistant"):
                    if may_follow(last, role[0]):
                        offer(best, role[0], (cost + 2, audit + "I", (*lines, f"{role}:")))

    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))
        insert()
        after = {}
        for last, (cost, audit, lines) in best.items():
            offer(after, last, (cost + 3, audit + "D", lines))
            if faults[-1] not in ("blank", "duplicate"):
                more = cost + (faults[-1] == "truncated")
                if role[:1] in ("s", "u", "a") and may_follow(last, role[0]):
                    offer(after, role[0], (more, audit + "K", (*lines, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    if may_follow(last, new[0]):
                        offer(after, new[0], (more + 2, audit + "R", (*lines, f"{new}:{text}")))
        best = after
    insert()
    cost, audit, lines = min(best[last] for last in ("", "a") if last in best)
    known = [t for t, _, _ in rows if t is not None]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    groups = defaultdict(list)
    for conv, *turn in turns():
        groups[conv].append(tuple(turn))
    return {conv: by_trial(group) for conv, group in groups.items()}


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*row, 1, "x") for row in turns()], SCHEMA).repartition(4)


@pytest.mark.parametrize("bits", [12, 3])  # whole conversations, and pieces of eight turns
def test_cheapest_repair(table, conversations, monkeypatch, bits):
    monkeypatch.setattr(conversation_repair, "PIECE_BITS", bits)
    assert {r[0]: tuple(r)[1:] for r in conversation_reports(table).collect()} == conversations


def test_lines_make_the_reported_text(table, conversations):
    lines, edits = defaultdict(dict), defaultdict(int)
    for r in repair_conversations(table).collect():
        edits[r.conv_id] += 1
        if r.edit == "D":
            assert r.line is None and r.role is None and r.text is None
        else:
            lines[r.conv_id][r.line] = f"{r.role}:{r.text}"
    for conv, (*_, audit, digest) in conversations.items():
        text = "\n".join(lines[conv][n] for n in range(len(lines[conv])))
        assert edits[conv] == len(audit) and hashlib.sha256(text.encode()).hexdigest() == digest


def test_runs_by_powers_equal_single_steps():
    for symbol in "suaxSUAXbd":
        step = conversation_repair.piece_matrix(symbol)
        many = step
        for _ in range(36):
            many = conversation_repair.times(many, step)
        assert many == conversation_repair.piece_matrix(symbol * 37)


def test_empty_table(table):
    assert conversation_reports(table.limit(0)).count() == repair_conversations(table.limit(0)).count() == 0
