"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

from panelkit.llm.conversations import repair_conversations


def by_search(rows: list[tuple]) -> tuple:
    """Tries every edit, cheapest first; ``rows`` are ``(turn, role, text)`` in order."""
    marks, seen = [], set()
    for _, role, text in rows:
        shown = text.rstrip(" \t\n\x0b\f\r")
        marks.append("blank" if not shown else "duplicate" if (role, text) in seen
                     else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    found = {("", ()): 0}  # (edits, kept turns) -> cost
    for mark, (_, role, text) in zip(marks, rows):
        after: dict[tuple, int] = {}
        for (audit, kept), cost in found.items():
            for inserted in ([], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]):
                start = audit + "I" * len(inserted), kept + tuple((r, "") for r in inserted), cost + 3 * len(inserted)
                ways = [("D", (), 4)]
                if mark not in ("blank", "duplicate"):
                    more = 3 * (mark == "truncated")
                    ways += [("K", ((role, text),), more), ("R", (("user", text),), 3 + more), ("R", (("assistant", text),), 3 + more)]
                for edit, turn, price in ways:
                    key = start[0] + edit, start[1] + turn
                    if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in key[1])):
                        after[key] = min(after.get(key, 99), start[2] + price)
        low = min(after.values())
        found = {key: cost for key, cost in after.items() if cost <= low + 8}
    ends = []
    for (audit, kept), cost in found.items():
        for inserted in ((), ("user", "assistant"), ("assistant",)):
            turns = kept + tuple((r, "") for r in inserted)
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in turns)):
                ends.append((cost + 3 * len(inserted), audit + "I" * len(inserted), turns))
    cost, audit, turns = min(ends)
    numbers = {turn for turn, _, _ in rows if turn is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(marks.count(m) for m in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(300):
        roles = rng.choice([["user", "assistant"], ["user"], ["system", "user", "assistant", "tool", ""]])
        for turn in sorted(rng.choices([None, *range(9)], k=rng.randint(1, 6)), key=lambda t: -1 if t is None else t):
            rows.append((conv, turn, rng.choice(roles), rng.choice(["Yes.", "No!", "é", "", " \n", "Why? ", "so"])))
    rows += [row for row in rows if rng.random() < 0.1]
    turns = spark.createDataFrame([(*row, "clash") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    got = {row[0]: tuple(row)[1:] for row in repair_conversations(turns.repartition(4)).collect()}
    rows.sort(key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2], r[3]))
    want = {conv: by_search([row[1:] for row in group]) for conv, group in groupby(rows, key=lambda r: r[0])}
    assert got == want


def test_nulls_and_conversations_without_turns(spark):
    turns = spark.createDataFrame([("a", None, None, None), ("a", 1, "user", "Hi.")],
                                  "conv_id string, turn int, role string, text string")
    names = spark.createDataFrame([("a",), ("a",), ("b",)], "conv_id string")
    got = {row.conv_id: tuple(row)[1:] for row in repair_conversations(turns, names).collect()}
    assert got["b"] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert got["a"] == (0, 1, 0, 0, 1, 7, "DKI", hashlib.sha256(b"user:Hi.\nassistant:").hexdigest())
    assert repair_conversations(turns.limit(0)).collect() == []


def test_a_very_long_conversation(spark):
    turns = spark.range(200_000).selectExpr("7L as conv_id", "id as turn", "'user' as role", "concat(id, '.') as text")
    row = repair_conversations(turns).first()
    assert (row.cost, row.audit) == (300_000, "KR" * 100_000)


def test_only_white_space_is_ignored_at_the_end(spark):
    texts = ["Up to 0", "Done. f", "bf0x", "Yes.\x0b\f", "\x0b \f", "Well.\u00a0"]
    turns = spark.createDataFrame([(n, 1, "user", text) for n, text in enumerate(texts)], "conv_id long, turn int, role string, text string")
    got = {row.conv_id: (row.blank, row.truncated) for row in repair_conversations(turns).collect()}
    assert got == {0: (0, 1), 1: (0, 1), 2: (0, 1), 3: (0, 0), 4: (1, 0), 5: (0, 1)}


def test_turns_of_one_number_follow_by_their_whole_text(spark):
    rows = [(1, 1, "user", "The same long beginning of every question, " + end) for end in ("a.", "b", "c.", "d", "e.", "f")]
    turns = spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")
    assert tuple(repair_conversations(turns).first())[1:] == by_search([row[1:] for row in rows])
