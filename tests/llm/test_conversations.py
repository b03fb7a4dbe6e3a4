"""Repair of conversations against a search over all edits, on small made-up chats."""

from __future__ import annotations

import hashlib
import heapq
import random

from postlytics.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, conv int"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits of (role, text, fault) turns by best-first search over cost and audit."""
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, kept = heapq.heappop(waiting)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        follows = "a" if last == "u" else "u"
        heapq.heappush(waiting, (cost + 5, audit + "I", at, follows, (*kept, (NAMES[follows], ""))))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(waiting, (cost + 2, audit + "D", at + 1, last, kept))
        if fault not in ("blank", "duplicate"):
            stays = cost + (5 if fault == "truncated" else 0)
            heapq.heappush(waiting, (stays + 1, audit + "R", at + 1, follows, (*kept, (NAMES[follows], text))))
            if role[:1] == follows or (role[:1] == "s" and not last):
                heapq.heappush(waiting, (stays, audit + "K", at + 1, role[:1], (*kept, (role, text))))


def expected(turns: list[tuple]) -> tuple:
    """The report and the repaired turns of one conversation of (turn, role, text) rows with distinct numbers."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0))
    faults, seen, rows = [], set(), []
    for _, role, text in turns:
        role, text = " " if role is None else role, " " if text is None else text
        ending = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not ending else "duplicate" if (role, text) in seen else "" if ending[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
        rows.append((role, text, fault))
    numbers = {t[0] for t in turns if t[0] is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, kept = cheapest(rows)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), kept


def test_repairs_equal_the_cheapest_of_all_edits(spark):
    chance = random.Random(5)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "and then", "", "\t ", None, "\u00a0", "Ünder."]  # a no-break space is no white space here
    chats = {i: [(t, chance.choice(roles), chance.choice(texts)) for t in chance.sample(range(12), chance.randint(1, 9))] for i in range(300)}
    chats[300] = [(None, "user", "Hello."), (7, "assistant", "Hi.")]
    chats[301] = [(t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(10_000)]  # a very long one
    chats[302] = [(2**63 - 1, "user", "Hello."), (-(2**63), "assistant", "Hi.")]
    chats[None] = [(1, "assistant", "Nobody asked.")]
    rows = [(conv, *turn, "x", 1) for conv, turns in chats.items() for turn in turns]
    chance.shuffle(rows)
    report, repaired = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(5))
    want = {conv: expected(turns) for conv, turns in chats.items()}
    want[302] = ((0, *want[302][0][1:]), want[302][1])  # more missing numbers than a long holds
    want_gaps = 2**64 - 2
    assert want_gaps > 2**63
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    assert {r.conv_id: tuple(r[c] for c in columns) for r in report.collect()} == {c: w[0] for c, w in want.items()}
    got: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got == {c: w[1] for c, w in want.items() if w[1]}
    digests = {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()}
    lines = {c: "\n".join(f"{role}:{text}" for role, text in turns) for c, turns in got.items()}
    assert digests == {c: hashlib.sha256(text.encode()).hexdigest() for c, text in lines.items()}


def test_no_conversations(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversations.digests(repaired).count() == 0
