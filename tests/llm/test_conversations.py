"""Conversation repair against an exhaustive search on small made-up conversations."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from remitflow.llm.conversations import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn int, role string, text string, place string, kind string"
FULL = {"u": "user", "a": "assistant"}


def _search(turns):
    """(cost, letters, repaired turns) of the cheapest repair of (role, text, fault): all edits, cheapest first."""
    heap = [(0, "", 0, ())]
    while True:
        cost, edits, at, done = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in done)):
            return cost, edits, [f"{role}:{text}" for role, text in done]
        for role in FULL.values():
            heapq.heappush(heap, (cost + 3, edits + "I", at, (*done, (role, ""))))
        if at == len(turns):
            continue
        role, text, fault = turns[at]
        heapq.heappush(heap, (cost + 4, edits + "D", at + 1, done))
        if fault in ("", "truncated"):
            more = 3 if fault else 0
            heapq.heappush(heap, (cost + more, edits + "K", at + 1, (*done, (role, text))))
            for new in FULL.values():
                heapq.heappush(heap, (cost + 3 + more, edits + "R", at + 1, (*done, (new, text))))


def _expected(rows):
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in rows))
    seen, turns = set(), []
    for _, _, role, text in rows:
        solid = re.sub(r"[\x20\x09-\x0D]", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    numbers = {n for known, n, _, _ in rows if known}
    cost, edits, done = _search(turns)
    faults = [f for _, _, f in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        cost, edits, hashlib.sha256("\n".join(done).encode()).hexdigest(),
    )


def test_conversations_equal_an_exhaustive_search(spark):
    # Made-up turns: all kinds of faults, roles and numbers.
    pick = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Yes!", "and then", "", " \n\t", None, "Größe? ", "Fine.\x85", "One.  "]
    rows = [
        (conv, pick.choice([None, 0, 1, 2, 2**31 - 1, place]), pick.choice(roles), pick.choice(texts), "an", "extra")
        for conv in range(150)
        for place in range(pick.randrange(1, 6))
    ]
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    want = {c: _expected([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == want


def test_empty_table_and_a_long_conversation(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
    long = [(1, i, ("user", "assistant")[i % 2], f"Made-up turn {i}.", "", "") for i in range(30_000)]
    (found,) = repair_conversations(spark.createDataFrame(long, SCHEMA)).collect()
    assert (found.cost, found.audit, found.gaps, found.illegal) == (0, "K" * 30_000, 0, 0)


def test_search_grows_with_the_turns_only():
    turns = bytes(random.Random(2).choices(range(16), k=20_000))
    cost, edits = cheapest_edits(turns)
    assert len(edits) - edits.count("I") == len(turns) and cost > 0
