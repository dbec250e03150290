"""Repair of conversations: blank, repeated and cut-off turns, and roles out of order.

A sound conversation is empty or has an optional system turn and then pairs of a
user and an assistant turn.  The cheapest edits that make a conversation sound are
found by depth-first branch and bound over its turns.

Turns of one conversation meet in one task, in order, and pass through it twice:
first as one number each, from which the edits are planned, then with their texts,
which are hashed as they go by.  So a conversation of any length never lies in
memory with its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

REROLE = INSERT = KEEP_TRUNCATED = 3
DELETE = 4

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "sua"  # initials; any other role fits nowhere

# What the repaired turns so far end in.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn of a role leads to, by state and role initial.
AFTER = ({0: SYSTEM, 1: USER}, {1: USER}, {2: ASSISTANT}, {1: USER})
#: The state that an inserted or re-roled turn leads to.
TURN = (USER, USER, ASSISTANT, USER)
NAMES = {USER: b"user", ASSISTANT: b"assistant"}

COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
EMPTY_SHA256 = hashlib.sha256().hexdigest()


def _moves(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """The edits that deal with a turn (4 * role + fault): letter, cost, next state; in order of letters."""
    role, fault = divmod(turn, 4)
    yield "D", DELETE, state
    if fault in (SOUND, TRUNCATED):
        extra = KEEP_TRUNCATED if fault == TRUNCATED else 0
        if role in AFTER[state]:
            yield "K", extra, AFTER[state][role]
        yield "R", REROLE + extra, TURN[state]


def _least_costs(turns: bytes) -> list[int]:
    """For each place, the least that the turns from there on can cost, whatever stands before them."""
    rest = [0, 2 * INSERT, INSERT, 0]  # by state; a sound conversation ends at the start or with the assistant
    least = [0]
    for turn in reversed(turns):
        rest = [min(cost + rest[after] for _, cost, after in _moves(turn, state)) for state in range(4)]
        for _ in range(2):
            rest = [min(rest[state], INSERT + rest[TURN[state]]) for state in range(4)]
        least.append(min(rest))
    return least[::-1]


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters (Delete, Insert, Keep, Rerole) of the cheapest repair; of equal ones the first by letters.

    Edits are tried in the order of their letters, so prefixes reach a node (place and
    state) in that order too: a later prefix is worth following only if it is cheaper.
    """
    least = _least_costs(turns)
    # From the start any state is at most one insertion away, or allows no more than the start does.
    best_cost, best = least[0] + INSERT + 1, ""
    cheapest = {}
    path: list[str] = []
    stack = [(0, START, 0, 0, "")]
    while stack:
        place, state, cost, depth, letter = stack.pop()
        if cost + least[place] >= best_cost or cost >= cheapest.get((place, state), best_cost):
            continue
        cheapest[place, state] = cost
        del path[max(depth - 1, 0) :]
        path.append(letter)
        if place == len(turns) and state in (START, ASSISTANT):
            best_cost, best = cost, "".join(path)
            continue
        moves = [("I", INSERT, TURN[state], place)]
        if place < len(turns):
            moves += [(name, more, after, place + 1) for name, more, after in _moves(turns[place], state)]
        for name, more, after, then in sorted(moves, reverse=True):
            stack.append((then, after, cost + more, depth + 1, name))
    return best_cost, best


_short_edits = lru_cache(100_000)(cheapest_edits)


def _repaired(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[bytes]:
    """The turns that the edits leave, as ``role:text``."""
    state, turns = START, iter(turns)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit == "K":
            state = AFTER[state][ROLES.index(role[0])]
            yield f"{role}:{text}".encode()
        else:
            state = TURN[state]
            yield NAMES[state] + b":" + text.encode()


def _repair(rows: Iterator[tuple]) -> tuple:
    """The result of one conversation from its rows: first all turns as numbers, then all with their texts."""
    turns, numbers, first, last = bytearray(), 0, None, None
    text_row = None
    for row in rows:
        _, with_text, number, turn, _, _ = row
        if with_text:
            text_row = row
            break
        turns.append(turn)
        if number is not None and number != last:
            numbers, first, last = numbers + 1, number if first is None else first, number
    faults = [0] * 4
    for turn in turns:
        faults[turn % 4] += 1
    legal = {(0, 1), (1, 2), (2, 1)}
    illegal = sum((a // 4, b // 4) not in legal for a, b in zip(turns, islice(turns, 1, None)))
    cost, edits = (_short_edits if len(turns) < 50 else cheapest_edits)(bytes(turns))
    digest = hashlib.sha256()
    texts = ((row[4], row[5]) for part in ((text_row,), rows) for row in part)
    for i, line in enumerate(_repaired(edits, texts)):
        digest.update(b"\n" + line if i else line)
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults[1:], illegal, cost, edits, digest.hexdigest()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Turns are taken by number, those without one first, equal numbers by role and text.  A
    null role or text counts as one space.  A turn's fault is the first that applies: blank
    (nothing but white space), duplicate (role and text came before), truncated (does not end
    in ``.``, ``!`` or ``?``).  ``gaps`` counts missing turn numbers and ``illegal`` the
    neighbours whose roles may not follow each other.

    ``audit`` has a letter per edit: Keep is free, Rerole costs 3, Delete 4 and is the only
    way for blank and duplicate turns, Insert 3 for a turn without text; a truncated turn that
    stays costs 3 more.  ``repaired_sha256`` is the hash of the repaired turns, as
    ``role:text`` lines.  Other columns are left out; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(" "))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text")).repartition("conv_id")
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(again, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    role = F.lit(len(ROLES))
    for i, initial in enumerate(ROLES):
        role = F.when(F.col("role").startswith(initial), i).otherwise(role)
    numbered = rows.withColumn("place", place).withColumn("kind", (4 * role + fault).cast("int"))
    nothing = F.lit(None).cast("string")
    passes = F.array(
        F.struct(F.lit(0).alias("with_text"), nothing.alias("role"), nothing.alias("text")),
        F.struct(F.lit(1).alias("with_text"), F.col("role"), F.col("text")),
    )
    twice = (
        numbered.select("conv_id", "turn", "kind", "place", F.explode(passes).alias("p"))
        .select("conv_id", "p.with_text", "turn", "kind", "p.role", "p.text", "place")
        .sortWithinPartitions("conv_id", "with_text", "place")
        .drop("place")
    )
    schema = StructType(
        [turns.schema["conv_id"]]
        + [StructField(c, LongType()) for c in COUNTS]
        + [StructField("audit", StringType()), StructField("repaired_sha256", StringType())]
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        results = ((conv, *_repair(group)) for conv, group in groupby(rows, key=lambda row: row[0]))
        while some := list(islice(results, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), arrow.types, strict=True)], schema=arrow)

    return twice.mapInArrow(run, schema)
