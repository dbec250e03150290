"""Calls over a mail folder, and registers recovered line by line, on made-up messages and lines."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from remitflow.operators.recovery import judge_lines
from remitflow.plans import runs


def _put(folder, name, content, time):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as file:
        file.write(content)
    moment = time.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (moment, moment))


@pytest.mark.parametrize("keys", [("txn_id",), ("txn_id", "order_id")])
def test_lines_are_judged_in_order(spark, keys):
    pick = random.Random(7)
    lines = [(f"f{pick.randrange(9)}", n, pick.randrange(60), pick.randrange(60), pick.choice([None] * 9 + ["malformed"])) for n in range(150)]
    # A chain in which every line shares a key with the next.
    lines += [("g", n, 100 + n // 2, 200 + (n + 1) // 2, None) for n in range(80)]
    ledger = [(3, 4), (50, 51)]
    taken = [{row[i] for row in ledger} for i in range(len(keys))]
    want = {}
    for path, line_no, txn_id, order_id, error in sorted(lines, key=lambda r: r[:2]):
        values = (txn_id, order_id)[: len(keys)]
        used = any(v in t for v, t in zip(values, taken))
        want[path, line_no] = error or ("duplicate_key" if used else "loaded")
        if want[path, line_no] == "loaded":
            for v, t in zip(values, taken):
                t.add(v)
    rows = spark.createDataFrame(lines, "path string, line_no int, txn_id long, order_id long, error string")
    got = judge_lines(spark, rows, spark.createDataFrame(ledger, "txn_id long, order_id long"), keys).collect()
    assert {(r.path, r.line_no): r.outcome for r in got} == want and len(got) == len(lines)
