"""The fiscal name check and repair against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest
from remitflow.plans import order_reports
from remitflow.sources import tables
from remitflow.sources.tables import read_tables


def _code(name):
    found = re.match("[0-9]+", name or "")
    return found and found.group()


def _matches(rows, lines, min_order):
    """(line, item, notice, order) for each pair that the check reports."""
    order_of = {b.bill_no: b.order_id for b in rows["shop_bills"]}
    notices, items = defaultdict(list), defaultdict(list)
    for n in rows["notice_ledger"]:
        notices[n.order_id].append(n)
    for i in rows["receipt_items"]:
        items[i.txn_id].append(i)
    for line in lines:
        order = order_of.get(line.bill_no)
        if order is None or order < min_order or line.qty is None or not _code(line.item_name):
            continue
        for notice in notices[order]:
            for item in items[notice.txn_id]:
                same = item.qty == line.qty and _code(item.item_name) == _code(line.item_name)
                if same and item.item_name.strip(" ") != line.item_name.strip(" "):
                    yield line, item, notice, order


def test_receipts_are_compared_in_tasks_of_bounded_size(spark, sf_small, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 100)
    rows = sum(t.count() for t in read_tables(spark, sf_small, "receipt_items", "bill_positions").values())
    assert order_reports.fiscal_coverage(spark, sf_small).rdd.getNumPartitions() == 1 + rows // 100 > 8
