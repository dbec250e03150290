"""Staged files round trip exactly, and a line that does not fit is reported, not dropped."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from remitflow import schemas
from remitflow.sources.staged import read_staged, staged_lines, write_staged

# Made-up receipt lines with the awkward names staged files must survive.
ITEMS = [
    (1, 2700000000001, "101 Кабель 3*1.5", Decimal("2.000"), Decimal("350.00")),
    (2, 2700000000001, '11684 Изолента "Лотос"', Decimal("1.000"), Decimal("1113.71")),
    (3, 2700000000002, "  outer spaces  ", None, Decimal("1.00")),
    (4, 2700000000002, "caret^inside", Decimal("0.125"), None),
    (5, 2700000000003, "", Decimal("1.000"), Decimal("0.00")),
    (6, 2700000000003, "line\nbreak and \r return", Decimal("3.000"), Decimal("9.99")),
    (7, 2700000000004, '"', Decimal("1.000"), Decimal("1.00")),
    (8, 2700000000004, "ё é", Decimal("1.000"), Decimal("1.00")),
]

PAYMENTS = [
    (2700000000001, "ivan@mail.example #71068", Decimal("3320.84"), "RUB", None,
     dt.datetime(2024, 7, 3, 14, 9, 19, 500000), None, "shop.example ", "PC", None, dt.date(2024, 7, 3), 71068),
    (2700000000002, "a;b #71069", Decimal("1.00"), "RUB", Decimal("0.97"),
     dt.datetime(2024, 7, 3, 14, 9, 20), "4100", "shop.example", None, None, None, 71069),
]


def test_receipt_items_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ITEMS, schemas.RECEIPT_ITEMS)
    write_staged(df, scratch_dir, "receipt_items")
    rows, corrupt = read_staged(spark, scratch_dir, "receipt_items", os.path.join(scratch_dir, "parsed"))
    assert sorted(tuple(r) for r in rows.collect()) == sorted(ITEMS)
    assert corrupt.count() == 0


def test_payments_round_trip_with_fraction_and_separator(spark, scratch_dir):
    df = spark.createDataFrame(PAYMENTS, schemas.PAYMENTS)
    lines = sorted(r.value for r in staged_lines(df, schemas.PAYMENTS, ";").collect())
    assert lines[0].startswith("2700000000001;ivan@mail.example #71068;3320.84;RUB;;2024-07-03 14:09:19.5;;")
    assert '"a;b #71069"' in lines[1] and "2024-07-03 14:09:20;" in lines[1]
    write_staged(df, scratch_dir, "pay_ledger")
    rows, corrupt = read_staged(spark, scratch_dir, "pay_ledger", os.path.join(scratch_dir, "parsed"))
    assert sorted(tuple(r) for r in rows.collect()) == sorted(PAYMENTS)
    assert corrupt.count() == 0


def test_a_line_that_does_not_fit_is_reported(spark, scratch_dir):
    df = spark.createDataFrame(ITEMS[:2], schemas.RECEIPT_ITEMS)
    path = write_staged(df, scratch_dir, "receipt_items")
    # A deliberately corrupted line, made up for the test: txn_id is not a number.
    with open(os.path.join(path, "part-extra.txt"), "w", encoding="utf-8") as fh:
        fh.write("9^not-a-number^x^1^1\n")
    rows, corrupt = read_staged(spark, scratch_dir, "receipt_items", os.path.join(scratch_dir, "parsed"))
    assert rows.count() == 2
    assert [r["_corrupt_record"] for r in corrupt.collect()] == ["9^not-a-number^x^1^1"]


def test_many_tasks_read_a_ledger_of_many_rows(spark, scratch_dir):
    rows = [(i, i, 'made-up\nname "^"', Decimal("1.000"), Decimal("2.00")) for i in range(1000)]
    path = write_staged(spark.createDataFrame(rows, schemas.RECEIPT_ITEMS).coalesce(1), scratch_dir, "receipt_items", rows_per_file=100)
    files = [name for name in os.listdir(path) if name.endswith(".txt")]
    assert len(files) == 10
    back, corrupt = read_staged(spark, scratch_dir, "receipt_items", os.path.join(scratch_dir, "parsed"))
    assert sorted(map(tuple, back.collect())) == rows and corrupt.count() == 0
