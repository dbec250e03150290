"""The key audit reports every repeated key value and every column with nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from remitflow import schemas
from remitflow.plans.ledger_reports import key_violations


def test_repeats_and_nulls(spark):
    # Made-up ledger rows: txn 1 three times, order 7 twice, two null uids, one null order.
    rows = [
        (1, "a #7", None, None, None, None, None, None, None, None, None, 7),
        (1, None, None, None, None, None, None, None, None, None, None, 7),
        (1, None, None, None, None, None, None, None, None, None, None, 8),
        (2, "b #9", None, None, None, None, None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.PAYMENTS)
    got = sorted((tuple(r) for r in reduce(DataFrame.unionByName, key_violations(
        df, "pay_ledger", ("txn_id", "order_id"), ("txn_id", "order_uid", "order_id"))).collect()), key=str)
    assert got == sorted([
        ("pay_ledger", "order_id", None, "null", 1),
        ("pay_ledger", "order_id", "7", "repeated", 2),
        ("pay_ledger", "order_uid", None, "null", 2),
        ("pay_ledger", "txn_id", "1", "repeated", 3),
    ], key=str)
