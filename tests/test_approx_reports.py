"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq

from remitflow.plans import ledger_reports


def _ledger(folder):
    return pq.read_table(os.path.join(folder, "pay_ledger.parquet"), columns=["order_uid", "amount", "payment_ts"]).to_pylist()


def _month(ts):
    return ts.date().replace(day=1)


def test_distinct_payers_within_five_percent(spark, sf_mid):
    exact = defaultdict(set)
    for r in _ledger(sf_mid):
        if r["payment_ts"] is None:
            continue
        payer = r["order_uid"].split(" #", 1)[0].strip(" ").lower()
        if "@" in payer:
            exact[_month(r["payment_ts"])].add(payer)
    got = {r.month: r.payers_estimate for r in ledger_reports.approx_distinct_payers_by_month(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for month, payers in exact.items():
        assert abs(got[month] - len(payers)) <= 0.05 * len(payers), month


def test_quantiles_within_one_percent(spark, sf_mid):
    amounts = defaultdict(list)
    for r in _ledger(sf_mid):
        if r["amount"] is not None and r["payment_ts"] is not None:
            amounts[_month(r["payment_ts"])].append(float(r["amount"]))

    def exact(values, q):
        values = sorted(values)
        return values[max(0, math.ceil(q * len(values)) - 1)]

    got = {r.month: r for r in ledger_reports.approx_amount_quantiles_by_month(spark, sf_mid).collect()}
    assert set(got) == set(amounts)
    for month, values in amounts.items():
        row = got[month]
        assert row.payments == len(values)
        for q, value in ((0.5, row.median), (0.95, row.p95)):
            want = exact(values, q)
            assert abs(value - want) <= 0.01 * abs(want), (month, q)
