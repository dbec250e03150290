"""Payer, bill and register reports against plain Python versions."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from remitflow.plans import landing_reports, order_reports, payers, runs
from remitflow.sources.tables import read_table, read_tables


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, sf_small):
    return sf_small.replace("sf0.001", request.param)


def _rows(spark, folder, name):
    return read_table(spark, folder, name).collect()


def _groups(payments):
    """txn_id to the smallest txn_id that shared e-mails and wallets lead to; payments with neither are left out."""
    group, members, owner = {}, defaultdict(list), {}
    for p in sorted(payments, key=lambda p: p.txn_id):
        email = p.order_uid.split(" #")[0].strip(" ").lower()
        marks = [("e", email)] * ("@" in email) + [("w", p.wallet)] * bool(p.wallet)
        if not marks:
            continue
        group[p.txn_id] = p.txn_id
        members[p.txn_id].append(p.txn_id)
        for mark in marks:
            a, b = sorted((group[p.txn_id], group[owner.setdefault(mark, p.txn_id)]))
            if a != b:
                for txn in members.pop(b):
                    group[txn] = a
                    members[a].append(txn)
    return group


def test_payer_identities(spark, folder):
    payments = {p.txn_id: p for p in _rows(spark, folder, "pay_ledger")}
    want = defaultdict(list)
    for txn, payer in _groups(payments.values()).items():
        want[payer].append(payments[txn])
    got = payers.payer_identities(spark, folder).collect()
    assert {r.payer_id: r.payments for r in got} == {k: len(v) for k, v in want.items()} and len(got) == len(want)
    for r in got:
        mine = want[r.payer_id]
        assert r.wallets == sorted({p.wallet for p in mine if p.wallet})
        amounts = [p.amount for p in mine if p.amount is not None]
        assert r.amount_total == (sum(amounts) if amounts else None)
        assert r.last_payment_ts == max((p.payment_ts for p in mine if p.payment_ts), default=None)


def test_inactive_payers_are_forgotten_once(spark, folder, scratch_dir):
    t = read_tables(spark, folder, "pay_ledger", "refund_ledger", "notice_ledger")
    got = {(r.ledger, r.id): r for r in payers.forget_payers(spark, t, f"{scratch_dir}/one").collect()}
    payments, limit = _rows(spark, folder, "pay_ledger"), datetime(2024, 1, 1)
    group, latest = _groups(payments), {}
    for p in payments:
        g = group.get(p.txn_id, p.txn_id)
        latest[g] = max(latest.get(g, datetime.min), p.payment_ts or datetime.min)
    for p in payments:
        time = latest[group.get(p.txn_id, p.txn_id)]
        gone = datetime.min < time < limit
        r = got["payments", p.txn_id]
        assert (r.forgotten, r.order_uid, r.wallet) == ((True, str(p.order_id), None) if gone else (False, p.order_uid, p.wallet))
    for refund in _rows(spark, folder, "refund_ledger"):
        own = got.get(("payments", refund.txn_id))
        gone = own.forgotten if own else bool(refund.refund_ts and refund.refund_ts < limit)
        assert got["refunds", refund.txn_id].forgotten == gone
    written = {name: spark.read.parquet(f"{scratch_dir}/one/{name}") for name in t}
    payers.forget_payers(spark, written, f"{scratch_dir}/two")
    for name in t:
        again = spark.read.parquet(f"{scratch_dir}/two/{name}")
        assert again.columns == t[name].columns
        assert again.exceptAll(written[name]).isEmpty() and again.count() == t[name].count()


def test_allotted_payments(spark, folder):
    money, order_of = defaultdict(Decimal), {}
    for p in _rows(spark, folder, "pay_ledger"):
        money[p.order_id] += p.amount or 0
        order_of[p.txn_id] = p.order_id
    for r in _rows(spark, folder, "refund_ledger"):
        if r.txn_id in order_of:
            money[order_of[r.txn_id]] -= r.amount or 0
    total, unknown = defaultdict(Decimal), set()
    for line in _rows(spark, folder, "bill_positions"):
        if line.qty is None or line.price is None:
            unknown.add(line.bill_no)
        else:
            total[line.bill_no] += (line.qty * line.price).quantize(Decimal("0.01"), ROUND_HALF_UP)
    bills = defaultdict(list)
    for b in _rows(spark, folder, "shop_bills"):
        if b.order_id in money:
            bills[b.order_id].append(b.bill_no)
    want = {}
    for order, numbers in bills.items():
        left = money[order]
        for n in sorted(numbers):
            share = left if n == max(numbers) else max(Decimal(0), min(total[n], left))
            want[n] = (order, total[n], n in unknown, share, total[n] - share)
            left -= share
    assert {r.bill_no: tuple(r)[1:] for r in order_reports.allot_payments_to_bills(spark, folder).collect()} == want


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(name):
    return re.sub("^[0-9]+ ?", "", re.sub(" +", " ", name.lower()).strip(" "))


def test_register_completeness(spark, folder):
    found = {}
    for path, _, text in landing_reports.decode_messages(spark, folder).collect():
        title = next((x for x in text.split("\n") if x.startswith(("РЕЕСТР ПЛАТЕЖЕЙ", "РЕЕСТР ВОЗВРАТОВ"))), None)
        if title is None:
            continue
        paid = title.startswith("РЕЕСТР ПЛАТЕЖЕЙ")
        label, mark = ("Число платежей: ", "shop.example") if paid else ("Число возвратов: ", "REF")
        number = re.fullmatch(" *([0-9]+) *", title.partition("№ ")[2])
        stated = next((x.removeprefix(label).strip(" ") for x in text.split("\n") if x.startswith(label)), "")
        stated = int(stated) if re.fullmatch("[0-9]+", stated) else None
        rows = sum(mark in x for x in text.split("\n"))
        found[path] = ("payments" if paid else "refunds", number and int(number[1]), stated, rows, stated == rows)
    numbers = sorted({f[1] for f in found.values() if f[1] is not None})
    before = {n: n - last - 1 for last, n in zip(numbers, numbers[1:])}
    want = {path: (*f, None if f[1] is None else before.get(f[1], 0)) for path, f in found.items()}
    assert {r.path: tuple(r)[1:] for r in landing_reports.register_completeness(spark, folder).collect()} == want


def test_missing_numbers_across_blocks(spark):
    numbers = spark.createDataFrame([(n,) for n in (5, 1, 31, 32, None, 5)], "register_no long")
    assert dict(map(tuple, landing_reports.missing_numbers(numbers, block=10).collect())) == {1: 0, 5: 3, 31: 25, 32: 0}


def test_settled_bills_equal_the_runs_one_by_one(spark, folder, scratch_dir):
    got = sorted(map(tuple, runs.bills_settled_by_runs(spark, folder, scratch_dir).collect()))
    loaded = "outcome = 'accepted'"
    new_payments = spark.read.parquet(f"{scratch_dir}/payment_checks").where(loaded).collect()
    new_notices = spark.read.parquet(f"{scratch_dir}/notice_checks").where(loaded).collect()
    dates = sorted({r.run for r in spark.read.parquet(f"{scratch_dir}/messages").select("run").distinct().collect()})
    ledger = {p.order_id: p for p in _rows(spark, folder, "pay_ledger")}
    web = defaultdict(list)
    for w in _rows(spark, folder, "web_orders"):
        web[w.order_id].append(w.bill_no)
    bills = {b.bill_no: b.asDict() for b in _rows(spark, folder, "shop_bills")}
    want = []
    for day in dates:
        ledger |= {p.order_id: p for p in new_payments if p.run == day}
        paid = {web[n.order_id][0] for n in new_notices if n.run == day and len(web[n.order_id]) == 1}
        for number, bill in bills.items():
            new, pay = dict(bill), ledger.get(bill["order_id"])
            if pay and bill["is_internet"] and bill["is_paid"] is False and bill["inet_amount"] is None:
                new |= {"inet_amount": pay.net_amount, "inet_ts": pay.payment_ts, "notify": True, "payment_system_id": 3}
            if number in paid and (bill["status"] is None or bill["status"] < 2):
                new["status"] = 2
            if new != bill:
                marked = new["status"] != bill["status"]
                linked = {**new, "status": 0} != {**bill, "status": 0}
                want.append((day, number, bill["order_id"], linked, marked, new["inet_amount"], new["status"]))
                bills[number] = new
    assert got == sorted(want)
