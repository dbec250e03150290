"""The daily run on hand-made messages: run order, outcomes, ledgers, bills and events."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from remitflow import schemas
from remitflow.plans import runs

# Made-up notices and a register for an invented shop order.
NOTICE = (
    "Извещение № {nid}\n"
    "Время платежа: 04.07.2024 09:26:28\n"
    "Сумма: 450.00 RUB\n"
    "Номер транзакции: 2700000000001\n"
    "Идентификатор клиента: ivan@mail.example #71068\n"
    "Номер в магазине: 71068\n"
    "99001 Доставка по городу 1*450.00 руб.\n"
)
REGISTER = (
    "РЕЕСТР ПЛАТЕЖЕЙ № 7\r\nДата платежей: 03.07.2024\r\n\r\n"
    "2700000000001; ivan@mail.example #71068; 450.00; RUB; 436.50; 03.07.2024 14:09:19; ; shop.example; PC;\r\n"
)


def _tables(spark, files):
    rows = [(p, ts, len(c), bytearray(c)) for p, ts, c in files]
    t = {name: spark.createDataFrame([], schemas.TABLES[name]) for name in runs.RUN_TABLES}
    t["landing_files"] = spark.createDataFrame(rows, schemas.LANDING)
    t["shop_bills"] = spark.createDataFrame(
        [(5001, 71068, True, False, None, None, None, None, 1)], schemas.BILLS
    )
    t["web_orders"] = spark.createDataFrame([(71068, 5001)], schemas.WEB_ORDERS)
    return t


def test_runs_follow_arrival_dates_not_path_names(spark, scratch_dir):
    files = [
        # Named for 5 July but arrived on 6 July: a later run than the next file.
        ("inbox/20240705/090000-a-payreg.txt", dt.datetime(2024, 7, 6, 9, 0), NOTICE.format(nid=195).encode()),
        ("inbox/20240706/080000-b-payreg.txt", dt.datetime(2024, 7, 5, 8, 0), NOTICE.format(nid=195).encode()),
        ("inbox/20240706/090000-c-payreg.txt", dt.datetime(2024, 7, 5, 9, 0), REGISTER.encode("cp1251")),
    ]
    out = runs.run_daily(spark, _tables(spark, files), scratch_dir)
    outcomes = {r.path: (r.kind, r.outcome, r.rows_loaded, r.archive_date) for r in out["file_outcomes"].collect()}
    assert outcomes == {
        "inbox/20240705/090000-a-payreg.txt": ("notice", "rejected", 0, dt.date(2024, 7, 6)),
        "inbox/20240706/080000-b-payreg.txt": ("notice", "loaded", 1, dt.date(2024, 7, 5)),
        "inbox/20240706/090000-c-payreg.txt": ("payments", "loaded", 1, dt.date(2024, 7, 3)),
    }
    (bill,) = out["shop_bills"].collect()
    assert (bill.inet_amount, bill.payment_system_id, bill.notify, bill.status) == (Decimal("436.50"), 3, True, 2)
    assert [tuple(r) for r in out["order_status_events"].collect()] == [(195, 71068, 2)]
    assert [r.item_id for r in out["receipt_items"].collect()] == [1]
    rejects = {(r.kind, r.path, r.line_no, r.reason) for r in out["rejects"].collect()}
    assert rejects == {
        ("notice", "inbox/20240705/090000-a-payreg.txt", None, "duplicate_key"),
        ("notice", "inbox/20240705/090000-a-payreg.txt", 7, "duplicate_key"),
    }


def test_a_second_run_changes_nothing_more(spark, scratch_dir):
    files = [("inbox/20240706/090000-c-payreg.txt", dt.datetime(2024, 7, 5, 9, 0), REGISTER.encode("cp1251"))]
    t = _tables(spark, files)
    first = runs.run_daily(spark, t, f"{scratch_dir}/one")
    t2 = dict(t, pay_ledger=first["pay_ledger"], shop_bills=first["shop_bills"])
    second = runs.run_daily(spark, t2, f"{scratch_dir}/two")
    assert [r.outcome for r in second["file_outcomes"].collect()] == ["rejected"]
    assert sorted(map(tuple, second["shop_bills"].collect())) == sorted(map(tuple, first["shop_bills"].collect()))


def _register(*lines):
    """A made-up payment register of (transaction, order number, net amount) lines."""
    head = "РЕЕСТР ПЛАТЕЖЕЙ № 7\r\nДата платежей: 03.07.2024\r\n\r\n"
    return (head + "".join(
        f"{txn}; ivan@mail.example #{order}; 450.00; RUB; {net}; 03.07.2024 14:09:19; ; shop.example; PC;\r\n"
        for txn, order, net in lines
    )).encode("cp1251")


def test_reports_show_ledgers_and_bills_as_of_their_run(spark, scratch_dir):
    # The second day's payment names the first day's order before its own.
    files = [
        ("inbox/a-payreg.txt", dt.datetime(2024, 7, 5, 9, 0), _register((1, 71068, "436.50"))),
        ("inbox/b-payreg.txt", dt.datetime(2024, 7, 6, 9, 0), _register((2, "71068 #71069", "10.00"))),
        ("inbox/c-payreg.txt", dt.datetime(2024, 7, 7, 9, 0), _register((3, 71070, "20.00"))),
    ]
    runs.run_daily(spark, _tables(spark, files), scratch_dir)
    paid = spark.read.parquet(f"{scratch_dir}/reports/payments_for_batch_orders")
    assert {(r.run.day, r.txn_id) for r in paid.collect()} == {(5, 1), (6, 1), (7, 3)}
    bills = spark.read.parquet(f"{scratch_dir}/reports/bills_for_batch_orders")
    assert {(r.run.day, r.order_id, r.inet_amount) for r in bills.collect()} == {(5, 71068, None), (6, 71068, Decimal("436.50"))}


def test_runs_over_mail_folders_continue_from_each_other(spark, scratch_dir):
    t = _tables(spark, [])
    for name in runs.RUN_TABLES[1:]:
        t[name].write.parquet(f"{scratch_dir}/tables/{name}.parquet")
    no_txn = NOTICE.format(nid=196).replace("2700000000001", "")
    days = [
        {"a-payreg.txt": REGISTER.encode("cp1251"), "b-notice-payreg.txt": NOTICE.format(nid=195).encode()},
        {"c-payreg.txt": REGISTER.encode("cp1251"), "d-payreg.txt": no_txn.encode()},
    ]
    done, outcomes = [], []
    for day, mails in enumerate(days):
        os.makedirs(f"{scratch_dir}/mail{day}/inbox")
        for name, content in mails.items():
            with open(f"{scratch_dir}/mail{day}/inbox/{name}", "wb") as f:
                f.write(content)
        out = f"{scratch_dir}/run{day}"
        found = runs.daily_register_run(spark, f"{scratch_dir}/tables", out, f"{scratch_dir}/mail{day}", done)
        outcomes.append({r.path: r.outcome for r in found.collect()})
        done.append(out)
    assert outcomes[0] == {"inbox/a-payreg.txt": "loaded", "inbox/b-notice-payreg.txt": "loaded"}
    assert outcomes[1]["inbox/c-payreg.txt"] == "rejected"
    (bill,) = spark.read.parquet(f"{done[1]}/shop_bills").collect()
    assert (bill.inet_amount, bill.status) == (Decimal("436.50"), 2)
    items = spark.read.parquet(*[f"{d}/appended/receipt_items" for d in done])
    assert [(r.item_id, r.txn_id) for r in items.collect()] == [(1, 2700000000001)]
