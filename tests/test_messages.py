"""Golden cases for decoding, routing and parsing landing messages.

Every message here is made up for the test: invented payers, transactions and
goods in the providers' register and notice layouts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from remitflow import schemas
from remitflow.operators import messages as msg_ops
from remitflow.operators import registers
from remitflow.sources import landing

ARRIVAL = dt.datetime(2024, 7, 4, 6, 0, 0)


def landing_df(spark, files):
    rows = [(path, ARRIVAL, len(content), bytearray(content)) for path, content in files]
    return spark.createDataFrame(rows, schemas.LANDING)


def decoded(spark, files):
    return msg_ops.classify_messages(landing.decode_messages(landing.scan_landing(landing_df(spark, files))))


PAY_REGISTER = (
    "РЕЕСТР ПЛАТЕЖЕЙ № 7\r\n"
    "Дата платежей: 03.07.2024\r\n"
    "\r\n"
    "2700000000001; ivan@mail.example #71068; 3320.84; RUB; 3204.61; 03.07.2024 14:09:19; 4100100; shop.example; PC;\r\n"
    "2700000000002; anna@mail.example #71069; 3320,84; RUB; 3204.61; 03.07.2024 14:10:00; ; shop.example; AC;\r\n"
    "2700000000003; anna@mail.example #71070; 10.005; RUB; 9.00; 03.07.2024 14:11:00; ; shop.example; AC;\r\n"
    "2700000000004; \"a;b\" #71071; 10.00; RUB; 9.00; 03.07.2024 14:12:00; ; shop.example; AC;\r\n"
    "2700000000005; oleg@mail.example #7107A; 10.00; RUB; 9.00; 03.07.2024 14:13:00; ; shop.example; AC;\r\n"
    "2700000000006; petr@mail.example #71072; 10.00; RUB; 9.50; 03.07.2024 14:14:00; ; shop.example\r\n"
    "; vera@mail.example #71073; 10.00; RUB; 9.50; 03.07.2024 14:15:00; ; shop.example; AC;\r\n"
    "\r\n"
    "Число платежей: 7\r\n"
).encode("cp1251")

REFUND_REGISTER = (
    "РЕЕСТР ВОЗВРАТОВ № 3\n"
    "Дата возвратов: 06.07.2024\n"
    "\n"
    "2700000000001; 339.32; RUB; 06.07.2024 21:18:44; ; 339.32; RUB; 71056; +7 9**-***-**-16; AC; REF52841257\n"
    "2700000000009; 33x; RUB; 06.07.2024 21:18:44; ; 339.32; RUB; 71057; ; AC; REF52841258\n"
).encode("utf-8")

NOTICE = (
    "Уведомление о принятом платеже\n\n"
    "Номер транзакции: 2700000000001\n"
    "Извещение № 195\n"
    "Сумма: 2387.75 RUB\n"
    "Время платежа: 04.07.2024 09:26:28\n"
    "Идентификатор клиента: ivan@mail.example #71068\n"
    "Номер в магазине: 71068\n\n"
    "Состав заказа:\n"
    "101 Кабель 3*1.5 2*350.00 руб.\n"
    '11684 Изолента \\"Лотос\\" чёрный 1*1113.71 руб.\n'
    "99001 Доставка по городу 1*450.00 руб.\n"
).encode("utf-8")

NOTICE_USD = NOTICE.replace("2387.75 RUB".encode(), "31.10 USD".encode())
NOTICE_NO_ITEMS = NOTICE.split("Состав заказа:".encode())[0]
NOTICE_ITEM_FIRST = (
    "Извещение № 196\n"
    "55 Лампа 1*10.00 руб.\n"
    "Номер транзакции: 2700000000002\n"
    "Время платежа: 04.07.2024 09:26:28\n"
    "Сумма: 10.00 RUB\n"
    "Идентификатор клиента: x #1\n"
    "Номер в магазине: 1\n"
).encode("utf-8")
NOTICE_TWO_IDS = NOTICE.replace("Извещение № 195\n".encode(), "Извещение № 195\nИзвещение № 197\n".encode())
NOTICE_WITH_REF = NOTICE.replace("Доставка".encode(), "REF-кабель".encode())


def test_decoding_keeps_text_and_drops_crlf(spark):
    files = [
        ("inbox/20240704/010101-a-payreg.txt", PAY_REGISTER),
        ("inbox/20240704/010102-b-payreg.txt", "a\rb\r\nc".encode("utf-8")),
        ("inbox/20240704/010103-c-payreg.txt", b"\xc0\x98\r\n"),
    ]
    got = {r.path: (r.encoding, r.text) for r in landing.decode_messages(landing_df(spark, files)).collect()}
    enc, text = got["inbox/20240704/010101-a-payreg.txt"]
    assert enc == "cp1251" and "\r\n" not in text and text.startswith("РЕЕСТР ПЛАТЕЖЕЙ № 7\nДата")
    assert got["inbox/20240704/010102-b-payreg.txt"] == ("utf-8", "a\rb\nc")
    assert got["inbox/20240704/010103-c-payreg.txt"] == ("cp1251", "А�\n")


def test_scan_leaves_out_signatures_empty_files_and_other_folders(spark):
    files = [
        ("inbox/20240704/010101-a-payreg.txt", b"x"),
        ("inbox/20240704/010102-a-smime.p7s", b"\x00\x01"),
        ("inbox/20240704/010103-b-payreg.txt", b""),
        ("legacy/20230110/010101-a-payreg.txt", b"x"),
    ]
    got = [r.path for r in landing.scan_landing(landing_df(spark, files)).collect()]
    assert got == ["inbox/20240704/010101-a-payreg.txt"]


def test_routing(spark):
    files = [
        ("inbox/d/1-payreg.txt", PAY_REGISTER),
        ("inbox/d/2-payreg.txt", REFUND_REGISTER),
        ("inbox/d/3-payreg.txt", NOTICE),
        ("inbox/d/4-payreg.txt", NOTICE_WITH_REF),
        ("inbox/d/5-payreg.txt", "РЕЕСТР ПЛАТЕЖЕЙ № 9\nДата платежей: 03.07.2024\n\nЧисло платежей: 0\n".encode()),
    ]
    got = {r.path: r.kind for r in decoded(spark, files).collect()}
    assert got == {
        "inbox/d/1-payreg.txt": "payments",
        "inbox/d/2-payreg.txt": "refunds",
        "inbox/d/3-payreg.txt": "notice",
        "inbox/d/4-payreg.txt": "refunds",
        "inbox/d/5-payreg.txt": "skipped",
    }


def test_payment_register_rows(spark):
    rows = registers.parse_payment_registers(decoded(spark, [("inbox/d/1-payreg.txt", PAY_REGISTER)]))
    got = {r.line_no: r for r in rows.collect()}
    assert sorted(got) == [4, 5, 6, 7, 8, 9, 10]
    ok = got[4]
    assert (ok.txn_id, ok.order_uid, ok.amount, ok.net_amount, ok.order_id, ok.error) == (
        2700000000001, "ivan@mail.example #71068", Decimal("3320.84"), Decimal("3204.61"), 71068, None
    )
    assert ok.payment_ts == dt.datetime(2024, 7, 3, 14, 9, 19) and ok.register_date == dt.date(2024, 7, 3)
    assert ok.wallet == "4100100" and ok.payment_type == "PC" and ok.payment_purpose is None
    for line in (5, 6, 7, 8):  # comma, three decimals, quoted ';', letter in the order number
        assert got[line].error == "malformed" and got[line].txn_id is None and got[line].amount is None
    assert got[9].error is None and got[9].payment_type is None  # eight fields: the ninth is empty
    assert got[10].error == "null_key"


def test_refund_register_rows(spark):
    rows = registers.parse_refund_registers(decoded(spark, [("inbox/d/2-payreg.txt", REFUND_REGISTER)]))
    got = {r.line_no: r for r in rows.collect()}
    r = got[4]
    assert (r.txn_id, r.amount, r.wallet, r.order_ref, r.refund_id, r.register_date, r.error) == (
        2700000000001, Decimal("339.32"), None, "71056", "REF52841257", dt.date(2024, 7, 6), None
    )
    assert got[5].error == "malformed" and got[5].txn_id is None
