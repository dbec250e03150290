"""Landing-folder jobs against plain Python versions over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from remitflow.plans import landing_reports as lands

FOLDERS = ["sf0.01", "odd"]
RUN_TS = dt.datetime(2025, 2, 1, 6, 0, 0)


def _folder(name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _files(folder):
    return pq.read_table(os.path.join(folder, "landing_files.parquet")).to_pylist()


def decode(content: bytes):
    try:
        return "utf-8", content.decode("utf-8").replace("\r\n", "\n")
    except UnicodeDecodeError:
        return "cp1251", content.decode("cp1251", errors="replace").replace("\r\n", "\n")


def in_scan(f):
    name = f["path"].rsplit("/", 1)[-1]
    return f["path"].startswith("inbox/") and "payreg" in name and f["length"] > 0


def kind_of(text):
    if " shop.example;" in text:
        return "payments"
    if "REF" in text:
        return "refunds"
    if "Извещение №" in text:
        return "notice"
    return "skipped"


def register_date(text):
    for line in text.split("\n"):
        if "Дата платежей:" in line or "Дата возвратов:" in line:
            parts = line.split(": ")
            m = re.fullmatch(r"(\d{2})\.(\d{2})\.(\d{4})", parts[1].strip(" ")) if len(parts) > 1 else None
            if not m:
                return None
            try:
                return dt.date(int(m[3]), int(m[2]), int(m[1]))
            except ValueError:
                return None
    return None


def inbox(folder):
    out = {}
    for f in _files(folder):
        if in_scan(f):
            enc, text = decode(f["content"])
            kind = kind_of(text)
            out[f["path"]] = dict(f, encoding=enc, text=text, kind=kind,
                                  register_date=register_date(text) if kind in ("payments", "refunds") else None)
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_decode_and_route(spark, name):
    folder = _folder(name)
    want = inbox(folder)
    got = {r.path: (r.encoding, r.text) for r in lands.decode_messages(spark, folder).collect()}
    assert got == {p: (m["encoding"], m["text"]) for p, m in want.items()}
    kinds = {r.path: r.kind for r in lands.classify_messages(spark, folder).collect()}
    assert kinds == {p: m["kind"] for p, m in want.items()}


@pytest.mark.parametrize("name", FOLDERS)
def test_register_dates_and_line_counts(spark, name):
    folder = _folder(name)
    want = inbox(folder)
    dates = {r.path: (r.kind, r.register_date) for r in lands.register_dates(spark, folder).collect()}
    assert dates == {p: (m["kind"], m["register_date"]) for p, m in want.items() if m["kind"] in ("payments", "refunds")}
    counts = {r.path: (r.payment_lines, r.refund_lines) for r in lands.message_line_counts(spark, folder).collect()}
    assert counts == {
        p: (sum(" shop.example;" in ln for ln in m["text"].split("\n")), sum("REF" in ln for ln in m["text"].split("\n")))
        for p, m in want.items()
    }


@pytest.mark.parametrize("name", FOLDERS)
def test_daily_counts(spark, name):
    folder = _folder(name)
    kinds = {p: m["kind"] for p, m in inbox(folder).items()}
    files, size = Counter(), Counter()
    for f in _files(folder):
        if f["length"] == 0:
            kind = "empty"
        elif f["path"].startswith("legacy/"):
            kind = "legacy"
        elif f["path"] not in kinds:
            kind = "attachment"
        else:
            kind = kinds[f["path"]]
        key = (f["modified_at"].date(), kind)
        files[key] += 1
        size[key] += f["length"]
    got = {(r.arrival_date, r.kind): (r.files, r.bytes) for r in lands.landing_daily_counts(spark, folder).collect()}
    assert got == {k: (files[k], size[k]) for k in files}


@pytest.mark.parametrize("name", FOLDERS)
def test_late_registers_and_archive(spark, name):
    folder = _folder(name)
    want = inbox(folder)
    late = {}
    for p, m in want.items():
        if m["kind"] in ("payments", "refunds") and m["register_date"] is not None:
            start = dt.datetime.combine(m["register_date"], dt.time())
            days = math.floor((m["modified_at"] - start).total_seconds() / 86400)
            if days >= 2:
                late[p] = (m["kind"], m["register_date"], m["modified_at"], days)
    got = {r.path: (r.kind, r.register_date, r.modified_at, r.lateness_days) for r in lands.late_registers(spark, folder).collect()}
    assert got == late
    archive = {r.path: (r.kind, r.archived_at, r.archive_date) for r in lands.archive_messages(spark, folder).collect()}
    assert archive == {
        p: (m["kind"], RUN_TS, m["register_date"] if m["kind"] in ("payments", "refunds") and m["register_date"] else RUN_TS.date())
        for p, m in want.items()
    }


NOTICE_LABELS = ("Извещение № ", "Время платежа: ", "Сумма: ", "Номер транзакции: ", "Идентификатор клиента: ",
                 "Номер в магазине: ")
ITEM_LINE = re.compile(r"^(.*) (.*)\*(.*) руб\.")


def _decimal(text, places):
    """(value, bad): empty is null; otherwise a plain decimal with at most ``places`` places."""
    if text == "":
        return None, False
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,%d})?" % places, text):
        return None, True
    return Decimal(text), False


def _notice_items(folder):
    """(path, line_no) -> (txn_id, item_name, qty, price, error, bound) for every item line."""
    out = {}
    for path, m in inbox(folder).items():
        if m["kind"] != "notice":
            continue
        txn, bound = None, False
        for line_no, line in enumerate(m["text"].split("\n"), 1):
            if line.startswith("Номер транзакции: "):
                value = line[len("Номер транзакции: "):].strip(" ")
                txn = int(value) if re.fullmatch(r"[+-]?[0-9]+", value) else None
                bound = True
                continue
            if any(line.startswith(label) for label in NOTICE_LABELS):
                continue
            match = ITEM_LINE.match(line)
            if match:
                qty, qty_bad = _decimal(match[2].strip(), 3)
                price, price_bad = _decimal(match[3].strip(), 2)
                name_ = match[1].strip().replace('\\"', '"')
                out[(path, line_no)] = (txn, name_, qty, price, "malformed" if qty_bad or price_bad else None, bound)
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_notice_items(spark, name):
    folder = _folder(name)
    want = {k: v[:5] for k, v in _notice_items(folder).items()}
    got = {(r.path, r.line_no): (r.txn_id, r.item_name, r.qty, r.price, r.error)
           for r in lands.parse_notice_items(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_item_ids_continue_the_ledger_in_load_order(spark, name):
    folder = _folder(name)
    start = max(pq.read_table(os.path.join(folder, "receipt_items.parquet"), columns=["item_id"])
                .column("item_id").to_pylist() or [0])
    bound = sorted(k for k, v in _notice_items(folder).items() if v[5])
    want = {k: start + i + 1 for i, k in enumerate(bound)}
    got = {(r.path, r.line_no): r.item_id for r in lands.number_notice_items(spark, folder).collect()}
    assert got == want


PAYMENT_KINDS = ["long", "text", "money", "text", "money", "ts", "text", "text", "text"]


def _csv(raw):
    """(value, bad) of one split field read as CSV."""
    if raw == "":
        return None, False
    if len(raw) >= 2 and raw[0] == '"' and raw[-1] == '"':
        inner = raw[1:-1]
        return inner.replace('""', '"'), '"' in inner.replace('""', "")
    return raw, '"' in raw


def _integer(text, bits=64):
    text = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value, limit = int(text), 2 ** (bits - 1)
    return value if -limit <= value < limit else None


def _money(text):
    text = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]{1,2})?", text):
        return None
    return Decimal(text).quantize(Decimal("0.01"))


def _ts(text):
    m = re.fullmatch(r"(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2}):(\d{2})", text.strip(" "))
    if not m:
        return None
    try:
        return dt.datetime(int(m[3]), int(m[2]), int(m[1]), int(m[4]), int(m[5]), int(m[6]))
    except ValueError:
        return None


def _order_id_of(uid):
    """The ledger rule: text after the last ' #' (all of it without one) as a 32-bit integer."""
    if uid is None:
        return None
    return _integer(uid.rsplit(" #", 1)[1] if " #" in uid else uid, 32)


@pytest.mark.parametrize("name", FOLDERS)
def test_payment_register_rows(spark, name):
    folder = _folder(name)
    readers = {"long": _integer, "money": _money, "ts": _ts}
    want = {}
    for path, m in inbox(folder).items():
        if m["kind"] != "payments":
            continue
        for line_no, line in enumerate(m["text"].split("\n"), 1):
            if "shop.example" not in line:
                continue
            fields = (line.split(";") + [""] * 9)[:9]
            fields = [x if j == 0 or not x.startswith(" ") else x[1:] for j, x in enumerate(fields)]
            bad, values = False, []
            for raw, kind in zip(fields, PAYMENT_KINDS):
                value, quote_bad = _csv(raw)
                bad |= quote_bad
                if kind != "text" and value is not None:
                    value = readers[kind](value)
                    bad |= value is None
                values.append(value)
            order_id = _order_id_of(values[1])
            bad |= values[1] is not None and order_id is None
            if bad:
                want[(path, line_no)] = (None,) * 11 + ("malformed",)
            else:
                error = "null_key" if values[0] is None or values[1] is None else None
                want[(path, line_no)] = tuple(values) + (m["register_date"], order_id, error)
    got = {(r.path, r.line_no): (r.txn_id, r.order_uid, r.amount, r.currency, r.net_amount, r.payment_ts, r.wallet,
                                 r.description, r.payment_type, r.register_date, r.order_id, r.error)
           for r in lands.parse_payment_registers(spark, folder).collect()}
    assert got == want


NOTICE_FIELDS = (
    ("Извещение № ", "long"),
    ("Время платежа: ", "ts"),
    ("Сумма: ", "money"),
    ("Номер транзакции: ", "long"),
    ("Идентификатор клиента: ", "text"),
    ("Номер в магазине: ", "long"),
)


def _notice_row(text):
    """(notice_id, payment_ts, amount, txn_id, order_uid, order_id, error) of one notice text."""
    lines = text.split("\n")
    found = {label: [] for label, _kind in NOTICE_FIELDS}
    txn_line = item_line = None
    for line_no, line in enumerate(lines, 1):
        for label, _kind in NOTICE_FIELDS:
            if line.startswith(label):
                value = line[len(label):]
                if label == "Сумма: ":
                    if not value.endswith(" RUB"):
                        continue
                    value = value[: -len(" RUB")]
                found[label].append(value)
                if label == "Номер транзакции: " and txn_line is None:
                    txn_line = line_no
        if item_line is None and not any(line.startswith(lb) for lb, _k in NOTICE_FIELDS) and ITEM_LINE.match(line):
            item_line = line_no
    readers = {"long": _integer, "money": _money, "ts": _ts, "text": lambda t: t}
    values, type_bad = [], False
    for label, kind in NOTICE_FIELDS:
        raw = found[label][0] if found[label] else ""
        raw = None if raw == "" else raw
        value = None if raw is None else readers[kind](raw)
        type_bad |= raw is not None and value is None
        values.append(value)
    label_bad = any(len(v) != 1 for v in found.values())
    early = item_line is not None and (txn_line is None or item_line < txn_line)
    if type_bad:
        values = [None] * 6
    error = "malformed" if label_bad or type_bad or early else ("null_key" if values[0] is None else None)
    return tuple(values) + (error,)


@pytest.mark.parametrize("name", FOLDERS)
def test_notice_rows(spark, name):
    folder = _folder(name)
    want = {p: _notice_row(m["text"]) for p, m in inbox(folder).items() if m["kind"] == "notice"}
    got = {r.path: (r.notice_id, r.payment_ts, r.amount, r.txn_id, r.order_uid, r.order_id, r.error)
           for r in lands.parse_notices(spark, folder).collect()}
    assert got == want


REFUND_KINDS = ["long", "money", "text", "ts", "text", "money", "text", "text", "text", "text", "text"]


@pytest.mark.parametrize("name", FOLDERS)
def test_refund_register_rows(spark, name):
    folder = _folder(name)
    readers = {"long": _integer, "money": _money, "ts": _ts}
    want = {}
    for path, m in inbox(folder).items():
        if m["kind"] != "refunds":
            continue
        for line_no, line in enumerate(m["text"].split("\n"), 1):
            if "REF" not in line:
                continue
            fields = (line.split(";") + [""] * 11)[:11]
            fields = [x if j == 0 or not x.startswith(" ") else x[1:] for j, x in enumerate(fields)]
            bad, values = False, []
            for raw, kind in zip(fields, REFUND_KINDS):
                value, quote_bad = _csv(raw)
                bad |= quote_bad
                if kind != "text" and value is not None:
                    value = readers[kind](value)
                    bad |= value is None
                values.append(value)
            if bad:
                want[(path, line_no)] = (None,) * 12 + ("malformed",)
            else:
                want[(path, line_no)] = tuple(values) + (m["register_date"], None if values[0] is not None else "null_key")
    got = {
        (r.path, r.line_no): (r.txn_id, r.amount, r.currency, r.refund_ts, r.wallet, r.goods_amount, r.goods_currency,
                              r.order_ref, r.phone_number, r.payment_type, r.refund_id, r.register_date, r.error)
        for r in lands.parse_refund_registers(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_repeat_order_payments(spark, name):
    folder = _folder(name)
    pairs = {(r["order_id"], r["txn_id"]) for r in pq.read_table(
        os.path.join(folder, "pay_ledger.parquet"), columns=["order_id", "txn_id"]).to_pylist()}
    for r in lands.parse_payment_registers(spark, folder).where("error IS NULL").collect():
        pairs.add((r.order_id, r.txn_id))
    by_order = {}
    for order_id, txn_id in pairs:
        if order_id is not None and txn_id is not None:
            by_order.setdefault(order_id, set()).add(txn_id)
    want = {o: (len(t), sorted(t)) for o, t in by_order.items() if len(t) >= 2}
    got = {r.order_id: (r.payments, list(r.txn_ids)) for r in lands.repeat_order_payments(spark, folder).collect()}
    assert got == want
