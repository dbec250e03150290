"""Old-layout registers: parsing on a hand-made file, and the backfill against a file-by-file load."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from remitflow import schemas
from remitflow.operators import registers
from remitflow.plans import runs
from remitflow.sources import landing
from remitflow.sources.tables import read_table

# A made-up old-layout register: no title, bare order numbers, rows ending in ';'.
LEGACY = (
    "Дата платежей: 09.01.2023\r\n"
    "2700000000028; 70000; 116.27; RUB; 113.01; 09.01.2023 13:25:20; ; shop.example; AC;\r\n"
    "2700000000029; 0070001; 10.00; RUB; 9.70; 09.01.2023 13:26:00; 4100; shop.example; PC\r\n"
    "2700000000030; 70002; 10.00; RUB; 9.70; 09.01.2023 13:27:00; ; shop.example; PC; x;\r\n"
).encode("cp1251")


def test_legacy_rows(spark):
    files = spark.createDataFrame(
        [("legacy/20230110/053315-p000-0000000-payreg.txt", dt.datetime(2023, 1, 10, 5, 33), len(LEGACY),
          bytearray(LEGACY))],
        schemas.LANDING,
    )
    msgs = landing.decode_legacy(landing.scan_landing(files, prefix="legacy/"))
    got = {r.line_no: r for r in registers.parse_legacy_registers(msgs).collect()}
    ok = got[2]
    assert (ok.txn_id, ok.order_uid, ok.amount, ok.order_id, ok.register_date, ok.error) == (
        2700000000028, "70000", Decimal("116.27"), 70000, dt.date(2023, 1, 9), None
    )
    assert got[3].error == "malformed"  # no final ';': nine fields after the date is appended
    assert got[4].error == "malformed"  # a tenth payment field
