"""Explicit schemas of the ledgers, business tables and intermediate results."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 3)
TS = T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDING = _struct(
    ("path", T.StringType()),
    ("modified_at", TS),
    ("length", T.LongType()),
    ("content", T.BinaryType()),
)

PAYMENTS = _struct(
    ("txn_id", T.LongType()),
    ("order_uid", T.StringType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("net_amount", MONEY),
    ("payment_ts", TS),
    ("wallet", T.StringType()),
    ("description", T.StringType()),
    ("payment_type", T.StringType()),
    ("payment_purpose", T.StringType()),
    ("register_date", T.DateType()),
    ("order_id", T.LongType()),
)

REFUNDS = _struct(
    ("txn_id", T.LongType()),
    ("amount", MONEY),
    ("currency", T.StringType()),
    ("refund_ts", TS),
    ("wallet", T.StringType()),
    ("goods_amount", MONEY),
    ("goods_currency", T.StringType()),
    ("order_ref", T.StringType()),
    ("phone_number", T.StringType()),
    ("payment_type", T.StringType()),
    ("refund_id", T.StringType()),
    ("register_date", T.DateType()),
)

NOTICES = _struct(
    ("notice_id", T.LongType()),
    ("payment_ts", TS),
    ("amount", MONEY),
    ("txn_id", T.LongType()),
    ("order_uid", T.StringType()),
    ("order_id", T.LongType()),
    ("send_status_result", T.StringType()),
)

RECEIPT_ITEMS = _struct(
    ("item_id", T.LongType()),
    ("txn_id", T.LongType()),
    ("item_name", T.StringType()),
    ("qty", QTY),
    ("price", MONEY),
)

BILLS = _struct(
    ("bill_no", T.LongType()),
    ("order_id", T.LongType()),
    ("is_internet", T.BooleanType()),
    ("is_paid", T.BooleanType()),
    ("inet_amount", MONEY),
    ("inet_ts", TS),
    ("notify", T.BooleanType()),
    ("payment_system_id", T.IntegerType()),
    ("status", T.IntegerType()),
)

BILL_LINES = _struct(
    ("bill_no", T.LongType()),
    ("position_no", T.IntegerType()),
    ("position_code", T.LongType()),
    ("item_name", T.StringType()),
    ("qty", QTY),
    ("article", T.StringType()),
    ("price", MONEY),
)

WEB_ORDERS = _struct(("order_id", T.LongType()), ("bill_no", T.LongType()))

# Ledger name -> (schema, key columns that must be unique, columns that must be filled).
LEDGERS = {
    "pay_ledger": (PAYMENTS, ("txn_id", "order_id"), ("txn_id", "order_uid", "order_id")),
    "refund_ledger": (REFUNDS, ("txn_id",), ("txn_id",)),
    "notice_ledger": (NOTICES, ("notice_id",), ("notice_id",)),
    "receipt_items": (RECEIPT_ITEMS, ("item_id",), ("item_id", "txn_id", "item_name")),
}

TABLES = {
    "landing_files": LANDING,
    "pay_ledger": PAYMENTS,
    "refund_ledger": REFUNDS,
    "notice_ledger": NOTICES,
    "receipt_items": RECEIPT_ITEMS,
    "shop_bills": BILLS,
    "bill_positions": BILL_LINES,
    "web_orders": WEB_ORDERS,
}
