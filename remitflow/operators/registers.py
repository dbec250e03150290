"""Payment and refund register rows: split, typed and flagged, never dropped.

A register is a message with a date header and ``;``-separated rows among free
text.  Rows are found by a substring test, split on every ``;`` (quotes are not
honoured by the split), cut or padded to a fixed width, stripped of exactly one
space after each ``;`` and only then read as CSV fields.  A row that cannot load
keeps its place with ``error`` set to ``malformed`` or ``null_key`` so that the
checked append can reject its whole file.

Lines come from ``posexplode`` of the message text: a narrow operation, so the
rows of one message stay in the task that decoded it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow import schemas
from remitflow.config import DEFAULT, PAYMENT_DATE_LABEL, REFUND_MARKER, Config
from remitflow.functions.orders import order_id_of
from remitflow.functions.text import csv_field, drop_one_leading_space, lines
from remitflow.functions.values import date_dmy, decimal, fails, integer, timestamp_dmy
from remitflow.operators.messages import header_date_text, register_date

# Field kinds of the payment and refund rows, in file order.
PAYMENT_FIELDS = (
    ("txn_id", "long"),
    ("order_uid", "text"),
    ("amount", "money"),
    ("currency", "text"),
    ("net_amount", "money"),
    ("payment_ts", "ts"),
    ("wallet", "text"),
    ("description", "text"),
    ("payment_type", "text"),
)
REFUND_FIELDS = (
    ("txn_id", "long"),
    ("amount", "money"),
    ("currency", "text"),
    ("refund_ts", "ts"),
    ("wallet", "text"),
    ("goods_amount", "money"),
    ("goods_currency", "text"),
    ("order_ref", "text"),
    ("phone_number", "text"),
    ("payment_type", "text"),
    ("refund_id", "text"),
)


def register_lines(messages: DataFrame, contains: str, keep: Sequence[str]) -> DataFrame:
    """One row per line holding ``contains``: line_no (from 1), line and the message's columns ``keep``."""
    return (
        messages.select(*keep, F.posexplode(lines(F.col("text"))).alias("pos", "line"))
        .where(F.col("line").contains(contains))
        .select(*keep, (F.col("pos") + 1).cast("int").alias("line_no"), "line")
    )


def _typed(text: Column, kind: str) -> Column:
    if kind == "text":
        return text
    if kind == "long":
        return integer(text)
    if kind == "money":
        return decimal(text, 2)
    if kind == "ts":
        return timestamp_dmy(text)
    if kind == "date":
        return date_dmy(text)
    raise ValueError(kind)


def _read_fields(rows: DataFrame, joined: Column, spec, strip_from: int = 1) -> DataFrame:
    """Split ``joined`` on ';' and read ``spec``'s fields into typed columns plus ``_bad``.

    The work is staged in separate projections (raw text, CSV reading, typing)
    so that each field's text is computed once and the generated code stays
    small enough for whole-stage code generation.
    """
    keep = rows.columns
    split = rows.withColumn("_fields", F.split(joined, ";", -1))
    raws = []
    for i, (name, _kind) in enumerate(spec):
        raw = F.coalesce(F.get(F.col("_fields"), i), F.lit(""))
        if i >= strip_from:
            raw = drop_one_leading_space(raw)
        raws.append(raw.alias(f"_r{i}"))
    staged = split.select(*keep, F.size("_fields").alias("_nfields"), *raws)
    read = []
    for i in range(len(spec)):
        value, bad = csv_field(F.col(f"_r{i}"))
        read += [value.alias(f"_t{i}"), bad.alias(f"_q{i}")]
    staged = staged.select(*keep, "_nfields", *read)
    typed, bads = [], []
    for i, (name, kind) in enumerate(spec):
        value = _typed(F.col(f"_t{i}"), kind)
        typed.append(value.alias(name))
        bads.append(F.col(f"_q{i}") | (F.col(f"_t{i}").isNotNull() & value.isNull()) if kind != "text" else F.col(f"_q{i}"))
    return staged.select(*keep, "_nfields", *typed, F.greatest(*bads).alias("_bad"))


def _finish(typed: DataFrame, bad: Column, schema, key_cols, carry: Sequence[str]) -> DataFrame:
    """Null every ledger column of a malformed row; set ``error``; ``carry`` columns stay as they are."""
    null_key = F.greatest(*[F.col(k).isNull() for k in key_cols]) if len(key_cols) > 1 else F.col(key_cols[0]).isNull()
    staged = typed.withColumn("_bad", bad)
    error = F.when(F.col("_bad"), F.lit("malformed")).when(null_key, F.lit("null_key"))
    cols = [F.when(~F.col("_bad"), F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    # The typed row leaves through a generator: later row filters (such as
    # ``error IS NULL``) stay above it instead of being pushed down and inlining
    # every field's parsing into one oversized predicate.
    row = F.struct(F.col("path"), F.col("line_no"), *cols, error.alias("error"), *[F.col(c) for c in carry])
    return staged.select(F.inline(F.array(row)))


def _payment_extras(typed: DataFrame) -> tuple[DataFrame, Column]:
    typed = typed.withColumn("payment_purpose", F.lit(None).cast("string")).withColumn(
        "order_id", order_id_of(F.col("order_uid"))
    )
    return typed, F.col("_bad") | (F.col("order_uid").isNotNull() & F.col("order_id").isNull())


def parse_payment_registers(messages: DataFrame, config: Config = DEFAULT, carry: Sequence[str] = ()) -> DataFrame:
    """Payment register messages (decoded, classified) to typed payment rows with ``error``.

    The message's columns ``carry`` come last.
    """
    regs = messages.where(F.col("kind") == "payments").withColumn("register_date", register_date(F.col("text")))
    rows = register_lines(regs, config.marker, ("path", "register_date", *carry))
    typed, bad = _payment_extras(_read_fields(rows, F.col("line"), PAYMENT_FIELDS))
    return _finish(typed, bad, schemas.PAYMENTS, ("txn_id", "order_uid"), carry)


def parse_refund_registers(messages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Refund register messages (decoded, classified) to typed refund rows with ``error``.

    The message's columns ``carry`` come last.
    """
    regs = messages.where(F.col("kind") == "refunds").withColumn("register_date", register_date(F.col("text")))
    rows = register_lines(regs, REFUND_MARKER, ("path", "register_date", *carry))
    typed = _read_fields(rows, F.col("line"), REFUND_FIELDS)
    return _finish(typed, F.col("_bad"), schemas.REFUNDS, ("txn_id",), carry)


def parse_legacy_registers(messages: DataFrame, config: Config = DEFAULT, carry: Sequence[str] = ()) -> DataFrame:
    """Old-layout payment registers to typed payment rows.

    One space after every ';' is removed, the header date text is appended with no
    separator and the line must then split into exactly ten fields: nine payment
    fields and the date.  Field 2 is a bare order number, which the ledger's order
    rule passes through.
    """
    regs = messages.withColumn(
        "date_text", F.coalesce(header_date_text(F.col("text"), (PAYMENT_DATE_LABEL,)), F.lit(""))
    )
    rows = register_lines(regs, config.marker, ("path", "date_text", *carry))
    joined = F.concat(F.replace(F.col("line"), F.lit("; "), F.lit(";")), F.col("date_text"))
    typed = _read_fields(rows, joined, PAYMENT_FIELDS + (("register_date", "date"),), strip_from=10)
    typed, bad = _payment_extras(typed)
    return _finish(typed, bad | (F.col("_nfields") != 10), schemas.PAYMENTS, ("txn_id", "order_uid"), carry)
