"""Routing and header reading of decoded messages; all work is per message (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.config import (
    DEFAULT,
    NOTICE_MARKER,
    PAYMENT_DATE_LABEL,
    REFUND_DATE_LABEL,
    REFUND_MARKER,
    Config,
)
from remitflow.functions.text import lines
from remitflow.functions.values import date_dmy


def payment_row_marker(config: Config = DEFAULT) -> str:
    """A payment register row holds a space, the merchant marker and ';' in a row."""
    return f" {config.marker};"


def line_counts(messages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Per message, the lines that look like payment rows and like refund rows.

    A line counts once however often it holds the string.
    """
    ls = lines(F.col("text"))
    pay = payment_row_marker(config)
    return messages.select(
        "path",
        F.size(F.filter(ls, lambda l: l.contains(pay))).cast("bigint").alias("payment_lines"),
        F.size(F.filter(ls, lambda l: l.contains(REFUND_MARKER))).cast("bigint").alias("refund_lines"),
    )


def kind_of(text, config: Config = DEFAULT):
    """First that holds: payments, refunds, notice, else skipped."""
    return (
        F.when(text.contains(payment_row_marker(config)), F.lit("payments"))
        .when(text.contains(REFUND_MARKER), F.lit("refunds"))
        .when(text.contains(NOTICE_MARKER), F.lit("notice"))
        .otherwise(F.lit("skipped"))
    )


def classify_messages(messages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Add ``kind``.  A file with payment and refund rows is a payment register."""
    return messages.withColumn("kind", kind_of(F.col("text"), config))


def header_date_text(text, labels=(PAYMENT_DATE_LABEL, REFUND_DATE_LABEL)):
    """Second ': '-separated piece of the first line holding a date label (raw text)."""
    alt = "|".join(labels)
    line = F.regexp_extract(text, r"(?md)^(.*(?:" + alt + r").*)$", 1)
    return F.when(line != "", F.coalesce(F.get(F.split(line, ": ", -1), 1), F.lit("")))


def register_date(text, labels=(PAYMENT_DATE_LABEL, REFUND_DATE_LABEL)):
    """Header date as day.month.year, surrounding spaces ignored; null when absent or invalid."""
    return date_dmy(header_date_text(text, labels))


def with_register_date(messages: DataFrame) -> DataFrame:
    return messages.withColumn("register_date", register_date(F.col("text")))
