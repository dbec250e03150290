"""Typed readers for text values: strict decimals, integers, dates and timestamps.

Each reader returns a typed column that is null when the text does not fit; the
callers decide whether that makes a row malformed (non-null text, null value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitflow.config import DATE_FORMAT


def _spaces_trimmed(s: Column) -> Column:
    return F.trim(s)


def integer(s: Column, bits: int = 64) -> Column:
    """Signed integer text with optional surrounding spaces; null outside the range."""
    t = _spaces_trimmed(s)
    target = "bigint" if bits == 64 else "int"
    ok = t.rlike(r"^[+-]?[0-9]+$")
    return F.when(ok, t.try_cast(target)).cast("bigint")


def decimal(s: Column, scale: int, precision: int = 18) -> Column:
    """Plain decimal text with '.' and at most ``scale`` places; null when it does not fit."""
    t = _spaces_trimmed(s)
    ok = t.rlike(r"^[+-]?[0-9]+(\.[0-9]{1,%d})?$" % scale)
    return F.when(ok, t.try_cast(f"decimal({precision},{scale})"))


def date_dmy(s: Column) -> Column:
    """``dd.MM.yyyy`` text as a date; null when invalid."""
    t = _spaces_trimmed(s)
    return F.when(t.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), F.try_to_date(t, DATE_FORMAT))


def timestamp_dmy(s: Column) -> Column:
    """``dd.MM.yyyy HH:mm:ss`` text as a zone-less timestamp; null when invalid.

    Built from its parts with ``try_make_timestamp_ntz`` so that no session time
    zone (and no daylight-saving gap) can shift or reject a wall-clock time.
    """
    t = _spaces_trimmed(s)
    pat = r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"

    def part(i: int) -> Column:
        return F.regexp_extract(t, pat, i).cast("int")

    return F.when(
        t.rlike(pat),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), part(6)),
    )


def fails(text: Column, value: Column) -> Column:
    """True when non-empty text gave no value."""
    return text.isNotNull() & value.isNull()
