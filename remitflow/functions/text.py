"""Text expressions: charset decoding, lines, whitespace and CSV field reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes 0x80-0xFF read as Latin-1 (one character per byte) ...
_LATIN1_HIGH = bytes(range(0x80, 0x100)).decode("latin-1")
# ... and the same bytes in Windows-1251; the undefined byte 0x98 becomes U+FFFD.
_CP1251_HIGH = bytes(range(0x80, 0x100)).decode("cp1251", errors="replace")


def is_utf8(content: Column) -> Column:
    """True when the bytes are valid UTF-8 (plain ASCII included)."""
    return F.is_valid_utf8(content.cast("string"))


def decode_cp1251(content: Column) -> Column:
    """Decode Windows-1251 bytes: Latin-1 gives one char per byte, then remap 0x80-0xFF."""
    return F.translate(F.decode(content, "ISO-8859-1"), _LATIN1_HIGH, _CP1251_HIGH)


def normalize_newlines(text: Column) -> Column:
    """Every CR LF pair becomes LF; lone CRs stay."""
    return F.replace(text, F.lit("\r\n"), F.lit("\n"))


def decode_auto(content: Column) -> tuple[Column, Column]:
    """(encoding, text): UTF-8 kept, anything else read as CP1251; CR LF made LF."""
    utf8 = is_utf8(content)
    encoding = F.when(utf8, F.lit("utf-8")).otherwise(F.lit("cp1251"))
    text = F.when(utf8, content.cast("string")).otherwise(decode_cp1251(content))
    return encoding, normalize_newlines(text)


def lines(text: Column) -> Column:
    """The pieces between LF characters; a final piece without LF counts."""
    return F.split(text, "\n", -1)


def strip_unicode(s: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's trim removes only spaces)."""
    return F.regexp_replace(s, r"(?U)^\s+|\s+$", "")


def leading_digits(s: Column) -> Column:
    """The leading run of ASCII digits, or null when the text does not start with one."""
    return F.nullif(F.regexp_extract(s, r"^[0-9]+", 0), F.lit(""))


def drop_one_leading_space(s: Column) -> Column:
    return F.regexp_replace(s, r"^ ", "")


def csv_field(raw: Column) -> tuple[Column, Column]:
    """Read one already-split field as CSV: (value, bad).

    A field wholly in double quotes loses them; any other double quote, a doubled one
    included, makes the field bad.  An unquoted empty field is null.
    """
    quoted = raw.rlike(r'(?s)^".*"$') & (F.length(raw) >= 2)
    inner = F.regexp_extract(raw, r'(?s)^"(.*)"$', 1)
    value = (
        F.when(raw.isNull() | (raw == ""), F.lit(None).cast("string"))
        .when(quoted, inner)
        .otherwise(raw)
    )
    bad = F.when(quoted, inner.contains('"')).otherwise(F.coalesce(raw.contains('"'), F.lit(False)))
    return value, bad
