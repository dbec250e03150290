"""The two rules that turn a payer identifier into a shop order number.

* The ledger rule takes the text after the last `` #`` (all of it when there is
  none) as a 32-bit integer; the payments ledger applies it to every row.
* The report rule takes the text between the first and second ``#`` of
  identifiers containing `` #`` and a digit; the daily run's reports use it.
They disagree on identifiers such as ``b #1 #070602`` (70602 against 1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitflow.functions.values import integer

# SQL text of the ledger rule over a string argument ``uid`` (also used by the
# session function ``order_id_of``).
ORDER_ID_OF_SQL = (
    "CAST(CASE WHEN trim(regexp_replace(uid, '(?s)^.* #', '')) RLIKE '^[+-]?[0-9]+$' "
    "THEN try_cast(trim(regexp_replace(uid, '(?s)^.* #', '')) AS INT) END AS BIGINT)"
)


def order_id_of(uid: Column) -> Column:
    """Ledger rule: text after the last ' #' as a 32-bit integer, else null."""
    return integer(F.regexp_replace(uid, r"(?s)^.* #", ""), bits=32)


def first_hash_order_id(uid: Column, legacy: bool = False) -> Column:
    """Report rule: text between the first and second '#', quotes and spaces removed.

    Only identifiers containing ' #' and a digit count; others give null.  With
    ``legacy`` the whole field is the order number (old-layout registers).
    """
    if legacy:
        return integer(F.replace(uid, F.lit('"'), F.lit("")))
    piece = F.get(F.split(uid, "#", -1), 1)
    value = integer(F.replace(piece, F.lit('"'), F.lit("")))
    return F.when(uid.rlike(r" #[0-9]"), value)
