"""Loading register lines one by one, each against the lines before it.

A line loads unless the ledger or an earlier loaded line has one of its keys.  With two
unique keys this depends on the earlier lines' own outcomes, along chains of lines that
share a transaction or an order.  Most lines share neither and need no comparison.  The
others fall into connected sets, and each set is gone through once, in order.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.operators.graph import connected_groups
from remitflow.sources.tables import materialize, work_folder


def _take_in_order(lines: pd.DataFrame) -> pd.DataFrame:
    """The lines of one connected set whose keys no earlier taken line has."""
    transactions, orders, taken = set(), set(), []
    for i, (txn_id, order_id) in enumerate(lines.sort_values(["path", "line_no"])[["txn_id", "order_id"]].itertuples(index=False)):
        taken.append(txn_id not in transactions and order_id not in orders)
        if taken[i]:
            transactions.add(txn_id)
            orders.add(order_id)
    return lines.sort_values(["path", "line_no"])[taken][["path", "line_no"]]


def _first_lines(rows: DataFrame, keys) -> DataFrame:
    """Of the lines with the same keys, the first by path and line_no."""
    first = rows.groupBy(*keys).agg(F.min(F.struct("path", "line_no")).alias("first"))
    return first.select(*keys, "first.path", "first.line_no")


def loadable_lines(spark: SparkSession, rows: DataFrame, keys) -> DataFrame:
    """path and line_no of the ``rows`` that load, going by path and line number.

    ``keys`` is ('txn_id',) or ('txn_id', 'order_id'), none of them null in ``rows``.
    """
    first = _first_lines(rows, keys)
    if len(keys) == 1:
        return first.select("path", "line_no")
    first = materialize(spark, first, work_folder(spark, "recovery-lines"), "first")
    shared = [first.groupBy(k).count().where("count > 1").select(k) for k in keys]
    contested = first.join(shared[0], "txn_id", "left_semi").unionByName(first.join(shared[1], "order_id", "left_semi").select(first.columns)).distinct()
    # Transactions as even numbers and orders as odd ones are the nodes, lines the ties.
    node = F.col("txn_id") * 2
    groups = connected_groups(spark, contested.select(node.alias("a"), (F.col("order_id") * 2 + 1).alias("b")))
    # A tie's smaller end may be its group's root, which every other node points to.
    tied = contested.withColumn("node", node).join(groups, "node", "left").withColumn("group", F.coalesce("root", "node"))
    taken = tied.groupBy("group").applyInPandas(
        lambda lines: _take_in_order(lines), first.select("path", "line_no").schema
    )
    alone = first.join(contested.select("path", "line_no"), ["path", "line_no"], "left_anti").select("path", "line_no")
    return alone.unionByName(taken)


def judge_lines(spark: SparkSession, rows: DataFrame, ledger: DataFrame, keys) -> DataFrame:
    """``rows`` (path, line_no, keys, error and others) with their ``outcome``.

    The parse error if there is one; 'duplicate_key' when one of ``keys`` is in the ledger
    or on an earlier line that loads; else 'loaded'.
    """
    sound = rows.where(F.col("error").isNull())
    for k in keys:
        sound = sound.join(ledger.select(k), k, "left_anti")
    loads = loadable_lines(spark, sound.select("path", "line_no", *keys), keys).withColumn("_loads", F.lit(True))
    outcome = F.coalesce("error", F.when(F.col("_loads"), "loaded"), F.lit("duplicate_key"))
    return rows.join(loads, ["path", "line_no"], "left").withColumn("outcome", outcome).drop("_loads")
