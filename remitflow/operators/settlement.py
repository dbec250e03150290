"""Which run settled which bill: links to payments and raised statuses, run by run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow import schemas
from remitflow.config import DEFAULT, Config
from remitflow.operators import reconcile

LINKED_COLUMNS = ("inet_amount", "inet_ts", "notify", "payment_system_id")


def _differs(before: str, after: str) -> Column:
    return ~F.col(before).eqNullSafe(F.col(after))


def bills_settled_by_runs(bills: DataFrame, payments: DataFrame, web_orders: DataFrame, notices: DataFrame,
                          config: Config = DEFAULT) -> DataFrame:
    """One row per run and bill that the run changed: what changed, and the bill's amount and status after it.

    ``bills`` are those before the first run.  ``payments`` are all ledger payments with the
    run that first links them, ``notices`` the loaded ones (order_id) with their run.  Linking
    and raising a status each change a bill at most once, in the earliest run that can do it,
    so no run has to be repeated.
    """
    pay = payments.select("order_id", F.col("run").alias("link_run"), F.col("net_amount").alias("new_inet_amount"), F.col("payment_ts").alias("new_inet_ts"))
    linked = (
        bills.where(reconcile.can_link())
        .join(pay, "order_id")
        .withColumn("new_notify", F.lit(True))
        .withColumn("new_payment_system_id", F.lit(config.payment_system_id))
    )
    changed = F.lit(False)
    for c in LINKED_COLUMNS:
        changed = changed | _differs(c, f"new_{c}")
    links = linked.where(changed).select("bill_no", "link_run", "new_inet_amount")

    run_of_order = notices.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("run").alias("run"))
    marks = (
        reconcile.unambiguous_web_orders(web_orders)
        .where(F.col("bill_no").isNotNull())
        .join(run_of_order, "order_id")
        .groupBy("bill_no")
        .agg(F.min("run").alias("mark_run"))
    )
    raised = bills.where(reconcile.can_rise(config)).select("bill_no").join(marks, "bill_no")

    settled = links.join(raised, "bill_no", "full").join(bills, "bill_no")
    run = F.explode(F.array_distinct(F.array_compact(F.array("link_run", "mark_run")))).alias("run_date")
    by_run = settled.select("*", run)
    is_linked = F.coalesce(F.col("link_run") <= F.col("run_date"), F.lit(False))
    is_marked = F.coalesce(F.col("mark_run") <= F.col("run_date"), F.lit(False))
    return by_run.select(
        "run_date",
        "bill_no",
        "order_id",
        F.col("run_date").eqNullSafe(F.col("link_run")).alias("linked"),
        F.col("run_date").eqNullSafe(F.col("mark_run")).alias("marked_paid"),
        F.when(is_linked, F.col("new_inet_amount")).otherwise(F.col("inet_amount")).cast(schemas.MONEY).alias("inet_amount"),
        F.when(is_marked, F.lit(config.paid_status)).otherwise(F.col("status")).cast("int").alias("status"),
    )
