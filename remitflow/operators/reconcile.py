"""Linking payments to bills, raising bill statuses and the batch reports.

Bills and payments are large; only the bills an update can change take part in
a join.  The others bypass it and are unioned back, so a run shuffles the open
bills rather than the whole bill history.  Key-set filters are semi joins, never
collected id lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow import schemas
from remitflow.config import DEFAULT, Config
from remitflow.functions.orders import first_hash_order_id

BILL_COLUMNS = [f.name for f in schemas.BILLS.fields]


def batch_order_ids(payments: DataFrame, legacy: bool = False) -> DataFrame:
    """Distinct order numbers a payment batch mentions, by the report's first-hash rule."""
    oid = first_hash_order_id(F.col("order_uid"), legacy=legacy)
    return payments.select(oid.alias("order_id")).where(F.col("order_id").isNotNull()).distinct()


def bills_for_orders(bills: DataFrame, ids: DataFrame) -> DataFrame:
    """The batch's bills as they stand: order_id, is_internet, is_paid, inet_amount."""
    return bills.join(ids, "order_id", "left_semi").select("order_id", "is_internet", "is_paid", "inet_amount")


def payments_for_orders(payments: DataFrame, ids: DataFrame) -> DataFrame:
    """All ledger columns of payments whose order_id is in the batch set."""
    return payments.join(ids, "order_id", "left_semi").select(*[f.name for f in schemas.PAYMENTS.fields])


def reconcile_orders(bills: DataFrame, payments: DataFrame, ids: DataFrame) -> DataFrame:
    """Bill and payment pairs of the batch's orders found on both sides."""
    b = bills.join(ids, "order_id", "left_semi").select(
        F.col("order_id").alias("bill_order_id"), "is_internet", "is_paid", "inet_amount"
    )
    p = payments.join(ids, "order_id", "left_semi").select(F.col("order_id").alias("payment_order_id"))
    return b.join(p, F.col("bill_order_id") == F.col("payment_order_id")).select(
        "bill_order_id", "payment_order_id", "is_internet", "is_paid", "inet_amount"
    )


def can_link() -> Column:
    """Whether linking may change a bill; a null flag makes it ineligible."""
    return (
        F.coalesce(F.col("is_internet"), F.lit(False))
        & ~F.coalesce(F.col("is_paid"), F.lit(True))
        & F.col("inet_amount").isNull()
        & F.col("order_id").isNotNull()
    )


def link_payments(bills: DataFrame, payments: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Bills snapshot with ledger payments applied to eligible bills.

    Eligible: internet bill, not paid, no amount yet (a null flag makes it
    ineligible) and a payment with its order_id.  It gets the payment's net
    amount (even when null), its time, ``notify`` and the provider's system id.
    The hit comes from the join key, since ``net_amount`` may be null.
    Running it on its own result changes nothing.
    """
    eligible = bills.where(can_link())
    rest = bills.where(~can_link())
    pay = payments.select(
        "order_id", F.col("net_amount").alias("_net"), F.col("payment_ts").alias("_ts"), F.lit(True).alias("_hit")
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    linked = eligible.join(pay, "order_id", "left").select(
        "bill_no",
        "order_id",
        "is_internet",
        "is_paid",
        F.when(hit, F.col("_net")).otherwise(F.col("inet_amount")).cast(schemas.MONEY).alias("inet_amount"),
        F.when(hit, F.col("_ts")).otherwise(F.col("inet_ts")).alias("inet_ts"),
        F.when(hit, F.lit(True)).otherwise(F.col("notify")).alias("notify"),
        F.when(hit, F.lit(config.payment_system_id)).otherwise(F.col("payment_system_id")).cast("int").alias(
            "payment_system_id"
        ),
        "status",
    )
    return linked.unionByName(rest.select(*BILL_COLUMNS))


def amounts_as_of_run(bills: DataFrame, payments: DataFrame) -> DataFrame:
    """``bills`` with the amounts that linking in runs before their ``run`` gave them.

    ``payments`` carry ``paid_in``, the run that links them.
    """
    linked = payments.select("order_id", F.col("net_amount").alias("_net"), F.col("paid_in").alias("_linked_in"))
    done = can_link() & (F.col("_linked_in") < F.col("run"))
    return (
        bills.join(linked, "order_id", "left")
        .withColumn("inet_amount", F.when(done, F.col("_net")).otherwise(F.col("inet_amount")).cast(schemas.MONEY))
        .drop("_net", "_linked_in")
    )


def unambiguous_web_orders(web_orders: DataFrame) -> DataFrame:
    """Order numbers with exactly one web order row, and that row's bill."""
    return (
        web_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.first("bill_no", ignorenulls=True).alias("bill_no"))
        .where("_rows = 1")
        .select("order_id", "bill_no")
    )


def ambiguous_order_ids(web_orders: DataFrame) -> DataFrame:
    return (
        web_orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where("rows >= 2")
        .select("order_id")
    )


def bills_to_mark(web_orders: DataFrame, notices: DataFrame) -> DataFrame:
    """Distinct bill numbers that the notices' unambiguous web orders point to."""
    orders = notices.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    return (
        unambiguous_web_orders(web_orders)
        .join(orders, "order_id", "left_semi")
        .where(F.col("bill_no").isNotNull())
        .select("bill_no")
        .distinct()
    )


def can_rise(config: Config = DEFAULT) -> Column:
    """Whether a bill's status is below paid."""
    return F.col("status").isNull() | (F.col("status") < config.paid_status)


def mark_bills_paid(bills: DataFrame, web_orders: DataFrame, notices: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Bills snapshot with the status raised to paid for the notices' bills.

    The bill is found through the web order, not ``shop_bills.order_id``; an
    order number with two or more web orders changes nothing.  A status never
    goes down: only null or lower statuses change.
    """
    paid = config.paid_status
    open_bills = bills.where(can_rise(config))
    rest = bills.where(~can_rise(config))
    marks = bills_to_mark(web_orders, notices).withColumn("_mark", F.lit(True))
    raised = open_bills.join(marks, "bill_no", "left").withColumn(
        "status", F.when(F.col("_mark"), F.lit(paid)).otherwise(F.col("status")).cast("int")
    )
    return raised.select(*BILL_COLUMNS).unionByName(rest.select(*BILL_COLUMNS))


def changed_bills(bills: DataFrame, payments: DataFrame, web_orders: DataFrame, notices: DataFrame,
                  config: Config = DEFAULT) -> DataFrame:
    """Only the bills that linking and marking change, as they are afterwards."""
    to_link = bills.where(can_link()).join(payments.select("order_id"), "order_id", "left_semi").select("bill_no")
    to_mark = bills.where(can_rise(config)).join(bills_to_mark(web_orders, notices), "bill_no", "left_semi").select("bill_no")
    touched = bills.join(to_link.unionByName(to_mark), "bill_no", "left_semi").select(*BILL_COLUMNS)
    after = mark_bills_paid(link_payments(touched, payments, config), web_orders, notices, config)
    return after.exceptAll(touched)


def with_changes(bills: DataFrame, changes: DataFrame) -> DataFrame:
    """``bills`` with the latest of their ``changes``, which carry the number of their ``batch``."""
    latest = changes.groupBy("bill_no").agg(F.max_by(F.struct(*BILL_COLUMNS), "batch").alias("bill")).select("bill.*")
    return bills.select(*BILL_COLUMNS).join(latest.select("bill_no"), "bill_no", "left_anti").unionByName(latest)


EVENT_SCHEMA = T.StructType(
    [
        T.StructField("notice_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
    ]
)


def order_status_events(notices: DataFrame, web_orders: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """One (notice_id, order_id, status) event per notice, ambiguous orders left out."""
    amb = ambiguous_order_ids(web_orders)
    return notices.join(amb, "order_id", "left_anti").select(
        "notice_id", "order_id", F.lit(config.paid_status).cast("int").alias("status")
    )
