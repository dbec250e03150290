"""Reports that bring an order's payments, refunds, notices, bills and receipts together.

Each source is reduced to one row per order, bill or product before it meets the others,
so several bills or notices of an order never multiply its amounts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.config import DEFAULT, Config
from remitflow.functions.text import leading_digits
from remitflow.operators import reconcile
from remitflow.operators.running import running_totals
from remitflow.sources.tables import materialize, read_tables, task_count, work_folder

D38 = "decimal(38,2)"


def _zero(c: str | Column, kind: str = D38) -> Column:
    return F.coalesce(c, F.lit(0)).cast(kind)


def _refunds_by_order(payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """order_id and refunded amount of every refund whose payment is in the ledger."""
    return refunds.select("txn_id", F.col("amount").alias("refunded")).join(payments.select("txn_id", "order_id"), "txn_id").drop("txn_id")


def payment_overview(payments: DataFrame, refunds: DataFrame, notices: DataFrame, bills: DataFrame,
                     config: Config = DEFAULT) -> DataFrame:
    """Per order: its payments, refunds, notices and bills, summed in one grouped pass over all of them."""
    one = F.lit(1)
    bill = bills.select(
        "order_id", one.alias("bills"),
        (F.col("payment_system_id") == config.payment_system_id).cast("int").alias("linked_bills"),
        (F.col("status") >= config.paid_status).cast("int").alias("paid_bills"),
    )
    parts = [
        payments.select("order_id", one.alias("payments"), F.col("amount").alias("paid"), F.col("net_amount").alias("net")),
        _refunds_by_order(payments, refunds),
        notices.select("order_id", one.alias("notices")),
        bill,
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def count(c: str) -> Column:
        return _zero(F.sum(c), "long").alias(c)

    return rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        count("payments"),
        F.sum("paid").cast(D38).alias("paid_total"),
        F.sum("net").cast(D38).alias("net_total"),
        F.sum("refunded").cast(D38).alias("refunded_total"),
        *[count(c) for c in ("notices", "bills", "linked_bills", "paid_bills")],
    )


def order_payment_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each order's money stands: paid, net, refunded, notified, billed and linked."""
    t = read_tables(spark, tables_dir, "pay_ledger", "refund_ledger", "notice_ledger", "shop_bills")
    return payment_overview(*t.values())


def _line_total() -> Column:
    """A line's quantity times price, halves of a cent away from zero; null when either is."""
    return F.round(F.col("qty") * F.col("price"), 2).cast(D38)


def allot_payments(payments: DataFrame, refunds: DataFrame, bills: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Divide what each paid order's customer paid, less refunds, among its bills by rising number.

    A bill gets its total while the money lasts; the order's last bill gets all that is
    left, be it more than its total or less than nothing.
    """
    rows = payments.select("order_id", "amount").unionByName(
        _refunds_by_order(payments, refunds).select("order_id", (-F.col("refunded")).alias("amount"))
    )
    money = rows.groupBy("order_id").agg(_zero(F.sum("amount")).alias("money"))
    priced = bill_lines.withColumn("line_total", _line_total())
    totals = priced.groupBy("bill_no").agg(F.sum("line_total").alias("total"), F.max(F.col("line_total").isNull()).alias("incomplete"))
    owed = bills.select("bill_no", "order_id").join(money, "order_id").join(totals, "bill_no", "left")
    owed = owed.withColumn("total", _zero("total")).withColumn("incomplete", F.coalesce("incomplete", F.lit(False)))
    by_bill = Window.partitionBy("order_id").orderBy("bill_no")
    nothing = F.lit(0).cast(D38)
    earlier = _zero(F.sum(F.greatest("total", nothing)).over(by_bill.rowsBetween(Window.unboundedPreceding, -1)))
    placed = owed.withColumn("earlier", earlier).withColumn("is_last", F.lead("bill_no").over(by_bill).isNull())
    left = F.col("money") - F.least(F.greatest("money", nothing), F.col("earlier"))
    allotted = F.when(F.col("is_last"), left).otherwise(F.greatest(nothing, F.least(F.col("total"), left)))
    return placed.withColumn("allotted", allotted.cast(D38)).select(
        "bill_no", "order_id", "total", "incomplete", "allotted", (F.col("total") - F.col("allotted")).cast(D38).alias("due")
    )


def allot_payments_to_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each bill of a paid order gets of the order's money, and what it still lacks."""
    return allot_payments(*read_tables(spark, tables_dir, "pay_ledger", "refund_ledger", "shop_bills", "bill_positions").values())


def compare_receipts(notices: DataFrame, items: DataFrame, bills: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Per notified order and product code: quantities and totals on its bills and on its fiscal receipts.

    Lines and items are dealt to as many tasks as their number asks for.
    """
    tasks = task_count(items, bill_lines)
    orders = notices.where(F.col("order_id").isNotNull()).select("order_id", "txn_id").repartition(tasks, "order_id").distinct()
    line = (leading_digits(F.col("item_name")).alias("code"), "qty", _line_total().alias("total"))
    billed = (
        bills.select("bill_no", "order_id")
        .join(orders.select("order_id").distinct(), "order_id")
        .join(bill_lines.select("bill_no", *line).repartition(tasks, "bill_no"), "bill_no")
        .withColumn("on_bill", F.lit(True))
    )
    receipts = orders.join(items.select("txn_id", *line).repartition(tasks, "txn_id"), "txn_id").withColumn("on_bill", F.lit(False))
    columns = ("order_id", "code", "qty", "total", "on_bill")
    on_bill = F.col("on_bill")

    def summed(c: str, where: Column, kind: str) -> Column:
        return _zero(F.sum(F.when(where, F.col(c))), kind)

    both = billed.select(*columns).unionByName(receipts.select(*columns)).repartition(tasks, "order_id", "code")
    grouped = both.groupBy("order_id", "code").agg(
        summed("qty", on_bill, "decimal(38,3)").alias("billed_qty"),
        summed("qty", ~on_bill, "decimal(38,3)").alias("receipt_qty"),
        summed("total", on_bill, D38).alias("billed_total"),
        summed("total", ~on_bill, D38).alias("receipt_total"),
        F.max(~on_bill).alias("has_receipt"),
        F.max(on_bill).alias("has_bill"),
        F.max(F.col("total").isNull()).alias("unknown"),
    )
    status = (
        F.when(~F.col("has_receipt"), "not_on_receipt")
        .when(~F.col("has_bill"), "not_on_bill")
        .when(F.col("unknown"), "unknown")
        .when(F.col("billed_qty") != F.col("receipt_qty"), "qty_differs")
        .when(F.col("billed_total") != F.col("receipt_total"), "total_differs")
        .otherwise("ok")
    )
    return grouped.withColumn("status", status).drop("has_receipt", "has_bill", "unknown")


def fiscal_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goods sold without a receipt or receipted wrongly, per order and product code."""
    return compare_receipts(*read_tables(spark, tables_dir, "notice_ledger", "receipt_items", "shop_bills", "bill_positions").values())


def provider_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The running account with the provider: every payment and refund with the balance after it, per currency."""
    t = read_tables(spark, tables_dir, "pay_ledger", "refund_ledger")
    payments = t["pay_ledger"].select(
        F.lit("payment").alias("kind"), "txn_id", "currency", F.col("payment_ts").alias("posted_at"), F.col("net_amount").alias("change")
    )
    refunds = t["refund_ledger"].select(
        F.lit("refund").alias("kind"), "txn_id", "currency", F.col("refund_ts").alias("posted_at"),
        (-F.col("amount")).cast("decimal(18,2)").alias("change"),
    )
    order = (F.asc_nulls_last("posted_at"), F.asc("kind"), F.asc("txn_id"))
    posted = running_totals(spark, payments.unionByName(refunds), "currency", order, "change")
    return posted.withColumnsRenamed({"row_no": "posting_no", "total": "balance"})


def unmarked_bills(notices: DataFrame, web_orders: DataFrame, bills: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Notified orders that no bill is reached for through ``web_orders``: cause, the order's lowest bill and outcome.

    ``bills`` are those after the notices' bills were marked paid.
    """
    orders = notices.where(F.col("order_id").isNotNull()).select("order_id").distinct()
    web = web_orders.groupBy("order_id").agg(F.count("*").alias("rows"), F.max("bill_no").alias("web_bill"))
    known = bills.select(F.col("bill_no").alias("web_bill"), F.lit(True).alias("is_known"))
    cause = (
        F.when(F.col("rows").isNull(), "no_web_order")
        .when(F.col("rows") > 1, "ambiguous")
        .when(F.col("web_bill").isNull(), "no_bill_no")
        .when(F.col("is_known").isNull(), "unknown_bill")
    )
    unreached = orders.join(web, "order_id", "left").join(known, "web_bill", "left").withColumn("cause", cause).where("cause is not null")
    own = bills.groupBy("order_id").agg(F.min(F.struct("bill_no", "status")).alias("bill"))
    outcome = F.when(F.col("bill").isNull(), "no_bill").when(F.col("bill.status") >= config.paid_status, "already_paid").otherwise("raised")
    return unreached.join(own, "order_id", "left").select("order_id", "cause", "bill.bill_no", outcome.alias("outcome"))


def recover_unmarked_bills(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           config: Config = DEFAULT) -> DataFrame:
    """Raise to paid the bills of notified orders that web_orders does not lead to; one row per such order.

    Writes the bills with the raised statuses to ``shop_bills`` under the output folder.
    """
    out = out_dir or work_folder(spark, "unmarked-bills")
    t = read_tables(spark, tables_dir, "notice_ledger", "web_orders", "shop_bills")
    marked = materialize(spark, reconcile.mark_bills_paid(t["shop_bills"], t["web_orders"], t["notice_ledger"], config), out, "marked_bills")
    found = materialize(spark, unmarked_bills(t["notice_ledger"], t["web_orders"], marked, config), out, "unmarked_orders")
    raised = found.where("outcome = 'raised'").select("bill_no", F.lit(config.paid_status).alias("new_status"))
    bills = marked.join(raised, "bill_no", "left").withColumn("status", F.coalesce("new_status", "status"))
    bills.select(*reconcile.BILL_COLUMNS).write.parquet(f"{out}/shop_bills")
    return found


ORDER_PAYMENT_OVERVIEW_SQL = """
WITH refunded AS (
  SELECT p.order_id, sum(r.amount) AS total FROM refund_ledger r JOIN pay_ledger p ON p.txn_id = r.txn_id GROUP BY 1
), paid AS (
  SELECT order_id, count(*) AS n, sum(amount) AS total, sum(net_amount) AS net FROM pay_ledger GROUP BY 1
), noticed AS (SELECT order_id, count(*) AS n FROM notice_ledger GROUP BY 1
), billed AS (
  SELECT order_id, count(*) AS n, count(*) FILTER (payment_system_id = 3) AS linked, count(*) FILTER (status >= 2) AS paid
  FROM shop_bills GROUP BY 1
), orders AS (
  SELECT order_id FROM pay_ledger UNION SELECT order_id FROM notice_ledger UNION SELECT order_id FROM shop_bills
)
SELECT o.order_id, coalesce(paid.n, 0) AS payments, paid.total AS paid_total, paid.net AS net_total,
       refunded.total AS refunded_total, coalesce(noticed.n, 0) AS notices, coalesce(billed.n, 0) AS bills,
       coalesce(billed.linked, 0) AS linked_bills, coalesce(billed.paid, 0) AS paid_bills
FROM orders o LEFT JOIN paid USING (order_id) LEFT JOIN refunded USING (order_id)
LEFT JOIN noticed USING (order_id) LEFT JOIN billed USING (order_id)
WHERE o.order_id IS NOT NULL
"""

FISCAL_COVERAGE_SQL = """
WITH orders AS (SELECT DISTINCT order_id, txn_id FROM notice_ledger WHERE order_id IS NOT NULL),
lines AS (
  SELECT b.order_id, l.item_name, l.qty, l.price, true AS billed
  FROM shop_bills b JOIN bill_positions l USING (bill_no) WHERE b.order_id IN (SELECT order_id FROM orders)
  UNION ALL
  SELECT o.order_id, i.item_name, i.qty, i.price, false FROM orders o JOIN receipt_items i ON i.txn_id = o.txn_id
), coded AS (
  SELECT *, nullif(regexp_extract(item_name, '^[0-9]+'), '') AS code, round(qty * price, 2) AS total FROM lines
), grouped AS (
  SELECT order_id, code, coalesce(sum(qty) FILTER (billed), 0) AS billed_qty, coalesce(sum(qty) FILTER (NOT billed), 0) AS receipt_qty,
         coalesce(sum(total) FILTER (billed), 0) AS billed_total, coalesce(sum(total) FILTER (NOT billed), 0) AS receipt_total,
         bool_or(billed) AS on_bill, bool_or(NOT billed) AS on_receipt, bool_or(qty IS NULL OR price IS NULL) AS unknown
  FROM coded GROUP BY 1, 2
)
SELECT order_id, code, billed_qty, receipt_qty, billed_total, receipt_total,
       CASE WHEN NOT on_receipt THEN 'not_on_receipt' WHEN NOT on_bill THEN 'not_on_bill' WHEN unknown THEN 'unknown'
            WHEN billed_qty <> receipt_qty THEN 'qty_differs' WHEN billed_total <> receipt_total THEN 'total_differs' ELSE 'ok' END AS status
FROM grouped
"""

PROVIDER_STATEMENT_SQL = """
WITH postings AS (
  SELECT 'payment' AS kind, txn_id, currency, payment_ts AS posted_at, net_amount AS change FROM pay_ledger
  UNION ALL SELECT 'refund', txn_id, currency, refund_ts, -amount FROM refund_ledger
)
SELECT *, row_number() OVER account AS posting_no,
       coalesce(sum(change) OVER (account ROWS UNBOUNDED PRECEDING), 0) AS balance
FROM postings WINDOW account AS (PARTITION BY currency ORDER BY posted_at NULLS LAST, kind, txn_id)
"""

RECOVER_UNMARKED_BILLS_SQL = """
WITH web AS (SELECT order_id, count(*) AS n, max(bill_no) AS bill_no FROM web_orders GROUP BY 1),
marked AS (
  SELECT b.bill_no, b.order_id,
         CASE WHEN coalesce(b.status, 0) < 2 AND b.bill_no IN (
                SELECT w.bill_no FROM web w JOIN notice_ledger n ON n.order_id = w.order_id WHERE w.n = 1 AND w.bill_no IS NOT NULL)
              THEN 2 ELSE b.status END AS status
  FROM shop_bills b
), unreached AS (
  SELECT o.order_id, CASE WHEN w.n IS NULL THEN 'no_web_order' WHEN w.n > 1 THEN 'ambiguous' WHEN w.bill_no IS NULL THEN 'no_bill_no'
                          WHEN w.bill_no NOT IN (SELECT bill_no FROM shop_bills) THEN 'unknown_bill' END AS cause
  FROM (SELECT DISTINCT order_id FROM notice_ledger WHERE order_id IS NOT NULL) o LEFT JOIN web w ON w.order_id = o.order_id
), own AS (SELECT order_id, min(bill_no) AS bill_no, arg_min(coalesce(status, 0), bill_no) AS status FROM marked GROUP BY 1)
SELECT u.order_id, u.cause, o.bill_no,
       CASE WHEN o.bill_no IS NULL THEN 'no_bill' WHEN o.status >= 2 THEN 'already_paid' ELSE 'raised' END AS outcome
FROM unreached u LEFT JOIN own o ON o.order_id = u.order_id WHERE u.cause IS NOT NULL
"""
