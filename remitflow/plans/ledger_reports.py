"""Reports over the ledgers and bills: totals, checks and exception lists.

All are declarative aggregations and joins; Catalyst prunes each scan to the
columns a report uses, and aggregates are partial (map-side) before their
shuffle, so a hot key (one corporate payer, one busy day) is combined per task
before it moves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.config import DEFAULT
from remitflow.functions.orders import first_hash_order_id, order_id_of
from remitflow.operators import reconcile
from remitflow.schemas import LEDGERS
from remitflow.sources.tables import new_label, read_table, work_folder

D38 = "decimal(38,2)"


def _month(ts):
    return F.trunc(F.to_date(ts), "month")


def payer_of(uid):
    """Payer e-mail: order_uid up to its first ' #', spaces trimmed, lower-cased; null without '@'."""
    p = F.lower(F.trim(F.substring_index(uid, " #", 1)))
    return F.when(p.contains("@"), p)


def register_totals(payments: DataFrame) -> DataFrame:
    both = F.col("amount").isNotNull() & F.col("net_amount").isNotNull()
    return payments.groupBy("register_date").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast(D38).alias("amount_total"),
        F.sum("net_amount").cast(D38).alias("net_total"),
        F.sum(F.when(both, F.col("amount") - F.col("net_amount"))).cast(D38).alias("fee_total"),
    )


def daily_register_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per register day: payments, gross, net and provider fee (a null date is its own group)."""
    return register_totals(read_table(spark, tables_dir, "pay_ledger"))


def fee_rate_by_type_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider's effective fee rate per month and payment type."""
    p = read_table(spark, tables_dir, "pay_ledger")
    both = F.col("amount").isNotNull() & F.col("net_amount").isNotNull()
    agg = p.groupBy(_month(F.col("payment_ts")).alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum(F.when(both, F.col("amount"))).cast(D38).alias("amount_total"),
        F.sum(F.when(both, F.col("amount") - F.col("net_amount"))).cast(D38).alias("fee_total"),
    )
    rate = F.when(F.col("amount_total") != 0, F.col("fee_total").cast("double") / F.col("amount_total").cast("double"))
    return agg.withColumn("fee_rate", rate)


def payer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer e-mail: payments, amount, first and last payment time."""
    p = read_table(spark, tables_dir, "pay_ledger").withColumn("payer", payer_of(F.col("order_uid")))
    return (
        p.where(F.col("payer").isNotNull())
        .groupBy("payer")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").cast(D38).alias("amount_total"),
            F.min("payment_ts").alias("first_payment_ts"),
            F.max("payment_ts").alias("last_payment_ts"),
        )
    )


def top_wallets(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` wallets that paid the most (a top-k report: the limit is the feature).

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    k rows per partition, so no task sorts all wallets.
    """
    p = read_table(spark, tables_dir, "pay_ledger").where(F.col("wallet").isNotNull())
    totals = p.groupBy("wallet").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast(D38).alias("amount_total")
    )
    top = totals.orderBy(F.desc_nulls_last("amount_total"), F.asc("wallet")).limit(k)
    w = Window.orderBy(F.desc_nulls_last("amount_total"), F.asc("wallet"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "wallet", "payments", "amount_total")


def approx_distinct_payers_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct payers per month (1% standard error by default)."""
    p = read_table(spark, tables_dir, "pay_ledger")
    p = p.select(_month(F.col("payment_ts")).alias("month"), payer_of(F.col("order_uid")).alias("payer"))
    return (
        p.where(F.col("payer").isNotNull() & F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("payer", rsd).cast("double").alias("payers_estimate"))
    )


def approx_amount_quantiles_by_month(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 95th percentile of payment amounts per month, exact counts."""
    p = read_table(spark, tables_dir, "pay_ledger").where(
        F.col("amount").isNotNull() & F.col("payment_ts").isNotNull()
    )
    q = p.groupBy(_month(F.col("payment_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.percentile_approx("amount", [0.5, 0.95], accuracy).alias("q"),
    )
    return q.select(
        "month",
        "payments",
        F.col("q")[0].cast("double").alias("median"),
        F.col("q")[1].cast("double").alias("p95"),
    )


def refund_totals_by_register_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per refund register day: refunds, refunded amount and goods amount (a null date is its own group)."""
    r = read_table(spark, tables_dir, "refund_ledger")
    return r.groupBy("register_date").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.sum("amount").cast(D38).alias("amount_total"),
        F.sum("goods_amount").cast(D38).alias("goods_total"),
    )


def open_bills_without_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open internet bills (eligible for linking) whose order has no ledger payment.

    These are the bills linking cannot settle: the customer has not paid, or
    paid through a channel the registers do not carry.  The bills are first cut
    to the eligible ones, so only that subset meets the ledger in the anti join.
    """
    bills = read_table(spark, tables_dir, "shop_bills")
    pay = read_table(spark, tables_dir, "pay_ledger").select("order_id")
    open_bills = bills.where(
        F.coalesce(F.col("is_internet"), F.lit(False))
        & ~F.coalesce(F.col("is_paid"), F.lit(True))
        & F.col("inet_amount").isNull()
        & F.col("order_id").isNotNull()
    )
    return open_bills.join(pay, "order_id", "left_anti").select("bill_no", "order_id", "status")


def notice_register_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per notice of a registered payment: days from the payment to the register that carried it.

    One row per notice whose txn_id is in the payments ledger: notice_id,
    txn_id, the notice's payment_ts, the payment's register_date and lag_days
    (register date minus payment date; null when either is missing).  A
    growing lag means the provider delivers its registers later.
    """
    notices = read_table(spark, tables_dir, "notice_ledger").where(F.col("txn_id").isNotNull())
    pay = read_table(spark, tables_dir, "pay_ledger").select("txn_id", "register_date")
    return notices.join(pay, "txn_id").select(
        "notice_id",
        "txn_id",
        "payment_ts",
        "register_date",
        F.datediff(F.col("register_date"), F.to_date("payment_ts")).cast("bigint").alias("lag_days"),
    )


def payment_notice_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register payments against notices by transaction: missing, extra or differing amounts.

    Notices are first reduced to one row per transaction (count, min, max and
    null count of amounts), so the full outer join is one-to-one.
    """
    pay = read_table(spark, tables_dir, "pay_ledger").select("txn_id", F.col("amount").alias("payment_amount"))
    nt = (
        read_table(spark, tables_dir, "notice_ledger")
        .where(F.col("txn_id").isNotNull())
        .groupBy("txn_id")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.min("amount").alias("_lo"),
            F.max("amount").alias("_hi"),
            F.sum(F.col("amount").isNull().cast("int")).alias("_nulls"),
            F.count("amount").alias("_filled"),
        )
    )
    j = pay.withColumn("_has_pay", F.lit(True)).join(nt, "txn_id", "full")
    p = F.col("payment_amount")
    differs = F.when(p.isNull(), F.col("_filled") > 0).otherwise(
        (F.col("_nulls") > 0) | (F.col("_lo") != p) | (F.col("_hi") != p)
    )
    status = (
        F.when(F.col("notices").isNull(), F.lit("no_notice"))
        .when(F.col("_has_pay").isNull(), F.lit("no_payment"))
        .when(differs, F.lit("amount_differs"))
        .otherwise(F.lit("ok"))
    )
    return j.select(
        "txn_id", "payment_amount", F.coalesce("notices", F.lit(0)).cast("bigint").alias("notices"), status.alias("status")
    )


def refund_payment_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refund against its payment: no_payment, unknown, exceeds_payment, partial or full."""
    r = read_table(spark, tables_dir, "refund_ledger").select("txn_id", F.col("amount").alias("refund_amount"))
    p = read_table(spark, tables_dir, "pay_ledger").select(
        "txn_id", F.col("amount").alias("payment_amount"), F.lit(True).alias("_has_pay")
    )
    j = r.join(p, "txn_id", "left")
    ra, pa = F.col("refund_amount"), F.col("payment_amount")
    status = (
        F.when(F.col("_has_pay").isNull(), F.lit("no_payment"))
        .when(ra.isNull() | pa.isNull(), F.lit("unknown"))
        .when(ra > pa, F.lit("exceeds_payment"))
        .when(ra < pa, F.lit("partial"))
        .otherwise(F.lit("full"))
    )
    return j.select("txn_id", "refund_amount", "payment_amount", status.alias("status"))


def unlinked_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger payments that no bill reflects after linking: exceptions for manual handling."""
    bills = read_table(spark, tables_dir, "shop_bills")
    pay = read_table(spark, tables_dir, "pay_ledger")
    linked = reconcile.link_payments(bills, pay)
    reflected = (
        linked.where(F.col("payment_system_id") == DEFAULT.payment_system_id)
        .select("order_id", F.col("inet_ts").alias("payment_ts"))
        .where(F.col("order_id").isNotNull() & F.col("payment_ts").isNotNull())
        .distinct()
    )
    counts = bills.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("bills"))
    out = pay.join(reflected, ["order_id", "payment_ts"], "left_anti").join(counts, "order_id", "left")
    return out.select(
        "txn_id", "order_id", "amount", "payment_ts", F.coalesce("bills", F.lit(0)).cast("bigint").alias("bills")
    )


def linked_amount_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider-linked bills whose amount or time disagrees with the order's ledger payment."""
    bills = read_table(spark, tables_dir, "shop_bills").where(
        F.col("payment_system_id") == DEFAULT.payment_system_id
    )
    pay = read_table(spark, tables_dir, "pay_ledger").select("order_id", "net_amount", "payment_ts")
    j = bills.join(pay, "order_id")
    bad = ~F.col("inet_amount").eqNullSafe(F.col("net_amount")) | ~F.col("inet_ts").eqNullSafe(F.col("payment_ts"))
    return j.where(bad).select("bill_no", "order_id", "inet_amount", "net_amount", "inet_ts", "payment_ts")


def ambiguous_web_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web order numbers with two or more rows, which make their notices fail."""
    w = read_table(spark, tables_dir, "web_orders").where(F.col("order_id").isNotNull())
    return (
        w.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("bill_no").alias("bills"))
        .where(F.col("rows") >= 2)
    )


def order_id_rule_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments where the report's first-hash rule and the ledger's last-hash rule disagree."""
    p = read_table(spark, tables_dir, "pay_ledger").withColumn(
        "p2_order_id", first_hash_order_id(F.col("order_uid"))
    )
    return p.where(F.col("p2_order_id").isNull() | (F.col("p2_order_id") != F.col("order_id"))).select(
        "txn_id", "order_uid", "order_id", "p2_order_id"
    )


def key_violations(df: DataFrame, table: str, unique, filled) -> list[DataFrame]:
    """Repeated key values and null counts of ``table``.

    All unique columns are checked in one grouped pass over (column, value)
    pairs, so the table is shuffled once whatever the number of keys, and all
    NOT NULL columns in one global aggregate with partial counts.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value")) for c in unique])
        ).alias("k")
    ).select("k.*")
    repeated = (
        pairs.where(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit(table).alias("table_name"), "column_name", "key_value", F.lit("repeated").alias("reason"), "rows")
    )
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in filled])
    nulls = (
        counts.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in filled])).alias("n")
        )
        .select("n.*")
        .where(F.col("rows") > 0)
        .select(
            F.lit(table).alias("table_name"),
            "column_name",
            F.lit(None).cast("string").alias("key_value"),
            F.lit("null").alias("reason"),
            "rows",
        )
    )
    return [repeated, nulls]


def ledger_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key and NOT NULL violations of the four ledgers; empty when every check holds."""
    parts = []
    for table, (_schema, unique, filled) in LEDGERS.items():
        df = read_table(spark, tables_dir, table)
        parts += key_violations(df, table, unique, filled)
    return reduce(DataFrame.unionByName, parts)


def reissued_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions with two or more notices; whether their amounts differ (null is a value)."""
    n = read_table(spark, tables_dir, "notice_ledger").where(F.col("txn_id").isNotNull())
    g = n.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("notice_id").alias("first_notice_id"),
        F.max("notice_id").alias("last_notice_id"),
        (F.count_distinct("amount") + F.max(F.col("amount").isNull().cast("int"))).alias("_values"),
    )
    return g.where(F.col("notices") >= 2).select(
        "txn_id", "notices", "first_notice_id", "last_notice_id", (F.col("_values") > 1).alias("amounts_differ")
    )


def duplicate_receipt_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines loaded more than once for a transaction (equal txn, name, qty, price)."""
    i = read_table(spark, tables_dir, "receipt_items")
    return (
        i.groupBy("txn_id", "item_name", "qty", "price")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("item_id").alias("first_item_id"))
        .where(F.col("copies") >= 2)
    )


def receipt_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices whose receipt lines (qty x price, rounded half up) do not add up to the amount."""
    items = read_table(spark, tables_dir, "receipt_items")
    product = F.round(F.col("qty") * F.col("price"), 2)
    totals = items.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count(product).alias("_priced"),
        F.sum(product).alias("_sum"),
    )
    totals = totals.select(
        "txn_id",
        "item_lines",
        F.when(F.col("_priced") == F.col("item_lines"), F.col("_sum")).cast(D38).alias("items_total"),
    )
    n = read_table(spark, tables_dir, "notice_ledger").select("notice_id", "txn_id", "amount")
    j = n.join(totals, "txn_id")
    differs = F.col("items_total").isNull() | F.col("amount").isNull() | (F.col("items_total") != F.col("amount"))
    return j.where(differs).select("notice_id", "txn_id", "amount", "items_total", "item_lines")


def order_id_from_uid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's order rule applied to notices' payer identifiers, against their order number."""
    n = read_table(spark, tables_dir, "notice_ledger").where(F.col("order_uid").isNotNull())
    n = n.withColumn("uid_order_id", order_id_of(F.col("order_uid")))
    return n.select(
        "notice_id", "order_uid", "uid_order_id", "order_id", (F.col("uid_order_id") == F.col("order_id")).alias("matches")
    )


def last_month_batch(pay: DataFrame) -> DataFrame:
    """Payments of the last loaded month, June 2024, taken as the batch of the reports."""
    return pay.where(F.col("register_date").between(F.lit("2024-06-01").cast("date"), F.lit("2024-06-30").cast("date")))


def batch_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order numbers the last loaded month's payments mention, by the first-hash rule."""
    return reconcile.batch_order_ids(last_month_batch(read_table(spark, tables_dir, "pay_ledger")))


def bills_for_batch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills of the batch's orders as they stand before linking."""
    pay = read_table(spark, tables_dir, "pay_ledger")
    ids = reconcile.batch_order_ids(last_month_batch(pay))
    return reconcile.bills_for_orders(read_table(spark, tables_dir, "shop_bills"), ids)


def payments_for_batch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger payments of the batch's orders."""
    pay = read_table(spark, tables_dir, "pay_ledger")
    return reconcile.payments_for_orders(pay, reconcile.batch_order_ids(last_month_batch(pay)))


def reconcile_batch_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bill and payment pairs sharing an order number of the batch."""
    pay = read_table(spark, tables_dir, "pay_ledger")
    ids = reconcile.batch_order_ids(last_month_batch(pay))
    return reconcile.reconcile_orders(read_table(spark, tables_dir, "shop_bills"), pay, ids)


def link_payments_to_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills snapshot after applying the whole payments ledger to open internet bills."""
    return reconcile.link_payments(
        read_table(spark, tables_dir, "shop_bills"), read_table(spark, tables_dir, "pay_ledger")
    )


def mark_bills_paid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bills snapshot with paid status raised for every notice's unambiguous web order."""
    return reconcile.mark_bills_paid(
        read_table(spark, tables_dir, "shop_bills"),
        read_table(spark, tables_dir, "web_orders"),
        read_table(spark, tables_dir, "notice_ledger"),
    )


def order_status_events(spark: SparkSession, tables_dir: str, outbox_dir: str | None = None) -> DataFrame:
    """One paid-status event per notice whose order is not ambiguous, appended to the outbox.

    The outbox table (``<outbox_dir>/order_status_events``, by default in a fresh
    folder of the work area) gains one partition per call, named by a new run
    id; the result is that partition, the events this call emitted.
    """
    events = reconcile.order_status_events(
        read_table(spark, tables_dir, "notice_ledger"), read_table(spark, tables_dir, "web_orders")
    )
    outbox = f"{(outbox_dir or work_folder(spark, 'outbox')).rstrip('/')}/order_status_events"
    part = f"{outbox}/run_id={new_label()}"
    events.write.mode("errorifexists").parquet(part)
    return spark.read.schema(reconcile.EVENT_SCHEMA).parquet(part)


# SQL statements of the reports' results over the tables as views of the same
# names (ANSI SQL in DuckDB's dialect).  They are written from the reports'
# definitions, not from the DataFrame code, and serve as independent checks.

DAILY_REGISTER_TOTALS_SQL = """
SELECT register_date,
       count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total,
       CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_total,
       CAST(sum(CASE WHEN amount IS NOT NULL AND net_amount IS NOT NULL THEN amount - net_amount END)
            AS DECIMAL(38,2)) AS fee_total
FROM pay_ledger
GROUP BY register_date
"""

FEE_RATE_BY_TYPE_MONTH_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', payment_ts) AS DATE) AS month, payment_type,
         count(*) AS payments,
         CAST(sum(CASE WHEN amount IS NOT NULL AND net_amount IS NOT NULL THEN amount END) AS DECIMAL(38,2))
           AS amount_total,
         CAST(sum(CASE WHEN amount IS NOT NULL AND net_amount IS NOT NULL THEN amount - net_amount END)
           AS DECIMAL(38,2)) AS fee_total
  FROM pay_ledger
  GROUP BY 1, 2
)
SELECT month, payment_type, payments, amount_total, fee_total,
       CASE WHEN amount_total IS NULL OR amount_total = 0 THEN NULL
            ELSE CAST(fee_total AS DOUBLE) / CAST(amount_total AS DOUBLE) END AS fee_rate
FROM g
"""

PAYER_HISTORY_SQL = """
WITH p AS (
  SELECT lower(trim(CASE WHEN strpos(order_uid, ' #') > 0
                         THEN substr(order_uid, 1, strpos(order_uid, ' #') - 1)
                         ELSE order_uid END)) AS payer,
         amount, payment_ts
  FROM pay_ledger
)
SELECT payer, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total,
       min(payment_ts) AS first_payment_ts, max(payment_ts) AS last_payment_ts
FROM p
WHERE strpos(payer, '@') > 0
GROUP BY payer
"""

TOP_WALLETS_SQL = """
WITH w AS (
  SELECT wallet, count(*) AS payments, CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total
  FROM pay_ledger WHERE wallet IS NOT NULL GROUP BY wallet
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY amount_total DESC NULLS LAST, wallet ASC) AS INTEGER) AS rank,
         wallet, payments, amount_total
  FROM w
)
SELECT * FROM r WHERE rank <= 20
"""

PAYMENT_NOTICE_RECONCILIATION_SQL = """
WITH n AS (
  SELECT txn_id, count(*) AS notices FROM notice_ledger WHERE txn_id IS NOT NULL GROUP BY txn_id
), d AS (
  SELECT DISTINCT n.txn_id FROM notice_ledger n JOIN pay_ledger p ON p.txn_id = n.txn_id
  WHERE n.amount IS DISTINCT FROM p.amount
)
SELECT coalesce(p.txn_id, n.txn_id) AS txn_id, p.amount AS payment_amount, coalesce(n.notices, 0) AS notices,
       CASE WHEN n.txn_id IS NULL THEN 'no_notice'
            WHEN p.txn_id IS NULL THEN 'no_payment'
            WHEN d.txn_id IS NOT NULL THEN 'amount_differs'
            ELSE 'ok' END AS status
FROM pay_ledger p
FULL OUTER JOIN n ON p.txn_id = n.txn_id
LEFT JOIN d ON d.txn_id = coalesce(p.txn_id, n.txn_id)
"""

REFUND_PAYMENT_CHECK_SQL = """
SELECT r.txn_id, r.amount AS refund_amount, p.amount AS payment_amount,
       CASE WHEN p.txn_id IS NULL THEN 'no_payment'
            WHEN r.amount IS NULL OR p.amount IS NULL THEN 'unknown'
            WHEN r.amount > p.amount THEN 'exceeds_payment'
            WHEN r.amount < p.amount THEN 'partial'
            ELSE 'full' END AS status
FROM refund_ledger r LEFT JOIN pay_ledger p ON p.txn_id = r.txn_id
"""

LINK_PAYMENTS_TO_BILLS_SQL = """
WITH j AS (
  SELECT b.*, p.net_amount AS p_net, p.payment_ts AS p_ts,
         (coalesce(b.is_internet, false) AND NOT coalesce(b.is_paid, true)
          AND b.inet_amount IS NULL AND p.order_id IS NOT NULL) AS eligible
  FROM shop_bills b LEFT JOIN pay_ledger p ON p.order_id = b.order_id
)
SELECT bill_no, order_id, is_internet, is_paid,
       CASE WHEN eligible THEN p_net ELSE inet_amount END AS inet_amount,
       CASE WHEN eligible THEN p_ts ELSE inet_ts END AS inet_ts,
       CASE WHEN eligible THEN true ELSE notify END AS notify,
       CAST(CASE WHEN eligible THEN 3 ELSE payment_system_id END AS INTEGER) AS payment_system_id,
       status
FROM j
"""

UNLINKED_PAYMENTS_SQL = f"""
WITH linked AS ({LINK_PAYMENTS_TO_BILLS_SQL})
SELECT p.txn_id, p.order_id, p.amount, p.payment_ts,
       (SELECT count(*) FROM shop_bills b WHERE b.order_id = p.order_id) AS bills
FROM pay_ledger p
WHERE NOT EXISTS (
  SELECT 1 FROM linked l
  WHERE l.order_id = p.order_id AND l.payment_system_id = 3 AND l.inet_ts = p.payment_ts
)
"""

LINKED_AMOUNT_MISMATCH_SQL = """
SELECT b.bill_no, b.order_id, b.inet_amount, p.net_amount, b.inet_ts, p.payment_ts
FROM shop_bills b JOIN pay_ledger p ON p.order_id = b.order_id
WHERE b.payment_system_id = 3
  AND (b.inet_amount IS DISTINCT FROM p.net_amount OR b.inet_ts IS DISTINCT FROM p.payment_ts)
"""

AMBIGUOUS_WEB_ORDERS_SQL = """
SELECT order_id, count(*) AS "rows", count(DISTINCT bill_no) AS bills
FROM web_orders GROUP BY order_id HAVING count(*) >= 2
"""

ORDER_ID_RULE_DISAGREEMENT_SQL = """
WITH p AS (
  SELECT txn_id, order_uid, order_id,
         CASE WHEN regexp_matches(order_uid, ' #[0-9]')
              THEN TRY_CAST(trim(replace(split_part(order_uid, '#', 2), '"', '')) AS BIGINT) END AS p2_order_id
  FROM pay_ledger
)
SELECT * FROM p WHERE p2_order_id IS NULL OR p2_order_id <> order_id
"""

REISSUED_NOTICES_SQL = """
SELECT txn_id, count(*) AS notices, min(notice_id) AS first_notice_id, max(notice_id) AS last_notice_id,
       count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) > 1 AS amounts_differ
FROM notice_ledger WHERE txn_id IS NOT NULL
GROUP BY txn_id HAVING count(*) >= 2
"""

DUPLICATE_RECEIPT_ITEMS_SQL = """
SELECT txn_id, item_name, qty, price, count(*) AS copies, min(item_id) AS first_item_id
FROM receipt_items GROUP BY txn_id, item_name, qty, price HAVING count(*) >= 2
"""

RECEIPT_TOTAL_MISMATCH_SQL = """
WITH t AS (
  SELECT txn_id, count(*) AS item_lines,
         CASE WHEN count(*) = count(qty * price)
              THEN CAST(sum(round(qty * price, 2)) AS DECIMAL(38,2)) END AS items_total
  FROM receipt_items GROUP BY txn_id
)
SELECT n.notice_id, n.txn_id, n.amount, t.items_total, t.item_lines
FROM notice_ledger n JOIN t ON t.txn_id = n.txn_id
WHERE t.items_total IS NULL OR n.amount IS NULL OR t.items_total <> n.amount
"""

ORDER_ID_FROM_UID_SQL = """
WITH n AS (
  SELECT notice_id, order_uid, order_id,
         TRY_CAST(trim(CASE WHEN strpos(order_uid, ' #') > 0
                            THEN regexp_extract(order_uid, '(?s)^.* #(.*)$', 1)
                            ELSE order_uid END) AS INTEGER) AS uid32
  FROM notice_ledger WHERE order_uid IS NOT NULL
)
SELECT notice_id, order_uid, CAST(uid32 AS BIGINT) AS uid_order_id, order_id, uid32 = order_id AS matches
FROM n
"""

MARK_BILLS_PAID_SQL = """
WITH w AS (
  SELECT order_id, max(bill_no) AS bill_no FROM web_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) = 1
), m AS (
  SELECT DISTINCT w.bill_no FROM w JOIN notice_ledger n ON n.order_id = w.order_id WHERE w.bill_no IS NOT NULL
)
SELECT b.bill_no, b.order_id, b.is_internet, b.is_paid, b.inet_amount, b.inet_ts, b.notify, b.payment_system_id,
       CAST(CASE WHEN m.bill_no IS NOT NULL AND (b.status IS NULL OR b.status < 2) THEN 2 ELSE b.status END
            AS INTEGER) AS status
FROM shop_bills b LEFT JOIN m ON m.bill_no = b.bill_no
"""

ORDER_STATUS_EVENTS_SQL = """
WITH amb AS (
  SELECT order_id FROM web_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 2
)
SELECT n.notice_id, n.order_id, CAST(2 AS INTEGER) AS status
FROM notice_ledger n
WHERE n.order_id IS NULL OR n.order_id NOT IN (SELECT order_id FROM amb)
"""

# The order numbers June 2024's payments mention, by the first-hash rule.
BATCH_ORDER_IDS_SQL = """
SELECT DISTINCT order_id FROM (
  SELECT TRY_CAST(trim(replace(split_part(order_uid, '#', 2), '"', '')) AS BIGINT) AS order_id
  FROM pay_ledger
  WHERE register_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
    AND regexp_matches(order_uid, ' #[0-9]')
) WHERE order_id IS NOT NULL
"""

BILLS_FOR_BATCH_ORDERS_SQL = f"""
SELECT order_id, is_internet, is_paid, inet_amount
FROM shop_bills WHERE order_id IN ({BATCH_ORDER_IDS_SQL})
"""

PAYMENTS_FOR_BATCH_ORDERS_SQL = f"""
SELECT txn_id, order_uid, amount, currency, net_amount, payment_ts, wallet, description, payment_type,
       payment_purpose, register_date, order_id
FROM pay_ledger WHERE order_id IN ({BATCH_ORDER_IDS_SQL})
"""

RECONCILE_BATCH_ORDERS_SQL = f"""
SELECT b.order_id AS bill_order_id, p.order_id AS payment_order_id, b.is_internet, b.is_paid, b.inet_amount
FROM shop_bills b JOIN pay_ledger p ON p.order_id = b.order_id
WHERE b.order_id IN ({BATCH_ORDER_IDS_SQL})
"""

REFUND_TOTALS_BY_REGISTER_DAY_SQL = """
SELECT register_date, count(*) AS refunds,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount_total,
       CAST(sum(goods_amount) AS DECIMAL(38,2)) AS goods_total
FROM refund_ledger GROUP BY register_date
"""

OPEN_BILLS_WITHOUT_PAYMENT_SQL = """
SELECT b.bill_no, b.order_id, b.status
FROM shop_bills b
WHERE coalesce(b.is_internet, false) AND NOT coalesce(b.is_paid, true) AND b.inet_amount IS NULL
  AND b.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pay_ledger p WHERE p.order_id = b.order_id)
"""

NOTICE_REGISTER_LAG_SQL = """
SELECT n.notice_id, n.txn_id, n.payment_ts, p.register_date,
       CAST(p.register_date - CAST(n.payment_ts AS DATE) AS BIGINT) AS lag_days
FROM notice_ledger n JOIN pay_ledger p ON p.txn_id = n.txn_id
"""
