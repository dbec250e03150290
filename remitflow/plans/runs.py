"""The daily run and its parts: route, parse, check, append, report, link, mark paid, archive.

Files form one run per arrival date; runs go in date order and each sees the
ledgers the earlier runs left.  The runs are not executed one by one: the
checked append resolves all runs at once (see ``operators.ledger``), and linking
and status raising are monotone and idempotent, so applying them once to the
final ledgers gives the bills the sequence of runs would leave.

Every output is a new folder under ``out_dir``: appended ledger rows (the
ledger is the old table plus these rows), rejects, reports, the bills snapshot,
status events and the archive.  Input files are never changed or deleted.
Intermediate results are written and read back, which cuts their lineage and
lets a lost executor recompute only the current stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow import schemas
from remitflow.config import DEFAULT, Config
from remitflow.functions.orders import first_hash_order_id
from remitflow.operators import ledger as ledger_ops
from remitflow.operators import messages as msg_ops
from remitflow.operators import notices as notice_ops
from remitflow.operators import archive, reconcile, registers, settlement
from remitflow.sources import landing
from remitflow.sources.tables import conform, materialize, read_tables, work_folder

RUN_TABLES = ("landing_files", "pay_ledger", "refund_ledger", "notice_ledger", "receipt_items", "shop_bills", "web_orders")
# The order in which files load: daily runs take a day's files by path, streams
# take every file as it arrived, so that batch boundaries change nothing.
DAILY_ORDER = ("run", "path")
ARRIVAL_ORDER = ("modified_at", "path")
# The run and arrival of a message, which its rows carry along.
RUN_COLUMNS = ("run", "modified_at")
PAYMENT_KEYS = ("txn_id", "order_id")
# One row per scanned inbox file in a run's outcome report.
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("archive_date", T.DateType()),
    ]
)
REFUND_KEYS = ("txn_id",)


def prepare_messages(landing_files: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Scanned inbox files, decoded and classified, with register date and run date, without their bytes."""
    m = msg_ops.classify_messages(landing.decode_messages(landing.scan_landing(landing_files, config)), config)
    m = m.drop("content")
    return msg_ops.with_register_date(m).withColumn("run", F.to_date("modified_at"))


def check_payments(spark, msgs, pay_ledger, config=DEFAULT, stop_on_error=True, out=None, order=DAILY_ORDER) -> DataFrame:
    """Checked payment rows; with ``out`` the parsed rows are saved once before the checks read them."""
    rows = registers.parse_payment_registers(msgs, config, RUN_COLUMNS)
    if out:
        rows = materialize(spark, rows, out, "payment_rows")
    return ledger_ops.check_files(spark, rows, pay_ledger, PAYMENT_KEYS, stop_on_error, order)


def check_refunds(spark, msgs, refund_ledger, stop_on_error=True, out=None, order=DAILY_ORDER) -> DataFrame:
    """Checked refund rows; with ``out`` the parsed rows are saved once before the checks read them."""
    rows = registers.parse_refund_registers(msgs, RUN_COLUMNS)
    if out:
        rows = materialize(spark, rows, out, "refund_rows")
    return ledger_ops.check_files(spark, rows, refund_ledger, REFUND_KEYS, stop_on_error, order)


def check_notice_messages(msgs, notice_ledger, web_orders, items=None, spark=None, out=None,
                          order=("path",)) -> tuple[DataFrame, DataFrame]:
    """(checked notices, item lines): one outcome per notice file.

    Files are taken in the ``order`` of these columns.  With
    ``spark`` and ``out`` the parsed notices are saved once, since the checks
    read them three times (keys against the ledger, owners, outcomes).
    """
    notice_msgs = msgs.where(F.col("kind") == "notice")
    if items is None:
        items = notice_ops.notice_item_lines(notice_msgs)
    parsed = notice_ops.parse_notices(notice_msgs, items, RUN_COLUMNS).withColumn("order", F.struct(*order))
    if out:
        parsed = materialize(spark, parsed, out, "notice_rows")
    return ledger_ops.check_notices(parsed, notice_ledger, web_orders).drop("order"), items


def accepted_rows(checked: DataFrame, schema) -> DataFrame:
    return conform(checked.where(F.col("outcome") == "accepted"), schema)


def accepted_items(items: DataFrame, checked_notices: DataFrame, receipt_items: DataFrame,
                   order=("path",)) -> DataFrame:
    """Items of accepted notices with ids continuing the ledger's largest id, in ``order`` of their files.

    Items without a transaction cannot enter the ledger; ``notice_rejects`` lists them.
    """
    acc = checked_notices.where(F.col("outcome") == "accepted").select("path", "run", "modified_at")
    items = items.where(F.col("txn_id").isNotNull())
    start = receipt_items.agg(F.coalesce(F.max("item_id"), F.lit(0))).scalar()
    return notice_ops.number_items(items.join(acc, "path"), start, order=tuple(order))


def register_rejects(checked: DataFrame, kind: str) -> DataFrame:
    return checked.where(F.col("outcome") != "accepted").select(
        F.lit(kind).alias("kind"), "path", F.col("line_no").cast("int").alias("line_no"), F.col("outcome").alias("reason")
    )


def notice_rejects(checked: DataFrame, items: DataFrame) -> DataFrame:
    """One reject per rejected notice file (no line number) and one per item line of it.

    Items without a transaction are rejected from accepted notices too ('null_key').
    """
    bad = checked.where(F.col("outcome") != "accepted").select("path", F.col("outcome").alias("reason"))
    files = bad.select(F.lit("notice").alias("kind"), "path", F.lit(None).cast("int").alias("line_no"), "reason")
    lines = items.join(bad, "path").select(F.lit("notice").alias("kind"), "path", "line_no", "reason")
    accepted = checked.where(F.col("outcome") == "accepted").select("path")
    unbound = items.where(F.col("txn_id").isNull()).join(accepted, "path", "left_semi")
    return files.unionByName(lines).unionByName(
        unbound.select(F.lit("notice").alias("kind"), "path", "line_no", F.lit("null_key").alias("reason"))
    )


def batch_reports(bills: DataFrame, payments: DataFrame, batch: DataFrame, legacy: bool = False,
                  paid_in: DataFrame | None = None, first_run: date | None = None) -> dict[str, DataFrame]:
    """The three batch reports per run: bills and payments of the orders the batch
    mentions (first-hash rule) and their pairs; bills as they stand before the run links.

    ``paid_in`` names the run that loaded a payment: earlier runs' reports leave it out,
    and later ones show its bill as linked.  Payments that were in the ledger before all
    runs are linked by ``first_run``."""
    ids = batch.select("run", first_hash_order_id(F.col("order_uid"), legacy=legacy).alias("order_id")).where(
        F.col("order_id").isNotNull()
    ).distinct()
    b = bills.join(ids, "order_id")
    p = payments.join(ids.select("order_id").distinct(), "order_id", "left_semi")
    if paid_in is not None:
        p = p.join(paid_in, "txn_id", "left").withColumn("paid_in", F.coalesce("paid_in", F.lit(first_run)))
        b = reconcile.amounts_as_of_run(b, p)
        p = p.join(ids, "order_id").where(F.col("paid_in") <= F.col("run"))
    else:
        p = p.join(ids, "order_id")
    b = b.select("run", "order_id", "is_internet", "is_paid", "inet_amount")
    p = p.select("run", *[f.name for f in schemas.PAYMENTS.fields])
    pairs = b.join(p.select("run", "order_id"), ["run", "order_id"]).select(
        "run",
        F.col("order_id").alias("bill_order_id"),
        F.col("order_id").alias("payment_order_id"),
        "is_internet",
        "is_paid",
        "inet_amount",
    )
    return {"bills_for_batch_orders": b, "payments_for_batch_orders": p, "reconcile_batch_orders": pairs}


def _archive_date() -> Column:
    """A register's own date where it has one, else the day the message arrived."""
    is_register = F.col("kind").isin("payments", "refunds")
    return F.coalesce(F.when(is_register, F.col("register_date")), F.to_date("modified_at"))


def file_outcomes(msgs: DataFrame, pay_checked: DataFrame, ref_checked: DataFrame, notice_checked: DataFrame) -> DataFrame:
    """One row per scanned file: kind, outcome, rows loaded and archive date."""

    def per_file(checked):
        return checked.groupBy("path").agg(
            F.sum((F.col("outcome") == "accepted").cast("long")).alias("_acc"),
            F.count(F.lit(1)).alias("_rows"),
            F.max((F.col("outcome") == "not_attempted").cast("int")).alias("_na"),
        )

    regs = per_file(pay_checked).unionByName(per_file(ref_checked))
    nts = notice_checked.select(
        "path",
        (F.col("outcome") == "accepted").cast("long").alias("_acc"),
        F.lit(1).cast("long").alias("_rows"),
        F.lit(0).alias("_na"),
    )
    res = msgs.select("path", "kind", "modified_at", "register_date").join(regs.unionByName(nts), "path", "left")
    outcome = (
        F.when(F.col("kind") == "skipped", F.lit("skipped"))
        .when(F.col("_acc") == F.col("_rows"), F.lit("loaded"))
        .when(F.col("_na") == 1, F.lit("not_attempted"))
        .otherwise(F.lit("rejected"))
    )
    return res.select(
        "path",
        "kind",
        outcome.alias("outcome"),
        F.when(outcome == "loaded", F.col("_acc")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        _archive_date().alias("archive_date"),
    )


def daily_checks(spark: SparkSession, t: dict, out: str, config: Config = DEFAULT, stop_on_error: bool = True,
                 order=DAILY_ORDER):
    """Prepared messages and the checked rows of every message kind, each written under ``out``."""
    msgs = materialize(spark, prepare_messages(t["landing_files"], config), out, "messages")
    pay = materialize(
        spark, check_payments(spark, msgs, t["pay_ledger"], config, stop_on_error, out, order), out, "payment_checks"
    )
    ref = materialize(spark, check_refunds(spark, msgs, t["refund_ledger"], stop_on_error, out, order), out, "refund_checks")
    items = materialize(spark, notice_ops.notice_item_lines(msgs.where(F.col("kind") == "notice")), out, "notice_items")
    notices, _ = check_notice_messages(msgs, t["notice_ledger"], t["web_orders"], items, spark, out, order)
    notices = materialize(spark, notices, out, "notice_checks")
    return msgs, pay, ref, notices, items


def run_daily(spark: SparkSession, t: dict, out: str, config: Config = DEFAULT, stop_on_error: bool = True,
              run_ts: datetime | None = None, order=DAILY_ORDER, batch_id: int | None = None) -> dict[str, DataFrame]:
    """The daily run over ``t`` (tables by name); writes every output under ``out``.

    With the ``batch_id`` of a stream only the changed bills are written, not all of them.
    """
    msgs, pay, ref, notices, items = daily_checks(spark, t, out, config, stop_on_error, order)
    new_pay = materialize(spark, accepted_rows(pay, schemas.PAYMENTS), out, "appended/pay_ledger")
    paid_in = pay.where(F.col("outcome") == "accepted").select("txn_id", F.col("run").alias("paid_in"))
    new_ref = materialize(spark, accepted_rows(ref, schemas.REFUNDS), out, "appended/refund_ledger")
    new_notices = materialize(spark, accepted_rows(notices, schemas.NOTICES), out, "appended/notice_ledger")
    new_items = accepted_items(items, notices, t["receipt_items"], order)
    new_items = materialize(spark, conform(new_items, schemas.RECEIPT_ITEMS), out, "appended/receipt_items")
    rejects = register_rejects(pay, "payments").unionByName(register_rejects(ref, "refunds")).unionByName(
        notice_rejects(notices, items)
    )
    rejects = materialize(spark, rejects, out, "rejects")

    payments = t["pay_ledger"].unionByName(new_pay)
    batch = pay.where(F.col("outcome") == "accepted").select("run", "order_uid")
    # The reports carry their run as a column; one folder per run would only
    # multiply small files.
    first_run = msgs.agg(F.min("run")).first()[0]
    for name, df in batch_reports(t["shop_bills"], payments, batch, paid_in=paid_in, first_run=first_run).items():
        df.write.parquet(f"{out}/reports/{name}")

    if batch_id is None:
        linked = reconcile.link_payments(t["shop_bills"], payments, config)
        bills = reconcile.mark_bills_paid(linked, t["web_orders"], new_notices, config)
        bills = materialize(spark, bills, out, "shop_bills")
    else:
        bills = reconcile.changed_bills(t["shop_bills"], payments, t["web_orders"], new_notices, config)
        bills = materialize(spark, bills.withColumn("batch", F.lit(batch_id).cast("long")), out, "changed_bills")
    events = materialize(
        spark, reconcile.order_status_events(new_notices, t["web_orders"], config), out, "order_status_events"
    )

    outcomes = materialize(spark, file_outcomes(msgs, pay, ref, notices), out, "file_outcomes")
    stamp = archive.wall_time(run_ts) if run_ts else F.col("modified_at")
    archived = msgs.select(
        "path", "kind", stamp.alias("archived_at"), _archive_date().alias("archive_date"), "encoding", "text"
    )
    # Contiguous (archive_date, path) ranges per task: about one file per date
    # instead of one per date and task, and a large date still spans tasks.
    archived.repartitionByRange("archive_date", "path").write.partitionBy("archive_date").parquet(f"{out}/archive")
    return {
        "file_outcomes": outcomes,
        "pay_ledger": new_pay,
        "refund_ledger": new_ref,
        "notice_ledger": new_notices,
        "receipt_items": new_items,
        "rejects": rejects,
        "shop_bills": bills,
        "order_status_events": events,
        "payment_checks": pay,
        "refund_checks": ref,
        "notice_checks": notices,
    }


def with_earlier_runs(spark: SparkSession, t: dict, earlier: Sequence[str]) -> dict:
    """Tables ``t`` as the daily runs with the output folders ``earlier``, oldest first, left them."""
    if not earlier:
        return t
    t = dict(t)
    for name in ("pay_ledger", "refund_ledger", "notice_ledger", "receipt_items"):
        rows = spark.read.schema(schemas.TABLES[name]).parquet(*[f"{folder}/appended/{name}" for folder in earlier])
        t[name] = t[name].unionByName(rows)
    t["shop_bills"] = spark.read.schema(schemas.BILLS).parquet(f"{earlier[-1]}/shop_bills")
    return t


def daily_register_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       mail_folder: str | None = None, earlier: Sequence[str] = ()) -> DataFrame:
    """The daily runs over the landing table; one outcome row per scanned inbox file.

    With ``mail_folder`` the messages are that folder's files instead.  ``earlier``
    names the output folders of previous calls, oldest first: their appended rows and
    the last one's bills count as part of the tables.
    """
    out = out_dir or work_folder(spark, "daily-run")
    t = read_tables(spark, tables_dir, *[n for n in RUN_TABLES if n != "landing_files" or not mail_folder])
    if mail_folder:
        t["landing_files"] = landing.read_landing_folder(spark, mail_folder)
    return run_daily(spark, with_earlier_runs(spark, t, earlier), out)["file_outcomes"]


def bills_settled_by_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Which bills each daily run linked to a payment or raised to paid, with amount and status after the run."""
    out = out_dir or work_folder(spark, "settled-bills")
    t = read_tables(spark, tables_dir, *RUN_TABLES)
    msgs, pay, _refunds, notices, _items = daily_checks(spark, t, out)
    accepted = F.col("outcome") == "accepted"
    columns = ("order_id", "net_amount", "payment_ts", "run")
    # Payments that were in the ledger before are linked by the first run.
    first_run = msgs.agg(F.min("run")).first()[0]
    before = t["pay_ledger"].withColumn("run", F.lit(first_run).cast("date")).select(*columns)
    payments = before.where(F.col("run").isNotNull()).unionByName(pay.where(accepted).select(*columns))
    return settlement.bills_settled_by_runs(t["shop_bills"], payments, t["web_orders"], notices.where(accepted).select("order_id", "run"))


def reject_reasons_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rejected rows of the daily run by message kind and reason (notices count per file)."""
    out = out_dir or work_folder(spark, "reject-summary")
    t = read_tables(spark, tables_dir, *RUN_TABLES)
    _msgs, pay, ref, notices, items = daily_checks(spark, t, out)
    rej = register_rejects(pay, "payments").unionByName(register_rejects(ref, "refunds")).unionByName(
        notices.where(F.col("outcome") != "accepted").select(
            F.lit("notice").alias("kind"), "path", F.lit(None).cast("int").alias("line_no"), F.col("outcome").alias("reason")
        )
    )
    return rej.groupBy("kind", "reason").agg(
        F.count(F.lit(1)).alias("rejects"), F.count_distinct("path").alias("files")
    )


def _append_checked(spark, tables_dir, out_dir, kind):
    out = out_dir or work_folder(spark, f"append-{kind}")
    names = {"payments": ("landing_files", "pay_ledger"), "refunds": ("landing_files", "refund_ledger")}[kind]
    t = read_tables(spark, tables_dir, *names)
    msgs = materialize(spark, prepare_messages(t["landing_files"]), out, "messages")
    if kind == "payments":
        checked = materialize(spark, check_payments(spark, msgs, t["pay_ledger"], out=out), out, "checks")
        materialize(spark, accepted_rows(checked, schemas.PAYMENTS), out, "appended/pay_ledger")
    else:
        checked = materialize(spark, check_refunds(spark, msgs, t["refund_ledger"], out=out), out, "checks")
        materialize(spark, accepted_rows(checked, schemas.REFUNDS), out, "appended/refund_ledger")
    materialize(spark, register_rejects(checked, kind), out, "rejects")
    return checked


def append_payments_checked(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked, file-atomic append of inbox payment register rows; outcome per parsed line."""
    c = _append_checked(spark, tables_dir, out_dir, "payments")
    return c.select("path", "line_no", "txn_id", "order_id", "outcome")


def append_refunds_checked(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked, file-atomic append of inbox refund register rows; outcome per parsed line."""
    c = _append_checked(spark, tables_dir, out_dir, "refunds")
    return c.select("path", "line_no", "txn_id", "outcome")


def load_notice_batch(spark: SparkSession, msgs: DataFrame, t: dict, out: str, with_bills: bool = False,
                      order=("path",)):
    """Check and append the notice messages ``msgs`` against the tables ``t``; write outputs under ``out``.

    Returns (checked notices, appended items, appended notices).  A notice and its
    items are accepted or rejected together; items continue the ledger's ids.
    """
    msgs = materialize(spark, msgs.where(F.col("kind") == "notice"), out, "messages")
    items = materialize(spark, notice_ops.notice_item_lines(msgs), out, "notice_items")
    notices, _ = check_notice_messages(msgs, t["notice_ledger"], t["web_orders"], items, spark, out, order)
    notices = materialize(spark, notices, out, "notice_checks")
    new_notices = materialize(spark, accepted_rows(notices, schemas.NOTICES), out, "appended/notice_ledger")
    new_items = accepted_items(items, notices, t["receipt_items"], order)
    new_items = materialize(spark, conform(new_items, schemas.RECEIPT_ITEMS), out, "appended/receipt_items")
    materialize(spark, notice_rejects(notices, items), out, "rejects")
    if with_bills:
        bills = reconcile.mark_bills_paid(t["shop_bills"], t["web_orders"], new_notices)
        materialize(spark, bills, out, "shop_bills")
    return notices, new_items, new_notices


def _notice_run(spark, tables_dir, out, with_bills: bool):
    names = ("landing_files", "notice_ledger", "receipt_items", "web_orders") + (("shop_bills",) if with_bills else ())
    t = read_tables(spark, tables_dir, *names)
    notices, new_items, new_notices = load_notice_batch(spark, prepare_messages(t["landing_files"]), t, out, with_bills)
    return notices, new_items, new_notices, t


def append_notices_checked(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checked append of notices with their items; one outcome row per notice file."""
    out = out_dir or work_folder(spark, "append-notices")
    notices, _items, _new, _t = _notice_run(spark, tables_dir, out, with_bills=False)
    lines = spark.read.parquet(f"{out}/notice_items").where(F.col("txn_id").isNotNull())
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("items"))
    return notices.select("path", "notice_id", "outcome").join(counts, "path", "left").select(
        "path",
        "notice_id",
        "outcome",
        F.when(F.col("outcome") == "accepted", F.coalesce(F.col("items"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("items"),
    )


def notice_status_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load notices and items, raise their bills to paid and emit one status event per loaded notice."""
    out = out_dir or work_folder(spark, "notice-run")
    _notices, _items, new_notices, t = _notice_run(spark, tables_dir, out, with_bills=True)
    events = reconcile.order_status_events(new_notices, t["web_orders"])
    return materialize(spark, events, out, "order_status_events")


def legacy_register_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                             config: Config = DEFAULT) -> DataFrame:
    """Load old-layout registers of early 2023 in path order as one run, then relink all payments."""
    out = out_dir or work_folder(spark, "legacy-backfill")
    t = read_tables(spark, tables_dir, "landing_files", "pay_ledger", "shop_bills")
    msgs = landing.decode_legacy(landing.scan_landing(t["landing_files"], config, prefix=config.legacy_prefix))
    msgs = msgs.drop("content").withColumn("run", F.lit(0)).withColumn(
        "register_date", msg_ops.register_date(F.col("text"), (msg_ops.PAYMENT_DATE_LABEL,))
    )
    msgs = materialize(spark, msgs, out, "messages")
    rows = materialize(spark, registers.parse_legacy_registers(msgs, config, RUN_COLUMNS), out, "rows")
    checked = materialize(spark, ledger_ops.check_files(spark, rows, t["pay_ledger"], PAYMENT_KEYS, True), out, "checks")
    new_pay = materialize(spark, accepted_rows(checked, schemas.PAYMENTS), out, "appended/pay_ledger")
    materialize(spark, register_rejects(checked, "payments"), out, "rejects")
    payments = t["pay_ledger"].unionByName(new_pay)
    batch = checked.where(F.col("outcome") == "accepted").select("run", "order_uid")
    for name, df in batch_reports(t["shop_bills"], payments, batch, legacy=True).items():
        df.write.parquet(f"{out}/reports/{name}")
    materialize(spark, reconcile.link_payments(t["shop_bills"], payments, config), out, "shop_bills")
    per_file = checked.groupBy("path").agg(
        F.sum((F.col("outcome") == "accepted").cast("long")).alias("_acc"),
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("outcome") == "not_attempted").cast("int")).alias("_na"),
    )
    res = msgs.select("path", "register_date").join(per_file, "path", "left")
    outcome = (
        F.when(F.col("_rows").isNull() | (F.col("_acc") == F.col("_rows")), F.lit("loaded"))
        .when(F.col("_na") == 1, F.lit("not_attempted"))
        .otherwise(F.lit("rejected"))
    )
    return res.select(
        "path",
        "register_date",
        outcome.alias("outcome"),
        F.when(outcome == "loaded", F.coalesce(F.col("_acc"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )
