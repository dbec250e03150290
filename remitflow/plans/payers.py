"""Payers across their e-mails and wallets: one identity each, and forgetting inactive ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow import schemas
from remitflow.operators.graph import connected_groups
from remitflow.plans.ledger_reports import payer_of
from remitflow.sources.tables import conform, materialize, read_table, read_tables, work_folder

D38 = "decimal(38,2)"
#: Payers without a payment since then are forgotten.
INACTIVE_SINCE = datetime(2024, 1, 1)


def _accounts(payments: DataFrame) -> DataFrame:
    """Payments with their payer's ``email`` and ``account`` (wallet), each null if unknown."""
    return payments.withColumn("email", payer_of(F.col("order_uid"))).withColumn("account", F.nullif("wallet", F.lit("")))


def identify_payers(spark: SparkSession, payments: DataFrame, out: str) -> DataFrame:
    """``payer`` of every pair of ``email`` and ``account`` that payments have.

    E-mails and wallets are nodes, and a payment with both ties them.  Pairs are distinct
    before they are joined, so a payer with very many payments is one row here.
    """
    pairs = _accounts(payments).select("email", "account").where("email is not null or account is not null").distinct()
    email, account = F.concat(F.lit("e"), "email"), F.concat(F.lit("w"), "account")
    pairs = materialize(spark, pairs.withColumn("node", F.coalesce(email, account)), out, "accounts")
    ties = pairs.where("email is not null and account is not null").select(email.alias("a"), account.alias("b"))
    return pairs.join(connected_groups(spark, ties), "node", "left").select("email", "account", F.coalesce("root", "node").alias("payer"))


def payer_identities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per payer, joined over all e-mails and wallets that payments tie together."""
    out = out_dir or work_folder(spark, "payers")
    payments = read_table(spark, tables_dir, "pay_ledger")
    by_account = _accounts(payments).groupBy("email", "account").agg(
        F.min("txn_id").alias("txn_id"), F.count("*").alias("payments"), F.sum("amount").alias("amount"),
        F.min("payment_ts").alias("first_ts"), F.max("payment_ts").alias("last_ts"),
    )
    payers = identify_payers(spark, payments, out)
    same = payers["email"].eqNullSafe(by_account["email"]) & payers["account"].eqNullSafe(by_account["account"])
    return by_account.join(payers.select("email", "account", "payer"), same).groupBy("payer").agg(
        F.min("txn_id").alias("payer_id"),
        F.sum("payments").cast("long").alias("payments"),
        F.array_sort(F.collect_set(by_account["email"])).alias("emails"),
        F.array_sort(F.collect_set(by_account["account"])).alias("wallets"),
        F.sum("amount").cast(D38).alias("amount_total"),
        F.min("first_ts").alias("first_payment_ts"),
        F.max("last_ts").alias("last_payment_ts"),
    ).drop("payer")


def forget_payers(spark: SparkSession, t: dict[str, DataFrame], out: str, cutoff: datetime = INACTIVE_SINCE) -> DataFrame:
    """Write the three ledgers without e-mails, wallets and phone numbers of payers inactive since ``cutoff``.

    Refunds and notices go with their payment; those without one, and payments without
    e-mail and wallet, are judged by their own time.  What has no known time is kept.
    Returns every row's ledger, id, whether it was forgotten and what is left of its
    personal fields.
    """
    limit = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    payments = _accounts(t["pay_ledger"])
    payers = identify_payers(spark, t["pay_ledger"], out)
    active = payments.groupBy("email", "account").agg(F.max("payment_ts").alias("latest"))
    same = active["email"].eqNullSafe(payers["email"]) & active["account"].eqNullSafe(payers["account"])
    last = active.join(payers, same).groupBy("payer").agg(F.max("latest").alias("latest"))
    gone = payers.join(last.where(F.col("latest") < limit), "payer").select(F.col("email").alias("e"), F.col("account").alias("a"), F.lit(True).alias("gone"))
    known = F.col("email").isNotNull() | F.col("account").isNotNull()
    judged = payments.join(gone, F.col("email").eqNullSafe(F.col("e")) & F.col("account").eqNullSafe(F.col("a")), "left")
    forgotten = F.coalesce(F.when(known, F.col("gone")).otherwise(F.col("payment_ts") < limit), F.lit(False))
    by_payment = materialize(spark, judged.withColumn("forgotten", forgotten).drop("gone", "e", "a", "email", "account"), out, "payments")

    followed = by_payment.select("txn_id", F.col("forgotten").alias("followed"))
    ledgers = {"payments": ("pay_ledger", by_payment)}
    for kind, name, time in (("refunds", "refund_ledger", "refund_ts"), ("notices", "notice_ledger", "payment_ts")):
        alone = F.coalesce(F.col(time) < limit, F.lit(False))
        rows = t[name].join(followed, "txn_id", "left").withColumn("forgotten", F.coalesce("followed", alone)).drop("followed")
        ledgers[kind] = (name, materialize(spark, rows, out, kind))

    result = None
    for kind, (name, rows) in ledgers.items():
        if "order_uid" in rows.columns:
            plain = F.when(F.col("forgotten"), F.col("order_id").cast("string")).otherwise(F.col("order_uid"))
            rows = rows.withColumn("order_uid", plain)
        for c in {"wallet", "phone_number"} & set(rows.columns):
            rows = rows.withColumn(c, F.when(~F.col("forgotten"), F.col(c)))
        conform(rows, schemas.TABLES[name]).write.parquet(f"{out}/{name}")
        left = [F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in ("order_uid", "wallet", "phone_number")]
        id_column = "notice_id" if kind == "notices" else "txn_id"
        part = rows.select(F.lit(kind).alias("ledger"), F.col(id_column).alias("id"), "forgotten", *left)
        result = part if result is None else result.unionByName(part)
    return result


def forget_inactive_payers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove the personal fields of payers inactive since INACTIVE_SINCE from all ledgers."""
    t = read_tables(spark, tables_dir, "pay_ledger", "refund_ledger", "notice_ledger")
    return forget_payers(spark, t, out_dir or work_folder(spark, "forgotten-payers"))
