"""Jobs over the landing folder: scanning, decoding, routing and parsing messages.

A message is one row; decoding, routing and header reading are projections,
and rows come from ``posexplode`` inside the message's task.  Message content is
never shuffled: grouping by content uses a digest of it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.config import (
    DEFAULT,
    PAYMENT_ROWS_LABEL,
    PAYMENT_TITLE,
    REFUND_MARKER,
    REFUND_ROWS_LABEL,
    REFUND_TITLE,
    REGISTER_NO_LABEL,
    Config,
)
from remitflow.functions.text import decode_auto, lines
from remitflow.operators import archive, messages, notices, registers
from remitflow.sources import landing
from remitflow.sources.tables import read_table, work_folder, write_version


def inbox_messages(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Decoded and classified inbox files of the landing table."""
    lf = read_table(spark, tables_dir, "landing_files")
    return messages.classify_messages(landing.decode_messages(landing.scan_landing(lf, config)), config)


def legacy_messages(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    lf = read_table(spark, tables_dir, "landing_files")
    return landing.decode_legacy(landing.scan_landing(lf, config, prefix=config.legacy_prefix))


def scan_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inbox register and notice mail, without signature attachments and empty files."""
    lf = read_table(spark, tables_dir, "landing_files")
    return landing.scan_landing(lf).select("path", "modified_at", "length")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each inbox file's text: UTF-8 kept, else CP1251; CR LF made LF."""
    lf = read_table(spark, tables_dir, "landing_files")
    return landing.decode_messages(landing.scan_landing(lf)).select("path", "encoding", "text")


def classify_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route each inbox message: payments, refunds, notice or skipped."""
    return inbox_messages(spark, tables_dir).select("path", "kind")


def register_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header date of each payment or refund register."""
    m = inbox_messages(spark, tables_dir).where(F.col("kind").isin("payments", "refunds"))
    return messages.with_register_date(m).select("path", "kind", "register_date")


def message_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per inbox message, lines that look like payment rows and like refund rows."""
    lf = read_table(spark, tables_dir, "landing_files")
    return messages.line_counts(landing.decode_messages(landing.scan_landing(lf)))


def parse_payment_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payment rows of inbox payment registers, with ``error`` for rows that cannot load."""
    return registers.parse_payment_registers(inbox_messages(spark, tables_dir))


def parse_legacy_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payment rows of old-layout registers."""
    return registers.parse_legacy_registers(legacy_messages(spark, tables_dir))


def parse_refund_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed refund rows of inbox refund registers."""
    return registers.parse_refund_registers(inbox_messages(spark, tables_dir))


def parse_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per payment notice."""
    return notices.parse_notices(inbox_messages(spark, tables_dir))


def parse_notice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt rows of the notices' item lines with the transaction above them."""
    return notices.parse_notice_items(inbox_messages(spark, tables_dir)).drop("item_rank")


def number_notice_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids for new receipt item rows, rising in (path, line_no) order after the ledger's largest."""
    items = notices.parse_notice_items(inbox_messages(spark, tables_dir), bound_only=True)
    start = read_table(spark, tables_dir, "receipt_items").agg(F.coalesce(F.max("item_id"), F.lit(0))).scalar()
    numbered = notices.number_items(items, start)
    return numbered.select("path", "line_no", "item_id")


def _whole_number(text: Column) -> Column:
    """A number of digits only, outer spaces aside; else null."""
    return F.when(F.trim(text).rlike("^[0-9]+$"), F.trim(text).try_cast("bigint"))


def missing_numbers(numbers: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Per distinct ``register_no``, how many numbers lie between it and the next lower one.

    Neighbours are looked up within blocks of numbers; only the first number of a block
    needs the last one of the blocks before it, and there is one row per block for that.
    """
    numbers = numbers.where(F.col("register_no").isNotNull()).distinct().withColumn("block", F.floor(F.col("register_no") / block))
    blocks = numbers.groupBy("block").agg(F.max("register_no").alias("last"))
    blocks = blocks.select("block", F.lag("last").over(Window.orderBy("block")).alias("last_before"))
    lower = F.coalesce(F.lag("register_no").over(Window.partitionBy("block").orderBy("register_no")), F.col("last_before"))
    missing = F.coalesce(F.col("register_no") - lower - 1, F.lit(0)).cast("bigint")
    return numbers.join(blocks, "block").select("register_no", missing.alias("missing_before"))


def register_completeness(spark: SparkSession, tables_dir: str, config: Config = DEFAULT) -> DataFrame:
    """Per register file: stated against found rows, and the register numbers missing before its own."""
    msgs = inbox_messages(spark, tables_dir, config)
    title = F.regexp_extract("text", f"(?md)^((?:{PAYMENT_TITLE}|{REFUND_TITLE}).*)$", 1)
    titled = msgs.select("path", "text", title.alias("title")).where("title <> ''")
    is_payments = F.col("title").startswith(PAYMENT_TITLE)

    def labelled(label: str) -> Column:
        return F.regexp_extract("text", f"(?md)^{label}(.*)$", 1)

    def holding(mark: str) -> Column:
        return F.size(F.filter(lines(F.col("text")), lambda line: line.contains(mark)))

    found = titled.select(
        "path",
        F.when(is_payments, "payments").otherwise("refunds").alias("kind"),
        _whole_number(F.regexp_extract("title", f"{REGISTER_NO_LABEL}(.*)$", 1)).alias("register_no"),
        _whole_number(F.when(is_payments, labelled(PAYMENT_ROWS_LABEL)).otherwise(labelled(REFUND_ROWS_LABEL))).alias("stated_rows"),
        F.when(is_payments, holding(config.marker)).otherwise(holding(REFUND_MARKER)).cast("bigint").alias("found_rows"),
    )
    complete = F.coalesce(F.col("stated_rows") == F.col("found_rows"), F.lit(False))
    return found.join(missing_numbers(found.select("register_no")), "register_no", "left").select(
        "path", "kind", "register_no", "stated_rows", "found_rows", complete.alias("complete"), "missing_before"
    )


def landing_kinds(landing_files: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Every landing file with a monitoring kind: empty, legacy, attachment or its message kind."""
    _encoding, text = decode_auto(F.col("content"))
    kind = (
        F.when(F.col("length") == 0, F.lit("empty"))
        .when(F.col("path").startswith(config.legacy_prefix), F.lit("legacy"))
        .when(~F.coalesce(landing.is_scanned(config), F.lit(False)), F.lit("attachment"))
        .otherwise(messages.kind_of(text, config))
    )
    return landing_files.withColumn("kind", kind)


def landing_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per day and kind, for monitoring the mail feed."""
    lf = read_table(spark, tables_dir, "landing_files")
    k = landing_kinds(lf)
    return k.groupBy(F.to_date("modified_at").alias("arrival_date"), "kind").agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes")
    )


def resent_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of landing files whose bytes are identical (resent registers and notices).

    Files group by length and two independent digests of the content, so only
    small fixed-size keys are shuffled, never the content itself.
    """
    lf = read_table(spark, tables_dir, "landing_files").where(F.col("length") > 0)
    keyed = lf.select(
        "path", "length", F.sha2(F.col("content"), 256).alias("_sha"), F.xxhash64(F.col("content")).alias("_xx")
    )
    g = keyed.groupBy("length", "_sha", "_xx").agg(
        F.count(F.lit(1)).alias("copies"), F.min("path").alias("first_path"), F.sort_array(F.collect_list("path")).alias("paths")
    )
    return g.where(F.col("copies") >= 2).select("first_path", "copies", "paths")


def late_registers(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Registers that arrived ``min_days`` or more after their header date."""
    m = inbox_messages(spark, tables_dir).where(F.col("kind").isin("payments", "refunds"))
    m = messages.with_register_date(m).where(F.col("register_date").isNotNull())
    lateness = archive.age_days_between(F.col("register_date").cast("timestamp_ntz"), F.col("modified_at"))
    return (
        m.withColumn("lateness_days", lateness)
        .where(F.col("lateness_days") >= min_days)
        .select("path", "kind", "register_date", "modified_at", "lateness_days")
    )


def repeat_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders paid by two or more distinct transactions, ledger and landed registers together."""
    pay = read_table(spark, tables_dir, "pay_ledger").select("order_id", "txn_id")
    landed = (
        registers.parse_payment_registers(inbox_messages(spark, tables_dir))
        .where(F.col("error").isNull())
        .select("order_id", "txn_id")
    )
    # Distinct (order, transaction) pairs, then one grouped pass per order; the
    # distinct is partial per task, so a payment seen in many copies is
    # combined before it is shuffled.
    pairs = pay.unionByName(landed).where(F.col("order_id").isNotNull() & F.col("txn_id").isNotNull()).distinct()
    return (
        pairs.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("payments"), F.sort_array(F.collect_list("txn_id")).alias("txn_ids"))
        .where(F.col("payments") >= 2)
    )


ARCHIVE_RUN_TS = datetime(2025, 2, 1, 6, 0, 0)
RETENTION_AS_OF = datetime(2025, 3, 1, 0, 0, 0)


def archive_messages(spark: SparkSession, tables_dir: str, run_ts: datetime = ARCHIVE_RUN_TS) -> DataFrame:
    """Archive every inbox message with its kind and archive date; the text goes to a
    new archive version partitioned by archive date.  Input files are never touched."""
    m = messages.with_register_date(inbox_messages(spark, tables_dir))
    arch = archive.archive_messages(m, run_ts)
    # Contiguous (archive_date, path) ranges per task keep about one file per date.
    arch = arch.repartitionByRange("archive_date", "path")
    path = write_version(arch, work_folder(spark, "archive") + "/messages", partition_by="archive_date")
    return spark.read.parquet(path).select("path", "kind", "archived_at", "archive_date")


def expire_archive(spark: SparkSession, tables_dir: str, as_of: datetime = RETENTION_AS_OF, days: int = DEFAULT.retention_days) -> DataFrame:
    """Retention over the landing files taken as the archive (archived at arrival).

    The kept rows are written as the new archive version; the result lists every
    file with its age and whether it expired.
    """
    lf = read_table(spark, tables_dir, "landing_files")
    aged, kept, _expired = archive.expire_archive(lf, as_of, ts_col="modified_at", days=days)
    write_version(kept.drop("age_days", "expired"), work_folder(spark, "archive-kept") + "/messages")
    return aged.select("path", "age_days", "expired")


# SQL statements of the landing reports that need no text decoding, over the
# tables as views of the same names (DuckDB's dialect), as independent checks.

SCAN_LANDING_FILES_SQL = """
SELECT path, modified_at, length
FROM landing_files
WHERE starts_with(path, 'inbox/')
  AND strpos(regexp_extract(path, '[^/]*$'), 'payreg') > 0
  AND length > 0
"""

RESENT_MESSAGES_SQL = """
SELECT min(path) AS first_path, count(*) AS copies, list(path ORDER BY path) AS paths
FROM landing_files
WHERE length > 0
GROUP BY content
HAVING count(*) >= 2
"""

EXPIRE_ARCHIVE_SQL = """
WITH a AS (
  SELECT path,
         CAST(floor(datediff('microsecond', CAST(modified_at AS TIMESTAMP), TIMESTAMP '2025-03-01 00:00:00')
                    / 86400000000.0) AS BIGINT) AS age_days
  FROM landing_files
)
SELECT path, age_days, age_days > 60 AS expired FROM a
"""
