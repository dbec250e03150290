"""The landing folder: e-mailed provider messages, one file each.

Messages arrive either as a table with the ``binaryFile`` columns (``path``,
``modified_at``, ``length``, ``content``) or as files in a folder.  Each message
is one row, so parallelism comes from the number of files; all per-message work
below is a projection (no shuffle).
"""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.config import DEFAULT, Config
from remitflow.functions.text import decode_auto, decode_cp1251, normalize_newlines


def utc_time(moment: Column) -> Column:
    """A timestamp's wall-clock time in UTC, whatever zone the session is in."""
    seconds = (F.unix_micros(moment) / F.lit(Decimal(1_000_000))).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def open_landing_folder(spark: SparkSession, folder: str, glob: str = DEFAULT.name_glob) -> DataFrame:
    """The files of a folder (recursively) with the ``binaryFile`` columns.

    Opening lists the folder, and Spark keeps the list; what is read from the result
    does not list it again.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )


def landing_rows(opened: DataFrame, folder: str, since: datetime | None = None) -> DataFrame:
    """The files of an opened folder as the landing table's columns.

    ``path`` is made relative to ``folder`` so that it matches the table form.  Files
    modified before ``since`` (UTC) are left out, and their bytes are not read.
    """
    root = folder.rstrip("/") + "/"
    if since is not None:
        opened = opened.where(F.col("modificationTime") >= F.lit(since.replace(tzinfo=timezone.utc)))
    return opened.select(
        F.regexp_replace(F.col("path"), r"^.*?\Q" + root.split(":", 1)[-1] + r"\E", "").alias("path"),
        utc_time(F.col("modificationTime")).alias("modified_at"),
        F.col("length"),
        F.col("content"),
    )


def read_landing_folder(spark: SparkSession, folder: str, glob: str = DEFAULT.name_glob) -> DataFrame:
    """Landing files straight from a folder (recursively), as the landing table's columns."""
    return landing_rows(open_landing_folder(spark, folder, glob), folder)


def file_name(path) -> F.Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"[^/]*$", 0)


def glob_to_regex(glob: str) -> str:
    """A file-name glob with '*' (any run of characters) and '?' as a Java regex."""
    out = []
    for c in glob:
        if c == "*":
            out.append(".*")
        elif c == "?":
            out.append(".")
        else:
            out.append("\\" + c if not c.isalnum() else c)
    return "^" + "".join(out) + "$"


def is_scanned(config: Config = DEFAULT, prefix: str | None = None) -> Column:
    """Whether a landing file lies under the folder, has a matching name and is not empty."""
    prefix = config.inbox_prefix if prefix is None else prefix
    return (
        F.col("path").startswith(prefix)
        & file_name(F.col("path")).rlike(glob_to_regex(config.name_glob))
        & (F.col("length") > 0)
    )


def scan_landing(landing: DataFrame, config: Config = DEFAULT, prefix: str | None = None) -> DataFrame:
    """Inbox files a run reads: under the folder, name matching the glob, non-empty.

    Signature attachments, empty files and other folders are left out.  The
    filters are plain column predicates, so a Parquet landing table prunes them
    at the scan.
    """
    return landing.where(is_scanned(config, prefix))


def decode_messages(files: DataFrame) -> DataFrame:
    """Add ``encoding`` and ``text``: UTF-8 kept, anything else read as CP1251, CR LF made LF."""
    encoding, text = decode_auto(F.col("content"))
    return files.withColumn("encoding", encoding).withColumn("text", text)


def decode_legacy(files: DataFrame) -> DataFrame:
    """Old-layout registers are always CP1251."""
    return files.withColumn("encoding", F.lit("cp1251")).withColumn(
        "text", normalize_newlines(decode_cp1251(F.col("content")))
    )
