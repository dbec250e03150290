"""Staged files: headerless delimited text, the format the loads and reports exchange.

Payments and refunds use ';', notices and receipt items '^'.  A null is an
empty unquoted field; a value is quoted (inner quotes doubled) when it is empty
or holds the separator, a quote, CR or LF; everything else, outer spaces
included, is written as is.  The writer formats each field with Spark
expressions and writes plain text lines, so the quoting rule is exactly this
one; the reader is Spark's CSV source in multi-line mode with a corrupt-record
column, so a line that does not fit the schema is reported, never dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow import schemas

SEPARATORS = {"pay_ledger": ";", "refund_ledger": ";", "notice_ledger": "^", "receipt_items": "^"}
CORRUPT = "_corrupt_record"
#: About 100 MB of text.
ROWS_PER_FILE = 1_000_000
# A null marker that never occurs in staged text, so only an unquoted empty field is null.
_NULL_MARK = "\u0001"


def _as_text(c: Column, dtype) -> Column:
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        base = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        micros = F.date_format(c, "SSSSSS")
        frac = F.regexp_replace(micros, "0+$", "")
        return F.when(c.isNull(), F.lit(None)).when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def _quoted(v: Column, sep: str) -> Column:
    needs = (v == "") | v.contains(sep) | v.contains('"') | v.contains("\r") | v.contains("\n")
    q = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, q).otherwise(v), F.lit(""))


def staged_lines(df: DataFrame, schema: T.StructType, sep: str) -> DataFrame:
    """One ``value`` text line per row in the staged format."""
    fields = [_quoted(_as_text(F.col(f.name), f.dataType), sep) for f in schema.fields]
    return df.select(F.concat_ws(sep, *fields).alias("value"))


def write_staged(df: DataFrame, folder: str, table: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write ``table`` rows as staged UTF-8 text files in their own folder; no header.

    A value may hold line breaks, so a reader cannot start inside a file and takes each one
    in a single task; files of at most ``rows_per_file`` rows let many tasks read a large ledger.
    """
    schema = schemas.TABLES[table]
    path = f"{folder.rstrip('/')}/{table}"
    staged_lines(df, schema, SEPARATORS[table]).write.mode("errorifexists").option("lineSep", "\n").option("maxRecordsPerFile", rows_per_file).text(path)
    return path


def read_staged(spark: SparkSession, folder: str, table: str, work_dir: str) -> tuple[DataFrame, DataFrame]:
    """(rows, corrupt): typed rows of a staged folder and the lines that did not fit.

    The parsed lines are saved once under ``work_dir`` and both results read
    that copy: the text is parsed a single time, and Spark allows a filter on
    the corrupt-record column only over saved parse results.
    """
    schema = schemas.TABLES[table]
    with_corrupt = T.StructType(list(schema.fields) + [T.StructField(CORRUPT, T.StringType(), True)])
    raw = (
        spark.read.schema(with_corrupt)
        .option("sep", SEPARATORS[table])
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("header", "false")
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .csv(f"{folder.rstrip('/')}/{table}")
    )
    parsed = f"{work_dir.rstrip('/')}/{table}"
    raw.write.mode("errorifexists").parquet(parsed)
    raw = spark.read.parquet(parsed)
    rows = raw.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    # Spark refuses a CSV scan whose only column is the corrupt record, so the
    # corrupt lines keep every column (typed fields that parsed, others null).
    corrupt = raw.where(F.col(CORRUPT).isNotNull())
    return rows, corrupt
