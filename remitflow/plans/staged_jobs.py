"""Export of the four ledgers as staged files, the text format loads and reports exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remitflow.sources.staged import SEPARATORS, read_staged, write_staged
from remitflow.sources.tables import read_table, work_folder

STAGED_TABLES = tuple(SEPARATORS)
_RESULT = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])


def export_staged(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each ledger of ``tables`` as a staged folder under ``folder``; rows written per ledger.

    Rows are counted as they are written; a name with a line break is one row.
    """
    counts = []
    for name in STAGED_TABLES:
        written = Observation(f"staged {name}")
        write_staged(tables[name].observe(written, F.count(F.lit(1)).alias("rows")), folder, name)
        counts.append((name, written.get["rows"]))
    return spark.createDataFrame(counts, _RESULT)


def write_staged_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export pay_ledger, refund_ledger, notice_ledger and receipt_items as staged files."""
    out = out_dir or work_folder(spark, "staged")
    tables = {n: read_table(spark, tables_dir, n) for n in STAGED_TABLES}
    return export_staged(spark, tables, out)


def read_staged_table(spark: SparkSession, folder: str, table: str, work_dir: str | None = None) -> DataFrame:
    """Typed rows of one staged folder; lines that do not fit are written to ``<work_dir>/corrupt``."""
    work = work_dir or work_folder(spark, "staged-read")
    rows, corrupt = read_staged(spark, folder, table, f"{work}/parsed")
    corrupt.write.mode("errorifexists").parquet(f"{work}/corrupt/{table}")
    return rows
