"""Reading the ledgers and business tables, and writing new table versions.

Tables live as Parquet under one folder, one ``<name>.parquet`` path each.  Reads
always select the declared schema's columns in order, so every job sees the same
types whatever the writer used, and Catalyst prunes unused columns at the scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow import schemas


#: Rows that one task sorts or groups, where the number of tasks follows the tables' size.
TASK_ROWS = 250_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table and cast it to its declared schema."""
    df = spark.read.parquet(table_path(folder, name))
    schema = schemas.TABLES.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast ``df`` to ``schema``; missing columns become typed nulls."""
    cols = set(df.columns)
    return df.select(
        [
            (F.col(f.name) if f.name in cols else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def task_count(*tables: DataFrame) -> int:
    """Into how many tasks to deal the rows of ``tables``, so that one's memory does not grow with them."""
    return 1 + sum(t.count() for t in tables) // TASK_ROWS


def work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one job's outputs inside the shared checkpoint folder.

    The folder comes from the session's ``spark.checkpoint.dir``, the shared
    storage every executor can reach; nothing is written to machine-local paths.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return f"{root.rstrip('/')}/remitflow/{label}-{uuid.uuid4().hex[:12]}"


def write_version(df: DataFrame, path: str, partition_by: str | None = None) -> str:
    """Write ``df`` as a new Parquet version at ``path`` (never a path a plan reads)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return path


def materialize(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` under ``folder`` and read it back, cutting the lineage.

    The read names the known schema, so no job is spent inferring it from the
    files' footers.
    """
    path = f"{folder.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def new_label() -> str:
    return uuid.uuid4().hex[:12]
