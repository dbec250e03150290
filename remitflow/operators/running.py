"""Running numbers and sums over long ordered tables, without sorting them in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.sources.tables import materialize, work_folder


def running_totals(spark: SparkSession, rows: DataFrame, group: str, order: Sequence[Column], value: str) -> DataFrame:
    """``rows`` with ``row_no`` (from 1) and ``total``, the sum of ``value`` up to the row, within each ``group``.

    Rows are range-partitioned by group and ``order``, so each partition holds a run of
    them.  What comes before a partition is one count and one sum per partition and group.
    A null ``value`` counts as zero; null is a group of its own.
    """
    ranged = rows.repartitionByRange(F.asc_nulls_first(group), *order).withColumn("_part", F.spark_partition_id())
    # Saved once, so that both uses below see the same partitions.
    ranged = materialize(spark, ranged, work_folder(spark, "running-totals"), "ranged")
    parts = ranged.groupBy("_part", F.col(group).alias("_group")).agg(F.count("*").alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        F.col("_part").alias("_p"), "_group",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before"),
    )
    here = Window.partitionBy("_part", group).orderBy(*order)
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = ranged.withColumn("_no", F.row_number().over(here)).withColumn("_so_far", F.coalesce(F.sum(value).over(so_far), F.lit(0)))
    joined = counted.join(before, (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_group")))
    return joined.select(
        *rows.columns,
        (F.col("_rows_before") + F.col("_no")).cast("long").alias("row_no"),
        (F.col("_sum_before") + F.col("_so_far")).cast("decimal(38,2)").alias("total"),
    )
