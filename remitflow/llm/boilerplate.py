"""Removing lines that many sites share.

A small HyperLogLog sketch per line counts the sites that carry it; sketches of
one line merge as they are aggregated, so a line on every page costs no more than
a rare one.  Where an estimate is too close to the threshold to trust, the line's
sites are counted exactly.  The first document with a shared line keeps it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.batches import saved
from remitflow.sources import tables

MIN_SITES = 5
#: log2 of a sketch's registers, and the relative error its estimates stay within.
SKETCH_BITS = 8
SKETCH_ERROR = 0.25


def _numbered_lines(text: Column) -> Column:
    """Lines as 'position:line', which makes repeated lines of a text distinct."""
    return F.transform(F.split(text, "\n"), lambda line, i: F.concat(i.cast("string"), F.lit(":"), line))


def _without_number(line: Column) -> Column:
    return line.substr(F.locate(":", line) + 1, F.length(line))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Hashes of lines on ``min_sites`` sites or more, each with the smallest doc_id that has it."""
    spread = saved(
        lines.sparkSession,
        lines.groupBy("line")
        .agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min("doc_id").alias("keeper"))
        .select("line", "keeper", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - SKETCH_ERROR)),
        "line-spread",
    )
    near = spread.where(F.col("sites") <= min_sites * (1 + SKETCH_ERROR))
    counted = (
        lines.join(near.select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.countDistinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    sure = spread.where(F.col("sites") > min_sites * (1 + SKETCH_ERROR))
    return sure.select("line", "keeper").unionByName(near.join(counted, "line").select("line", "keeper"))


def remove_shared_lines(documents: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` with cross-site boilerplate lines cut from ``text``, plus n_lines and n_removed.

    Lines are compared without outer spaces; blank lines stay.  A line on
    ``min_sites`` different ``source`` values or more stays only in the document
    with the smallest doc_id that has it (in each place there).  A null source is
    a site of its own.  Every row stays, even if no line is left; a null text
    stays null and has no lines.  Rows without a doc_id keep a shared line only
    if no row with a doc_id has it.
    """
    documents = documents.drop("n_lines", "n_removed")
    key = F.xxhash64("doc_id", "text")
    lines = (
        documents.select(
            key.alias("row_key"),
            "doc_id",
            F.coalesce("source", F.lit("")).alias("site"),
            F.explode(_numbered_lines(F.col("text"))).alias("numbered"),
        )
        .withColumn("content", F.trim(_without_number(F.col("numbered"))))
        .where("content <> ''")
        .withColumn("line", F.xxhash64("content"))
        .drop("content")
    )
    # Saved, so that Spark sees its size and moves the lines only if it is large.
    shared = saved(documents.sparkSession, shared_lines(lines, min_sites), "shared-lines")
    cuts = (
        lines.join(shared, "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("row_key").alias("cut_key"))
        .agg(F.collect_set("numbered").alias("cut_lines"))
    )
    cut = cuts["cut_lines"]
    kept = F.array_except(_numbered_lines(F.col("text")), cut)
    rest = F.array_join(F.transform(kept, _without_number), "\n")
    return documents.join(cuts, key == cuts["cut_key"], "left").select(
        *[
            F.when(cut.isNull(), F.col("text")).otherwise(rest).alias("text") if c == "text" else documents[c]
            for c in documents.columns
        ],
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size(cut), F.lit(0)).cast("long").alias("n_removed"),
    )


def boilerplate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that many sources share."""
    cleaned = remove_shared_lines(tables.read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")
