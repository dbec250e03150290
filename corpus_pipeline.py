"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` is what the stage
before it kept and ``sf_dir`` the folder of the other tables.  All stages but the last return the columns that they got, whatever
their names; repeated rows, null and empty texts pass unless a stage says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.batches import saved
from remitflow.llm.boilerplate import remove_shared_lines
from remitflow.llm.decontaminate import find_benchmark_passages
from remitflow.llm.near_duplicates import keep_one_of_each_group
from remitflow.llm.packing import pack
from remitflow.llm.quality import judge_quality
from remitflow.sources import tables


READ = ("doc_id", "text", "lang", "source")


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns that no stage reads in one, so that their names clash with nothing."""
    others = [c for c in docs.columns if c not in READ]
    packed = F.struct(*others) if others else F.lit(0)
    return docs.select(*[c for c in docs.columns if c in READ], packed.alias("other_columns"))


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that were packed."""
    return packed.select(*[F.col(c) if c in READ else F.col("other_columns").getField(c).alias(c) for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language; null and empty texts do."""
    packed = _packed(docs)
    labels = tables.read_table(spark, sf_dir, "labels")
    return _unpacked(judge_quality(packed, labels, carry=tuple(packed.columns)).where("accepted"), docs)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many sources share; n_chars follows the text."""
    cleaned = _unpacked(remove_shared_lines(_packed(docs)), docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of rows that agree in doc_id and text."""
    return _unpacked(keep_one_of_each_group(_packed(docs)), docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no sizeable part of a benchmark item."""
    packed = _packed(docs)
    benchmark = tables.read_table(spark, sf_dir, "benchmark")
    found = find_benchmark_passages(packed, benchmark, carry=tuple(packed.columns))
    return _unpacked(found.where(~F.col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences, as pieces of documents with their token ids."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", cut_boilerplate),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = tables.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
