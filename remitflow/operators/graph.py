"""Connected groups of nodes that are tied to each other pair by pair."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.sources.tables import materialize, work_folder


def connected_groups(spark: SparkSession, ties: DataFrame) -> DataFrame:
    """node and root, its group's smallest node, of every node tied to another one in ``ties`` (a, b).

    Each round hangs every node's larger neighbours, then its smaller ones, on the
    smallest of them.  Chains of any length shrink to stars in a logarithmic number of
    rounds, and no group is ever brought together in one task.
    """
    folder, steps = work_folder(spark, "groups"), itertools.count()

    def save(pairs: DataFrame) -> DataFrame:
        return materialize(spark, pairs.where("a <> b").distinct(), folder, f"step-{next(steps)}")

    edges = save(ties.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = save(smaller.unionByName(lowest.select("a", F.col("low").alias("b"))))
        if stars.count() == edges.count() and stars.exceptAll(edges).isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = stars
