"""Exact top-k search over vectors by branch and bound.

Vectors become whole numbers, so scores are exact.  A task holds candidates by
dimension and adds up scores a block of dimensions at a time.  What the remaining
dimensions can still add is bounded by the two vectors' remaining lengths;
candidates that cannot reach any query's k-th best score drop out before the
next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitflow.llm.batches import saved
from remitflow.sources import tables

SCALE = 1024
NEIGHBOURS = 10
#: Queries sent to the tasks at a time.
QUERY_BLOCK = 16_384

_GROUP = 256
_CANDIDATES = 4096
_DIMENSIONS = 16


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which every partial score of ``a`` with ``b`` is exact."""
    most = np.sqrt((a.astype(float) ** 2).sum(1).max() * (b.astype(float) ** 2).sum(1).max())
    return np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64


def _rest_lengths(vectors: np.ndarray) -> np.ndarray:
    """For each block of dimensions, the length of each vector's part behind it."""
    squares = (vectors.astype(float) ** 2)[:, ::-1].cumsum(1)[:, ::-1]
    ends = range(_DIMENSIONS, vectors.shape[1] + _DIMENSIONS, _DIMENSIONS)
    return np.sqrt([squares[:, e] if e < vectors.shape[1] else np.zeros(len(vectors)) for e in ends])


class QueryGroup:
    """A few queries with the best candidates seen so far."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, k: int):
        self.rows, self.vectors, self.k = rows, vectors, k
        self.rest = _rest_lengths(vectors)
        self.least = np.full(len(rows), -np.inf)  # the k-th best score
        self.last = np.full(len(rows), np.iinfo(np.int64).max)  # and its vec_id
        self.best = [np.zeros(0, np.int64)] * 3  # query, score, vec_id

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rest: np.ndarray) -> None:
        kind = _exact_type(self.vectors, vectors)
        columns = np.ascontiguousarray(vectors.T.astype(kind))
        queries = self.vectors.astype(kind)
        alive = np.arange(len(ids))
        score = np.zeros((len(self.rows), len(ids)), kind)
        for i, start in enumerate(range(0, columns.shape[0], _DIMENSIONS)):
            part = slice(start, start + _DIMENSIONS)
            score += queries[:, part] @ columns[part]
            reach = score + self.rest[i][:, None] * rest[i][alive] * (1 + 1e-6)  # above rounding
            may = (reach >= self.least[:, None]).any(axis=0)
            if not may.all():
                alive, score, columns = alive[may], score[:, may], columns[:, may]
        better = (score > self.least[:, None]) | (
            (score == self.least[:, None]) & (ids[alive] < self.last[:, None])
        )
        better &= rows[alive] != self.rows[:, None]
        query, at = np.nonzero(better)
        if len(query):
            self._keep(query, score[query, at].astype(np.int64), ids[alive[at]])

    def _keep(self, *found: np.ndarray) -> None:
        query, score, ids = (np.concatenate(x) for x in zip(self.best, found, strict=True))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        self.best = [x[place < self.k] for x in (query, score, ids)]
        full = place == self.k - 1
        self.least[query[full]], self.last[query[full]] = score[full], ids[full]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as the rows of a matrix; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def nearest_vectors(embeddings: DataFrame, every: int = 100, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` highest inner products of each query vector with all other rows.

    Components x count as floor(1024 * x).  Queries are the rows whose vec_id is
    divisible by ``every``.  Returns query_id, rank from 1, vec_id and score; equal
    scores rank by vec_id.  Rows without a vec_id, and vectors that are null or hold
    a null or non-finite component, take no part.  A repeated row is a neighbour of
    its twin, and a repeated query is answered each time.  Vectors of different
    lengths are compared as if the shorter ended in zeros.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = saved(
        spark,
        embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
        ),
        "whole-vectors",
    )
    queries = vectors.where(F.col("vec_id") % every == 0)
    size = queries.agg(F.count("*").alias("n")).first().n
    width = vectors.agg(F.max(F.size("vector")).alias("n")).first().n or 0
    blocks = -(-size // QUERY_BLOCK)
    schema = "query_row long, query_id long, vec_id long, score long"
    found = spark.createDataFrame([], schema)
    for block in range(blocks if width else 0):
        part = queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not part.num_rows:
            continue
        rows, ids = (part[c].to_numpy() for c in ("row", "vec_id"))
        sent = spark.sparkContext.broadcast((rows, ids, _matrix(part["vector"].combine_chunks(), width)))
        found = found.unionByName(saved(spark, vectors.mapInArrow(_search(sent, width, k), schema), "neighbours"))
    ranked = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _search(sent, width: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_rows, query_ids, queries = sent.value
        groups = [
            QueryGroup(query_rows[i : i + _GROUP], queries[i : i + _GROUP], k)
            for i in range(0, len(query_rows), _GROUP)
        ]
        for batch in batches:
            for start in range(0, batch.num_rows, _CANDIDATES):
                part = batch.slice(start, _CANDIDATES)
                vectors = _matrix(part.column("vector"), width)
                rest = _rest_lengths(vectors)
                rows, ids = (part.column(c).to_numpy() for c in ("row", "vec_id"))
                for group in groups:
                    group.offer(rows, ids, vectors, rest)
        for i, group in enumerate(groups):
            query, score, ids = group.best
            at = query + i * _GROUP
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (query_rows[at], query_ids[at], ids, score)],
                ["query_row", "query_id", "vec_id", "score"],
            )

    return run


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of one in a hundred embeddings, among all."""
    return nearest_vectors(tables.read_table(spark, tables_dir, "embeddings"))
