"""Groups of near-duplicate documents: an exact Jaccard join on word shingles.

Three steps leave ever fewer documents to compare.

1. Shingles are dealt to buckets by hash.  A document with too few shingles that
   occur anywhere else cannot be similar enough to any other and is done.
2. The rest are grouped with the document they share most with.  Each bucket holds
   its part of a matrix of shingles and groups, each group standing for the union
   of its members' shingles.  A document's overlap with a group's union bounds its
   overlap with every member, so only groups that reach the threshold are opened.
3. Opened groups compare their documents exactly, in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.batches import pieces, saved, texts_of
from remitflow.sources import tables

SHINGLE_WORDS = 5
#: Documents link at this percentage of common among all their shingles.
SIMILAR_PERCENT = 75
#: Bytes of text whose shingles one bucket takes on average, and bytes of shingles in a block; a task compares two blocks.
BUCKET_BYTES = 16 << 20
BLOCK_BYTES = 32 << 20
#: Bytes that a document takes besides its shingles.
DOC_BYTES = 128
#: Above the class of any size; a group's number ends in its documents' class.
SIZE_CLASSES = 128

_ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64
)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; a shorter text is one shingle."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total += _mixed(hashes[i : len(words) - width + 1 + i] + _ODD[i]) * _ODD[i]
    return np.unique(_mixed(total))


def _needed(size: np.ndarray) -> np.ndarray:
    """Shingles that a document must share with one that it links to."""
    return -(-size * SIMILAR_PERCENT // 100)


_DEALT = "bucket int, part long, docs binary, sizes binary, tokens binary, common binary, own binary"


def _deal(docs: np.ndarray, tokens: np.ndarray, owner: np.ndarray, buckets: int, part: int = 0, common=(), own=b"") -> pa.RecordBatch:
    """Shingles of a few documents by bucket, in the documents' order: one row for each bucket that has any.

    A row names only the documents that have shingles in its bucket, so what is sent grows
    with the shingles and not with the number of buckets.  ``part`` numbers these documents,
    for putting their buckets' results together.  ``common`` shingles go along without an
    owner; ``own`` is sent once, to any bucket.  A bucket sees 32 bits of a hash besides its
    own number: a rare chance match only lets a document through to the exact comparison.
    """
    def by_bucket(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bucket = ((values >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        return order, bucket[order]

    common = np.asarray(common, np.uint64)
    (order, bucket), (others, other_bucket) = by_bucket(tokens), by_bucket(common)
    low, owner, shared = tokens.astype(np.uint32)[order], owner[order], common.astype(np.uint32)[others]
    home = part % buckets
    filled = np.unique(np.concatenate([bucket, other_bucket, np.full(int(bool(own)), home)]))
    rows = []
    for b, start, stop, first, last in zip(
        filled.tolist(),
        np.searchsorted(bucket, filled), np.searchsorted(bucket, filled, "right"),
        np.searchsorted(other_bucket, filled), np.searchsorted(other_bucket, filled, "right"),
        strict=True,
    ):
        present, sizes = np.unique(owner[start:stop], return_counts=True)
        rows.append(
            (b, part, docs[present].tobytes(), sizes.astype(np.int32).tobytes(), low[start:stop].tobytes(), shared[first:last].tobytes(), own if b == home else b"")
        )
    types = [pa.int32(), pa.int64()] + [pa.binary()] * 5
    names = [c.split()[0] for c in _DEALT.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _joined(values: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def _deal_texts(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Numbered by place, as rows may repeat; mixing keeps numbers distinct and spreads them over buckets.
        places = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for piece in pieces(batch, "text"):
                part = int(_mixed(np.array([next(places)], np.uint64)).view(np.int64)[0])
                sets = [shingles(t) for t in texts_of(piece.column("text"))]
                size = np.array([len(s) for s in sets])
                owner = np.repeat(np.arange(len(sets)), size)
                found, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
                # Shingles that repeat right here are settled; other places need to see them only once.
                repeats = times[place] > 1
                settled = np.bincount(owner[repeats], minlength=len(sets))
                own = np.stack([piece.column("row_key").to_numpy(), size, settled]).tobytes()
                places_here = np.arange(len(sets), dtype=np.int32)
                yield _deal(places_here, found[place[~repeats]], owner[~repeats], buckets, part, common=found[times > 1], own=own)

    return run


def _count_repeated(bucket: pd.DataFrame) -> pd.DataFrame:
    """Per part: how many of its documents' shingles in this bucket occur elsewhere."""
    tokens = _joined(bucket["tokens"], np.uint32)
    _, place, times = np.unique(
        np.concatenate([tokens, *(np.unique(np.frombuffer(c, np.uint32)) for c in bucket["common"])]),
        return_inverse=True,
        return_counts=True,
    )
    repeated = np.append(0, np.cumsum(times[place[: len(tokens)]] > 1))
    sizes = _joined(bucket["sizes"], np.int32)
    ends = np.cumsum(sizes)
    counts = (repeated[ends] - repeated[ends - sizes]).astype(np.int32)
    cuts = np.cumsum([len(d) // 4 for d in bucket["docs"]])[:-1]
    return pd.DataFrame(
        {"part": bucket["part"], "docs": bucket["docs"], "counts": [c.tobytes() for c in np.split(counts, cuts)], "own": bucket["own"]}
    )


def _sum_parts(part: pd.DataFrame) -> pd.DataFrame:
    keys, size, settled = np.frombuffer(max(part["own"], key=len), np.int64).reshape(3, -1)
    repeated = settled.copy()
    for docs, counts in zip(part["docs"], part["counts"], strict=True):
        repeated[np.frombuffer(docs, np.int32)] += np.frombuffer(counts, np.int32)
    return pd.DataFrame({"row_key": keys, "n_shingles": size, "repeated": repeated})


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            sets = [shingles(t).tobytes() for t in texts_of(piece.column("text"))]
            keys = [xxhash.xxh3_64_intdigest(s) >> 1 for s in sets]
            yield pa.RecordBatch.from_arrays(
                [piece.column("row_key"), piece.column("doc_id"), pa.array(keys, pa.int64()), pa.array(sets, pa.binary())],
                ["row_key", "doc_id", "set_key", "shingles"],
            )


def _deal_sets(buckets: int):
    """Like _deal_texts for known sets.

    Documents with a group go as three numbers: key, group, and how much the buckets
    must report of another group together before that group is opened.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.frombuffer(s, np.uint64) for s in batch.column("shingles").to_pylist()]
            owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            docs = batch.column("set_key").to_numpy()
            if "group" in batch.schema.names and len(sets):
                bucket = (np.concatenate(sets) >> np.uint64(32)) % np.uint64(buckets)
                cell, n = np.unique(owner * buckets + bucket.astype(np.int64), return_counts=True)
                # What a group can still share in buckets that do not report it.
                unseen = np.bincount(cell // buckets, _needed(n) - 1, len(sets))
                least = _needed(np.array([len(s) for s in sets])) - unseen.astype(np.int64)
                docs = np.stack([docs, batch.column("group").to_numpy(), least], axis=1)
            if len(sets):
                yield _deal(docs, np.concatenate(sets), owner, buckets)

    return run


def _owners(bucket: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, sizes = _joined(bucket["docs"], np.int64), _joined(bucket["sizes"], np.int32)
    return docs, sizes, np.repeat(np.arange(len(sizes)), sizes)


def _find_leaders(bucket: pd.DataFrame) -> pd.DataFrame:
    """For each document, the smallest documents that its shingles occur in, and how many each has."""
    docs, _, owner = _owners(bucket)
    _, place = np.unique(_joined(bucket["tokens"], np.uint32), return_inverse=True)
    order = np.lexsort((docs[owner], place))
    first = np.searchsorted(place[order], np.arange(place.max(initial=-1) + 1))
    leader = docs[owner[order[first]]][place]
    pairs, n = np.unique(np.stack([docs[owner], leader]), axis=1, return_counts=True)
    return pd.DataFrame({"set_key": pairs[0], "group": pairs[1], "n": n})


def _size_class(size: Column) -> Column:
    """Documents that link differ by one class at most."""
    return F.floor(F.log(size.cast("double")) / math.log(100 / SIMILAR_PERCENT) + 1e-9)


def _bound_overlaps(bucket: pd.DataFrame) -> pd.DataFrame:
    """What documents share here with the union of other groups, where it is enough.

    A document that shares the needed part of all its shingles with a group does so
    in at least one bucket; buckets below that part stay silent and count for the
    most they may have had.  Groups of other sizes are left out.
    """
    values, sizes, owner = _owners(bucket)
    docs, groups, least = values.reshape(-1, 3).T
    _, token = np.unique(_joined(bucket["tokens"], np.uint32), return_inverse=True)
    names, group = np.unique(groups, return_inverse=True)
    cells = np.unique(token * len(names) + group[owner])  # the matrix: shingles and groups that have them
    first = np.searchsorted(cells, np.arange(token.max(initial=-1) + 2) * len(names))
    width = np.diff(first)[token]
    found = []
    # A few million cells at a time, cut between documents.
    reach = np.append(0, np.cumsum(width))
    ends = np.cumsum(sizes)
    start = 0
    while start < len(docs):
        low = ends[start] - sizes[start]
        stop = max(start + 1, int(np.searchsorted(reach[ends], reach[low] + 4_000_000, "right")))
        mine = slice(low, ends[stop - 1])
        times = width[mine]
        at = np.repeat(first[token[mine]] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        pair, n = np.unique(np.repeat(owner[mine], times) * len(names) + cells[at] % len(names), return_counts=True)
        doc, other = np.divmod(pair, len(names))
        near = np.abs(names[other] % SIZE_CLASSES - groups[doc] % SIZE_CLASSES) <= 1
        enough = (n >= _needed(sizes[doc])) & (other != group[doc]) & near
        doc, other, n = doc[enough], other[enough], n[enough]
        found.append(np.stack([docs[doc], names[other], n - _needed(sizes[doc]) + 1, least[doc]]))
        start = stop
    found = np.concatenate(found, axis=1) if found else np.zeros((4, 0), np.int64)
    return pd.DataFrame(dict(zip(("set_key", "group", "more", "least"), found, strict=True)))


def _link(block: pd.DataFrame) -> pd.DataFrame:
    """Connected documents of one block: each with the first one of its component."""
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    size = np.array([len(s) for s in sets])
    starts = np.cumsum(size) - size
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values = values[order]
    new = np.append(True, values[1:] != values[:-1])
    del values
    token = np.empty(len(order), np.int32)
    token[order] = np.cumsum(new, dtype=np.int32) - 1
    posting = np.repeat(np.arange(len(sets), dtype=np.int32), size)[order]
    del order
    first = np.append(np.flatnonzero(new), len(new))
    times = np.diff(first)
    root = np.full(len(sets), -1)
    # Only documents with enough shingles of others can link.
    hopeful = np.add.reduceat(times[token] > 1, starts) >= _needed(size)
    root[~hopeful] = np.flatnonzero(~hopeful)
    for seed in np.flatnonzero(hopeful):
        if root[seed] >= 0:
            continue
        root[seed], waiting = seed, [seed]
        while waiting:
            doc = waiting.pop()
            mine = token[starts[doc] : starts[doc] + size[doc]]
            # A partner has one of any (all - needed + 1) of its shingles; the rarest have the fewest.
            rare = mine[np.argsort(times[mine], kind="stable")[: size[doc] - _needed(size[doc]) + 1]]
            near = np.unique(np.concatenate([posting[first[t] : first[t + 1]] for t in rare]))
            near = near[root[near] < 0]
            if not len(near):
                continue
            mark = np.zeros(len(times), bool)
            mark[mine] = True
            common = np.array([np.count_nonzero(mark[token[starts[d] : starts[d] + size[d]]]) for d in near])
            linked = near[100 * common >= SIMILAR_PERCENT * (size[doc] + size[near] - common)]
            root[linked] = seed
            waiting.extend(linked.tolist())
    keys = block["set_key"].to_numpy()
    joined = root != np.arange(len(sets))
    return pd.DataFrame({"a": keys[joined], "b": keys[root[joined]]})


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """node and root (the component's smallest node) of the graph of ``edges`` (a, b).

    Each round ties every node's larger neighbours, then its smaller ones, to the
    smallest; components become stars in a logarithmic number of rounds.
    """
    edges = saved(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        tied = large.join(least, "a")
        small = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
        new = saved(spark, small.where("a <> b").distinct(), "links")
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = new


def _meetings(places: DataFrame, sets: DataFrame) -> DataFrame:
    """``places`` (set_key, group) once for each two blocks i and j of the group that a task compares.

    A group has as many blocks as the bytes of its sets ask for, so that a task's memory
    depends neither on the group's size nor on the length of its documents.
    """
    blocks = (
        places.join(sets.select("set_key", "n_bytes"), "set_key")
        .groupBy("group")
        .agg(F.ceil(F.sum(F.col("n_bytes") + DOC_BYTES) / BLOCK_BYTES).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    return (
        places.join(blocks, "group")
        .select("set_key", "group", block.alias("mine"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("set_key", "group", F.least("mine", "other").alias("i"), F.greatest("mine", "other").alias("j"))
    )


def _linked_sets(spark: SparkSession, sets: DataFrame, buckets: int) -> DataFrame:
    """Links (a, b) that connect all similar sets among ``sets`` (set_key, shingles, n_bytes)."""
    leaders = sets.select("set_key", "shingles").mapInArrow(_deal_sets(buckets), _DEALT).groupBy("bucket").applyInPandas(_find_leaders, "set_key long, group long, n long")
    best = leaders.groupBy("set_key", "group").agg(F.sum("n").alias("n")).groupBy("set_key").agg(F.max_by("group", F.struct("n", "group")).alias("group"))
    size = F.octet_length("shingles") / 8
    group = F.shiftright("group", 7) * SIZE_CLASSES + _size_class(size)
    grouped = saved(spark, sets.drop("n_bytes").join(best, "set_key").withColumn("group", group.cast("long")), "grouped-sets")
    opened = (
        grouped.select("set_key", "shingles", "group")
        .mapInArrow(_deal_sets(buckets), _DEALT)
        .groupBy("bucket")
        .applyInPandas(_bound_overlaps, "set_key long, group long, more long, least long")
        .groupBy("set_key", "group")
        .agg(F.sum("more").alias("more"), F.first("least").alias("least"))
        .where("more >= least")
        .select("set_key", "group")
    )
    places = saved(spark, grouped.select("set_key", "group").unionByName(opened), "opened-groups")
    # Every two documents of a group meet in the task of their two blocks.
    return (
        _meetings(places, sets)
        .join(sets.select("set_key", "shingles"), "set_key")
        .groupBy("group", "i", "j")
        .applyInPandas(_link, "a long, b long")
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _grouped(documents: DataFrame) -> DataFrame:
    """row_key, doc_id, n_shingles, root (of the row's component) and component_id of every row."""
    spark = documents.sparkSession
    docs = documents.select(_row_key().alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    buckets = 1 + size // BUCKET_BYTES
    counted = saved(
        spark,
        docs.select("row_key", "text")
        .mapInArrow(_deal_texts(buckets), _DEALT)
        .groupBy("bucket")
        .applyInPandas(_count_repeated, "part long, docs binary, counts binary, own binary")
        .groupBy("part")
        .applyInPandas(_sum_parts, "row_key long, n_shingles long, repeated long"),
        "shingle-counts",
    )
    hopeful = counted.where(f"repeated > 0 and 100 * repeated >= {SIMILAR_PERCENT} * n_shingles").select("row_key")
    found = saved(
        spark,
        docs.join(hopeful, "row_key", "left_semi").mapInArrow(_read_sets, "row_key long, doc_id long, set_key long, shingles binary"),
        "shingle-sets",
    )
    n_bytes = F.octet_length("shingles").alias("n_bytes")
    sets = saved(spark, found.select("set_key", "shingles", n_bytes).dropDuplicates(["set_key"]), "distinct-sets")
    volume = sets.agg(F.sum("n_bytes").alias("n")).first().n or 0
    roots = components(spark, _linked_sets(spark, sets, 1 + volume // BUCKET_BYTES))
    members = (
        found.select("row_key", "doc_id", "set_key")
        .join(roots, F.col("set_key") == F.col("node"), "left")
        .select("row_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    )
    named = members.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    linked = members.join(named, "root").select("row_key", "root", "component_id").distinct()
    return (
        docs.select("row_key", "doc_id")
        .join(counted.select("row_key", "n_shingles").distinct(), "row_key")
        .join(linked, "row_key", "left")
        .select(
            "row_key",
            "doc_id",
            "n_shingles",
            F.coalesce("root", "row_key").alias("root"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
    )


def group_near_duplicates(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Two documents link when SIMILAR_PERCENT or more of their distinct shingles are
    common to both; component_id is the smallest doc_id that links lead to.  A text
    of fewer words than a shingle is one shingle; a null, empty or blank text has
    none and links with nothing.  Repeated rows link with each other.  A row without
    a doc_id links like others, but gives no component its id.
    """
    return _grouped(documents).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with only the smallest doc_id of each group of near duplicates.

    Texts without words are in no group and stay.  Rows that agree in doc_id and
    text stay once.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = saved(
        documents.sparkSession,
        _grouped(documents).groupBy("root").agg(F.min_by("row_key", order).alias("kept_key")).select("kept_key"),
        "kept-documents",
    )
    return (
        documents.withColumn("kept_key", _row_key())
        .join(kept, "kept_key", "left_semi")
        .dropDuplicates(["kept_key"])
        .select(*documents.columns)
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return group_near_duplicates(tables.read_table(spark, tables_dir, "documents"))
