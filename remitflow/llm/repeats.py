"""Removing passages that an earlier document already has, byte by byte.

A passage is a string of PASSAGE_BYTES bytes.  Every passage has an anchor, the
20 bytes in it with the smallest hash, so equal passages have equal anchors at
equal places.  The passages of one anchor form a slice of text.  Hashes of anchors
and slices, dealt out by anchor, settle most cases: an anchor that one document has
repeats nothing, and a slice that a smaller doc_id has too goes as a whole.  Only
where one anchor stands in different slices is their text compared: it is
suffix-sorted with a difference cover, and neighbours in that order with a common
prefix of PASSAGE_BYTES are repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.batches import pieces, saved, texts_of
from remitflow.llm.suffixes import suffix_array
from remitflow.sources import tables

PASSAGE_BYTES = 50
ANCHOR_BYTES = 20
#: Bytes of text whose anchors one task compares, and bytes suffix-sorted at once on average.
BUCKET_BYTES = 24 << 20
SORTED_BYTES = 2 << 20
#: Bytes of text hashed at once, which take about 80 times their size in memory.
HASHED_BYTES = 2 << 20
#: Above this many bytes of different slices, an anchor's passages are dealt out one by one.
CROWDED_BYTES = 4 << 20

#: What becomes of a slice: it stays, goes as a whole, or is compared with others.
WHOLE, COMPARED = 1, 2

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_INVERSE = np.uint64(pow(int(_ODD[0]), -1, 1 << 64))
_ANCHORS = "bucket int, part long, row_keys binary, doc_ids binary, sizes binary, anchors binary, slices binary"


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Slices, the runs of passages with one anchor: text, first and last passage start, hashes of anchor and slice."""
    lengths = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    data = b"".join(texts) + bytes(PASSAGE_BYTES + 32)
    n = len(data) - 32
    whole = np.ndarray((n + 8,), "<u8", data, strides=(1,))
    half = np.ndarray((n,), "<u4", data, offset=16, strides=(1,))
    hashes = whole[:n] * _ODD[0]
    hashes ^= whole[8 : n + 8] * _ODD[1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _ODD[2]
    hashes ^= half * _ODD[1]
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD[0]
    # Hash above place: the minimum is the smallest hash, the first one of equals.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(n, dtype=np.uint64)
    window, covered = PASSAGE_BYTES - ANCHOR_BYTES + 1, 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    real = np.zeros(len(least) + 1, np.int8)
    long = lengths >= PASSAGE_BYTES
    np.add.at(real, starts[long], 1)
    np.add.at(real, (starts + lengths - PASSAGE_BYTES + 1)[long], -1)
    passages = np.flatnonzero(np.cumsum(real[:-1], dtype=np.int8))
    place = (least[passages] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    opens = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (passages[1:] != passages[:-1] + 1))[: len(place)])
    text = np.searchsorted(starts, passages[opens], "right") - 1
    first, last = passages[opens], passages[np.append(opens[1:], len(passages))[: len(opens)] - 1]
    place = place[opens]
    del least, passages
    # A slice's hash sums those of all its 20 bytes, each times a power by its place in the slice.
    powers = np.full(n, _ODD[0])
    powers[0] = 1
    sums = np.append(np.uint64(0), np.cumsum(hashes * np.cumprod(powers, out=powers)))
    powers[:] = _INVERSE
    powers[0] = 1
    slices = (sums[last + window] - sums[first]) * np.cumprod(powers, out=powers)[first]
    return text, first - starts[text], last - starts[text], hashes[place], slices


def _bucket(anchor: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchor >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def _deal_anchors(buckets: int):
    """Each piece's slices by their anchors' buckets, one row for each bucket that gets any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for piece in pieces(batch, "text", HASHED_BYTES):
                row_keys, doc_ids = (piece.column(c).to_numpy() for c in ("row_key", "doc_id"))
                text, _, _, anchor, slices = anchors(texts_of(piece.column("text")))
                # Of rows that repeat, one speaks for all.
                once = np.isin(text, np.unique(row_keys, return_index=True)[1])
                text, anchor, slices = text[once], anchor[once], slices[once]
                bucket = _bucket(anchor, buckets)
                order = np.argsort(bucket, kind="stable")
                filled, cuts = np.unique(bucket[order], return_index=True)
                rows, part = [], next(parts)
                for b, mine in zip(filled.tolist(), np.split(order, cuts[1:]), strict=False):
                    present, sizes = np.unique(text[mine], return_counts=True)
                    packed = (row_keys[present], doc_ids[present], sizes.astype(np.int32), anchor[mine].astype(np.uint32), slices[mine])
                    rows.append((b, part, *(p.tobytes() for p in packed)))
                names = [c.split()[0] for c in _ANCHORS.split(", ")]
                columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int64()] + [pa.binary()] * 5, strict=True)], names)

    return run


def _judge_slices(bucket: pd.DataFrame) -> pd.DataFrame:
    """What becomes of each document's slices in this bucket, in their order, without documents that keep all."""
    kinds = {"row_keys": np.int64, "doc_ids": np.int64, "sizes": np.int32, "anchors": np.uint32, "slices": np.uint64}
    row_keys, doc_ids, sizes, anchor, slices = (np.frombuffer(b"".join(bucket[c]), t) for c, t in kinds.items())
    doc = np.repeat(doc_ids, sizes)
    order = np.lexsort((slices, anchor))
    anchor, slices, doc = anchor[order], slices[order], doc[order]
    new_anchor = np.append(True, anchor[1:] != anchor[:-1])
    new_slice = new_anchor | np.append(True, slices[1:] != slices[:-1])
    of_anchor, of_slice = np.cumsum(new_anchor) - 1, np.cumsum(new_slice) - 1
    first, opens = np.minimum.reduceat(doc, np.flatnonzero(new_slice)), np.flatnonzero(new_anchor)
    several = np.minimum.reduceat(doc, opens) != np.maximum.reduceat(doc, opens)
    several &= np.add.reduceat(new_slice, opens, dtype=np.int64) > 1
    fate = np.empty(len(doc), np.uint8)
    fate[order] = np.where(doc > first[of_slice], WHOLE, np.where(several[of_anchor], COMPARED, 0))
    some = np.add.reduceat(fate, np.cumsum(sizes) - sizes, dtype=np.int64) > 0
    # Back to the rows they came in, one for each piece of the table.
    docs = np.cumsum(bucket["row_keys"].str.len().to_numpy() // 8)[:-1]
    kept_docs = np.append(0, np.cumsum(some))[docs]
    kept_fates = np.append(0, np.cumsum(sizes * some))[docs]
    return pd.DataFrame(
        {
            "part": bucket["part"],
            "bucket": bucket["bucket"],
            "row_keys": [x.tobytes() for x in np.split(row_keys[some], kept_docs)],
            "sizes": [x.tobytes() for x in np.split(sizes[some], kept_docs)],
            "fates": [x.tobytes() for x in np.split(fate[np.repeat(some, sizes)], kept_fates)],
        }
    )


def _fates_by_document(part: pd.DataFrame) -> pd.DataFrame:
    """What all buckets say of a piece's documents: the buckets of each one's slices, in order, and their fates."""
    part = part.sort_values("bucket")
    row_keys, sizes, fates = (np.frombuffer(b"".join(part[c]), t) for c, t in (("row_keys", np.int64), ("sizes", np.int32), ("fates", np.uint8)))
    buckets = np.repeat(np.repeat(part["bucket"].to_numpy(np.int32), part["row_keys"].str.len() // 8), sizes)
    owner = np.repeat(row_keys, sizes)
    order = np.argsort(owner, kind="stable")
    keys, cuts = np.unique(owner[order], return_index=True)
    ends = [*cuts[1:], len(owner)]
    buckets, fates = buckets[order], fates[order]
    return pd.DataFrame(
        {"row_key": keys, "buckets": [buckets[a:b].tobytes() for a, b in zip(cuts, ends)], "fates": [fates[a:b].tobytes() for a, b in zip(cuts, ends)]}
    )


def _spans(owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The owners of some ranges and each one's ranges, merged and packed; ranges are in order."""
    if not len(owner):
        return owner, []
    opens = np.append(True, (owner[1:] != owner[:-1]) | (begin[1:] > end[:-1]))
    owner, packed = owner[opens], np.stack([begin[opens], end[np.append(opens[1:], True)]], axis=1).astype("<u4")
    owners, cuts = np.unique(owner, return_index=True)
    return owners, [packed[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(packed)], strict=True)]


def _apply_fates(buckets: int):
    """Ranges that go (``gone``, a row for each document) and slices to compare (``slice``, a row each)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", HASHED_BYTES):
                texts = texts_of(piece.column("text"))
                text, first, last, anchor, _ = anchors(texts)
                judged = [piece.column(c).to_pylist() for c in ("buckets", "fates")]
                cell = np.repeat(np.arange(len(texts)), [len(f) for f in judged[1]]) * buckets + np.frombuffer(b"".join(judged[0]), np.int32)
                own = text * buckets + _bucket(anchor, buckets)
                order = np.argsort(own, kind="stable")
                fate = np.zeros(len(text), np.uint8)
                fate[order[np.isin(own[order], cell)]] = np.frombuffer(b"".join(judged[1]), np.uint8)
                whole, compared = np.flatnonzero(fate == WHOLE), np.flatnonzero(fate == COMPARED)
                owners, gone = _spans(text[whole], first[whole], last[whole] + PASSAGE_BYTES)
                cut = [texts[t][a:b] for t, a, b in zip(text[compared].tolist(), first[compared].tolist(), (last[compared] + PASSAGE_BYTES).tolist(), strict=True)]
                rows = pa.array(np.append(owners, text[compared]).astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("row_key").take(rows),
                        piece.column("doc_id").take(rows),
                        pa.array(gone + [None] * len(cut), pa.binary()),
                        pa.array(np.append(np.zeros(len(gone), np.int64), first[compared])),
                        pa.array(np.append(np.zeros(len(gone), np.int64), anchor[compared].view(np.int64))),
                        pa.array([None] * len(gone) + cut, pa.binary()),
                    ],
                    ["row_key", "doc_id", "gone", "start", "anchor", "slice"],
                )

    return run


def _compare_slices(group: pd.DataFrame) -> pd.DataFrame:
    """The ranges of these slices whose passages a smaller doc_id has in another one."""
    slices, sizes = group["slice"].tolist(), group["slice"].str.len().to_numpy()
    text = np.frombuffer(b"\0".join(slices), np.uint8).astype(np.int64) + 2
    starts = np.cumsum(sizes + 1) - sizes - 1
    text[(starts + sizes)[:-1]] = 1
    order = suffix_array(text)
    owner = np.repeat(np.arange(len(slices)), sizes + 1)[: len(text)]
    order = order[order - starts[owner[order]] <= sizes[owner[order]] - PASSAGE_BYTES]
    # Neighbours are equal passages if their first 50 letters agree, compared 7 at a time.
    padded = np.append(text, np.zeros(8, np.int64))
    same = np.ones(len(order) - 1, bool)
    packed = np.zeros(len(text), np.int64)
    for i in range(7):
        packed |= padded[i : i + len(text)] << 9 * i
    for i in [*range(0, PASSAGE_BYTES - 7, 7), PASSAGE_BYTES - 7]:
        same &= packed[order[1:] + i] == packed[order[:-1] + i]
    run = np.append(0, np.cumsum(~same))
    doc = group["doc_id"].to_numpy()[owner[order]]
    least = np.minimum.reduceat(doc, np.flatnonzero(np.append(True, ~same)))[run]
    found = np.sort(order[least < doc])
    begin = found - starts[owner[found]] + group["start"].to_numpy()[owner[found]]
    owners, gone = _spans(owner[found], begin, begin + PASSAGE_BYTES)
    return pd.DataFrame({"row_key": group["row_key"].to_numpy()[owners], "gone": gone})


def _pack_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        begin = batch.column("begin").to_numpy()
        gone = [r.tobytes() for r in np.stack([begin, begin + PASSAGE_BYTES], axis=1).astype("<u4")]
        yield pa.RecordBatch.from_arrays([batch.column("row_key"), pa.array(gone, pa.binary())], ["row_key", "gone"])


def _compare_passages(slices: DataFrame) -> DataFrame:
    """As ``_compare_slices``, for anchors in so many slices that only single passages can be dealt out."""
    passages = slices.withColumn("i", F.explode(F.sequence(F.lit(0), F.octet_length("slice") - PASSAGE_BYTES))).select(
        "row_key", "doc_id", (F.col("start") + F.col("i")).alias("begin"), F.expr(f"substring(slice, i + 1, {PASSAGE_BYTES})").alias("passage")
    )
    first = passages.groupBy("passage").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")).where("first_doc < last_doc")
    return passages.join(first, "passage").where("first_doc < doc_id").select("row_key", "begin").mapInArrow(_pack_passages, "row_key long, gone binary")


_RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            out = []
            for doc_id, text, gone in zip(piece.column("doc_id").to_pylist(), texts_of(piece.column("text")), piece.column("gone").to_pylist(), strict=True):
                kept, spans, removed = text, 0, 0
                if gone:
                    begin, end = np.frombuffer(b"".join(gone), "<u4").reshape(-1, 2).astype(np.int64).T
                    order = np.argsort(begin, kind="stable")
                    begin, end = begin[order], np.maximum.accumulate(end[order])
                    opens = np.append(True, begin[1:] > end[:-1])
                    begin, end = begin[opens], end[np.append(opens[1:], True)]
                    kept = b"".join(text[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(text)], strict=True))
                    spans, removed = len(begin), int((end - begin).sum())
                out.append((doc_id, len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], [c.split()[0] for c in _RESULT.split(", ")]
            )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document without the passages that a document with a smaller doc_id has.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256
    and kept (the remaining UTF-8 bytes, which a cut may leave with half a
    character).  Passages are judged on the input and may overlap.  Null texts are
    empty; texts under PASSAGE_BYTES stay whole.  Rows with one doc_id take nothing
    from each other; a row without a doc_id counts as the last of all.
    """
    spark = documents.sparkSession
    last = 2**63 - 1
    docs = documents.select(F.xxhash64("doc_id", "text").alias("row_key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    ranked = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(last)))
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    buckets = 1 + size // BUCKET_BYTES
    judged = (
        ranked.mapInArrow(_deal_anchors(buckets), _ANCHORS)
        .groupBy("bucket")
        .applyInPandas(_judge_slices, "part long, bucket int, row_keys binary, sizes binary, fates binary")
        .groupBy("part")
        .applyInPandas(_fates_by_document, "row_key long, buckets binary, fates binary")
        .dropDuplicates(["row_key"])
    )
    found = saved(
        spark,
        ranked.join(judged, "row_key").mapInArrow(_apply_fates(buckets), "row_key long, doc_id long, gone binary, start long, anchor long, slice binary"),
        "repeated-slices",
    )
    slices = found.where("slice is not null").drop("gone")
    volume = slices.groupBy("anchor").agg(F.sum(F.octet_length("slice")).alias("n"))
    total = volume.agg(F.sum("n").alias("n")).first().n or 0
    crowded = saved(spark, volume.where(F.col("n") > CROWDED_BYTES).select("anchor"), "crowded-anchors")
    compared = (
        slices.join(crowded, "anchor", "left_anti")
        .groupBy(F.pmod("anchor", F.lit(1 + total // SORTED_BYTES)).alias("bucket"))
        .applyInPandas(_compare_slices, "row_key long, gone binary")
    )
    gone = (
        found.where("gone is not null")
        .select("row_key", "gone")
        .unionByName(compared)
        .unionByName(_compare_passages(slices.join(crowded, "anchor", "left_semi")))
        .groupBy("row_key")
        .agg(F.collect_list("gone").alias("gone"))
    )
    return docs.join(gone, "row_key", "left").select("doc_id", "text", "gone").mapInArrow(_remove, _RESULT)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of all documents without repeated passages."""
    return remove_repeated_passages(tables.read_table(spark, tables_dir, "documents")).drop("kept")
