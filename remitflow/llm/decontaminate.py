"""Finding benchmark passages in documents by multi-pattern search.

Each run of 13 consecutive words of a benchmark item is a search string.  The
search is Wu and Manber's: a table over blocks of bytes says how far the search
window may jump, a bucket keyed by the window's last and first block selects the
few strings that may stand there, and a direct comparison confirms them.  Many
stretches of text are scanned side by side, so each step is one array operation.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField

from remitflow.llm.batches import annotate, words_of
from remitflow.sources import tables

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in this many is hit.
CONTAMINATED_ONE_IN = 20
SHARD_BYTES = 16 << 20

_STRETCH = 1024
_TABLE_BITS = 18
_MIX = np.uint64(0x9E3779B97F4A7C15)

FIELDS = [
    StructField("n_words", LongType()),
    StructField("n_hit", LongType()),
    StructField("n_items", LongType()),
    StructField("items_sha256", StringType()),
    StructField("contaminated", BooleanType()),
]


def _slots(blocks: np.ndarray) -> np.ndarray:
    return ((blocks * _MIX) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)


def _blocks(data: bytes) -> np.ndarray:
    """The 8 bytes from each position on as one number; ``data`` ends in 8 spare bytes."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


class PatternGroup:
    """Search strings of similar length with their shift table and buckets."""

    def __init__(self, patterns: list[tuple[bytes, int]]):
        self.patterns = patterns
        self.reach = m = min(len(p) for p, _ in patterns)
        self.block = min(8, m)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        heads = b"".join(p[:m] for p, _ in patterns) + bytes(8)
        starts = np.arange(len(patterns)) * m
        at = _blocks(heads)
        self.shift = np.full(1 << _TABLE_BITS, m - self.block + 1, np.int32)
        for i in range(m - self.block + 1):
            self.shift[_slots(at[starts + i] & self.mask)] = m - self.block - i
        keys = self._keys(at, starts)
        order = np.argsort(keys, kind="stable")
        self.keys, self.order = keys[order], order

    def _keys(self, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
        last = at[starts + (self.reach - self.block)] & self.mask
        return (last * _MIX) ^ (at[starts] & self.mask)

    def candidates(self, at: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """(position, index of a pattern that may stand there), from a scan of ``size`` bytes."""
        position = np.arange(0, size, _STRETCH)
        end = np.minimum(position + _STRETCH, size - self.reach + 1)
        position, end = position[position < end], end[position < end]
        found = []
        while len(position):
            jump = self.shift[_slots(at[position + (self.reach - self.block)] & self.mask)]
            stop = jump == 0
            if stop.any():
                found.append(position[stop])
            position = position + np.maximum(jump, 1)
            inside = position < end
            position, end = position[inside], end[inside]
        if found:
            places = np.concatenate(found)
            keys = self._keys(at, places)
            low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, "right")
            some = high > low
            for place, a, b in zip(places[some].tolist(), low[some].tolist(), high[some].tolist(), strict=True):
                for k in self.order[a:b].tolist():
                    yield place, k


def pattern_groups(items: list[tuple[str | None, bytes]], window: int) -> list[PatternGroup]:
    """Search strings of all items, grouped by length so that short ones don't slow the rest.

    The number beside each string is its index in no particular order of owners;
    a string of several items appears once for each.
    """
    groups = defaultdict(set)
    for k, (_, text) in enumerate(items):
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            pattern = b" " + b" ".join(words[i : i + window]) + b" "
            groups[min(len(pattern).bit_length(), 6)].add((pattern, k))
    return [PatternGroup(sorted(g)) for g in groups.values()]


def _search(texts: list[bytes], shards: int, groups_of: Callable, one_in: int):
    """Per text: words, hit words, items, their digest, and the verdict."""
    docs = [b" ".join([b"", *words_of(t), b""]) or b" " for t in texts]
    buffer = b"\x01".join(docs) + bytes(8)
    size = len(buffer) - 8
    sizes = np.array([len(d) + 1 for d in docs])
    starts = np.cumsum(sizes) - sizes
    gaps = np.flatnonzero(np.frombuffer(buffer, np.uint8, size) == 32)
    first = np.searchsorted(gaps, starts)
    n_words = np.diff(np.append(first, len(gaps))) - 1
    at = _blocks(buffer)
    opened, closed, owners = [], [], defaultdict(set)
    for shard in range(shards):
        names, groups = groups_of(shard)
        for group in groups:
            hits = []
            for place, k in group.candidates(at, size):
                pattern, item = group.patterns[k]
                if buffer.startswith(pattern, place):
                    hits.append((place, place + len(pattern) - 1, item))
            if hits:
                places, ends, who = np.array(hits).T
                opened.append(np.searchsorted(gaps, places))
                closed.append(np.searchsorted(gaps, ends))
                rows = np.searchsorted(starts, places, "right") - 1
                for row, item in np.unique(np.stack([rows, who]), axis=1).T.tolist():
                    if names[item] is not None:
                        owners[row].add(names[item])
    depth = np.zeros(len(gaps) + 1, np.int64)
    if opened:
        np.add.at(depth, np.concatenate(opened), 1)
        np.add.at(depth, np.concatenate(closed), -1)
    covered = np.append(0, np.cumsum(np.cumsum(depth)[:-1] > 0))
    n_hit = np.diff(covered[np.append(first, len(gaps))])
    listed = [sorted(owners.get(i, ())) for i in range(len(texts))]
    return (
        n_words,
        n_hit,
        [len(x) for x in listed],
        [hashlib.sha256(",".join(x).encode()).hexdigest() for x in listed],
        (n_hit > 0) & (one_in * n_hit >= n_words),
    )


def _shards(spark: SparkSession, benchmark: DataFrame, limit: int) -> list:
    """The benchmark as broadcasts of at most ``limit`` bytes of text (or one item) each.

    Items stream through one shard at a time, so neither the driver nor a task
    holds more than one shard's search strings.
    """
    shards, items, size = [], [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        text = (text or "").encode()
        if items and size + len(text) > limit:
            shards.append(spark.sparkContext.broadcast(items))
            items, size = [], 0
        items.append((item_id, text))
        size += len(text)
    return [*shards, spark.sparkContext.broadcast(items)] if items else shards


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    carry: tuple[str, ...] = ("doc_id",),
    window: int = WINDOW_WORDS,
    one_in: int = CONTAMINATED_ONE_IN,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """For every document, how many of its words stand inside a benchmark passage.

    Returns ``carry`` columns with n_words, n_hit, n_items, items_sha256 (of the
    sorted, comma-joined item ids) and contaminated (some word is hit, and at
    least one in ``one_in``).  An item of fewer than ``window`` words is searched
    for whole; one without words is never found.  Null and empty texts have no
    words and are clean.  An item without an id marks words but is not listed.
    Repeated documents are judged each; an empty benchmark hits nothing.
    """
    shards = _shards(documents.sparkSession, benchmark, shard_bytes)

    def task():
        @lru_cache(maxsize=1)  # a single shard is prepared once a task; of several, one is held at a time
        def groups_of(shard: int):
            items = shards[shard].value
            return [name for name, _ in items], pattern_groups(items, window)

        return lambda texts: _search(texts, len(shards), groups_of, one_in)

    return annotate(documents, FIELDS, task, carry)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return find_benchmark_passages(
        tables.read_table(spark, tables_dir, "documents"), tables.read_table(spark, tables_dir, "benchmark")
    )
