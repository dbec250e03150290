"""Near-duplicate documents by fingerprint: 64 bits a text, alike in all but three bits or fewer.

Equal fingerprints are one row from the start.  The others meet by their bits: of five
parts of a fingerprint, three differing bits leave two equal, so each fingerprint goes to
ten bins, one for every two parts.  A bin compares its fingerprints bit-sliced: bits lie in
planes, 64 fingerprints to a machine word, and carry-save counters add a plane to 64
distances at once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from remitflow.llm.batches import annotate, dealt_in_blocks, saved
from remitflow.llm.near_duplicates import components
from remitflow.sources import tables

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 3
#: First bit of each of the five parts, and the end.
PARTS = (0, 13, 26, 39, 52, 64)
#: Bytes of one text whose words are taken apart at a time.
SLICE_BYTES = 4 << 20
#: Fingerprints of one bin that a task compares with each other; a larger bin is dealt in such blocks.
BLOCK = 16_384
#: Rows that one task takes from all its bins, on average.
TASK_ROWS = 500_000
#: Words of planes that are compared at once.
WIDTH = 1 << 20

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_runs(text: bytes) -> Iterator[list[bytes]]:
    """A text's words in runs; each repeats the last words of the one before, so that no shingle is lost."""
    start, kept = 0, []
    while start < len(text):
        cut = _SPACE.search(text, start + SLICE_BYTES)
        stop = cut.start() if cut else len(text)
        words = kept + text[start:stop].split()
        start = stop
        if len(words) >= SHINGLE_WORDS:
            yield words
            kept = words[1 - SHINGLE_WORDS :]
        else:
            kept = words
            if start >= len(text) and words:
                yield words


def fingerprint(text: bytes) -> int:
    """Bits that more than half of the hashes of a text's word shingles have, repeats included."""
    counts, total = np.zeros(64, np.int64), 0
    for words in _word_runs(text.lower()):
        width = min(SHINGLE_WORDS, len(words))
        if width < SHINGLE_WORDS and total:
            break  # only words that the run before had too
        joined = map(b" ".join, zip(*(words[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, joined, repeat(HASH_SEED)), np.uint64, len(words) - width + 1)
        for part in np.array_split(hashes, 1 + len(hashes) // 65_536):
            bits = np.unpackbits(part.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
            counts += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def near_pairs(prints: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), i < j, of fingerprints of one bin that differ in RADIUS bits or fewer.

    ``bins`` is sorted.  Each bin starts a new word of the planes.  Every fingerprint is
    compared with the words of its bin from its own on, and a word is given up as soon as
    all of its 64 distances are too large.
    """
    starts = np.flatnonzero(np.append(True, bins[1:] != bins[:-1])) if len(bins) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(bins)))
    words = -(-sizes // 64)
    first_word = np.cumsum(words) - words
    own = np.repeat(np.arange(len(starts)), sizes)
    slot = 64 * first_word[own] + np.arange(len(bins)) - starts[own]
    planes = np.zeros((64, int(words.sum())), np.uint64)
    used = np.zeros(64 * planes.shape[1], np.uint8)
    used[slot] = 1
    absent = ~np.packbits(used, bitorder="little").view("<u8")
    for bit in range(64):
        used[slot] = (prints >> np.uint64(bit)) & np.uint64(1)
        planes[bit] = np.packbits(used, bitorder="little").view("<u8")
    at = np.zeros(len(used), np.int64)
    at[slot] = np.arange(len(bins))

    found = []
    reach = np.where(sizes[own] > 1, first_word[own] + words[own] - slot // 64, 0)
    ends = np.cumsum(reach)
    start = 0
    while start < len(bins):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + WIDTH, "right")))
        times = reach[start:stop]
        query = np.repeat(np.arange(start, stop), times)
        word = slot[query] // 64 + np.arange(len(query)) - np.repeat(np.cumsum(times) - times, times)
        ones, twos, over = np.zeros(len(query), np.uint64), np.zeros(len(query), np.uint64), absent[word]
        for bit in range(64):
            # All ones where the fingerprint has the bit: what is left are the differing ones.
            differs = planes[bit][word] ^ (np.uint64(0) - ((prints[query] >> np.uint64(bit)) & np.uint64(1)))
            carry = ones & differs
            ones ^= differs
            over |= twos & carry  # a fourth difference
            twos ^= carry
            if bit % 4 == 3:
                live = np.flatnonzero(~over)
                if len(live) < 0.8 * len(over):
                    query, word, ones, twos, over = query[live], word[live], ones[live], twos[live], over[live]
        near = np.unpackbits((~over).astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
        row, lane = np.nonzero(near)
        i, j = query[row], at[64 * word[row] + lane]
        found.append(np.stack([i, j])[:, i < j])
        start = stop
    i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return i, j


def _spanning(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For each of n places the smallest one that the links (i, j) tie it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, root[i], low)
        np.minimum.at(new, root[j], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _link(task: pd.DataFrame) -> pd.DataFrame:
    """Links that connect the near fingerprints of each bin: at most one a row."""
    task = task.sort_values("bin", kind="stable")
    prints = task["print"].to_numpy()
    i, j = near_pairs(prints.view(np.uint64), task["bin"].to_numpy())
    root = _spanning(i, j, len(prints))
    tied = root != np.arange(len(prints))
    return pd.DataFrame({"a": prints[tied], "b": prints[root[tied]]}).drop_duplicates()


def _bin(two: tuple[int, int]) -> Column:
    """The number of the bin that a fingerprint's parts ``two`` send it to."""
    parts = [F.expr(f"shiftrightunsigned(print, {PARTS[p]}) & {(1 << PARTS[p + 1] - PARTS[p]) - 1}") for p in two]
    pair = list(combinations(range(5), 2)).index(two)
    return F.lit(pair << 32) + F.shiftleft(parts[0], 13) + parts[1]


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all near ones among distinct fingerprints (``print``).

    Bins above BLOCK rows are dealt in blocks, and every two blocks meet in a task.
    """
    binned = prints.select("print", F.explode(F.array(*[_bin(two) for two in combinations(range(5), 2)])).alias("bin"))
    met = dealt_in_blocks(binned, "print", BLOCK)
    tasks = 1 + 10 * prints.count() // TASK_ROWS
    return met.groupBy(F.pmod("bin", F.lit(tasks)).alias("task")).applyInPandas(
        lambda task: _link(task[["print", "bin"]]), "a long, b long"
    )


def _named(rows: DataFrame, names: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns of ``names`` (one row a ``key``, with its number of rows ``n``).

    Keys with a thousandth of all rows or more are at most a thousand, so they are
    broadcast and their rows stay where they are.
    """
    total = names.agg(F.sum("n")).first()[0] or 0
    common = F.broadcast(names.where(1000 * F.col("n") >= total).drop("n"))
    rare = names.where(1000 * F.col("n") < total).drop("n")
    return rows.join(common, key).unionByName(rows.join(common, key, "left_anti").join(rare, key))


def group_by_fingerprint(documents: DataFrame) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    Fingerprints link when they differ in RADIUS bits or fewer; component_id is the
    smallest doc_id that links lead to.  A text without words, or none, has fingerprint
    zero and links like any other; one of fewer words than a shingle is one shingle.
    Repeated rows stay, and rows without doc_id link but name no component.
    """
    spark = documents.sparkSession

    def task():
        return lambda texts: [np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64)]

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = saved(spark, annotate(rows, [StructField("print", LongType())], task), "fingerprints")
    prints = saved(spark, rows.groupBy("print").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n")), "distinct-fingerprints")
    roots = components(spark, link_fingerprints(prints.select("print")))
    tied = saved(
        spark,
        prints.join(roots, F.col("print") == F.col("node"), "left").select("print", "doc_id", "n", F.coalesce("root", "print").alias("root")),
        "fingerprint-roots",
    )
    groups = tied.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    named = saved(spark, _named(tied.select("print", "root", F.col("n").alias("rows")), groups, "root"), "fingerprint-groups")
    found = _named(rows, named.select("print", "component_id", F.col("rows").alias("n")), "print")
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with near fingerprints, among all documents."""
    return group_by_fingerprint(tables.read_table(spark, tables_dir, "documents"))
