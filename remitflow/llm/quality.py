"""Text quality by the perplexity of a language model trained on trusted text.

The model is an interpolated modified Kneser-Ney model over runs of three words.
Below single words it rests on their spelling, so that unknown words differ: a small
model of the same kind over runs of four symbols, into which characters fall.
A run of three words is dealt to a bucket by its middle word.  There all counts meet that
its probability needs but those of its last word alone, which are worked out first, so no
table of runs is ever kept: a bucket counts the trusted runs, weighs the runs of all
documents, and sends back sums by document.  The documents are read in a few steps, each for
a share of the buckets, so that only that share is on disk at a time.
A document is rejected when its perplexity exceeds what nearly all trusted
documents of its language stay below.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.batches import pieces, saved, texts_of
from remitflow.sources import tables

#: Symbols in a run of the spelling model, which has at most SYMBOLS**ORDER entries.
ORDER = 4
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
#: Share of a language's trusted documents that the threshold keeps.
TRUSTED_QUANTILE = 0.998
#: One in this many trusted documents sets the thresholds instead of training the model.
HELD_OUT_ONE_IN = 5
#: The least threshold, in deviations above the median, for languages with few trusted documents.
LEAST_DEVIATIONS = 3.0
#: Characters of average trusted text that every document is scored with, so that
#: a short text needs strong evidence to be rejected.
PRIOR_CHARS = 50
#: Bytes of text whose runs one bucket takes on average.
BUCKET_BYTES = 16 << 20
MOST_BUCKETS = 1 << 18
#: In how many steps the documents' runs are dealt out and weighed.
STEPS = 2
#: At most so many frequent words are sent as their rank, which takes less room than their number.
RANKED_WORDS = 1 << 19
#: Words that no trusted text has are told by this many leading bits of their number, where those are
#: no trusted word's.  Such words match nothing, so they are not sent; the others are compared as a whole.
KNOWN_BITS = 26

#: Characters whose symbol runs are worked out at once, few enough for a processor's cache.
GROUP_CHARS = 1 << 16

_REMOVES_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BOUNDARY = 27
_PUNCTUATION = ".,'\"-:;()!?"
WORD_BITS = 40
_WORD = np.uint64((1 << WORD_BITS) - 1)
_START = np.uint64(1)
_UNKNOWN = np.uint64(2)
_NO_WORD = np.uint64(0)
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _symbol(code: int) -> int:
    char = chr(code)
    if "a" <= char <= "z":
        return code - 96
    if char.isspace():
        return _BOUNDARY
    if char.isdigit():
        return 28
    if char.isupper():
        return 29
    if char in _PUNCTUATION:
        return 30 + _PUNCTUATION.index(char)
    return 41 + code % 22 if char.isalpha() else 63


def _symbol_table() -> np.ndarray:
    """Symbols of the 65,536 first code points; the last one stands for all beyond."""
    return np.array([_symbol(c) for c in range(1 << 16)], np.uint8)


def _grams(texts: list[bytes], symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """A few texts at a time: code points, the symbol run that ends at each from the fourth on, and where texts start and end.

    Three spaces precede each text and follow the last.
    """
    decoded = [t.decode("utf-8", "replace") for t in texts]
    lengths = np.fromiter(map(len, decoded), np.int64, len(decoded))
    group = np.cumsum(lengths + ORDER - 1) // GROUP_CHARS
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    edge = " " * (ORDER - 1)
    for first, last in pairwise(cuts if texts else []):
        joined = edge.join(["", *decoded[first:last], ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        run = symbols[np.minimum(codes, 0xFFFF)].astype(np.int32)
        gram = run[: len(run) - ORDER + 1]
        for i in range(1, ORDER):
            gram = gram << SYMBOL_BITS | run[i : len(run) - ORDER + 1 + i]
        ends = np.cumsum(lengths[first:last] + ORDER - 1) - ORDER + 1
        yield codes, gram, ends - lengths[first:last], ends


def _sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum for each text and the space after it."""
    return np.add.reduceat(values, np.column_stack([starts, ends + 1]).ravel(), dtype=np.float64)[::2]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbols = _symbol_table()
    for batch in batches:
        for piece in pieces(batch, "text"):
            found = []
            for _, gram, _, ends in _grams(texts_of(piece.column("text")), symbols):
                # Runs that reach from one text into the next are left out.
                inside = np.ones(len(gram), bool)
                for i in range(ORDER - 1):
                    inside[ends + i] = False
                found.append(gram[inside])
            gram, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram, pa.int64()), pa.array(n, pa.int64())], ["gram", "n"])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[1]
    return x ^ (x >> np.uint64(32))


def _spelled(words: list[bytes], spelling: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Bits of each word's characters and the space after it."""
    return np.concatenate([_sums(spelling[gram], starts, ends) for _, gram, starts, ends in _grams(words, symbols)])


def _split(column: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The words of all texts as places in a list of different words, each one's text, and that list."""
    lists = pc.ascii_split_whitespace(pc.fill_null(column.cast(pa.large_string()), ""))
    words, owner = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    found = words.filter(full).dictionary_encode()
    _, offsets, data = found.dictionary.buffers()
    data, places = data.to_pybytes() if data else b"", np.frombuffer(offsets, np.int64, len(found.dictionary) + 1).tolist()
    return found.indices.to_numpy(), owner.filter(full).to_numpy(), [data[a:b] for a, b in pairwise(places)]


def _numbers(words: list[bytes]) -> np.ndarray:
    """A number of WORD_BITS bits for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) >> np.uint64(64 - WORD_BITS)


def _list_words(spelling):
    """The different words of each piece of the table, with the bits of their spelling; an empty word ends a text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _symbol_table()
        for batch in batches:
            for piece in pieces(batch, "text"):
                which, owner, words = _split(piece.column("text"))
                times = np.append(np.bincount(which, minlength=len(words)), len(np.unique(owner)))
                words.append(b"")
                columns = (_numbers(words).view(np.int64), _spelled(words, spelling.value, symbols).astype(np.float32), times)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "spelled", "times"]).filter(pa.array(times > 0))

    return run


def _measure(spelling):
    """Each document's words and characters, and the bits of both its words' spelling and its text's."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = _symbol_table()
        blank = sum(_BOUNDARY << SYMBOL_BITS * i for i in range(ORDER))
        for batch in batches:
            for piece in pieces(batch, "text"):
                rows = []
                for codes, gram, starts, ends in _grams(texts_of(piece.column("text")), symbols):
                    bits = spelling.value[gram].astype(np.float32)
                    space = (codes == 32) | (codes - np.uint32(9) <= 4)
                    back = [space[ORDER - 1 - i : len(space) - i] for i in range(ORDER - 1)]
                    # Spelled by itself, a word has only spaces before it, which changes the runs at its first
                    # letters; spaces count once after each word.
                    alone = np.where(back[0] & back[1], np.float32(0), bits)
                    for size in range(1, ORDER - 1):
                        at, own = np.flatnonzero(back[size] & ~back[size - 1]), (1 << SYMBOL_BITS * size) - 1
                        alone[at] = spelling.value[gram[at] & own | blank & ~own]
                    n = _sums(back[1] & ~back[0], starts, ends).astype(np.int64)
                    some = n > 0
                    total = _sums(bits, starts, ends) + _sums(alone, starts, ends) + spelling.value[blank]
                    rows.append((some * total, n + some, some * (ends - starts)))
                columns = [piece.column("row_key"), *(pa.array(np.concatenate(c)) for c in zip(*rows, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["row_key", "bits", "words", "chars"])

    return run


def _discounts(seen: dict[int, int]) -> list[float]:
    """Modified Kneser-Ney discounts for counts of 1, 2 and 3 or more."""
    n1, n2, n3, n4 = (max(1, seen.get(k, 0)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [min(max(d, 0.1), float(k)) - (0.01 if d >= k else 0) for k, d in enumerate(raw, 1)]


def train_spelling(trusted: DataFrame) -> np.ndarray:
    """Bits needed for each symbol after each context of three."""
    counts = trusted.select("text").mapInArrow(_count_grams, "gram long, n long")
    level = counts.groupBy("gram").agg(F.sum("n").alias("n"))
    levels = [level.withColumn("size", F.lit(ORDER))]
    for size in range(ORDER - 1, 0, -1):
        # A shorter run counts the different symbols seen before it.
        level = level.groupBy((F.col("gram") % SYMBOLS**size).alias("gram")).agg(F.count("*").alias("n"))
        levels.append(level.withColumn("size", F.lit(size)))
    grams = levels[0]
    for level in levels[1:]:
        grams = grams.unionByName(level)
    grams = _saved(grams, "symbol-runs").withColumn("context", F.shiftright("gram", SYMBOL_BITS))
    seen: dict[int, dict[int, int]] = {}
    for size, n, times in grams.where("n <= 4").groupBy("size", "n").count().collect():
        seen.setdefault(size, {})[n] = times
    cut = F.lit(0.0)
    for size in range(1, ORDER + 1):
        d1, d2, d3 = _discounts(seen.get(size, {}))
        by_count = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        cut = F.when(F.col("size") == size, by_count).otherwise(cut)
    grams = grams.withColumn("cut", cut)
    totals = grams.groupBy("size", "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("spare"))
    shares = grams.join(totals, ["size", "context"]).select(
        "size", "gram", "n", ((F.col("n") - F.col("cut")) / F.col("total")).alias("share"),
        "context", (F.col("spare") / F.col("total")).alias("spare"),
    )
    rows = shares.toArrow().to_pandas()
    chance = np.full((1, SYMBOLS), 1 / SYMBOLS, np.float32)
    for size in range(1, ORDER + 1):
        part = rows[rows["size"] == size]
        share, spare = np.zeros(SYMBOLS**size, np.float32), np.ones(SYMBOLS ** (size - 1), np.float32)
        share[part["gram"]], spare[part["context"]] = part["share"], part["spare"]
        share = share.reshape(-1, len(chance), SYMBOLS)
        for one, rest in zip(share, spare.reshape(-1, len(chance), 1), strict=True):  # keeps copies small
            one += rest * chance
        chance = share.reshape(-1, SYMBOLS)
    return np.negative(np.log2(chance, out=chance), out=chance).astype(np.float16).ravel()


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    data = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _saved(df: DataFrame, label: str) -> DataFrame:
    """``saved``, with the query's shuffle files removed as soon as its rows are written."""
    spark = df.sparkSession
    before = spark.conf.get(_REMOVES_SHUFFLES)
    spark.conf.set(_REMOVES_SHUFFLES, "true")
    try:
        return saved(spark, df, label)
    finally:
        spark.conf.set(_REMOVES_SHUFFLES, before)


_DEALT = "bucket int, part long, runs array<binary>, own binary"


def _by_rank(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of frequent words by rank, the same in order, and the ranks of those; rank 0 is left to other words."""
    ranked = np.concatenate([[_NO_WORD, _START, _UNKNOWN], words]).astype(np.uint64)
    order = np.argsort(ranked)
    return ranked, ranked[order], order.astype(np.uint32)


def _known_starts(words: DataFrame) -> np.ndarray:
    """One bit for each value of the first KNOWN_BITS bits of a number, set where a word has it."""
    start = F.shiftright("word", WORD_BITS - KNOWN_BITS)
    bit = F.expr("shiftleft(1L, cast(start % 64 as int))")
    found = words.select(start.alias("start")).groupBy(F.shiftright("start", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    starts = np.zeros(1 << KNOWN_BITS - 6, np.int64)
    starts[found["at"].to_numpy()] = found["bits"].to_numpy()
    return starts.view(np.uint64)


def _in_order(keys: np.ndarray) -> np.ndarray:
    """The stable order of numbers below 2**32; NumPy sorts by 16 bits in linear time."""
    order = np.argsort(keys.astype(np.uint16), kind="stable")
    return order[np.argsort((keys >> 16).astype(np.uint16)[order], kind="stable")]


def _deal(buckets: int, frequent, steps: int = 1, step: int = 0):
    """Runs of three words, one row for each piece of the table and bucket that gets any.

    Two start marks precede a text's words and an empty word ends it.  A row names a run's
    document by its place in the piece; one of a piece's rows holds the documents' keys.
    Only each ``steps``-th bucket, from ``step``, gets its runs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = count(TaskContext.get().partitionId() << 32)
        ranked, known, ranks, starts, apart = frequent.value
        first_rank = len(ranked) - len(apart)
        for batch in batches:
            for piece in pieces(batch, "text"):
                part = int(_mixed(np.array([next(numbers)], np.uint64)).view(np.int64)[0])
                which, owner, words = _split(piece.column("text"))
                number = np.append(_numbers([*words, b""]), _START)
                at = np.minimum(np.searchsorted(known, number), len(known) - 1)
                start = number >> np.uint64(WORD_BITS - KNOWN_BITS)
                other = np.where(starts[start >> np.uint64(6)] >> (start & np.uint64(63)) & np.uint64(1), 0, int(_UNKNOWN))
                rank = np.where(known[at] == number, ranks[at], other).astype(np.uint32)
                home = (number % np.uint64(buckets)).astype(np.int32)
                # The most frequent words have a bucket each, so that they don't add to others.
                alone = (rank >= first_rank) & np.append(apart, False)[np.maximum(rank.astype(np.int64) - first_rank, 0)]
                home[alone] = buckets + rank[alone].astype(np.int32) - first_rank
                # Middle words are sent by bucket, those with a rank first.
                order = np.lexsort((np.where(rank > 0, rank, 1 << 32), home))
                turn = np.empty(len(order), np.uint32)
                turn[order] = np.arange(len(order), dtype=np.uint32)

                sizes = np.bincount(owner, minlength=len(piece))
                docs, sizes = np.flatnonzero(sizes), sizes[sizes > 0] + 3
                ends = np.cumsum(sizes)
                word = np.full(sizes.sum(), len(words) + 1, np.int32)
                inner = np.ones(len(word), bool)
                inner[np.concatenate([ends - sizes, ends - sizes + 1])] = False
                at = np.flatnonzero(inner).astype(np.int32)
                inner[ends - 1] = False
                word[inner] = which
                word[ends - 1] = len(words)
                docs = docs << 1 | piece.column("trusted").to_numpy(zero_copy_only=False)[docs]
                docs = np.repeat(docs.astype(np.uint32), sizes)

                at = at[((home % steps == step) & (rank != int(_UNKNOWN)))[word[at - 1]]]
                at = at[_in_order(turn[word[at - 1]])]
                u, v, w, docs = word[at - 2], word[at - 1], word[at], docs[at]
                new = np.flatnonzero(np.append(True, v[1:] != v[:-1])[: len(v)])
                middle, times = v[new], np.diff(np.append(new, len(v))).astype(np.uint32)
                first = np.flatnonzero(np.append(True, np.diff(home[middle]) != 0)[: len(middle)])
                rows = []
                for i, (a, b) in enumerate(pairwise([*first.tolist(), len(middle)])):
                    runs = slice(new[a], new[b] if b < len(new) else len(v))
                    sent = [times[a:b], docs[runs]]
                    for side in (middle[a:b], u[runs], w[runs]):
                        coded = rank[side]
                        sent += [coded, number[side[coded == 0]]]
                    sent[2] = np.diff(sent[2], prepend=np.uint32(0))
                    own = piece.column("row_key").to_numpy().tobytes() if i == part % len(first) else b""
                    rows.append((home[middle[a]], part, [_packed(c) for c in sent], own))
                if rows:
                    types = (pa.int32(), pa.int64(), pa.list_(pa.binary()), pa.binary())
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["bucket", "part", "runs", "own"])

    return run


def _dealt(runs: list[bytes], ranked: np.ndarray, trusted: bool = False) -> tuple[np.ndarray, ...]:
    """A row's different middle words, and its runs' places in them, first and last words, and documents.

    With ``trusted``, only the runs of trusted documents.
    """
    times, docs, steps = (_unpacked(r, np.uint32) for r in runs[:3])
    kept = (docs & 1).astype(bool) if trusted else slice(None)
    sides = []
    for coded, rare in ((np.cumsum(steps, dtype=np.uint32), runs[3]), *((_unpacked(r, np.uint32), n) for r, n in (runs[4:6], runs[6:8]))):
        side = ranked[coded]
        side[coded == 0] = _unpacked(rare, np.uint64)
        sides.append(side)
    middle, u, w = sides
    return middle, np.repeat(np.arange(len(times), dtype=np.int32), times)[kept], u[kept], w[kept], docs[kept] >> 1


def _beside(place: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for a word and a place in a list of up to 2**24 entries, in the order of places."""
    return place.astype(np.uint64) << np.uint64(WORD_BITS) | word


def _parted(beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (beside >> np.uint64(WORD_BITS)).astype(np.int64), beside & _WORD


def _counted(rows: pd.DataFrame, ranked: np.ndarray) -> tuple[np.ndarray, ...]:
    """A bucket's trusted middle words v; its contexts uv; runs uvw, their counts and ends vw; and runs vw and their counts.

    A run names its first word, or its context, by the place in the list of those.
    """
    found, size = [(np.zeros(0, np.uint64), np.zeros(0, np.int32), *np.zeros((2, 0), np.uint64))], 0
    for runs in rows["runs"]:
        middle, place, u, w, _ = _dealt(runs, ranked, trusted=True)
        used, place = np.unique(place, return_inverse=True)
        found.append((middle[used], (place + size).astype(np.int32), u, w))
        size += len(used)
    middle, v, u, w = (np.concatenate(c) for c in zip(*found, strict=True))
    del found
    middle, place = np.unique(middle, return_inverse=True)
    uv = _beside(place[v], u)
    del u, v
    context, at = np.unique(uv, return_inverse=True)
    del uv
    three, n3 = np.unique(_beside(at, w), return_counts=True)
    del at, w
    at, w = _parted(three)
    # A shorter run counts the different words seen before it.
    two, end, n2 = np.unique(_beside(_parted(context)[0][at], w), return_inverse=True, return_counts=True)
    return middle, context, three, n3, end, two, n2


def _count(frequent):
    """How many different words precede each word in a bucket, and how many runs of each size were seen 1 to 4 times."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        middle, _, _, n3, _, two, n2 = _counted(rows, frequent.value[0])
        words, n = np.unique(_parted(two)[1], return_counts=True)
        # The bucket also asks for the words that its runs have in the middle.
        middle = np.setdiff1d(middle, words)
        seen = [np.bincount(np.minimum(c, 5), minlength=6)[1:5] for c in (n2, n3)]
        return pd.DataFrame({
            "bucket": rows["bucket"].iloc[0],
            "size": np.repeat([1, 2, 3], [len(words) + len(middle), 4, 4]),
            "word": np.concatenate([words, middle, [1, 2, 3, 4] * 2]).astype(np.int64),
            "n": np.concatenate([n, np.zeros(len(middle), int), *seen]),
        })

    return run


def _found(known: np.ndarray, values: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Values of ``asked`` in the sorted ``known``, 0 for others."""
    if not len(known):
        return np.zeros(len(asked))
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return np.where(known[at] == asked, values[at], 0)


def _shares(context: np.ndarray, n: np.ndarray, discounts: list[float]) -> tuple[np.ndarray, ...]:
    """What each context leaves to unseen runs, that for each run, and each run's own share."""
    cut = np.array(discounts)[np.minimum(n, 3) - 1]
    total = np.bincount(context, n)
    spare = np.bincount(context, cut) / total
    return spare, spare[context], (n - cut) / total[context]


def _priced(rows: pd.DataFrame, prices: pd.DataFrame, ranked: np.ndarray, two_discounts: list[float], three_discounts: list[float]):
    """A bucket's trusted middle words v, runs vw, contexts uv and runs uvw, each with the bits that it adds."""
    middle, context, three, n3, end, two, n2 = _counted(rows, ranked)
    prices = prices.sort_values("word")
    words = prices["word"].to_numpy().astype(np.uint64)
    v, w = _parted(two)
    spare, without, share = _shares(v, n2, two_discounts)
    without = without * _found(words, prices["chance"].to_numpy(), w)
    chance = share + without
    two_bits = np.log2(without / chance)
    middle_bits = -np.log2(spare) - _found(words, prices["gained"].to_numpy(), middle)
    spare, without, share = _shares(_parted(three)[0], n3, three_discounts)
    return middle, middle_bits, two, two_bits, context, -np.log2(spare), three, -np.log2(1 + share / (without * chance[end]))


def _weigh(frequent, two_discounts: list[float], three_discounts: list[float]):
    """Each piece's documents with the bits that their runs in this bucket add to their words' spelling."""

    def run(rows: pd.DataFrame, prices: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"part": [], "docs": [], "sums": [], "own": []})
        ranked = frequent.value[0]
        middle, middle_bits, two, two_bits, context, context_bits, three, three_bits = _priced(
            rows, prices, ranked, two_discounts, three_discounts
        )
        docs, sums = [], []
        for runs in rows["runs"]:
            own, place, u, w, owner = _dealt(runs, ranked)
            # Only runs with a trusted middle word weigh anything, and those of three words only if both shorter ones do.
            known = np.searchsorted(middle, own)
            at = np.flatnonzero((np.append(middle, _NO_WORD)[known] == own)[place])
            place, u, w, owner = known[place[at]], u[at], w[at], owner[at]
            bits = middle_bits[place]
            end_bits = _found(two, two_bits, _beside(place, w))
            bits += end_bits
            uv = _beside(place, u)
            place = np.searchsorted(context, uv)
            at = np.flatnonzero(np.append(context, _NO_WORD)[place] == uv)
            bits[at] += context_bits[place[at]]
            at = at[end_bits[at] != 0]
            bits[at] += _found(three, three_bits, _beside(place[at], w[at]))
            own = np.flatnonzero(np.bincount(owner))
            docs.append(_packed(own.astype(np.uint32)))
            sums.append(np.bincount(owner, bits)[own].astype(np.float32).tobytes())
        return pd.DataFrame({"part": rows["part"], "docs": docs, "sums": sums, "own": rows["own"]})

    return run


def _sum_parts(part: pd.DataFrame) -> pd.DataFrame:
    keys = np.frombuffer(max(part["own"], key=len), np.int64)
    docs = np.concatenate([_unpacked(d, np.uint32) for d in part["docs"]])
    return pd.DataFrame({"row_key": keys, "gained": np.bincount(docs, np.frombuffer(b"".join(part["sums"]), np.float32), len(keys))})


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _price_words(words: DataFrame, counted: DataFrame) -> tuple[DataFrame, float]:
    """Each trusted word's chance by itself and the bits it gains over its spelling, and an unknown word's chance besides its spelling."""
    totals = _saved(counted.where("size = 1").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0"), "word-counts")
    d1, d2, d3 = _discounts({r.n: r.times for r in totals.where("n <= 4").groupBy("n").agg(F.count("*").alias("times")).collect()})
    cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
    whole = totals.agg(F.sum("n").alias("n"), F.sum(cut).alias("cut")).first()
    total = whole.n or 1
    unknown = (whole.cut or 1) / total
    share = (F.col("n") - cut) / total
    # A long word's other term is too small to count, and its power too large.
    gained = F.when(F.col("spelled") > 500, F.log2(share / unknown) + F.col("spelled")).otherwise(
        F.log2(1 + share / unknown * F.pow(F.lit(2.0), F.col("spelled")))
    )
    chance = share + unknown * F.pow(F.lit(2.0), -F.col("spelled"))
    return _saved(totals.join(words, "word").select("word", chance.cast("float").alias("chance"), gained.cast("float").alias("gained")), "word-chances"), unknown


def text_bits(documents: DataFrame, spelling) -> DataFrame:
    """row_key, bits and chars of each distinct row of ``documents`` (row_key, text, trusted).

    Bits are the mean of the word model's and those of the text's characters in a row,
    which tell words that are likely one by one but not beside each other.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text")).alias("n")).first().n or 0
    buckets = min(MOST_BUCKETS, 1 + size // BUCKET_BYTES)
    steps = min(STEPS, buckets)
    trusted = documents.where("trusted")
    words = trusted.select("text").mapInArrow(_list_words(spelling), "word long, spelled float, times long")
    words = _saved(words.groupBy("word").agg(F.max("spelled").alias("spelled"), F.sum("times").alias("times")), "words")
    # The least count that few enough words reach.
    least, n = 1, 0
    for times, same in sorted(map(tuple, words.groupBy("times").count().collect()), reverse=True):
        n += same
        if n > RANKED_WORDS:
            least = times + 1
            break
    often = words.where(F.col("times") >= least).select("word", "times").toArrow().sort_by([("times", "descending"), ("word", "ascending")])
    times = often["times"].to_numpy()
    frequent = spark.sparkContext.broadcast((*_by_rank(often["word"].to_numpy()), _known_starts(words), times * 2 * buckets > times.sum()))
    counted = trusted.mapInArrow(_deal(buckets, frequent), _DEALT).groupBy("bucket").applyInPandas(_count(frequent), "bucket int, size int, word long, n long")
    counted = _saved(counted, "run-counts")
    seen: dict[int, dict[int, int]] = {2: {}, 3: {}}
    for length, n, times in counted.where("size > 1").groupBy("size", "word").agg(F.sum("n")).collect():
        seen[length][n] = times
    chances, unknown = _price_words(words.select("word", "spelled"), counted)
    end = chances.where(F.col("word") == int(_numbers([b""])[0])).first()
    measured = documents.mapInArrow(_measure(spelling), "row_key long, bits double, words long, chars long")
    fixed = F.col("bits") - F.col("words") * math.log2(unknown) - F.when(F.col("words") > 0, end.gained if end else 0.0).otherwise(0.0)
    bits = _saved(measured.groupBy("row_key").agg(F.max(fixed).alias("bits"), F.max("chars").alias("chars")), "spelled-bits")
    for step in range(steps):
        prices = counted.where((F.col("size") == 1) & (F.col("bucket") % steps == step)).select("bucket", "word").join(chances, "word")
        weighed = (
            documents.mapInArrow(_deal(buckets, frequent, steps, step), _DEALT)
            .groupBy("bucket")
            .cogroup(prices.groupBy("bucket"))
            .applyInPandas(_weigh(frequent, _discounts(seen[2]), _discounts(seen[3])), "part long, docs binary, sums binary, own binary")
            .groupBy("part")
            .applyInPandas(_sum_parts, "row_key long, gained double")
        )
        weighed = _saved(weighed.groupBy("row_key").agg(F.max("gained").alias("gained")), "run-bits")
        bits = bits.join(weighed, "row_key", "left").select("row_key", (F.col("bits") + F.coalesce("gained", F.lit(0.0))).alias("bits"), "chars")
    return bits.withColumn("bits", F.col("bits") / 2)


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    carry: tuple[str, ...] = ("doc_id", "lang"),
    quantile: float = TRUSTED_QUANTILE,
) -> DataFrame:
    """``carry`` columns, bits_per_char, its limit for the language, and accepted.

    ``labels`` names the trusted documents (quality 1); the model counts the whole
    text of most of them.  bits_per_char is the base-2 logarithm of the perplexity,
    the geometric mean of the word model's and the spelling model's.
    The limit is the ``quantile`` of the language's trusted documents that the model
    has not seen, so that unseen text is judged by unseen text.  A language (or the null
    language) without trusted documents has a null limit and is accepted, as is
    every document when nothing is trusted.  Null and empty texts score as average
    trusted text.  Repeated rows are judged each.
    """
    spark = documents.sparkSession
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    sets_limit = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT_ONE_IN)) == 0
    # Only the trusted documents' numbers are sent to the texts, so that no text moves.
    known = F.broadcast(good.where(~sets_limit).withColumn("trusted", F.lit(True)))
    texts = documents.select("doc_id", "text", _row_key().alias("row_key")).join(known, "doc_id", "left")
    texts = texts.select("row_key", "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    spelling = spark.sparkContext.broadcast(train_spelling(texts.where("trusted")))
    scored = _saved(text_bits(texts, spelling), "text-bits")
    unseen = saved(
        spark,
        documents.select(_row_key().alias("row_key"), "doc_id", F.col("lang").alias("limit_lang"))
        .join(good.where(sets_limit), "doc_id", "left_semi")
        .join(scored, "row_key"),
        "unseen-trusted-bits",
    )
    sums = unseen.agg(F.sum("bits").alias("bits"), F.sum("chars").alias("chars")).first()
    usual = sums.bits / sums.chars if sums.chars else 1.0
    per_char = (F.col("bits") + PRIOR_CHARS * usual) / (F.col("chars") + PRIOR_CHARS)
    unseen = unseen.select("limit_lang", per_char.alias("bits_per_char"))
    middle = unseen.groupBy(F.col("limit_lang").alias("middle_lang")).agg(F.percentile_approx("bits_per_char", 0.5, 10_000).alias("middle"))
    # Copies of text that the model knows score far below the rest, so only the upper half tells the spread.
    above = F.when(F.col("bits_per_char") >= F.col("middle"), F.pow(F.col("bits_per_char") - F.col("middle"), F.lit(2)))
    # Saved, so that Spark sees how small the limits are and joins them without moving any text.
    limits = saved(
        spark,
        unseen.join(middle, F.col("limit_lang").eqNullSafe(F.col("middle_lang")))
        .groupBy("limit_lang")
        .agg(
            F.greatest(
                F.percentile_approx("bits_per_char", quantile, 10_000),
                F.first("middle") + LEAST_DEVIATIONS * F.sqrt(F.avg(above)),
            ).alias("max_bits")
        ),
        "language-limits",
    )
    made = ("bits_per_char", "max_bits", "accepted")
    scores = scored.select(F.col("row_key").alias("score_key"), per_char.alias("bits_per_char"))
    accepted = limits["max_bits"].isNull() | (scores["bits_per_char"] <= limits["max_bits"])
    # The key is worked out before the join, which would move the texts otherwise.
    carried = [c for c in carry if c not in made]
    rows = documents.select(_row_key().alias("row_key"), "lang", F.struct(*[documents[c] for c in carried]).alias("carried"))
    return (
        rows.join(scores, rows["row_key"] == scores["score_key"])
        .join(limits, rows["lang"].eqNullSafe(limits["limit_lang"]), "left")
        .select(*[rows["carried"][c].alias(c) for c in carried], scores["bits_per_char"], limits["max_bits"], accepted.alias("accepted"))
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of all documents."""
    return judge_quality(
        tables.read_table(spark, tables_dir, "documents"), tables.read_table(spark, tables_dir, "labels")
    )
