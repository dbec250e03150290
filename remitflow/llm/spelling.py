"""Spelling variants: words of a corpus one letter apart, each with its most frequent form.

One edit leaves the first or the last half of a word as it is, so words meet in bins of
adjacent lengths that share a half.  In a bin the letters of each word are counted; the
Gram matrix of the counts gives all squared distances at once, and one edit changes
counts by two at most.  Only those pairs are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm.batches import ALONE, dealt_in_blocks, pieces, saved, texts_of

MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form occurs at least this many times as often.
MORE_FREQUENT = 2
#: Words of one bin that a task compares with each other; a larger bin is dealt in such blocks.
BLOCK = 8_192
#: Rows that one task takes from all its bins, on average, and rows of one Gram matrix.
TASK_ROWS = 200_000
GRAM_ROWS = 512
#: Characters of one text whose words are taken apart at a time.
SLICE_CHARS = 4 << 20

# Latin letters: the code points U+00C0 to U+00FF and the lower-cased ASCII ones.
_WORD = re.compile("[a-zÀ-ÿ]{%d,}" % MIN_LETTERS)
_OTHER = re.compile("[^a-zÀ-ÿ]")


def _words(text: bytes) -> Iterator[list[str]]:
    """Words of a text, in runs of bounded size."""
    letters, start = text.lower().decode("utf-8", "replace"), 0  # on bytes: only A-Z
    while start < len(letters):
        cut = _OTHER.search(letters, start + SLICE_CHARS)
        stop = cut.start() if cut else len(letters)
        yield _WORD.findall(letters, start, stop)
        start = stop


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            found: Counter = Counter()
            for text in texts_of(piece.column("text")):
                for words in _words(text):
                    found.update(words)
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])


def _one_edit(short: str, long: str) -> bool:
    """Whether exactly one letter is replaced, or one is added to ``short``."""
    at = next((k for k, (a, b) in enumerate(zip(short, long)) if a != b), len(short))
    return short[at + (len(short) == len(long)) :] == long[at + 1 :] and short != long


def _letter_counts(words: list[str], sizes: np.ndarray) -> np.ndarray:
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    used, column = np.unique(letters, return_inverse=True)
    cells = np.bincount(np.repeat(np.arange(len(words)), sizes) * len(used) + column, minlength=len(words) * len(used))
    # Squares of counts up to 4096 are exact in single precision.
    return cells.reshape(len(words), -1).astype(np.float32 if sizes.max() < 4096 else np.float64)


def _near(words: list[str], bins: np.ndarray, side: np.ndarray, least: np.ndarray, tail: np.ndarray) -> Iterator[tuple[int, int]]:
    """Places of words one edit apart in a run of whole bins, each pair once, shorter word first.

    ``least`` is the smaller length that a bin is for; words that share a first half meet in
    the bin of that half, so bins of last halves (``tail``) leave them out.
    """
    sizes = np.array([len(w) for w in words])
    counts = _letter_counts(words, sizes)
    square = (counts * counts).sum(axis=1)
    for top in range(0, len(words), GRAM_ROWS):
        rows = slice(top, top + GRAM_ROWS)
        distance = square[rows, None] + square - 2 * counts[rows] @ counts.T
        i, j = np.nonzero(distance <= 2)
        i += top
        fits = (bins[i] == bins[j]) & (sizes[i] == least[i]) & (sizes[j] - sizes[i] <= 1) & ((sizes[i] < sizes[j]) | (i < j))
        fits &= (side[i] != side[j]) | (side[i] == ALONE)
        for a, b in zip(i[fits].tolist(), j[fits].tolist(), strict=True):
            half = least[a] // 2
            if not (tail[a] and words[a][:half] == words[b][:half]) and _one_edit(words[a], words[b]):
                yield a, b


def _compare(task: pd.DataFrame) -> pd.DataFrame:
    """Near words of each word, both ways."""
    task = task.sort_values("bin", kind="stable")
    words, n = task["word"].tolist(), task["n"].to_numpy()
    bins, side, least, tail = (task[c].to_numpy() for c in ("bin", "side", "least", "tail"))
    ends = np.append(np.flatnonzero(bins[1:] != bins[:-1]) + 1, len(bins))
    pairs, start = [], 0
    while start < len(words):
        # Whole bins up to the size of one matrix, or one larger bin.
        fitting = int(np.searchsorted(ends, start + GRAM_ROWS, "right"))
        following = int(np.searchsorted(ends, start, "right"))
        stop = int(ends[max(fitting - 1, following)])
        part = slice(start, stop)
        pairs += [(a + start, b + start) for a, b in _near(words[part], bins[part], side[part], least[part], tail[part])]
        start = stop
    both = pairs + [(b, a) for a, b in pairs]
    return pd.DataFrame(
        {"word": [words[a] for a, _ in both], "near": [words[b] for _, b in both], "near_n": [n[b] for _, b in both]}
    ).astype({"near_n": "int64"})


def _near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for every two words (word, n) one edit apart, both ways."""
    size = F.length("word")
    halves = []
    for least in (size, size - 1):
        half = F.floor(least / 2).cast("int")
        halves += [
            F.struct(least.alias("least"), F.lit(False).alias("tail"), F.substring("word", F.lit(1), half).alias("half")),
            F.struct(least.alias("least"), F.lit(True).alias("tail"), F.substring("word", size - least + half + 1, least - half).alias("half")),
        ]
    binned = (
        words.select("word", "n", F.explode(F.array(*halves)).alias("h"))
        .where(F.col("h.least") >= MIN_LETTERS)
        .select("word", "n", "h.least", "h.tail", F.xxhash64("h.least", "h.tail", "h.half").alias("bin"))
    )
    tasks = 1 + 4 * words.count() // TASK_ROWS
    return (
        dealt_in_blocks(binned, "word", BLOCK)
        .groupBy(F.pmod("bin", F.lit(tasks)).alias("task"))
        .applyInPandas(lambda task: _compare(task), "word string, near string, near_n long")
    )


def _last_forms(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """word and root: where following forms from each word with one (word, form) ends.

    Each round doubles the steps taken.  A form is at least twice as frequent as its word,
    so there are few steps and no circles.
    """
    reached = saved(spark, forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(spark, reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "spelling-roots")
        reached = step.drop("next")
        if step.where("next is not null").isEmpty():
            return reached


def group_spellings(documents: DataFrame) -> DataFrame:
    """The words of ``documents`` (text) with the forms that they are likely variants of.

    Words are runs of Latin letters, A-Z lower-cased, with MIN_LETTERS letters and MIN_COUNT
    occurrences (``n``) or more.  ``n_near`` counts the words that differ in exactly one
    inserted, deleted or replaced letter.  ``form`` is the most frequent of them, of equal ones
    the first by code points, if it is at least twice as frequent as the word; ``form_n`` its
    occurrences.  ``root`` is where forms lead in the end, the word itself if it has none.
    Null and empty texts have no words; repeated rows count each time.
    """
    spark = documents.sparkSession
    counted = documents.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = saved(spark, counted.where(F.col("n") >= MIN_COUNT), "words")
    near = _near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewer"), "near")).alias("best")
    )
    is_form = -F.col("best.fewer") >= MORE_FREQUENT * F.col("n")
    judged = saved(
        spark,
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.fewer")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = _last_forms(spark, judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
