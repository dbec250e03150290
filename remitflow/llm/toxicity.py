"""Toxicity of documents from a tagger of toxic words.

A linear-chain conditional random field gives every word a chance of being part
of a toxic span, from the word, its beginnings and its neighbours' tags.  It is
trained on words labelled through their documents: in a toxic document, those
whose form is far more common in toxic documents than in others.  A document's
score follows from the expected number of toxic words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from remitflow.llm.batches import annotate, pieces, saved, texts_of, words_of
from remitflow.sources import tables

#: Labelled documents of each class to learn from, chosen by a hash of doc_id.
TRAINING_DOCS = 6_000
#: Stretches of words to train the tagger on, and words on either side of a telling one.
TRAINING_WINDOWS = 6_000
REACH = 8
#: A form tells of toxicity if it is this many times as common in toxic documents,
#: and chance explains that badly enough (a G-test's statistic; 24 is one in a million).
MIN_RATIO = 12.0
MIN_EVIDENCE = 24.0

_PREFIXES = (4, 5, 6)
_PAD = -1


def _forms(word: bytes) -> list[bytes]:
    """What the tagger sees of a word: the word itself and its beginnings."""
    return [b"=" + word, *(word[:n] for n in _PREFIXES if len(word) >= n)]


def _count_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            seen = Counter(), Counter()
            for text, toxic in zip(texts_of(piece.column("text")), piece.column("toxic").to_pylist(), strict=True):
                seen[toxic].update({f for w in set(words_of(text)) for f in _forms(w)})
            forms = list(seen[0] | seen[1])
            counts = [pa.array([c[f] for f in forms], pa.int64()) for c in seen]
            yield pa.RecordBatch.from_arrays([pa.array(forms, pa.binary()), *counts], ["form", "clean", "toxic"])


def _contexts(forms: frozenset[bytes]):
    """Each of ``forms`` with the words that follow it in toxic documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                found = set()
                for text in texts_of(piece.column("text")):
                    words = words_of(text)
                    telling = {w: hits for w in set(words) if (hits := forms.intersection(_forms(w)))}
                    found.update((f, after) for w, after in zip(words, [*words[1:], b""], strict=True) for f in telling.get(w, ()))
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.binary()) for i in (0, 1)], ["form", "after"])

    return run


class Tagger:
    """The random field: two tags, a weight per telling form, and transitions."""

    def __init__(self, forms: list[bytes]):
        self.index = {f: i for i, f in enumerate(forms)}
        self.weight = np.zeros(len(forms))
        self.bias = -3.0
        self.step = np.zeros((2, 2))

    def features(self, word: bytes) -> list[int]:
        return [self.index[f] for f in _forms(word) if f in self.index]

    def fit(self, features: np.ndarray, tags: np.ndarray, rounds: int = 100, penalty: float = 1e-4) -> None:
        """Maximum likelihood over windows; ``features`` is (window, word, slot), padded with -1."""
        present = features != _PAD
        real = np.append(self.weight, 0.0)
        values = [real, np.array([self.bias]), self.step]
        mean, spread = ([np.zeros_like(v) for v in values] for _ in range(2))
        n, length = tags.shape
        pairs = np.bincount((tags[:, :-1] * 2 + tags[:, 1:]).ravel(), minlength=4).reshape(2, 2)
        for t in range(1, rounds + 1):
            score = values[1][0] + (values[0][features] * present).sum(2)
            one, both = self._marginals(score, values[2])
            error = tags - one
            slots = np.where(present, features, len(self.weight))
            push = np.bincount(slots.ravel(), np.repeat(error.ravel(), features.shape[2]), len(real))
            push[-1] = 0
            gradients = [push / n, np.array([error.sum() / n]), (pairs - both) / n]
            for i, g in enumerate(gradients):  # Adam steps
                g = g - penalty * values[i]
                mean[i] = 0.9 * mean[i] + 0.1 * g
                spread[i] = 0.99 * spread[i] + 0.01 * g * g
                values[i] = values[i] + 0.1 * (mean[i] / (1 - 0.9**t)) / (np.sqrt(spread[i] / (1 - 0.99**t)) + 1e-8)
        self.weight, self.bias, self.step = values[0][:-1], float(values[1][0]), values[2]

    @staticmethod
    def _marginals(score: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward over all windows at once: chance of tag 1, and expected tag pairs."""
        own = np.exp(np.stack([np.zeros_like(score), score], axis=2))
        move, (n, length) = np.exp(step), score.shape
        ahead, behind = np.ones((length, n, 2)), np.ones((length, n, 2))
        ahead[0] = own[:, 0]
        for i in range(1, length):
            ahead[i - 1] /= ahead[i - 1].sum(1, keepdims=True)
            ahead[i] = (ahead[i - 1] @ move) * own[:, i]
        both = np.zeros((2, 2))
        for i in range(length - 2, -1, -1):
            after = own[:, i + 1] * behind[i + 1]
            joint = ahead[i][:, :, None] * move * after[:, None, :]
            both += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
            behind[i] = after @ move.T
            behind[i] /= behind[i].sum(1, keepdims=True)
        chance = ahead * behind
        return (chance[:, :, 1] / chance.sum(2)).T, both

    def prepare(self) -> None:
        """Steps across words without a telling form, which all look alike to the tagger."""
        plain = np.exp(self.step) * np.exp([0.0, self.bias])
        across = [np.eye(2)]
        for _ in range(64):  # by then a step forgets where it began
            across.append(across[-1] @ plain)
            across[-1] /= across[-1].sum()
        self.across = [m.tolist() for m in across]
        self.known: dict[bytes, float] = {}

    def chances(self, words: list[bytes], telling: dict[bytes, float]) -> list[tuple[int, float]]:
        """(word's place, chance of being toxic) of the words with a telling form."""
        places = [i for i, w in enumerate(words) if w in telling]
        if not places:
            return []
        move = np.exp(self.step).tolist()
        steps = []
        for here, there in zip([-1, *places], [*places, len(words)], strict=True):
            (a, b), (c, d) = self.across[min(there - here - 1, len(self.across) - 1)]
            steps.append((a, b, c, d))
        own = [np.exp(telling[words[i]]) for i in places]

        def through(x0: float, x1: float) -> tuple[float, float]:
            return x0 * move[0][0] + x1 * move[1][0], x0 * move[0][1] + x1 * move[1][1]

        ahead, x0, x1 = [], 1.0, 1.0
        for (a, b, c, d), odds in zip(steps, own, strict=False):
            x0, x1 = through(x0 * a + x1 * c, x0 * b + x1 * d)
            x1 *= odds
            x0, x1 = x0 / (x0 + x1), x1 / (x0 + x1)
            ahead.append((x0, x1))
        out, y0, y1 = [], 1.0, 1.0
        for k in range(len(places) - 1, -1, -1):
            a, b, c, d = steps[k + 1]
            if k < len(places) - 1:
                y1 *= own[k + 1]
                y0, y1 = move[0][0] * y0 + move[0][1] * y1, move[1][0] * y0 + move[1][1] * y1
            y0, y1 = a * y0 + b * y1, c * y0 + d * y1
            y0, y1 = y0 / (y0 + y1), y1 / (y0 + y1)
            x0, x1 = ahead[k]
            out.append((places[k], x1 * y1 / (x0 * y0 + x1 * y1)))
        return out[::-1]


def _windows(tagger_forms: list[bytes]):
    """Stretches of words around each telling word: features and tags, flat; a short text is filled up with plain words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger, width = Tagger(tagger_forms), 2 * REACH + 1
        slots = 1 + len(_PREFIXES)
        for batch in batches:
            for piece in pieces(batch, "text"):
                out = []
                for text, toxic in zip(texts_of(piece.column("text")), piece.column("toxic").to_pylist(), strict=True):
                    words = words_of(text)
                    seen = {w: tagger.features(w) for w in set(words)}
                    last = -width
                    for i, word in enumerate(words):
                        if seen[word] and i - last > REACH:
                            last, start = i, max(0, min(i - REACH, len(words) - width))
                            rows = [seen[w] for w in words[start : start + width]]
                            rows += [[]] * (width - len(rows))
                            flat = [x for r in rows for x in (r + [_PAD] * slots)[:slots]]
                            out.append(flat + [int(bool(toxic and r)) for r in rows])
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.list_(pa.int64()))], ["window"])

    return run


def train(spark: SparkSession, labelled: DataFrame) -> Tagger:
    """A tagger from ``labelled`` documents (text, toxic 0 or 1)."""
    size = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    n_clean, n_toxic = size.get(0, 0) + 1, size.get(1, 0) + 1
    toxic, clean = F.col("toxic") + 1e-9, F.col("clean") + 1e-9
    ratio = (toxic + 0.5) / n_toxic / ((clean + 0.5) / n_clean)
    share = (toxic + clean) / (n_toxic + n_clean)
    evidence = 2 * (toxic * F.log(toxic / (share * n_toxic)) + clean * F.log(clean / (share * n_clean)))
    telling = (
        labelled.mapInArrow(_count_forms, "form binary, clean long, toxic long")
        .groupBy("form")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where((ratio >= MIN_RATIO) & (evidence >= MIN_EVIDENCE))
    )
    forms = frozenset(bytes(r.form) for r in telling.select("form").collect())
    # Copies of one toxic document make all its words look telling, but always before the same word.
    enough = MIN_EVIDENCE / 2 / np.log(1 + n_clean / n_toxic)
    varied = (
        labelled.where("toxic = 1")
        .mapInArrow(_contexts(forms), "form binary, after binary")
        .groupBy("form")
        .agg(F.countDistinct("after").alias("contexts"))
        .where(F.col("contexts") >= float(enough))
    )
    forms = sorted(bytes(r.form) for r in varied.collect())
    tagger = Tagger(forms)
    if forms:
        found = labelled.mapInArrow(_windows(forms), "window array<long>")
        rows = found.orderBy(F.xxhash64("window")).limit(TRAINING_WINDOWS).collect()
        width = 2 * REACH + 1
        if rows:
            data = np.array([r.window for r in rows], np.int64)
            tagger.fit(data[:, :-width].reshape(len(data), width, -1), data[:, -width:])
    return tagger


def _tag(model):
    """Per text: the expected number of toxic words, and the places of likely ones."""

    def task():
        tagger = model.value
        tagger.prepare()
        known: dict[bytes, float | None] = {}

        def compute(texts: list[bytes]):
            nonlocal known
            split = [words_of(t) for t in texts]
            if len(known) > 500_000:
                known = {}
            for word in set().union(*split).difference(known):
                hits = tagger.features(word)
                known[word] = tagger.bias + tagger.weight[hits].sum() if hits else None
            telling = {w: known[w] for w in set().union(*split) if known[w] is not None}
            found = [tagger.chances(words, telling) for words in split]
            return [sum(c for _, c in f) for f in found], [[i for i, c in f if c >= 0.5] for f in found]

        return compute

    return task


def _fit_score(expected: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the logarithm of the expected toxic words."""
    x = np.stack([np.ones(len(expected)), np.log(expected + 0.01)])
    w = np.array([0.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
        push = x @ (toxic - p) - 0.1 * w
        w = w + np.linalg.solve((x * (p * (1 - p) + 1e-9)) @ x.T + 0.1 * np.eye(2), push)
    return float(w[0]), float(w[1])


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1), predicted, and the places of toxic words.

    Documents whose crc32(doc_id) is divisible by 5 are held out: their labels are
    never learned from.  Scores depend on the text alone.  Of several labels of one
    document the highest counts.  A row without a doc_id is held out; null and empty
    texts score as texts without toxic words.  Without labels of both classes every
    text gets the same score below one half.
    """
    spark = documents.sparkSession
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    known = (
        labels.where(F.col("toxic").isNotNull() & ~held_out)
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    )
    picked = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCS) for c in (0, 1)]
    # Saved, so that Spark sees how small the choice is and joins it without moving any text.
    chosen = saved(spark, picked[0].unionByName(picked[1]), "training-documents")
    labelled = saved(spark, documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "labelled")
    model = spark.sparkContext.broadcast(train(spark, labelled))
    fields = [StructField("expected", DoubleType()), StructField("toxic_words", ArrayType(LongType()))]
    sample = annotate(labelled, fields, _tag(model), ("toxic",)).select("expected", "toxic").toPandas()
    both = sample["toxic"].nunique() == 2
    base, slope = _fit_score(sample["expected"].to_numpy(), sample["toxic"].to_numpy()) if both else (-5.0, 0.0)
    score = 1 / (1 + F.exp(-(F.lit(base) + slope * F.log(F.col("expected") + 0.01))))
    return annotate(documents, fields, _tag(model), ("doc_id",)).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "toxic_words",
    )


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents."""
    return score_toxicity(
        tables.read_table(spark, tables_dir, "documents"), tables.read_table(spark, tables_dir, "labels")
    )
