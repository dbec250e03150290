"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from remitflow.llm import spelling

SCHEMA = "doc_id long, text string, word string, n int, bin string"


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _expected(texts):
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t or "")))
    words = {w: n for w, n in found.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-words[v], v) for v in words if _one_edit(w, v)) for w in words}
    form = {w: v[0][1] for w, v in near.items() if v and -v[0][0] >= 2 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _texts():
    # Made-up words over few letters, so that many are one edit apart, and some odd texts.
    pick = random.Random(3)
    words = ["".join(pick.choices("abÉé÷", k=pick.randrange(4, 8))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, weights=range(1, 401), k=200)) for _ in range(40)]
    long = "long" * 3000
    return [*texts, None, "", "12 ab", "Receive RECEIVE receive, recieve1recieve", f"{long} {long} {long} {long}s {long}s {long}s", texts[0]]


def test_variants_equal_all_pairs(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "extra", 1, "x") for i, t in enumerate(_texts())], SCHEMA)
    want = _expected(_texts())
    assert {r.word: tuple(r)[1:] for r in spelling.group_spellings(docs).collect()} == want
    monkeypatch.setattr(spelling, "BLOCK", 10)  # nearly all bins are crowded
    assert {r.word: tuple(r)[1:] for r in spelling.group_spellings(docs).collect()} == want


def test_long_texts_in_slices(monkeypatch):
    want = [list(spelling._words((t or "").encode())) for t in _texts()]
    monkeypatch.setattr(spelling, "SLICE_CHARS", 50)
    for text, words in zip(_texts(), want):
        assert [w for run in spelling._words((text or "").encode()) for w in run] == [w for run in words for w in run]


def test_tables_without_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling.group_spellings(spark.createDataFrame([(1, None, "", 1, "")], SCHEMA)).collect() == []
