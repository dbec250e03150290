"""Fingerprint groups against plain comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from remitflow.llm import fingerprints

STORY = " ".join(f"word{i} of a made-up story" for i in range(300))
TEXTS = [
    (5, STORY), (2, STORY.upper()), (3, STORY.replace("word7 ", "other ")), (4, None), (6, ""), (7, " \n "), (8, "one Two"),
    (9, "one\ttwo"), (9, "one\ttwo"), (None, STORY + " end"), (10, "x " * 5000), (11, "é é a b c d"), (None, "alone"), (12, "a\x85b c"),
]


def _plain(text):
    words = (text or "").encode().lower().split()
    width = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(rows):
    prints = [_plain(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if (a ^ b).bit_count() <= 3 and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((d for (d, _), h in zip(rows, group) if h == g and d is not None), default=None) for g in group}
    return [(d, f"{p:016x}", least[g]) for (d, _), p, g in zip(rows, prints, group)]


def _order(rows):
    return sorted(rows, key=str)


def test_groups_equal_all_pairs(spark):
    rows = [(d, t, "extra", 1) for d, t in TEXTS]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string, component_id int")
    assert _order(map(tuple, fingerprints.group_by_fingerprint(docs).collect())) == _order(_groups(TEXTS))
    assert fingerprints.group_by_fingerprint(docs.where("false")).collect() == []


def test_short_slices_give_the_same_fingerprint(monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 7)
    for text in [STORY, "a" + " " * 40, "  ab  cd" + " " * 30, "a b c d e f g " * 9, "a b c" + " " * 30 + "d"]:
        assert fingerprints.fingerprint(text.encode()) == _plain(text)


@pytest.mark.parametrize("bins", [1, 3, 150])
def test_near_pairs(bins):
    random = np.random.default_rng(bins)
    prints = np.tile(random.integers(0, 2**64, 40, dtype=np.uint64), 5)
    for k in range(len(prints)):
        for bit in random.integers(0, 64, random.integers(0, 4), dtype=np.uint64):
            prints[k] ^= np.uint64(1) << bit
    bin_of = np.sort(random.integers(0, bins, len(prints)))
    got = list(zip(*(x.tolist() for x in fingerprints.near_pairs(prints, bin_of)), strict=True))
    want = [
        (i, j) for i in range(len(prints)) for j in range(i + 1, len(prints))
        if bin_of[i] == bin_of[j] and int(prints[i] ^ prints[j]).bit_count() <= 3
    ]
    assert sorted(got) == want


def test_crowded_bins_lose_no_link(spark, monkeypatch):
    # Fingerprints that agree in their first 52 bits all share bins, dealt here in blocks of 20.
    monkeypatch.setattr(fingerprints, "BLOCK", 20)
    values = np.random.default_rng(4).choice(4096, 300, replace=False).tolist()
    links = fingerprints.link_fingerprints(spark.createDataFrame([(v << 50,) for v in values], "print long")).collect()
    group = {v << 50: v << 50 for v in values}
    for a, b in links:
        group = {v: group[a] if g == group[b] else g for v, g in group.items()}
    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= 3:
                assert group[a << 50] == group[b << 50]
