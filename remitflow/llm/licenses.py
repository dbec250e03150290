"""Licence notices in texts, by matching statistics against known wordings.

All known wordings go into one suffix automaton over words.  Streaming a text
through it gives, at every word, the longest run ending there that occurs in
some wording.  Long runs that follow each other in one wording are chained; a
wording covered well enough gives its label.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from remitflow.llm.batches import annotate, words_of
from remitflow.sources import tables

#: Short phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Wordings of licence notices and the label of each.
WORDINGS = (
    ("mit", "released under the MIT license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("all-rights-reserved", "all rights reserved"),
)

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 8
MIN_COVERAGE = 0.8

FIELDS = [
    StructField("n_words", LongType()),
    StructField("n_base", LongType()),
    StructField("first_word", LongType()),
    StructField("last_word", LongType()),
    StructField("base_labels", StringType()),
    StructField("labels", StringType()),
    StructField("score", DoubleType()),
]


class WordAutomaton:
    """A suffix automaton of several word sequences."""

    def __init__(self, sequences: Sequence[Sequence[bytes]]):
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state, a place where its words end in each sequence that has them.
        self.ends: list[dict[int, int]] = [{}]
        #: For each state, the sequences that its words may end with, whole.
        self.whole: dict[int, list[int]] = defaultdict(list)
        for k, words in enumerate(sequences):
            last = 0
            for i, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].setdefault(k, i)
            self.whole[last].append(k)
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in by_length:
            self.whole[state] = self.whole[state] + self.whole[self.link[state]]
        for state in reversed(by_length):
            for k, i in self.ends[state].items():
                self.ends[self.link[state]].setdefault(k, i)

    def _add(self, step: dict[bytes, int], length: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(0)
        self.ends.append({})
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of exactly ``state``'s words and ``word``, split off where it shares one."""
        target = self.step[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._add(dict(self.step[target]), self.length[state] + 1)
        self.link[part], self.link[target] = self.link[target], part
        while state >= 0 and self.step[state].get(word) == target:
            self.step[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:
            return self._split(last, word)
        new, state = self._add({}, self.length[last] + 1), last
        while state >= 0 and word not in self.step[state]:
            self.step[state][word] = new
            state = self.link[state]
        self.link[new] = self._split(state, word) if state >= 0 else 0
        return new

    def matches(self, words: Sequence[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the state reached and the length of the longest match ending there."""
        state = length = 0
        for word in words:
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            yield state, length


class NoticeFinder:
    def __init__(self, phrases: dict[str, str], wordings: Sequence[tuple[str, str]]):
        self.phrases = [(words_of(p.encode()), label) for p, label in phrases.items()]
        self.wordings = [(words_of(w.encode()), label) for label, w in wordings]
        sequences = [w for w, _ in self.phrases + self.wordings]
        self.automaton = WordAutomaton(sequences)
        known = {w for words in sequences for w in words}
        self.flag = {w: 1 for w in known}.get
        # Shorter runs of known words hold neither a phrase nor a long match.
        shortest = min([MIN_MATCH_WORDS, *(len(w) for w, _ in self.phrases)])
        self.runs = re.compile(b"\x01{%d,}" % shortest)

    def __call__(self, text: bytes) -> tuple:
        words = words_of(text)
        places, base, matches = [], set(), []
        for run in self.runs.finditer(bytes([self.flag(w, 0) for w in words])):
            state = length = 0
            for i, (now, reach) in enumerate(self.automaton.matches(words[run.start() : run.end()]), run.start()):
                if reach <= length and length >= MIN_MATCH_WORDS:
                    matches.append((i - length, length, state))
                state, length = now, reach
                for k in self.automaton.whole[state]:
                    if k < len(self.phrases) and length >= len(self.phrases[k][0]):
                        places.append(i + 1 - len(self.phrases[k][0]))
                        base.add(self.phrases[k][1])
            if length >= MIN_MATCH_WORDS:
                matches.append((run.end() - length, length, state))
        covered = self._chained(matches)
        labels = base | {label for label, share in covered.items() if share >= MIN_COVERAGE}
        return (
            len(words),
            len(places),
            min(places, default=None),
            max(places, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(labels)),
            1.0 if base else max(covered.values(), default=0.0),
        )

    def _chained(self, matches: list[tuple[int, int, int]]) -> dict[str, float]:
        """Per label, the largest share of a wording that one chain of matches covers."""
        best: dict[str, float] = {}
        chains: dict[int, tuple[int, int, int]] = {}  # wording: end in text, end in wording, words covered
        for start, length, state in matches:
            for k, end in self.automaton.ends[state].items():
                if k < len(self.phrases):
                    continue
                wording, label = self.wordings[k - len(self.phrases)]
                text_end, wording_end, covered = chains.get(k, (-MAX_GAP_WORDS - 1, -1, 0))
                follows = start - text_end <= MAX_GAP_WORDS and end > wording_end
                # Matches may overlap; only words after the chain's end are new, in text and wording.
                new = min(length, end - wording_end, start + length - text_end) if follows else length
                chains[k] = (start + length, end, covered + new if follows else new)
                best[label] = max(best.get(label, 0.0), min(1.0, chains[k][2] / len(wording)))
        return best


def find_licenses(
    documents: DataFrame,
    carry: tuple[str, ...] = ("doc_id",),
    phrases: dict[str, str] = PHRASES,
    wordings: Sequence[tuple[str, str]] = WORDINGS,
) -> DataFrame:
    """Licence labels of every document.

    n_base counts the places of ``phrases``; first_word and last_word are the
    smallest and largest of them (words from 0, null without any).  base_labels
    are the phrases' labels; labels adds those of ``wordings`` covered by
    MIN_COVERAGE or more.  score is 1 with a phrase, else the best coverage.
    Null and empty texts have no words and no labels; repeated rows count each.
    """

    def task():
        find = NoticeFinder(phrases, wordings)
        return lambda texts: list(zip(*map(find, texts), strict=True))

    return annotate(documents, FIELDS, task, carry)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(tables.read_table(spark, tables_dir, "documents"))
