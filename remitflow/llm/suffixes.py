"""Suffix sorting with a difference cover."""

from __future__ import annotations

import numpy as np


def _ranks(key: np.ndarray) -> np.ndarray:
    """Each key's rank among the distinct keys, from 1."""
    order = np.argsort(key)
    key = key[order]
    rank = np.empty(len(key), np.int64)
    rank[order] = np.cumsum(np.append(True, key[1:] != key[:-1]))
    return rank


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of ``text`` (positive numbers below 2**31) in order.

    Triples at two of every three positions are sorted and named; the suffixes of
    the string of names, sorted the same way, rank those positions.  The others
    follow from their first letter and the next position's rank, and both merge.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    letters = np.append(text.astype(np.int64), [0, 0, 0, 0])
    bits = int(letters.max()).bit_length()
    pairs = letters[:-1] << (bits if 2 * bits < 32 else 32) | letters[1:]
    if 2 * bits >= 32:
        pairs = _ranks(pairs)
    sample = np.append(np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3))
    names = _ranks(pairs[sample] << 32 | letters[sample + 2])
    order = np.argsort(names) if names.max() == len(names) else suffix_array(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    order = sample[order]
    order = order[order < n]
    after_one = letters[:n] << 32 | rank[1 : n + 1]
    after_two = pairs[:n] << 32 | rank[2 : n + 2]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(after_one[rest])]
    # Each remaining suffix goes behind the sampled ones that are smaller.
    one, two = order[order % 3 == 1], order[order % 3 == 2]
    place = np.searchsorted(after_one[one], after_one[rest]) + np.searchsorted(after_two[two], after_two[rest])
    place += np.arange(len(rest))
    out, sampled = np.empty(n, np.int64), np.ones(n, bool)
    sampled[place] = False
    out[place], out[sampled] = rest, order
    return out
