"""Periodic runs of words: stretches that repeat one passage over and over.

A run is a stretch of words with smallest period ``q`` (words ``q`` apart are equal) that is
at least twice as long as its period and that no neighbouring word extends. All runs of a
text are found by internal pattern matching:

* Prefix doubling names every factor of 1, 2, 4, ... words, which also sorts the suffixes.
* A run with period ``q`` holds an aligned block of at most ``(q + 1) / 2`` words in its
  first period, and the same block again ``q`` words later. So each dyadic block looks for
  its occurrences in the neighbouring window. They form a range of the suffix array, and a
  wavelet tree over that array gives the next one at or after a position.
* Occurrences closer than half a block form a progression, which is taken as a whole. Its
  members' distances to the block are the candidate periods.
* The names of the factors tell how far a candidate reaches to both sides.

Texts are handled some hundred thousand words at a time. Their words get codes of their
own, so no factor is found in another text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Shorter stretches are not reported, whatever their period.
LEAST_LENGTH = 12
#: Words handled at once; a longer text is handled alone.
BATCH_WORDS = 200_000


class Factors:
    """The dyadic factors of a sequence of codes and its sorted suffixes.

    ``names[k][i]`` is the first place in the suffix array of the factor of ``2 ** k`` codes
    that begins at ``i``, and ``counts[k][i]`` the number of its occurrences."""

    def __init__(self, codes: np.ndarray):
        self.n = n = len(codes)
        self.names, self.counts = [], []
        name, count = np.empty(n + 1, np.int32), np.ones(n + 1, np.int32)
        name[n] = -1
        open_, base, key = np.arange(n), np.zeros(n, np.int64), codes
        while len(open_):
            # Members of one group lie together in the order of their keys.
            order = np.argsort(key)
            open_, base, key = open_[order], base[order], key[order]
            first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            sizes = np.diff(np.r_[first, len(key)])
            group = np.flatnonzero(np.r_[True, base[1:] != base[:-1]])
            offset = first - group[np.searchsorted(group, first, "right") - 1]
            name[open_] = np.repeat(base[first] + offset, sizes)
            count[open_] = np.repeat(sizes, sizes)
            self.names.append(name.copy())
            self.counts.append(count.copy())
            open_ = open_[np.repeat(sizes, sizes) > 1]
            base = name[open_].astype(np.int64)
            key = base * (n + 2) + name[np.minimum(open_ + (1 << (len(self.names) - 1)), n)] + 1
        self.suffixes = np.empty(n, np.int32)
        self.suffixes[name[:n]] = np.arange(n)

    def common_after(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many codes from ``i`` on equal those from ``j`` on (``i < j``)."""
        start, i, j = i, i.copy(), j.copy()
        for k in reversed(range(len(self.names))):
            step = (self.names[k][i] == self.names[k][j]) << k
            i += step
            j += step
        return i - start

    def common_before(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many codes before ``i`` equal those before ``j``."""
        start, i, j = i, i.copy(), j.copy()
        for k in reversed(range(len(self.names))):
            a = np.maximum(i - (1 << k), 0)
            step = ((self.names[k][a] == self.names[k][a + j - i]) & (i >= 1 << k)) << k
            i -= step
            j -= step
        return start - i


class WaveletTree:
    """Finds the smallest value at or above a bound in any range of an array."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros = []
        for bit in reversed(range(self.bits)):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.r_[0, np.cumsum(~one)].astype(np.int32))
            values = np.concatenate([values[~one], values[one]])

    def successor(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """For each range ``[low, high)`` the smallest value ``>= bound``, or -1."""
        below, a, b = np.zeros_like(low), low, high
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            za, zb, one = zeros[a], zeros[b], (bound >> bit & 1).astype(bool)
            below = below + np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
        found = below < high - low
        # Places without a result still read valid ones; their values are dropped.
        rank, a, b, value = np.where(found, below, 0), low, high, np.zeros_like(low)
        for bit, zeros in zip(reversed(range(self.bits)), self.zeros):
            za, zb = zeros[a], zeros[b]
            one = rank >= zb - za
            rank = rank - np.where(one, zb - za, 0)
            a, b = np.where(one, zeros[-1] + a - za, za), np.where(one, zeros[-1] + b - zb, zb)
            value = value | one.astype(value.dtype) << bit
        return np.where(found, value, -1)


def _candidates(factors: Factors, tree: WaveletTree, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a block of ``2 ** k`` codes and a distance at which it occurs again."""
    size = 1 << k
    least, most = (1, 6) if k == 1 else (2 * size - 1, 4 * size - 2)
    at = np.arange(0, factors.n - size + 1, size)
    at = at[factors.counts[k][at] > 1]
    low = factors.names[k][at].astype(np.int64)
    high, bound, last = low + factors.counts[k][at], at + least, at + most
    while len(at):
        found = tree.successor(low, high, np.minimum(bound, factors.n))
        going = (found >= 0) & (found <= last)
        at, low, high, last, found = (x[going] for x in (at, low, high, last, found))
        yield at, found - at
        follower = tree.successor(low, high, found + 1)
        step = follower - found
        near = (follower >= 0) & (step <= size // 2)
        bound = found + 1
        if near.any():
            p, x, d = at[near], found[near], step[near]
            reach = factors.common_after(x, x + d)
            members = np.minimum((reach + d - size) // d, (last[near] - x) // d)
            bound[near] = x + (reach + d - size) // d * d + 1
            # A block in the same progression has period d, not a distance in it.
            members[factors.common_after(p, p + d) >= x - p] = 0
            nth = np.arange(members.sum()) - np.repeat(np.cumsum(members) - members, members) + 1
            yield np.repeat(p, members), np.repeat(x - p, members) + nth * np.repeat(d, members)


def find_runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in a sequence of codes, by start and period."""
    factors = Factors(codes)
    tree, found = None, []
    for k in range(1, len(factors.names)):
        if not (factors.counts[k][:-1] > 1).any():
            break
        tree = tree or WaveletTree(factors.suffixes)
        for at, period in _candidates(factors, tree, k):
            start = at - factors.common_before(at, at + period)
            end = at + period + factors.common_after(at, at + period)
            long = end - start >= np.maximum(LEAST_LENGTH, 2 * period)
            found.append(np.stack([start, end, period])[:, long])
    if not found:
        return (np.empty(0, np.int64),) * 3
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # One stretch may be found with multiples of its period as well.
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort([period, start])
    return start[order], end[order], period[order]


class _Codes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def _batch(texts: list[list[bytes]]) -> Iterator[tuple]:
    """Starts, lengths and periods of each text's runs, and the text without repeats."""
    codes = _Codes()
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    every = np.fromiter((codes[word] for words in texts for word in words), np.int64, int(sizes.sum()))
    start, end, period = find_runs(every + (np.repeat(np.arange(len(texts)), sizes) << 32))
    repeats = np.zeros(len(every) + 1, np.int64)
    np.add.at(repeats, start + period, 1)
    np.add.at(repeats, end, -1)
    kept = np.cumsum(repeats) == 0
    own = np.searchsorted(start, np.r_[0, ends])
    for i, words in enumerate(texts):
        first, runs = ends[i] - sizes[i], slice(own[i], own[i + 1])
        if runs.stop > runs.start:
            words = [word for word, keep in zip(words, kept[first : ends[i]]) if keep]
        yield start[runs] - first, end[runs] - start[runs], period[runs], b" ".join(words).decode()


def _described(texts: pd.Series) -> Iterator[tuple]:
    waiting, size = [], 0
    for text in texts:
        # Bytes split at ASCII white space only.
        words = (text or "").encode().split()
        if waiting and size + len(words) > BATCH_WORDS:
            yield from _batch(waiting)
            waiting, size = [], 0
        waiting.append(words)
        size += len(words)
    yield from _batch(waiting)


def word_runs(text: Column) -> Column:
    """All periodic runs of at least 12 words in a text, and the text without repeats.

    A struct of ``runs``, an array of ``start`` (word number, from 0), ``length`` and
    ``period`` by start and period, and ``collapsed``: the words that lie in no run after its
    first period, joined by single spaces. Words are cut at ASCII white space. A null or empty
    text has no runs and collapses to the empty text."""

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(_described(texts)), columns=["starts", "lengths", "periods", "collapsed"])

    return describe(text)


def with_word_runs(docs: DataFrame, text_col: str = "text", out: str = "repeats") -> DataFrame:
    """Adds ``word_runs`` of a column, replacing a column named ``out``."""
    found = docs.withColumn(out, word_runs(F.col(text_col)))
    runs = F.transform(
        F.arrays_zip(f"{out}.starts", f"{out}.lengths", f"{out}.periods"),
        lambda r: F.struct(r["starts"].alias("start"), r["lengths"].alias("length"), r["periods"].alias("period")),
    )
    return found.withColumn(out, F.struct(runs.alias("runs"), F.col(f"{out}.collapsed").alias("collapsed")))
