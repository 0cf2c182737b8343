"""Periodic runs of words, such as looping output or a phrase repeated over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that is at least three periods and ``MIN_WORDS`` long and that no neighbouring
word extends.  Instead of trying every period, each text's words are searched
for their own blocks:

1. Prefix doubling names all blocks of 1, 2, 4, ... words and ends in a suffix
   array, in which equal blocks are neighbours.  A wavelet tree over it finds
   the next occurrence of a block after any place.
2. Words are cut into blocks of 8, 16, 32, ... words.  A run with a period of
   at least one and less than two blocks repeats a block in the window of that
   distance.  All its occurrences there are equally spaced: one or two give
   candidate periods directly.  More mean that the block itself is periodic,
   and then the ends of the two periodic stretches differ by the period.
3. A candidate is extended to both sides by comparing named blocks.

Short texts are searched together; words of different texts never match.

Defined cases: null and empty texts have no words and no runs; words are parted
by ASCII white space; repeated rows are independent of each other; an empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_PERIODS = 3
FIRST_BLOCK = 3  # blocks of 2 ** 3 words; three of them fit in the shortest run
WORDS_AT_ONCE = 200_000  # of short texts; a longer text is searched alone
RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


class BlockNames:
    """Names of all blocks of ``2 ** level`` words: equal blocks, equal names.

    A name is the place of its first block in the suffix array.
    """

    def __init__(self, words: np.ndarray, longest: int):
        order = np.argsort(words, kind="stable")
        self.levels, names = [], np.empty(len(words), np.int64)
        names[order] = np.searchsorted(words[order], words[order])
        size = 1
        while True:
            self.levels.append(names.astype(np.int32))
            shared = np.flatnonzero(np.bincount(names, minlength=len(names))[names] > 1)
            if 2 * size > longest or not len(shared):
                break
            # Only blocks that still share their name are told apart by the words after them.
            after = np.where(shared + size < len(names), names[np.minimum(shared + size, len(names) - 1)], -1)
            rank = np.lexsort((after, names[shared]))
            shared, after = shared[rank], after[rank]
            first = np.concatenate([[True], names[shared][1:] != names[shared][:-1]])
            differs = first | np.concatenate([[True], after[1:] != after[:-1]])
            at = np.arange(len(shared))
            moved = np.maximum.accumulate(np.where(differs, at, 0)) - np.maximum.accumulate(np.where(first, at, 0))
            names = names.copy()
            names[shared] += moved
            size *= 2
        self.suffixes = np.argsort(names, kind="stable")

    def level(self, level: int) -> np.ndarray:
        return self.levels[min(level, len(self.levels) - 1)]

    def agreement(self, a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal, or how many before them."""
        n, total = len(self.levels[0]), np.zeros(len(a), np.int64)
        for level in reversed(range(len(self.levels))):
            size, names, more = 1 << level, self.levels[level], np.ones(len(a), bool)
            while more.any():
                x, y = (a - total - size, b - total - size) if backward else (a + total, b + total)
                more &= (np.minimum(x, y) >= 0) & (np.maximum(x, y) < n)
                more[more] = names[x[more]] == names[y[more]]
                total[more] += size
                if level < len(self.levels) - 1:
                    break
        return total


class WaveletTree:
    """Answers which is the smallest value from ``least`` on among ``values[low:high]``."""

    def __init__(self, values: np.ndarray):
        self.layers = []
        for bit in reversed(range(int(values.max(initial=0)).bit_length())):
            ones = (values >> bit & 1).astype(bool)
            self.layers.append((bit, np.concatenate([[0], (~ones).cumsum()])))
            values = np.concatenate([values[~ones], values[ones]])

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The value, or -1 where there is none."""
        start, end, below = low, high, np.zeros(len(low), np.int64)
        least = np.minimum(least, 1 << len(self.layers))
        beyond = least >> len(self.layers) > 0
        for bit, zeros in self.layers:
            one, left, right = least >> bit & 1 > 0, zeros[start], zeros[end]
            below += np.where(one, right - left, 0)
            start, end = (np.where(one, zeros[-1] + at - zero, zero) for at, zero in ((start, left), (end, right)))
        none = beyond | (below >= high - low)
        rank, start, end, value = np.where(none, 0, below), low, high, np.zeros(len(low), np.int64)
        for bit, zeros in self.layers:
            left, right = zeros[start], zeros[end]
            one = rank >= right - left
            rank = np.where(one, rank - (right - left), rank)
            start, end = (np.where(one, zeros[-1] + at - zero, zero) for at, zero in ((start, left), (end, right)))
            value |= one.astype(np.int64) << bit
        return np.where(none, -1, value)


def candidate_periods(names: BlockNames, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that include, for every run, a place inside it with its smallest period."""
    # Blocks shorter than the first kind are never looked up, so only words that start a repeated one are kept.
    first = names.level(FIRST_BLOCK)
    repeated = np.bincount(first, minlength=len(first))[first] > 1
    kept = np.concatenate([[0], repeated[names.suffixes].cumsum()])
    tree = WaveletTree(names.suffixes[repeated[names.suffixes]])
    places, periods = [], []

    def propose(at: np.ndarray, period: np.ndarray, valid: np.ndarray) -> None:
        places.append(at[valid & (period > 0)])
        periods.append(period[valid & (period > 0)])

    level = FIRST_BLOCK
    while MIN_PERIODS << level <= max(longest, MIN_PERIODS << FIRST_BLOCK):
        size, own = 1 << level, names.level(level)
        count = np.bincount(own, minlength=len(own))
        at = np.arange(0, len(own), size)
        at = at[(count[own[at]] > 1) & repeated[at]]
        low, high = kept[own[at]], kept[own[at] + count[own[at]]]
        if level == FIRST_BLOCK:
            near = tree.successor(low, high, at + 1)
            propose(at, near - at, (near >= 0) & (near < at + size))
        one = tree.successor(low, high, at + size)
        inside = (one >= 0) & (one < at + 2 * size)
        at, low, high, one = at[inside], low[inside], high[inside], one[inside]
        propose(at, one - at, np.ones(len(at), bool))
        two = tree.successor(low, high, one + 1)
        inside = (two >= 0) & (two < at + 2 * size)
        at, one, two = at[inside], one[inside], two[inside]
        propose(at, two - at, np.ones(len(at), bool))
        step = two - one
        for backward in (False, True):
            ends = names.agreement(one, two, backward) - names.agreement(at, at + step, backward)
            propose(at, one - at - ends if backward else one - at + ends, np.ones(len(at), bool))
        level += 1
    return np.concatenate(places), np.concatenate(periods)


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs, in order; no text has more than ``longest`` words."""
    none = np.zeros(0, np.int64)
    if longest < MIN_WORDS:
        return none, none, none
    names = BlockNames(words, longest)
    at, period = candidate_periods(names, longest)
    inside = at + period < len(words)
    at, period = np.unique(np.stack([at[inside], period[inside]]), axis=1)
    start = at - names.agreement(at, at + period, backward=True)
    end = at + period + names.agreement(at, at + period)
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[long], end[long], period[long]
    # The same stretch also has every multiple of its smallest period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[:len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _search(texts: list[list[bytes]]) -> tuple[list[list[tuple[int, int, int]]], list[str]]:
    """Runs of every text's words, and the words left when each run keeps its first period only."""
    sizes = np.array([*map(len, texts)], np.int64)
    ends = sizes.cumsum()
    flat = [word for words in texts for word in words]
    codes, known = pd.factorize(np.array(flat, dtype=object)) if flat else (np.zeros(0, np.int64), [])
    text_of = np.repeat(np.arange(len(texts)), sizes)
    start, length, period = find_runs(text_of * max(1, len(known)) + codes, int(sizes.max(initial=0)))
    change = (np.bincount(start + period, minlength=len(flat) + 1) - np.bincount(start + length, minlength=len(flat) + 1))
    dropped = change.cumsum() > 0
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for text, *run in zip(*(v.tolist() for v in (text_of[start], start - (ends - sizes)[text_of[start]], length, period))):
        runs[text].append(tuple(run))
    left = [b" ".join([word for word, gone in zip(words, dropped[end - len(words):end]) if not gone] if runs[n] else words)
            for n, (words, end) in enumerate(zip(texts, ends.tolist()))]
    return runs, [text.decode() for text in left]


def search_texts(texts: pa.Array) -> pa.Array:
    """Runs and collapsed text of every text, searching as many at once as hold ``WORDS_AT_ONCE`` words."""
    runs, collapsed, held, size = [], [], [], 0
    for n in range(len(texts)):
        held.append((texts[n].as_py() or "").encode().split())
        size += len(held[-1])
        if size >= WORDS_AT_ONCE or n == len(texts) - 1:
            found = _search(held)
            runs += found[0]
            collapsed += found[1]
            held, size = [], 0
    values = np.array([run for text in runs for run in text], np.int64).reshape(-1, 3)
    offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
    entries = pa.StructArray.from_arrays([*map(pa.array, values.T)], ["start", "length", "period"])
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, entries), pa.array(collapsed, pa.string())],
                                      ["runs", "collapsed"])


def periodic_runs(docs: DataFrame, text: str = "text", found: str = "periodic") -> DataFrame:
    """``docs`` with a column ``found`` (replaced if it exists).

    Its ``runs`` have ``start`` (number of the first word, from 0), ``length``
    and ``period``, ordered by start and period.  ``collapsed`` is the text
    with only the first period of each run, its words parted by single spaces.
    """
    return docs.withColumn(found, F.arrow_udf(search_texts, RUNS)(F.col(text)))
