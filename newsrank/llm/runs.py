"""Find stretches of a text that repeat with a short period, and collapse them.

A run is a longest stretch of words that all return ``period`` words later, at
least ``TIMES`` periods and ``LEAST`` words long.  Runs are found by matching a
text with itself:

* Suffixes are sorted by prefix doubling.  The ranks of every step are kept; they
  tell in a few steps how far two places agree, ahead and back.
* The text is cut into dyadic blocks, that is, of 8, 16, 32 and so on words.  Every run
  holds a whole block that returns one period later, between one and two block
  lengths away (for blocks of 8 words, anywhere up to there).
* All places where a block occurs are neighbours among the sorted suffixes.  A
  wavelet tree over these names the ones that follow in half a block length of
  text.  If there are more than two, they form a progression, and a period can only lead
  to the place where the block's own repetition starts or ends as it does here.
* Each candidate period is extended to both sides as far as it holds.

Only texts in which sequences of 8 words return are looked at in this way.  A task
holds about 200 bytes for each word of the longest such text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsrank.llm.substrings import mixed
from newsrank.llm.text import slices, words

LEAST = 24
TIMES = 3
BLOCK = 8

FOUND = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class SortedSuffixes:
    """The suffixes of a sequence in order.  ``ranks[k]`` ranks the stretches of
    ``2**k`` words: the number of suffixes that start with a smaller one.  The
    last word must not occur elsewhere."""

    def __init__(self, sequence: np.ndarray):
        n = self.size = len(sequence)
        self.ranks: list[np.ndarray] = []
        key, width = sequence, 1
        while True:
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            new = np.ones(n, bool)
            new[1:] = ordered[1:] != ordered[:-1]
            heads = np.nonzero(new)[0]
            rank = np.full(n + 1, -1, "int32")
            rank[order] = np.repeat(heads, np.diff(np.append(heads, n)))
            self.ranks.append(rank)
            if new.all():
                break
            after = np.zeros(n, "int64")
            after[: max(0, n - width)] = rank[width:n] + 1
            key = rank[:n] * np.int64(n + 1) + after
            width *= 2
        self.order = order

    def ahead(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words agree from ``a`` and from the later ``b`` on."""
        start = a
        for k in reversed(range(len(self.ranks))):
            rank = self.ranks[k]
            step = (rank[a] == rank[np.minimum(b, self.size)]).astype("int64") << k
            a, b = a + step, b + step
        return a - start

    def back(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and before the later ``b`` agree."""
        start = a
        for k in reversed(range(len(self.ranks))):
            rank, x = self.ranks[k], a - (1 << k)
            step = ((x >= 0) & (rank[np.maximum(x, 0)] == rank[np.maximum(b - (1 << k), 0)])).astype("int64") << k
            a, b = a - step, b - step
        return start - a


class WaveletTree:
    """Numbers below ``2**bits`` in given order, for questions on the values
    between two places ``low`` and ``high`` of that order."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(len(values)).bit_length())
        self.zeros: list[np.ndarray] = []
        for bit in reversed(range(self.bits)):
            zero = (values >> bit & 1) == 0
            self.zeros.append(np.concatenate([[0], np.cumsum(zero)]).astype("int32"))
            values = np.concatenate([values[zero], values[~zero]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many of the values are smaller than ``value``."""
        total = np.zeros(len(low), "int64")
        for level, zeros in enumerate(self.zeros):
            a, b = zeros[low], zeros[high]
            one = value >> (self.bits - 1 - level) & 1 == 1
            total += np.where(one, b - a, 0)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
        return np.where(value >> self.bits > 0, total + high - low, total)

    def smallest(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The value that has ``place`` smaller ones."""
        value = np.zeros(len(low), "int64")
        for zeros in self.zeros:
            a, b = zeros[low], zeros[high]
            one = place >= b - a
            place = np.where(one, place - (b - a), place)
            low, high = np.where(one, zeros[-1] + low - a, a), np.where(one, zeros[-1] + high - b, b)
            value = value * 2 + one
        return value


def _candidates(suffixes: SortedSuffixes, tree: WaveletTree, level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and possible periods there, from the blocks of ``2**level`` words."""
    block, n = 1 << level, suffixes.size
    at = np.arange(0, n - block + 1, block)
    low = suffixes.ranks[level][at].astype("int64")
    high = low + np.bincount(suffixes.ranks[level][:n], minlength=n)[low]
    at, low, high = (x[high - low > 1] for x in (at, low, high))
    half = block // 2
    for first_gap in range(1 if block == BLOCK else block, 2 * block, half):
        before = tree.below(low, high, at + first_gap)
        found = tree.below(low, high, np.minimum(at + first_gap + half, n)) - before
        some = np.nonzero(found > 0)[0]
        first = tree.smallest(low[some], high[some], before[some])
        yield at[some], first - at[some]
        more = found[some] > 1
        some, first = some[more], first[more]
        second = tree.smallest(low[some], high[some], before[some] + 1)
        yield at[some], second - at[some]
        many = found[some] > 2
        here, there, period = at[some[many]], first[many], (second - first)[many]
        yield here, there + suffixes.ahead(there, there + period) - here - suffixes.ahead(here, here + period)
        yield here, there - suffixes.back(there, there + period) - here + suffixes.back(here, here + period)


def runs_of(sequence: np.ndarray) -> np.ndarray:
    """``start, end, period`` of all runs, sorted.  The sequence must end with
    a word that does not occur elsewhere."""
    suffixes = SortedSuffixes(sequence)
    tree = WaveletTree(suffixes.order)
    runs = [np.zeros((0, 3), "int64")]
    # Above the last level but one no stretch returns.
    for level in range(BLOCK.bit_length() - 1, len(suffixes.ranks) - 1):
        for at, period in _candidates(suffixes, tree, level):
            possible = (period > 0) & (at + period < len(sequence))
            at, period = at[possible], period[possible]
            start = at - suffixes.back(at, at + period)
            end = at + period + suffixes.ahead(at, at + period)
            long = end - start >= np.maximum(LEAST, TIMES * period)
            runs.append(np.unique(np.stack([start, end, period], axis=1)[long], axis=0))
    # The same stretch also repeats with the multiples of its period.
    found = np.unique(np.concatenate(runs), axis=0)
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _returning(sequence: np.ndarray, owner: np.ndarray, docs: int) -> np.ndarray:
    """Which documents have enough places whose next ``BLOCK`` words return in them."""
    code = mixed(sequence.view("u8"), BLOCK) + owner[: max(0, len(sequence) - BLOCK + 1)].view("u8") * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(code)
    same = np.zeros(len(code) + 1, bool)
    same[1:-1] = code[order[1:]] == code[order[:-1]]
    places = np.bincount(owner[order[same[1:] | same[:-1]]], minlength=docs)
    return places > LEAST - LEAST // TIMES - BLOCK


def find_runs(texts: Sequence[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The words of each text and its runs as ``start, end, period``."""
    split = [words(t) for t in texts]
    known: dict[bytes, int] = {}
    number = count(1)
    # Each text ends with a number of its own, so nothing runs on into the next.
    coded = [np.fromiter(map(known.setdefault, w, number), "int64", len(w)) for w in split]
    sequence = np.concatenate([np.append(c, -i - 1) for i, c in enumerate(coded)])
    sizes = np.array([len(w) + 1 for w in split])
    chosen = _returning(sequence, np.repeat(np.arange(len(split)), sizes), len(split))
    found = np.zeros((0, 3), "int64")
    ends = np.cumsum(np.where(chosen, sizes, 0))
    if chosen.any():
        found = runs_of(sequence[np.repeat(chosen, sizes)])
    cuts = np.searchsorted(found[:, 0], ends)
    for own, a, b, end, size in zip(split, [0, *cuts[:-1]], cuts, ends, sizes, strict=True):
        yield own, found[a:b] - [end - size, end - size, 0]


def collapsed(parts: list[bytes], runs: np.ndarray) -> str:
    """The words without those that a run repeats: the first period stays."""
    if len(runs):
        change = np.zeros(len(parts) + 1, "int64")
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        parts = [parts[i] for i in np.nonzero(np.cumsum(change[:-1]) == 0)[0].tolist()]
    return b" ".join(parts).decode()


def periodic_runs(text: str | Column) -> Column:
    """``n_words, runs, collapsed`` of a text column.

    ``runs`` are sorted by start, then period; words are numbered from 0.
    ``collapsed`` keeps the first period of each run and all words outside, joined
    by single spaces.  NULL and empty texts have no words and no runs.
    """

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for part in slices(texts.tolist(), 1 << 20):
            for own, runs in find_runs(part):
                listed = [{"start": a, "length": b - a, "period": p} for a, b, p in runs.tolist()]
                rows.append((len(own), listed, collapsed(own, runs)))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return find(text)
