"""Group the spelling variants of a corpus by edits over a reduced alphabet.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Comparing all words is out of the question, and listing every edit over
the whole alphabet gives far too many strings.  So letters are hashed to a few
symbols.  Words one edit apart are at most one edit apart when written in symbols,
and over few symbols all one-edit neighbours of a word can be listed.  They are
joined with the vocabulary, written in symbols too, and each match is verified on
the original words.

Short words get more symbols than long ones, and all get more as the vocabulary grows,
so that few different words look alike in symbols at any size.

A stored vocabulary is small in its files and several times larger in memory, so joins
with it ask for a sort-merge join: a broadcast would pass it through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.session import discard, stored

LEAST_LETTERS = 5
LEAST_COUNT = 3
RATIO = 2

LETTERS = f"[a-zA-ZÀ-ÿ]{{{LEAST_LETTERS},}}"
ENTRIES_AT_ONCE = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))
_VALUES = np.random.default_rng(13).integers(0, 2**64, 4096, dtype="u8")


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n``: words of at least ``LEAST_LETTERS`` letters (a to z and U+00C0
    to U+00FF, A to Z lower-cased) that occur at least ``LEAST_COUNT`` times in all
    texts together.  NULL texts have none."""
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), 0)).alias("word"))
    # Counted as written first, so that only distinct words are lower-cased.
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    lower = F.translate("word", ascii_uppercase, ascii_lowercase).alias("word")
    return counts.groupBy(lower).agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def symbols(length: int, vocabulary: int) -> int:
    """How many symbols give words of ``length`` letters about as many forms as there
    are words."""
    return max(2, round(vocabulary ** (1 / length)))


class Reduced:
    """Words of equal length in symbols.  A string of symbols is told by a code: the
    sum of its symbols' values times powers of an odd number.  The code of every edit
    follows from sums over the parts before and after it."""

    def __init__(self, words: list[str], vocabulary: int):
        self.vocabulary = vocabulary
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype("u8")
        self.length = self.letters.shape[1]
        self.powers = np.cumprod(np.full(self.length, _BASE, "u8"))

    def _sums(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's symbols, in those of words of ``length`` letters, the sums of
        their terms before each place, and the values of the symbols."""
        count = symbols(length, self.vocabulary)
        values = _VALUES[np.arange(count) % len(_VALUES)] + np.uint64(length)
        symbol = ((self.letters * np.uint64(_BASE) >> np.uint64(32)) % np.uint64(count)).astype("int64")
        before = np.zeros((len(symbol), self.length + 1), "u8")
        np.cumsum(values[symbol] * self.powers, axis=1, out=before[:, 1:])
        return symbol, before, values

    def codes(self) -> np.ndarray:
        """The code of each word."""
        return self._sums(self.length)[1][:, -1]

    def edits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Word positions and the codes of their one-edit neighbours.

        Each two neighbours are listed from one side: from the longer one, or
        from the one with the smaller symbol where they differ.
        """
        if self.length > LEAST_LETTERS:
            _, before, _ = self._sums(self.length - 1)
            shorter = np.sort(before[:, :-1] + (before[:, -1:] - before[:, 1:]) * _UNBASE, axis=1)
            # Deleting either of two equal symbols gives the same string.
            new = np.ones(shorter.shape, bool)
            new[:, 1:] = shorter[:, 1:] != shorter[:, :-1]
            yield np.nonzero(new)[0], shorter[new]
        symbol, before, values = self._sums(self.length)
        for larger in range(1, len(values)):
            word, place = np.nonzero(symbol < larger)
            yield word, before[word, -1] + (values[larger] - values[symbol[word, place]]) * self.powers[place]


def _by_length(batch: pd.DataFrame, vocabulary: int) -> Iterator[tuple[pd.DataFrame, Reduced]]:
    """The batch in parts of equally long words."""
    for length, rows in batch.groupby(batch["word"].str.len()):
        step = max(1, ENTRIES_AT_ONCE // (length * 2 * symbols(length, vocabulary) + 1))
        for k in range(0, len(rows), step):
            part = rows.iloc[k : k + step]
            yield part, Reduced(part["word"].tolist(), vocabulary)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words of ``words`` (``id, word, n``)
    that are one edit apart, in both directions."""
    vocabulary = max(2, words.count())

    def own_codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, reduced in _by_length(batch, vocabulary):
                yield part.assign(code=reduced.codes().view("int64"))

    def all_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, reduced in _by_length(batch, vocabulary):
                ids = part["id"].to_numpy()
                for word, codes in reduced.edits():
                    yield pd.DataFrame({"code": codes.view("int64"), "other": ids[word]})

    own = words.mapInPandas(own_codes, "id bigint, word string, n bigint, code bigint")
    edits = words.select("id", "word").mapInPandas(all_edits, "code bigint, other bigint")
    # Words that are written alike in symbols may differ in one letter too.
    alike = own.select("code", F.col("id").alias("other"))
    met = own.join(edits.hint("merge"), "code").unionByName(own.join(alike.hint("merge"), "code").where(F.col("id") < F.col("other")))
    others = words.select(F.col("id").alias("other"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = met.join(others.hint("merge"), "other").where(F.levenshtein("word", "near", 1) == 1)
    there = F.struct("word", "n", "near", "near_n")
    back = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back))).drop("n")


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where the links of ``forms`` (``word, form``) end.  Each step
    doubles the distance, so there are few steps."""
    reached = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(reached.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        discard(reached)
        reached = step.select("word", "root")
        reached.stored_path = step.stored_path
        if not step.where("moved").take(1):
            return reached


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each row of ``words``
    (``word, n``, every word once).

    ``form`` is the most frequent near word (ties: the first by code points) if it
    is at least ``RATIO`` times as frequent as the word, else NULL.  ``root`` is
    reached by following forms to the last one; the word itself if it has no form.
    """
    words = stored(words.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = -F.col("best.less") >= RATIO * F.col("n")
    found = words.join(near.hint("merge"), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    found = stored(found, "variants")
    roots = last_forms(found.where(F.col("form").isNotNull()))
    grouped = found.join(roots.hint("merge"), "word", "left").withColumn("root", F.coalesce("root", "word"))
    return grouped.select("word", "form", "root", "n", "n_near", "form_n")
