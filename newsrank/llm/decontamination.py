"""Find and remove passages of test items in training texts.

A window is ``WINDOW`` consecutive words of a test item; a shorter item is one
window as a whole.  The hash codes of all windows are broadcast as a set.  Each
task reads its texts once, looks the codes of all their word windows up in the
set, and compares every hit with the item's own words, so no two different
windows are taken for the same.  The documents are not shuffled.

Words are runs of digits, letters a to z and any characters beyond ASCII, after
A to Z are lower-cased; all other characters only separate them.

Test items are measured before they are broadcast.  Where they exceed
``PART_BYTES``, they are dealt to parts below it that are looked for one after the
other, and the findings of each document are put together at the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.llm.substrings import mixed
from newsrank.llm.text import coded_words, slices
from newsrank.operators.ranking import null_safe_join
from newsrank.session import stored

WINDOW = 10
PART_BYTES = 32 << 20
FINDINGS = "struct<n_words: bigint, hits: array<int>, items: array<string>>"

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_PLAIN = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def plain(text: str | None) -> bytes:
    """UTF-8 text in lower case with spaces for everything between words."""
    return text.encode("utf-8", "replace").translate(_PLAIN).lower() if text else b""


@dataclass
class Windows:
    """Windows of one width, sorted by code: where each stands in the items' joined
    words, and whose it is.  ``mask`` tells most other codes at a glance."""

    codes: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    item: np.ndarray
    mask: np.ndarray

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Positions of the ``codes`` that are in the set."""
        maybe = np.nonzero(self.mask[codes & np.uint64(len(self.mask) - 1)])[0]
        at = np.minimum(np.searchsorted(self.codes, codes[maybe]), len(self.codes) - 1)
        return maybe[self.codes[at] == codes[maybe]]

    def owners(self, code: np.uint64, words: bytes, text: bytes) -> frozenset[int]:
        """The items that have exactly these ``words``."""
        low, high = np.searchsorted(self.codes, code), np.searchsorted(self.codes, code, "right")
        return frozenset(int(self.item[k]) for k in range(low, high) if text[self.start[k] : self.stop[k]] == words)


class Passages:
    """The windows of a list of test items."""

    def __init__(self, ids: Sequence[str | None], texts: Sequence[str | None]):
        self.ids = list(ids)
        words = [plain(t).split() for t in texts]
        self.text = b" ".join(b" ".join(w) for w in words if w)
        starts, stops, codes = coded_words(self.text)
        sizes = np.array([len(w) for w in words], "int64")
        first = np.cumsum(sizes) - sizes
        self.windows: dict[int, Windows] = {}
        for width in sorted(set(np.minimum(sizes[sizes > 0], WINDOW).tolist())):
            items = np.nonzero(np.minimum(sizes, WINDOW) == width)[0]
            count = sizes[items] - width + 1
            item = np.repeat(items, count)
            at = first[item] + np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count)
            code = mixed(codes, width)[at]
            order = np.argsort(code, kind="stable")
            mask = np.zeros(1 << max(16, int(16 * len(code)).bit_length()), bool)
            mask[code & np.uint64(len(mask) - 1)] = True
            self.windows[width] = Windows(code[order], starts[at[order]], stops[at[order] + width - 1], item[order], mask)

    def search(self, texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, list[str]]]:
        """For each text its number of words, the numbers of the words inside test
        windows, and the sorted ids of the items that these belong to."""
        prepared = [plain(t) for t in texts]
        joined = b" ".join(prepared)
        starts, stops, codes = coded_words(joined)
        ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in prepared]))
        cover = np.zeros(len(codes) + 1, "int64")
        items: list[set[int]] = [set() for _ in texts]
        for width, windows in self.windows.items():
            code = mixed(codes, width)
            hits = windows.find(code)
            owner = np.searchsorted(ends, hits, "right")
            inside = hits + width <= ends[owner]
            known: dict[bytes, frozenset[int]] = {}
            for i, doc in zip(hits[inside].tolist(), owner[inside].tolist(), strict=True):
                words = b" ".join(joined[starts[i] : stops[i + width - 1]].split())
                if words not in known:
                    known[words] = windows.owners(code[i], words, self.text)
                if known[words]:
                    items[doc] |= known[words]
                    cover[i] += 1
                    cover[i + width] -= 1
        hit = np.nonzero(np.cumsum(cover[:-1]) > 0)[0]
        first = np.concatenate([[0], ends[:-1]])
        for a, b, found in zip(first.tolist(), ends.tolist(), items, strict=True):
            own = hit[slice(*np.searchsorted(hit, [a, b]))] - a
            yield b - a, own, sorted({self.ids[i] for i in found if self.ids[i] is not None})


def findings(text: str | Column, passages) -> Column:
    """``n_words, hits, items`` of a text column, for broadcast ``passages``."""

    @F.pandas_udf(FINDINGS)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = [row for part in slices(texts.tolist()) for row in passages.value.search(part)]
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return search(text)


def find_passages(
    docs: DataFrame,
    tests: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``key, text, n_words, hits, items`` for each row of ``docs``.

    ``hits`` are the numbers of the words that stand inside any occurrence of a
    test window, ``items`` the sorted distinct ids, as strings, of the items whose
    windows occur.  NULL and empty texts have no words, on either side.  Items
    with equal ids count as one; windows of an item without an id are hit but not
    listed.  Repeated documents are treated alike.
    """
    sc = docs.sparkSession.sparkContext
    items = tests.where(F.col(item_text).isNotNull()).select(F.col(item).cast("string").alias("id"), F.col(item_text).alias("words"))
    size = items.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    parts = max(1, -(-size // part_bytes))
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def search(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("id", "words"), F.lit(parts)) == part).toPandas()
        passages = sc.broadcast(Passages(rows["id"].tolist(), rows["words"].tolist()))
        return own.select("key", "text", findings("text", passages).alias("found"))

    if parts == 1:
        return search(0).select(F.col("key").alias(key), F.col("text").alias(text), "found.*")
    version = F.xxhash64("text").alias("version")
    found = None
    for part in range(parts):
        hits = stored(search(part).where(F.size("found.hits") > 0).select("key", version, "found.hits", "found.items"), "passages")
        found = hits if found is None else found.union(hits)
    merged = found.groupBy("key", "version").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    words = F.coalesce(F.regexp_count("text", F.lit(WORD.pattern)), F.lit(0)).cast("bigint")
    joined = null_safe_join(own.select("key", "text", version, words.alias("n_words")), merged, ["key", "version"], "left")
    return joined.select(
        F.col("key").alias(key),
        F.col("text").alias(text),
        "n_words",
        F.coalesce("hits", F.array().cast("array<int>")).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def cut_words(text: str, hits: Sequence[int]) -> str:
    """The text without the words numbered in ``hits`` and what stands between
    neighbouring ones."""
    spans = [m.span() for m in WORD.finditer(text)]
    out, at = [], 0
    runs = np.split(np.asarray(hits), np.nonzero(np.diff(hits) != 1)[0] + 1)
    for run in runs:
        out.append(text[at : spans[run[0]][0]])
        at = spans[run[-1]][1]
    return "".join([*out, text[at:]])


def remove_passages(docs: DataFrame, tests: DataFrame, whole_documents: bool = False, key: str = "doc_id", text: str = "text", **names: str) -> DataFrame:
    """``key, text`` without the test passages, or without the documents that have any."""
    found = find_passages(docs, tests, key, text, **names)
    if whole_documents:
        return found.where(F.size("hits") == 0).select(key, text)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([cut_words(t, h) if len(h) else t for t, h in zip(texts, hits, strict=True)], dtype=object)

    return found.select(key, cut(text, "hits").alias(text))
