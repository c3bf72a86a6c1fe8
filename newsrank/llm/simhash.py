"""Near-duplicate documents by SimHash fingerprints and a covering code.

A fingerprint has 64 bits; a bit is set if it is set in over half of the
hashes of the text's word shingles.  Texts that share most shingles differ in
few bits.

To find all fingerprints within ``max_bits`` of each other, the 64 bits are cut
into so many blocks that two near fingerprints differ in at most one bit of
some block.  In each block the words of a covering code serve as anchors: the
block is cut into stretches of 15, 7, 3 or 1 bits with perfect codes, of which
every value has a word within one bit.  A fingerprint goes to every anchor
within the covering radius plus one, so it always meets its near ones at their
nearest anchor, and only members of the same anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.llm.pairs import cells, local_roots, member_pairs, whole_cells
from newsrank.operators.graph import component_labels
from newsrank.operators.skew import join_counted
from newsrank.session import stored

SEED = 42
GROUP_LIMIT = 4000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the text's ``shingle``-word sequences, repeats included.

    A to Z are lower-cased.  A text of fewer words counts as one sequence; one
    without words has fingerprint 0.
    """
    parts = text.encode("utf-8", "replace").lower().split() if text else []
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(shingle, len(parts))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(parts) - width + 1].tolist(), (ends[width - 1 :] - 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, "int64")
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view("u1").reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(text: str | Column, shingle: int) -> Column:
    """Fingerprint column (bigint holding the 64 bits) of a text column."""

    @F.pandas_udf("bigint")
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return compute(text)


@lru_cache
def code_words(length: int) -> np.ndarray:
    """For each value of ``length`` bits (1, 3, 7 or 15), the code words to
    visit: the nearest first, then those one bit beyond the covering radius.
    -1 fills the rows of values that have fewer.

    The code holds the values whose set positions, counted from 1, have an
    exclusive or of 0.  Another value's nearest word differs at the position
    which that exclusive or names, and the next ones at two positions whose
    exclusive or it is.
    """
    values = np.arange(1 << length)
    if length == 1:
        return np.stack([values, values ^ 1], axis=1)
    places = range(1, length + 1)
    rest = np.zeros_like(values)
    for p in places:
        rest ^= np.where(values >> (p - 1) & 1, p, 0)
    out = np.full((len(values), 1 + (length - 1) // 2), -1)
    out[:, 0] = np.where(rest > 0, values ^ (1 << np.maximum(rest, 1) - 1), values)
    filled = np.ones(len(values), "int64")
    for p in places:
        q = rest ^ p
        rows = np.nonzero((rest > 0) & (q > p))[0]
        out[rows, filled[rows]] = values[rows] ^ (1 << (p - 1)) ^ (1 << (q[rows] - 1))
        filled[rows] += 1
    return out


def block_layout(max_bits: int) -> list[list[tuple[int, int]]]:
    """Blocks as lists of ``(first bit, length)`` stretches."""
    blocks, at = max_bits // 2 + 1, 0
    layout = []
    for k in range(blocks):
        left = (64 * (k + 1)) // blocks - at
        block = []
        while left:
            length = next(n for n in (15, 7, 3, 1) if n <= left)
            block.append((at, length))
            at, left = at + length, left - length
        layout.append(block)
    return layout


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, group, home)`` for each anchor that each fingerprint visits;
    ``home`` marks the nearest anchor of a block."""
    rows, groups, homes = [], [], []
    everyone = np.arange(len(prints))
    for k, block in enumerate(block_layout(max_bits)):
        near = [code_words(n)[(prints >> np.uint64(at) & np.uint64((1 << n) - 1)).astype("int64")] for at, n in block]
        shift = np.cumsum([0] + [n for _, n in block[:-1]])
        home = sum(words[:, 0] << s for words, s in zip(near, shift, strict=True))
        rows.append(everyone)
        groups.append(home << 8 | k)
        homes.append(np.ones(len(prints), bool))
        for words, s in zip(near, shift, strict=True):
            for col in range(1, words.shape[1]):
                there = np.nonzero(words[:, col] >= 0)[0]
                moved = home[there] ^ (words[there, 0] << s) ^ (words[there, col] << s)
                rows.append(there)
                groups.append(moved << 8 | k)
                homes.append(np.zeros(len(there), bool))
    return np.concatenate(rows), np.concatenate(groups), np.concatenate(homes)


def near_links(prints: DataFrame, max_bits: int, limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a, b`` that join every two of the distinct fingerprints
    (column ``print``) within ``max_bits``, directly or over others.

    Each task answers with one link per fingerprint to the smallest one of its
    local group, so a dense group of n members gives n links, not n squared.
    """

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            row, group, home = anchors(values.view("u8"), max_bits)
            yield pd.DataFrame({"group": group, "print": values[row], "home": home})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(batches):
            distinct, at = np.unique(frame["print"].to_numpy(), return_inverse=True)
            bits, home = distinct.view("u8")[at], frame["home"].to_numpy()
            root = np.arange(len(distinct))
            for a, b in member_pairs(frame):
                new = (home[a] | home[b]) & (root[at[a]] != root[at[b]])
                a, b = a[new], b[new]
                near = np.bitwise_count(bits[a] ^ bits[b]) <= max_bits
                if near.any():
                    a, b = root[at[a[near]]], root[at[b[near]]]
                    root = local_roots(len(root), a, b)[root]
            linked = root != np.arange(len(root))
            yield pd.DataFrame({"a": distinct[linked], "b": distinct[root[linked]]})

    visits = prints.select("print").mapInPandas(visit, "group bigint, print bigint, home boolean")
    return cells(visits, "print", limit).mapInPandas(compare, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``key, print, component_id`` per document: its fingerprint and the
    smallest key of the documents reachable over links of at most
    ``max_bits`` differing bits.

    NULL and empty texts have fingerprint 0 and link like any other.  Rows
    with a NULL key take part, but never name a group unless all are NULL.
    """
    marked = stored(docs.select(F.col(key).alias("key"), fingerprints(text, shingle).alias("print")), "prints")
    distinct = marked.groupBy("print").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(distinct, "distinct-prints")
    groups = component_labels(near_links(distinct, max_bits), "a", "b").select(
        F.col("name").alias("print"), F.col("component").alias("root")
    )
    named = stored(distinct.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print")), "named-prints")
    smallest = named.groupBy("root").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members"))
    labels = join_counted(named, stored(smallest, "groups"), "root", "members").select("print", "component_id", "copies")
    found = join_counted(marked, stored(labels, "labels"), "print", "copies")
    return found.select(F.col("key").alias(key), "print", "component_id")
