"""Approximate nearest neighbours with a forest of hash prefixes.

Each tree hashes every vector to a long string of bits, one per random plane,
and keeps the strings in a sorted array; vectors with a common prefix then
stand next to each other, and a search in the array takes the place of walking
down a tree.  A query first goes down to the longest prefix that any tree
shares with it.  From there it goes up in all trees at the same time, one bit
after the other, until the ranges of that prefix length hold enough
candidates: distinct vectors other than the query, however many trees name them
and however many copies they have.  The candidates are ranked by their cosine.

The indexed vectors are dealt to blocks, each with a forest of its own, and the
queries to groups.  Every group visits every block in a task of its own, and the best
of each visit are ranked together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.llm.embeddings import aligned
from newsrank.session import stored

TREES = 64
BITS = 32
REACH = 0.6
LEAST = 50
BLOCK = 8192
QUERIES_AT_ONCE = 20_000


class PrefixForest:
    """Sorted hash strings of the distinct vectors of one block.

    A query stops going up once it has found ``reach`` times as many distinct
    other vectors as the block has, and at least ``LEAST``, ten for each neighbour
    that is usually asked for.
    """

    def __init__(self, vectors: np.ndarray, trees: int = TREES, reach: float = REACH, seed: int = 11):
        self.vectors = vectors
        self.norms = np.sqrt(np.einsum("nd,nd->n", vectors, vectors))
        rows = np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
        _, first, self.distinct = np.unique(rows, return_index=True, return_inverse=True)
        self.planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], BITS))
        self.enough = min(len(first), max(LEAST, int(np.ceil(reach * len(first)))) + 1)
        strings = self.strings(vectors[first])
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        weight = 1 << np.arange(BITS)[::-1]
        return np.stack([((vectors @ plane) > 0) @ weight for plane in self.planes])

    def candidates(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each query's number and which distinct vectors it finds, the query
        itself included; in the order in which they have found enough."""
        strings = self.strings(queries)
        climbing = np.arange(len(queries))
        for dropped in range(BITS + 1):
            prefix = strings[:, climbing] >> dropped << dropped
            low = np.stack([np.searchsorted(tree, p) for tree, p in zip(self.sorted, prefix, strict=True)])
            high = np.stack([np.searchsorted(tree, p + (1 << dropped)) for tree, p in zip(self.sorted, prefix, strict=True)])
            # The ranges hold no more distinct vectors than entries.
            done = (high - low).sum(axis=0) >= self.enough
            for q in np.nonzero(done)[0]:
                seen = np.zeros(self.order.shape[1], bool)
                for tree, a, b in zip(self.order, low[:, q], high[:, q], strict=True):
                    seen[tree[a:b]] = True
                done[q] = np.count_nonzero(seen) >= self.enough
                if done[q]:
                    yield climbing[q], seen
            climbing = climbing[~done]
            if not len(climbing):
                break

    def search(self, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each query's number and its candidates' positions and cosines."""
        norms = np.sqrt(np.einsum("nd,nd->n", queries, queries))
        for q, seen in self.candidates(queries):
            found = np.nonzero(seen[self.distinct])[0]
            # Row by row, so that equal vectors get exactly equal scores.
            yield q, found, np.einsum("nd,d->n", self.vectors[found], queries[q]) / (self.norms[found] * norms[q])


def scaled(vectors: np.ndarray) -> np.ndarray:
    """The vectors times powers of two that bring their largest components near 1.
    Cosines stay the same to the last bit, and no square gets too large or small."""
    _, power = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -power)


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    trees: int = TREES,
    reach: float = REACH,
) -> DataFrame:
    """``query_id, rank, <key>, score``: for each key with a row that meets the
    condition ``queries``, the ``k`` nearest rows of other keys found, by cosine in
    double precision, ties to the smaller key; fewer when there are fewer rows.

    Vectors without a cosine and rows without a key take no part.  Of several rows
    with the key of a query, the one with the smallest vector asks; as
    neighbours, repeated rows count each.
    """
    usable = aligned(vectors, key, vector).where(F.col("key").isNotNull())
    index = stored(usable.withColumn("place", F.monotonically_increasing_id()), "index")
    marked = vectors.where(queries).select(F.col(key).alias("key")).distinct()
    asked = stored(index.join(marked, "key", "left_semi").groupBy("key").agg(F.min("vector").alias("vector")), "queries")
    blocks, groups = max(1, -(-index.count() // BLOCK)), max(1, -(-asked.count() // QUERIES_AT_ONCE))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def search(block: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        best = [pd.DataFrame({"query_id": [], "key": [], "score": []})]
        if len(block) and len(group):
            keys, ids = block["key"].to_numpy(), group["key"].to_numpy()
            forest = PrefixForest(scaled(np.stack(block["vector"].to_numpy())), trees, reach)
            for q, found, score in forest.search(scaled(np.stack(group["vector"].to_numpy()))):
                other = keys[found] != ids[q]
                found, score = found[other], score[other]
                top = _top(keys[found], score, k)
                best.append(pd.DataFrame({"query_id": ids[q], "key": keys[found[top]], "score": score[top]}))
        return pd.concat(best[1:] or best, ignore_index=True)

    dealt = index.select("key", "vector", F.pmod("place", F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group"))
    sent = asked.select("key", "vector", every(blocks).alias("block"), F.pmod(F.xxhash64("key"), F.lit(groups)).cast("int").alias("group"))
    cells = dealt.groupBy("block", "group").cogroup(sent.groupBy("block", "group"))
    found = cells.applyInPandas(search, "query_id bigint, key bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("key").alias(key), "score")


def _top(keys: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best scores, ties by key, without a full sort."""
    if len(score) <= k:
        return np.lexsort((keys, -score))
    least = np.partition(score, len(score) - k)[len(score) - k]
    near = np.nonzero(score >= least)[0]
    return near[np.lexsort((keys[near], -score[near]))[:k]]
