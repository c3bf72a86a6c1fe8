"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated by random sign flips and fast Hadamard transforms, and
hashed to the nearest of the signed unit vectors, that is, to its largest
coordinate and that coordinate's sign.  Two such hashes together name a bucket of a table.
Near vectors mostly agree in them; where a coordinate was a close second, the
vector is also put into the bucket of that one.  Members of a bucket are
compared by cosine in double precision, so no false link is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.llm.pairs import cells, local_roots, member_pairs, whole_cells
from newsrank.operators.graph import component_labels
from newsrank.operators.skew import join_counted
from newsrank.session import stored

TABLES = 6
HASHES = 2
PROBES = 2
GROUP_LIMIT = 2000


def usable(vector: str) -> Column:
    """Whether a vector can have a cosine: not NULL or all zero, and without
    NULL or non-finite components."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def aligned(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, vector`` of the usable vectors in double precision.  Shorter
    vectors are filled up with zeros to the longest one's length."""
    width = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    full = F.concat(F.col(vector).cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector)))
    return vectors.where(usable(vector)).select(F.col(key).alias("key"), full.alias("vector"))


def rotated(columns: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random sign flips, each followed by a fast Hadamard
    transform, of vectors that stand in columns; their length is a power of two."""
    size, n = columns.shape
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size, 1))
    out = columns
    for flip in signs:
        out = out * flip
        half = 1
        while half < size:
            pairs = out.reshape(-1, 2, half, n)
            total = pairs[:, 0] + pairs[:, 1]
            np.subtract(pairs[:, 0], pairs[:, 1], out=pairs[:, 1])
            pairs[:, 0] = total
            half *= 2
    return out


def buckets(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES) -> np.ndarray:
    """Buckets of each vector, shape ``(n, tables, probes)``: the one of its
    largest coordinates first, then those where one hash takes the second
    largest, the smallest loss first."""
    step = 512  # vectors at a time, to stay in the processor's cache
    parts = [_buckets(vectors[k : k + step], tables, hashes, probes) for k in range(0, len(vectors), step)]
    return np.concatenate(parts) if parts else np.empty((0, tables, probes), "int64")


def _buckets(vectors: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    n, width = vectors.shape
    size = 1 << max(1, (width - 1).bit_length())
    columns = np.zeros((size, n))
    columns[:width] = vectors.T
    rows = np.arange(n)
    out = np.empty((n, tables, probes), "int64")
    for t in range(tables):
        home, change, loss = np.zeros(n, "int64"), [], []
        for h in range(hashes):
            turned = rotated(columns, seed=t * hashes + h)
            length = np.abs(turned)
            best = length.argmax(axis=0)
            top = length[best, rows]
            length[best, rows] = -1
            second = length.argmax(axis=0)
            side = best * 2 + (turned[best, rows] < 0)
            other = second * 2 + (turned[second, rows] < 0)
            home += side * (2 * size) ** h
            change.append((other - side) * (2 * size) ** h)
            loss.append(top - length[second, rows])
        order = np.argsort(np.stack(loss), axis=0, kind="stable")
        out[:, t, 0] = home
        for p in range(1, probes):
            out[:, t, p] = home + np.stack(change)[order[p - 1], rows]
    return out * tables + np.arange(tables)[None, :, None]


def _first_meeting(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first bucket in ``a``'s order that each pair of vectors shares."""
    shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
    return a[np.arange(len(a)), shared.argmax(axis=1)]


def near_links(
    distinct: DataFrame, least: float, tables: int = TABLES, hashes: int = HASHES, probes: int = PROBES, limit: int = GROUP_LIMIT
) -> DataFrame:
    """``key, links, root`` rows for ``distinct`` (``key, vector, copies``).

    ``links`` adds up to the rows linked to each vector, a vector counting once
    for each of its copies; ``root`` links it to the smallest member of its
    local group.  Pairs themselves are not put out.
    """
    if not 1 <= probes <= hashes + 1:
        raise ValueError("a table has one probe for the vector's own bucket and one for each hash")

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch["vector"].to_numpy()).astype("float64")
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.sqrt(np.einsum("nd,nd->n", vectors, vectors))[:, None]
            places = buckets(vectors, tables, hashes, probes).reshape(len(batch), -1)
            width = places.shape[1]
            yield pd.DataFrame(
                {
                    "group": places.ravel(),
                    "key": np.repeat(batch["key"].to_numpy(), width),
                    "copies": np.repeat(batch["copies"].to_numpy(), width),
                    "unit": np.repeat(np.array([v.tobytes() for v in vectors], dtype=object), width),
                    "places": np.repeat(np.array([p.tobytes() for p in places], dtype=object), width),
                }
            )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_cells(batches, rows=50_000):
            if not len(frame):
                continue
            keys, row_of, at = np.unique(frame["key"].to_numpy(), return_index=True, return_inverse=True)
            unit = np.frombuffer(b"".join(frame["unit"].to_numpy()[row_of])).reshape(len(keys), -1)
            places = np.frombuffer(b"".join(frame["places"].to_numpy()[row_of]), "int64").reshape(len(keys), -1)
            group, copies = frame["group"].to_numpy(), frame["copies"].to_numpy()
            links, root = np.zeros(len(keys), "int64"), np.arange(len(keys))
            for a, b in member_pairs(frame):
                near = np.einsum("nd,nd->n", unit[at[a]], unit[at[b]]) >= least
                a, b = a[near], b[near]
                x, y = np.minimum(at[a], at[b]), np.maximum(at[a], at[b])
                # Two vectors may meet in several buckets; only the first counts.
                here = _first_meeting(places[x], places[y]) == group[a]
                a, b = a[here], b[here]
                if len(a):
                    np.add.at(links, at[a], copies[b])
                    np.add.at(links, at[b], copies[a])
                    root = local_roots(len(root), root[at[a]], root[at[b]])[root]
            linked = links > 0
            yield pd.DataFrame({"key": keys[linked], "links": links[linked], "root": keys[root[linked]]})

    visits = distinct.mapInPandas(visit, "group bigint, key bigint, copies bigint, unit binary, places binary")
    return cells(visits, "key", limit).mapInPandas(compare, "key bigint, links bigint, root bigint")


def near_duplicates(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.95, **hashing: int
) -> DataFrame:
    """Per vector: ``key, n_links, component_id, kept``.

    Vectors link at a cosine of ``least`` or more.  ``component_id`` is the
    smallest key reachable over links, and ``kept`` marks that vector.
    Identical vectors are compared once for all.  Vectors without a cosine
    (see ``usable``) link with nothing.  ``hashing`` may set ``tables``,
    ``hashes`` and ``probes``; three hashes suit some ten million vectors or more.
    """
    whole = stored(aligned(vectors, key, vector), "vectors")
    copies = whole.groupBy("vector").agg(F.min("key").alias("key"), F.count(F.lit(1)).alias("copies"))
    distinct = stored(copies, "distinct-vectors")
    found = stored(near_links(distinct, least, **hashing), "links")
    groups = component_labels(found, "key", "root").select(F.col("name").alias("key"), "component")
    linked = found.groupBy("key").agg(F.sum("links").alias("links"))
    labels = distinct.join(linked, "key", "left").join(groups, "key", "left")
    labels = labels.select(
        "vector",
        "copies",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "key").alias("component_id"),
    )
    members = join_counted(whole, stored(labels, "labels"), "vector", "copies").select("key", "n_links", "component_id")
    lone = vectors.where(~usable(vector)).select(
        F.col(key).alias("key"), F.lit(0).cast("bigint").alias("n_links"), F.col(key).cast("bigint").alias("component_id")
    )
    kept = F.col("key").eqNullSafe(F.col("component_id"))
    return members.unionByName(lone).withColumn("kept", kept).withColumnRenamed("key", key)
