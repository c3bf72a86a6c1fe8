"""Compare the members of many groups inside tasks of bounded size.

Candidate searches deal rows out to groups (buckets, anchors) and compare the
members of each.  Most groups are tiny and a few are huge.  ``cells`` splits
the huge ones into pairs of parts that can go to different tasks, and
``member_pairs`` walks all groups of a task at once with array operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["group", "low", "high"]


def cells(entries: DataFrame, member: str, limit: int) -> DataFrame:
    """Deal ``entries`` (with a ``group`` column) to cells of about twice
    ``limit`` rows, each cell's rows together and in order.

    A group above the limit is cut into parts by a hash of ``member``; every
    two parts meet in one cell, so no pair of members is missed.
    """
    large = entries.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > limit)
    parts = F.ceil(F.coalesce("members", F.lit(1)) / limit)
    dealt = (
        entries.join(large, "group", "left")
        .withColumn("part", F.pmod(F.xxhash64(member), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("members", "other")
    )
    return dealt.repartition(*CELL).sortWithinPartitions(*CELL)


def whole_cells(batches: Iterable[pd.DataFrame], rows: int = 200_000) -> Iterator[pd.DataFrame]:
    """Regroup sorted batches into frames of about ``rows`` rows that never
    cut a cell."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) < rows:
            continue
        frame = pd.concat(held, ignore_index=True)
        tail = int((frame[CELL] == frame[CELL].iloc[-1]).all(axis=1).sum())
        held = [frame.iloc[len(frame) - tail :]]
        if tail < len(frame):
            yield frame.iloc[: len(frame) - tail]
    if held:
        yield pd.concat(held, ignore_index=True)


def member_pairs(frame: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row positions of every two members that share a cell and have to meet
    there, in steps of at most one pair per row."""
    key = frame[CELL].to_numpy()
    n = len(frame)
    first = np.concatenate([[0], np.nonzero((key[1:] != key[:-1]).any(axis=1))[0] + 1, [n]])
    end = np.repeat(first[1:], np.diff(first))
    within = key[:, 1] == key[:, 2]
    part = frame["part"].to_numpy()
    rows = np.arange(n)
    step = 1
    while len(rows := rows[rows + step < end[rows]]):
        meet = within[rows] | (part[rows] != part[rows + step])
        yield rows[meet], rows[meet] + step
        step += 1


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each of ``n`` positions over the
    links ``a[i] - b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (low == root[a]).all() and (low == root[b]).all():
            return root
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
