"""Pure-Python versions of jobs that have no reference statement."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq


def strip_names(allnames: str, marker: str = "Category") -> list[str]:
    return [x for x in re.sub(",[0-9]+", "", allnames).split(";") if marker not in x]


def co_mention_edges(gkg_path: str, min_rows: int = 3) -> dict[tuple[str, str], int]:
    table = pq.read_table(gkg_path, columns=["AllNames"]).to_pydict()
    pairs = Counter()
    for names in table["AllNames"]:
        if names is None:
            continue
        distinct = sorted({n for n in strip_names(names) if n != ""}, key=lambda s: s.encode("utf-8"))
        for i, a in enumerate(distinct):
            for b in distinct[i + 1:]:
                pairs[(a, b)] += 1
    return {k: v for k, v in pairs.items() if v >= min_rows}


def components(edges) -> dict[str, str]:
    parent: dict[str, str] = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups: dict[str, list[str]] = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        label = min(members, key=lambda s: s.encode("utf-8"))
        for v in members:
            out[v] = label
    return out


def pagerank(edges, damping: float = 0.85) -> dict[str, float]:
    names = sorted({v for e in edges for v in e})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for (a, b), c in edges.items():
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    p = w / w.sum(axis=1, keepdims=True)
    x = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = (1 - damping) / n + damping * (p.T @ x)
        if np.abs(nxt - x).sum() < 1e-15:
            x = nxt
            break
        x = nxt
    return dict(zip(names, x))
