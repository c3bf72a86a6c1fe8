import re
from collections import defaultdict

from newsrank.llm.mixing import mix, repeated


def targets(sizes: dict, share: float = 1.0, most: int = 3) -> dict:
    """Plain water-filling: hold whatever is above its cap and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    budget, free, out = sum(sizes.values()) * share, set(order), {}
    while free:
        level = budget / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        if not over:
            return out | {s: level * weight[s] for s in free}
        for s in over:
            out[s] = most * sizes[s]
            budget -= out[s]
        free -= over
    return out


def test_targets_match_plain_water_filling(odd_docs, odd_rows):
    rows = mix(odd_docs).select("doc_id", "source", "size", "source_size", "target", "taken", "repeats").collect()
    assert len(rows) == len(odd_rows)
    sizes = defaultdict(int)
    for r in odd_rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    expect, taken, largest = targets(sizes), defaultdict(int), defaultdict(int)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - expect[r["source"]]) < 1e-6
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == r["size"] * r["repeats"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for s, words in taken.items():
        assert abs(words - expect[s]) <= largest[s]
    again = mix(odd_docs.repartition(5)).select("doc_id", "source", "size", "source_size", "target", "taken", "repeats")
    assert sorted(map(repr, again.collect())) == sorted(map(repr, rows))


def test_documents_are_repeated(odd_docs):
    mixed = mix(odd_docs)
    assert repeated(mixed).count() == mixed.agg({"repeats": "sum"}).first()[0]


def test_empty_table_and_no_words(odd_docs, no_docs):
    assert mix(no_docs).count() == 0
    assert mix(odd_docs.where("doc_id = 6")).select("taken", "target").collect() == [(0, 0.0)]


def test_plan_has_no_python(odd_docs):
    plan = mix(odd_docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
