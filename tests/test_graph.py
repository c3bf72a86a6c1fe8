import os

import pytest

from newsrank import jobs
from newsrank.operators import graph
from newsrank.operators.graph import connected_components, pagerank_step
from newsrank.session import bucketed
from tests import brute


@pytest.fixture(scope="module")
def edges(sf01):
    return brute.co_mention_edges(os.path.join(sf01, "gkg.parquet"))


def test_components_match_union_find(spark, sf01, edges):
    expect = brute.components(edges)
    got = {r["name"]: (r["component"], r["size"]) for r in jobs.name_graph_components(spark, sf01).collect()}
    assert set(got) == set(expect)
    sizes = {}
    for v, label in expect.items():
        sizes[label] = sizes.get(label, 0) + 1
    for v, label in expect.items():
        assert got[v] == (label, sizes[label])


def test_pagerank_matches_dense_solution(spark, sf01, edges):
    expect = brute.pagerank(edges)
    got = {r["name"]: r["score"] for r in jobs.name_pagerank(spark, sf01).collect()}
    assert set(got) == set(expect)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for v, s in expect.items():
        assert abs(got[v] - s) <= 1e-4 * s


def test_co_mentions_of_name_brute_force(spark, sf01):
    import pyarrow.parquet as pq
    from collections import Counter

    table = pq.read_table(os.path.join(sf01, "gkg.parquet"), columns=["AllNames"]).to_pydict()["AllNames"]
    totals = Counter(n for names in table if names is not None for n in brute.strip_names(names) if n != "")
    top = min(totals.items(), key=lambda kv: (-kv[1], kv[0].encode()))[0]
    other = Counter()
    for names in table:
        if names is None:
            continue
        distinct = {n for n in brute.strip_names(names) if n != ""}
        if top in distinct:
            other.update(distinct - {top})
    expect = {}
    for n, c in other.items():
        rank = 1 + sum(1 for c2 in other.values() if c2 > c)
        if rank <= 10:
            expect[n] = (c, rank)
    got = {r["name"]: (r["count"], r["rank"]) for r in jobs.top_co_mentions_of_name(spark, sf01).collect()}
    assert got == expect


def test_a_long_path_is_one_component(spark):
    ids = spark.range(3000)
    shuffled = (ids["id"] * 7919 % 3001).alias("name_a")
    path = ids.select(shuffled, ((ids["id"] + 1) * 7919 % 3001).alias("name_b"))
    got = connected_components(path)
    assert got.select("component", "size").distinct().collect() == [(0, 3001)]


def test_self_links_and_repeated_links(spark):
    edges = spark.createDataFrame([(1, 1), (2, 3), (3, 2), (3, 3), (5, 4), (6, 5)], "name_a long, name_b long")
    got = {tuple(r) for r in connected_components(edges).collect()}
    assert got == {(1, 1, 1), (2, 2, 2), (3, 2, 2), (4, 4, 3), (5, 4, 3), (6, 4, 3)}
    assert connected_components(edges.limit(0)).count() == 0


def test_a_pagerank_step_does_not_shuffle_the_links(spark):
    links = spark.range(1000).selectExpr("string(id % 50) as u", "string(id) as v", "0.05D as p")
    scores = spark.range(50).selectExpr("string(id) as name", "0.02D as score")
    small = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with bucketed(links, "u", "links") as table:
            step = pagerank_step(table, scores, 0.003, 0.85)
            plan = step._jdf.queryExecution().executedPlan().toString()
            assert step.count() == 1000
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", small)
    shuffled = [line for line in plan.splitlines() if "Exchange" in line]
    # The scores before the join, and the sums after it.
    assert len(shuffled) == 2 and "Bucketed: true" in plan
    assert not spark.catalog.listTables()


def test_pagerank_of_a_dense_graph_takes_few_steps(spark, monkeypatch):
    edges = spark.createDataFrame([(a, b, 3 + a * b % 7) for a in range(30) for b in range(a)], "name_a long, name_b long, weight long")
    steps = []
    monkeypatch.setattr(graph, "pagerank_step", lambda *args: steps.append(1) or pagerank_step(*args))
    scores = {r["name"]: r["score"] for r in graph.pagerank(edges).collect()}
    assert len(scores) == 30 and abs(sum(scores.values()) - 1) < 1e-9
    assert len(steps) <= 10
