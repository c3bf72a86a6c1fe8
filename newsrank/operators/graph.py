"""Graph algorithms over an edge DataFrame, as iterated joins.

Both algorithms keep their state as a DataFrame and advance it with joins and
grouped aggregations.  The driver only loops over rounds and reads one row
per convergence check.  Every round's state is written to the session's
checkpoint folder, which cuts the lineage and lets a lost executor's work be
recovered from the last round; the state before it is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.operators.skew import join_counted
from newsrank.session import bucketed, discard, stored


def both_directions(edges: DataFrame, src: str, dst: str, weight: str | None = None) -> DataFrame:
    """``u, v[, w]`` with every undirected edge listed once per direction."""
    extra = [F.col(weight).alias("w")] if weight else []
    fwd = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"), *extra)
    bwd = edges.select(F.col(dst).alias("u"), F.col(src).alias("v"), *extra)
    return fwd.unionByName(bwd)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest vertex around it."""
    around = both_directions(edges, "hi", "lo")
    smallest = around.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("to")).withColumnRenamed("u", "lo")
    return edges.join(smallest, "lo").select("hi", F.col("to").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("to"))
    moved = edges.join(smallest, "hi").where(F.col("lo") != F.col("to")).select(F.col("lo").alias("hi"), F.col("to").alias("lo"))
    return moved.unionByName(smallest.withColumnRenamed("to", "lo")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo")), F.sum(F.hash("lo", "hi").cast("bigint"))).first())


def component_labels(edges: DataFrame, src: str = "name_a", dst: str = "name_b") -> DataFrame:
    """``name, component``: each vertex with the smallest vertex of its component.

    Alternates large-star and small-star steps until every component is a
    star around its smallest vertex.  Long paths fold up exponentially, so
    the rounds grow with the logarithm of the longest path, and the number of
    edges never grows.
    """
    pairs = edges.select(F.greatest(src, dst).alias("hi"), F.least(src, dst).alias("lo")).distinct()
    alone = F.col("hi") == F.col("lo")
    all_edges = stored(pairs, "edges")
    state = stored(_small_star(all_edges.where(~alone)), "stars")
    before = None
    while (now := _fingerprint(state)) != before:
        before = now
        last, state = state, stored(_small_star(_large_star(state)), "stars")
        discard(last)
    labels = state.select(F.col("hi").alias("name"), F.col("lo").alias("component"))
    roots = state.select("lo").distinct().select(F.col("lo").alias("name"), F.col("lo").alias("component"))
    loops = all_edges.where(alone).select(F.col("hi").alias("name"))
    single = loops.join(labels.select("name").union(roots.select("name")), "name", "left_anti")
    return labels.union(roots).union(single.select("name", F.col("name").alias("component")))


def connected_components(edges: DataFrame, src: str = "name_a", dst: str = "name_b") -> DataFrame:
    """``name, component, size``: ``component_labels`` with the components' sizes."""
    labels = component_labels(edges, src, dst)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return join_counted(labels, sizes, "component", "size").select("name", "component", "size")


def pagerank(
    edges: DataFrame,
    src: str = "name_a",
    dst: str = "name_b",
    weight: str = "weight",
    damping: float = 0.85,
    rel_tol: float = 1e-5,
    steps_per_check: int = 10,
) -> DataFrame:
    """Weighted PageRank of an undirected graph: ``name, score``.

    ``score(v) = (1 - d)/V + d * sum_u score(u) * w(u, v) / W(u)`` where
    ``W(u)`` is the total weight of ``u``'s edges.  Runs rounds of
    ``steps_per_check`` steps, checkpointing once per round, until the L1
    change in a round's last step guarantees a relative error below ``rel_tol`` for
    every score.  With contraction factor ``d`` the error after a step is at most
    ``d / (1 - d)`` times its change, so the loop always ends.  It starts from each
    vertex's share of all weights, which would be the solution without damping.
    """
    # Read four times; computing them may be the longest part.
    edges = stored(edges.select(src, dst, weight), "edges")
    adj = both_directions(edges, src, dst, weight)
    out_w = adj.groupBy("u").agg(F.sum("w").alias("wsum"))
    with bucketed(adj.join(out_w, "u").select("u", "v", (F.col("w") / F.col("wsum")).alias("p")), "u", "links") as links:
        return _rank(links, out_w, damping, rel_tol, steps_per_check)


def pagerank_step(links: DataFrame, scores: DataFrame, base: float, damping: float) -> DataFrame:
    """``name, score`` after one step.  The links (``u, v, p``) stay where they are;
    only scores and what the links of each task add up to are shuffled."""
    passed = links.join(scores.withColumnRenamed("name", "u"), "u").groupBy("v").agg(F.sum(F.col("p") * F.col("score")).alias("s"))
    return passed.select(F.col("v").alias("name"), (F.lit(base) + F.lit(damping) * F.col("s")).alias("score"))


def _rank(links: DataFrame, weights: DataFrame, damping: float, rel_tol: float, steps_per_check: int) -> DataFrame:
    vertices = stored(weights.select(F.col("u").alias("name"), "wsum"), "vertices")
    n, total = vertices.agg(F.count(F.lit(1)), F.sum("wsum")).first()
    if n == 0:
        return vertices.select("name", F.lit(0.0).alias("score"))
    base = (1.0 - damping) / n
    # The smallest score is at least (1-d)/n.
    stop = rel_tol * base * (1.0 - damping) / damping
    share = F.col("wsum") / F.lit(float(total))
    scores = stored(vertices.select("name", (F.lit(base) + F.lit(damping) * share).alias("score")), "scores")
    while True:
        start = last = scores
        if steps_per_check > 1:
            for _ in range(steps_per_check - 1):
                last = pagerank_step(links, last, base, damping)
            last = stored(last, "scores")
            discard(start)
        scores = stored(pagerank_step(links, last, base, damping), "scores")
        change = F.sum(F.abs(F.col("score") - F.col("old")))
        delta = scores.join(last.withColumnRenamed("score", "old"), "name").agg(change.alias("d")).first()["d"]
        discard(last)
        if delta <= stop:
            return scores
