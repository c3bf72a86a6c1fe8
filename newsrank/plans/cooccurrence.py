"""Names mentioned together in the same article, and the co-mention graph.

A record's distinct non-empty strip names are gathered inside the row (an
array, no shuffle); its pairs are generated from that array, so the pair
count of a record is bounded by its own list length and never by the size
of a group of records.  Pair counts are then reduced with a partial/final
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.operators.graph import connected_components, pagerank
from newsrank.operators.mentions import distinct_row_names, mentions
from newsrank.operators.ranking import count_items, null_safe_join, top_exact, top_with_ties
from newsrank.schema import DEFAULT_K, DEFAULT_MARKER
from newsrank.session import materialized, stored


def row_names(records: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """``day, names``: each record's sorted distinct non-empty strip names."""
    return distinct_row_names(records, "GKGRECORDID", marker).select("day", "names")


def co_mention_pairs(records: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """One row per (record, pair): ``day, name_a, name_b``.

    Each name of a record's sorted array is paired with the names after it,
    using two code-generated generators (no intermediate array of pairs).
    """
    return pairs_from_rows(row_names(records, marker).where(F.size("names") >= 2))


def _regroup(flat: DataFrame) -> DataFrame:
    grouped = flat.groupBy("rid", "day").agg(F.sort_array(F.collect_list("name")).alias("names"))
    return grouped.where(F.size("names") >= 2).select("day", "names")


def co_mentions_daily(
    records: DataFrame, k: int = DEFAULT_K, marker: str = DEFAULT_MARKER, probe: int | None = 50
) -> DataFrame:
    """Daily top pairs of names mentioned in the same article, ties kept.

    With ``probe`` set, pairs are pruned exactly before they are generated:
    the pairs among each day's ``probe`` most frequent names give a lower
    bound ``L`` on the day's k-th largest pair count, every reported pair has
    a count of at least ``L``, and a pair cannot occur in more articles than
    either of its names, so names found in fewer than ``L`` articles of the
    day are dropped before pairing.  Counts of the remaining pairs are exact.
    """
    if not probe:
        counts = count_items(co_mention_pairs(records, marker), ["day", "name_a", "name_b"])
        return top_with_ties(counts, ["day"], "count", k)
    rows = row_names(records, marker).where(F.size("names") >= 2).withColumn("rid", F.monotonically_increasing_id())
    flat = rows.select("rid", "day", F.explode("names").alias("name"))
    freq = materialized(flat.groupBy("day", "name").agg(F.count(F.lit(1)).alias("rows")))
    probe_names = top_exact(freq, ["day"], ["name"], "rows", probe).select("day", "name")
    probe_flat = null_safe_join(flat, probe_names, ["day", "name"], "left_semi")
    probe_counts = count_items(pairs_from_rows(_regroup(probe_flat)), ["day", "name_a", "name_b"])
    kth = top_exact(probe_counts, ["day"], ["name_a", "name_b"], "count", k)
    bound = kth.groupBy("day").agg(
        F.when(F.count(F.lit(1)) >= k, F.min("count")).otherwise(F.lit(1)).alias("bound")
    )
    kept_names = null_safe_join(freq, bound, ["day"], "left").where(
        F.col("rows") >= F.coalesce(F.col("bound"), F.lit(1))
    ).select("day", "name")
    kept = null_safe_join(flat, kept_names, ["day", "name"], "left_semi")
    counts = count_items(pairs_from_rows(_regroup(kept)), ["day", "name_a", "name_b"])
    return top_with_ties(counts, ["day"], "count", k)


def most_mentioned_name(records: DataFrame, marker: str = DEFAULT_MARKER) -> str | None:
    """The non-empty name with the most strip mentions (smallest on a tie).

    Returns one value to the driver.
    """
    totals = count_items(mentions(records, marker=marker).where(F.col("name") != ""), ["name"])
    top = totals.orderBy(F.col("count").desc(), F.col("name").asc()).select("name").first()
    return None if top is None else top["name"]


def top_co_mentions_of_name(
    records: DataFrame, name: str | None = None, k: int = DEFAULT_K, marker: str = DEFAULT_MARKER
) -> DataFrame:
    """The names most often in the same article as ``name`` (default: the
    most-mentioned name), ties kept.

    Only records that list ``name`` are read past the filter, and each
    contributes its other names; no pairs are generated.
    """
    if name is None:
        name = most_mentioned_name(records, marker)
    wanted = F.lit(name).cast("string")
    rows = row_names(records, marker).where(F.array_contains("names", wanted))
    others = rows.select(F.explode(F.array_remove("names", wanted)).alias("name"))
    return top_with_ties(count_items(others, ["name"]), [], "count", k).select("name", "count", "rank")


def frequent_row_names(records: DataFrame, min_rows: int, marker: str = DEFAULT_MARKER) -> DataFrame:
    """``day, names`` per record, keeping only names that occur in at least
    ``min_rows`` records of the whole table.

    A pair of names cannot co-occur in more records than either name occurs
    in, so pairs that reach ``min_rows`` only involve such names.  Dropping
    the others before pairing is exact and removes most pairs, since most
    names are rare.  Each record gets an id so its kept names can be gathered
    again; that group is one record's list.
    """
    rows = row_names(records, marker).where(F.size("names") >= 2).withColumn("rid", F.monotonically_increasing_id())
    flat = rows.select("rid", "day", F.explode("names").alias("name"))
    frequent = flat.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_rows)
    kept = flat.join(frequent.select("name"), "name", "left_semi")
    regrouped = kept.groupBy("rid", "day").agg(F.sort_array(F.collect_list("name")).alias("names"))
    return regrouped.where(F.size("names") >= 2).select("day", "names")


def pairs_from_rows(rows: DataFrame) -> DataFrame:
    """``day, name_a, name_b`` for every pair of each row's sorted names."""
    firsts = rows.select("day", "names", F.posexplode("names").alias("i", "name_a"))
    rest = F.slice("names", F.col("i") + 2, F.size("names") - F.col("i") - 1)
    return firsts.where(F.col("i") < F.size("names") - 1).select("day", "name_a", F.explode(rest).alias("name_b"))


def co_mention_edges(records: DataFrame, min_rows: int = 3, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Undirected weighted edges ``name_a < name_b`` co-occurring in at least
    ``min_rows`` records over the whole table."""
    return _edges(frequent_row_names(records, min_rows, marker) if min_rows > 1 else row_names(records, marker), min_rows)


def _edges(rows: DataFrame, min_rows: int) -> DataFrame:
    weights = pairs_from_rows(rows).groupBy("name_a", "name_b").agg(F.count(F.lit(1)).alias("weight"))
    return weights.where(F.col("weight") >= min_rows)


def name_graph_components(records: DataFrame, min_rows: int = 3) -> DataFrame:
    """Connected groups of names in the co-mention graph: ``name, component,
    size`` where the component is named by its smallest name."""
    return connected_components(co_mention_edges(records, min_rows))


def name_pagerank(records: DataFrame, min_rows: int = 3, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of names in the co-mention graph; scores sum to 1.

    Names are numbered first, so that pairs, edges and steps carry numbers.
    """
    rows = row_names(records).where(F.size("names") >= 2).withColumn("rid", F.monotonically_increasing_id())
    flat = rows.select("rid", "day", F.explode("names").alias("name"))
    frequent = flat.groupBy("name").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= min_rows)
    numbered = stored(frequent.select("name", F.monotonically_increasing_id().alias("number")), "names")
    kept = flat.join(numbered, "name").select("rid", "day", F.col("number").alias("name"))
    scores = pagerank(_edges(_regroup(kept), min_rows), damping=damping)
    return scores.withColumnRenamed("name", "number").join(numbered, "number").select("name", "score")
