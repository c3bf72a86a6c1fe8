"""Rules on which items tend to come together, from frequent item sets.

Sets grow level by level: a set can only be frequent if all its parts are, so each
level is built from the frequent sets of the one before.  With support measured as
a part of the baskets, the number of frequent sets does not grow with the number
of baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrank.session import discard, stored

MIN_ROWS = 10
MIN_SHARE = 0.01


def _rest(items: str, at: str):
    """The items after position ``at``."""
    return F.slice(items, F.col(at) + 2, F.size(items))


def frequent_sets(baskets: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Items ``a``, pairs ``a < b`` and triples ``a < b < c`` with their ``support``,
    the number of baskets (``items``: distinct strings) that hold them all, where it
    is at least ``least``."""
    enough, support = F.col("support") >= least, F.count(F.lit(1)).alias("support")
    rows = stored(baskets.select(F.monotonically_increasing_id().alias("basket"), "items"), "baskets")
    flat = rows.select("basket", F.explode("items").alias("a"))
    singles = stored(flat.groupBy("a").agg(support).where(enough), "frequent-items")
    kept = flat.join(singles.select("a"), "a", "left_semi").groupBy("basket").agg(F.array_sort(F.collect_list("a")).alias("items"))
    kept = stored(kept.select("items").where(F.size("items") > 1), "frequent-baskets")
    firsts = kept.select("items", F.posexplode("items").alias("at", "a")).where(F.col("at") < F.size("items") - 1)
    counts = firsts.select("a", F.explode(_rest("items", "at")).alias("b")).groupBy("a", "b").agg(support)
    pairs = stored(counts.where(enough), "frequent-pairs")
    # The items that are frequent together with each one, after it.
    partners = pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))
    after_a = firsts.join(partners, "a").select("a", F.array_sort(F.array_intersect(_rest("items", "at"), "partners")).alias("items"))
    seconds = after_a.select("a", "items", F.posexplode("items").alias("at", "b")).where(F.col("at") < F.size("items") - 1)
    after_b = seconds.join(partners.withColumnRenamed("a", "b"), "b")
    both = F.array_intersect(_rest("items", "at"), "partners")
    triples = stored(after_b.select("a", "b", F.explode(both).alias("c")).groupBy("a", "b", "c").agg(support).where(enough), "frequent-triples")
    discard(rows)
    discard(kept)
    return singles, pairs, triples


def association_rules(baskets: DataFrame, min_rows: int = MIN_ROWS, min_share: float = MIN_SHARE) -> DataFrame:
    """``antecedent, consequent, support, confidence, lift`` of all rules from one or
    two items to a further one that at least ``min_rows`` baskets and a part of
    ``min_share`` of all of them support.

    ``confidence`` is the part of the baskets with the antecedent that also hold the
    consequent, and ``lift`` how many times that exceeds the consequent's part of all
    baskets.  The items of an antecedent are joined by ``;``.
    """
    total = baskets.count()
    least = max(min_rows, -(-total * round(min_share * 10**6) // 10**6))
    singles, pairs, triples = frequent_sets(baskets, least)

    def rule(antecedent, consequent: str):
        return F.struct(antecedent.alias("antecedent"), F.col(consequent).alias("consequent"))

    def joined(*items: str):
        return F.array_join(F.array(*items), ";")

    two = pairs.select("support", F.inline(F.array(rule(F.col("a"), "b"), rule(F.col("b"), "a"))))
    three = triples.select("support", F.inline(F.array(rule(joined("a", "b"), "c"), rule(joined("a", "c"), "b"), rule(joined("b", "c"), "a"))))
    given = singles.select(F.col("a").alias("antecedent"), F.col("support").alias("given")).unionByName(
        pairs.select(joined("a", "b").alias("antecedent"), F.col("support").alias("given"))
    )
    alone = singles.select(F.col("a").alias("consequent"), F.col("support").alias("alone"))
    rules = two.unionByName(three).join(given, "antecedent").join(alone, "consequent")
    confidence = F.col("support") / F.col("given")
    return rules.select("antecedent", "consequent", "support", confidence.alias("confidence"), (confidence / (F.col("alone") / total)).alias("lift"))


def theme_association_rules(records: DataFrame) -> DataFrame:
    """Rules between the themes of articles; every record with a theme is a basket."""
    themes = F.array_distinct(F.filter(F.split("Themes", ";", -1), lambda t: t != ""))
    return association_rules(records.select(themes.alias("items")).where(F.size("items") > 0))
