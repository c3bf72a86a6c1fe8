"""Articles that resemble earlier ones by the names they mention.

An exact set-similarity join without comparing all pairs.  Names are ordered from
the rarest to the most frequent.  Two lists that share enough names must share one
among the first few of each, so only these index a list; a name that a third of
all articles mention is hardly ever among them.  Candidates are cut down by the lengths of
their lists, by how much can still follow the shared name and by short signatures of
the lists, and then verified on the whole lists.  Articles with the same names are one list here, so a story
reprinted a thousand times is compared once.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.operators.mentions import distinct_row_names
from newsrank.session import discard, stored

ID = "GKGRECORDID"
MIN_NAMES = 3
LEAST = Fraction(1, 2)

SIGNATURE = [f"bits_{i}" for i in range(4)]


def record_name_lists(records: DataFrame, min_names: int = MIN_NAMES) -> DataFrame:
    """``GKGRECORDID, names``: each record's sorted distinct non-empty names over all
    its rows, for records with at least ``min_names``."""
    rows = distinct_row_names(records, ID)
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_list("names"))))
    return rows.groupBy(ID).agg(names.alias("names")).where(F.size("names") >= min_names)


def _signature() -> list[Column]:
    """Aggregates over the numbers of a list's names: 256 bits, each telling whether
    an odd number of names falls on it.

    Shared names fall on the same bits, so every bit in which two lists differ
    stands for at least one name that only one of them has.
    """
    place = F.pmod(F.hash("number"), F.lit(64 * len(SIGNATURE)))
    bit = F.expr("shiftleft(1L, pmod(hash(number), 64))")
    return [F.bit_xor(F.when(F.floor(place / 64) == i, bit).otherwise(F.lit(0).cast("bigint"))).alias(c) for i, c in enumerate(SIGNATURE)]


def _rarest_first(lists: DataFrame) -> DataFrame:
    """``list, first, size, names`` and the signature, with names as numbers, the
    rarest first."""
    flat = lists.select("list", F.explode("names").alias("name"))
    counted = flat.groupBy("name").agg(F.count(F.lit(1)).alias("lists"))
    numbered = stored(counted.withColumn("number", F.monotonically_increasing_id()), "name-frequencies")
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("lists", "number"))), lambda n: n["number"])
    coded = flat.join(numbered, "name").groupBy("list").agg(ordered.alias("names"), *_signature())
    return lists.select("list", "first").join(coded, "list").withColumn("size", F.size("names"))


def _index_length(size: Column, least: Fraction) -> Column:
    """How many of its rarest names index a list of ``size`` names."""
    p, q = least.numerator, least.denominator
    return size - F.ceil(size * p / q).cast("int") + 1


def candidate_pairs(coded: DataFrame, least: Fraction = LEAST) -> DataFrame:
    """``later, earlier``: all pairs of lists with a similarity of at least ``least``,
    and few others.  The signature only spares comparisons; lists may come without."""
    p, q = least.numerator, least.denominator
    signature = [c for c in SIGNATURE if c in coded.columns]
    prefix = F.slice("names", 1, _index_length(F.col("size"), least))
    entries = coded.select("list", "first", "size", *signature, F.posexplode(prefix).alias("at", "name"))
    a, b = entries.alias("a"), entries.alias("b")
    sizes = F.col("a.size") + F.col("b.size")
    # At most the shared name and all that follow it in the shorter rest.
    most = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at"))
    differing = sum(F.bit_count(F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}"))) for c in signature)
    met = a.join(
        b,
        (F.col("a.name") == F.col("b.name"))
        & (F.col("a.first") > F.col("b.first"))
        & (F.least("a.size", "b.size") * q >= F.greatest("a.size", "b.size") * p)
        & (most * (p + q) >= sizes * p)
        & (differing * (p + q) <= sizes * (q - p)),
    )
    return met.select(F.col("a.list").alias("later"), F.col("b.list").alias("earlier")).distinct()


def similar_lists(coded: DataFrame, least: Fraction = LEAST) -> DataFrame:
    """``later, earlier, shared, similarity`` for every two lists with a similarity
    (shared names / distinct names of both) of at least ``least``; ``later`` is
    the one whose ``first`` record comes later."""
    p, q = least.numerator, least.denominator
    pairs = candidate_pairs(coded, least)
    lists = coded.select("list", "names")
    shared = F.size(F.array_intersect("names_a", "names_b"))
    verified = (
        pairs.join(lists.select(F.col("list").alias("later"), F.col("names").alias("names_a")), "later")
        .join(lists.select(F.col("list").alias("earlier"), F.col("names").alias("names_b")), "earlier")
        .select("later", "earlier", shared.alias("shared"), (F.size("names_a") + F.size("names_b") - shared).alias("all"))
    )
    similar = verified.where(F.col("shared") * q >= F.col("all") * p)
    return similar.select("later", "earlier", F.col("shared").cast("bigint").alias("shared"), (F.col("shared") / F.col("all")).alias("similarity"))


def reprinted_articles(records: DataFrame, least: Fraction = LEAST, min_names: int = MIN_NAMES) -> DataFrame:
    """``GKGRECORDID, original, shared, similarity``: for each record the earlier
    one (by id) that shares most of its names, if at least ``least``.

    On a tie the original is the smallest id.  Records with fewer than
    ``min_names`` names match by chance and are left out.
    """
    named = stored(record_name_lists(records, min_names), "record-names")
    grouped = named.groupBy("names").agg(F.min(ID).alias("first"))
    lists = stored(grouped.withColumn("list", F.monotonically_increasing_id()), "name-lists")
    coded = stored(_rarest_first(lists), "coded-lists")
    # Equal quotients of such small numbers are equal doubles, and others differ.
    first = coded.select(F.col("list").alias("earlier"), F.col("first").alias("original"))
    best = F.min(F.struct((-F.col("similarity")).alias("unlike"), "original", "shared")).alias("best")
    found = similar_lists(coded, least).join(first, "earlier").groupBy("later").agg(best)
    firsts = found.join(coded.select(F.col("list").alias("later"), F.col("first").alias(ID)), "later").select(
        ID, "best.original", "best.shared", (-F.col("best.unlike")).alias("similarity")
    )
    # Any other record with the same names has its list's first record as original.
    copies = named.join(lists.select("names", "first"), "names").where(F.col(ID) != F.col("first"))
    same = copies.select(ID, F.col("first").alias("original"), F.size("names").cast("bigint").alias("shared"), F.lit(1.0).alias("similarity"))
    result = stored(firsts.unionByName(same), "reprints")
    for table in (named, lists, coded):
        discard(table)
    return result
