"""Counting and ranking within groups.

Ranks follow two conventions:

* **with ties** - ``rank = 1 + number of items of the group with a larger
  value``; keeping ``rank <= k`` can return more than ``k`` rows.
* **exact** - items ordered by value descending, then by the item columns
  ascending (code-point order for strings); the first ``k`` are kept and
  ranked ``1..k``.

A rank filter placed directly on the window lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, so only each task's local top rows
per group cross the network, however skewed a group is.  Full ranks without a
cut use a count histogram instead of sorting every item of a group in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def count_items(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination as a ``bigint`` column; NULL keys are groups."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def top_with_ties(
    df: DataFrame, groups: Sequence[str], value: str = "count", k: int = 10, rank_col: str = "rank"
) -> DataFrame:
    """Keep items whose rank by descending ``value`` within the group is at
    most ``k``; ties at the cut are all kept."""
    w = Window.partitionBy(*_cols(groups)).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) <= k)


def top_exact(
    df: DataFrame,
    groups: Sequence[str],
    items: Sequence[str],
    value: str = "count",
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` items of each group ordered by ``value``
    descending, then by the item columns ascending; rank them ``1..k``."""
    w = Window.partitionBy(*_cols(groups)).orderBy(F.col(value).desc(), *[F.col(c).asc() for c in items])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, groups: Sequence[str], value: str = "count", rank_col: str = "rank") -> DataFrame:
    """Rank every item of its group with ties and gaps, without a cut.

    The rank only depends on how many items of the group have a larger
    value, so it is computed from a histogram of values per group (small:
    at most a few thousand distinct counts per group) and joined back on
    ``(groups, value)``.  No task has to sort a whole group.
    """
    hist = df.groupBy(*_cols(groups), F.col(value)).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*_cols(groups)).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        *_cols(groups),
        F.col(value),
        (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return null_safe_join(df, ranks, [*groups, value])


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL equals NULL (a NULL day is a group).

    The right side's key columns are dropped from the result.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{c}" for c in keys])


def sorted_pairs(name: str, count: str, names_alias: str = "name", count_alias: str = "count") -> Column:
    """An aggregate: the group's ``(name, count)`` pairs ordered by count
    descending, then name ascending."""
    keyed = F.collect_list(F.struct((-F.col(count)).alias("k"), F.col(name).alias("n"), F.col(count).alias("c")))
    return F.transform(
        F.sort_array(keyed),
        lambda s: F.struct(s["n"].alias(names_alias), s["c"].alias(count_alias)),
    )
