"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMON = 1000


def join_counted(rows: DataFrame, keyed: DataFrame, on: str, count: str) -> DataFrame:
    """``rows`` joined with ``keyed``, which has one row for each value of ``on`` and
    says in the column ``count`` how many rows have it.

    Keys that hold more than one in ``COMMON`` of all rows would gather them in one
    task.  There are fewer than ``COMMON`` such keys, whatever the size of the data, so
    they are broadcast and their rows stay where they are; the others are joined as usual.
    """
    total = keyed.agg(F.sum(count)).first()[0] or 0
    is_common = F.col(count) * COMMON > total
    common = F.broadcast(keyed.where(is_common))
    others = rows.join(common.select(on), on, "left_anti").join(keyed.where(~is_common), on)
    return rows.join(common, on).unionByName(others)
