"""Date and time helpers for the zone-less ``yyyyMMddHHmmss`` stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_PATTERN = "yyyyMMddHHmmss"
DAY_PATTERN = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(c: Column | str) -> Column:
    """Parse a 14-digit ``yyyyMMddHHmmss`` value as a zone-less timestamp.

    Anything that is not exactly 14 ASCII digits forming a valid date-time
    gives NULL.  The value is assembled from its digit groups, so neither the
    session time zone nor ANSI mode affects the result.
    """
    col = _col(c)

    def part(pos: int, width: int) -> Column:
        return F.substring(col, pos, width).cast("int")

    return F.when(
        col.rlike("\\A[0-9]{14}\\z"),
        F.try_make_timestamp_ntz(
            part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2).cast("decimal(16,6)")
        ),
    )


def valid_day_date(c: Column | str) -> Column:
    """The date of an eight-digit ``yyyyMMdd`` day key, or NULL if invalid."""
    col = _col(c)
    return F.when(col.rlike("\\A[0-9]{8}\\z"), F.try_to_date(col, DAY_PATTERN))


def day_format(c: Column | str) -> Column:
    """Calendar day ``yyyy-MM-dd`` of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM-dd")
