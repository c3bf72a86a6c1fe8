"""Small hand-built inputs for the tests.

Every record id, date, name and line built here is made up for the tests.
"""

from __future__ import annotations

from newsrank.schema import RECORD_COLUMNS, RECORD_SCHEMA


def record(rid: str, date: str | None, names: str | None, **fields) -> tuple:
    values = {c: None for c in RECORD_COLUMNS}
    values.update(GKGRECORDID=rid, DATE=date, AllNames=names, **fields)
    return tuple(values[c] for c in RECORD_COLUMNS)


def records_df(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def line(date: str = "20150218231545", names: str = "Ada,1", width: int = 27, **at) -> str:
    """A raw tab-separated record line with ``width`` fields."""
    fields = [""] * max(width, 24)
    fields[0] = "20150218231545-1"
    fields[1] = date
    fields[2] = "1"
    fields[23] = names
    for pos, value in at.items():
        fields[int(pos.lstrip("f"))] = value
    return "\t".join(fields[:width])
