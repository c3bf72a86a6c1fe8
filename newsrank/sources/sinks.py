"""Writers for results.

Every writer takes a target path from the caller and writes with Spark, so
that output is produced by the executors in parallel and never gathered on
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def report_lines(ranked: DataFrame, cols: Sequence[str] = ("day", "name", "count", "rank")) -> DataFrame:
    """One printed line per ranked row: ``[day,name,count,rank]``.

    Numbers print in plain decimal, NULL prints as ``null`` and names are
    kept as they are, commas and blanks included.
    """
    parts = [_text(F.col(c)) for c in cols]
    return ranked.select(F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]")).alias("line"))


def write_text(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column string DataFrame as text files."""
    lines.write.mode(mode).text(path)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write a Parquet table, optionally partitioned by columns."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; others stay untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition_by)
        .parquet(path)
    )
