"""Global ordering with consecutive positions.

``row_number()`` over a window without a partition moves every row into one
task.  ``global_position`` instead range-partitions the rows on the sort key
(a sampled, balanced shuffle) and sorts inside each partition.  There,
``monotonically_increasing_id()`` is the partition index shifted left by 33
bits plus the row's index inside the partition, so it gives both numbers
without leaving the JVM.  Each partition's offset comes from the
per-partition row counts (one small row per partition).  The numbered rows
are checkpointed so that partition indexes and counts stay consistent if a
task is retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.session import ensure_checkpoint_dir

_ROW_BITS = 33


def global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add ``pos_col``: 1-based position of each row in ``order``.

    ``order`` must be a total order (unique per row) for the positions to be
    deterministic.
    """
    ensure_checkpoint_dir(df.sparkSession)
    mid = F.monotonically_increasing_id()
    numbered = (
        df.orderBy(*order)
        .withColumn("_mid", mid)
        .select(
            *df.columns,
            F.shiftright("_mid", _ROW_BITS).alias("_part"),
            F.col("_mid").bitwiseAND((1 << _ROW_BITS) - 1).alias("_local"),
        )
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition of the numbered data: bounded by the partition count.
    joined = numbered.join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (F.col("_off") + F.col("_local") + 1).cast("bigint").alias(pos_col))
