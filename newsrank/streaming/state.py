"""Tables whose partitions are keyed by micro-batch id.

A micro-batch writes its rows to ``<table>/batch_id=<id>`` and reads what
earlier batches wrote with ``read_before`` or ``latest_before``.  Replaying a
batch overwrites exactly its own partition, which makes each micro-batch
idempotent.  Earlier partitions are found by listing the table folder (a
metadata call on the driver), so no Spark job is spent on finding them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.session import discard, stored

BATCH_COL = "batch_id"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the committed batch partitions of a table, ascending."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    ids = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH_COL}="):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the partition of ``batch_id``, replacing it if a
    replay of the same batch wrote it before."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def replace_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as the whole partition of ``batch_id``, also when it has no rows."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def drop_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Delete the partition of a batch."""
    fs, hpath = _fs(spark, f"{path}/{BATCH_COL}={batch_id}")
    fs.delete(hpath, True)


def _read(spark: SparkSession, path: str, ids: list[int], schema: str | None) -> DataFrame | None:
    if not ids:
        return None
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COL} long")
    return reader.parquet(*[f"{path}/{BATCH_COL}={i}" for i in ids])


def read_all(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Every partition of a batch table (with ``batch_id``), or None when
    nothing was written yet."""
    return _read(spark, path, batch_ids(spark, path), schema)


def read_before(spark: SparkSession, path: str, batch_id: int, schema: str | None = None) -> DataFrame | None:
    """Rows written by batches before ``batch_id``."""
    return _read(spark, path, [i for i in batch_ids(spark, path) if i < batch_id], schema)


def latest_before(spark: SparkSession, path: str, batch_id: int, schema: str | None = None) -> DataFrame | None:
    """The partition of the latest batch before ``batch_id`` (a versioned
    table keeps one full version per batch)."""
    ids = [i for i in batch_ids(spark, path) if i < batch_id]
    return _read(spark, path, ids[-1:], schema)


def latest(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The partition of the latest batch."""
    return _read(spark, path, batch_ids(spark, path)[-1:], schema)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def key_filter(col: str, values: list):
    """``col`` is one of ``values``, NULL included when listed; prunes
    partitions when ``col`` is a partition column."""
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for.

    ``df`` may read the very partitions it replaces: with dynamic partition
    overwrite the tasks write to a staging folder and the partitions are
    swapped at job commit.  The rows are first written to the checkpoint
    folder, so that they exist elsewhere during the swap.
    """
    copy = stored(df, "partitions")
    (
        copy.hint("rebalance", partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
    discard(copy)
