"""Session settings the library relies on.

The library never creates a session.  Iterative jobs (graph algorithms,
global numbering) cut their lineage with ``DataFrame.checkpoint``, which
writes to the folder named by ``spark.checkpoint.dir``; on a cluster that is
a shared file system the operator configures.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, if one is configured."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, registering ``spark.checkpoint.dir`` with
    the context when only the setting is present.

    Raises when neither is configured: the library does not pick a
    machine-local folder on its own.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder; iterative jobs checkpoint there"
        )
    spark.sparkContext.setCheckpointDir(conf)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the checkpoint folder for intermediate tables."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}"


def materialized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the checkpoint folder.

    Used for aggregated intermediates (daily counts, top lists, name
    frequencies) that feed several branches of a job: Spark would otherwise
    recompute them, scanning the input once per branch.  The checkpoint is
    reliable storage, so a lost executor does not force a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it
    back.

    Like a checkpoint this cuts the lineage and survives lost executors, but
    the table is compressed and carries its real size, so Spark can plan the
    joins that follow by it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    table.stored_path = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files behind a table returned by ``stored`` once nothing
    reads it any more."""
    sc = table.sparkSession.sparkContext
    target = sc._jvm.org.apache.hadoop.fs.Path(table.stored_path)
    target.getFileSystem(sc._jsc.hadoopConfiguration()).delete(target, True)


@contextmanager
def bucketed(df: DataFrame, column: str, name: str) -> Iterator[DataFrame]:
    """``df`` as a table dealt and sorted by ``column``, for as long as the block runs.

    Joins and groupings on the column then read it in place, where they would
    otherwise shuffle it each time.  The files are under the checkpoint folder.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    path = scratch_path(spark, table)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartition(buckets, column)
    dealt.write.format("parquet").bucketBy(buckets, column).sortBy(column).option("path", path).saveAsTable(table)
    stored_table = spark.table(table)
    stored_table.stored_path = path
    try:
        yield stored_table
    finally:
        spark.sql(f"DROP TABLE {table}")
        discard(stored_table)
