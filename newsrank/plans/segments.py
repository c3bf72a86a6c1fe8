"""Loading delivered segment files into the record table.

Segment files arrive as deliveries (``segment, arrived_at, line_no,
value``).  A file may be delivered again, identical; only its first delivery
is loaded.  A line is accepted when it splits into exactly 27 tab fields
(no quote rules) and is quarantined otherwise.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.functions.dates import parse_stamp
from newsrank.functions.text import day_prefix
from newsrank.operators.records import (
    accepted_records,
    first_deliveries,
    latest_per_id,
    rejected_lines,
    split_lines,
    upsert_by_id,
)
from newsrank.schema import RECORD_COLUMNS, RECORD_DDL
from newsrank.session import discard, stored
from newsrank.sources.sinks import overwrite_partitions, write_table

LOAD = "load_id"


def segment_ingest(segments: DataFrame) -> DataFrame:
    """Typed records of every accepted line of each segment's first delivery."""
    return accepted_records(split_lines(first_deliveries(segments)))


def bad_line_quarantine(segments: DataFrame) -> DataFrame:
    """Rejected lines of each segment's first delivery, with the reason."""
    return rejected_lines(split_lines(first_deliveries(segments)))


def new_segments(segments: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Deliveries of segments that are not yet in the ``loaded`` registry."""
    if loaded is None:
        return segments
    return segments.join(loaded.select("segment").distinct(), "segment", "left_anti")


def unfinished_segments(segments: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Lines of segments that are new, or whose registered delivery goes on.

    A stream reads every file once, but one delivery may reach it in several
    files and so in several batches; its lines share the arrival time.
    """
    if loaded is None:
        return segments
    first = loaded.groupBy("segment").agg(F.min("arrived_at").alias("_first"))
    joined = segments.join(first, "segment", "left")
    return joined.where(F.col("_first").isNull() | (F.col("_first") == F.col("arrived_at"))).drop("_first")


def load_segments(
    segments: DataFrame,
    records_path: str,
    quarantine_path: str,
    registry_path: str,
    loaded: DataFrame | None = None,
) -> None:
    """Append new segments to the record table (partitioned by the first
    eight characters of DATE), their bad lines to the quarantine table, and
    their names to the registry of loaded segments.

    ``loaded`` is the registry read before the load; segments already in it
    are skipped, so delivering a file again loads nothing.  All rows carry the
    id of their load, and the registry is written last: ``loaded_rows`` leaves
    out what a load wrote before it failed, so it can simply be repeated.
    """
    load = F.lit(uuid.uuid4().hex).alias(LOAD)
    todo = first_deliveries(new_segments(segments, loaded))
    split = split_lines(todo).persist()
    try:
        good = accepted_records(split).select("*", day_prefix("DATE").alias("day"), load)
        write_table(good.hint("rebalance", "day"), records_path, partition_by=["day"], mode="append")
        write_table(rejected_lines(split).select("*", load), quarantine_path, mode="append")
        done = todo.groupBy("segment").agg(F.min("arrived_at").alias("arrived_at"))
        write_table(done.select("*", load), registry_path, mode="append")
    finally:
        split.unpersist()


def loaded_rows(spark: SparkSession, path: str, registry_path: str) -> DataFrame:
    """Rows of the record or quarantine table that a finished load wrote."""
    finished = spark.read.parquet(registry_path).select(LOAD).distinct()
    return spark.read.parquet(path).join(finished, LOAD, "left_semi").drop(LOAD)


def segment_load_audit(segments: DataFrame) -> DataFrame:
    """Per segment: deliveries, first and last arrival, arrival lag behind the
    segment's stamp, and the line outcomes of its first delivery."""
    deliveries = segments.groupBy("segment").agg(
        F.countDistinct("arrived_at").alias("deliveries"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
    )
    split = split_lines(first_deliveries(segments))
    good = (F.col("n_fields") == 27) & (F.col("value") != "")
    lines = split.groupBy("segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(good).alias("accepted"),
        F.count_if(~good).alias("rejected"),
        (F.count(F.lit(1)) - F.countDistinct("value")).alias("repeated_lines"),
    )
    stamp = parse_stamp(F.substring("segment", 1, 14))
    joined = deliveries.join(lines, "segment", "left")
    lag = F.timestamp_diff("MICROSECOND", stamp, F.col("first_arrival")) / F.lit(1_000_000.0)
    return joined.select(
        "segment",
        "deliveries",
        "first_arrival",
        "last_arrival",
        lag.cast("double").alias("lag_seconds"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("accepted", F.lit(0)).cast("bigint").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("repeated_lines", F.lit(0)).cast("bigint").alias("repeated_lines"),
    )


def segment_updates(segments: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One record per id among the accepted lines of every delivery: the
    latest arrival wins, then the higher line number, then the greater
    segment name.  ``keep`` may name any of these to be returned too."""
    split = split_lines(segments, keep=("segment", "arrived_at", "line_no"))
    accepted = accepted_records(split, keep=("segment", "arrived_at", "line_no"))
    latest = latest_per_id(accepted, ["arrived_at", "line_no", "segment"])
    return latest.select(*RECORD_COLUMNS, *keep)


def record_changes(records: DataFrame, segments: DataFrame) -> DataFrame:
    """What merging ``segments`` would change in ``records``: ``GKGRECORDID, change,
    changed_columns, arrived_at``, one row per record id that is new or differs.

    ``changed_columns`` lists, in schema order, the columns in which any present row
    of the id differs; NULL and ``''`` count as equal.  It is empty for an insert.
    Only the flags of the 27 columns are grouped, not the values.
    """

    def value(side: str, name: str) -> Column:
        return F.coalesce(F.col(f"{side}.{name}").cast("string"), F.lit(""))

    updates, present = segment_updates(segments, ["arrived_at"]).alias("new"), records.select(*RECORD_COLUMNS, F.lit(True).alias("known")).alias("old")
    joined = updates.join(present, F.col("new.GKGRECORDID").eqNullSafe(F.col("old.GKGRECORDID")), "left")
    flags = [F.max(F.col("known") & (value("new", c) != value("old", c))).alias(c) for c in RECORD_COLUMNS[1:]]
    ids = joined.groupBy(F.col("new.GKGRECORDID").alias("id"), "new.arrived_at").agg(F.max("known").alias("known"), *flags)
    changed = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in RECORD_COLUMNS[1:]]))
    listed = ids.select(
        F.col("id").alias("GKGRECORDID"),
        F.when(F.col("known"), "update").otherwise("insert").alias("change"),
        changed.alias("changed_columns"),
        "arrived_at",
    )
    return listed.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))


def upsert_segments_into_records(records: DataFrame, segments: DataFrame) -> DataFrame:
    """The record table with segment records replacing rows of the same id
    and new ids inserted.  Idempotent: merging again changes nothing."""
    return upsert_by_id(records.select(*RECORD_COLUMNS), segment_updates(segments))


ID_DAY = "id_day"
MOST_FILES = 20


def id_day() -> Column:
    """The partition key of an upsertable record table: the first eight
    characters of the record id, which is its batch date.

    An id always stays in one partition, and a batch touches only recent ones.
    The prefix keeps an empty or missing id in a partition of its own.
    """
    return F.concat(F.lit("d"), F.coalesce(F.substring("GKGRECORDID", 1, 8), F.lit("")))


def write_by_id_day(records: DataFrame, table_path: str) -> None:
    """Write records as a table partitioned by ``id_day``; Spark splits a busy
    day over several tasks."""
    rows = records.select(*RECORD_COLUMNS).withColumn(ID_DAY, id_day())
    rows.hint("rebalance", ID_DAY).write.mode("overwrite").option("compression", "zstd").partitionBy(ID_DAY).parquet(table_path)


def read_by_id_day(spark: SparkSession, table_path: str) -> DataFrame:
    """An upsertable record table with its partition column."""
    return spark.read.schema(f"{RECORD_DDL}, {ID_DAY} string").parquet(table_path)


def upsert_in_place(spark: SparkSession, table_path: str, updates: DataFrame) -> None:
    """Replace, in the table at ``table_path``, the rows of every id in
    ``updates`` (one record per id) and insert new ids.

    Only the days the updates' ids fall in are read and rewritten.  Their rows are
    shuffled only if the days have more than ``MOST_FILES`` files on average, to put
    them into fewer; otherwise tasks write what they read, without the few replaced rows.
    Replacing rows by id is idempotent.  The new partitions are first written to the
    checkpoint folder, so that their rows exist elsewhere while Spark swaps the
    partitions; that copy is deleted only after the swap.
    """
    keyed = stored(updates.select(*RECORD_COLUMNS).withColumn(ID_DAY, id_day()), "updates")
    # One value per batch date.
    touched = [r[0] for r in keyed.select(ID_DAY).distinct().collect()]
    if touched:
        current = read_by_id_day(spark, table_path).where(F.col(ID_DAY).isin(touched))
        same = F.col("GKGRECORDID").eqNullSafe(F.col("_replaced"))
        ids = keyed.select(F.col("GKGRECORDID").alias("_replaced"))
        replaced = stored(ids.join(current.select("GKGRECORDID"), same, "left_semi"), "replaced-ids")
        files = current.select("_metadata.file_path").distinct().count()
        merged = stored(current.join(replaced, same, "left_anti").unionByName(keyed), "merged")
        crowded = files > MOST_FILES * len(touched)
        overwrite_partitions(merged.hint("rebalance", ID_DAY) if crowded else merged, table_path, [ID_DAY])
        discard(merged)
        discard(replaced)
    discard(keyed)


def export_lines(records: DataFrame) -> DataFrame:
    """Records as tab-separated segment lines: ``segment, value``.

    NULL is written as ``''`` and the file name is the id's batch stamp
    followed by ``.gkg.csv``.
    """
    value = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in RECORD_COLUMNS])
    segment = F.concat(F.substring_index("GKGRECORDID", "-", 1), F.lit(".gkg.csv"))
    return records.select(segment.alias("segment"), value.alias("value"))


def write_segment_files(lines: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write ``segment, value`` rows as one headerless text file per segment,
    named by the segment, into the folder ``path``.

    Each segment is written by one task, its lines in ``order``.  The tasks write
    to a folder beside the target; the files are then renamed into place, which
    works on every file system that Spark writes to.
    """
    spark = lines.sparkSession
    staging = f"{path}/_parts-{uuid.uuid4().hex}"
    dealt = lines.repartition("segment").sortWithinPartitions("segment", *order)
    dealt.select("segment", "value").write.partitionBy("segment").text(staging)
    jvm = spark.sparkContext._jvm
    new_path = jvm.org.apache.hadoop.fs.Path
    fs = new_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in fs.listStatus(new_path(staging)):
        name = folder.getPath().getName()
        if not name.startswith("segment="):
            continue
        target = new_path(path, name.removeprefix("segment="))
        for part in fs.listStatus(folder.getPath()):
            if not fs.rename(part.getPath(), target):
                raise FileExistsError(f"{target} is already there")
    fs.delete(new_path(staging), True)


def read_segment_files(spark: SparkSession, path: str) -> DataFrame:
    """``segment, value``: the lines of the segment files in ``path``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("_metadata.file_name").alias("segment"), "value")


DAY_PART = "day_part"


def with_day_part(df: DataFrame) -> DataFrame:
    """Add the partition key of a day-partitioned result table.

    The key is the day prefixed with ``d``: Spark writes both NULL and
    ``''`` partition values to its default partition, and the prefix keeps an
    empty day apart from a missing one.  ``day`` itself stays in the files.
    """
    return df.withColumn(DAY_PART, F.concat(F.lit("d"), F.col("day")))


def write_day_table(result: DataFrame, table_path: str) -> None:
    """Write a result with a ``day`` column as a day-partitioned table."""
    write_table(with_day_part(result), table_path, partition_by=[DAY_PART])


def rerun_day(records: DataFrame, table_path: str, day: str, compute) -> None:
    """Recompute one day of a day-partitioned result table and replace that
    partition, also when the day has no rows any more; other partitions are
    untouched and running it again gives the same table.

    ``compute`` maps records to the result (for example ``top_names``); only
    records whose day key is ``day`` are read into it.  ``startswith`` says the
    same as the key for such days, and reaches the scan.
    """
    subset = records.where(F.col("DATE").startswith(day) & (day_prefix("DATE") == F.lit(day)))
    compute(subset).write.mode("overwrite").parquet(f"{table_path}/{DAY_PART}=d{day}")


def read_day_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a day-partitioned result table back, without its partition key."""
    return spark.read.parquet(table_path).drop(DAY_PART)


def _write_empty_days(spark: SparkSession, table_path: str, days: Sequence[str | None], schema) -> None:
    """Replace the partitions of ``days`` in a day table by empty ones."""
    names = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    for day in days:
        part = names.DEFAULT_PARTITION_NAME() if day is None else names.escapePathName(f"d{day}")
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table_path}/{DAY_PART}={part}")


def merge_and_refresh(
    spark: SparkSession, records_path: str, result_path: str, updates: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge ``updates`` (one record per id) into the record table at
    ``records_path`` and recompute the touched days of the day table at
    ``result_path``; returns the touched days as a table with the column ``day``.

    A day is touched if a new version of a record falls on it, or an old version did, so
    a correction that moves a record to another day refreshes both.  Days left
    without rows are emptied.  ``compute`` maps records to the result.  The result is
    written before the records: if the run fails in between, the old versions are
    still there to tell the same days when it is repeated.
    """
    updates = stored(updates.select(*RECORD_COLUMNS), "updates")
    current = read_by_id_day(spark, records_path).select(*RECORD_COLUMNS)
    replaced = current.select("GKGRECORDID", "DATE").join(
        updates.select(F.col("GKGRECORDID").alias("_updated")), F.col("GKGRECORDID").eqNullSafe(F.col("_updated")), "left_semi"
    )
    days = updates.select("DATE").union(replaced.select("DATE")).select(day_prefix("DATE").alias("day")).distinct()
    touched = stored(days, "touched-days")
    merged = upsert_by_id(current, updates).withColumn("_day", day_prefix("DATE"))
    affected = merged.join(touched, F.col("_day").eqNullSafe(F.col("day")), "left_semi").select(*RECORD_COLUMNS)
    refreshed = stored(with_day_part(compute(affected)), "refreshed-days")
    overwrite_partitions(refreshed.hint("rebalance", DAY_PART), result_path, [DAY_PART])
    left = refreshed.select(F.col("day").alias("_left")).distinct()
    # Days without any row: mostly none.
    emptied = [r["day"] for r in touched.join(left, F.col("day").eqNullSafe(F.col("_left")), "left_anti").collect()]
    _write_empty_days(spark, result_path, emptied, refreshed.drop(DAY_PART).schema)
    upsert_in_place(spark, records_path, updates)
    discard(refreshed)
    discard(updates)
    return touched
