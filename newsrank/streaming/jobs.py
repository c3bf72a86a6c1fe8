"""Streaming jobs over a landing folder of segment deliveries.

Each ``*_handler`` returns the function ``foreachBatch`` calls with a
micro-batch and its id; ``start`` wires a handler to the delivery stream.
A micro-batch may hold many deliveries: every rule that depends on arrival
order (first delivery of a segment, the per-step watermark, the last write
per record id) is evaluated inside the batch by ``arrived_at`` as well as
across batches through the state tables, so results do not depend on how
deliveries are grouped into micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsrank.functions.dates import day_format, parse_stamp
from newsrank.functions.text import strip_trailing_cr
from newsrank.operators.mentions import mentions, strict_records
from newsrank.operators.ranking import count_items, null_safe_join, top_with_ties
from newsrank.operators.records import (
    accepted_records,
    first_deliveries,
    rejected_lines,
    split_lines,
    upsert_by_id,
)
from newsrank.plans.segments import (
    read_by_id_day,
    segment_updates,
    unfinished_segments,
    upsert_in_place,
    write_by_id_day,
)
from newsrank.schema import DEFAULT_K, DEFAULT_MARKER, RECORD_COLUMNS, RECORD_DDL, SEGMENT_SCHEMA
from newsrank.session import discard, stored
from newsrank.streaming.state import (
    BATCH_COL,
    exists,
    key_filter,
    latest_before,
    read_all,
    read_before,
    replace_partitions,
    write_batch,
)

Handler = Callable[[DataFrame, int], None]

LOADED_DDL = "segment string, arrived_at timestamp_ntz"
COUNTS_DDL = "day string, name string, count bigint"


def delivery_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of delivered lines from the Parquet files of ``landing``.

    Files are taken in modification-time order, at most
    ``max_files_per_trigger`` per micro-batch when given.
    """
    reader = spark.readStream.schema(SEGMENT_SCHEMA).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def start(
    stream: DataFrame,
    handler: Handler,
    checkpoint: str,
    processing_time: str | None = None,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``handler`` on ``stream``.  Without ``processing_time`` the query
    processes what is available now and stops."""
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def unloaded_first_deliveries(batch: DataFrame, registry: str, batch_id: int) -> DataFrame:
    """Lines of the first delivery of each segment, unless an earlier batch
    loaded another delivery of it; persisted because several writes of the batch read it."""
    loaded = read_before(batch.sparkSession, registry, batch_id, LOADED_DDL)
    return first_deliveries(unfinished_segments(batch, loaded)).persist()


def register(todo: DataFrame, registry: str, batch_id: int) -> None:
    write_batch(todo.groupBy("segment").agg(F.min("arrived_at").alias("arrived_at")), registry, batch_id)


# -- continuous ingest -------------------------------------------------------


def ingest_handler(root: str) -> Handler:
    """Load each new segment's first delivery: accepted lines to
    ``<root>/records``, rejected ones to ``<root>/quarantine``; segment names
    go to ``<root>/loaded`` so that redeliveries are skipped."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        todo = unloaded_first_deliveries(batch, f"{root}/loaded", batch_id)
        split = split_lines(todo).persist()
        try:
            write_batch(accepted_records(split), f"{root}/records", batch_id)
            write_batch(rejected_lines(split), f"{root}/quarantine", batch_id)
            register(todo, f"{root}/loaded", batch_id)
        finally:
            split.unpersist()
            todo.unpersist()

    return handle


def ingested_records(spark: SparkSession, root: str) -> DataFrame | None:
    df = read_all(spark, f"{root}/records")
    return None if df is None else df.select("segment", "line_no", *RECORD_COLUMNS)


def quarantined_lines(spark: SparkSession, root: str) -> DataFrame | None:
    df = read_all(spark, f"{root}/quarantine")
    return None if df is None else df.select("segment", "line_no", "value", "n_fields", "reason")


# -- first arrival of every record id ---------------------------------------


def first_arrivals(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: per record id, its first occurrence among the
    accepted lines of every delivery, in the order ``arrived_at, segment,
    line_no``.

    Spark's state store keeps one row per id across batches and restarts
    (in the query's checkpoint); in update mode each batch emits the ids it
    saw.  The minimum is exact inside a batch, and a later batch cannot
    bring an earlier arrival, so an id's emitted row never changes.
    """
    keep = ("segment", "arrived_at", "line_no")
    accepted = accepted_records(split_lines(stream, keep=keep), keep=keep)
    firsts = accepted.groupBy("GKGRECORDID").agg(F.min(F.struct("arrived_at", "segment", "line_no")).alias("f"))
    return firsts.select("GKGRECORDID", "f.segment", "f.line_no", "f.arrived_at")


def dedupe_handler(root: str) -> Handler:
    """Sink of ``first_arrivals``: each batch's rows go to its own partition
    of ``<root>/first_seen``."""
    out = f"{root}/first_seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out, batch_id)

    return handle


def start_dedupe(
    stream: DataFrame, root: str, checkpoint: str, processing_time: str | None = None
) -> StreamingQuery:
    """Run ``first_arrivals`` on a delivery stream into ``<root>/first_seen``."""
    return start(first_arrivals(stream), dedupe_handler(root), checkpoint, processing_time, output_mode="update")


def first_seen_records(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per record id; an id emitted by several batches carries the
    same row each time."""
    df = read_all(spark, f"{root}/first_seen", "GKGRECORDID string, segment string, line_no bigint, arrived_at timestamp_ntz")
    if df is None:
        return None
    best = df.groupBy("GKGRECORDID").agg(F.min(F.struct("arrived_at", "segment", "line_no")).alias("f"))
    return best.select("GKGRECORDID", "f.segment", "f.line_no", "f.arrived_at")


# -- daily top names kept current -----------------------------------------


def parse_record_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines with the CSV rules of the file reader (quotes, empty
    fields as NULL, missing fields NULL, extra fields ignored)."""
    rec = F.from_csv(strip_trailing_cr(F.col("value")), RECORD_DDL, {"sep": "\t"})
    return lines.select(rec.alias("r")).select("r.*")


DAY_PART = "day_part"


def top_names_handler(root: str, k: int = DEFAULT_K, marker: str = DEFAULT_MARKER) -> Handler:
    """Fold each batch's daily name counts into ``<root>/counts`` and refresh
    the ranked table ``<root>/top``, both partitioned by day.

    Only the days a batch has lines for are read and rewritten.  Each day's
    rows carry the id of the last batch applied to it, so a replayed batch
    skips the days it already updated instead of counting them twice.
    """
    counts_path, top_path = f"{root}/counts", f"{root}/top"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        todo = unloaded_first_deliveries(batch, f"{root}/loaded", batch_id)
        try:
            delta = count_items(mentions(parse_record_lines(todo), "strip", marker), ["day", "name"])
            days = _fold_counts(spark, delta, counts_path, batch_id)
            if days:
                counts = spark.read.parquet(counts_path).where(key_filter(DAY_PART, days))
                ranked = top_with_ties(counts.select(DAY_PART, "day", "name", "count"), ["day"], "count", k)
                replace_partitions(ranked, top_path, DAY_PART)
            register(todo, f"{root}/loaded", batch_id)
        finally:
            todo.unpersist()

    return handle


def current_top_names(spark: SparkSession, root: str) -> DataFrame | None:
    """The ranked table kept by ``top_names_handler``."""
    if not exists(spark, f"{root}/top"):
        return None
    return spark.read.parquet(f"{root}/top").select("day", "name", "count", "rank")


# -- counts with late lines dropped ---------------------------------------


def _fold_counts(spark: SparkSession, delta: DataFrame, counts_path: str, batch_id: int) -> list:
    """Add a batch's ``day, name, count`` rows to the day-partitioned counts
    table at ``counts_path``, rewriting only the days the batch touches.

    Each day's rows record the last batch applied to them; a replayed batch
    skips the days it already updated.  Returns the touched day keys.
    """
    delta = delta.withColumn(DAY_PART, F.concat(F.lit("d"), F.col("day"))).persist()
    try:
        # One value per day present in the batch.
        days = [r[0] for r in delta.select(DAY_PART).distinct().collect()]
        if not days:
            return days
        merged = delta
        if exists(spark, counts_path):
            current = spark.read.schema(f"{COUNTS_DDL}, applied long, {DAY_PART} string").parquet(counts_path)
            current = current.where(key_filter(DAY_PART, days))
            last = current.groupBy(DAY_PART).agg(F.max("applied").alias("_last"))
            fresh = null_safe_join(delta, last, [DAY_PART], "left").where(
                F.col("_last").isNull() | (F.col("_last") < batch_id)
            ).drop("_last")
            merged = current.drop("applied").unionByName(fresh).groupBy(DAY_PART, "day", "name").agg(
                F.sum("count").cast("bigint").alias("count")
            )
        stamped = merged.withColumn("applied", F.lit(batch_id).cast("long"))
        replace_partitions(stamped, counts_path, DAY_PART)
        return days
    finally:
        delta.unpersist()


def timed_records(lines: DataFrame) -> DataFrame:
    """``arrived_at, event_time, DATE, AllNames`` of the 27-field lines whose
    ``DATE`` is a valid time."""
    clean = lines.withColumn("value", strip_trailing_cr(F.col("value")))
    recs = strict_records(clean, keep=["arrived_at"]).withColumn("event_time", parse_stamp("DATE"))
    return recs.where(F.col("event_time").isNotNull())


def latest_times(recs: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Per step of the batch, the latest event time in it (``high``) and in all
    steps before (``prior``), earlier batches included."""
    steps = recs.groupBy("arrived_at").agg(F.max("event_time").alias("high"))
    before = latest_before(recs.sparkSession, path, batch_id, "arrived_at timestamp_ntz, high timestamp_ntz")
    if before is not None:
        steps = steps.unionByName(before.drop(BATCH_COL)).groupBy("arrived_at").agg(F.max("high").alias("high"))
    # One row per arrival of the batch.
    earlier = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
    return steps.withColumn("prior", F.max("high").over(earlier))


def write_latest_times(steps: DataFrame, path: str, batch_id: int) -> None:
    """Keep what ``latest_times`` of the next batch needs.  The last arrival may go
    on in the next batch, so what came before it is kept apart."""
    last = steps.orderBy(F.desc("arrived_at")).limit(1)
    rest = F.struct(F.lit("0001-01-01").cast("timestamp_ntz").alias("arrived_at"), F.col("prior").alias("high"))
    write_batch(last.select(F.inline(F.array(F.struct("arrived_at", "high"), rest))), path, batch_id)


def late_dropped_handler(root: str, delay_hours: int = 24, marker: str = DEFAULT_MARKER) -> Handler:
    """Daily strict-mode counts by event time (``DATE``), dropping a line
    whose event time is earlier than its step's watermark: the latest event
    time of all earlier steps minus ``delay_hours``.  A step is a set of
    deliveries with the same ``arrived_at``.

    Counts live in ``<root>/counts``, partitioned by day, and a batch
    rewrites only the days it has lines for.  Once a day ends at or before
    the watermark every later line of it is dropped, so its partition is
    final and no batch reads it again: the changing state is only the days
    not yet behind the watermark.  The latest event time seen, with and
    without the last step, is kept per batch in ``<root>/high``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        todo = unloaded_first_deliveries(batch, f"{root}/loaded", batch_id)
        recs = timed_records(todo)
        steps = latest_times(recs, f"{root}/high", batch_id).persist()
        wm = F.col("prior") - F.expr(f"INTERVAL {delay_hours} HOURS")
        try:
            kept = recs.join(steps.select("arrived_at", wm.alias("wm")), "arrived_at").where(
                F.col("wm").isNull() | (F.col("event_time") >= F.col("wm"))
            )
            m = mentions(kept, "strict", marker, day=day_format("event_time"))
            _fold_counts(spark, count_items(m, ["day", "name"]), f"{root}/counts", batch_id)
            write_latest_times(steps, f"{root}/high", batch_id)
            register(todo, f"{root}/loaded", batch_id)
        finally:
            steps.unpersist()
            todo.unpersist()

    return handle


def late_dropped_counts(spark: SparkSession, root: str) -> DataFrame | None:
    """The daily counts kept by ``late_dropped_handler``."""
    if not exists(spark, f"{root}/counts"):
        return None
    return spark.read.parquet(f"{root}/counts").select("day", "name", "count")


# -- continuous upsert -------------------------------------------------------

def upsert_handler(root: str, base: DataFrame) -> Handler:
    """Apply each batch's accepted records to the record table by id.

    The table ``<root>/table`` is partitioned by the batch date in the id.  The
    first batch is merged into ``base`` as the table is written; a later one reads and
    rewrites only the dates of its ids.  Replacing rows by id is idempotent, so a replayed batch leaves the
    same table.
    """
    table = f"{root}/table"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if exists(spark, f"{table}/_SUCCESS"):
            upsert_in_place(spark, table, segment_updates(batch))
            return
        updates = stored(segment_updates(batch), "updates")
        write_by_id_day(upsert_by_id(base.select(*RECORD_COLUMNS), updates), table)
        discard(updates)

    return handle


def upserted_table(spark: SparkSession, root: str, base: DataFrame) -> DataFrame:
    """The record table kept by ``upsert_handler``."""
    table = f"{root}/table"
    if not exists(spark, f"{table}/_SUCCESS"):
        return base.select(*RECORD_COLUMNS)
    return read_by_id_day(spark, table).select(*RECORD_COLUMNS)
