"""Hourly top names over arriving segments, each list published once.

An hour is final when the watermark has passed its end: the latest event time so
far minus a delay.  Until then its counts are kept, and lines for it still
count; from then on they are dropped, and the counts with them.

Each batch writes three things under its own id: the lists of the hours that it made
final (``lists``), the counts of all hours still open (``open``) and the latest
event times (``high``).  They depend only on what the batch before wrote, so a
repeated batch writes the same again, and published hours never change.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.functions.dates import parse_stamp
from newsrank.operators.mentions import mentions
from newsrank.operators.ranking import count_items, top_with_ties
from newsrank.schema import DEFAULT_K, DEFAULT_MARKER
from newsrank.session import discard, stored
from newsrank.streaming.jobs import Handler, latest_times, register, timed_records, unloaded_first_deliveries, write_latest_times
from newsrank.streaming.state import batch_ids, drop_batch, latest, latest_before, read_all, replace_batch

DELAY_HOURS = 2
COUNTS = "hour string, name string, count bigint"
LISTS = f"{COUNTS}, rank int"


def _end(hour: Column) -> Column:
    """When the hour ``yyyyMMddHH`` ends."""
    return parse_stamp(F.concat(hour, F.lit("0000"))) + F.expr("INTERVAL 1 HOUR")


def _publish(counts: DataFrame | None, root: str, spark: SparkSession, batch_id: int, watermark: datetime.datetime | None, k: int) -> None:
    """Add ``counts`` to those of the open hours, publish the hours that end by the
    watermark and keep the others."""
    before = latest_before(spark, f"{root}/open", batch_id, COUNTS)
    parts = [d.select("hour", "name", "count") for d in (counts, before) if d is not None]
    if not parts:
        return
    merged = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    merged = stored(merged.groupBy("hour", "name").agg(F.sum("count").alias("count")), "open-hours")
    final = F.coalesce(_end(F.col("hour")) <= F.lit(watermark).cast("timestamp_ntz"), F.lit(False))
    replace_batch(top_with_ties(merged.where(final), ["hour"], "count", k), f"{root}/lists", batch_id)
    replace_batch(merged.where(~final), f"{root}/open", batch_id)
    discard(merged)


def hourly_handler(root: str, k: int = DEFAULT_K, delay_hours: int = DELAY_HOURS, marker: str = DEFAULT_MARKER) -> Handler:
    """Publish each hour's top ``k`` names (strict mode, ties kept) when it is final.

    A step is a set of deliveries with the same ``arrived_at``.  A line is dropped if
    its hour was final before its step.  The last step of a batch may go on in
    the next one, so it does not make hours final before a later step arrives or
    ``finish_hours`` is called.
    """
    delay = datetime.timedelta(hours=delay_hours)
    written: list[int] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        todo = unloaded_first_deliveries(batch, f"{root}/loaded", batch_id)
        recs = timed_records(todo).withColumn("hour", F.date_format("event_time", "yyyyMMddHH"))
        steps = latest_times(recs, f"{root}/high", batch_id).persist()
        try:
            known = recs.join(steps.select("arrived_at", "prior"), "arrived_at")
            kept = known.where(F.col("prior").isNull() | (_end(F.col("hour")) > F.col("prior") - F.lit(delay)))
            counts = count_items(mentions(kept, "strict", marker, day=F.col("hour")), ["day", "name"])
            complete = steps.agg(F.max("prior")).first()[0]
            _publish(counts.withColumnRenamed("day", "hour"), root, spark, batch_id, complete and complete - delay, k)
            write_latest_times(steps, f"{root}/high", batch_id)
            register(todo, f"{root}/loaded", batch_id)
        finally:
            steps.unpersist()
            todo.unpersist()
        # A repeated batch needs the counts of the one before it, and no older ones.
        written.append(batch_id)
        while len(written) > 2:
            drop_batch(spark, f"{root}/open", written.pop(0))

    return handle


def finish_hours(spark: SparkSession, root: str, k: int = DEFAULT_K, delay_hours: int = DELAY_HOURS) -> None:
    """Publish the hours that the last step made final, once no more of it can come.

    They are written under the id of the next batch.  Should the stream go on, that
    batch publishes them itself in their place.
    """
    high = latest(spark, f"{root}/high", "arrived_at timestamp_ntz, high timestamp_ntz")
    if high is not None:
        seen = high.agg(F.max("high")).first()[0]
        watermark = seen and seen - datetime.timedelta(hours=delay_hours)
        _publish(None, root, spark, batch_ids(spark, f"{root}/high")[-1] + 1, watermark, k)


def hourly_top_names(spark: SparkSession, root: str) -> DataFrame:
    """``hour, name, count, rank`` of all published hours."""
    lists = read_all(spark, f"{root}/lists", LISTS)
    return spark.createDataFrame([], LISTS) if lists is None else lists.select("hour", "name", "count", "rank")
