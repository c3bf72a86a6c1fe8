"""Jobs over the time axis: first and last sightings, rolling windows,
day-over-day gains and movements in the daily top list.

Only days that are valid ``yyyyMMdd`` dates take part.  Per-name windows
run over daily aggregates (one row per name and day), so a hot name costs
one row per day, never one row per mention.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsrank.functions.dates import valid_day_date
from newsrank.plans.names import daily_counts, top_names
from newsrank.operators.ranking import top_with_ties
from newsrank.schema import DEFAULT_K
from newsrank.session import materialized


def dated_counts(records: DataFrame) -> DataFrame:
    """Daily strip counts on valid days, with the day's ``date`` and its
    day number ``dn`` (days since 1970-01-01)."""
    counts = daily_counts(records).withColumn("date", valid_day_date("day")).where(F.col("date").isNotNull())
    return counts.withColumn("dn", F.unix_date("date"))


def name_first_seen(records: DataFrame) -> DataFrame:
    """Per name: first and last day, active days, total mentions, and the
    mentions on its first day (``first_count``)."""
    return dated_counts(records).groupBy("name").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.sum("count").cast("bigint").alias("mentions"),
        F.min_by("count", "dn").alias("first_count"),
    )


def new_names_daily(records: DataFrame) -> DataFrame:
    """Per day: names mentioned for the first time and their mentions that day."""
    return name_first_seen(records).groupBy(F.col("first_day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_names"), F.sum("first_count").cast("bigint").alias("new_mentions")
    )


def name_rolling_7day(records: DataFrame, days: int = 7) -> DataFrame:
    """Per name and day: that day's count and the sum over the ``days``
    calendar days ending on it."""
    w = Window.partitionBy("name").orderBy("dn").rangeBetween(-(days - 1), 0)
    return dated_counts(records).select(
        "day", "name", "count", F.sum("count").over(w).cast("bigint").alias("week_sum")
    )


def top_names_rolling_7day(records: DataFrame, k: int = DEFAULT_K, days: int = 7) -> DataFrame:
    """Per valid day with mentions, the names with the largest sum over the
    ``days`` calendar days ending on it, ties kept.

    Each daily count is spread to the days it contributes to, kept only for
    target days that have mentions, and summed per target day and name.
    """
    counts = materialized(dated_counts(records))
    active = counts.select("dn").distinct()
    spread = counts.select(
        "name", "count", F.explode(F.sequence(F.col("dn"), F.col("dn") + (days - 1))).alias("target")
    )
    kept = spread.join(active.withColumnRenamed("dn", "target"), "target", "left_semi")
    sums = kept.groupBy("target", "name").agg(F.sum("count").cast("bigint").alias("week_sum"))
    ranked = top_with_ties(sums, ["target"], "week_sum", k)
    day = F.date_format(F.date_from_unix_date("target"), "yyyyMMdd")
    return ranked.select(day.alias("day"), "name", "week_sum", "rank")


def top_gainers_daily(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per day, the names whose count rose most against the previous
    calendar day (0 when absent), ties kept."""
    counts = dated_counts(records)
    w = Window.partitionBy("name").orderBy("dn")
    prev_dn = F.lag("dn").over(w)
    prev_count = F.lag("count").over(w)
    with_prev = counts.select(
        "day",
        "name",
        "count",
        F.when(prev_dn == F.col("dn") - 1, prev_count).otherwise(F.lit(0)).cast("bigint").alias("previous"),
    )
    gains = with_prev.withColumn("gain", F.col("count") - F.col("previous"))
    return top_with_ties(gains, ["day"], "gain", k)


def dated_top_list(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Names of the daily top list (ties kept) on valid days: ``dn, name``."""
    ranked = top_names(records, "strip", k)
    return ranked.withColumn("date", valid_day_date("day")).where(F.col("date").isNotNull()).select(
        F.unix_date("date").alias("dn"), "name"
    )


def top10_entries_exits(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Names entering or leaving the daily top list from one day to the next.

    Only days whose previous calendar day also has a list are compared.  The
    top lists are computed once (a few rows per day) and compared from there.
    """
    cur = materialized(dated_top_list(records, k)).withColumn("in_cur", F.lit(True))
    prev = cur.select((F.col("dn") + 1).alias("dn"), "name", F.lit(True).alias("in_prev"))
    days = cur.select("dn").distinct()
    comparable = days.join(days.select((F.col("dn") + 1).alias("dn")), "dn", "inner")
    both = cur.join(prev, ["dn", "name"], "full_outer").join(comparable, "dn", "left_semi")
    change = (
        F.when(F.col("in_cur").isNotNull() & F.col("in_prev").isNull(), F.lit("entered"))
        .when(F.col("in_cur").isNull() & F.col("in_prev").isNotNull(), F.lit("left"))
    )
    out = both.select(
        F.date_format(F.date_from_unix_date("dn"), "yyyyMMdd").alias("day"), "name", change.alias("change")
    )
    return out.where(F.col("change").isNotNull())


def top10_streaks(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per name, its longest run of consecutive days on the daily top list
    and the first day of the earliest such run."""
    listed = dated_top_list(records, k)
    w = Window.partitionBy("name").orderBy("dn")
    islands = listed.withColumn("grp", F.col("dn") - F.row_number().over(w))
    runs = islands.groupBy("name", "grp").agg(
        F.count(F.lit(1)).cast("int").alias("len"), F.min("dn").alias("start")
    )
    best = runs.groupBy("name").agg(
        F.max("len").alias("longest_days"),
        F.min_by("start", F.struct(-F.col("len"), F.col("start"))).alias("start"),
    )
    return best.select(
        "name",
        F.col("longest_days").cast("int").alias("longest_days"),
        F.date_format(F.date_from_unix_date("start"), "yyyyMMdd").alias("streak_start"),
    )


def name_tone_shift_daily(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per valid day, the names whose average article tone moved most
    (in absolute value) against the previous calendar day, ties kept.

    Only names with a tone on both days take part.
    """
    from newsrank.plans.names import name_tone_daily

    tone = name_tone_daily(records).where(F.col("avg_tone").isNotNull())
    dated = tone.withColumn("date", valid_day_date("day")).where(F.col("date").isNotNull())
    dated = dated.withColumn("dn", F.unix_date("date"))
    w = Window.partitionBy("name").orderBy("dn")
    with_prev = dated.select(
        "day",
        "name",
        "avg_tone",
        F.when(F.lag("dn").over(w) == F.col("dn") - 1, F.lag("avg_tone").over(w)).alias("previous_tone"),
    ).where(F.col("previous_tone").isNotNull())
    shifts = with_prev.withColumn("shift", F.col("avg_tone") - F.col("previous_tone")).withColumn(
        "_abs", F.abs("shift")
    )
    return top_with_ties(shifts, ["day"], "_abs", k).drop("_abs")
