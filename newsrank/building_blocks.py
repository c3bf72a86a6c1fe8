"""Single building blocks run over whole tables.

Each function applies one step of the name-ranking jobs to a folder of
tables and returns its output, so that a step can be inspected, profiled or
tested on real data on its own.  The end-to-end jobs are in ``newsrank.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.functions.dates import day_format as _day_format, parse_stamp
from newsrank.functions.text import (
    day_prefix as _day_prefix,
    first_field as _first_field,
    split_drop_trailing as _split_drop_trailing,
    split_keep_empty as _split_keep_empty,
    strip_numbers as _strip_numbers,
)
from newsrank.operators.mentions import mentions, mode_names, name_entries
from newsrank.operators.ranking import sorted_pairs
from newsrank.operators.records import first_deliveries, split_lines
from newsrank.plans import names
from newsrank.schema import DATE_FIELD, DEFAULT_MARKER, NAMES_FIELD, RECORD_WIDTH
from newsrank.sources.files import bind_record as _bind_record
from newsrank.sources.sinks import report_lines
from newsrank.sources.tables import read_records, read_segments


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_lines(first_deliveries(read_segments(spark, tables_dir)))


def bind_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record table bound by name to the 27-field record schema."""
    return _bind_record(spark.read.parquet(f"{tables_dir.rstrip('/')}/gkg.parquet"))


def emit_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The printed lines of the daily top names of the record table."""
    return report_lines(names.top_names(_records(spark, tables_dir)))


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two columns the ranking reads."""
    return _records(spark, tables_dir).select("DATE", "AllNames")


def project_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 1 and 23 (zero-based) of every delivered line."""
    return _lines(spark, tables_dir).select(
        "segment", "line_no", F.get("fields", DATE_FIELD).alias("date"), F.get("fields", NAMES_FIELD).alias("names")
    )


def reshape_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts with the name moved from the key into the value."""
    counts = names.daily_counts(_records(spark, tables_dir))
    return counts.select("day", F.struct("name", "count").alias("item"))


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that have a names list."""
    return _records(spark, tables_dir).where(F.col("AllNames").isNotNull())


def filter_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered lines with exactly 27 tab fields."""
    return _lines(spark, tables_dir).where(F.col("n_fields") == RECORD_WIDTH).select("segment", "line_no", "value")


def filter_marker_name(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Strip mentions, names holding the marker removed."""
    return mentions(_records(spark, tables_dir), "strip", marker)


def filter_marker_entry(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Whole entries without the marker, before any name is taken from them."""
    entries = name_entries(_records(spark, tables_dir), "head")
    return entries.select("day", F.explode("entries").alias("entry")).where(~F.col("entry").contains(marker))


def filter_empty_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict mentions: first fields that are neither empty nor marked."""
    return mentions(_records(spark, tables_dir), "strict")


def filter_numeric_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token mentions: comma tokens that are not all digits."""
    return mentions(_records(spark, tables_dir), "tokens")


def day_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATE with its eight-character day key."""
    return _records(spark, tables_dir).select("DATE", _day_prefix("DATE").alias("day"))


def day_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DATE with the ISO day of its parsed stamp."""
    return _records(spark, tables_dir).select("DATE", _day_format(parse_stamp("DATE")).alias("day"))


def strip_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names lists with every ``,digits`` run deleted."""
    return filter_not_null(spark, tables_dir).select("AllNames", _strip_numbers("AllNames").alias("stripped"))


def split_keep_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names lists split on ``;`` keeping every piece."""
    return filter_not_null(spark, tables_dir).select("AllNames", _split_keep_empty("AllNames").alias("entries"))


def split_drop_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names lists split on ``;`` without trailing empty pieces."""
    return filter_not_null(spark, tables_dir).select("AllNames", _split_drop_trailing("AllNames").alias("entries"))


def split_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names lists split into entries, and each entry into comma fields."""
    entries = _split_drop_trailing("AllNames")
    return filter_not_null(spark, tables_dir).select(
        "AllNames", F.transform(entries, lambda e: _split_drop_trailing(e, ",")).alias("fields")
    )


def first_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every entry with the text before its first comma."""
    entries = name_entries(_records(spark, tables_dir), "head")
    return entries.select(F.explode("entries").alias("entry")).select("entry", _first_field("entry").alias("name"))


def array_filter_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record, its head-mode names computed inside the row."""
    return filter_not_null(spark, tables_dir).select("GKGRECORDID", mode_names("AllNames", "head").alias("names"))


def explode_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stripped entry, with its day."""
    entries = name_entries(_records(spark, tables_dir), "strip")
    return entries.select("day", F.explode("entries").alias("entry"))


def explode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per comma token of each entry, with its day."""
    entries = name_entries(_records(spark, tables_dir), "tokens")
    one = entries.select("day", F.explode("entries").alias("entry"))
    return one.select("day", F.explode(_split_drop_trailing("entry", ",")).alias("token"))


def count_by_day_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per day and name."""
    return names.daily_counts(_records(spark, tables_dir))


def count_by_struct_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per ``(day, name)`` key held as one struct column."""
    m = mentions(_records(spark, tables_dir))
    return m.groupBy(F.struct("day", "name").alias("key")).agg(F.count(F.lit(1)).alias("count"))


def sum_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions weighted 1 and summed per day and name."""
    m = mentions(_records(spark, tables_dir)).withColumn("w", F.lit(1))
    return m.groupBy("day", "name").agg(F.sum("w").cast("bigint").alias("count"))


def collect_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ``(name, count)`` pairs of its top ten gathered into one array."""
    top = names.top_names(_records(spark, tables_dir))
    return top.groupBy("day").agg(sorted_pairs("name", "count").alias("names"))


def rank_in_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily name with its rank (ties share a rank)."""
    return names.daily_name_ranks(_records(spark, tables_dir))


def topk_with_ties(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Daily top ``k`` with ties."""
    return names.top_names(_records(spark, tables_dir), "strip", k)


def sort_by_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts sorted globally by count descending, then day and name."""
    counts = names.daily_counts(_records(spark, tables_dir))
    return counts.orderBy(F.col("count").desc(), F.col("day").asc_nulls_last(), F.col("name").asc())


def sort_within_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, its top ten names sorted by count descending inside the array."""
    return names.top_lists(names.top_names(_records(spark, tables_dir)), out="names")


def topk_exact(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Daily top ``k``, at most ``k`` per day, ties broken by name."""
    return names.top_names(_records(spark, tables_dir), "strip", k, exact=True)

