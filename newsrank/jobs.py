"""Runnable jobs: each takes a SparkSession and a folder of Parquet tables
(``gkg``, ``gkg_segments``, ``sources``) and returns the result DataFrame.

Jobs that write tables take an output path; without one they write under
the session's checkpoint folder (``spark.checkpoint.dir``) and return the
table read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsrank.plans import associations, content, cooccurrence, names, quality, segments, similarity, trends
from newsrank.operators.mentions import all_mode_mentions
from newsrank.operators.ranking import count_items, null_safe_join
from newsrank.operators.records import dedupe_records
from newsrank.schema import DEFAULT_K, DEFAULT_MARKER, RECORD_COLUMNS
from newsrank.session import scratch_path
from newsrank.sources.tables import read_catalog, read_records, read_segments


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out if out is not None else scratch_path(spark, f"newsrank/{name}-{uuid.uuid4().hex}")


# -- daily names -----------------------------------------------------------


def top_names_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Daily top ``k`` names with ties from the record table (flagship rules)."""
    return names.top_names(read_records(spark, tables_dir), "strip", k, marker)


def top_names_exact_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top ``k`` names, exactly ``min(k, names)`` per day, ties by name."""
    return names.top_names(read_records(spark, tables_dir), "strip", k, exact=True)


def daily_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions of every name on every day."""
    return names.daily_counts(read_records(spark, tables_dir))


def daily_name_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every daily name with its rank by count, ties sharing a rank."""
    return names.daily_name_ranks(read_records(spark, tables_dir))


def daily_counts_global_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All daily counts numbered in one global order."""
    return names.daily_counts_global_order(read_records(spark, tables_dir))


def daily_name_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the full sorted list of its names with counts."""
    return names.daily_name_lists(read_records(spark, tables_dir))


def distinct_names_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct names and mentions per day."""
    return names.distinct_names_daily(read_records(spark, tables_dir))


def approx_distinct_names_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of the distinct names per day."""
    return names.approx_distinct_names_daily(read_records(spark, tables_dir))


def approx_name_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate percentiles of the per-name daily counts."""
    return names.approx_name_count_quantiles(read_records(spark, tables_dir))


def approx_top_names_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names with counts, at most ``k`` per day."""
    return names.approx_top_names_daily(read_records(spark, tables_dir), k)


def name_counts_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per day and name, per name and overall."""
    return names.name_counts_rollup(read_records(spark, tables_dir))


def tie_cut_days(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Days whose top list with ties is longer than ``k``."""
    return names.tie_cut_days(names.top_names(read_records(spark, tables_dir), "strip", k), k)


def name_share_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each name's share of its day's mentions."""
    return names.name_share_of_day(read_records(spark, tables_dir))


def daily_corpus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day profile of articles, mentions and names."""
    return names.daily_corpus_profile(read_records(spark, tables_dir))


def source_daily_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and source: articles, articles with names and mentions."""
    return names.source_daily_volume(read_records(spark, tables_dir))


def name_article_lookup(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Per day, the articles mentioning ``name`` (default: the most-mentioned
    non-empty name)."""
    records = read_records(spark, tables_dir)
    if name is None:
        name = cooccurrence.most_mentioned_name(records)
    return names.name_article_lookup(records, name)


def name_tone_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and name: articles and their average tone."""
    return names.name_tone_daily(read_records(spark, tables_dir))


def name_totals_top100(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most-mentioned names over the whole period, ties kept."""
    return names.name_totals_top(read_records(spark, tables_dir), k)


def top_names_daily_deduped(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names counting each distinct record row once."""
    return names.top_names_deduped(read_records(spark, tables_dir), k)


def top_names_hourly(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top names per hour (``yyyyMMddHH``), ties kept."""
    return names.top_names_by_prefix(read_records(spark, tables_dir), 10, "hour", k)


def top_names_monthly(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top names per month (``yyyyMM``), ties kept."""
    return names.top_names_by_prefix(read_records(spark, tables_dir), 6, "month", k)


def top_names_weekly(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top names per Monday-to-Sunday week, ties kept."""
    return names.top_names_weekly(read_records(spark, tables_dir), k)


def top_names_by_source(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Top names per source over the whole period, ties kept."""
    return names.top_names_by_source(read_records(spark, tables_dir), k)


def top_names_by_country(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names per source country, ties kept."""
    return names.top_names_by_country(read_records(spark, tables_dir), read_catalog(spark, tables_dir), k)


def top_names_by_language(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names per original article language, ties kept."""
    return names.top_names_by_language(read_records(spark, tables_dir), k)


def top_names_by_theme(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names per theme, to see who drives each topic; ties kept."""
    return names.top_names_by_theme(read_records(spark, tables_dir), k)


def top_persons_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top persons of ``V2Persons``, ties kept."""
    return names.top_field_names(read_records(spark, tables_dir), "V2Persons", "person", k)


def top_organizations_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top organizations of ``V2Organizations``, ties kept."""
    return names.top_field_names(read_records(spark, tables_dir), "V2Organizations", "organization", k)


def top_themes_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top themes, ties kept."""
    return names.top_themes_daily(read_records(spark, tables_dir), k)


def top_locations_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top locations with country code, ties kept."""
    return names.top_locations_daily(read_records(spark, tables_dir), k)


def top_sources_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top sources by articles, ties kept."""
    return names.top_sources_daily(read_records(spark, tables_dir), k)


def name_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only by case, outer white space or composition."""
    return names.name_case_variants(read_records(spark, tables_dir))


def top_names_normalized(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names after merging normal-form variants, ties kept."""
    return names.top_names_normalized(read_records(spark, tables_dir), k)


def name_entries_unpacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every packed name entry as a row with its position and offset."""
    return names.name_entries_unpacked(read_records(spark, tables_dir))


# -- extraction modes --------------------------------------------------------


def daily_name_counts_by_mode(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Daily counts under each of the four extraction modes, one scan."""
    m = all_mode_mentions(read_records(spark, tables_dir), marker, iso_tokens_day=True)
    return count_items(m, ["mode", "day", "name"])


def mode_disagreement(spark: SparkSession, tables_dir: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Day-name pairs whose counts differ between modes (all modes keyed by
    the eight-character day)."""
    m = all_mode_mentions(read_records(spark, tables_dir), marker, iso_tokens_day=False)
    per = m.groupBy("day", "name").agg(
        *[F.count_if(F.col("mode") == mode).alias(mode) for mode in ("strip", "head", "tokens", "strict")]
    )
    same = (F.col("strip") == F.col("head")) & (F.col("head") == F.col("tokens")) & (F.col("tokens") == F.col("strict"))
    return per.where(~same)


# -- trends ------------------------------------------------------------------


def name_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, active days and mentions of every name."""
    return trends.name_first_seen(read_records(spark, tables_dir)).drop("first_count")


def new_names_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names mentioned for the first time on each day."""
    return trends.new_names_daily(read_records(spark, tables_dir))


def name_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts with the sum over the seven days ending on each day."""
    return trends.name_rolling_7day(read_records(spark, tables_dir))


def top_names_rolling_7day(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Per day, the top names by seven-day sum, ties kept."""
    return trends.top_names_rolling_7day(read_records(spark, tables_dir), k)


def top_gainers_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Per day, the names that gained most against the previous day."""
    return trends.top_gainers_daily(read_records(spark, tables_dir), k)


def top10_entries_exits(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Names entering or leaving the daily top list."""
    return trends.top10_entries_exits(read_records(spark, tables_dir), k)


def top10_streaks(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Longest consecutive run of each name on the daily top list."""
    return trends.top10_streaks(read_records(spark, tables_dir), k)


# -- what articles say -------------------------------------------------------


def quote_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every quotation with the person named closest to it."""
    return content.quote_attribution(read_records(spark, tables_dir))


def gcam_daily_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily level of every emotion and content measure."""
    return content.gcam_daily_profile(read_records(spark, tables_dir))


def country_coverage_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the press of each country covers every country."""
    return content.country_coverage_matrix(read_records(spark, tables_dir), read_catalog(spark, tables_dir))


def counted_events_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported numbers of people per day, kind of event and country."""
    return content.counted_events_daily(read_records(spark, tables_dir))


def theme_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which themes tend to bring a further one along."""
    return associations.theme_association_rules(read_records(spark, tables_dir))


# -- co-mentions and graph ------------------------------------------------


def co_mentions_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top pairs of names mentioned together, ties kept."""
    return cooccurrence.co_mentions_daily(read_records(spark, tables_dir), k)


def top_co_mentions_of_name(spark: SparkSession, tables_dir: str, name: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """Names most often mentioned together with ``name``, ties kept."""
    return cooccurrence.top_co_mentions_of_name(read_records(spark, tables_dir), name, k)


def name_graph_components(spark: SparkSession, tables_dir: str, min_rows: int = 3) -> DataFrame:
    """Connected components of the co-mention graph."""
    return cooccurrence.name_graph_components(read_records(spark, tables_dir), min_rows)


def name_pagerank(spark: SparkSession, tables_dir: str, min_rows: int = 3) -> DataFrame:
    """Weighted PageRank of names in the co-mention graph."""
    return cooccurrence.name_pagerank(read_records(spark, tables_dir), min_rows)


def reprinted_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each article the earlier one it most resembles by its names."""
    return similarity.reprinted_articles(read_records(spark, tables_dir))


# -- record quality ----------------------------------------------------------


def dedupe_gkg(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the record table without exact repeated rows; return it."""
    path = _out(spark, out, "dedupe_gkg")
    dedupe_records(read_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def conflicting_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record ids with several rows and their number of versions."""
    return quality.conflicting_record_ids(read_records(spark, tables_dir))


def late_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records dated before their batch stamp, with the lateness."""
    return quality.late_records_report(read_records(spark, tables_dir))


def record_validation_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the rule violations per record id and rule; return them."""
    path = _out(spark, out, "record_validation_report")
    quality.record_validation_report(read_records(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article URLs under more than one record id."""
    return quality.duplicate_documents(read_records(spark, tables_dir))


def unknown_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources missing from the catalog, with their volume."""
    return quality.unknown_sources(read_records(spark, tables_dir), read_catalog(spark, tables_dir))


def feed_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outages of the feed: runs of quarter-hourly batches that never arrived."""
    return quality.feed_gaps(read_segments(spark, tables_dir))


def gkg_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs, empties and distinct values of every record column."""
    return quality.column_profile(read_records(spark, tables_dir))


# -- segments ----------------------------------------------------------------


def segment_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load the first delivery of every segment: accepted records go to
    ``<out>/records`` (partitioned by the day prefix of DATE), rejected lines
    to ``<out>/quarantine`` and loaded segment names to ``<out>/loaded``.
    Returns the record table."""
    root = _out(spark, out, "segment_ingest")
    load_into(spark, read_segments(spark, tables_dir), root)
    records = segments.loaded_rows(spark, f"{root}/records", f"{root}/loaded")
    return records.select("segment", "line_no", *RECORD_COLUMNS)


def bad_line_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The lines that a load rejects, with the reason; written to ``out``."""
    path = _out(spark, out, "quarantine")
    segments.bad_line_quarantine(read_segments(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_into(spark: SparkSession, deliveries: DataFrame, root: str) -> None:
    """Append deliveries to the tables under ``root``, skipping segments the
    registry ``<root>/loaded`` already lists."""
    loaded = _read_if_exists(spark, f"{root}/loaded")
    segments.load_segments(deliveries, f"{root}/records", f"{root}/quarantine", f"{root}/loaded", loaded)


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return spark.read.parquet(path)


def segment_load_audit(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the per-segment delivery and load audit; return it."""
    path = _out(spark, out, "segment_load_audit")
    segments.segment_load_audit(read_segments(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_segments_into_gkg(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the segment records into the record table at ``table`` in place:
    the rows of every id they carry are replaced, new ids inserted, and only
    the days of those ids are rewritten.  Without ``table`` a copy of the record
    table is written first.  Returns the merged table."""
    if table is None:
        table = _out(spark, None, "gkg_by_id_day")
        segments.write_by_id_day(read_records(spark, tables_dir), table)
    segments.upsert_in_place(spark, table, segments.segment_updates(read_segments(spark, tables_dir)))
    return segments.read_by_id_day(spark, table).select(*RECORD_COLUMNS)


def record_change_feed(spark: SparkSession, tables_dir: str, table: str | None = None, out: str | None = None) -> DataFrame:
    """Write which records and columns the segments change in the record table
    at ``table`` (default: the one of ``tables_dir``); return the changes."""
    records = read_records(spark, tables_dir) if table is None else segments.read_by_id_day(spark, table)
    path = _out(spark, out, "record_changes")
    segments.record_changes(records, read_segments(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def merge_and_refresh_top_names(
    spark: SparkSession, tables_dir: str, table: str | None = None, top_table: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Merge the segment records into the record table at ``table`` and bring the
    daily top names at ``top_table`` up to date for just the days that this
    changes.  Returns the whole top-names table, with the touched days marked.

    Without the paths, both tables are first written from the records.
    """
    if table is None:
        table = _out(spark, None, "gkg_by_id_day")
        segments.write_by_id_day(read_records(spark, tables_dir), table)
    if top_table is None:
        top_table = _out(spark, None, "top_names_daily")
        segments.write_day_table(names.top_names(segments.read_by_id_day(spark, table), "strip", k), top_table)
    updates = segments.segment_updates(read_segments(spark, tables_dir))
    touched = segments.merge_and_refresh(spark, table, top_table, updates, lambda r: names.top_names(r, "strip", k))
    marked = touched.withColumn("hit", F.lit(True))
    top = null_safe_join(segments.read_day_table(spark, top_table), marked, ["day"], "left")
    return top.select("day", "name", "count", "rank", F.coalesce("hit", F.lit(False)).alias("touched"))


def export_segments_tsv(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the record table as one tab-separated file per batch stamp and
    return what was written, one row per record (a value may hold line breaks)."""
    lines = segments.export_lines(read_records(spark, tables_dir))
    segments.write_segment_files(lines, _out(spark, out, "export_segments"))
    return lines


def rerun_day_overwrite(
    spark: SparkSession, tables_dir: str, day: str = "20240214", table: str | None = None, k: int = DEFAULT_K
) -> DataFrame:
    """Recompute day ``day`` of the day-partitioned top-names table at
    ``table`` and replace only that partition; return the whole table.

    Without ``table`` a fresh table is first written from all records.
    """
    records = read_records(spark, tables_dir)
    path = table
    if path is None:
        path = _out(spark, None, "top_names_daily")
        segments.write_day_table(names.top_names(records, "strip", k), path)
    segments.rerun_day(records, path, day, lambda r: names.top_names(r, "strip", k))
    return segments.read_day_table(spark, path).select("day", "name", "count", "rank")


# -- monitors ------------------------------------------------------------------


def source_name_concentration(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Share of each source's mentions that go to its ``k`` top names."""
    return names.source_name_concentration(read_records(spark, tables_dir), k)


def name_tone_shift_daily(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Names whose average tone moved most since the previous day."""
    return trends.name_tone_shift_daily(read_records(spark, tables_dir), k)
