"""Daily name counts, ranks, lists and their variants over the record table.

All jobs start from the ``strip`` mentions (the flagship rules) unless a
mode is given: every record counts, repeated records included; records
without names give nothing; the day is the first eight characters of DATE;
a NULL day is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsrank.functions.dates import valid_day_date
from newsrank.functions.text import day_prefix, normal_form, split_keep_empty, strip_numbers
from newsrank.operators.mentions import mentions
from newsrank.operators.ordering import global_position
from newsrank.operators.ranking import (
    count_items,
    null_safe_join,
    rank_all,
    sorted_pairs,
    top_exact,
    top_with_ties,
)
from newsrank.operators.records import dedupe_records
from newsrank.schema import DEFAULT_K, DEFAULT_MARKER
from newsrank.session import materialized

EXACT_MODES = {"tokens", "strict"}


def daily_counts(
    records: DataFrame, mode: str = "strip", marker: str = DEFAULT_MARKER, day: Column | None = None
) -> DataFrame:
    """``day, name, count``: mentions per day and name."""
    return count_items(mentions(records, mode, marker, day=day), ["day", "name"])


def top_names(
    records: DataFrame,
    mode: str = "strip",
    k: int = DEFAULT_K,
    marker: str = DEFAULT_MARKER,
    exact: bool | None = None,
) -> DataFrame:
    """Daily top ``k`` names: ``day, name, count, rank``.

    ``strip`` and ``head`` keep ties at the cut; ``tokens`` and ``strict``
    return exactly ``min(k, names)`` rows per day, ties broken by name.
    """
    counts = daily_counts(records, mode, marker)
    if exact is None:
        exact = mode in EXACT_MODES
    if exact:
        return top_exact(counts, ["day"], ["name"], "count", k)
    return top_with_ties(counts, ["day"], "count", k)


def top_lists(ranked: DataFrame, group: str = "day", out: str = "top_names") -> DataFrame:
    """Per group, the ranked ``(name, count)`` pairs in rank order.

    Collects only rows that survived the top-k cut, so each list is short.
    """
    keyed = F.sort_array(F.collect_list(F.struct(F.col("rank").alias("r"), F.col("name").alias("n"), F.col("count").alias("c"))))
    return ranked.groupBy(group).agg(
        F.transform(keyed, lambda s: F.struct(s["n"].alias("name"), s["c"].alias("count"))).alias(out)
    )


def daily_name_ranks(records: DataFrame) -> DataFrame:
    """Every name of every day with its rank by count (ties share a rank)."""
    return rank_all(materialized(daily_counts(records)), ["day"]).select("day", "name", "count", "rank")


def daily_counts_global_order(records: DataFrame) -> DataFrame:
    """All daily counts with their 1-based position in the order count
    descending, day ascending (NULL last), name ascending."""
    order = [F.col("count").desc(), F.col("day").asc_nulls_last(), F.col("name").asc()]
    return global_position(daily_counts(records), order, "pos").select("day", "name", "count", "pos")


def daily_name_lists(records: DataFrame) -> DataFrame:
    """Per day, all of its ``(name, count)`` pairs, count descending then name.

    The list is the requested shape, so a busy day's list is built in one
    task; the counts are aggregated (and so deduplicated) before collecting.
    """
    return daily_counts(records).groupBy("day").agg(sorted_pairs("name", "count").alias("names"))


def distinct_names_daily(records: DataFrame) -> DataFrame:
    """Per day: distinct names and all mentions."""
    return (
        daily_counts(records)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("names"), F.sum("count").cast("bigint").alias("mentions"))
    )


def approx_distinct_names_daily(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, a HyperLogLog++ estimate of the distinct names.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well
    within 5% of the exact value.  Runs as one partial/final aggregation with
    fixed-size sketches, so the shuffle does not grow with the names.
    """
    return mentions(records).groupBy("day").agg(
        F.approx_count_distinct("name", rsd).cast("bigint").alias("names_estimate")
    )


def approx_name_count_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day, approximate 50th, 90th and 99th percentiles of the per-name
    counts (rank error at most ``1/accuracy``)."""
    q = F.percentile_approx("count", [0.5, 0.9, 0.99], accuracy)
    return (
        daily_counts(records)
        .groupBy("day")
        .agg(q.alias("_q"))
        .select(
            "day",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def approx_top_names_daily(records: DataFrame, k: int = DEFAULT_K, tracked: int = 10_000) -> DataFrame:
    """Daily top ``k`` names with estimated counts, at most ``k`` per day.

    Each task keeps a frequent-items sketch of about ``tracked`` names per day, and
    only sketches are shuffled and merged, so the shuffle does not grow with the
    names.  With 10,000 names an estimate is off by less than 0.1% of the day's
    mentions; days with fewer names are counted exactly.
    """
    top = F.expr(f"approx_top_k(name, {int(k)}, {int(tracked)})")
    found = mentions(records).groupBy("day").agg(top.alias("top"))
    return found.select("day", F.inline("top").alias("name", "count"))


def name_counts_rollup(records: DataFrame) -> DataFrame:
    """Counts per (day, name), per name and overall, in one aggregation.

    ``grouping_level`` is ``day_name``, ``name`` or ``all`` and tells a NULL
    day of the data from a rolled-up one.
    """
    m = mentions(records)
    agg = m.groupingSets([["day", "name"], ["name"], []], "day", "name").agg(
        F.count(F.lit(1)).alias("count"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "day_name").when(F.col("_g") == 2, "name").otherwise("all")
    return agg.select(level.alias("grouping_level"), "day", "name", "count")


def tie_cut_days(ranked: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Days whose top list with ties is longer than ``k``."""
    return (
        ranked.groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("count").cast("bigint").alias("tenth_count"))
        .where(F.col("n_rows") > k)
    )


def name_share_of_day(records: DataFrame) -> DataFrame:
    """Each name's share of its day's mentions.

    Day totals are a small aggregate joined back on the day (NULL-safe), so
    no task holds all names of a day.
    """
    counts = materialized(daily_counts(records))
    totals = counts.groupBy("day").agg(F.sum("count").alias("_total"))
    joined = null_safe_join(counts, totals, ["day"])
    return joined.select("day", "name", "count", (F.col("count") / F.col("_total")).alias("share"))


def _row_names(records: DataFrame, marker: str) -> Column:
    return F.filter(split_keep_empty(strip_numbers(F.col("AllNames")), ";"), lambda e: ~e.contains(marker))


def _mentions_in_row(records: DataFrame, marker: str) -> Column:
    # With ANSI mode off, the size of NULL is -1.
    return F.when(F.col("AllNames").isNotNull(), F.size(_row_names(records, marker))).otherwise(0)


def daily_corpus_profile(records: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Per day: articles, articles with names, mentions, distinct names and
    the largest number of mentions in one article."""
    per_row = records.select(
        day_prefix("DATE").alias("day"),
        F.col("AllNames").isNotNull().alias("has_names"),
        _mentions_in_row(records, marker).alias("n"),
    )
    per_day = per_row.groupBy("day").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if("has_names").alias("with_names"),
        F.sum("n").cast("bigint").alias("mentions"),
        F.max("n").cast("bigint").alias("max_mentions"),
    )
    distinct = daily_counts(records, marker=marker).groupBy("day").agg(F.count(F.lit(1)).alias("distinct_names"))
    joined = null_safe_join(per_day, distinct, ["day"], "left")
    return joined.select(
        "day",
        "articles",
        "with_names",
        "mentions",
        F.coalesce("distinct_names", F.lit(0)).cast("bigint").alias("distinct_names"),
        "max_mentions",
    )


def source_daily_volume(records: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Per day and source: articles, articles with names and mentions."""
    per_row = records.select(
        day_prefix("DATE").alias("day"),
        "SourceCommonName",
        F.col("AllNames").isNotNull().alias("has_names"),
        _mentions_in_row(records, marker).alias("n"),
    )
    return per_row.groupBy("day", "SourceCommonName").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if("has_names").alias("with_names"),
        F.sum("n").cast("bigint").alias("mentions"),
    )


def name_article_lookup(records: DataFrame, name: str, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Per day, the articles that mention ``name`` at least once."""
    hit = F.array_contains(_row_names(records, marker), F.lit(name).cast("string"))
    return (
        records.where(F.col("AllNames").isNotNull() & hit)
        .groupBy(day_prefix("DATE").alias("day"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )


def name_tone_daily(records: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Per day and name: articles mentioning it and their mean tone.

    The tone is the first comma field of ``V2Tone`` read as a number; values
    that do not parse are left out of the mean.  Each article counts once per
    name, however often it lists the name.
    """
    rows = records.where(F.col("AllNames").isNotNull()).select(
        day_prefix("DATE").alias("day"),
        F.expr("try_cast(substring_index(V2Tone, ',', 1) AS double)").alias("tone"),
        F.array_distinct(_row_names(records, marker)).alias("names"),
    )
    per_name = rows.select("day", "tone", F.explode("names").alias("name"))
    return per_name.groupBy("day", "name").agg(
        F.count(F.lit(1)).alias("articles"), F.avg("tone").alias("avg_tone")
    )


def name_totals_top(records: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-mentioned names over the whole period, ties kept."""
    counts = count_items(mentions(records), ["name"])
    return top_with_ties(counts, [], "count", k).select("name", "count", "rank")


def top_names_deduped(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names counting each distinct record row once."""
    return top_names(dedupe_records(records), "strip", k)


def top_names_by_prefix(records: DataFrame, width: int, out: str, k: int = DEFAULT_K) -> DataFrame:
    """Top names per ``width``-character prefix of DATE (6 = month,
    10 = hour), ties kept."""
    m = mentions(records, day=day_prefix("DATE", width))
    ranked = top_with_ties(count_items(m, ["day", "name"]), ["day"], "count", k)
    return ranked.select(F.col("day").alias(out), "name", "count", "rank")


def top_names_weekly(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top names per calendar week starting on Monday; days that are not
    valid dates form a NULL week."""
    m = mentions(records).select(F.trunc(valid_day_date("day"), "week").alias("week_start"), "name")
    return top_with_ties(count_items(m, ["week_start", "name"]), ["week_start"], "count", k)


def top_names_by_source(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Top names of each source over the whole period, ties kept."""
    m = mentions(records, keep=["SourceCommonName"])
    return top_with_ties(count_items(m, ["SourceCommonName", "name"]), ["SourceCommonName"], "count", k)


def top_names_by_country(records: DataFrame, catalog: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names per source country from the catalog, ties kept.

    The catalog is joined per record, before the names list is exploded, so
    the join sees one row per article rather than one per mention.  It is a
    dimension table: Spark broadcasts it while its size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    slim = records.where(F.col("AllNames").isNotNull()).select(
        "DATE", "AllNames", F.lower("SourceCommonName").alias("_src")
    )
    cat = catalog.select(F.col("SourceCommonName").alias("_src"), "country")
    joined = slim.join(cat, "_src", "left")
    counts = count_items(mentions(joined, keep=["country"]), ["country", "day", "name"])
    return top_with_ties(counts, ["country", "day"], "count", k)


def source_language(translation: str = "TranslationInfo") -> Column:
    """Original language of an article: the text after ``srclc:`` up to the
    next ``;``, or ``eng`` when there is no such tag."""
    t = F.col(translation)
    tagged = F.coalesce(F.instr(t, "srclc:"), F.lit(0)) > 0
    return F.when(tagged, F.regexp_extract(t, "srclc:([^;]*)", 1)).otherwise(F.lit("eng"))


def top_names_by_language(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names per original language, ties kept."""
    m = mentions(records.withColumn("language", source_language()), keep=["language"])
    return top_with_ties(count_items(m, ["language", "day", "name"]), ["language", "day"], "count", k)


def top_names_by_theme(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names per theme of their articles, ties kept.

    A mention counts once for each distinct theme of its article.
    """
    themes = F.array_distinct(F.filter(F.split("Themes", ";", -1), lambda t: t != ""))
    themed = records.withColumn("themes_of_row", themes).where(F.size("themes_of_row") > 0)
    m = mentions(themed, keep=["themes_of_row"])
    per_theme = m.select(F.explode("themes_of_row").alias("theme"), "day", "name")
    return top_with_ties(count_items(per_theme, ["theme", "day", "name"]), ["theme", "day"], "count", k)


def _field_pieces(records: DataFrame, field: str) -> DataFrame:
    pieces = records.select(day_prefix("DATE").alias("day"), F.explode(F.split(F.col(field), ";", -1)).alias("piece"))
    return pieces.where(F.col("piece") != "")


def top_field_names(records: DataFrame, field: str, out: str, k: int = DEFAULT_K) -> DataFrame:
    """Daily top entries of a ``name,offset;...`` field such as ``V2Persons``
    or ``V2Organizations``; the final ``,digits`` is removed."""
    items = _field_pieces(records, field).select("day", F.regexp_replace("piece", ",[0-9]+\\z", "").alias(out))
    return top_with_ties(count_items(items, ["day", out]), ["day"], "count", k)


def top_themes_daily(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily top themes of the ``Themes`` field, ties kept."""
    items = _field_pieces(records, "Themes").select("day", F.col("piece").alias("theme"))
    return top_with_ties(count_items(items, ["day", "theme"]), ["day"], "count", k)


def top_locations_daily(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily top ``(location, country)`` pairs of the ``Locations`` field."""
    parts = _field_pieces(records, "Locations").select("day", F.split("piece", "#", -1).alias("f"))
    items = parts.where(F.size("f") >= 3).select(
        "day", F.get("f", 1).alias("location"), F.get("f", 2).alias("country")
    )
    return top_with_ties(count_items(items, ["day", "location", "country"]), ["day"], "count", k)


def top_sources_daily(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily top sources by number of articles, ties kept."""
    rows = records.where(F.col("SourceCommonName").isNotNull()).select(
        day_prefix("DATE").alias("day"), "SourceCommonName"
    )
    return top_with_ties(count_items(rows, ["day", "SourceCommonName"], "articles"), ["day"], "articles", k)


def name_case_variants(records: DataFrame) -> DataFrame:
    """Groups of names that differ only by case, outer white space or
    Unicode composition.

    Names are first reduced to distinct names with their mention counts, so
    the normalizing UDF sees each name once.
    """
    totals = count_items(mentions(records), ["name"], "mentions")
    forms = totals.withColumn("normal_form", normal_form("name"))
    return (
        forms.groupBy("normal_form")
        .agg(
            F.sort_array(F.collect_list("name")).alias("variants"),
            F.sum("mentions").cast("bigint").alias("mentions"),
        )
        .where(F.size("variants") >= 2)
    )


def top_names_normalized(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Daily top names after merging case, white-space and composition
    variants; the name reported is the normal form."""
    counts = daily_counts(records).withColumn("form", normal_form("name"))
    merged = counts.where(F.col("form") != "").groupBy("day", F.col("form").alias("name")).agg(
        F.sum("count").cast("bigint").alias("count")
    )
    return top_with_ties(merged, ["day"], "count", k)


def name_entries_unpacked(records: DataFrame) -> DataFrame:
    """One row per ``;`` piece of each record's names list, with its 1-based
    position, the name and the trailing character offset when there is one."""
    pieces = records.where(F.col("AllNames").isNotNull()).select(
        "GKGRECORDID", F.posexplode(F.split("AllNames", ";", -1)).alias("p", "entry")
    )
    m = "(?s)\\A(.*),([0-9]+)\\z"
    has_offset = F.col("entry").rlike(m)
    return pieces.select(
        "GKGRECORDID",
        (F.col("p") + 1).cast("int").alias("pos"),
        "entry",
        F.when(has_offset, F.regexp_extract("entry", m, 1)).otherwise(F.col("entry")).alias("name"),
        F.when(has_offset, F.regexp_extract("entry", m, 2)).try_cast("bigint").alias("char_offset"),
    )


def source_name_concentration(records: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Per source, the share of its mentions that go to its ``k`` most
    mentioned names (count descending, then name): a monitor for sources
    that push a few names.  A NULL source is a group of its own."""
    counts = materialized(count_items(mentions(records, keep=["SourceCommonName"]), ["SourceCommonName", "name"]))
    top = top_exact(counts, ["SourceCommonName"], ["name"], "count", k)
    top_sum = top.groupBy("SourceCommonName").agg(F.sum("count").cast("bigint").alias("top_mentions"))
    totals = counts.groupBy("SourceCommonName").agg(F.sum("count").cast("bigint").alias("mentions"))
    joined = null_safe_join(totals, top_sum, ["SourceCommonName"])
    return joined.select(
        "SourceCommonName",
        "mentions",
        "top_mentions",
        (F.col("top_mentions") / F.col("mentions")).alias("top_share"),
    )
