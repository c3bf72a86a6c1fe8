"""What articles say: their quotations, counted events, measures and the countries
they cover, read from the packed fields of the records.

Lists inside a record stay arrays until something has to be counted over records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsrank.functions.text import day_prefix
from newsrank.operators.records import dedupe_records
from newsrank.schema import RECORD_COLUMNS

OFFSET = "[0-9]{1,9}"
NUMBER = "-?[0-9]{1,9}(\\.[0-9]+)?"


def _tone() -> Column:
    """The first field of ``V2Tone`` as a number, NULL if it is none."""
    return F.expr("try_cast(substring_index(V2Tone, ',', 1) AS double)")


def quote_attribution(records: DataFrame) -> DataFrame:
    """``GKGRECORDID, quote_offset, verb, quote, speaker, distance``: each quotation
    with the person whose name stands nearest to it, before or after.

    On a tie the person named earlier is taken, then the smaller name.  Without a
    person in the article both are NULL.  The persons of an article are compared
    inside its row.
    """
    pieces = F.split(F.regexp_replace("Quotations", '\\A"', ""), "#", -1)
    fields = F.transform(pieces, lambda p: F.split(p, "\\|", 4))
    quotes = F.filter(fields, lambda f: (F.size(f) == 4) & F.get(f, 0).rlike(f"\\A{OFFSET}\\z"))
    named = F.filter(F.split("V2Persons", ";", -1), lambda p: p.rlike(f"(?s).,{OFFSET}\\z"))
    persons = F.transform(
        named,
        lambda p: F.struct(
            F.substring_index(p, ",", -1).cast("bigint").alias("offset"), F.regexp_replace(p, f",{OFFSET}\\z", "").alias("name")
        ),
    )
    rows = records.select("GKGRECORDID", persons.alias("persons"), F.explode(quotes).alias("f"))
    at = F.get("f", 0).cast("bigint")
    nearest = F.array_min(F.transform("persons", lambda p: F.struct(F.abs(p["offset"] - at).alias("distance"), p["offset"], p["name"].alias("name"))))
    found = rows.select(
        "GKGRECORDID", at.alias("quote_offset"), F.get("f", 2).alias("verb"), F.get("f", 3).alias("quote"), nearest.alias("near")
    )
    return found.select("GKGRECORDID", "quote_offset", "verb", "quote", F.col("near.name").alias("speaker"), F.col("near.distance").alias("distance"))


def gcam_daily_profile(records: DataFrame) -> DataFrame:
    """``day, code, articles, level``: the daily level of each content measure.

    Codes that start with ``c`` count words; their level is the share of all words of
    the day's articles, whether these have the code or not.  Codes that start with
    ``v`` are scores, and their level is the mean.  Articles without a word count
    are left out.  The words travel along as a measure without a code, so the
    records are read and grouped once.
    """
    valid = F.filter(F.split("GCAM", ",", -1), lambda p: p.rlike(f"\\A[^:]+:{NUMBER}\\z"))
    measures = F.transform(
        valid, lambda p: F.struct(F.substring_index(p, ":", 1).alias("code"), F.substring_index(p, ":", -1).cast("double").alias("value"))
    )
    rows = records.select(day_prefix("DATE").alias("day"), measures.alias("measures"))
    words = F.get(F.filter("measures", lambda m: m["code"] == "wc"), 0)["value"]
    rows = rows.withColumn("words", words).where(F.col("words") > 0)
    used = F.array_sort(F.filter("measures", lambda m: m["code"].rlike("\\A[cv]") ))
    total = F.array(F.struct(F.lit("").alias("code"), F.col("words").alias("value")))
    rows = rows.select("day", F.concat(total, used).alias("measures"))
    # In order of their codes, so that a repeated one follows itself.
    flagged = F.transform(
        "measures",
        lambda m, i: F.struct(m["code"].alias("code"), m["value"].alias("value"), (~m["code"].eqNullSafe(F.get("measures", i - 1)["code"])).alias("first")),
    )
    sums = rows.select("day", F.inline(flagged)).groupBy("day", "code").agg(
        F.count_if("first").alias("articles"), F.sum("value").alias("total"), F.avg("value").alias("mean")
    )
    # One row per code and day.
    day_words = F.max(F.when(F.col("code") == "", F.col("total"))).over(Window.partitionBy("day"))
    level = F.when(F.col("code").startswith("c"), F.col("total") / F.col("words")).otherwise(F.col("mean"))
    return sums.withColumn("words", day_words).where(F.col("code") != "").select("day", "code", "articles", level.alias("level"))


def country_coverage_matrix(records: DataFrame, catalog: DataFrame) -> DataFrame:
    """``source_country, covered_country, articles, share, avg_tone``: how the press
    of each country covers every country.

    An article counts once for each country it covers, and ``share`` is its part of
    the articles that cover any, so shares can add up to more than 1.  That base
    travels along as a country without a name.
    """
    places = F.transform(F.split("Locations", ";", -1), lambda p: F.split(p, "#", -1))
    countries = F.transform(F.filter(places, lambda f: F.size(f) >= 3), lambda f: F.get(f, 2))
    covered = F.array_distinct(F.filter(countries, lambda c: c != ""))
    rows = records.select(F.lower("SourceCommonName").alias("_source"), _tone().alias("tone"), covered.alias("covered")).where(F.size("covered") > 0)
    sources = catalog.where(F.col("country").isNotNull()).select(F.col("SourceCommonName").alias("_source"), F.col("country").alias("source_country"))
    pairs = rows.join(sources, "_source").select("source_country", "tone", F.explode(F.array_append("covered", F.lit(""))).alias("covered_country"))
    counts = pairs.groupBy("source_country", "covered_country").agg(F.count(F.lit(1)).alias("articles"), F.avg("tone").alias("avg_tone"))
    base = F.max(F.when(F.col("covered_country") == "", F.col("articles"))).over(Window.partitionBy("source_country"))
    shares = counts.withColumn("share", F.col("articles") / base).where(F.col("covered_country") != "")
    return shares.select("source_country", "covered_country", "articles", "share", "avg_tone")


def counted_events_daily(records: DataFrame) -> DataFrame:
    """``day, event_type, country, reports, total, largest``: reported numbers of
    people per day, kind of event and country; exact copies of a record count once."""
    fields = F.transform(F.split("Counts", ";", -1), lambda p: F.split(p, "#", -1))
    reports = F.filter(fields, lambda f: (F.size(f) >= 6) & F.get(f, 1).rlike(f"\\A{OFFSET}\\z"))
    rows = dedupe_records(records.select(*RECORD_COLUMNS)).select(day_prefix("DATE").alias("day"), F.explode(reports).alias("f"))
    number = F.get("f", 1).cast("bigint")
    found = rows.select("day", F.get("f", 0).alias("event_type"), F.get("f", 5).alias("country"), number.alias("number"))
    return found.groupBy("day", "event_type", "country").agg(
        F.count(F.lit(1)).alias("reports"), F.sum("number").alias("total"), F.max("number").alias("largest")
    )
