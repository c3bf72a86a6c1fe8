import random

from pyspark.sql import functions as F

from newsrank.operators.mentions import MODES
from newsrank.plans import names
from newsrank.sources.tables import read_records
from tests.records import record, records_df


def tidy_records(spark, n=300, seed=5):
    """Made-up records whose entries are all ``Name,offset`` with plain
    names, on which every extraction mode reads the same names."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = f"202402{rng.randrange(1, 8):02d}"
        entries = [f"Person {rng.randrange(30)},{rng.randrange(1, 900)}" for _ in range(rng.randrange(1, 8))]
        rows.append(record(f"{day}000000-{i}", f"{day}{rng.randrange(24):02d}0000", ";".join(entries)))
    return records_df(spark, rows)


def test_modes_agree_on_tidy_entries(spark):
    df = tidy_records(spark)
    results = {}
    for mode in MODES:
        counts = names.daily_counts(df, mode)
        if mode == "tokens":
            counts = counts.withColumn("day", F.regexp_replace("day", "-", ""))
        results[mode] = {tuple(r) for r in counts.collect()}
    assert results["strip"] == results["head"] == results["tokens"] == results["strict"]


def test_counts_sum_to_mentions(spark, sf01):
    recs = read_records(spark, sf01)
    per_day = {r["day"]: r["mentions"] for r in names.distinct_names_daily(recs).collect()}
    sums = {}
    for r in names.daily_counts(recs).collect():
        sums[r["day"]] = sums.get(r["day"], 0) + r["count"]
    assert sums == per_day


def test_repartitioning_changes_nothing(spark, sf01):
    recs = read_records(spark, sf01)
    for mode in MODES:
        a = names.top_names(recs, mode)
        b = names.top_names(recs.repartition(17, "GKGRECORDID"), mode)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exact_top_is_within_ties(spark, sf01):
    recs = read_records(spark, sf01)
    ties = {(r["day"], r["name"], r["count"]) for r in names.top_names(recs, "strip").collect()}
    exact = {(r["day"], r["name"], r["count"]) for r in names.top_names(recs, "strip", exact=True).collect()}
    assert exact <= ties
